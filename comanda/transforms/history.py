"""Transforms for order state history: one row per state visit, with times stored as strings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from comanda.functions import times
from comanda.functions.rules import holds
from comanda.functions.states import is_retry_marker
from comanda.operators.joins import skew_join
from comanda.operators.ordering import (
    lead_struct,
    nulls_last,
    position,
    reverse_row_number,
    running_sum,
    sample_rows,
    with_window_measures,
)
from comanda.operators.projection import with_columns_no_pushdown
from comanda.sources.tables import HISTORY, ORDERS
from comanda.vocabulary import FINAL_STATES

START_SORT_KEYS = ("hora_inicio", "estado_id")
END_SORT_KEYS = ("hora_fin", "hora_inicio", "estado_id")


def _build_timestamp_columns(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Column]:
    """Build a timestamp expression for each column. Existing timestamp columns pass through."""
    dtypes = dict(df.select(*columns).dtypes)
    return {
        name: col(name) if dtypes[name] == "timestamp" else times.iso_timestamp(name)
        for name in columns
    }


def parse_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Parse the given ISO string columns as timestamps. Invalid values become null."""
    return df.withColumns(_build_timestamp_columns(df, columns))


def filter_valid_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Parse the given ISO string columns as timestamps and keep rows where all are valid."""
    parsed = with_columns_no_pushdown(df, **_build_timestamp_columns(df, columns))
    return parsed.dropna(subset=columns)


def parse_history_timestamps(history: DataFrame) -> DataFrame:
    """Parse the start and end times of each history row."""
    return parse_timestamps(history, "hora_inicio", "hora_fin")


def entries(history: DataFrame) -> DataFrame:
    """Return the history rows with a valid start time, dropping the stored end time."""
    return filter_valid_timestamps(history.drop("hora_fin"), "hora_inicio")


def get_finished_visits(history: DataFrame) -> DataFrame:
    """Return the history rows with a non-negative duration, which is added as ``micros``."""
    return (
        filter_valid_timestamps(history, "hora_inicio", "hora_fin")
        .withColumn("micros", times.micros_between("hora_inicio", "hora_fin"))
        .filter(col("micros") >= 0)
    )


def map_orders_to_stores(orders: DataFrame) -> DataFrame:
    """Map order IDs to stores. History has no store column, and an ID may be in several stores."""
    return orders.select("pedido_id", "local_id")


def join_order_stores(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each history row to every store that has its order ID."""
    return skew_join(
        history, map_orders_to_stores(orders), ["pedido_id"], salt_by=HISTORY.key
    )


def rank_store_history(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the store and rank each order's rows by earliest start and by latest end."""
    parsed = parse_history_timestamps(history).select(
        "pedido_id", "estado_id", "estado", "hora_inicio", "hora_fin"
    )
    sort_keys = [*nulls_last(col("hora_inicio")), "estado_id"]
    sample = sample_rows(parsed, HISTORY.key)
    ranked = with_window_measures(
        parsed, ["pedido_id"], sort_keys, sample, rn_first=position()
    )
    return with_window_measures(
        ranked,
        ["pedido_id"],
        END_SORT_KEYS,
        sample,
        join_with=map_orders_to_stores(orders),
        rn_last=reverse_row_number(),
    ).select("local_id", *ranked.columns, "rn_last")


def get_latest_rows(history: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each order's latest row by start time, plus the order's row count.

    ``hora_inicio`` must already be a timestamp. A null start time sorts as the oldest.
    """
    latest = history.groupBy("pedido_id").agg(
        F.max(struct(*START_SORT_KEYS, *columns)).alias("row"),
        count("*").alias("history_rows"),
    )
    return latest.select("pedido_id", "row.*", "history_rows")


def get_latest_states(history: DataFrame) -> DataFrame:
    """Return the latest history row for each order."""
    latest = get_latest_rows(
        parse_timestamps(history, "hora_inicio"), "estado", "hora_fin", "empleado"
    )
    return latest.select(
        "pedido_id",
        "estado_id",
        "estado",
        "hora_inicio",
        times.iso_timestamp("hora_fin").alias("hora_fin"),
        "empleado",
        "history_rows",
    )


def sync_order_status(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Update each order's status from its latest history row.

    Retry markers are ignored as they are not order states. Orders with no history are unchanged.
    """
    stages = history.filter(col("estado").isNotNull() & ~is_retry_marker())
    latest = get_latest_rows(parse_timestamps(stages, "hora_inicio"), "estado")
    return (
        orders.join(
            latest.select("pedido_id", col("estado").alias("stage")),
            "pedido_id",
            "left",
        )
        .withColumn("estado", coalesce("stage", "estado"))
        .select(*orders.columns)
    )


def diff_order_status(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare each order's status across two versions of the table and flag changes."""
    join_keys = list(ORDERS.key)
    return (
        before.select(*join_keys, col("estado").alias("old_estado"))
        .join(after.select(*join_keys, "estado"), join_keys)
        .withColumn("changed", ~col("old_estado").eqNullSafe(col("estado")))
    )


def interval_end(start: Column, next_start: Column, next_is_marker: Column) -> Column:
    """Return a visit's end time: the next start, or its own for a last visit in a final state.

    A rejected attempt, which is followed by a retry marker, has a null end time.
    """
    return when(next_start.isNull() & col("estado").isin(*FINAL_STATES), start).when(
        ~next_is_marker, next_start
    )


def rebuild_intervals(history: DataFrame) -> DataFrame:
    """Number each order's history rows and derive their end times from the start times alone."""
    starts = entries(history).select(
        "pedido_id",
        "estado_id",
        "estado",
        "hora_inicio",
        is_retry_marker().alias("is_marker"),
    )
    sequenced = with_window_measures(
        starts,
        ["pedido_id"],
        START_SORT_KEYS,
        seq=position(),
        next=lead_struct("hora_inicio", "is_marker"),
    )
    end_time = interval_end(
        col("hora_inicio"), col("next.hora_inicio"), col("next.is_marker")
    )
    return sequenced.select(
        "pedido_id",
        "estado_id",
        "seq",
        "estado",
        "hora_inicio",
        end_time.alias("hora_fin"),
    )


def build_stage_timeline(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Build each order's timeline by accumulating stage durations from its creation time.

    ``drift_micros`` is the actual start minus the computed start: time not attributed to any stage.
    """
    stages = with_window_measures(
        get_finished_visits(history).select(
            "pedido_id", "estado", "micros", *START_SORT_KEYS
        ),
        ["pedido_id"],
        START_SORT_KEYS,
        join_with=filter_valid_timestamps(
            orders.select("local_id", "pedido_id", "created_at"), "created_at"
        ),
        stage_no=position(),
        elapsed=running_sum("micros"),
    )
    stage_start = times.add_micros("created_at", col("elapsed") - col("micros"))
    return stages.select(
        "local_id",
        "pedido_id",
        "estado_id",
        "stage_no",
        "estado",
        stage_start.alias("stage_start"),
        times.add_micros("created_at", col("elapsed")).alias("stage_end"),
        times.micros_between(stage_start, "hora_inicio").alias("drift_micros"),
    )


def find_stalled_orders(
    history: DataFrame, orders: DataFrame, as_of: datetime, limit_seconds: int
) -> DataFrame:
    """Return the orders in the same non-final state for over ``limit_seconds`` at ``as_of``."""
    as_of_ts = times.timestamp_literal(as_of)
    latest = get_latest_rows(
        entries(history).filter(col("hora_inicio") <= as_of_ts), "estado", "empleado"
    )
    is_overdue = (
        times.micros_between("hora_inicio", as_of_ts) > limit_seconds * times.SECOND
    )
    return (
        latest.filter(is_overdue & ~holds(col("estado").isin(*FINAL_STATES)))
        .join(map_orders_to_stores(orders), "pedido_id")
        .select(
            "local_id",
            "pedido_id",
            "estado",
            "empleado",
            col("hora_inicio").alias("since"),
            times.whole_units_between("hora_inicio", as_of_ts, times.MINUTE).alias(
                "stalled_minutes"
            ),
        )
    )
