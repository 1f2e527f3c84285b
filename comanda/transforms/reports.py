"""The four management reports: order volume, revenue, lead time and dwell time per state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    sqrt,
    struct,
    try_divide,
)

from comanda.functions import times
from comanda.functions.numbers import page_count
from comanda.operators.joins import skew_join
from comanda.operators.ordering import (
    group_size,
    nulls_last,
    position,
    with_window_measures,
)
from comanda.operators.paging import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from comanda.session import materialize
from comanda.sources.tables import HISTORY
from comanda.transforms.history import (
    END_SORT_KEYS,
    map_orders_to_stores,
    parse_history_timestamps,
    filter_valid_timestamps,
)
from comanda.vocabulary import DELIVERED, PLACED


def filter_by_store(df: DataFrame, store_id: str | None) -> DataFrame:
    """Filter to one store, or return all rows if ``store_id`` is None or empty."""
    return df.filter(col("local_id") == store_id) if store_id else df


def filter_history_by_orders(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the history rows that have a matching order in ``orders``."""
    return skew_join(
        history, orders.select("pedido_id"), ["pedido_id"], "left_semi", HISTORY.key
    )


def count_orders_by_store(orders: DataFrame) -> DataFrame:
    """Count orders per store, sorted by count descending."""
    counts = orders.groupBy("local_id").agg(count("*").alias("total_pedidos"))
    return counts.orderBy(desc("total_pedidos"), "local_id")


def revenue(orders: DataFrame) -> DataFrame:
    """Compute order count, total and mean value per store across all states, highest total first.

    Amounts are summed as decimals, so the total does not depend on how the rows are partitioned.
    """
    total = F.sum("costo").cast("double")
    return (
        orders.groupBy("local_id")
        .agg(
            count("*").alias("total_pedidos"),
            total.alias("ganancias_totales"),
            try_divide(total, count("costo")).alias("ganancia_promedio"),
        )
        .orderBy(desc_nulls_last("ganancias_totales"), "local_id")
    )


def compute_lead_times(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the lead time of each completed order (first state placed, last state delivered).

    The first and last rows are found with min and max, so partial aggregation reduces an order's
    history to one row per task before the shuffle. The last two rows of a delivered order usually
    share an end time; the later start time breaks the tie.
    """
    start_sort_key = struct(*nulls_last(col("hora_inicio")), "estado_id", "estado")
    order_intervals = (
        parse_history_timestamps(history)
        .groupBy("pedido_id")
        .agg(
            F.min(start_sort_key).alias("first"),
            F.max(struct(*END_SORT_KEYS, "estado")).alias("last"),
        )
        .filter((col("first.estado") == PLACED) & (col("last.estado") == DELIVERED))
        .select(
            "pedido_id",
            col("first.hora_inicio").alias("inicio"),
            col("last.hora_fin").alias("fin"),
        )
    )
    return order_intervals.join(map_orders_to_stores(orders), "pedido_id").select(
        "local_id",
        "pedido_id",
        "inicio",
        "fin",
        times.whole_units_between("inicio", "fin", times.MINUTE).alias(
            "tiempo_total_minutos"
        ),
        times.whole_units_between("inicio", "fin", times.HOUR).alias(
            "tiempo_total_horas"
        ),
    )


def build_minute_aggregates(minutes: Column | str) -> list[Column]:
    """Build the mean, min and max aggregates of ``minutes``, aliased to the report column names."""
    return [
        avg(minutes).alias("tiempo_promedio_minutos"),
        F.min(minutes).alias("tiempo_minimo_minutos"),
        F.max(minutes).alias("tiempo_maximo_minutos"),
    ]


def compute_lead_time_by_store(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute completed order count and mean, min and max lead time per store, slowest first."""
    return summarize_lead_times(compute_lead_times(history, orders))


def summarize_lead_times(lead_times: DataFrame) -> DataFrame:
    """Aggregate ``compute_lead_times`` rows per store, slowest first."""
    return (
        lead_times.groupBy("local_id")
        .agg(
            count("*").alias("total_pedidos"),
            *build_minute_aggregates("tiempo_total_minutos"),
        )
        .orderBy(desc_nulls_last("tiempo_promedio_minutos"), "local_id")
    )


def paginate_lead_times(
    lead_times: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Rank each store's ``compute_lead_times`` rows longest first and assign 1-based pages."""
    df = lead_times.select("local_id", "pedido_id", "tiempo_total_minutos")
    return _paginate(df, ["local_id"], "tiempo_total_minutos", "pedido_id", page_size)


def paginate_store_summaries(
    store_summaries: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Rank ``summarize_lead_times`` rows slowest first and assign 1-based pages."""
    return _paginate(
        store_summaries, [], "tiempo_promedio_minutos", "local_id", page_size
    )


def _paginate(
    df: DataFrame,
    partition_by: list[str],
    minutes_col: str,
    tiebreaker: str,
    page_size: int,
) -> DataFrame:
    size = lit(_validate_page_size(page_size))
    sort_keys = [*nulls_last(-col(minutes_col)), tiebreaker]
    ranked = with_window_measures(
        materialize(df),
        partition_by,
        sort_keys,
        place=position(),
        total_items=group_size(),
    )
    page = page_count(col("place"), size)
    last_page = page_count(col("total_items"), size)
    return ranked.select(
        *df.columns,
        "place",
        page.alias("page"),
        "total_items",
        last_page.alias("total_pages"),
        (page < last_page).alias("has_next"),
        (page > 1).alias("has_prev"),
    )


@dataclass(frozen=True)
class ReportPage:
    """One page of a report, with pagination metadata available even when the page is empty."""

    rows: DataFrame
    page: int
    page_size: int
    total_items: int

    @property
    def total_pages(self) -> int:
        """Total number of pages. An empty report has one page."""
        return max(1, -(-self.total_items // self.page_size))

    @property
    def has_next(self) -> bool:
        """Whether there is a next page."""
        return self.page < self.total_pages

    @property
    def has_prev(self) -> bool:
        """Whether there is a previous page."""
        return self.page > 1

    def with_totals(self) -> DataFrame:
        """Return the page's rows, or one row with only pagination metadata if the page is empty."""
        if self.total_items > (self.page - 1) * self.page_size:
            return self.rows
        pagination_fields = (
            "page",
            "total_items",
            "total_pages",
            "has_next",
            "has_prev",
        )
        values = [
            lit(getattr(self, name) if name in pagination_fields else None)
            .cast(dtype)
            .alias(name)
            for name, dtype in self.rows.dtypes
        ]
        return self.rows.sparkSession.range(0, 1, numPartitions=1).select(*values)


def get_lead_time_page(
    lead_times: DataFrame,
    store_id: str | None,
    page: int,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> ReportPage:
    """Return one page of a store's lead times, or of all store summaries if no store is given."""
    if page < 1:
        raise ValueError(f"Pages count from 1, got {page}.")
    size = _validate_page_size(page_size)
    report = materialize(
        filter_by_store(lead_times, store_id)
        if store_id
        else summarize_lead_times(lead_times)
    )
    paginated = (
        paginate_lead_times(report, size)
        if store_id
        else paginate_store_summaries(report, size)
    )
    return ReportPage(
        paginated.filter(col("page") == page).orderBy("place"),
        page,
        size,
        report.count(),
    )


def _validate_page_size(page_size: int) -> int:
    if page_size < 1:
        raise ValueError(f"A page holds at least one row, got {page_size}.")
    return min(page_size, MAX_PAGE_SIZE)


def compute_dwell_by_state(history: DataFrame) -> DataFrame:
    """Compute dwell time statistics per state from whole minutes per visit, slowest first."""
    dwell_stats = _compute_dwell_stats(_aggregate_dwell_per_order(history), "estado")
    return dwell_stats.orderBy(
        desc("tiempo_promedio_minutos"), asc_nulls_last("estado")
    )


def compute_dwell_by_store_and_state(
    history: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute whole-minute dwell time statistics per store and state, slowest first per store."""
    dwell_with_store = _aggregate_dwell_per_order(history).join(
        map_orders_to_stores(orders), "pedido_id"
    )
    return _compute_dwell_stats(dwell_with_store, "local_id", "estado").orderBy(
        "local_id", desc("tiempo_promedio_minutos"), asc_nulls_last("estado")
    )


def _aggregate_dwell_per_order(history: DataFrame) -> DataFrame:
    """Pre-aggregate exact, additive moments per order and state to avoid hot keys in the join."""
    minutes = col("minutes")
    return (
        filter_valid_timestamps(history, "hora_inicio", "hora_fin")
        .withColumn(
            "minutes",
            times.whole_units_between("hora_inicio", "hora_fin", times.MINUTE),
        )
        .groupBy("pedido_id", "estado")
        .agg(
            count("*").alias("visits"),
            F.sum(minutes).alias("total"),
            F.sum(minutes.cast("decimal(10,0)") * minutes.cast("decimal(10,0)")).alias(
                "squares"
            ),
            F.min(minutes).alias("shortest"),
            F.max(minutes).alias("longest"),
        )
    )


def _compute_dwell_stats(per_order: DataFrame, *group_keys: str) -> DataFrame:
    visit_count = F.sum("visits")
    total_minutes = F.sum("total")
    variance_numerator = (
        visit_count * F.sum("squares")
        - total_minutes.cast("decimal(19,0)") * total_minutes
    )
    variance = try_divide(
        variance_numerator.cast("double") / visit_count, visit_count - 1
    )
    return per_order.groupBy(*group_keys).agg(
        count("*").alias("total_pedidos"),
        (total_minutes / visit_count).alias("tiempo_promedio_minutos"),
        F.min("shortest").alias("tiempo_minimo_minutos"),
        F.max("longest").alias("tiempo_maximo_minutos"),
        sqrt(variance).alias("desviacion_estandar"),
    )


def unpivot_report(report: DataFrame, name: str) -> DataFrame:
    """Unpivot a report keyed by its first column into one row per key and metric."""
    key, *metrics = report.columns
    numeric_report = report.select(
        lit(name).alias("report"),
        col(key).alias("group_key"),
        *[col(metric).cast("double") for metric in metrics],
    )
    return numeric_report.unpivot(["report", "group_key"], metrics, "metric", "value")


def unpivot_store_report(report: DataFrame, name: str) -> DataFrame:
    """Unpivot a store report into one row per store, state or order (if present), and metric."""
    secondary_keys = [key for key in ("estado", "pedido_id") if key in report.columns]
    metrics = [
        column
        for column in report.columns
        if column not in ("local_id", *secondary_keys)
    ]
    numeric_report = report.select(
        lit(name).alias("report"),
        "local_id",
        coalesce(*secondary_keys, lit(None).cast("string")).alias("group_key"),
        *[col(metric).cast("double") for metric in metrics],
    )
    return numeric_report.unpivot(
        ["report", "local_id", "group_key"], metrics, "metric", "value"
    )
