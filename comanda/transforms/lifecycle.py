"""Order lifecycle event replay and the datasets derived from its state changes.

An order begins with its first start event. Each later advance event, regardless of type, moves it
to the next stage. A rejection in the kitchen or delivery stage instead writes a retry marker and
repeats the stage, up to the retry limit. An order that times out in any stage fails.

Both the batch replay and the streaming tracker produce *changes*: one row per state transition or
retry marker.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    dense_rank,
    format_string,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from comanda.functions import times
from comanda.functions.numbers import money_sum
from comanda.functions.rules import first_matching_rule, holds, map_value
from comanda.operators.joins import skew_join
from comanda.session import materialize
from comanda.sources.tables import ORDERS
from comanda.transforms import events as bus
from comanda.transforms.history import interval_end
from comanda.transforms.reports import compute_lead_times, build_minute_aggregates
from comanda.vocabulary import (
    DELIVERED,
    DELIVERY_MARKER,
    FAILED,
    FINAL_STATES,
    KITCHEN_MARKER,
    ON_THE_WAY,
    REJECTED,
    RETRY_MARKERS,
    STAGES,
    SYSTEM,
    SYSTEM_RETRY,
    UNKNOWN,
)

CHANGE_SCHEMA = (
    "pedido_id string, seq int, local_id string, estado string, ts timestamp, empleado string, "
    "retry_count int, cause string"
)

# Customer notification event type and message for each final state.
NOTICE_TYPES = {DELIVERED: "CorreoAgradecimiento", FAILED: "PedidoFallido"}
NOTICE_MESSAGES = {
    DELIVERED: "Tu pedido ya está contigo. ¡Buen provecho!",
    FAILED: "No pudimos completar tu pedido. Lo sentimos.",
}


@dataclass(frozen=True)
class LifecycleRules:
    """Timeout, retry and event filter settings for the order lifecycle."""

    timeout_seconds: int | None = 900
    """Maximum time an order may wait in a stage. The deadline is inclusive."""
    max_retries: int = 3
    """Maximum retries per order, across the kitchen and delivery stages combined."""
    cutoff: datetime | None = None
    """Events and deadlines at or after this timestamp are ignored."""
    source_prefix: str = ""
    """Prefix of the event source names, excluding the dot separator."""

    def __post_init__(self) -> None:
        if self.max_retries < 0 or (self.timeout_seconds or 0) < 0:
            raise ValueError("The timeout and the retry limit cannot be negative.")

    @property
    def max_advances(self) -> int:
        """Maximum number of advance events an order can take to reach a final state."""
        return len(STAGES) - 1 + self.max_retries

    def before_cutoff(self, timestamp: Column) -> Column:
        """Check that ``timestamp`` is before the cutoff, or non-null if no cutoff is set."""
        return (
            timestamp.isNotNull()
            if self.cutoff is None
            else timestamp < times.timestamp_literal(self.cutoff)
        )


def extract_signals(events: DataFrame, rules: LifecycleRules) -> DataFrame:
    """Select start and advance events before the cutoff, with only the lifecycle columns."""
    is_start = bus.route(rules.source_prefix) == "start"
    is_routed = bus.is_routed(rules.source_prefix)
    return events.filter(is_routed & rules.before_cutoff(col("ts"))).select(
        col("order_id").alias("pedido_id"),
        "ts",
        "event_id",
        is_start.alias("is_start"),
        col("status").eqNullSafe(REJECTED).alias("rejects"),
        coalesce("empleado_id", when(is_start, SYSTEM).otherwise(UNKNOWN)).alias(
            "actor"
        ),
        when(is_start, coalesce("local_id", lit(UNKNOWN))).alias("local_id"),
    )


def replay(events: DataFrame, rules: LifecycleRules) -> DataFrame:
    """Replay events into each order's changes, tolerating out-of-order and duplicate events."""
    return derive_changes(
        select_effective_signals(extract_signals(events, rules), rules), rules
    ).drop("event_id")


def derive_changes(effective_signals: DataFrame, rules: LifecycleRules) -> DataFrame:
    """Derive changes from ``select_effective_signals`` rows, with the latest ``event_id`` so far."""
    steps = _with_retries(effective_signals)

    order_window = Window.partitionBy("pedido_id").orderBy("ts", "event_id")
    retry_count = col("retry_count")
    is_retry = col("is_retry")
    timeout_micros = (
        None if rules.timeout_seconds is None else rules.timeout_seconds * times.SECOND
    )
    deadline = times.add_micros("ts", lit(timeout_micros))
    stage = get(lit(list(STAGES)), col("number") - retry_count)
    retries_exhausted = retry_count > rules.max_retries
    is_final = retries_exhausted | (stage == DELIVERED)
    misses_deadline = ~is_final & ~holds(lead("ts").over(order_window) <= deadline)
    steps = steps.withColumn(
        "times_out", misses_deadline & holds(rules.before_cutoff(deadline))
    )
    already_ended = bool_or(is_final | col("times_out")).over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    seq = col("number") + retry_count + 1
    ts = col("ts")
    cause = first_matching_rule(
        {"start": col("is_start"), "reentry": is_retry}, "advance"
    )
    change_structs = array(
        when(
            is_retry,
            _build_change(
                seq - 1, map_value(stage, RETRY_MARKERS), ts, SYSTEM_RETRY, "marker"
            ),
        ),
        when(~retries_exhausted, _build_change(seq, stage, ts, col("actor"), cause)),
        when(retries_exhausted, _build_change(seq, FAILED, ts, SYSTEM, "rejections")),
        when(
            col("times_out"),
            _build_change(seq + 1, FAILED, deadline, SYSTEM, "timeout"),
        ),
    )
    return (
        steps.withColumn("ignored", holds(already_ended))
        .filter(~col("ignored"))
        .select(
            "pedido_id", "local_id", "retry_count", "event_id", inline(change_structs)
        )
        .filter(col("seq").isNotNull())
        .select(*[column.split()[0] for column in CHANGE_SCHEMA.split(",")], "event_id")
    )


def select_effective_signals(signals: DataFrame, rules: LifecycleRules) -> DataFrame:
    """Select each order's first start (``number`` 0) and up to ``max_advances`` advances after it.

    Further advances cannot affect the order, and Spark applies the rank limit within each task
    before the shuffle. A hot key with millions of events therefore sends only a few rows per task
    to its window. Duplicate events share a rank and are deduplicated after the limit is applied.
    """
    sort_key = struct("ts", "event_id")
    first_starts = (
        signals.filter("is_start")
        .groupBy("pedido_id")
        .agg(F.min(struct(sort_key.alias("started"), "local_id")).alias("start"))
        .select("pedido_id", "start.*")
    )
    is_eligible = when(col("is_start"), sort_key == col("started")).otherwise(
        sort_key > col("started")
    )
    order_window = Window.partitionBy("pedido_id").orderBy("ts", "event_id")
    return (
        skew_join(
            signals.drop("local_id"), first_starts, ["pedido_id"], salt_by=["event_id"]
        )
        .filter(is_eligible)
        .withColumn("place", dense_rank().over(order_window))
        .filter(col("place") <= 1 + rules.max_advances)
        .withColumn(
            "is_repeat", lag("place").over(order_window).eqNullSafe(col("place"))
        )
        .filter(~col("is_repeat"))
        .withColumn("number", col("place") - 1)
    )


def _with_retries(steps: DataFrame) -> DataFrame:
    """Add ``is_retry`` and the running ``retry_count``.

    Each non-retry advance moves the order forward one stage, which determines when it reaches a
    retryable stage. Its retries in that stage are the consecutive rejections from that point.
    """
    running_window = (
        Window.partitionBy("pedido_id")
        .orderBy("ts", "event_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    steps = steps.withColumns({"is_retry": lit(False), "retry_count": lit(0)})
    for stage_index in sorted(map(STAGES.index, RETRY_MARKERS)):
        has_reached = col("number") - col("retry_count") > stage_index
        is_stage_retry = has_reached & bool_and(col("rejects") | ~has_reached).over(
            running_window
        )
        steps = steps.withColumn("is_retry", col("is_retry") | is_stage_retry)
        steps = steps.withColumn(
            "retry_count", count_if("is_retry").over(running_window).cast("int")
        )
    return steps


def _build_change(
    seq: Column,
    state: Column | str,
    ts: Column,
    actor: Column | str,
    cause: Column | str,
) -> Column:
    values = {"seq": seq, "estado": state, "ts": ts, "empleado": actor, "cause": cause}
    return struct(*[lit(value).alias(name) for name, value in values.items()])


def _is_marker(state: str | None = None) -> Column:
    is_marker = col("cause") == "marker"
    return is_marker if state is None else is_marker & (col("estado") == state)


def find_retried_orders(changes: DataFrame) -> DataFrame:
    """Return retried orders with their retry counts per stage, rejection times and outcome."""
    rejected_at = when(_is_marker(), col("ts"))
    return (
        changes.filter(col("retry_count") > 0)
        .groupBy("pedido_id", "local_id")
        .agg(
            count_if(_is_marker(KITCHEN_MARKER)).cast("int").alias("kitchen_retries"),
            count_if(_is_marker(DELIVERY_MARKER)).cast("int").alias("delivery_retries"),
            F.min(rejected_at).alias("first_rejected_at"),
            F.max(rejected_at).alias("last_rejected_at"),
            max_by("estado", "seq").alias("final_estado"),
            bool_or(col("cause") == "rejections").alias("exhausted"),
        )
    )


def find_timed_out_orders(events: DataFrame, rules: LifecycleRules) -> DataFrame:
    """Return timed-out orders with the time of the first advance after the timeout, if any."""
    order_window = Window.partitionBy("pedido_id").orderBy("seq")
    timeouts = materialize(
        replay(events, rules)
        .withColumn("waiting_in", lag("estado").over(order_window))
        .withColumn("entered_at", lag("ts").over(order_window))
        .filter(col("cause") == "timeout")
        .withColumnRenamed("ts", "failed_at")
        .select(
            "pedido_id",
            "local_id",
            "waiting_in",
            "entered_at",
            "failed_at",
            "retry_count",
        )
    )
    advances = extract_signals(events, rules).filter(~col("is_start")).drop("local_id")
    next_advances = (
        skew_join(advances, timeouts, ["pedido_id"], salt_by=["event_id"])
        .filter(col("ts") > col("failed_at"))
        .groupBy("pedido_id")
        .agg(F.min("ts").alias("next_advance_at"))
    )
    return timeouts.join(next_advances, "pedido_id", "left")


def find_corrected_orders(events: DataFrame, rules: LifecycleRules) -> DataFrame:
    """Return orders whose changes differ when late events are included, with both outcomes.

    Only orders with a late event are replayed. The number of changes per order is bounded, so they
    can safely be collected and compared as arrays.
    """
    late_orders = events.filter(bus.is_late() & bus.is_routed(rules.source_prefix))
    late_orders = late_orders.select("order_id").distinct()
    affected_events = materialize(
        skew_join(events, late_orders, ["order_id"], "left_semi", salt_by=["event_id"])
    )

    def collect_changes(order_events: DataFrame, name: str) -> DataFrame:
        change = struct("seq", "estado", "ts", "empleado", "local_id")
        changes_by_order = replay(order_events, rules).groupBy("pedido_id")
        return changes_by_order.agg(sort_array(collect_list(change)).alias(name))

    def get_last_change_columns(name: str) -> list[Column]:
        last_change = try_element_at(name, lit(-1))
        return [
            last_change[field].alias(f"{name}_{field}") for field in ("estado", "ts")
        ]

    return (
        collect_changes(affected_events, "replayed")
        .join(
            collect_changes(affected_events.filter(~bus.is_late()), "live"),
            "pedido_id",
            "left",
        )
        .filter(~col("replayed").eqNullSafe(col("live")))
        .select(
            "pedido_id",
            col("replayed")[0]["local_id"].alias("local_id"),
            *get_last_change_columns("live"),
            *get_last_change_columns("replayed"),
        )
    )


def to_history_rows(changes: DataFrame) -> DataFrame:
    """Convert consecutive changes to history rows, storing extra columns as JSON in ``details``."""
    order_window = Window.partitionBy("pedido_id").orderBy("seq")
    end = interval_end(
        col("ts"), lead("ts").over(order_window), lead(_is_marker()).over(order_window)
    )
    start = times.format_iso_timestamp(col("ts"))
    return changes.withColumn("end", end).select(
        "pedido_id",
        concat(start, format_string("#%06d", "seq")).alias("estado_id"),
        "estado",
        start.alias("hora_inicio"),
        times.format_iso_timestamp(col("end")).alias("hora_fin"),
        "empleado",
        to_json(struct("local_id", "retry_count", "seq", "cause")).alias("details"),
    )


def get_current_states(changes: DataFrame) -> DataFrame:
    """Return each order's latest state in ``changes`` and its lowest ``seq`` as ``first_seq``.

    Retry markers are not states, so ``moved`` is false for an order that has only markers.
    """
    is_transition = ~_is_marker()
    return changes.groupBy(*ORDERS.key).agg(
        max_by("estado", when(is_transition, col("seq"))).alias("estado"),
        bool_or(is_transition).alias("moved"),
        F.min("seq").alias("first_seq"),
    )


def aggregate_outcomes_by_store(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Count order outcomes per store and add lead time statistics from ``history``."""
    cause = col("cause")
    started_orders = changes.filter(cause == "start").select(*ORDERS.key)
    lead_times_by_store = compute_lead_times(history, started_orders).groupBy(
        "local_id"
    )
    finished_count = count_if(col("estado").isin(*FINAL_STATES))
    return (
        changes.groupBy("local_id")
        .agg(
            count_if(cause == "start").alias("started"),
            count_if(col("estado") == DELIVERED).alias("delivered"),
            count_if(cause == "timeout").alias("timed_out"),
            count_if(cause == "rejections").alias("rejected"),
            (count_if(cause == "start") - finished_count).alias("waiting"),
            count_if(_is_marker()).alias("retries"),
        )
        .join(
            lead_times_by_store.agg(*build_minute_aggregates("tiempo_total_minutos")),
            "local_id",
            "left",
        )
    )


def work_items(changes: DataFrame) -> DataFrame:
    """Derive the kitchen and delivery queue jobs triggered by ``changes``."""
    kitchen_rules = {
        "COCINAR": col("cause") == "start",
        "COCINAR_RETRY": _is_marker(KITCHEN_MARKER),
    }
    delivery_rules = {
        "DELIVERY": col("estado") == ON_THE_WAY,
        "DELIVERY_RETRY": _is_marker(DELIVERY_MARKER),
    }
    queue = when(col("action").isin(*kitchen_rules), "cocina").otherwise("delivery")
    return (
        changes.withColumn(
            "action", first_matching_rule({**kitchen_rules, **delivery_rules})
        )
        .dropna(subset="action")
        .select(
            "pedido_id",
            "seq",
            queue.alias("queue"),
            "action",
            "local_id",
            "ts",
            "retry_count",
        )
    )


def build_notices(changes: DataFrame) -> DataFrame:
    """Build one customer notification per delivered or failed order, with the failure cause."""
    state = col("estado")
    return changes.filter(state.isin(*FINAL_STATES)).select(
        "pedido_id",
        map_value(state, NOTICE_TYPES).alias("event_type"),
        "ts",
        when(state == FAILED, col("local_id")).alias("local_id"),
        when(state == FAILED, col("cause")).alias("error"),
        map_value(state, NOTICE_MESSAGES).alias("message"),
    )


def compute_dashboard_deltas(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute per-store dashboard metric deltas from ``changes``. They are additive across batches.

    An order is pending from its first change to its second, then in process until a final state.
    """
    is_delivered = col("estado") == DELIVERED
    started_count = count_if(col("seq") == 1)
    picked_up_count = count_if(col("seq") == 2)
    changes_with_cost = changes.join(
        orders.select(*ORDERS.key, "costo"), list(ORDERS.key), "left"
    )
    return changes_with_cost.groupBy("local_id").agg(
        started_count.alias("total_pedidos"),
        (started_count - picked_up_count).alias("pendientes"),
        (picked_up_count - count_if(col("estado").isin(*FINAL_STATES))).alias(
            "en_proceso"
        ),
        count_if(is_delivered).alias("entregados"),
        count_if(col("estado") == FAILED).alias("cancelados"),
        money_sum(when(is_delivered, col("costo"))).alias("ingresos"),
    )
