"""Streaming jobs that replay a recorded log.

Each job writes the log to an inbox in ``deliveries`` chunks, resumes its queries from their
checkpoints after each chunk, and returns their output. The result does not depend on the number
of chunks. Rerunning a job with the same ``out`` folder resumes it from where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json
from pyspark.sql.streaming import DataStreamWriter

from comanda.periods import PERIOD_END
from comanda.sources.folders import Folder, resolve_output_folder
from comanda.sources.runs import resumable
from comanda.sources.tables import (
    EVENTS,
    HISTORY,
    NEW_ORDER_EVENTS,
    ORDERS,
    PRODUCTS,
    REQUESTS,
    STATUS_MESSAGES,
    TOKENS,
    read_tables,
)
from comanda.streaming import activity
from comanda.streaming.feeds import (
    DEFAULT_NUM_BATCHES,
    Inbox,
    build_append_writer,
    run_until_caught_up,
    build_foreach_batch_writer,
    split_into_periods,
    replay_log,
)
from comanda.streaming.keepers import (
    CatalogUpdater,
    DashboardUpdater,
    OrderUpdater,
    WindowUpdater,
)
from comanda.streaming.order_flow import OrderFlow, to_bus_events
from comanda.streaming.sinks import ChangeLog, Outbox, WorkQueues
from comanda.streaming.tracker import track_orders
from comanda.transforms import catalog, events
from comanda.transforms.history import parse_history_timestamps
from comanda.transforms.lifecycle import LifecycleRules


def _replay_events(
    data_dir: str, inbox: Inbox, writers: Sequence[DataStreamWriter], deliveries: int
) -> None:
    log_df = EVENTS.read(inbox.folder.spark, data_dir)
    replay_log(log_df, "arrived_at", inbox, writers, deliveries, with_clock=True)


@resumable(EVENTS)
def event_routing(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    source_prefix: str = "",
) -> DataFrame:
    """Partition bus events by route: starts, advances and two kinds of dead letters."""
    folder = resolve_output_folder(spark, out, "event_routing")
    inbox = Inbox(folder / "inbox", EVENTS)
    routed = events.routed(inbox.rows(), source_prefix)
    writer = build_append_writer(folder, "routed", routed).partitionBy("route")
    replay_log(EVENTS.read(spark, data_dir), "arrived_at", inbox, [writer], deliveries)
    output_df = (folder / "routed").read(routed)
    return output_df.select("event_id", "ts", "route", "order_id", "status", "is_late")


@resumable(REQUESTS)
def staff_actions_to_events(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    source_prefix: str = "",
) -> DataFrame:
    """Convert staff, customer and manual actions to events, and quarantine incomplete ones."""
    folder = resolve_output_folder(spark, out, "staff_actions_to_events")
    inbox = Inbox(folder / "inbox", REQUESTS)
    actions = events.evaluate_actions(inbox.rows(), source_prefix)
    writer = build_append_writer(folder, "actions", actions).partitionBy("outcome")
    log_df = REQUESTS.read(spark, data_dir).filter(
        col("route").isin(*events.ACTION_ROUTES)
    )
    replay_log(log_df, "request_id", inbox, [writer], deliveries)
    return (folder / "actions").read(actions).drop("route", "body")


@resumable(STATUS_MESSAGES)
def status_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest mixed-format status messages into a status log, dead-lettering invalid ones."""
    folder = resolve_output_folder(spark, out, "status_feed_ingest")
    inbox = Inbox(folder / "inbox", STATUS_MESSAGES)
    messages = events.evaluate_status_messages(inbox.rows())
    writer = build_append_writer(folder, "messages", messages).partitionBy("outcome")
    replay_log(
        STATUS_MESSAGES.read(spark, data_dir), "message_id", inbox, [writer], deliveries
    )
    return (folder / "messages").read(messages).drop("body")


@resumable(EVENTS)
def order_lifecycle_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Track each order through its stages, retries and timeouts, and log every state change."""
    folder = resolve_output_folder(spark, out, "order_lifecycle_stream")
    inbox = Inbox(folder / "inbox", EVENTS)
    rules = LifecycleRules(cutoff=cutoff, source_prefix=source_prefix)
    change_log = ChangeLog(folder / "changes")
    excluded_events = activity.set_aside(
        inbox, unrouted_too=True, source_prefix=source_prefix
    )
    writers = [
        track_orders(inbox, rules, folder, change_log.apply),
        build_append_writer(folder, "set_aside", excluded_events),
    ]
    _replay_events(data_dir, inbox, writers, deliveries)
    return change_log.read()


@resumable(EVENTS)
def work_queue_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Write kitchen and delivery work items from the lifecycle stream, partitioned by queue."""
    folder = resolve_output_folder(spark, out, "work_queue_stream")
    inbox = Inbox(folder / "inbox", EVENTS)
    rules = LifecycleRules(cutoff=cutoff, source_prefix=source_prefix)
    queues = WorkQueues(folder / "queues")
    _replay_events(
        data_dir, inbox, [track_orders(inbox, rules, folder, queues.apply)], deliveries
    )
    return queues.read()


@resumable(EVENTS)
def order_notification_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Append one thank-you or failure notification to a JSON outbox as each order finishes."""
    folder = resolve_output_folder(spark, out, "order_notification_stream")
    inbox = Inbox(folder / "inbox", EVENTS)
    rules = LifecycleRules(cutoff=cutoff, source_prefix=source_prefix)
    outbox = Outbox(folder / "outbox")
    _replay_events(
        data_dir, inbox, [track_orders(inbox, rules, folder, outbox.apply)], deliveries
    )
    return outbox.read()


@resumable(EVENTS, ORDERS, HISTORY)
def maintain_order_tables_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Incrementally update order history and status, and return the new history rows."""
    folder = resolve_output_folder(spark, out, "maintain_order_tables_stream")
    inbox = Inbox(folder / "inbox", EVENTS)
    updater = OrderUpdater(folder, *read_tables(spark, data_dir, ORDERS, HISTORY))
    rules = LifecycleRules(cutoff=cutoff, source_prefix=source_prefix)
    _replay_events(
        data_dir, inbox, [track_orders(inbox, rules, folder, updater.apply)], deliveries
    )

    new_history = parse_history_timestamps(updater.history.read_upserted())
    details = from_json("details", "local_id string, seq int")
    statuses = updater.orders.read().select(
        *ORDERS.key, col("estado").alias("order_estado")
    )
    return (
        new_history.withColumn("details", details)
        .select("*", "details.*")
        .join(statuses, list(ORDERS.key), "left")
        .select(
            "pedido_id",
            "seq",
            "estado",
            "hora_inicio",
            "hora_fin",
            "empleado",
            "order_estado",
        )
    )


@resumable(EVENTS, ORDERS)
def live_store_dashboard_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Maintain each store's pending, delivered and failed order counts and delivered revenue."""
    folder = resolve_output_folder(spark, out, "live_store_dashboard_stream")
    inbox = Inbox(folder / "inbox", EVENTS)
    updater = DashboardUpdater(folder, ORDERS.read(spark, data_dir))
    rules = LifecycleRules(cutoff=cutoff, source_prefix=source_prefix)
    _replay_events(
        data_dir, inbox, [track_orders(inbox, rules, folder, updater.apply)], deliveries
    )
    return updater.figures.read()


@resumable(EVENTS, ORDERS)
def store_order_windows_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    source_prefix: str = "",
) -> DataFrame:
    """Aggregate new order count and value per store in one-hour windows with a 15-minute slide."""
    folder = resolve_output_folder(spark, out, "store_order_windows_stream")
    inbox = Inbox(folder / "inbox", EVENTS)
    updater = WindowUpdater(folder, ORDERS.read(spark, data_dir))
    windows = activity.count_starts_per_window(inbox, source_prefix=source_prefix)
    writers = [
        build_foreach_batch_writer(folder, "windows", windows, updater.apply),
        build_append_writer(folder, "set_aside", activity.set_aside(inbox)),
    ]
    _replay_events(data_dir, inbox, writers, deliveries)
    return updater.windows.read()


@resumable(EVENTS)
def employee_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    source_prefix: str = "",
) -> DataFrame:
    """Sessionize staff actions with a 30-minute inactivity gap."""
    folder = resolve_output_folder(spark, out, "employee_sessions_stream")
    inbox = Inbox(folder / "inbox", EVENTS)
    sessions = activity.sessionize_actions(inbox, source_prefix=source_prefix)
    writers = [
        build_append_writer(folder, "sessions", sessions),
        build_append_writer(folder, "set_aside", activity.set_aside(inbox)),
    ]
    _replay_events(data_dir, inbox, writers, deliveries)
    return (folder / "sessions").read(sessions)


@resumable(REQUESTS, PRODUCTS, TOKENS)
def catalog_change_stream(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Apply product updates and deletions to the catalog, handling late and duplicate requests."""
    folder = resolve_output_folder(spark, out, "catalog_change_stream")
    inbox = Inbox(folder / "inbox", REQUESTS)
    requests, products, tokens = read_tables(
        spark, data_dir, REQUESTS, PRODUCTS, TOKENS
    )
    updater = CatalogUpdater(folder, products, tokens)
    deduplicated = inbox.rows().dropDuplicates(["request_id"])
    log_df = requests.filter(col("route").isin("product_update", "product_delete"))
    writer = build_foreach_batch_writer(folder, "catalog", deduplicated, updater.apply)
    replay_log(log_df, "request_id", inbox, [writer], deliveries)
    return updater.products().select(*PRODUCTS.key, *catalog.PATCH_FIELDS)


@resumable(REQUESTS, EVENTS, NEW_ORDER_EVENTS, TOKENS, ORDERS, HISTORY, PRODUCTS)
def order_flow_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    deliveries: int = DEFAULT_NUM_BATCHES,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Run the full streaming pipeline over the request and event logs, and summarise each order.

    If ``data_dir`` contains ``new_order_events``, those events advance the orders created by the
    requests.
    """
    folder = resolve_output_folder(spark, out, "order_flow_end_to_end")
    tables = read_tables(spark, data_dir, TOKENS, ORDERS, HISTORY, PRODUCTS)
    flow = OrderFlow(
        folder, *tables, LifecycleRules(cutoff=cutoff, source_prefix=source_prefix)
    )
    requests, bus_events = read_tables(spark, data_dir, REQUESTS, EVENTS)
    requests = requests.filter(col("route").isin(*flow.ROUTES))
    if Folder(spark, NEW_ORDER_EVENTS.path(data_dir)).exists():
        bus_events = bus_events.union(
            to_bus_events(NEW_ORDER_EVENTS.read(spark, data_dir))
        )
    ingestion_writers = flow.front_desk()
    fulfilment_writers = flow.back_office()
    arrival_times = requests.select("ts").union(bus_events.select("arrived_at"))
    for period in split_into_periods(arrival_times, "ts", deliveries):
        flow.requests.deliver_period(requests, "ts", period)
        flow.bus.deliver_period(bus_events, "arrived_at", period)
        run_until_caught_up(spark, ingestion_writers)
        flow.bus.mark_complete(period.end)
        run_until_caught_up(spark, fulfilment_writers)
    return flow.summary()
