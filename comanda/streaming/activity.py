"""Streaming aggregations over the event bus: incoming orders per store and staff work sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    session_window,
    when,
    window,
)

from comanda.functions.numbers import money_sum
from comanda.sources.tables import ORDERS
from comanda.streaming.feeds import Inbox
from comanda.transforms import events as bus
from comanda.vocabulary import REJECTED, STAFF_SOURCES, UNKNOWN


def set_aside(
    inbox: Inbox, unrouted_too: bool = False, source_prefix: str = ""
) -> DataFrame:
    """Return the deduplicated events that the streaming jobs exclude, each with its ``reason``."""
    reason = when(bus.is_late(), "late")
    if unrouted_too:
        reason = reason.when(~bus.is_routed(source_prefix), bus.route(source_prefix))
    return (
        inbox.rows()
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .dropDuplicates(["event_id"])
    )


def _deduplicate_events(inbox: Inbox, events_df: DataFrame) -> DataFrame:
    """Watermark and deduplicate ``events_df``. Heartbeat rows have a null ``event_id``."""
    watermarked_df = inbox.with_watermark(events_df, "ts", bus.MAX_DELAY_SECONDS)
    return watermarked_df.dropDuplicates(["event_id", "ts"])


def count_starts_per_window(
    inbox: Inbox,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
    source_prefix: str = "",
) -> DataFrame:
    """Count start events per order and sliding window, emitting each count as its window closes."""
    starts_df = inbox.rows().filter(
        ~bus.is_late() & (bus.route(source_prefix) == "start")
    )
    keyed_df = starts_df.select(
        "event_id",
        "ts",
        coalesce("local_id", lit(UNKNOWN)).alias("local_id"),
        col("order_id").alias("pedido_id"),
    )
    return (
        _deduplicate_events(inbox, keyed_df)
        .groupBy(*ORDERS.key, window("ts", window_duration, slide_duration))
        .agg(count("event_id").alias("starts"))
        .filter(col("starts") > 0)
        .select(*ORDERS.key, col("window.start").alias("window_start"), "starts")
    )


def aggregate_window_totals(
    window_counts_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Sum starts and order value per store and window for a ``count_starts_per_window`` batch.

    Joining here rather than in the stream means that a repeatedly started order is already
    aggregated to one row per window, and that ``orders_df`` only needs the orders in this batch.
    """
    costs_df = orders_df.select(*ORDERS.key, "costo")
    order_value = col("costo") * col("starts").cast("decimal(19,0)")
    return (
        window_counts_df.join(costs_df, list(ORDERS.key), "left")
        .groupBy("local_id", "window_start")
        .agg(
            F.sum("starts").alias("starts"), money_sum(order_value).alias("order_value")
        )
    )


def sessionize_actions(
    inbox: Inbox, gap_duration: str = "30 minutes", source_prefix: str = ""
) -> DataFrame:
    """Group each employee's actions into sessions, emitted after ``gap_duration`` of inactivity."""
    is_staff_action = bus.is_from_source(STAFF_SOURCES, source_prefix) & (
        col("empleado_id") != ""
    )
    actions_df = inbox.rows().filter(~bus.is_late() & is_staff_action)
    return (
        _deduplicate_events(
            inbox, actions_df.select("event_id", "ts", "empleado_id", "status")
        )
        .groupBy("empleado_id", session_window("ts", gap_duration))
        .agg(
            F.min("ts").alias("session_start"),
            F.max("ts").alias("session_end"),
            count("event_id").alias("actions"),
            count_if(col("status") == REJECTED).alias("rejections"),
        )
        .filter(col("actions") > 0)
        .drop("session_window")
    )
