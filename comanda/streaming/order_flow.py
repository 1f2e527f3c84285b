"""The end-to-end streaming pipeline, from customer request to final notification.

The event bus connects two stages. Ingestion (``front_desk``) validates requests and publishes their
events. Fulfilment (``back_office``) consumes the bus and updates orders, history, stock, work
queues and the outbox.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when
from pyspark.sql.streaming import DataStreamWriter

from comanda.functions.text import stable_uuid
from comanda.session import materialize, materialize_as_table, run_concurrently
from comanda.sources.folders import Folder
from comanda.sources.tables import EVENTS, ORDERS, REQUESTS
from comanda.sources.upsert_table import UpsertTable
from comanda.streaming import activity
from comanda.streaming.feeds import (
    Inbox,
    build_append_writer,
    build_foreach_batch_writer,
)
from comanda.streaming.keepers import OrderUpdater, StockUpdater, TokenIndex
from comanda.streaming.tracker import track_orders
from comanda.transforms import events, lifecycle
from comanda.transforms.lifecycle import LifecycleRules
from comanda.transforms.orders import to_order_rows, evaluate_new_orders
from comanda.transforms.requests import get_quarantined_requests
from comanda.vocabulary import START_SOURCE, START_TYPE

# Events derived from requests use the request id with the sign bit flipped. This preserves their
# ordering and avoids collisions with ids issued by the bus.
_SIGN_BIT = -(2**63)

# New-order events have their own id sequence, so the next bit is flipped to avoid collisions.
_NEW_ORDER_BIT = 2**62


def to_bus_events(new_order_events: DataFrame) -> DataFrame:
    """Convert new-order events to the bus schema, deriving ``order_id`` from ``request_id``."""
    request_id = col("request_id")
    return new_order_events.withColumns(
        {
            "event_id": col("event_id").bitwiseXOR(_NEW_ORDER_BIT),
            "order_id": when(
                request_id.isNotNull(), stable_uuid(ORDERS.name, request_id)
            ),
            "local_id": lit(None).cast("string"),
        }
    ).select(*EVENTS.schema.names)


class OrderFlow:
    """The inboxes, tables and queries of the streaming pipeline, stored under one folder."""

    ROUTES = ("order_create", *events.ACTION_ROUTES)

    def __init__(
        self,
        folder: Folder,
        tokens: DataFrame,
        orders: DataFrame,
        history: DataFrame,
        products: DataFrame,
        rules: LifecycleRules,
    ):
        self.folder = folder
        self.tokens = TokenIndex(folder, tokens)
        self.rules = rules
        self.requests = Inbox(folder / "requests", REQUESTS)
        self.bus = Inbox(folder / "bus", EVENTS)

        self.placed = UpsertTable(folder / "placed", ORDERS.key, ORDERS.schema)
        self.book = OrderUpdater(folder, orders, history, self.placed)
        self.stock = StockUpdater(folder, products, self.book.orders)
        empty_changes = folder.spark.createDataFrame([], lifecycle.CHANGE_SCHEMA)
        work_items = lifecycle.work_items(empty_changes)
        notifications = lifecycle.build_notices(empty_changes)
        self.queues = UpsertTable(
            folder / "queues", ("pedido_id", "seq"), work_items.schema
        )
        self.outbox = UpsertTable(
            folder / "outbox", ("pedido_id",), notifications.schema
        )

    def front_desk(self) -> list[DataStreamWriter]:
        """Build the writer that ingests requests. Drain it before advancing the bus clock."""
        supported_requests = self.requests.rows().filter(
            col("route").isin(*self.ROUTES)
        )
        deduplicated = supported_requests.dropDuplicates(["request_id"])
        return [
            build_foreach_batch_writer(
                self.folder, "front_desk", deduplicated, self._accept
            )
        ]

    def back_office(self) -> list[DataStreamWriter]:
        """Build the writers that consume bus events and update the tables."""
        prefix = self.rules.source_prefix
        excluded_events = activity.set_aside(
            self.bus, unrouted_too=True, source_prefix=prefix
        )
        return [
            track_orders(self.bus, self.rules, self.folder, self._fulfil),
            build_append_writer(self.folder, "set_aside", excluded_events),
        ]

    def _accept(self, requests: DataFrame, batch_id: int) -> None:
        tokens = materialize_as_table(self.tokens.presented_in(requests))
        orders = materialize(evaluate_new_orders(requests, tokens))
        self.placed.upsert(to_order_rows(orders), batch_id)

        start_events = orders.select(
            "request_id",
            "turn.ts",
            "outcome",
            lit(
                events.qualify_source_name(START_SOURCE, self.rules.source_prefix)
            ).alias("source"),
            lit(START_TYPE).alias("event_type"),
            col("pedido_id").alias("order_id"),
            "local_id",
            "body",
        )
        actions = events.evaluate_actions(requests, self.rules.source_prefix)
        validated = start_events.unionByName(actions, allowMissingColumns=True)
        validated = validated.withColumn("turn", struct("ts", "request_id"))
        is_accepted = col("outcome").isin("created", "published")
        bus_events = validated.filter(is_accepted).withColumns(
            {
                "event_id": col("request_id").bitwiseXOR(_SIGN_BIT),
                "arrived_at": col("ts"),
            }
        )
        quarantine = self.folder / "quarantine" / f"batch={batch_id}"
        writes = [
            partial(
                quarantine.publish,
                get_quarantined_requests(validated, is_accepted).write.parquet,
            ),
            partial(self.bus.deliver, f"front-desk-{batch_id}", bus_events),
        ]
        run_concurrently(requests.sparkSession, writes)

    def _fulfil(self, changes: DataFrame, batch_id: int) -> None:
        self.book.apply(changes, batch_id)
        downstream_tasks = [
            partial(self.stock.apply, changes, batch_id),
            partial(self.queues.upsert, lifecycle.work_items(changes), batch_id),
            partial(self.outbox.upsert, lifecycle.build_notices(changes), batch_id),
        ]
        run_concurrently(changes.sparkSession, downstream_tasks)

    def summary(self) -> DataFrame:
        """Return one summary row per tracked order, joined from the pipeline's output tables.

        Changes, placed orders, work items and notifications are append-only, so they do not need
        deduplicating to the latest version.
        """
        join_keys = list(ORDERS.key)
        summary_df = (
            self.book.changes.read_versions()
            .groupBy(*join_keys)
            .agg(
                F.min("ts").alias("started_at"),
                max_by("estado", "seq").alias("estado"),
                F.max("retry_count").alias("retry_count"),
                count("*").alias("changes"),
            )
        )
        is_accepted = col("outcome") == "accepted"
        detail_dfs = [
            self.placed.read_versions().select(
                *join_keys, lit(True).alias("from_request")
            ),
            self.book.orders.read_columns("estado").withColumnRenamed(
                "estado", "stored_estado"
            ),
            self.queues.read_versions()
            .groupBy(*join_keys)
            .agg(count("*").alias("work_items")),
            self.stock.allocations.read_columns("outcome")
            .groupBy(*join_keys)
            .agg(
                count_if(is_accepted).alias("lines_served"),
                count_if(~is_accepted).alias("lines_unserved"),
            ),
        ]
        for detail_df in detail_dfs:
            summary_df = summary_df.join(detail_df, join_keys, "left")
        notification_type = col("event_type").alias("notice")
        notifications = self.outbox.read_versions().select(
            "pedido_id", notification_type
        )
        return summary_df.join(notifications, "pedido_id", "left").fillna(
            {"from_request": False, "lines_served": 0, "lines_unserved": 0}
        )
