"""Incremental table updates from streaming micro-batches.

Each updater reads its tables as they were before the current batch and writes the result under the
batch id. This makes updates idempotent: a batch can safely be reapplied, in whole or in part.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, sha2
from pyspark.sql.types import StructType

from comanda.operators import keyed
from comanda.session import materialize, materialize_as_table, run_concurrently
from comanda.sources.folders import Folder
from comanda.sources.tables import HISTORY, ORDERS, PRODUCTS
from comanda.sources.upsert_table import UpsertTable
from comanda.streaming.activity import aggregate_window_totals
from comanda.transforms import catalog, lifecycle, stock
from comanda.transforms.requests import extract_bearer_token, get_quarantined_requests
from comanda.vocabulary import COOKED, DELIVERED


def _create_upsert_table(
    folder: Folder, keys: Sequence[str], schema_ddl: str
) -> UpsertTable:
    return UpsertTable(folder, keys, StructType.fromDDL(schema_ddl))


def _build_order_cost_index(folder: Folder, orders: DataFrame) -> UpsertTable:
    """Build a table of order totals that supports key lookups without a full scan."""
    costs = orders.select(*ORDERS.key, "costo")
    return UpsertTable.starting_from(costs, folder / "order_costs", ORDERS.key)


class TokenIndex:
    """An index of auth tokens for looking up a batch's callers without a full scan.

    It stores SHA-256 digests instead of raw tokens, so its contents cannot be used to authenticate.
    """

    def __init__(self, folder: Folder, tokens: DataFrame):
        digests = self._with_digest(tokens).drop("token")
        self.table = UpsertTable.starting_from(
            digests, folder / "token_digests", ["digest"]
        )

    def presented_in(self, requests: DataFrame) -> DataFrame:
        """Return the token records that match the bearer tokens in the headers of ``requests``."""
        request_tokens = self._with_digest(
            requests.select(extract_bearer_token().alias("token")).distinct()
        )
        return (
            self.table.read(request_tokens)
            .join(request_tokens, "digest")
            .drop("digest")
        )

    @staticmethod
    def _with_digest(df: DataFrame) -> DataFrame:
        return df.withColumn("digest", sha2("token", 256))


class OrderUpdater:
    """Applies lifecycle changes to the state history and to each order's status."""

    def __init__(
        self,
        folder: Folder,
        orders: DataFrame,
        history: DataFrame,
        placed_orders: UpsertTable | None = None,
    ):
        """Initialise the order, history and change tables.

        A change alone never creates an order. Orders in ``placed_orders`` are inserted on start.
        """
        self.placed = placed_orders
        init_table = UpsertTable.starting_from
        init_tasks = [
            partial(init_table, orders, folder / ORDERS.name, ORDERS.key),
            partial(
                init_table,
                history,
                folder / HISTORY.name,
                HISTORY.key,
                for_lookups=False,
            ),
        ]
        self.orders, self.history = run_concurrently(folder.spark, init_tasks)
        self.changes = _create_upsert_table(
            folder / "changes", ("pedido_id", "seq"), lifecycle.CHANGE_SCHEMA
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Record the changes and apply them to the history and order tables.

        The lookups need only one row per order, so they share one pass over the changes.
        """
        current_states = materialize_as_table(lifecycle.get_current_states(changes))
        tasks = [
            partial(self.changes.upsert, changes, batch_id),
            partial(self._extend_history, changes, current_states, batch_id),
            partial(self._update_status, current_states, batch_id),
        ]
        run_concurrently(changes.sparkSession, tasks)

    def _extend_history(
        self, changes: DataFrame, current_states: DataFrame, batch_id: int
    ) -> None:
        """Add a history row per change, and set the end time on each order's previous open row."""
        previous_keys = current_states.select(
            "pedido_id", (col("first_seq") - 1).alias("seq")
        )
        previous_keys = materialize_as_table(previous_keys.filter(col("seq") > 0))
        previous_changes = self.changes.read(previous_keys, before_batch=batch_id)
        self.history.upsert(
            lifecycle.to_history_rows(changes.unionByName(previous_changes)), batch_id
        )

    def _update_status(self, current_states: DataFrame, batch_id: int) -> None:
        status_updates = current_states.filter("moved").select(*ORDERS.key, "estado")
        existing = self.orders.read(status_updates, before_batch=batch_id)
        if self.placed is not None:
            existing = keyed.insert_if_absent(
                existing, self.placed.read(status_updates), ORDERS.key
            )
        self.orders.upsert(
            existing.drop("estado").join(status_updates, list(ORDERS.key)), batch_id
        )


class DashboardUpdater:
    """Maintains running order counts and delivered revenue per store."""

    _COLUMNS = (
        "local_id string, total_pedidos bigint, pendientes bigint, en_proceso bigint, "
        "entregados bigint, cancelados bigint, ingresos decimal(38,2)"
    )

    def __init__(self, folder: Folder, orders: DataFrame):
        self.costs = _build_order_cost_index(folder, orders)
        self.figures = _create_upsert_table(
            folder / "dashboard", ["local_id"], self._COLUMNS
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Add the batch's deltas to the running totals of the affected stores."""
        delivered_costs = self.costs.read(changes.filter(col("estado") == DELIVERED))
        deltas = lifecycle.compute_dashboard_deltas(changes, delivered_costs)
        previous_totals = self.figures.read(changes, before_batch=batch_id)
        sums = [F.sum(name).alias(name) for name in deltas.columns[1:]]
        self.figures.upsert(
            deltas.unionByName(previous_totals).groupBy("local_id").agg(*sums), batch_id
        )


class WindowUpdater:
    """Maintains each store's new order count and value for closed windows."""

    _COLUMNS = "local_id string, window_start timestamp, starts bigint, order_value decimal(38,2)"

    def __init__(self, folder: Folder, orders: DataFrame):
        self.costs = _build_order_cost_index(folder, orders)
        self.windows = _create_upsert_table(
            folder / "windows", ["local_id", "window_start"], self._COLUMNS
        )

    def apply(self, closed_windows: DataFrame, batch_id: int) -> None:
        """Upsert totals for newly closed windows. A window emits all its rows in one batch."""
        self.windows.upsert(
            aggregate_window_totals(closed_windows, self.costs.read(closed_windows)),
            batch_id,
        )


class StockUpdater:
    """Deducts each order's line items from stock when it finishes cooking."""

    _COLUMNS = (
        "local_id string, pedido_id string, line_no int, producto_id string, cantidad int, "
        "outcome string, stock_after int"
    )

    def __init__(self, folder: Folder, products: DataFrame, orders: UpsertTable):
        self.orders = orders
        self.products = UpsertTable.starting_from(
            products, folder / PRODUCTS.name, PRODUCTS.key
        )
        self.allocations = _create_upsert_table(
            folder / "allocations", (*ORDERS.key, "line_no"), self._COLUMNS
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Allocate stock to the batch's cooked orders.

        Batches are in event-time order, so allocation is FIFO across batches. The batch must
        already be applied to the orders table, as this reads the order versions it wrote.
        """
        cooked_changes = changes.filter(col("estado") == COOKED)
        cooked_times = cooked_changes.select(*ORDERS.key, col("ts").alias("cooked_at"))
        updated_orders = self.orders.read_versions().filter(col("batch") == batch_id)
        updated_orders = updated_orders.select(*ORDERS.key, "productos").dropDuplicates(
            list(ORDERS.key)
        )
        cooked_orders = materialize_as_table(
            updated_orders.join(cooked_times, list(ORDERS.key))
        )
        line_items = cooked_orders.select("local_id", inline("productos"))
        current_stock = materialize(
            self.products.read(line_items, before_batch=batch_id)
        )

        allocations = stock.allocations(cooked_orders, current_stock)
        self.allocations.upsert(allocations, batch_id)
        self.products.upsert(
            stock.compute_remaining_stock(current_stock, allocations), batch_id
        )


class CatalogUpdater:
    """Applies out-of-order updates and deletions to the product catalog.

    Each field records the request that last set it, so a late update cannot overwrite a newer
    value. Deleted products are kept as tombstones so that an update cannot restore them.
    """

    _FIELDS = (*catalog.PATCH_FIELDS, "deleted")

    def __init__(self, folder: Folder, products: DataFrame, tokens: DataFrame):
        self.folder = folder
        self.tokens = TokenIndex(folder, tokens)
        null_sort_key = lit(None).cast("struct<ts: timestamp, request_id: bigint>")
        unset_assignments = [
            keyed.assignment(name, col(name), lit(False)) for name in self._FIELDS
        ]
        initial_df = products.withColumns(
            {"deleted": lit(False), "turn": null_sort_key}
        ).select("*", *unset_assignments)
        self.table = UpsertTable.starting_from(
            initial_df.drop("turn"), folder / PRODUCTS.name, PRODUCTS.key
        )

    def products(self) -> DataFrame:
        """Return the current catalog, excluding deleted products."""
        return self.table.read().filter(~col("deleted")).select(*PRODUCTS.schema.names)

    def apply(self, requests: DataFrame, batch_id: int) -> None:
        """Merge the batch's accepted requests into the table, and quarantine the rejected ones."""
        patches = materialize_as_table(self._as_patches(requests))
        existing = materialize(self.table.read(patches, before_batch=batch_id))
        validated = keyed.validate_patches(existing, patches, PRODUCTS.key)
        is_accepted = col("outcome") == "updated"
        quarantine = self.folder / "quarantine" / f"batch={batch_id}"
        writes = [
            partial(
                quarantine.publish,
                get_quarantined_requests(validated, is_accepted).write.parquet,
            ),
            partial(
                self.table.upsert,
                self._merged(existing, validated.filter(is_accepted)),
                batch_id,
            ),
        ]
        run_concurrently(requests.sparkSession, writes)

    def _as_patches(self, requests: DataFrame) -> DataFrame:
        """Convert updates and deletions to patches. A deletion sets the ``deleted`` flag."""
        deleted_flag = keyed.assignment("deleted", lit(True), is_set=lit(True))
        tokens = materialize_as_table(self.tokens.presented_in(requests))
        deletions = catalog.parse_deletion_requests(requests, tokens).select(
            "*", deleted_flag
        )
        updates = catalog.parse_patch_requests(requests, tokens)
        return updates.unionByName(deletions, allowMissingColumns=True)

    def _merged(self, existing: DataFrame, patches: DataFrame) -> DataFrame:
        """Merge ``patches`` into ``existing``, keeping the latest assignment for each field."""
        candidates = existing.unionByName(patches, allowMissingColumns=True)
        latest = keyed.merge_patches(candidates, PRODUCTS.key, self._FIELDS)
        return (
            existing.select(*PRODUCTS.schema.names, "deleted")
            .join(latest, list(PRODUCTS.key))
            .withColumns({name: keyed.patched_value(name) for name in self._FIELDS})
        )
