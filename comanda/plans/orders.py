"""Jobs that ingest orders and track them through their lifecycle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from comanda.operators.keyed import insert_if_absent
from comanda.periods import PERIOD_END
from comanda.plans.ledger import write_decisions
from comanda.sources.folders import resolve_output_folder
from comanda.sources.runs import resumable
from comanda.sources.tables import (
    EVENTS,
    HISTORY,
    ORDERS,
    PRODUCTS,
    REQUESTS,
    TOKENS,
    read_tables,
)
from comanda.transforms import catalog, lifecycle, orders, stock
from comanda.transforms.lifecycle import LifecycleRules


@resumable(REQUESTS, TOKENS, ORDERS)
def order_intake(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write orders and creation events for valid order requests, and quarantine the rest."""
    folder = resolve_output_folder(spark, out, "order_intake")
    requests, tokens, existing_orders = read_tables(
        spark, data_dir, REQUESTS, TOKENS, ORDERS
    )
    decision_log = write_decisions(
        folder, orders.evaluate_new_orders(requests, tokens), "created"
    )
    new_orders = orders.to_order_rows(decision_log.decisions)
    folder.save_table(ORDERS, insert_if_absent(existing_orders, new_orders, ORDERS.key))
    (folder / "events").save(orders.build_creation_events(new_orders))
    return decision_log.outcomes("bad_line_no", *orders.NEW_ORDER_COLUMNS)


def order_created_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's creation event, keeping only the name and quantity of its line items."""
    return orders.build_creation_events(ORDERS.read(spark, data_dir))


def order_status_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each logged status request. Only the order's owner can see its state."""
    return orders.build_status_responses(
        *read_tables(spark, data_dir, REQUESTS, TOKENS, ORDERS)
    )


def reprice_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each new order's stated total against the prices in effect at request time."""
    requests, tokens, products = read_tables(
        spark, data_dir, REQUESTS, TOKENS, PRODUCTS
    )
    prices = catalog.collect_price_points(
        products, catalog.evaluate_patches(requests, tokens, products)
    )
    return orders.reprice_orders(orders.evaluate_new_orders(requests, tokens), prices)


@resumable(EVENTS)
def order_lifecycle_replay(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    timeout_seconds: int | None = LifecycleRules.timeout_seconds,
    max_retries: int = LifecycleRules.max_retries,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Replay all order events, including late arrivals, and write one row per state change.

    The output matches the live tracker's table schema, so it can replace it to backfill missed events.
    """
    rules = LifecycleRules(timeout_seconds, max_retries, cutoff, source_prefix)
    state_changes = lifecycle.replay(EVENTS.read(spark, data_dir), rules)
    return (
        resolve_output_folder(spark, out, "order_lifecycle_replay") / "changes"
    ).save(state_changes)


def order_retries(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Count kitchen and delivery rejections per rejected order, and flag exhausted retries."""
    rules = LifecycleRules(cutoff=cutoff, source_prefix=source_prefix)
    return lifecycle.find_retried_orders(
        lifecycle.replay(EVENTS.read(spark, data_dir), rules)
    )


def order_timeouts(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Find orders that timed out, and when the expected action eventually occurred."""
    rules = LifecycleRules(cutoff=cutoff, source_prefix=source_prefix)
    return lifecycle.find_timed_out_orders(EVENTS.read(spark, data_dir), rules)


def late_event_corrections(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Find orders that the live tracker recorded incorrectly because of late-arriving events."""
    rules = LifecycleRules(cutoff=cutoff, source_prefix=source_prefix)
    return lifecycle.find_corrected_orders(EVENTS.read(spark, data_dir), rules)


@resumable(EVENTS)
def fulfilment_report_from_events(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Build and write the state history from raw events, then aggregate outcomes by store."""
    folder = resolve_output_folder(spark, out, "fulfilment_report_from_events")
    rules = LifecycleRules(cutoff=cutoff, source_prefix=source_prefix)
    state_changes = (folder / "changes").save(
        lifecycle.replay(EVENTS.read(spark, data_dir), rules)
    )
    history = folder.save_table(HISTORY, lifecycle.to_history_rows(state_changes))
    return lifecycle.aggregate_outcomes_by_store(state_changes, history)


@resumable(HISTORY, ORDERS, PRODUCTS)
def allocate_stock(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Allocate stock to cooked order lines while enough is available, and write the remaining stock."""
    folder = resolve_output_folder(spark, out, "allocate_stock")
    history, existing_orders, products = read_tables(
        spark, data_dir, HISTORY, ORDERS, PRODUCTS
    )
    allocations = stock.allocations(
        stock.get_cooked_orders(history, existing_orders), products
    )
    allocations = (folder / "allocations").save(allocations)
    folder.save_table(PRODUCTS, stock.compute_remaining_stock(products, allocations))
    return allocations


def stock_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with insufficient stock for the cooked orders, and the sales at risk."""
    history, existing_orders, products = read_tables(
        spark, data_dir, HISTORY, ORDERS, PRODUCTS
    )
    allocations = stock.allocations(
        stock.get_cooked_orders(history, existing_orders), products
    )
    return stock.compute_shortages(allocations, products)
