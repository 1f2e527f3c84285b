"""Jobs that read, validate and repair the order state history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from comanda.periods import LOG_START_TIME
from comanda.sources.folders import resolve_output_folder
from comanda.sources.runs import resumable
from comanda.sources.tables import EMPLOYEES, HISTORY, ORDERS, read_tables
from comanda.transforms import history, process
from comanda.transforms.lifecycle import LifecycleRules


def ranked_store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row with its store and its ascending and descending rank within its order."""
    return history.rank_store_history(*read_tables(spark, data_dir, HISTORY, ORDERS))


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest history row for each order."""
    return history.get_latest_states(HISTORY.read(spark, data_dir))


@resumable(ORDERS, HISTORY)
def order_status_sync(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Sync each order's status with its history, write the orders, and return the changes."""
    orders_df, history_df = read_tables(spark, data_dir, ORDERS, HISTORY)
    folder = resolve_output_folder(spark, out, "order_status_sync")
    synced_df = folder.save_table(
        ORDERS, history.sync_order_status(orders_df, history_df)
    )
    return history.diff_order_status(orders_df, synced_df)


def close_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history with end times recomputed from the sequence of state changes."""
    return history.rebuild_intervals(HISTORY.read(spark, data_dir))


def stage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous stage timeline from each order's creation, and report unaccounted time."""
    return history.build_stage_timeline(*read_tables(spark, data_dir, ORDERS, HISTORY))


def stalled_orders(
    spark: SparkSession,
    data_dir: str,
    at: datetime = LOG_START_TIME,
    limit_seconds: int = LifecycleRules.timeout_seconds,
) -> DataFrame:
    """Find orders that exceeded a state's timeout but were never marked as failed."""
    history_df, orders_df = read_tables(spark, data_dir, HISTORY, ORDERS)
    return history.find_stalled_orders(history_df, orders_df, at, limit_seconds)


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's order funnel: the orders reaching each stage and the drop-off."""
    return process.compute_funnel(*read_tables(spark, data_dir, HISTORY, ORDERS))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each state transition."""
    return process.transitions(HISTORY.read(spark, data_dir))


def delivery_odds_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of eventual delivery by store and current order state."""
    return process.compute_delivery_probabilities(
        *read_tables(spark, data_dir, HISTORY, ORDERS)
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate failed orders and their lost value by store, stage and cause."""
    return process.aggregate_failures(*read_tables(spark, data_dir, HISTORY, ORDERS))


def store_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent orders per store and state, and when it occurred."""
    return process.compute_peak_load(*read_tables(spark, data_dir, HISTORY, ORDERS))


def employee_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's actions, orders and mean stage time, ranked within store and role."""
    return process.compute_workload(
        *read_tables(spark, data_dir, EMPLOYEES, HISTORY, ORDERS)
    )


def approx_dwell_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of dwell time in each state."""
    return process.estimate_dwell_percentiles(
        *read_tables(spark, data_dir, HISTORY, ORDERS)
    )
