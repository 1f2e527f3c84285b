"""Jobs that build the staff dashboard tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comanda.periods import PERIOD_END
from comanda.sources.tables import ORDERS, STORES, read_tables
from comanda.transforms import dashboards


def store_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and average order value per store, or zeros if no orders."""
    return dashboards.build_scorecard(*read_tables(spark, data_dir, STORES, ORDERS))


def order_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order KPIs per store and overall.

    The KPIs are order counts, delivered revenue, delivery rate and average order value.
    """
    return dashboards.compute_kpis(ORDERS.read(spark, data_dir))


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each store's orders across the seven dashboard states."""
    return dashboards.compute_state_shares(ORDERS.read(spark, data_dir))


def operational_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's shares of delivered, in-process, in-delivery and cancelled orders."""
    return dashboards.compute_operational_rates(ORDERS.read(spark, data_dir))


def order_board(
    spark: SparkSession, data_dir: str, state: str | None = None
) -> DataFrame:
    """Rank orders newest first, overall and within each state, optionally filtered by ``state``."""
    board = dashboards.build_order_board(ORDERS.read(spark, data_dir))
    return (
        board.filter(col("estado") == state).orderBy("place_in_state")
        if state
        else board
    )


def order_summaries(
    spark: SparkSession, data_dir: str, as_of: datetime = PERIOD_END
) -> DataFrame:
    """Format orders for display with a state label, formatted total, first line items and age."""
    return dashboards.summaries(ORDERS.read(spark, data_dir), as_of)
