"""Jobs that train a model on earlier orders and apply it to later ones."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from comanda.models.demand import forecast_demand
from comanda.models.order_outcomes import quote_lead_times, score_failure_risk
from comanda.models.recommendations import recommend
from comanda.models.segments import segment_customers
from comanda.periods import (
    FORECAST_START_DATE,
    HOLDOUT_START_TIME,
    LOG_START_TIME,
    PERIOD_END,
)
from comanda.sources.tables import HISTORY, ORDERS, PRODUCTS, read_tables


def lead_time_prediction(
    spark: SparkSession, data_dir: str, test_from: datetime = HOLDOUT_START_TIME
) -> DataFrame:
    """Return the predicted and actual lead time for each holdout order."""
    return quote_lead_times(*read_tables(spark, data_dir, ORDERS, HISTORY), test_from)


def order_failure_risk(
    spark: SparkSession, data_dir: str, test_from: datetime = HOLDOUT_START_TIME
) -> DataFrame:
    """Return the predicted failure probability and actual outcome for each holdout order."""
    return score_failure_risk(*read_tables(spark, data_dir, ORDERS, HISTORY), test_from)


def store_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FORECAST_START_DATE,
    days: int = 14,
) -> DataFrame:
    """Forecast daily orders per store, alongside actuals and a naive baseline."""
    return forecast_demand(ORDERS.read(spark, data_dir), first_day, days)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    before: datetime = LOG_START_TIME,
    top_n: int = 5,
) -> DataFrame:
    """Return the top product recommendations for each customer."""
    return recommend(*read_tables(spark, data_dir, ORDERS, PRODUCTS), before, top_n)


def customer_segments(
    spark: SparkSession, data_dir: str, at: datetime = PERIOD_END, num_segments: int = 5
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return segment_customers(ORDERS.read(spark, data_dir), at, num_segments)
