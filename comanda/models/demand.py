"""Forecast daily orders per store.

A single store's daily counts are too noisy to model, but all stores follow the chain-wide pattern.
The forecast is therefore top-down: the chain's trend and day-of-week seasonality, multiplied by the
store's recent share of orders.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from comanda.functions import times
from comanda.functions.numbers import coalesce_zero
from comanda.session import materialize
from comanda.transforms.sales import parse_order_timestamps

# Half-life of the exponential decay used to weight historical orders.
HALF_LIFE_DAYS = 56


def forecast_demand(
    orders: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Forecast ``horizon_days`` days from ``start_date`` for every store with earlier orders.

    The result also includes actual order counts and a seasonal naive baseline that repeats the last
    observed week.
    """
    day = col("day")
    day_offset = datediff(times.utc_date("created_at"), lit(start_date))
    counts = materialize(
        parse_order_timestamps(orders)
        .groupBy("local_id", day_offset.alias("day"))
        .count()
    )
    history = counts.filter(day < 0)
    weighted_orders = F.sum(col("count") * _recency_weight(day))
    store_share = try_divide(weighted_orders, history.agg(weighted_orders).scalar())
    forecast = col("share") * _chain_forecast(history, day)

    def rename_counts(day_col: str, count_col: str) -> DataFrame:
        return counts.toDF("local_id", day_col, count_col)

    return (
        history.groupBy("local_id")
        .agg(coalesce_zero(store_share).alias("share"))
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .withColumn("last_known_day", day % 7 - 7)
        .join(rename_counts("day", "actual"), ["local_id", "day"], "left")
        .join(
            rename_counts("last_known_day", "baseline"),
            ["local_id", "last_known_day"],
            "left",
        )
        .select(
            "local_id",
            date_add(lit(start_date), day).alias("order_date"),
            coalesce_zero("actual").alias("actual_orders"),
            coalesce_zero("baseline").alias("baseline_orders"),
            forecast.alias("forecast_orders"),
        )
    )


def _chain_forecast(history: DataFrame, day: Column) -> Column:
    """Forecast chain-wide orders on ``day`` from the trend in weekly totals, split by weekday.

    Weeks are weighted by recency. A slope is fitted only with at least three complete weeks.
    """
    weekday, week = pmod(day, 7), floor(day / 7)
    weekly_counts = history.groupBy(week.alias("week")).agg(
        F.sum("count").alias("orders"),
        (count_distinct("day") == 7).alias("is_full"),
        *[
            F.sum(when(weekday == n, col("count"))).alias(f"weekday{n}")
            for n in range(7)
        ],
    )
    x = col("week").cast("double")
    y = col("orders")
    is_full = col("is_full")
    weight = _recency_weight(7 * x)

    def weighted_mean(value: Column, condition: Column = lit(True)) -> Column:
        return try_divide(
            F.sum(when(condition, weight * value)), F.sum(when(condition, weight))
        )

    mean_x = weighted_mean(x, is_full)
    mean_y = weighted_mean(y, is_full)
    slope_expr = when(
        count_if(is_full) >= 3,
        try_divide(
            weighted_mean(x * y, is_full) - mean_x * mean_y,
            weighted_mean(x * x, is_full) - mean_x**2,
        ),
    )
    intercept, slope, weekday_shares = weekly_counts.agg(
        coalesce(mean_y - slope_expr * mean_x, weighted_mean(y)),
        slope_expr,
        array(
            *[
                coalesce_zero(
                    try_divide(weighted_mean(col(f"weekday{n}")), weighted_mean(y))
                )
                for n in range(7)
            ]
        ),
    ).first()
    weekly_total = greatest((intercept or 0.0) + (slope or 0.0) * week, lit(0.0))
    return weekly_total * get(lit(weekday_shares), weekday)


def _recency_weight(day: Column) -> Column:
    """Return the exponential weight for ``day``, an offset from the forecast start date."""
    return F.pow(lit(0.5), -day / HALF_LIFE_DAYS)
