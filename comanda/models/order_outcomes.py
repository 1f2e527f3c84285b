"""Predict an order's lead time and failure risk at the time it is placed.

Both models are linear and use the same features: hour of day, order size and the store's historical
performance. To avoid data leakage, they use only information available at order time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    expm1,
    get,
    greatest,
    least,
    lit,
    log1p,
    when,
)

from comanda.functions import times
from comanda.functions.numbers import coalesce_zero
from comanda.operators.joins import skew_join
from comanda.session import materialize, materialize_as_table
from comanda.sources.tables import ORDERS
from comanda.transforms.reports import compute_lead_times
from comanda.transforms.sales import parse_order_timestamps
from comanda.vocabulary import FAILED, FINAL_STATES

# Longer lead times indicate logging errors rather than slow deliveries.
MAX_LEAD_MINUTES = 24 * 60

# Order size is encoded as threshold indicators, so outliers like catering orders don't skew the fit.
LINE_THRESHOLDS = (2, 3, 4, 5, 8)
UNIT_THRESHOLDS = (3, 5, 8, 12, 20)

# Pseudo-counts for smoothing each store's mean toward the global mean. Failures are rare, so a
# reliable failure rate takes more orders than a reliable lead time.
SPEED_PRIOR_ORDERS = 2
FAILURE_PRIOR_ORDERS = 30


def quote_lead_times(
    orders: DataFrame, history: DataFrame, test_start: datetime
) -> DataFrame:
    """Train on completed orders created before ``test_start`` and predict lead times for the rest.

    Store and rush-hour effects are multiplicative across all stages, so the label is log-transformed.
    """
    minutes = col("actual_minutes")
    completed = compute_lead_times(history, orders).select(
        *ORDERS.key, col("tiempo_total_minutos").alias("actual_minutes")
    )
    examples = materialize(
        _order_facts(orders, test_start)
        .join(completed.filter(minutes.between(0, MAX_LEAD_MINUTES)), list(ORDERS.key))
        .withColumn("label", log1p(minutes))
    )
    baseline, mean_label = (
        examples.filter("trains").agg(avg(minutes), avg("label")).first()
    )
    output_cols = [
        *ORDERS.key,
        minutes,
        lit(baseline).cast("double").alias("baseline_minutes"),
    ]
    if baseline is None:
        return examples.limit(0).select(
            *output_cols, col("label").alias("predicted_minutes")
        )

    examples = _with_features(examples, mean_label, SPEED_PRIOR_ORDERS)
    model = LinearRegression(regParam=1e-3, solver="normal").fit(
        examples.filter("trains")
    )
    predicted_minutes = greatest(
        least(expm1("prediction"), lit(MAX_LEAD_MINUTES)), lit(0.0)
    )
    scored = model.transform(examples.filter(~col("trains")))
    return scored.select(*output_cols, predicted_minutes.alias("predicted_minutes"))


def score_failure_risk(
    orders: DataFrame, history: DataFrame, test_start: datetime
) -> DataFrame:
    """Train on finished orders created before ``test_start`` and score the rest."""
    outcomes = (
        history.filter(col("estado").isin(*FINAL_STATES))
        .groupBy("pedido_id")
        .agg(bool_or(col("estado") == FAILED).alias("failed"))
    )
    examples = materialize(
        _order_facts(orders, test_start)
        .join(outcomes, "pedido_id")
        .withColumn("label", col("failed").cast("double"))
    )
    (failure_rate,) = examples.filter("trains").agg(avg("label")).first()
    if failure_rate is None:
        return examples.limit(0).select(
            *ORDERS.key, "failed", col("label").alias("risk")
        )

    examples = _with_features(examples, failure_rate, FAILURE_PRIOR_ORDERS)
    model = LogisticRegression(regParam=1e-2, maxIter=25, tol=1e-5).fit(
        examples.filter("trains")
    )
    scored = model.transform(examples.filter(~col("trains")))
    risk = coalesce(get(vector_to_array(col("probability")), 1), lit(0.0))
    return scored.select(*ORDERS.key, "failed", risk.alias("risk"))


def _order_facts(orders: DataFrame, test_start: datetime) -> DataFrame:
    units = aggregate(
        "productos.cantidad",
        lit(0).cast("long"),
        lambda total, quantity: total + greatest(quantity, lit(1)),
    )
    return parse_order_timestamps(orders).select(
        *ORDERS.key,
        (col("created_at") < times.timestamp_literal(test_start)).alias("trains"),
        times.utc_hour("created_at").alias("hour"),
        coalesce_zero(array_size("productos")).alias("lines"),
        coalesce_zero(units).alias("units"),
    )


def _with_features(
    examples: DataFrame, mean_label: float, prior_orders: int
) -> DataFrame:
    """Add the ``features`` vector column.

    Each store is target-encoded as the smoothed mean residual of its training labels from the global
    mean. The encoding is joined in, so model size is independent of the number of stores, and unseen
    stores default to the global mean. Training rows use leave-one-out encoding to avoid label leakage.
    """
    residual = when(col("trains"), col("label") - mean_label)
    store_stats = examples.groupBy("local_id").agg(
        coalesce_zero(F.sum(residual)).alias("store_excess"),
        count(residual).alias("store_orders"),
    )
    leave_one_out_count = col("store_orders") - col("trains").cast("int")
    features = [
        (col("store_excess") - coalesce_zero(residual))
        / (leave_one_out_count + prior_orders),
        *[col("hour") == hour for hour in range(24)],
        *[col("lines") >= threshold for threshold in LINE_THRESHOLDS],
        *[col("units") >= threshold for threshold in UNIT_THRESHOLDS],
    ]
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    with_store_stats = skew_join(
        examples, materialize_as_table(store_stats), ["local_id"]
    )
    return with_store_stats.withColumn("features", vector)
