"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, count, lit, log1p, when

from comanda.functions import times
from comanda.functions.numbers import money_sum
from comanda.session import materialize, run_concurrently
from comanda.transforms.customers import filter_orders_with_customer
from comanda.transforms.sales import parse_order_timestamps

# K-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
KMEANS_RESTARTS = 3


def segment_customers(
    orders: DataFrame, as_of: datetime, num_segments: int
) -> DataFrame:
    """Return each customer's recency, frequency, spend and k-means segment at ``as_of``.

    Frequency and spend are long-tailed, so they are log-transformed. Segments are numbered by
    ascending spend to keep their IDs comparable across runs.
    """
    cutoff = times.timestamp_literal(as_of)
    customers = materialize(
        parse_order_timestamps(filter_orders_with_customer(orders))
        .filter(col("created_at") < cutoff)
        .groupBy("correo")
        .agg(
            times.whole_units_between(F.max("created_at"), cutoff, times.DAY).alias(
                "recency_days"
            ),
            count("*").alias("total_pedidos"),
            money_sum(when(col("costo") > 0, col("costo"))).alias("spend"),
        )
    )
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))

    raw_features = array(
        col("recency_days").cast("double"), log1p("total_pedidos"), log1p("spend")
    )
    features = customers.withColumn("raw", array_to_vector(raw_features))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
    features = scaler.fit(features).transform(features)
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(k=num_segments, maxIter=15, tol=2e-2, solver="row")
    fit_tasks = [
        partial(k_means.copy({k_means.seed: seed}).fit, features)
        for seed in range(KMEANS_RESTARTS)
    ]
    model = min(
        run_concurrently(orders.sparkSession, fit_tasks),
        key=lambda m: m.summary.trainingCost,
    )

    centroid_spend = [center[-1] for center in model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = array_position(lit(clusters_by_spend), col("prediction")) - 1
    return model.transform(features).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
