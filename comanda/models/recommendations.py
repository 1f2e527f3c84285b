"""Recommend products from each customer's purchase history and their stores' best sellers.

Delivery customers reorder their favourites and can only buy from the stores that serve them. A
product's score is the estimated probability that it is the customer's next purchase: their own
purchase frequency, smoothed toward the product's popularity at their stores.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
)

from comanda.functions import times
from comanda.functions.numbers import coalesce_zero
from comanda.operators.joins import skew_join
from comanda.session import materialize
from comanda.sources.tables import PRODUCTS
from comanda.transforms.customers import filter_orders_with_customer
from comanda.transforms.sales import parse_order_timestamps

# Weight of the store popularity prior, as an equivalent number of the customer's own purchases.
PRIOR_PURCHASES = 10

_PRODUCT = list(PRODUCTS.key)


def recommend(
    orders: DataFrame, products: DataFrame, cutoff: datetime, top_n: int
) -> DataFrame:
    """Return the ``top_n`` products for every customer with a purchase before ``cutoff``.

    Among products a customer has never bought, a store's best sellers score highest. Only those are
    added as candidates, which avoids joining each customer to the full catalog. If a customer's
    stores have sold too few products, chain-wide best sellers are used as a fallback with score 0.
    """
    order_lines = (
        parse_order_timestamps(filter_orders_with_customer(orders))
        .filter(col("created_at") < times.timestamp_literal(cutoff))
        .withColumn("producto_id", explode("productos.producto_id"))
    )
    purchases = materialize(
        skew_join(order_lines, products, _PRODUCT, "left_semi", salt_by=["pedido_id"])
        .groupBy("correo", *_PRODUCT)
        .agg(count("*").alias("bought"))
    )
    popularity = _compute_purchase_shares(
        purchases, _PRODUCT, within="local_id", name="product_share"
    )
    store_affinity = _compute_purchase_shares(
        purchases, ["correo", "local_id"], within="correo", name="store_share"
    )

    store_top_n = _top_n_per_group(popularity, "local_id", "bought", top_n).select(
        *_PRODUCT, "product_share"
    )
    repurchase_candidates = skew_join(
        purchases, popularity.select(*store_top_n.columns), _PRODUCT
    )
    customer_stores = store_affinity.select(
        "correo", "local_id", "store_share", "total"
    )
    prior = PRIOR_PURCHASES * col("store_share") * col("product_share")
    score = (coalesce_zero("bought") + prior) / (col("total") + PRIOR_PURCHASES)
    scored = (
        skew_join(repurchase_candidates, customer_stores, ["correo", "local_id"])
        .unionByName(
            skew_join(customer_stores, store_top_n, ["local_id"]),
            allowMissingColumns=True,
        )
        .select("correo", *_PRODUCT, score.alias("score"))
    )

    chain_top_n = popularity.orderBy(desc("bought"), *_PRODUCT).limit(top_n)
    fallback_products = chain_top_n.agg(collect_list(struct(*_PRODUCT))).scalar()
    stores_with_full_top_n = (
        store_top_n.groupBy("local_id").count().filter(col("count") == top_n)
    )
    fallbacks = skew_join(
        customer_stores, stores_with_full_top_n, ["local_id"], "left_anti"
    ).select("correo", fallback_products.alias("fillers"))
    candidates = (
        scored.unionByName(
            fallbacks.select("correo", inline("fillers"), lit(0.0).alias("score"))
        )
        .groupBy("correo", *_PRODUCT)
        .agg(F.max("score").alias("score"))
    )
    recommendations = _top_n_per_group(candidates, "correo", "score", top_n)
    return recommendations.select("correo", "place", *_PRODUCT, "score")


def _compute_purchase_shares(
    purchases: DataFrame, keys: Sequence[str], within: str, name: str
) -> DataFrame:
    """Sum purchases by ``keys``, adding the ``total`` per ``within`` and each row's share of it."""
    counts = purchases.groupBy(*keys).agg(F.sum("bought").alias("bought"))
    totals = counts.groupBy(within).agg(F.sum("bought").alias("total"))
    shares = skew_join(counts, totals, [within]).withColumn(
        name, col("bought") / col("total")
    )
    return materialize(shares)


def _top_n_per_group(
    df: DataFrame, group_col: str, order_col: str, n: int
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(desc(order_col), *_PRODUCT)
    )
    return df.withColumn("place", rank).filter(col("place") <= n)
