"""Market-basket analysis: which products a store's customers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
)

from comanda.operators.joins import skew_join
from comanda.session import materialize, materialize_as_table, get_shuffle_partitions

# Baskets with more distinct products than this are large: their pairs are pruned where possible,
# and the remaining pairs are counted across several tasks.
LARGE_BASKET_THRESHOLD = 32

_PRODUCT_KEY = ["local_id", "producto_id"]
_PAIR_KEY = ["local_id", "product_a", "product_b"]


def find_frequent_pairs(orders: DataFrame, min_together: int) -> DataFrame:
    """Return pairs in at least ``min_together`` of a store's baskets, with confidence and lift.

    Counts are exact, but candidate generation avoids enumerating every pair in every basket:

    * Products in fewer than ``min_together`` baskets are pruned, as they form no frequent pair.
    * Each product defers its ``min_together - 1`` largest baskets above the size threshold. All
      products rank baskets in the same order, so a frequent pair still co-occurs in a basket that
      neither deferred. Deferred baskets are then only probed for candidates (prefix filtering).
    * Baskets with the same products are deduplicated and expanded once, weighted by their count.
    """
    items = _explode_basket_items(orders)
    support = materialize_as_table(
        items.groupBy(*_PRODUCT_KEY).agg(
            count("*").alias("baskets"), count_if(col("item_no") == 0).alias("opened")
        )
    )
    frequent = support.filter(col("baskets") >= min_together)
    items = skew_join(
        items.drop("item_no"), frequent, _PRODUCT_KEY, "left_semi", ["pedido_id"]
    )

    large_basket_items = _flag_large_basket_items(items, set_aside=min_together - 1)
    candidate_items = items.filter(
        col("basket_size") <= LARGE_BASKET_THRESHOLD
    ).unionByName(large_basket_items.filter(~col("set_aside")).drop("set_aside"))
    candidates = materialize(_count_pairs(candidate_items))
    pairs = (
        candidates.unionByName(
            _find_deferred_cooccurrences(candidates, large_basket_items)
        )
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("together").alias("together"))
    )
    return _with_confidence_and_lift(
        pairs.filter(col("together") >= min_together), support
    )


def _explode_basket_items(orders: DataFrame) -> DataFrame:
    """Return one row per order and distinct product."""
    products = array_distinct(array_compact("productos.producto_id"))
    baskets = orders.withColumn("products", products).withColumn(
        "basket_size", size("products")
    )
    items = posexplode("products").alias("item_no", "producto_id")
    return baskets.select("local_id", "pedido_id", "basket_size", items)


def _with_confidence_and_lift(pairs: DataFrame, support: DataFrame) -> DataFrame:
    """Add confidence and lift.

    ``opened`` counts the baskets where a product comes first, so it sums to a store's basket count.
    """
    for side in "ab":
        side_support = support.drop("opened").toDF(
            "local_id", f"product_{side}", f"baskets_{side}"
        )
        pairs = skew_join(pairs, side_support, ["local_id", f"product_{side}"])
    store_baskets = support.groupBy("local_id").agg(
        F.sum("opened").alias("store_baskets")
    )
    confidence = col("together") / col("baskets_a")
    return skew_join(pairs, store_baskets, ["local_id"]).select(
        *_PAIR_KEY,
        "together",
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        (confidence * col("store_baskets") / col("baskets_b")).alias("lift"),
    )


def _flag_large_basket_items(items: DataFrame, set_aside: int) -> DataFrame:
    """Return large-basket items, flagging each product's ``set_aside`` largest as deferred."""
    large_items = items.filter(col("basket_size") > LARGE_BASKET_THRESHOLD)
    largest_first = Window.partitionBy(*_PRODUCT_KEY).orderBy(
        desc("basket_size"), "pedido_id"
    )
    ranked = large_items.withColumn("rank", row_number().over(largest_first))
    joined = large_items.join(
        ranked.filter(col("rank") <= set_aside), large_items.columns, "left"
    )
    is_deferred = col("rank").isNotNull().alias("set_aside")
    return materialize_as_table(joined.select(*large_items.columns, is_deferred))


def _count_pairs(items: DataFrame) -> DataFrame:
    """Count the baskets containing each product pair, expanding large baskets in blocks."""
    distinct_baskets = (
        items.groupBy("local_id", "pedido_id")
        .agg(sort_array(collect_list("producto_id")).alias("products"))
        .filter(size("products") > 1)
        .groupBy("local_id", "products")
        .count()
    )
    block_starts = sequence(lit(1), size("products") - 1, lit(LARGE_BASKET_THRESHOLD))
    blocks = (
        distinct_baskets.withColumn("start", explode(block_starts))
        .select(
            "local_id",
            "count",
            F.slice("products", "start", size("products")).alias("rest"),
        )
        .repartition(get_shuffle_partitions(items.sparkSession), "local_id", "rest")
    )
    left_items = posexplode(F.slice("rest", 1, LARGE_BASKET_THRESHOLD)).alias(
        "index", "product_a"
    )
    right_items = F.slice("rest", col("index") + 2, size("rest"))
    return (
        blocks.select("*", left_items)
        .select(
            "local_id", "count", "product_a", explode(right_items).alias("product_b")
        )
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("count").alias("together"))
    )


def _find_deferred_cooccurrences(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket that either product deferred."""
    both_directions = array(
        struct(
            col("product_a").alias("producto_id"), col("product_b").alias("partner")
        ),
        struct(
            col("product_b").alias("producto_id"), col("product_a").alias("partner")
        ),
    )
    probes = skew_join(
        candidates.select(*_PAIR_KEY, inline(both_directions)),
        large_basket_items.filter("set_aside").select(*_PRODUCT_KEY, "pedido_id"),
        _PRODUCT_KEY,
    )
    partner_items = large_basket_items.withColumnRenamed("producto_id", "partner")
    # A basket deferred by both products matches twice, so count it only for the lower product ID.
    should_count = ~col("set_aside") | (col("producto_id") < col("partner"))
    return (
        skew_join(probes, partner_items, ["local_id", "pedido_id", "partner"])
        .filter(should_count)
        .select(*_PAIR_KEY, lit(1).alias("together"))
    )
