"""Tests comparing the generic operators with native Spark operations and Python loops."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    explode,
    lag,
    last,
    lead,
    lit,
    nullif,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from comanda.operators import joins, ordering
from comanda.operators.allocation import allocate_fifo
from comanda.operators.graph import connected_components
from comanda.operators.joins import skew_join
from comanda.session import overridden
from comanda.sources.tables import ORDERS
from comanda.transforms.baskets import find_frequent_pairs
from tests.support.compare import assert_same_rows, select_columns
from tests.support.datasets import write_dataset

# Disable broadcast joins and AQE so that only the operator under test can mitigate skew.
NO_OPTIMIZATION_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame whose keys are one third 0, one third null and one third uniform."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500 + 1)
    return spark.range(0, 9000, numPartitions=8).select(
        "id",
        key.alias("key"),
        nullif(pmod(F.hash("id"), 5), lit(0)).alias("coarse"),
        when(col("id") % 701 == 0, col("id")).alias("rare"),
    )


def largest_partition_share(df):
    sizes = Counter(
        select_columns(df.select("*", spark_partition_id().alias("part")), "part")
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("by", [["key"], []])
def test_sliced_window_measures_match_native_window(skewed, always_sliced, by):
    result_df = ordering.with_window_measures(
        skewed,
        by,
        [*ordering.nulls_last(col("coarse")), "id"],
        number=ordering.position(),
        from_end=ordering.reverse_row_number(),
        size=ordering.group_size(),
        total=ordering.running_sum("id"),
        after=ordering.lead_struct("id", "rare"),
        before=ordering.lag_struct("id", "rare"),
        known=ordering.last_non_null(col("rare")),
    )
    window = Window.partitionBy(*by).orderBy(asc_nulls_last("coarse"), "id")
    size = F.count("*").over(Window.partitionBy(*by))
    expected_columns = {
        "number": row_number().over(window),
        "from_end": size - row_number().over(window) + 1,
        "size": size,
        "total": F.sum("id").over(window),
        "after": lead(struct("id", "rare")).over(window),
        "before": lag(struct("id", "rare")).over(window),
        "known": last("rare", ignorenulls=True).over(window),
    }
    assert (
        result_df.orderBy("id").collect()
        == skewed.withColumns(expected_columns).orderBy("id").collect()
    )


def test_window_measures_with_join_spread_hot_key_across_partitions(
    spark, skewed, always_sliced
):
    lookup_df = spark.range(501).select(
        col("id").alias("key"), explode(lit(["a", "b"]))
    )
    with overridden(spark, NO_OPTIMIZATION_CONF):
        joined_df = ordering.with_window_measures(
            skewed, ["key"], ["id"], join_with=lookup_df, number=ordering.position()
        )
        assert largest_partition_share(joined_df) < 0.1
    numbered_df = skewed.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(joined_df, numbered_df.join(lookup_df, "key"))


def test_skew_join_splits_hot_key_unlike_native_join(spark, skewed):
    key_counts_df = skewed.groupBy("key").count()
    conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf):
        assert largest_partition_share(skewed.join(key_counts_df, "key", "left")) > 0.33
        assert (
            largest_partition_share(skew_join(skewed, key_counts_df, ["key"], "left"))
            < 0.1
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_spreads_hot_keys_and_matches_native_join(
    spark, skewed, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    lookup_df = spark.range(0, 500, 2).select(
        col("id").alias("key"), explode(lit(["a", "b"]))
    )
    with overridden(spark, NO_OPTIMIZATION_CONF):
        salted_df = skew_join(skewed, lookup_df, ["key"], how, salt_by=["id"])
        assert largest_partition_share(salted_df) < 0.15
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(10_000), 1500)
    groups = [nodes[:600], nodes[600:602], nodes[602:]]
    edges = [
        *pairwise(groups[0]),
        *pairwise(groups[1]),
        *[(groups[2][0], node) for node in groups[2]],
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert sorted(nodes for (nodes,) in select_columns(members_df, "nodes")) == sorted(
        map(sorted, groups)
    )


def test_allocate_fifo_matches_sequential_allocation(spark):
    rng = random.Random(0)
    queues = [
        (5, [4, 3, 1]),
        (-2, [0, 1]),
        (
            64,
            [
                amount
                for large_amount in range(64, 0, -1)
                for amount in (1, large_amount)
            ],
        ),
    ]
    queues += [(rng.randrange(100), rng.choices(range(60), k=30)) for _ in range(200)]
    demands, expected_rows = [], []
    for key, (opening_balance, amounts) in enumerate(queues):
        balance = opening_balance
        for position, amount in enumerate(amounts):
            granted = amount <= balance or amount == 0
            balance -= amount * granted
            demands.append((key, position, amount, opening_balance))
            expected_rows.append((key, position, granted, balance))

    allocated_df = allocate_fifo(
        spark.createDataFrame(demands, "key int, turn int, amount int, balance long"),
        ["key"],
    )
    assert (
        sorted(select_columns(allocated_df, "key", "turn", "granted", "balance_after"))
        == expected_rows
    )


def count_product_pairs(spark, data_dir, baskets):
    orders = [
        {
            "local_id": "L",
            "pedido_id": str(order_id),
            "productos": [{"producto_id": str(product_id)} for product_id in basket],
        }
        for order_id, basket in enumerate(baskets)
    ]
    pairs_df = find_frequent_pairs(
        ORDERS.read(spark, write_dataset(data_dir, pedidos=orders).path), min_together=3
    )
    return {
        (a, b): count
        for a, b, count in select_columns(
            pairs_df, "product_a", "product_b", "together"
        )
    }


def test_frequent_pairs_match_brute_force_for_mixed_basket_sizes(spark, tmp_path):
    rng = random.Random(0)
    baskets = [
        rng.sample(range(150), size) for size in [2, 5, 30, 33, 33, 64, 65, 90] * 3
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(map(str, basket)), 2)
    )
    assert count_product_pairs(spark, tmp_path, baskets) == {
        pair: count for pair, count in counts.items() if count >= 3
    }


def test_frequent_pairs_avoid_exploding_large_baskets(spark, tmp_path):
    """The two large baskets must be probed, as exploding them yields 800 million distinct pairs."""
    products = range(40_000)
    baskets = [products, products, *zip(products[::2], products[1::2])]
    assert Counter(count_product_pairs(spark, tmp_path, baskets).values()) == {
        3: 20_000
    }
