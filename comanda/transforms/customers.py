"""Customer analytics from orders: order history, retention, distinct counts and households."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
)

from comanda.functions import times
from comanda.functions.numbers import money_sum
from comanda.functions.text import trim_to_null
from comanda.operators.graph import connected_components
from comanda.operators.joins import skew_join
from comanda.operators.ordering import (
    group_size,
    nulls_last,
    position,
    with_window_measures,
)
from comanda.session import materialize
from comanda.transforms.history import parse_timestamps
from comanda.transforms.sales import parse_order_timestamps

# 2^13 buckets give a standard error of about 1.2% in a sketch of 8 KB.
HLL_PRECISION = 13


def filter_orders_with_customer(orders: DataFrame) -> DataFrame:
    """Return orders with a non-empty customer email, whether or not the customer is registered."""
    return orders.filter(col("correo") != "")


def number_customer_orders(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Number each registered customer's orders across all stores, oldest first."""
    output_cols = ["local_id", "pedido_id", "created_at", "costo", "estado"]
    numbered = with_window_measures(
        parse_timestamps(
            orders.select("correo", *output_cols).dropna(subset="correo"), "created_at"
        ),
        ["correo"],
        [*nulls_last(col("created_at")), "local_id", "pedido_id"],
        join_with=users.select("correo"),
        order_no=position(),
        total_orders=group_size(),
    )
    return numbered.select("correo", "order_no", "total_orders", *output_cols)


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by first order week."""
    active_weeks = (
        parse_order_timestamps(filter_orders_with_customer(orders))
        .groupBy("correo", times.utc_week("created_at").alias("week"))
        .agg(F.sum("costo").alias("spend"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("correo")))
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    cohorts = active_weeks.groupBy("cohort_week", week_no).agg(
        count("*").alias("active_customers"), money_sum("spend").alias("revenue")
    )
    # Every cohort member is active in the first week, so the weekly maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def estimate_distinct_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers by store and week; a null store or week marks a subtotal.

    One HyperLogLog sketch is built per store and week, and subtotals are unions of those sketches.
    """
    return (
        parse_order_timestamps(filter_orders_with_customer(orders))
        .groupBy("local_id", times.utc_week("created_at").alias("week"))
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("correo", HLL_PRECISION).alias("seen"),
        )
        .cube("local_id", "week")
        .agg(
            F.sum("orders").alias("total_pedidos"),
            hll_sketch_estimate(hll_union_agg("seen")).alias("customers"),
        )
    )


def group_households(orders: DataFrame) -> DataFrame:
    """Group customers into households: connected components of shared delivery addresses.

    A household is identified by its minimum email. Each customer is linked only to the minimum
    email at an address, which yields the same components as linking all its customers pairwise.
    """
    order_counts = materialize(
        filter_orders_with_customer(orders)
        .groupBy("correo", lower(trim_to_null(col("direccion"))).alias("address"))
        .count()
    )
    with_address = order_counts.dropna(subset="address")
    min_emails = with_address.groupBy("address").agg(F.min("correo").alias("b"))
    edges = skew_join(with_address, min_emails, ["address"]).select(
        col("correo").alias("a"), "b"
    )
    members = materialize(
        order_counts.groupBy("correo")
        .agg(F.sum("count").alias("orders"))
        .join(
            connected_components(edges).withColumnRenamed("node", "correo"),
            "correo",
            "left",
        )
        .withColumn("component", coalesce("component", "correo"))
    )
    totals = members.groupBy("component").agg(
        F.min("correo").alias("household"),
        count("*").alias("members"),
        F.sum("orders").alias("household_orders"),
    )
    return skew_join(members, totals, ["component"]).select(
        "correo", "household", "members", "household_orders"
    )
