"""Sales metrics computed from orders, order lines and the product catalog."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    grouping,
    inline,
    inline_outer,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    transform,
    unix_date,
    when,
)

from comanda.functions import times
from comanda.functions.numbers import MONEY_TOTAL, money_sum, coalesce_zero
from comanda.operators.joins import skew_join
from comanda.operators.keyed import lookup_join
from comanda.session import materialize, get_shuffle_partitions
from comanda.sources.tables import PRODUCTS
from comanda.transforms.history import filter_valid_timestamps
from comanda.vocabulary import DELIVERED


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse ``created_at`` as a timestamp, dropping orders where it cannot be parsed."""
    return filter_valid_timestamps(orders, "created_at")


def reprice_orders_from_catalog(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Recompute each order's total at its store's list prices and compare it to the stated total."""
    order_columns = ["local_id", "pedido_id", "line_count", "costo"]
    with_line_count = orders.withColumn(
        "line_count", coalesce_zero(array_size("productos"))
    )
    lines = with_line_count.select(*order_columns, inline_outer("productos"))
    totals = (
        lookup_join(lines, products, PRODUCTS.key, "precio", salt_by=["pedido_id"])
        .groupBy(*order_columns)
        .agg(
            count_if("found").alias("matched"),
            money_sum(col("precio") * col("cantidad")).alias("catalog_total"),
        )
    )
    return totals.select(
        "local_id",
        "pedido_id",
        "line_count",
        (col("line_count") - col("matched")).cast("int").alias("unmatched_lines"),
        "catalog_total",
        "costo",
        (col("costo") - col("catalog_total")).cast(MONEY_TOTAL).alias("difference"),
    )


def compute_daily_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate sales by store and UTC day, with rolling seven-day and cumulative revenue."""
    delivered_cost = when(col("estado") == DELIVERED, col("costo"))
    daily_sales = (
        parse_order_timestamps(orders)
        .groupBy("local_id", times.utc_date("created_at").alias("order_date"))
        .agg(
            count("*").alias("total_pedidos"),
            count_distinct("correo").alias("customers"),
            money_sum("costo").alias("revenue"),
            money_sum(delivered_cost).alias("delivered_revenue"),
        )
    )
    date_window = Window.partitionBy("local_id").orderBy(unix_date("order_date"))
    return daily_sales.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(date_window.rangeBetween(-6, 0)),
            "revenue_to_date": F.sum("revenue").over(date_window),
        }
    )


def compute_category_rollup(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate orders, units and list value by store and category, by each alone, and chain-wide.

    An order can span categories but not stores. Lines are therefore pre-aggregated per order, with
    and without their category. This makes every measure additive, so the subtotals can be computed
    from a small table.
    """
    lines = orders.select("local_id", "pedido_id", inline("productos")).filter(
        "cantidad >= 1"
    )
    order_key = ["local_id", "pedido_id"]
    catalog = products.select(*PRODUCTS.key, "categoria", "precio")
    order_totals = (
        skew_join(lines, catalog, PRODUCTS.key, salt_by=order_key)
        .groupingSets([[*order_key, "categoria"], order_key], *order_key, "categoria")
        .agg(
            (grouping("categoria") == 0).alias("by_category"),
            F.sum("cantidad").alias("units"),
            F.sum(col("precio") * col("cantidad")).alias("list_value"),
        )
    )
    category_key = ["by_category", "categoria"]
    measures = F.sum("units").alias("units"), money_sum("list_value").alias(
        "list_value"
    )
    rollup = (
        order_totals.groupBy("local_id", *category_key)
        .agg(count("*").alias("total_pedidos"), *measures)
        .groupingSets(
            [["local_id", *category_key], category_key], "local_id", *category_key
        )
        .agg(F.sum("total_pedidos").alias("total_pedidos"), *measures)
    )
    by_store = col("local_id").isNotNull()
    level = (
        when(by_store & col("by_category"), "store_category")
        .when(by_store, "store")
        .when(col("by_category"), "category")
        .otherwise("chain")
    )
    return rollup.select(
        level.alias("level"),
        "local_id",
        "categoria",
        "total_pedidos",
        "units",
        "list_value",
    )


def rank_best_sellers(orders: DataFrame, products: DataFrame, top_n: int) -> DataFrame:
    """Return each store's ``top_n`` products by units sold, with their share of its total units."""
    # Sorting an order's lines makes duplicate products adjacent, so orders are counted without a
    # distinct aggregate and only one row per product and task is shuffled.
    lines = orders.select(
        "local_id",
        sort_array(F.filter("productos", lambda line: line["cantidad"] >= 1)).alias(
            "lines"
        ),
    )
    flagged_lines = transform(
        "lines",
        lambda line, index: line.withField(
            "repeated",
            get("lines", index - 1)["producto_id"].eqNullSafe(line["producto_id"]),
        ),
    )
    product_sales = materialize(
        lines.select("local_id", inline(flagged_lines))
        .groupBy(*PRODUCTS.key)
        .agg(
            F.sum("cantidad").alias("units"),
            count_if(~col("repeated")).alias("total_pedidos"),
        )
        .join(products.select(*PRODUCTS.key, "nombre", "stock"), list(PRODUCTS.key))
    )
    store_units = product_sales.groupBy("local_id").agg(
        F.sum("units").alias("store_units")
    )
    rank = row_number().over(
        Window.partitionBy("local_id").orderBy(desc("units"), "producto_id")
    )
    return (
        product_sales.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(store_units, "local_id")
        .select(
            *PRODUCTS.key,
            "place",
            "nombre",
            "stock",
            "units",
            "total_pedidos",
            (col("units") / col("store_units")).alias("share"),
        )
    )


def estimate_frequent_products(orders: DataFrame, min_share: float) -> DataFrame:
    """Estimate which products appear on at least ``min_share`` of all order lines.

    Uses a frequent-items sketch sized to keep the count error below a fifth of that threshold.
    Sketches are merged in two stages, so no task receives one from every input partition.
    """
    max_items_tracked = lit(math.ceil(20 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    lines = orders.select(
        explode("productos.producto_id").alias("producto_id")
    ).dropna()
    bucket = spark_partition_id() % get_shuffle_partitions(orders.sparkSession)
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = (
        lines.withColumn("lane", bucket)
        .groupBy("lane")
        .agg(
            call_function(
                "approx_top_k_accumulate", "producto_id", max_items_tracked
            ).alias("sketch"),
            count("*").alias("lines"),
        )
        .groupBy(lit("chain"))
        .agg(
            call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
                "sketch"
            ),
            F.sum("lines").alias("total_lines"),
        )
    )
    estimates = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    top_products = merged.select(
        estimates.alias("producto_id", "estimated_lines"), "total_lines"
    )
    return top_products.filter(col("estimated_lines") >= col("total_lines") * min_share)
