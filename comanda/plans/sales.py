"""Sales and customer analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.sources.tables import ORDERS, PRODUCTS, USERS, read_tables
from comanda.transforms import baskets, customers, sales


def price_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each order from its store's catalog and compare the result with its stated total."""
    return sales.reprice_orders_from_catalog(
        *read_tables(spark, data_dir, ORDERS, PRODUCTS)
    )


def daily_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per store, with seven-day rolling and cumulative revenue."""
    return sales.compute_daily_revenue(ORDERS.read(spark, data_dir))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units and list-price sales by store and category, with all subtotals."""
    return sales.compute_category_rollup(
        *read_tables(spark, data_dir, ORDERS, PRODUCTS)
    )


def top_products_per_store(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return each store's best-selling products, with their share of store sales and stock level."""
    return sales.rank_best_sellers(
        *read_tables(spark, data_dir, ORDERS, PRODUCTS), top_n
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_pair_count: int = 3
) -> DataFrame:
    """Find product pairs frequently ordered together in each store, with confidence and lift."""
    return baskets.find_frequent_pairs(ORDERS.read(spark, data_dir), min_pair_count)


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent products in order lines across all stores, with approximate counts."""
    return sales.estimate_frequent_products(ORDERS.read(spark, data_dir), min_share)


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered customer's orders across all stores, numbered by creation time."""
    return customers.number_customer_orders(
        *read_tables(spark, data_dir, ORDERS, USERS)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and spend for each weekly cohort of new customers."""
    return customers.compute_cohort_retention(ORDERS.read(spark, data_dir))


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into households: connected components linked by shared delivery addresses."""
    return customers.group_households(ORDERS.read(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per store and week, per store, per week and overall."""
    return customers.estimate_distinct_customers(ORDERS.read(spark, data_dir))
