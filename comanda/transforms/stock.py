"""Stock allocation: each line of a cooked order is deducted from store stock if enough remains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, posexplode, struct, when

from comanda.functions.numbers import MONEY_TOTAL, coalesce_zero
from comanda.functions.rules import first_matching_rule
from comanda.operators.allocation import allocate_fifo
from comanda.operators.keyed import lookup_join
from comanda.sources.tables import PRODUCTS
from comanda.transforms.history import entries
from comanda.vocabulary import COOKED


def get_cooked_orders(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders the kitchen completed, with the earliest completion time as ``cooked_at``."""
    completions = entries(history.filter(col("estado") == COOKED))
    first_completions = completions.groupBy("pedido_id").agg(
        F.min("hora_inicio").alias("cooked_at")
    )
    return orders.join(first_completions, "pedido_id")


def allocations(cooked_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Allocate stock to order lines in FIFO order, returning each outcome and the stock left."""
    lines = cooked_orders.select(
        "*", posexplode("productos").alias("line_no", "line")
    ).select(
        "local_id",
        "line.producto_id",
        coalesce("line.cantidad", lit(1)).alias("cantidad"),
        struct("cooked_at", "pedido_id", "line_no").alias("turn"),
    )
    demands = lookup_join(
        lines, products, PRODUCTS.key, "stock", salt_by=["turn.pedido_id"]
    ).select(
        *lines.columns,
        "found",
        greatest("cantidad", lit(0)).alias("amount"),
        coalesce_zero("stock").cast("long").alias("balance"),
    )
    outcome = first_matching_rule(
        {
            "unknown_product": ~col("found"),
            "bad_quantity": col("cantidad") < 1,
            "accepted": col("granted"),
        },
        "refused",
    )
    return allocate_fifo(demands, PRODUCTS.key).select(
        "local_id",
        "turn.pedido_id",
        "turn.line_no",
        "producto_id",
        "cantidad",
        outcome.alias("outcome"),
        when(col("found"), col("balance_after")).cast("int").alias("stock_after"),
    )


def compute_remaining_stock(
    products: DataFrame, line_allocations: DataFrame
) -> DataFrame:
    """Deduct accepted lines from the stock in ``products``, leaving other products unchanged."""
    accepted = line_allocations.filter(col("outcome") == "accepted")
    remaining_stock = accepted.groupBy(*PRODUCTS.key).agg(
        F.min("stock_after").alias("stock_left")
    )
    return (
        products.join(remaining_stock, list(PRODUCTS.key), "left")
        .withColumn("stock", coalesce("stock_left", "stock"))
        .select(*products.columns)
    )


def compute_shortages(line_allocations: DataFrame, products: DataFrame) -> DataFrame:
    """Return served units, refused units and lost list value for each product with a shortage."""

    def sum_units(outcome: str) -> Column:
        return coalesce_zero(F.sum(when(col("outcome") == outcome, col("cantidad"))))

    lost_value = (coalesce_zero("precio") * col("refused_units")).cast(MONEY_TOTAL)
    return (
        line_allocations.groupBy(*PRODUCTS.key)
        .agg(
            sum_units("accepted").alias("served_units"),
            sum_units("refused").alias("refused_units"),
        )
        .filter(col("refused_units") > 0)
        .join(products, list(PRODUCTS.key))
        .select(
            *PRODUCTS.key,
            "nombre",
            "stock",
            "served_units",
            "refused_units",
            lost_value.alias("lost_value"),
        )
    )
