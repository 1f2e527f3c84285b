"""FIFO allocation of a balance, where a rejected demand does not block later, smaller ones.

The rule is sequential: with a balance of 5 and demands of 4, 3 and 1, the first and third are
granted. Processing each key sequentially would put all demands for a hot key in one task, so the
allocation is computed with running sums instead.

A demand is small if it is at most half the balance. The pivot is the first large demand that fits
or the first small one that does not. Before the pivot, all small demands are granted and all large
ones rejected, so a running sum of the small demands gives the exact result. Either kind of pivot
leaves less than half the balance, so a 32-bit balance needs at most 32 passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, nullif, struct, when

from comanda.operators.joins import skew_join
from comanda.operators.ordering import running_sum, with_window_measures
from comanda.session import materialize, materialize_as_table


def allocate_fifo(demands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Allocate each key's balance in ``turn`` order, adding ``granted`` and ``balance_after``.

    Every demand must have a non-negative ``amount`` and its key's opening ``balance``.
    """
    resolved = []
    pending = materialize(demands)
    while not resolved or not pending.isEmpty():
        pass_result = _run_allocation_pass(pending, keys)
        resolved.append(pass_result.filter(col("granted").isNotNull()))
        pending = (
            pass_result.filter(col("granted").isNull())
            .withColumn("balance", col("balance_after"))
            .select(*demands.columns)
        )
    return reduce(DataFrame.union, resolved).drop("balance")


def _run_allocation_pass(pending: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run one allocation pass.

    Unresolved demands have a null ``granted``, and their ``balance_after`` is the opening balance
    for the next pass.
    """
    amount = col("amount")
    balance = col("balance")
    is_small = amount <= greatest(balance, lit(0)) / 2
    small_amount = when(is_small, amount).otherwise(0)
    available = balance - col("small_total") + small_amount
    granted = (amount <= available) | (amount == 0)
    tentative = materialize(
        with_window_measures(
            pending, keys, ["turn"], small_total=running_sum(small_amount)
        ).select(
            *pending.columns,
            granted.alias("granted"),
            when(granted, available - amount)
            .otherwise(available)
            .alias("balance_after"),
        )
    )

    pivot_candidate = when(is_small != col("granted"), struct("turn", "balance_after"))
    pivots = tentative.groupBy(*keys).agg(
        F.min(pivot_candidate).alias("point"),
        F.min(nullif(amount, lit(0))).alias("smallest"),
    )
    is_after_pivot = col("turn") > col("point.turn")
    # Once the smallest non-zero demand exceeds the balance, the key needs no further passes.
    is_exhausted = col("point.balance_after") < col("smallest")
    return materialize_as_table(
        skew_join(tentative, pivots.dropna(subset="point"), keys, "left").select(
            *pending.columns,
            when(is_after_pivot, when(is_exhausted, amount == 0))
            .otherwise(col("granted"))
            .alias("granted"),
            when(is_after_pivot, col("point.balance_after"))
            .otherwise(col("balance_after"))
            .alias("balance_after"),
        )
    )
