"""Joins that handle key skew on the left side."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from comanda.functions.rules import any_null, map_value
from comanda.session import get_shuffle_partitions

# Hot keys are detected from a 1-in-SAMPLE_EVERY sample and get one salt per ROWS_PER_SALT rows.
SAMPLE_EVERY = 64
ROWS_PER_SALT = 20_000

# Only the hottest keys are salted. Adaptive query execution (AQE) handles the rest.
MAX_SALTED_KEYS = 32


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
    spread_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Perform an inner or left equi-join that distributes hot keys in ``facts`` across tasks.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. That does not hold when ``lookup`` is aggregated by
    ``keys`` or the result is grouped by them. Adding the key hash to the join keys gives the join
    its own partitioning. Spark can still broadcast a small ``lookup``.

    If ``facts`` is cheap to sample, pass the columns that identify its rows as ``salt_by``. The
    hottest keys are then detected up front and salted, and their ``lookup`` rows are replicated for
    each salt. If many rows have a null join key, pass such columns as ``spread_nulls_by``: those
    rows never match, so they can go to any partition.
    """
    key_hash = xxhash64(*keys)
    fact_hash = lookup_hash = key_hash
    if salts_per_key := salt_by and _salts_per_key(facts, key_hash, salt_by):
        salt_count = coalesce(map_value(key_hash, salts_per_key), lit(1))
        fact_hash = key_hash.bitwiseXOR(pmod(F.hash(*salt_by), salt_count))
        lookup = lookup.withColumn(
            "_key_hash", explode(sequence(lit(0), salt_count - 1))
        )
        lookup_hash = key_hash.bitwiseXOR(col("_key_hash"))
    if spread_nulls_by:
        fact_hash = when(any_null(*keys), xxhash64(*spread_nulls_by)).otherwise(
            fact_hash
        )

    joined = facts.withColumn("_key_hash", fact_hash).join(
        lookup.withColumn("_key_hash", lookup_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def _salts_per_key(
    facts: DataFrame, key_hash: Column, id_cols: Sequence[str]
) -> dict[int, int]:
    """Map the hash of each hot key to the number of salts it needs."""
    hot_keys = (
        facts.filter(xxhash64(*id_cols) % SAMPLE_EVERY == 0)
        .groupBy(key_hash)
        .agg((count("*") * SAMPLE_EVERY).alias("rows"))
        .filter(col("rows") > ROWS_PER_SALT)
        .orderBy(desc("rows"))
        .take(MAX_SALTED_KEYS)
    )
    max_salts = 4 * get_shuffle_partitions(facts.sparkSession)
    return {
        key: min(math.ceil(row_count / ROWS_PER_SALT), max_salts)
        for key, row_count in hot_keys
    }
