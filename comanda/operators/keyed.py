"""Batch inserts, patches (partial updates) and deletes against a keyed table.

Each change has a unique sequence value, ``turn``, and a rejection reason, ``refusal``, which is
null unless the change itself is invalid. Validation replaces ``refusal`` with an ``outcome``.
Conflicts are resolved by aggregating over ``turn``, so hot keys are reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    when,
)

from comanda.functions.rules import any_null, first_matching_rule, holds
from comanda.operators.joins import skew_join
from comanda.session import materialize

# Maximum number of 64-bit words in a Bloom filter, regardless of the number of keys.
SIEVE_WORDS = 1 << 19


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *columns: Column | str,
    salt_by: Sequence[str] = (),
    spread_nulls_by: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``columns`` from ``table`` on ``keys`` and add a ``found`` match flag."""
    lookup_df = table.select(*keys, *columns, lit(True).alias("found"))
    return skew_join(df, lookup_df, keys, "left", salt_by, spread_nulls_by).fillna(
        False, "found"
    )


def with_winning_sequence(
    changes: DataFrame, keys: Sequence[str], competes: Column
) -> DataFrame:
    """Add ``winning_turn``, the earliest ``turn`` per key among changes matching ``competes``."""
    changes = materialize(changes)
    winners = (
        changes.filter(competes).groupBy(*keys).agg(F.min("turn").alias("winning_turn"))
    )
    return skew_join(changes, winners, keys, "left", spread_nulls_by=["turn"])


def _resolve_outcome(
    changes: DataFrame, columns: Sequence[str], verdict: Column
) -> DataFrame:
    """Select ``columns``, coalescing ``refusal`` and ``verdict`` into ``outcome``."""
    resolved = changes.withColumn("refusal", coalesce("refusal", verdict))
    return resolved.select(*columns).withColumnRenamed("refusal", "outcome")


def validate_inserts(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Classify each insert not already rejected as exists, duplicate or created."""
    is_new = col("refusal").isNull() & ~col("found")
    sequenced = with_winning_sequence(lookup_join(changes, table, keys), keys, is_new)
    outcome = first_matching_rule(
        {"exists": col("found"), "duplicate": col("turn") > col("winning_turn")},
        "created",
    )
    return _resolve_outcome(sequenced, changes.columns, outcome)


def insert_if_absent(
    table: DataFrame, inserts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the ``inserts`` whose key is not in ``table``, filling missing columns with null."""
    common_columns = [name for name in table.columns if name in inserts.columns]
    new_rows = inserts.select(*common_columns).join(
        table.select(*keys), list(keys), "left_anti"
    )
    return table.unionByName(new_rows, allowMissingColumns=True)


def validate_deletions(
    table: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    permitted: Column | None = None,
) -> DataFrame:
    """Classify each deletion not already rejected as missing_key, not_found, forbidden or deleted.

    ``permitted`` may reference columns of the stored row. The first permitted change per key
    deletes the row and is returned with its column values. Later changes are not_found.
    """
    permitted = lit(True) if permitted is None else holds(permitted)
    value_columns = [name for name in table.columns if name not in keys]
    is_eligible = col("refusal").isNull() & col("found") & permitted
    sequenced = with_winning_sequence(
        lookup_join(changes, table, keys, *value_columns), keys, is_eligible
    )
    outcome = first_matching_rule(
        {
            "missing_key": any_null(*keys),
            "not_found": ~col("found") | (col("turn") > col("winning_turn")),
            "forbidden": ~permitted,
        },
        "deleted",
    )
    is_deleted = col("outcome") == "deleted"
    return _resolve_outcome(
        sequenced, [*changes.columns, *value_columns], outcome
    ).withColumns({name: when(is_deleted, col(name)) for name in value_columns})


def with_keys(table: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``table`` to ``keys_df``. ``table`` is not shuffled if ``keys_df`` is small."""
    return table.join(keys_df.select(*keys).distinct(), list(keys), "left_semi").select(
        *table.columns
    )


def build_key_bloom_filter(keys_df: DataFrame, key_hash: Column) -> DataFrame:
    """Build a broadcastable Bloom filter table over the 64-bit ``key_hash`` of ``keys_df``."""
    word_index, mask = _bloom_word_and_mask(key_hash)
    return materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )


def apply_bloom_filter(
    table: DataFrame, bloom_filter: DataFrame, key_hash: Column
) -> DataFrame:
    """Filter ``table`` by ``bloom_filter`` without a shuffle. False positives are possible."""
    word_index, mask = _bloom_word_and_mask(key_hash)
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return table.join(broadcast(bloom_filter), might_contain, "left_semi")


def _bloom_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the two bits it sets."""
    bit_offsets = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46)
    ]
    first_bit, second_bit = [
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    ]
    return pmod(key_hash, lit(SIEVE_WORDS)), first_bit.bitwiseOR(second_bit)


def delete_by_keys(
    table: DataFrame, removed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``table`` whose key is not in ``removed``."""
    return table.join(removed.select(*keys), list(keys), "left_anti").select(
        *table.columns
    )


def assignment(field: str, value: Column, is_set: Column) -> Column:
    """Build a patch's ``set_<field>`` column, non-null whenever the field is set, even to null."""
    return when(is_set, struct("turn", value.alias("value"))).alias(f"set_{field}")


def validate_patches(
    table: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Classify each patch not already rejected as not_found or updated."""
    outcome = when(col("found"), "updated").otherwise("not_found")
    return _resolve_outcome(lookup_join(changes, table, keys), changes.columns, outcome)


def merge_patches(
    patches: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Merge patches into one per key, keeping the latest assignment of each field."""
    latest_assignments = [
        F.max(f"set_{field}").alias(f"set_{field}") for field in fields
    ]
    return patches.groupBy(*keys).agg(*latest_assignments)


def patched_value(field: str) -> Column:
    """Return the value of ``field`` after applying its ``set_<field>`` column."""
    change = col(f"set_{field}")
    return when(change.isNotNull(), change["value"]).otherwise(col(field))


def apply_patches(
    table: DataFrame, patches: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return ``table`` with all ``patches`` applied."""
    return (
        table.join(merge_patches(patches, keys, fields), list(keys), "left")
        .withColumns({field: patched_value(field) for field in fields})
        .select(*table.columns)
    )


def with_patch_counts(
    table: DataFrame, patches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each row's patch count (``patches_applied``) and latest patch turn (``last_turn``)."""
    counts = patches.groupBy(*keys).agg(
        count("*").alias("patches_applied"), F.max("turn").alias("last_turn")
    )
    return table.join(counts, list(keys), "left").fillna(0, "patches_applied")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version: Column | str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version``."""
    value_struct = struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(max_by(value_struct, version).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)
