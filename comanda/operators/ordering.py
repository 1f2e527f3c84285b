"""Skew-tolerant window functions: row numbers, running sums, lead and lag.

A Spark window sends each group to one task, which fails when one order, store or customer has a
third of all rows. ``with_window_measures`` computes the same values without that limit:

1. Sample the input to find groups that are too large for one task, and choose boundaries that
   split each of them into contiguous slices.
2. Evaluate the window within each slice.
3. Aggregate each slice to one summary row and use those to adjust for earlier and later slices.

Boundaries and summaries are broadcast. ``MAX_CUTS`` bounds their number regardless of input size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from comanda.functions.numbers import coalesce_zero
from comanda.operators.projection import with_columns_no_pushdown
from comanda.session import materialize, get_shuffle_partitions

# Session config: inputs with at most this many rows are too small to benefit from slicing.
SMALL_INPUT_SETTING = "spark.comanda.ordering.smallInputRows"
SMALL_INPUT_ROWS = 50_000

# Use many slices per shuffle partition so that hash partitioning distributes them evenly. A group
# is split when its estimated size is at least half a partition.
CUTS_PER_PARTITION = 16
MAX_CUTS = 65_536

# Expected sample size for an input at the small-input threshold. This sets the sampling rate.
_SMALL_INPUT_SAMPLE_SIZE = 500

# Slice ID for rows in groups that are not split.
_UNSPLIT_SLICE = -1

# Partitioning columns for the shuffle.
_SLICE_KEYS = ["_group_hash", "_slice"]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and combined across a group."""

    within: Callable[[WindowSpec], Column]
    """Computes the partial value within one slice."""
    summary: Column
    """The per-slice aggregate needed by the other slices."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes the other slices' contribution from the group's summaries, in slice order."""
    combine: Callable[[Column, Column], Column]
    """Merges ``within`` and ``across`` into the result. ``across`` is null for unsplit groups."""


def _frame_through_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _frame_unbounded(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(_frame_before_current(window))


def _sum_after(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(_frame_unbounded(window)) - F.sum(value).over(
        _frame_through_current(window)
    )


def _add(inside: Column, outside: Column) -> Column:
    return inside + coalesce_zero(outside)


def running_sum(value: Column | str) -> WindowMeasure:
    """Return the cumulative sum of ``value`` through the current row. It must be non-null."""
    return WindowMeasure(
        lambda w: F.sum(value).over(_frame_through_current(w)),
        F.sum(value),
        _sum_before,
        _add,
    )


def position() -> WindowMeasure:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return WindowMeasure(
        lambda w: row_number().over(w).cast("long"), count("*"), _sum_before, _add
    )


def reverse_row_number() -> WindowMeasure:
    """Return the 1-based row number counted from the end of the group."""
    return WindowMeasure(
        lambda w: _sum_after(lit(1), w) + 1, count("*"), _sum_after, _add
    )


def group_size() -> WindowMeasure:
    """Return the number of rows in the group."""
    return WindowMeasure(
        lambda w: count("*").over(_frame_unbounded(w)),
        count("*"),
        lambda size, w: F.sum(size).over(_frame_unbounded(w)) - size,
        _add,
    )


def lead_struct(*columns: Column | str) -> WindowMeasure:
    """Return a struct of ``columns`` from the next row, or null for the group's last row."""
    row = struct(*columns)
    return WindowMeasure(
        lambda w: lead(row).over(w),
        min_by(row, "_sort_key"),
        lambda first_row, w: lead(first_row).over(w),
        coalesce,
    )


def lag_struct(*columns: Column | str) -> WindowMeasure:
    """Return a struct of ``columns`` from the previous row, or null for the group's first row."""
    row = struct(*columns)
    return WindowMeasure(
        lambda w: lag(row).over(w),
        max_by(row, "_sort_key"),
        lambda last_row, w: lag(last_row).over(w),
        coalesce,
    )


def last_non_null(value: Column) -> WindowMeasure:
    """Forward-fill ``value`` with its last non-null value. Over a union, this is an as-of join."""
    return WindowMeasure(
        lambda w: last(value, ignorenulls=True).over(_frame_through_current(w)),
        max_by(value, when(value.isNotNull(), col("_sort_key"))),
        lambda last_value, w: last(last_value, ignorenulls=True).over(
            _frame_before_current(w)
        ),
        coalesce,
    )


def last_non_null_before(value: Column) -> WindowMeasure:
    """Return the last non-null ``value`` strictly before the current row."""
    return replace(
        last_non_null(value),
        within=lambda w: last(value, ignorenulls=True).over(_frame_before_current(w)),
    )


def nulls_last(value: Column) -> list[Column]:
    """Return sort expressions for ``value`` ascending, nulls last. Negate a number to descend."""
    return [value.isNull(), value]


@dataclass(frozen=True)
class RowSample:
    """A materialized sample used to estimate the row count and choose slice boundaries."""

    sample: DataFrame
    size: int
    is_small: bool


def sample_rows(df: DataFrame, row_id: Sequence[Column | str]) -> RowSample:
    """Sample ``df`` in one pass by hashing the ``row_id`` columns, which identify a row.

    Spark applies the sampling filter before it computes any derived column.
    """
    small_input_threshold = int(
        df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_ROWS))
    )
    sampling_interval = max(small_input_threshold // _SMALL_INPUT_SAMPLE_SIZE, 1)
    sampled = df.filter(xxhash64(*row_id) % sampling_interval == 0)
    sample = materialize(sampled.withColumn("_draw", F.hash(*row_id)))
    size = sample.count()
    return RowSample(
        sample, size, is_small=size * sampling_interval <= small_input_threshold
    )


def with_window_measures(
    df: DataFrame,
    partition_by: Sequence[str],
    order: Sequence[Column | str],
    row_sample: RowSample | None = None,
    join_with: DataFrame | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, computed per ``partition_by`` group in ascending ``order``.

    Nulls sort first and form their own group. If ``partition_by`` is empty, all rows are one group.
    ``order`` should end with a tiebreaker that is unique within each group.

    The input is read twice, once for sampling. Calls over the same rows can share a ``row_sample``
    taken from an upstream DataFrame, provided it has all the columns used here.

    ``join_with`` is inner-joined to the result on ``partition_by``. Its rows are replicated to each
    slice of their group, so the join is as balanced as the window and does not reshuffle ``df``.
    """
    sort_columns = [
        col(column) if isinstance(column, str) else column for column in order
    ]
    # Use a computed constant as the global group key: Spark joins on a literal with a nested loop.
    group_columns = partition_by or [xxhash64(sort_columns[-1]).bitwiseAND(0)]
    group_key = struct(*group_columns)
    sort_key = struct(
        *[column.alias(f"term{i}") for i, column in enumerate(sort_columns)]
    )
    keys = {"_group": group_key, "_sort_key": sort_key}
    boundaries = _compute_slice_boundaries(
        row_sample or sample_rows(df, [*partition_by, sort_columns[-1]]), keys
    )
    if boundaries is None:
        window = Window.partitionBy(*group_columns).orderBy(*sort_columns)
        result = df.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )
        return (
            result if join_with is None else result.join(join_with, list(partition_by))
        )

    # The summaries and the window share one shuffle. Block filter pushdown and column pruning
    # below it, or the two plans would differ and Spark would not reuse the exchange.
    shuffled = _assign_slices(df.withColumns(keys), boundaries).select(
        *df.columns, *_SLICE_KEYS
    )
    shuffled = _with_optimizer_barrier(shuffled.repartition(*_SLICE_KEYS), df.columns)
    offsets = _compute_slice_offsets(
        _with_optimizer_barrier(shuffled, _SLICE_KEYS).withColumns(keys), measures
    )

    window = Window.partitionBy(*_SLICE_KEYS, *partition_by).orderBy(*sort_columns)
    measure_columns = [
        measure.combine(measure.within(window), col(f"_outside_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    result = shuffled.join(broadcast(offsets), "_slice", "left")
    result = result.select(*df.columns, *measure_columns, *_SLICE_KEYS)
    if join_with is not None:
        replicated = _replicate_across_slices(
            join_with.dropna(subset=partition_by).withColumn("_group", group_key),
            boundaries,
        )
        # A plain equality would become a join key and trigger another shuffle.
        same_group = array_contains(array("_group"), group_key)
        result = (
            result.join(replicated.drop(*partition_by), _SLICE_KEYS)
            .filter(same_group)
            .drop("_group")
        )
    return result.drop(*_SLICE_KEYS)


def _with_optimizer_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return with_columns_no_pushdown(df, **{name: col(name) for name in columns})


def _sample_size(spark: SparkSession) -> int:
    return min(CUTS_PER_PARTITION * get_shuffle_partitions(spark), MAX_CUTS // 2)


def _compute_slice_boundaries(
    row_sample: RowSample, keys: Mapping[str, Column]
) -> DataFrame | None:
    """Return sorted boundaries (``_cuts``) per oversized ``_group``, or None if there are none."""
    if row_sample.is_small:
        return None
    target_size = _sample_size(row_sample.sample.sparkSession)
    # Materialize the boundaries so that retried tasks see the same values.
    boundaries = materialize(
        row_sample.sample.filter(
            col("_draw") % math.ceil(row_sample.size / target_size) == 0
        )
        .withColumns(dict(keys))
        .limit(2 * target_size - 1)
        .groupBy("_group")
        .agg(sort_array(collect_list("_sort_key")).alias("_cuts"))
        .filter(F.size("_cuts") >= CUTS_PER_PARTITION // 2)
        .withColumn("_first_slice", monotonically_increasing_id() * MAX_CUTS)
    )
    return None if boundaries.isEmpty() else boundaries


def _assign_slices(keyed_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add a ``_slice`` ID that increases with sort order and is unique across split groups."""
    joined = keyed_df.join(broadcast(boundaries), "_group", "left").withColumn(
        "_passed", lit(0)
    )
    slice_index = col("_passed")
    # Binary search for the number of boundaries at or before the row, one projection per bit.
    for bit in reversed(
        range((2 * _sample_size(keyed_df.sparkSession) - 1).bit_length())
    ):
        reaches_boundary = get("_cuts", slice_index + (2**bit - 1)) <= col("_sort_key")
        joined = joined.withColumn(
            "_passed", slice_index + when(reaches_boundary, 2**bit).otherwise(0)
        )
    slice_id = coalesce(col("_first_slice") + slice_index, lit(_UNSPLIT_SLICE))
    return with_columns_no_pushdown(
        joined, _slice=slice_id, _group_hash=F.hash("_group")
    )


def _replicate_across_slices(keyed_df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Replicate each row once for every ``_slice`` of its group."""
    first_slice = col("_first_slice")
    slice_ranges = boundaries.select(
        "_group", first_slice, (first_slice + F.size("_cuts")).alias("_last_slice")
    )
    slice_ids = coalesce(
        sequence(first_slice, "_last_slice"), array(lit(_UNSPLIT_SLICE))
    )
    return keyed_df.join(broadcast(slice_ranges), "_group", "left").select(
        *keyed_df.columns,
        explode(slice_ids).alias("_slice"),
        F.hash("_group").alias("_group_hash"),
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """Return one row per slice with each measure's contribution from the group's other slices."""
    summaries = (
        sliced_df.filter(col("_slice") != _UNSPLIT_SLICE)
        .groupBy("_slice", "_group")
        .agg(*[measure.summary.alias(name) for name, measure in measures.items()])
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    offset_columns = [
        measure.across(col(name), window).alias(f"_outside_{name}")
        for name, measure in measures.items()
    ]
    return summaries.select("_slice", *offset_columns)
