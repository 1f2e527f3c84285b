"""Projection of columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but downstream filters and joins do not re-evaluate the expressions.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference, which could parse one JSON body a dozen times. Filters on generator output are not
    pushed down, while filters on the other columns still reach the scan.
    """
    column_struct = struct(*[column.alias(name) for name, column in columns.items()])
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, inline(array(column_struct)))
