"""Test helper for counting how many times a job reads its input rows."""

from __future__ import annotations

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf


def with_read_counter(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return ``df`` instrumented to increment ``read_counter`` each time a row is read."""

    def count_read() -> bool:
        read_counter.add(1)
        return True

    return df.filter(udf(count_read, "boolean").asNondeterministic()())
