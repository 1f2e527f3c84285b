"""Serve many pagination requests against one table in a single pass.

A request's filter values identify a result list, with null as a wildcard. The rows of each
requested list are numbered once, and pages are then joined to them by position. Cost scales with
the size of those lists plus the size of the pages, rather than with requests times rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
)

from comanda.functions.numbers import coalesce_zero, page_count
from comanda.operators.joins import skew_join
from comanda.operators.ordering import position, running_sum, with_window_measures
from comanda.session import materialize

DEFAULT_PAGE_SIZE = 10
MAX_PAGE_SIZE = 100


def resolve_page_size(size: Column) -> Column:
    """Return the requested page size, or the default if it is null or out of range."""
    return when(size.between(1, MAX_PAGE_SIZE), size).otherwise(DEFAULT_PAGE_SIZE)


def resolve_page_number(page: Column) -> Column:
    """Return the requested 0-based page number, or 0 if it is null or negative."""
    return greatest(page, lit(0))


def paginate_by_offset(
    requests: DataFrame,
    table: DataFrame,
    filters: Sequence[str],
    order: Sequence[str],
    label: Column,
) -> DataFrame:
    """Add ``items``, ``total_items`` and ``total_pages`` to requests with a ``page`` and ``size``.

    ``items`` holds the ``label`` of each row on the page. Requests with a null size are skipped
    and get nulls in the added columns.
    """
    requests = _with_list_key(requests, filters)
    list_rows = _match_rows_to_lists(
        table.withColumn("_label", label), requests, filters, [*order, "_label"]
    )
    list_rows = materialize(list_rows)
    totals = list_rows.groupBy("_list").agg(count("*").alias("total_items"))
    numbered_rows = with_window_measures(
        list_rows, ["_list"], order, _position=position()
    )

    has_size = col("size").isNotNull()
    offset_requests = skew_join(requests, totals, ["_list"], "left").withColumns(
        {
            "total_items": when(has_size, coalesce_zero("total_items")),
            "total_pages": page_count(coalesce_zero("total_items"), col("size")),
            "_skipped": col("page").cast("long") * col("size"),
        }
    )
    return _with_page_items(offset_requests, numbered_rows)


def paginate_by_keyset(
    requests: DataFrame, table: DataFrame, filters: Sequence[str], key: str
) -> DataFrame:
    """Add ``items``, the first ``size`` keys greater than each request's ``after`` cursor.

    Cursors are sorted together with the rows of their list, so a running row count gives each
    cursor's offset.
    """
    requests = _with_list_key(requests, filters)
    list_rows = _match_rows_to_lists(
        table.withColumn("_label", col(key)), requests, filters, ["_label"]
    )
    cursors = requests.select("_list", col("after").alias("_label")).dropna().distinct()
    rows_and_cursors = list_rows.withColumn("_is_cursor", lit(False)).unionByName(
        cursors.withColumn("_is_cursor", lit(True))
    )
    running_row_count = running_sum((~col("_is_cursor")).cast("int"))
    sort_columns = [struct("_label", "_is_cursor")]
    numbered_rows = with_window_measures(
        materialize(rows_and_cursors),
        ["_list"],
        sort_columns,
        _position=running_row_count,
    )
    numbered_rows = materialize(numbered_rows)

    cursor_offsets = numbered_rows.filter("_is_cursor").select(
        "_list", col("_label").alias("after"), col("_position").alias("_skipped")
    )
    offset_requests = skew_join(requests, cursor_offsets, ["_list", "after"], "left")
    return _with_page_items(offset_requests, numbered_rows.filter(~col("_is_cursor")))


def _build_list_key(values: Sequence[Column | str]) -> Column:
    return to_json(array(*values))


def _with_list_key(requests: DataFrame, filters: Sequence[str]) -> DataFrame:
    list_key = when(col("size").isNotNull(), _build_list_key(filters))
    return materialize(requests.withColumn("_list", list_key))


def _match_rows_to_lists(
    table: DataFrame,
    requests: DataFrame,
    filters: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return each row of ``table`` once for every requested list whose filters it matches."""
    for name in filters:
        value_and_wildcard = array_distinct(array(name, lit(None)))
        table = table.withColumn(f"_under_{name}", explode(value_and_wildcard))
    list_key = _build_list_key([f"_under_{name}" for name in filters])
    candidates = table.select(list_key.alias("_list"), *columns)
    requested_lists = requests.select("_list").distinct()
    return skew_join(
        candidates, requested_lists, ["_list"], "left_semi", salt_by=["_label"]
    )


def _with_page_items(offset_requests: DataFrame, numbered_rows: DataFrame) -> DataFrame:
    """Add ``items`` with up to ``size`` rows from offset ``_skipped``, building each page once."""
    page_keys = ["_list", "_skipped", "size"]
    positions = sequence(col("_skipped") + 1, col("_skipped") + col("size"))
    page_positions = (
        offset_requests.select(*page_keys)
        .dropna()
        .distinct()
        .withColumn("_position", explode(positions))
    )
    sorted_items = sort_array(collect_list(struct("_position", "_label")))
    pages = (
        page_positions.join(
            numbered_rows.select("_list", "_position", "_label"), ["_list", "_position"]
        )
        .groupBy(*page_keys)
        .agg(sorted_items["_label"].alias("items"))
    )
    items = when(col("size").isNotNull(), coalesce("items", array()))
    responses = skew_join(offset_requests, pages, page_keys, "left")
    return responses.withColumn("items", items).drop("_list", "_skipped")
