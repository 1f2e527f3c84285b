"""Split arbitrarily large JSON arrays into small ones without loading a whole array in one task.

Whether a comma separates two top-level elements depends on the parser state at that position:
whether it is inside a string, and the nesting depth. Each block of text is therefore scanned twice,
starting outside and inside a string. Running sums over the block summaries then determine which
scan applies.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    expr,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    struct,
    substr,
    substring,
    when,
)

from comanda.functions.numbers import coalesce_zero
from comanda.session import materialize

FRAGMENTS_PER_BLOCK = 512

_SUMMARY_TYPE = "array<struct<quotes: long, rise: long, comma_depth: long, commas: long, cut: long>>"
_BRACKET_DEPTH_DELTA = np.array(
    [(chr(code) in "[{") - (chr(code) in "]}") for code in range(256)], "i1"
)


def split_json_arrays(fragments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split JSON arrays into chunks, returned as ``(*keys, first, is_whole, content)``.

    ``content`` is the chunk's JSON text and ``first`` is the index of its first element.

    For each key, the input document is the ``text`` of its ``fragments``, concatenated in ``range``
    and ``place`` order and truncated to ``size`` bytes. No fragment may end inside an escape
    sequence. The document is a valid JSON array if and only if all its chunks are, and no chunk is
    empty unless ``is_whole`` is true.
    """
    keys = list(keys)
    summarize_udf = arrow_udf(_summarize_blocks, _SUMMARY_TYPE)
    blocks = materialize(
        fragments.withColumn(
            "block", struct("range", expr(f"place div {FRAGMENTS_PER_BLOCK}"))
        )
        .groupBy(*keys, "size", "block")
        .agg(_concat_ordered("text", "place").cast("binary").alias("text"))
        .withColumns({"length": length("text"), "summaries": summarize_udf("text")})
    )

    text = substring("text", 1, col("room"))
    split_offset = col("cut")
    before_split = concat(substring(text, 1, split_offset), lit(b"]"))
    after_split = concat(lit(b"["), substr(text, split_offset + 2))
    pieces = array(
        struct(
            col("continues").alias("first"), coalesce(before_split, text).alias("piece")
        ),
        struct(col("opens").alias("first"), after_split.alias("piece")),
    )
    return (
        blocks.join(_cuts(blocks, keys), [*keys, "block"])
        .select(*keys, "block", "is_whole", inline(pieces))
        .dropna(subset="first")
        .groupBy(*keys, "first", "is_whole")
        .agg(
            make_valid_utf8(_concat_ordered("piece", "block").cast("string")).alias(
                "content"
            )
        )
    )


def _concat_ordered(column: str, order: str) -> Column:
    return expr(f"listagg({column}) WITHIN GROUP (ORDER BY {order})")


def _cuts(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Compute each block's split offset ``cut``, which is null if the block is not split.

    ``continues`` and ``opens`` identify the chunks before and after the split by the index of their
    first element.
    """
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(value: Column | str) -> Column:
        return coalesce_zero(F.sum(value).over(preceding_window))

    summaries = col("summaries")
    scan = col("scan")
    has_top_level_comma = sum_preceding(scan["rise"]) + scan["comma_depth"] == 1
    truncated_length = least(col("size") - sum_preceding("length"), col("length"))
    return (
        blocks.withColumn(
            "scan", summaries[(sum_preceding(summaries[0]["quotes"]) % 2).cast("int")]
        )
        .withColumn("scan", when(has_top_level_comma, scan))
        .withColumn("opens", when(scan.isNotNull(), sum_preceding(scan["commas"]) + 1))
        .select(
            *keys,
            "block",
            truncated_length.cast("int").alias("room"),
            scan["cut"].cast("int").alias("cut"),
            coalesce_zero(F.max("opens").over(preceding_window)).alias("continues"),
            "opens",
            (count("opens").over(key_window) == 0).alias("is_whole"),
        )
    )


def _summarize_blocks(blocks: pa.Array) -> pa.Array:
    """Return two summaries per block, assuming it starts outside and inside a string respectively."""
    field_names = ("quotes", "rise", "comma_depth", "commas", "cut")
    rows = [
        [_scan_block(block, False), _scan_block(block, True)]
        for block in blocks.to_pylist()
    ]
    return pa.array(rows, pa.list_(pa.struct(dict.fromkeys(field_names, pa.int64()))))


def _scan_block(block: bytes, in_string: bool) -> dict[str, int]:
    """Return a block's unescaped quote count and net change in nesting depth.

    If it has commas outside strings, also return the depth, count and first offset of the
    outermost ones.
    """
    data = np.frombuffer(re.sub(rb"(?s)\\.", b"__", block), np.uint8)
    is_quote = data == ord('"')
    outside_string = np.logical_xor.accumulate(is_quote) == in_string
    depth_deltas = _BRACKET_DEPTH_DELTA[data] * outside_string
    summary = {"quotes": int(is_quote.sum()), "rise": int(depth_deltas.sum())}
    if len(comma_offsets := np.flatnonzero(outside_string & (data == ord(",")))):
        depths = np.cumsum(depth_deltas, dtype=np.int32)[comma_offsets]
        outermost = comma_offsets[depths == depths.min()]
        summary |= {
            "comma_depth": depths.min(),
            "commas": len(outermost),
            "cut": outermost[0],
        }
    return summary
