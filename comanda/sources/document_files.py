"""Read and write bulk-load files, each identified by its ``file_id`` and ``table_name``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    split,
    struct,
    substr,
    substring_index,
    to_json,
)

from comanda.sources.folders import Folder

# The record separator of JSON text sequences (RFC 7464) and its replacement character. Both are
# invalid anywhere in JSON, so a file that contains the separator stays malformed after replacement.
_SEPARATOR, _STAND_IN = "\x1e", "\x1f"

# Files above this size are split into fragments after each closing brace.
LARGE_FILE_BYTES = 4 << 20
_FRAGMENT_END = "}"


@dataclass(frozen=True)
class LoadFiles:
    """A set of bulk-load files, with small files kept whole and large files split into fragments."""

    small: DataFrame
    """One row per small file, with its ``content``."""
    fragments: DataFrame
    """Fragments of the large files, in the input format of ``json_arrays.split_json_arrays``."""

    @classmethod
    def of(cls, files_df: DataFrame) -> LoadFiles:
        """Build an instance from a DataFrame with one row per file and a ``content`` column."""
        file_size = coalesce(octet_length("content"), lit(0))
        fragments_df = files_df.filter(file_size > LARGE_FILE_BYTES).select(
            "file_id",
            "table_name",
            file_size.alias("size"),
            lit(0).alias("range"),
            posexplode(split("content", f"(?<=[{_FRAGMENT_END}])")).alias(
                "place", "text"
            ),
        )
        return cls(files_df.filter(file_size <= LARGE_FILE_BYTES), fragments_df)


def write_bundle(bundle: Folder, files_df: DataFrame) -> None:
    """Write files as a bundle: UTF-8 text with a header line followed by the content of each file.

    This avoids the small files problem. Millions of tiny load files would overload the file system
    and take longer to list than to load, whereas a bundle has a few large, splittable part files.
    """
    header = to_json(struct("file_id", "table_name"))
    content = replace("content", lit(_SEPARATOR), lit(_STAND_IN))
    records_df = files_df.select(concat_ws("\n", header, content))
    bundle.publish(records_df.write.option("lineSep", _SEPARATOR).text)


def read_bundle(bundle: Folder) -> DataFrame:
    """Read a bundle into a DataFrame with one row per file."""
    records_df = bundle.spark.read.text(bundle.path, lineSep=_SEPARATOR)
    header = substring_index("value", "\n", 1)
    return records_df.select(
        from_json(header, "file_id bigint, table_name string").alias("header"),
        substr("value", length(header) + 2).alias("content"),
    ).select("header.*", "content")


def read_named_files(folder: Folder) -> LoadFiles:
    """Read files named ``<table>.json`` or ``<table>-<number>.json``. Higher numbers load later.

    Large files are read in byte ranges by multiple tasks and are never held in memory whole.
    """
    pattern = r"^(.*?)(?:-([0-9]{1,18}))?\.json$"
    file_number = regexp_extract("_metadata.file_name", pattern, 2).try_cast("long")
    id_columns = [
        coalesce(file_number, lit(-1)).alias("file_id"),
        regexp_extract("_metadata.file_name", pattern, 1).alias("table_name"),
    ]
    file_size = col("_metadata.file_size")
    files_df = folder.spark.read.text(
        folder.path, wholetext=True, pathGlobFilter="*.json"
    )
    if not files_df.inputFiles():
        raise FileNotFoundError(f"{folder.path} holds no JSON files.")
    fragments_df = folder.spark.read.text(
        folder.path, lineSep=_FRAGMENT_END, pathGlobFilter="*.json"
    )
    return LoadFiles(
        files_df.filter(file_size <= LARGE_FILE_BYTES).select(
            *id_columns, col("value").alias("content")
        ),
        fragments_df.filter(file_size > LARGE_FILE_BYTES).select(
            *id_columns,
            file_size.alias("size"),
            col("_metadata.file_block_start").alias("range"),
            monotonically_increasing_id().alias("place"),
            concat("value", lit(_FRAGMENT_END)).alias("text"),
        ),
    )
