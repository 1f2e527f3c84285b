"""Streaming sources, writers and helpers for running queries.

Producers write Parquet deliveries to an inbox folder, along with periodic clock markers that give
the arrival time up to which the log is complete. Watermarks depend only on these markers, so they
advance while the stream is idle, and a producer with clock skew cannot make other events late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, timestamp_micros, unix_micros
from pyspark.sql.types import StructField, StructType, TimestampType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from comanda.functions import times
from comanda.session import (
    STATE_STORE_SETTINGS,
    is_local,
    overridden,
    get_shuffle_partitions,
)
from comanda.sources.folders import Folder
from comanda.sources.tables import Table

DEFAULT_NUM_BATCHES = 2
MAX_BATCH_BYTES = 16 * 2**30

# Maximum rows per delivery when replaying a recorded log, so that the clock advances with every
# micro-batch.
MAX_DELIVERY_ROWS = 100_000_000
_HISTOGRAM_BINS = 4096

CLOCK_COLUMN = "complete_until"


@dataclass(frozen=True)
class Period:
    """A half-open range ``[start, end)`` of a log's arrival column.

    The arrival column is either a timestamp, with bounds in microseconds, or an increasing id.
    """

    start: int
    end: int | None
    """None for the last period, which has no upper bound."""

    def rows_of(self, log_df: DataFrame, arrival_col: str) -> DataFrame:
        """Return the rows of ``log_df`` whose ``arrival_col`` falls within the period."""

        def to_bound(value: int) -> Column:
            return (
                timestamp_micros(lit(value))
                if _is_timestamp_column(log_df, arrival_col)
                else lit(value)
            )

        since_start = log_df.filter(col(arrival_col) >= to_bound(self.start))
        return (
            since_start
            if self.end is None
            else since_start.filter(col(arrival_col) < to_bound(self.end))
        )


def _is_timestamp_column(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, TimestampType)


def split_into_periods(
    log_df: DataFrame, arrival_col: str, num_periods: int
) -> list[Period]:
    """Split the range of ``arrival_col`` into ``num_periods`` equal-width periods.

    Periods with more than ``MAX_DELIVERY_ROWS`` rows are split further.
    """
    if num_periods < 1:
        raise ValueError(f"A log needs at least one delivery, got {num_periods}.")
    offset = (
        unix_micros(arrival_col)
        if _is_timestamp_column(log_df, arrival_col)
        else col(arrival_col)
    )
    stats = log_df.agg(F.min(offset), F.max(offset), count("*")).first()
    min_offset, max_offset, row_count = [value or 0 for value in stats]
    starts = {
        min_offset + (max_offset - min_offset) * index // num_periods
        for index in range(num_periods)
    }
    if row_count > MAX_DELIVERY_ROWS:
        running_count = 0
        for start, bin_count in _split_into_bins(
            log_df, arrival_col, offset, Period(min_offset, max_offset + 1)
        ):
            if (running_count := running_count + bin_count) > MAX_DELIVERY_ROWS:
                starts.add(start)
                running_count = bin_count
    return [Period(start, end) for start, end in pairwise([*sorted(starts), None])]


def _split_into_bins(
    log_df: DataFrame, arrival_col: str, place: Column, period: Period
) -> Iterator[tuple]:
    """Yield ``(start, row count)`` per bin, splitting oversized bins down to a width of one."""
    width = -((period.start - period.end) // _HISTOGRAM_BINS)
    start = place - pmod(place - period.start, lit(width))
    for start, bin_count in sorted(
        period.rows_of(log_df, arrival_col).groupBy(start).count().collect()
    ):
        if bin_count > MAX_DELIVERY_ROWS and width > 1:
            oversized_bin = Period(start, min(start + width, period.end))
            yield from _split_into_bins(log_df, arrival_col, place, oversized_bin)
        else:
            yield start, bin_count


@dataclass(frozen=True)
class Inbox:
    """A landing folder that receives a log's rows and serves as a streaming file source."""

    folder: Folder
    table: Table
    max_batch_bytes: int = MAX_BATCH_BYTES
    longest_wait_micros: int = times.DAY
    """The maximum time that a window, session or order timeout can extend past an event."""

    def deliver(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to the inbox, skipping the write if ``name`` was already delivered."""
        (self.folder / f"rows-{name}").publish(
            df.select(*self.table.schema.names).write.parquet
        )

    def deliver_period(
        self, log_df: DataFrame, arrival_col: str, period: Period
    ) -> None:
        """Write the rows of ``log_df`` that arrived in ``period`` to the inbox."""
        self.deliver(
            f"{period.start}-{period.end or 'end'}", period.rows_of(log_df, arrival_col)
        )

    def mark_complete(self, until_micros: int | None) -> None:
        """Write a clock marker stating that all rows that arrived before this time are delivered.

        Pass None at the end of the log to advance the clock past every window, session and timeout.
        """
        if until_micros is None:
            until_micros = self._latest_event() + self.longest_wait_micros + times.HOUR
        complete_until = timestamp_micros(lit(until_micros)).alias(CLOCK_COLUMN)
        marker_df = self.folder.spark.range(0, 1, numPartitions=1).select(
            complete_until
        )
        (self.folder / f"clock-{until_micros}").publish(marker_df.write.parquet)

    def rows(self) -> DataFrame:
        """Return the data rows as a stream with the table's schema and size-limited batches."""
        return self._entries.filter(col(CLOCK_COLUMN).isNull()).drop(CLOCK_COLUMN)

    def marks(self) -> DataFrame:
        """Return the clock markers as a stream."""
        return self._entries.select(CLOCK_COLUMN).dropna()

    def with_watermark(
        self, df: DataFrame, column: str, max_delay_seconds: int
    ) -> DataFrame:
        """Add a marker-driven watermark on ``column`` to ``df``, a stream derived from this inbox.

        The markers remain in the stream as rows that are null in every other column. Spark treats a
        row exactly at the watermark as late, so one second is added to the allowed delay.
        """
        markers = (
            self.marks()
            .toDF(column)
            .withWatermark(column, f"{max_delay_seconds + 1} seconds")
        )
        return markers.unionByName(df, allowMissingColumns=True)

    def _latest_event(self) -> int:
        self.folder.create()
        reader = self.folder.spark.read.schema(self.table.schema)
        delivered = reader.parquet(self.folder.path, recursiveFileLookup=True)
        return delivered.agg(F.max(unix_micros("ts"))).first()[0] or 0

    @cached_property
    def _entries(self) -> DataFrame:
        """Read rows and markers from one source, so that a marker is never read before its rows."""
        self.folder.create()
        schema = StructType(
            [*self.table.schema, StructField(CLOCK_COLUMN, TimestampType())]
        )
        reader = self.folder.spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxBytesPerTrigger=self.max_batch_bytes
        )
        return reader.parquet(self.folder.path)


def build_append_writer(folder: Folder, name: str, df: DataFrame) -> DataStreamWriter:
    """Build a writer that appends ``df`` to ``folder/name`` with exactly-once semantics."""
    return df.writeStream.format("parquet").options(
        path=(folder / name).path, checkpointLocation=(folder / "progress" / name).path
    )


def build_foreach_batch_writer(
    folder: Folder,
    name: str,
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each non-empty micro-batch.

    ``process_batch`` must be idempotent, as a batch may be retried. The batch is cached first.
    Otherwise every action would recompute the stateful operators, and Spark, lacking size
    statistics for the batch, would shuffle entire tables to join them with it.
    """

    def cache_and_process(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if batch_df.persist().count():
                process_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    checkpoint_path = (folder / "progress" / name).path
    return df.writeStream.foreachBatch(cache_and_process).option(
        "checkpointLocation", checkpoint_path
    )


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state store partitions for a new query.

    Spark never coalesces these partitions, and each requires a commit in every micro-batch, so in
    local mode the number is capped at the core count.
    """
    partitions = get_shuffle_partitions(spark)
    return (
        min(partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else partitions
    )


def start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with config overrides that apply only to that query.

    Merging session windows within each partition before the shuffle avoids skew from shared staff
    ids. State is stored off-heap in RocksDB unless the Spark session configures another provider.
    """
    settings = {
        **{
            name: spark.conf.get(name, value)
            for name, value in STATE_STORE_SETTINGS.items()
        },
        "spark.sql.shuffle.partitions": str(get_state_partitions(spark)),
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }
    with overridden(spark, settings):
        return writer.start()


def run_until_caught_up(
    spark: SparkSession, writers: Sequence[DataStreamWriter]
) -> None:
    """Run queries concurrently from their checkpoints until all available data is processed."""
    queries = []
    try:
        for writer in writers:
            queries.append(start_query(spark, writer.trigger(availableNow=True)))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay_log(
    log_df: DataFrame,
    arrival_col: str,
    inbox: Inbox,
    writers: Sequence[DataStreamWriter],
    deliveries: int,
    with_clock: bool = False,
) -> None:
    """Replay ``log_df`` into the inbox in arrival order, draining the queries after each period."""
    for period in split_into_periods(log_df, arrival_col, deliveries):
        inbox.deliver_period(log_df, arrival_col, period)
        if with_clock:
            inbox.mark_complete(period.end)
        run_until_caught_up(log_df.sparkSession, writers)
