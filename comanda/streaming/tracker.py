"""Stateful order lifecycle tracking over a stream with duplicate and out-of-order events.

The inbox's clock markers define a watermark, the *horizon*, before which all on-time events have
arrived. Whenever it advances, open orders are replayed with the same logic as the batch job, and
the changes between the previous and the new horizon are emitted. Emitted changes are final.

State is stored as rows: the few signals that determine each open order's current state, plus the
signals beyond the horizon. Its size therefore scales with the number of open orders, not the length
of the log, and a hot key's signals are never collected in a single task. Spark's state store also
holds one counter per order ever started, which prevents an order from being opened twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from comanda.functions.times import SECOND
from comanda.session import materialize_as_table, run_concurrently
from comanda.sources.folders import Folder
from comanda.streaming.feeds import CLOCK_COLUMN, Inbox, build_foreach_batch_writer
from comanda.transforms import events as bus
from comanda.transforms import lifecycle
from comanda.transforms.lifecycle import LifecycleRules
from comanda.vocabulary import FINAL_STATES

_MIN_HORIZON = -(2**63)
_SIGNAL_COLUMNS = ("ts", "event_id", "is_start", "rejects", "actor", "local_id")


def track_orders(
    inbox: Inbox,
    rules: LifecycleRules,
    folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that derives order state changes from the inbox's on-time events.

    The changes match those of a batch replay and are passed to ``process_batch`` with their batch
    id. After a restart, it may receive the last batch again. State is stored in ``folder``.
    """
    signals = lifecycle.extract_signals(inbox.rows().filter(~bus.is_late()), rules)
    start_counts = (
        signals.filter("is_start").groupBy("pedido_id").agg(count("*").alias("starts"))
    )
    records = signals.unionByName(start_counts, allowMissingColumns=True)
    records = records.unionByName(inbox.marks(), allowMissingColumns=True)
    tracker = _Tracker(folder / "progress" / "open_orders", rules, process_batch)
    return build_foreach_batch_writer(
        folder, "orders", records, tracker.step
    ).outputMode("update")


@dataclass(frozen=True)
class _Tracker:
    """Tracks open orders across micro-batches.

    State snapshots are written to ``settled/<batch>_<horizon>``. Batches that do not advance the
    horizon are buffered in ``held/<batch>``.
    """

    folder: Folder
    rules: LifecycleRules
    apply: Callable[[DataFrame, int], None]

    def step(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch, reading only the state written by earlier batches."""
        snapshot_dir = self.folder / "settled"
        buffer_dir = self.folder / "held"
        snapshots = [
            tuple(map(int, name.split("_"))) for name in snapshot_dir.children()
        ]
        last_id, prev_horizon = max(
            [
                (-1, _MIN_HORIZON),
                *(snapshot for snapshot in snapshots if snapshot[0] < batch_id),
            ]
        )
        clock_micros = batch_df.agg(F.max(unix_micros(CLOCK_COLUMN))).first()[0]
        horizon = (
            _MIN_HORIZON
            if clock_micros is None
            else clock_micros - bus.MAX_DELAY_SECONDS * SECOND
        )
        if horizon <= prev_horizon:
            (buffer_dir / str(batch_id)).publish(batch_df.write.parquet)
            return

        state_dirs = [
            buffer_dir / name
            for name in buffer_dir.children()
            if last_id < int(name) < batch_id
        ]
        state_dirs += (
            [snapshot_dir / f"{last_id}_{prev_horizon}"] if last_id >= 0 else []
        )
        reader = batch_df.sparkSession.read.schema(
            batch_df.withColumn("is_open", lit(True)).schema
        )
        records = reader.parquet(*[state_dir.path for state_dir in state_dirs])
        records = records.unionByName(batch_df, allowMissingColumns=True)
        changes, next_state = self._settle(records, prev_horizon, horizon)

        tasks = [
            partial(
                (snapshot_dir / f"{batch_id}_{horizon}").publish,
                next_state.write.parquet,
            )
        ]
        if changes.select("seq").take(1):
            tasks.append(partial(self.apply, changes, batch_id))
        run_concurrently(batch_df.sparkSession, tasks)

    def _settle(
        self, records: DataFrame, prev_horizon: int, horizon: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the changes in ``[prev_horizon, horizon)`` and the signals to retain as state."""
        ts_micros = unix_micros("ts")
        is_start = col("is_start")
        is_open = col("is_open")
        is_on_time = is_open | (ts_micros >= prev_horizon)
        is_new = count_if(is_start) == F.max("starts")
        first_starts = (
            records.filter(is_start | col("starts").isNotNull())
            .groupBy("pedido_id")
            .agg(
                F.min(when(is_on_time, struct(*_SIGNAL_COLUMNS))),
                is_new | bool_or(is_open),
            )
            .toDF("pedido_id", "first", "counts")
            .filter(col("counts") & col("first").isNotNull())
            .select("pedido_id", "first.*")
        )
        advances = records.filter(~is_start & is_on_time).select(
            "pedido_id", *_SIGNAL_COLUMNS
        )
        # A literal flag lets the optimizer skip scanning the advances when filtering for starts.
        advances = advances.withColumn("is_start", lit(False))
        effective_signals = lifecycle.select_effective_signals(
            first_starts.union(advances), self.rules
        )
        effective_signals = materialize_as_table(effective_signals)

        changes = lifecycle.derive_changes(effective_signals, self.rules).drop(
            "event_id"
        )
        changes = materialize_as_table(
            changes.filter((ts_micros >= prev_horizon) & (ts_micros < horizon))
        )
        finished_orders = changes.filter(col("estado").isin(*FINAL_STATES))
        open_signals = (
            effective_signals.filter(is_start | (ts_micros < horizon))
            .join(finished_orders, "pedido_id", "left_anti")
            .select("pedido_id", *_SIGNAL_COLUMNS, lit(True).alias("is_open"))
        )
        return changes, open_signals.unionByName(
            advances.filter(ts_micros >= horizon), allowMissingColumns=True
        )
