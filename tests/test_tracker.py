"""Tests for the streaming order tracker: out-of-order events, batch boundaries and state size."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, when

from comanda.functions.times import epoch_micros
from comanda.sources.folders import Folder
from comanda.sources.tables import EVENTS
from comanda.streaming import feeds, jobs
from comanda.streaming.feeds import Inbox, run_until_caught_up, split_into_periods
from comanda.streaming.sinks import ChangeLog
from comanda.streaming.tracker import track_orders
from comanda.transforms.lifecycle import LifecycleRules
from tests.brute_force import events as expected
from tests.support.compare import assert_same_rows, select_columns
from tests.support.datasets import at, make_event, write_dataset


def states(output_dir) -> list:
    """Return the tracker's state snapshot directories, one per watermark advance, oldest first."""
    snapshot_dirs = (output_dir / "progress/open_orders/settled").glob("[0-9]*")
    return sorted(snapshot_dirs, key=lambda path: int(path.name.split("_")[0]))


def test_out_of_order_events_match_batch_replay(spark, tmp_path, out):
    rng, event_log = random.Random(0), []
    for order_index in range(1500):
        event_time = 60 * rng.randrange(300)
        for _ in range(rng.randint(0, 25)):
            event_time += rng.choice([0, 1, 60, 60, 60, 900, 901])
            kind = rng.choice("CAAARR")
            delay = rng.choice([0, 30, 600])
            event_log += [
                make_event(len(event_log), event_time, kind, f"o{order_index}", delay)
            ] * rng.randint(1, 2)
    data = write_dataset(tmp_path / "data", order_events=event_log)
    changes_df = jobs.order_lifecycle_stream(spark, data.path, out, deliveries=6)
    assert_same_rows(changes_df, expected.order_lifecycle_stream(data))

    state_sizes = [pq.read_table(snapshot_dir).num_rows for snapshot_dir in states(out)]
    assert (
        len(state_sizes) == 6
        and max(state_sizes) < len(event_log) / 10
        and state_sizes[-1] == 0
    )


def test_hot_keys_for_finished_and_unstarted_orders_do_not_skew_state(
    spark, tmp_path, out
):
    folder = Folder(spark, str(out))
    inbox = Inbox(folder / "inbox", EVENTS)
    change_log = ChangeLog(folder / "changes")

    def process_batch(name: str, events_df, complete_until: int) -> None:
        inbox.deliver(name, events_df)
        inbox.mark_complete(epoch_micros(at(complete_until)))
        run_until_caught_up(
            spark, [track_orders(inbox, LifecycleRules(), folder, change_log.apply)]
        )

    event_log = [
        make_event(-1, 0, "C", "finished"),
        make_event(-2, 5000, "C", "finished"),
    ]
    start_events_df = EVENTS.read(
        spark, write_dataset(tmp_path / "data", order_events=event_log).path
    )
    process_batch("first", start_events_df.filter("event_id = -1"), 2000)
    event_columns = {
        name: lit(value) for name, value in make_event(0, 5001, "R", "").items()
    }
    order_id = when(col("id") % 2 == 0, "finished").otherwise("unstarted")
    skewed_df = spark.range(0, 1_000_000, numPartitions=8)
    skewed_df = skewed_df.withColumns(
        {**event_columns, "event_id": col("id"), "order_id": order_id}
    ).drop("id")
    process_batch(
        "flood", skewed_df.unionByName(start_events_df.filter("event_id = -2")), 5002
    )
    process_batch("nothing", start_events_df.limit(0), 9000)

    assert sorted(select_columns(change_log.read(), "seq", "cause")) == [
        (1, "start"),
        (2, "timeout"),
    ]
    counts_before, counts_during, counts_after = (
        [pq.read_metadata(part).num_rows for part in snapshot_dir.glob("part-*")]
        for snapshot_dir in states(out)
    )
    assert sum(counts_before) == sum(counts_after) == 0
    assert sum(counts_during) == 1_000_000 and max(counts_during) <= 500_000


def test_large_log_is_split_into_bounded_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "MAX_DELIVERY_ROWS", 100)
    event_log = [make_event(n, n / 10, "A", "o") for n in range(950)] + [
        make_event(-1, -(10**9), "A", "o")
    ]
    events_df = EVENTS.read(spark, write_dataset(tmp_path, order_events=event_log).path)
    periods = split_into_periods(events_df, "arrived_at", 2)
    batch_sizes = [
        period.rows_of(events_df, "arrived_at").count() for period in periods
    ]
    assert (
        sum(batch_sizes) == len(event_log)
        and max(batch_sizes) <= 100
        and len(batch_sizes) <= 20
    )
