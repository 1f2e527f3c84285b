"""Tests that a streaming micro-batch's I/O scales with the batch size, not the table size."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from comanda.operators import keyed
from comanda.session import STATE_STORE_SETTINGS, overridden, shared_folder
from comanda.sources import upsert_table
from comanda.sources.folders import Folder
from comanda.sources.tables import EVENTS, HISTORY, ORDERS
from comanda.sources.upsert_table import UpsertTable
from comanda.streaming.feeds import Inbox, build_foreach_batch_writer, start_query
from comanda.streaming.keepers import OrderUpdater, TokenIndex
from comanda.transforms.lifecycle import CHANGE_SCHEMA
from tests.support.compare import select_columns
from tests.support.datasets import at
from tests.support.reads import with_read_counter


def count_scanned_rows(df) -> int:
    return sum(
        pq.read_metadata(urlparse(file).path).num_rows for file in df.inputFiles()
    )


def test_lookup_scan_size_does_not_grow_with_table_size(spark, out, monkeypatch):
    monkeypatch.setattr(upsert_table, "ROWS_PER_BUCKET", 500)
    for size in (2_000, 50_000):
        df = spark.range(size).withColumn("value", -col("id"))
        table = UpsertTable.starting_from(
            df, Folder(spark, str(out / str(size))), ["id"]
        )
        matched_df = table.read(matching=spark.range(3))
        assert sorted(select_columns(matched_df, "id", "value")) == [
            (0, 0),
            (1, -1),
            (2, -2),
        ]
        assert count_scanned_rows(matched_df) <= 3 * 500


@pytest.mark.parametrize("words, most_joined", [(1 << 19, 1_010), (1, 20_000)])
def test_large_batch_prefilters_rows_before_join(
    spark, out, monkeypatch, words, most_joined
):
    join_input_counts = []

    def spy_with_keys(df, *args):
        join_input_counts.append(df.count())
        return keyed.with_keys(df, *args)

    monkeypatch.setattr(keyed, "SIEVE_WORDS", words)
    monkeypatch.setattr(upsert_table, "with_keys", spy_with_keys)
    table = UpsertTable.starting_from(
        spark.range(20_000), Folder(spark, str(out)), ["id"]
    )
    keys_df = spark.range(-20, 20_000, 20).selectExpr("int(nullif(id, -20)) AS id")
    matched_rows = table.read(matching=keys_df.union(keys_df)).collect()
    assert sorted(row.id for row in matched_rows) == list(range(0, 20_000, 20))
    assert sum(join_input_counts) <= most_joined


def test_history_is_copied_without_shuffle(spark, odd, out, monkeypatch):
    monkeypatch.setattr(upsert_table, "ROWS_PER_BUCKET", 1)
    monkeypatch.setattr(upsert_table, "MAX_BUCKETS", 2)
    orders_df = ORDERS.read(spark, odd.path)
    history_df = HISTORY.read(spark, odd.path)
    updater = OrderUpdater(Folder(spark, str(out)), orders_df, history_df)
    assert all("bucket_of_" in file for file in updater.orders.read().inputFiles())
    assert not any("bucket_of_" in file for file in updater.history.read().inputFiles())
    assert updater.history.read().count() == history_df.count()


def test_batch_lookups_share_one_scan_of_changes(spark, out):
    def make_changes(*transitions):
        rows = [
            (order, seq, store, f"state {seq}", at(seq), None, 0, cause)
            for store, order, seq, cause in transitions
        ]
        return spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1)

    stored_orders = [
        {"local_id": "L", "pedido_id": order, "estado": "old"} for order in "aabcd"
    ]
    orders_df = spark.createDataFrame(stored_orders, ORDERS.schema)
    updater = OrderUpdater(
        Folder(spark, str(out)), orders_df, spark.createDataFrame([], HISTORY.schema)
    )
    updater.apply(make_changes(*[("L", order, 1, "start") for order in "abx"]), 0)
    second_batch = [
        ("L", "a", 2, "advance"),
        ("L", "a", 3, "marker"),
        ("L", "b", 2, "marker"),
        (None, "c", 1, "start"),
    ]
    read_counter = spark.sparkContext.accumulator(0)
    updater.apply(with_read_counter(make_changes(*second_batch), read_counter), 1)
    updater.apply(make_changes(), 2)

    statuses = sorted(select_columns(updater.orders.read(), "pedido_id", "estado"))
    assert statuses == [("a", "state 2"), ("b", "state 1"), ("c", "old"), ("d", "old")]
    history_df = updater.history.read()
    closed_states = select_columns(
        history_df.dropna(subset="hora_fin"), "pedido_id", "estado"
    )
    assert history_df.count() == 7 and closed_states == [("a", "state 1")]
    # One scan each for the log, the history and the lookups.
    assert read_counter.value == 3 * len(second_batch)


def test_token_lookup_reads_only_matching_buckets(spark, out, monkeypatch):
    monkeypatch.setattr(upsert_table, "ROWS_PER_BUCKET", 500)
    # The tokens are synthetic test data.
    tokens_df = spark.range(10_000).selectExpr(
        "'made-up-' || id AS token", "id AS user_id"
    )
    index = TokenIndex(Folder(spark, str(out)), tokens_df)
    headers = [" bearer made-up-7", "made-up-7", "made-up-80", "unknown", " ", None]
    matched_df = index.presented_in(
        spark.createDataFrame(zip(headers), "auth_header string")
    )
    assert sorted(select_columns(matched_df, "token", "user_id")) == [
        ("made-up-7", 7),
        ("made-up-80", 80),
    ]
    assert count_scanned_rows(matched_df) <= 4 * 500
    assert "made-up" not in repr(index.table.read().collect())


def test_accumulated_upserts_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr(upsert_table, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(upsert_table, "PARTS_PER_MERGE", 2)
    schema = spark.range(0).withColumn("value", lit(0)).schema
    table = UpsertTable(Folder(spark, str(out)), ["id"], schema)
    expected = {}
    for batch_id in range(35):
        keys = range(50 * batch_id, 50 * batch_id + 60)
        batch_df = spark.range(keys.start, keys.stop, numPartitions=1)
        table.upsert(batch_df.withColumn("value", lit(batch_id)), batch_id)
        expected |= dict.fromkeys(keys, batch_id)
        if batch_id % 10 == 0:
            assert count_scanned_rows(table.read(matching=spark.range(1))) <= 500
    assert (out / "base/batch=31").exists()
    assert sorted(select_columns(table.read(), "id", "value")) == sorted(
        expected.items()
    )
    assert table.read(before_batch=31).agg(F.max("value")).first()[0] == 30


def test_empty_batches_are_skipped_and_state_store_uses_rocksdb(spark, odd, out):
    folder = Folder(spark, str(out))
    shared_dir = Folder(spark, shared_folder(spark))
    inbox = Inbox(folder / "inbox", EVENTS)
    initial_children = shared_dir.children()
    applied_batches = []
    inbox.deliver("all", EVENTS.read(spark, odd.path))
    empty_stream = inbox.rows().filter("event_id = -99").dropDuplicates(["event_id"])
    writer = build_foreach_batch_writer(
        folder, "nothing", empty_stream, lambda *batch: applied_batches.append(batch)
    )
    with overridden(spark, STATE_STORE_SETTINGS):
        for name in STATE_STORE_SETTINGS:
            spark.conf.unset(name)
        query = start_query(spark, writer.trigger(availableNow=True))
    query.awaitTermination()
    assert not applied_batches and shared_dir.children() == initial_children
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
