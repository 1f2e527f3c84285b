"""Tests that very large files, outlier timestamps and wide schemas cause no silent data loss."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import concat, lit, repeat

from comanda.operators import json_arrays
from comanda.plans import exports, loading, predictions
from comanda.sources import document_files
from comanda.sources.folders import Folder
from comanda.streaming import jobs
from comanda.transforms.documents import split_documents
from tests.brute_force import events, files
from tests.support.compare import assert_same_rows, select_columns
from tests.support.datasets import make_event, write_dataset


def test_150_mb_load_file_is_split_across_partitions(spark, tmp_path):
    with (tmp_path / "locales.json").open("w") as file:
        json.dump(
            [{"local_id": str(n), "direccion": "x" * 1000} for n in range(150_000)],
            file,
        )
    load_files = document_files.read_named_files(Folder(spark, str(tmp_path)))
    assert (
        load_files.small.isEmpty() and load_files.fragments.rdd.getNumPartitions() > 1
    )
    correctly_numbered_df = split_documents(load_files).filter(
        "fields.local_id::int = doc_no"
    )
    assert correctly_numbered_df.count() == 150_000


def test_oversized_document_raises_instead_of_marking_file_invalid(spark):
    content = concat(lit('[{"local_id":"'), repeat(lit("x"), "id"), lit('"}]'))
    file_df = spark.range(129 << 20, (129 << 20) + 1).select(
        lit(7).alias("file_id"),
        lit("locales").alias("table_name"),
        content.alias("content"),
    )
    with pytest.raises(
        SparkRuntimeException, match="File 7 for locales has a document too large"
    ):
        split_documents(document_files.LoadFiles(file_df, file_df.limit(0))).count()


def test_fragmented_and_whole_file_validation_match(spark, odd, tmp_path, monkeypatch):
    # Synthetic edge-case files, some deliberately corrupted.
    rng, contents = random.Random(0), [
        "[{},]",
        "[,{}]",
        "[{}],[{}]",
        "[{}]}",
        "{},{}",
        "[ ]",
    ]
    for _ in range(150):
        names = [
            "".join(rng.choices('}{[],"\\é a', k=6)) for _ in range(rng.randint(1, 5))
        ]
        text = json.dumps(
            [{"local_id": n, "x": [{}, {n: 1}]} for n in names], ensure_ascii=False
        )
        drop_index = rng.randrange(len(text))
        contents += [text, text[:drop_index] + text[drop_index + 1 :]]
    rows = odd["load_files"] + [
        {"file_id": 10_000 + number, "table_name": "locales", "content": content}
        for number, content in enumerate(contents)
    ]
    archive = write_dataset(tmp_path / "archive", load_files=rows)
    (tmp_path / "named").mkdir()
    for row in rows[-len(contents) :]:
        (tmp_path / "named" / f"locales-{row['file_id']}.json").write_text(
            row["content"]
        )

    monkeypatch.setattr(document_files, "LARGE_FILE_BYTES", 0)
    monkeypatch.setattr(json_arrays, "FRAGMENTS_PER_BLOCK", 2)
    expected = files.bulk_load_tables(archive)
    assert_same_rows(loading.bulk_load_tables(spark, archive.path), expected)
    named_files_df = loading.bulk_load_tables(spark, str(tmp_path / "named"))
    assert_same_rows(
        named_files_df, [row for row in expected if row["file_id"] >= 10_000]
    )


def write_export_dataset(tmp_path, *documents: tuple[str, dict]) -> str:
    lines = [
        {
            "line_id": number,
            "table_name": "pedidos",
            "snapshot": snapshot,
            "line": json.dumps(fields),
        }
        for number, (snapshot, fields) in enumerate(documents)
    ]
    return write_dataset(tmp_path, export_lines=lines).path


def test_schema_drift_registers_over_1000_new_fields(spark, tmp_path):
    data_dir = write_export_dataset(
        tmp_path, ("1", {f"field{number}": number for number in range(1002)})
    )
    exports.export_schema_drift(spark, data_dir, database="wide")
    assert (
        sum(name.startswith("field") for name in spark.table("wide.pedidos").columns)
        == 1002
    )


def test_malformed_snapshot_ids_sort_as_strings_and_large_quantities_do_not_overflow(
    spark, tmp_path
):
    order = {"productos": [{"cantidad": 3_000_000_000}, {"cantidad": 2.0}]}
    data_dir = write_export_dataset(
        tmp_path, ("", {}), ("2025 9", {}), ("2025:1}", order), ("007", {})
    )
    latest_df = exports.read_latest_export(spark, data_dir)
    assert select_columns(latest_df, "snapshot", "units") == [
        ("2025:1}", 3_000_000_002)
    ]
    registered_df = exports.register_export_tables(spark, data_dir, database="stamps")
    expected_is_latest = {"": False, "007": False, "2025 9": False, "2025:1}": True}
    assert (
        dict(select_columns(registered_df, "snapshot", "is_latest"))
        == expected_is_latest
    )


@pytest.mark.parametrize(
    "job", ["store_order_windows_stream", "employee_sessions_stream"]
)
def test_far_future_events_are_assigned_to_windows_and_sessions(spark, tmp_path, job):
    offset_seconds = 400 * 365 * 86_400
    event_log = [
        make_event(n, (n // 2) * offset_seconds, "CA"[n % 2], f"o{n // 2}")
        for n in range(4)
    ]
    data = write_dataset(tmp_path, order_events=event_log)
    expected = list(getattr(events, job)(data))
    assert len(expected) in (2, 8)
    assert_same_rows(getattr(jobs, job)(spark, data.path), expected)


def test_forecast_includes_old_orders(spark, tmp_path):
    orders = [
        {
            "local_id": "L",
            "pedido_id": f"{day}-{n}",
            "created_at": f"2024-07-{day:02}T12:00:00",
        }
        for day in range(1, 29)
        for n in range(5)
    ]
    data_dir = write_dataset(tmp_path, pedidos=orders).path
    forecast_df = predictions.store_demand_forecast(
        spark, data_dir, first_day=date(2025, 5, 12)
    )
    assert {
        round(value, 6) for (value,) in select_columns(forecast_df, "forecast_orders")
    } == {5}
