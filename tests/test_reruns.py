"""Tests that rerunning a job with different input or parameters never returns stale results."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest

from comanda.plans import exports, loading, orders, reports, sql
from comanda.sources import versions
from comanda.sources.folders import Folder
from comanda.sources.runs import UsedFolderError
from tests.brute_force import files
from tests.support.compare import assert_same_rows, select_columns, rows_of
from tests.support.datasets import Dataset, make_event, write_dataset


def load_current_version(spark, out) -> Dataset:
    return Dataset(versions.resolve_current_version(Folder(spark, str(out))).path)


def test_bulk_load_creates_new_version_only_when_input_changes(spark, tmp_path, out):
    for stores, version_count in [
        (["OLD"], 1),
        (["NEW1", "NEW2"], 2),
        (["NEW1", "NEW2"], 2),
        (["OLD"], 3),
    ]:
        (tmp_path / "locales.json").write_text(
            json.dumps([{"local_id": s} for s in stores])
        )
        loading.bulk_load_tables(spark, str(tmp_path), out)
        assert (
            sorted(
                row["local_id"] for row in load_current_version(spark, out)["locales"]
            )
            == stores
        )
        assert len(versions.versions(Folder(spark, str(out)))) == version_count


@pytest.mark.also_on_samples
def test_table_reload_is_idempotent(spark, data, out):
    expected_rows = list(files.table_reload(data))
    for _ in range(2):
        assert_same_rows(loading.table_reload(spark, data.path, out), expected_rows)
    for row in expected_rows:
        assert (
            len(load_current_version(spark, out)[row["table_name"]])
            == row["rows_after"]
        )


def test_saved_report_includes_new_orders_on_rerun(spark, tmp_path, out):
    for count in (2, 5):
        rows = [
            {"local_id": "L", "pedido_id": str(n), "costo": Decimal(1)}
            for n in range(count)
        ]
        data = write_dataset(tmp_path / f"data-{count}", pedidos=rows)
        report = reports.saved_store_report(spark, data.path, out, stores=[""])
        assert select_columns(report, "total_pedidos") == [(count,)]
    assert len(list((out / "results").glob("run-*"))) == 2


def test_rejects_output_folder_reuse_by_different_run(spark, tmp_path, out):
    data = write_dataset(tmp_path / "data", order_events=[make_event(1, 0, "C", "o")])
    for _ in range(2):
        assert orders.order_lifecycle_replay(spark, data.path, out).count() == 2
    with pytest.raises(UsedFolderError):
        orders.order_lifecycle_replay(spark, data.path, out, timeout_seconds=60)
    with pytest.raises(UsedFolderError):
        orders.fulfilment_report_from_events(spark, data.path, out)
    write_dataset(tmp_path / "data", order_events=[make_event(2, 0, "C", "p")])
    with pytest.raises(UsedFolderError):
        orders.order_lifecycle_replay(spark, data.path, out)


def test_rejects_snapshot_timestamp_reuse_with_different_input(
    spark, odd, tmp_path, out
):
    exports.export_snapshot(spark, write_dataset(tmp_path / "data").path, out)
    with pytest.raises(UsedFolderError):
        exports.export_snapshot(spark, odd.path, out)
    assert (
        exports.export_snapshot(spark, odd.path, out, at=datetime(2025, 6, 1)).count()
        == 2
    )


def compute_report_packs_with_sql(data: Dataset) -> list[dict]:
    """Run the report SQL in DuckDB on the latest exported rows and return one row per metric."""
    connection = duckdb.connect()
    statements = sql.load_statements()
    metric_rows = []
    string_columns = ("local_id", "details", *files.HISTORY_STRING_FIELDS)
    schema = pa.schema(
        {**dict.fromkeys(string_columns, pa.string()), "costo": pa.float64()}
    )
    for table in ("pedidos", "historial_estados"):
        connection.register(
            table,
            pa.Table.from_pylist(files.get_latest_exported_rows(data, table), schema),
        )
    report_names = ("orders_per_store", "revenue_per_store", "store_state_dwell_stats")
    for name in (*report_names, "store_lead_time_pages", "lead_time_per_store"):
        rows = connection.sql(statements[name]).to_arrow_table().to_pylist()
        for row_number, row in enumerate(rows, 1):
            if name == "lead_time_per_store":
                page = -(-row_number // 10)
                total_pages = -(-len(rows) // 10)
                row.update(
                    place=row_number,
                    page=page,
                    total_items=len(rows),
                    total_pages=total_pages,
                )
                row.update(has_next=page < total_pages, has_prev=page > 1)
            group_key = row.pop("estado", row.pop("pedido_id", None))
            key = {
                "report": name,
                "local_id": row.pop("local_id"),
                "group_key": group_key,
            }
            metric_rows += [
                {**key, "metric": metric, "value": value}
                for metric, value in row.items()
            ]
    return metric_rows
