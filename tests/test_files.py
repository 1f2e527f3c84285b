"""Tests for bulk loads, snapshot exports and the external tables registered over them."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal

import pytest

from comanda.cli import discover_jobs
from comanda.plans import exports, loading, sql
from comanda.sources import metastore
from comanda.sources.exports import (
    DECLARED_SCHEMAS,
    get_latest_complete_stamp,
    read_lines,
)
from comanda.sources.folders import Folder
from comanda.sources.tables import EXPORTED_TABLES, LOADABLE_TABLES
from comanda.transforms.reports import unpivot_report
from tests.brute_force import files as expected
from tests.brute_force import values
from tests.support.compare import assert_same_rows, rows_of
from tests.support.datasets import Dataset, read_rows, write_dataset
from tests.support.reads import with_read_counter


@pytest.mark.parametrize(
    "job",
    [
        "order_contract_violations",
        "catalog_contract_violations",
        "people_contract_violations",
        "stored_row_violations",
        "register_export_tables",
        "snapshot_diff",
    ],
)
def test_job_matches_brute_force(spark, data, job):
    assert_same_rows(
        discover_jobs()[job](spark, data.path), getattr(expected, job)(data)
    )


def get_latest_version(out):
    return max((out / "versions").glob("0*"))


@pytest.mark.also_on_samples
def test_bulk_load(spark, data, out):
    result = rows_of(loading.bulk_load_tables(spark, data.path, out))
    assert_same_rows(result, expected.bulk_load_tables(data))

    parsers = {
        "string": values.text,
        "int": values.whole,
        "decimal(18,2)": values.money,
    }
    for table in LOADABLE_TABLES:
        column_parsers = {
            name: parsers[dtype]
            for name, dtype in spark.createDataFrame([], table.schema).dtypes
            if dtype in parsers
        }
        written = [
            values.select_fields(row, *column_parsers)
            for row in Dataset(str(get_latest_version(out)))[table.name]
        ]
        documents = expected.loaded(data, table.name)
        assert_same_rows(
            written,
            [
                {name: parse(doc.get(name)) for name, parse in column_parsers.items()}
                for doc in documents
            ],
        )

    outcomes = [row["outcome"] for row in result]
    quarantine, counts = (
        read_rows(get_latest_version(out) / n) for n in ("quarantine", "counts")
    )
    assert len(quarantine) == outcomes.count("refused") + outcomes.count("bad_file")
    for outcome in set(outcomes):
        assert sum(row[outcome] for row in counts) == outcomes.count(outcome)


def test_bulk_load_from_plain_json_files(spark, tmp_path, out):
    def make_order_json(cost):
        lines = [
            {"producto_id": "p-1", "cantidad": 2.0},
            {"producto_id": 7, "cantidad": 1},
            "x",
        ]
        return json.dumps(
            [{"local_id": "Ñ", "pedido_id": "o1", "costo": cost, "productos": lines}],
            indent=2,
        )

    (tmp_path / "pedidos.json").write_text(make_order_json(1))
    (tmp_path / "pedidos-2.json").write_text(make_order_json(0.285))
    loading.bulk_load_tables(spark, str(tmp_path), out)

    (loaded,) = Dataset(str(get_latest_version(out)))["pedidos"]
    assert (loaded["local_id"], loaded["costo"]) == ("Ñ", Decimal("0.29"))
    assert loaded["productos"] == [
        {"producto_id": "p-1", "cantidad": 2, "nombre": None},
        {"producto_id": None, "cantidad": 1, "nombre": None},
        None,
    ]


def test_initial_load(spark, data, out):
    assert_same_rows(
        loading.initial_load_to_report(spark, data.path, out),
        expected.initial_load_to_report(data),
    )
    missing = [
        row
        for row in expected.people_contract_violations(data)
        if row["rule"] == "required"
    ]
    reported = [
        row
        for row in read_rows(out / "missing_fields")
        if row["table_name"] in ("usuarios", "empleados")
    ]
    assert sum(row["documents"] for row in reported) == len(missing)


def test_export_round_trip(spark, data, out):
    manifest = {
        row.pop("table_name"): row
        for row in rows_of(exports.export_snapshot(spark, data.path, out))
    }
    for table in EXPORTED_TABLES:
        rows, entry = data[table.name], manifest[table.name]
        costs = [row["costo"] for row in rows if row.get("costo") is not None]
        path = entry.pop("path")
        assert entry == {
            "snapshot": "20250526_020000",
            "total_items": len(rows),
            "distinct_orders": len({row["pedido_id"] for row in rows}),
            "total_costo": sum(costs) if costs else None,
        }
        assert (path is None) == (not rows)
        assert_same_rows(spark.read.json(path, table.schema) if path else [], rows)


def test_exports_accumulate_and_are_idempotent_per_timestamp(spark, odd, out):
    for day in (1, 2, 2):
        exports.export_snapshot(spark, odd.path, out, at=datetime(2025, 6, day))
    root = Folder(spark, str(out / "exports"))
    order_count = len(odd["pedidos"])
    assert read_lines(root, "pedidos").count() == 2 * order_count
    assert read_lines(root, "pedidos", newest_only=True).count() == order_count

    (out / "exports/table_name=pedidos/snapshot=20250603_000000").mkdir()
    assert get_latest_complete_stamp(root) == "20250602_000000"


def test_analytics_refresh_matches_sql_on_source_tables(spark, data):
    expected_rows = []
    for report in (
        "orders_per_store",
        "revenue_per_store",
        "lead_time_per_store",
        "state_dwell_stats",
    ):
        for row in data.query(sql.load_statements()[report]):
            (_, key), *metrics = row.items()
            expected_rows += [
                {"report": report, "group_key": key, "metric": name, "value": value}
                for name, value in metrics
            ]
    assert_same_rows(exports.analytics_refresh(spark, data.path), expected_rows)


def test_analytics_refresh_reads_export_once(spark, odd, out, tmp_path, monkeypatch):
    tables = {
        table.name: [*odd[table.name], *odd[table.name][:20], {}]
        for table in EXPORTED_TABLES
    }
    data = write_dataset(tmp_path, **tables)
    read_snapshot = metastore.registered_snapshot
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        metastore,
        "registered_snapshot",
        lambda *args: with_read_counter(read_snapshot(*args), rows_read),
    )
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    first_run, resumed_run = (
        rows_of(exports.analytics_refresh(spark, data.path, out)) for _ in range(2)
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids

    report_names = (
        "orders_per_store",
        "revenue_per_store",
        "lead_time_per_store",
        "state_dwell_stats",
    )
    standalone_reports = [
        unpivot_report(discover_jobs()[name](spark, data.path), name)
        for name in report_names
    ]
    assert_same_rows(
        first_run, [row for report in standalone_reports for row in rows_of(report)]
    )
    assert_same_rows(resumed_run, first_run)
    assert rows_read.value == sum(map(len, tables.values()))


def test_read_latest_export(spark, data, out):
    assert_same_rows(
        exports.read_latest_export(spark, data.path, out),
        expected.read_latest_export(data),
    )
    latest_snapshots = [
        row
        for row in expected.register_export_tables(data)
        if row["is_latest"] and row["table_name"] == "pedidos"
    ]
    assert len(read_rows(out / "unreadable")) == sum(
        row["bad_lines"] for row in latest_snapshots
    )


def test_schema_drift_adds_columns_to_registered_tables(spark, data):
    drift = rows_of(exports.export_schema_drift(spark, data.path, database="drifted"))
    assert_same_rows(drift, expected.export_schema_drift(data))
    for table, declared_schema in DECLARED_SCHEMAS.items():
        registered_df = spark.table(f"drifted.{table}")
        drifted_fields = {
            row["field"].lower() for row in drift if row["table_name"] == table
        }
        assert {name.lower() for name in registered_df.columns} == {
            *declared_schema.names,
            *drifted_fields,
            "snapshot",
        }


def test_register_export_tables_does_not_drop_managed_table(spark, odd, tmp_path):
    metastore.create_database(Folder(spark, str(tmp_path)), "precious")
    spark.range(3).write.saveAsTable("precious.pedidos")
    with pytest.raises(ValueError, match="not an external table"):
        exports.register_export_tables(spark, odd.path, database="precious")
    assert spark.table("precious.pedidos").count() == 3
