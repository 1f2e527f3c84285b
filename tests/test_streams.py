"""Tests for the streaming jobs. Each job is stopped and restarted between input batches."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from comanda.plans.orders import order_intake
from comanda.sources.folders import Folder
from comanda.sources.tables import HISTORY, NEW_ORDER_EVENTS, ORDERS, PRODUCTS
from comanda.sources.upsert_table import UpsertTable
from comanda.streaming import jobs
from tests.brute_force import events as expected
from tests.brute_force import requests, tables
from tests.brute_force.values import index_by_key, deduplicate, select_fields
from tests.support.compare import assert_same_rows, select_columns, rows_of
from tests.support.datasets import read_rows


def kept(spark, output_dir, table):
    """Return the rows of an upsert table maintained by a streaming job."""
    return rows_of(
        UpsertTable(
            Folder(spark, str(output_dir / table.name)), table.key, table.schema
        ).read()
    )


@pytest.mark.parametrize(
    ("job", "brute_force", "partitioned", "column"),
    [
        (jobs.event_routing, expected.event_routing, "routed", "route"),
        (
            jobs.staff_actions_to_events,
            requests.staff_actions_to_events,
            "actions",
            "outcome",
        ),
        (jobs.status_feed_ingest, expected.status_feed_ingest, "messages", "outcome"),
        (jobs.work_queue_stream, expected.work_queue_stream, "queues", "queue"),
    ],
)
def test_stream_writes_partitioned_output(
    spark, data, out, job, brute_force, partitioned, column
):
    result = rows_of(job(spark, data.path, out))
    assert_same_rows(result, brute_force(data))
    partition_dirs = {path.name for path in (out / partitioned).glob("*=*")}
    assert partition_dirs == {f"{column}={row[column]}" for row in result}


@pytest.mark.parametrize(
    "job",
    [
        "order_lifecycle_stream",
        "store_order_windows_stream",
        "employee_sessions_stream",
    ],
)
def test_stream_quarantines_late_events(spark, data, out, job):
    assert_same_rows(
        getattr(jobs, job)(spark, data.path, out, deliveries=3),
        getattr(expected, job)(data),
    )
    late_event_ids = [
        (event["event_id"],)
        for event in expected.get_unique_events(data)
        if expected.is_late(event)
    ]
    quarantined_rows = [
        row for row in read_rows(out / "set_aside") if row["reason"] == "late"
    ]
    assert sorted(select_columns(quarantined_rows, "event_id")) == sorted(
        late_event_ids
    )


def test_notification_stream_matches_reference(spark, data):
    notifications = rows_of(jobs.order_notification_stream(spark, data.path))
    assert all([notification.pop("message") for notification in notifications])
    assert_same_rows(notifications, expected.order_notification_stream(data))


def test_dashboard_stream_matches_reference(spark, data):
    assert_same_rows(
        jobs.live_store_dashboard_stream(spark, data.path),
        expected.live_store_dashboard_stream(data),
    )


def test_catalog_change_stream_matches_reference(spark, data):
    assert_same_rows(
        jobs.catalog_change_stream(spark, data.path),
        requests.catalog_change_stream(data),
    )


def test_stream_upserts_history_and_order_tables(spark, data, out):
    inserted_rows = rows_of(jobs.maintain_order_tables_stream(spark, data.path, out))
    assert_same_rows(inserted_rows, expected.maintain_order_tables_stream(data))

    updated_history = index_by_key(kept(spark, out, HISTORY), *HISTORY.key)
    initial_history = index_by_key(data[HISTORY.name], *HISTORY.key)
    assert len(updated_history) == len(initial_history) + len(inserted_rows)
    assert all(updated_history[key] == row for key, row in initial_history.items())

    expected_orders = index_by_key(data[ORDERS.name], *ORDERS.key)
    for key, change in index_by_key(
        expected.order_lifecycle_stream(data), *ORDERS.key
    ).items():
        expected_orders.get(key, {})["estado"] = change["estado"]
    assert_same_rows(kept(spark, out, ORDERS), expected_orders.values())


@pytest.mark.also_on_samples
def test_order_flow_end_to_end(spark, data, out, tmp_path):
    summary_df = jobs.order_flow_end_to_end(spark, data.path, out)

    created_orders = rows_of(
        order_intake(spark, data.path, tmp_path / "intake").filter(
            "outcome = 'created'"
        )
    )
    start_fields = {"source": "pedidos", "event_type": "CrearPedido"}
    start_events = [
        {**row, **start_fields, "ts": row["created_at"], "order_id": row["pedido_id"]}
        for row in created_orders
    ]
    published_events = [
        {
            **select_fields(
                row,
                *start_fields,
                "ts",
                "order_id",
                "local_id",
                "empleado_id",
                "status",
            ),
            "event_id": row["request_id"] - 2**63,
        }
        for row in [*start_events, *requests.staff_actions_to_events(data)]
    ]
    if Path(NEW_ORDER_EVENTS.path(data.path)).exists():
        order_id_by_request = dict(
            select_columns(created_orders, "request_id", "pedido_id")
        )
        published_events += [
            {**row, "order_id": order_id_by_request.get(row["request_id"])}
            for row in deduplicate(data[NEW_ORDER_EVENTS.name], "event_id")
            if not expected.is_late(row)
        ]
        assert not summary_df.filter("from_request AND estado = 'recibido'").isEmpty()
    runs = expected.runs(expected.get_on_time_events(data) + published_events)
    changes = expected.flatten_runs(runs)
    orders = index_by_key(
        read_rows(tmp_path / "intake" / ORDERS.file_name), *ORDERS.key
    )
    kitchen_completions = index_by_key(
        (change for change in changes if change["estado"] == "cocina_completa"),
        *ORDERS.key,
    )
    order_lines = list(
        tables.allocate_order_lines(
            data,
            [
                (row["ts"], orders[key])
                for key, row in kitchen_completions.items()
                if key in orders
            ],
        )
    )

    line_counts = Counter(
        (line["pedido_id"], line["outcome"] == "accepted") for line in order_lines
    )
    work_item_counts = Counter(
        item["pedido_id"] for item in expected.work_items(changes)
    )
    notification_by_status = {
        "recibido": "CorreoAgradecimiento",
        "fallido": "PedidoFallido",
    }
    created_order_ids = {row["pedido_id"] for row in created_orders}
    expected_summary = [
        {
            **select_fields(last_change, *ORDERS.key, "estado", "retry_count"),
            "started_at": run[0]["ts"],
            "changes": len(run),
            "from_request": last_change["pedido_id"] in created_order_ids,
            "stored_estado": (
                last_change["estado"]
                if (last_change["local_id"], last_change["pedido_id"]) in orders
                else None
            ),
            "work_items": work_item_counts[last_change["pedido_id"]],
            "lines_served": line_counts[last_change["pedido_id"], True],
            "lines_unserved": line_counts[last_change["pedido_id"], False],
            "notice": notification_by_status.get(last_change["estado"]),
        }
        for run in runs
        for last_change in run[-1:]
    ]
    assert_same_rows(summary_df, expected_summary)

    expected_products = index_by_key(data[PRODUCTS.name], *PRODUCTS.key)
    for key, line in index_by_key(
        (line for line in order_lines if line["outcome"] == "accepted"), *PRODUCTS.key
    ).items():
        expected_products[key]["stock"] = line["stock_after"]
    assert_same_rows(kept(spark, out, PRODUCTS), expected_products.values())
