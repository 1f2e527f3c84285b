"""Tests comparing the reporting jobs with their SQL definitions and hand-computed results."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from comanda.cli import discover_jobs
from comanda.plans import history, reports, sql
from comanda.sources.tables import HISTORY, ORDERS, read_tables
from comanda.transforms.reports import get_lead_time_page, compute_lead_times
from tests.brute_force import tables as expected
from tests.support.compare import assert_same_rows, select_columns, rows_of
from tests.support.datasets import read_rows, write_dataset

STATEMENTS = sql.load_statements()
SORTED_REPORTS = {
    "orders_per_store",
    "revenue_per_store",
    "order_lead_times",
    "lead_time_per_store",
    "state_dwell_stats",
    "store_state_dwell_stats",
}


@pytest.mark.also_on_samples
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_sql_definition(spark, data, job):
    result = discover_jobs()[job](spark, data.path)
    assert_same_rows(result, data.query(STATEMENTS[job]), ordered=job in SORTED_REPORTS)


@pytest.mark.parametrize(
    "job",
    [
        "delivery_odds_by_state",
        "customer_households",
        "catalog_image_urls",
        "harmonize_legacy_fields",
    ],
)
def test_job_matches_brute_force(spark, data, job):
    assert_same_rows(
        discover_jobs()[job](spark, data.path), getattr(expected, job)(data)
    )


def test_delivery_odds_with_closed_cycle_and_high_cardinality_states(spark, tmp_path):
    paths = [["procesando", f"typo {i}", "recibido"] for i in range(20_000)]
    paths += [["procesando", "ping", "pong", "ping"]] * 5_000
    history_rows = [
        {
            "pedido_id": str(order_id),
            "estado_id": str(step),
            "estado": state,
            "hora_inicio": "2025-04-01T10:00:00",
        }
        for order_id, path in enumerate(paths)
        for step, state in enumerate(path)
    ]
    orders = [
        {"local_id": "L", "pedido_id": str(order_id)} for order_id in range(len(paths))
    ]
    data = write_dataset(tmp_path, pedidos=orders, historial_estados=history_rows)

    result = history.delivery_odds_by_state(spark, data.path)
    odds = dict(select_columns(result, "estado", "p_delivered"))
    assert (odds["procesando"], odds["typo 7"], odds["ping"], odds["pong"]) == (
        0.8,
        1,
        0,
        0,
    )


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    """Return a dataset with delivered, retried, failed and open orders, plus orphaned history."""
    history_rows = [
        ("o1", "procesando", "10:00:50", "10:01:10"),
        ("o1", "en_preparacion", "10:01:10", "10:12:00"),
        ("o1", "recibido", "10:12:00", "10:12:00"),
        ("o2", "procesando", "10:00:00", "10:05:00"),
        ("o2", "en_preparacion", "10:05:00", None),
        ("o2", "procesando", "10:09:00", "10:09:00"),
        ("o2", "en_preparacion", "10:09:00", "11:01:59"),
        ("o2", "recibido", "11:01:59", "11:01:59"),
        ("o3", "procesando", "10:00:00", "10:15:00"),
        ("o3", "fallido", "10:15:00", "10:15:00"),
        ("o4", "procesando", "10:00:00", None),
        ("o9", "procesando", "10:00:00", "10:10:00"),
    ]
    orders = [
        ("o1", "L1", "10.00"),
        ("o2", "L1", "30.50"),
        ("o3", "L1", "20.00"),
        ("o4", "L2", None),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("worked"),
        pedidos=[
            {
                "pedido_id": order_id,
                "local_id": store_id,
                "costo": cost and Decimal(cost),
            }
            for order_id, store_id, cost in orders
        ],
        historial_estados=[
            {
                "pedido_id": order_id,
                "estado_id": f"{i:02}",
                "estado": state,
                "hora_inicio": f"2025-04-01T{start}",
                "hora_fin": end and f"2025-04-01T{end}",
            }
            for i, (order_id, state, start, end) in enumerate(history_rows)
        ],
    )


def values(result):
    return [tuple(row.values()) for row in rows_of(result)]


def test_revenue_counts_failed_orders_and_skips_null_totals(spark, worked):
    assert values(reports.revenue_per_store(spark, worked.path)) == [
        ("L1", 3, 60.5, pytest.approx(60.5 / 3)),
        ("L2", 1, None, None),
    ]


def test_lead_time_handles_tie_on_latest_end_time(spark, worked):
    assert values(reports.lead_time_per_store(spark, worked.path)) == [
        ("L1", 2, 36, 11, 61)
    ]


def test_dwell_minutes_are_truncated_before_averaging(spark, worked):
    assert values(reports.state_dwell_stats(spark, worked.path)) == [
        ("en_preparacion", 2, 31, 10, 52, pytest.approx(math.sqrt(882))),
        ("procesando", 4, 6, 0, 15, pytest.approx(math.sqrt(42.5))),
        ("fallido", 1, 0, 0, 0, None),
        ("recibido", 2, 0, 0, 0, 0),
    ]


def test_store_dwell_stats_exclude_orphaned_history(spark, worked):
    result = reports.store_state_dwell_stats(spark, worked.path, store="L1")
    assert select_columns(result, "estado", "total_pedidos", "tiempo_promedio_minutos")[
        :2
    ] == [
        ("en_preparacion", 2, 31),
        ("procesando", 3, 5),
    ]


@pytest.mark.parametrize(
    ("store", "counts"), [("", [("L1", 3), ("L2", 1)]), ("L2", [("L2", 1)]), ("l2", [])]
)
def test_store_filter(spark, worked, store, counts):
    assert values(reports.orders_per_store(spark, worked.path, store)) == counts


def test_pagination_for_single_store(spark, worked):
    page = reports.store_lead_time_pages(
        spark, worked.path, store="L1", page=2, page_size=1
    )
    assert values(page) == [("L1", "o1", 11, 2, 2, 2, 2, False, True)]


def test_pagination_for_all_stores(spark, worked):
    (summary,) = values(reports.lead_time_per_store(spark, worked.path))[:1]
    store_count = reports.lead_time_per_store(spark, worked.path).count()
    page = reports.store_lead_time_pages(spark, worked.path, page=1, page_size=1)
    assert values(page) == [
        (*summary, 1, 1, store_count, store_count, store_count > 1, False)
    ]


def test_empty_page_includes_pagination_metadata(spark, worked):
    page = reports.store_lead_time_pages(spark, worked.path, store="L2", page=1)
    assert values(page) == [(None, None, None, None, 1, 0, 1, False, False)]


def test_page_size_is_capped_and_empty_report_has_one_page(spark, worked):
    lead_times_df = compute_lead_times(
        *read_tables(spark, worked.path, HISTORY, ORDERS)
    )
    page = get_lead_time_page(lead_times_df, "L2", page=1, page_size=500)
    assert (page.page_size, page.total_items, page.total_pages) == (100, 0, 1)
    assert page.rows.isEmpty() and not page.has_next and not page.has_prev


@pytest.mark.parametrize(
    "options", [{"page": 0}, {"page_size": 0}, {"page": 0, "store": None}]
)
def test_rejects_invalid_pagination_options(spark, worked, options):
    with pytest.raises(ValueError):
        reports.store_lead_time_pages(spark, worked.path, **{"store": "L1", **options})


def test_saved_report_accepts_custom_sql_and_saves_each_run(spark, worked, out):
    query = """
        SELECT count(*) AS visits FROM IDENTIFIER(:history)
        WHERE pedido_id IN (SELECT pedido_id FROM IDENTIFIER(:orders) WHERE local_id = :store)
    """
    result = reports.saved_store_report(
        spark, worked.path, out, query, stores=["L1", "L2"]
    )
    assert values(result) == [("L1", 10), ("L2", 1)]
    assert len(list((out / "results").glob("run-*"))) == 2


def test_status_sync_updates_only_status_and_is_idempotent(spark, odd, out, tmp_path):
    status_by_key = {
        row[:2]: row[2]
        for row in select_columns(
            history.order_status_sync(spark, odd.path, out), *ORDERS.key, "estado"
        )
    }
    written = read_rows(out / ORDERS.file_name)
    assert_same_rows(
        written,
        [
            {**row, "estado": status_by_key[row["local_id"], row["pedido_id"]]}
            for row in odd["pedidos"]
        ],
    )

    synced = write_dataset(
        tmp_path / "synced", pedidos=written, historial_estados=odd["historial_estados"]
    )
    assert history.order_status_sync(spark, synced.path).filter("changed").isEmpty()
