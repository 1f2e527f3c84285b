"""Tests for order lifecycle replay and stock allocation."""

from __future__ import annotations

import pytest

from comanda.cli import discover_jobs
from comanda.plans import orders
from comanda.sources.tables import PRODUCTS
from comanda.streaming import jobs
from tests.brute_force import events as expected
from tests.brute_force import tables
from tests.brute_force.values import index_by_key, group_by_key
from tests.support.compare import assert_same_rows, rows_of
from tests.support.datasets import at, read_rows, write_dataset

# Each scenario holds an event sequence (C = create, A = accept, R = reject), the seconds between
# events, and the hand-computed result: (transition count, final state, retry count).
SCENARIOS = {
    "delivered": ("CAAAAAA", [60] * 6, (7, "recibido", 0)),
    "kitchen retry": ("CARAAAAA", [60] * 7, (9, "recibido", 1)),
    "fourth rejection fails": ("CARRRR", [60] * 5, (10, "fallido", 4)),
    "retries are shared": ("CARRAAARR", [60] * 8, (13, "fallido", 4)),
    "longest delivery": ("CARRAAARAAAA", [60] * 11, (13, "recibido", 3)),
    "never picked up": ("C", [], (2, "fallido", 0)),
    "after the deadline": ("CAA", [60, 901], (3, "fallido", 0)),
    "on the deadline": ("CAAAAAA", [900] * 6, (7, "recibido", 0)),
    "rejections elsewhere advance": ("CRARRAR", [60] * 6, (7, "recibido", 0)),
    "stray events": ("ACCAAAAAAA", [60] * 9, (7, "recibido", 0)),
    "no second life": ("CCAAAAAA", [5000, *[60] * 6], (2, "fallido", 0)),
    "delivery retry": ("CAAAARAA", [60] * 7, (9, "recibido", 1)),
}


def generate_scenario_events():
    for name, (event_codes, gaps, _) in SCENARIOS.items():
        for step, code in enumerate(event_codes):
            yield {
                "ts": at(sum(gaps[:step])),
                "arrived_at": at(sum(gaps[:step]) + (500 if step % 2 == 0 else 0)),
                "source": "pedidos" if code == "C" else "cocina",
                "event_type": "CrearPedido" if code == "C" else "Empaquetado",
                "order_id": name,
                "status": "RECHAZADO" if code == "R" else None,
            }


@pytest.mark.parametrize(
    "job", [orders.order_lifecycle_replay, jobs.order_lifecycle_stream]
)
def test_scenarios_reach_expected_final_state(spark, tmp_path, job):
    events = [
        {"event_id": event_id, **event}
        for event_id, event in enumerate(generate_scenario_events())
    ]
    transitions_df = job(
        spark, write_dataset(tmp_path, order_events=events).path
    ).orderBy("seq")
    final_states = {
        row["pedido_id"]: (row["seq"], row["estado"], row["retry_count"])
        for row in rows_of(transitions_df)
    }
    assert final_states == {
        name: final_state for name, (_, _, final_state) in SCENARIOS.items()
    }


@pytest.mark.parametrize(
    "job",
    [
        "order_lifecycle_replay",
        "order_retries",
        "order_timeouts",
        "late_event_corrections",
        "fulfilment_report_from_events",
    ],
)
def test_job_matches_brute_force(spark, data, job):
    assert_same_rows(
        discover_jobs()[job](spark, data.path), getattr(expected, job)(data)
    )


@pytest.mark.parametrize(("timeout", "max_retries"), [(60, 0), (None, 5)])
def test_replay_with_custom_timeout_and_max_retries(spark, odd, timeout, max_retries):
    transitions_df = orders.order_lifecycle_replay(
        spark, odd.path, timeout_seconds=timeout, max_retries=max_retries
    )
    assert_same_rows(
        transitions_df,
        expected.flatten_runs(
            expected.runs(expected.get_unique_events(odd), timeout or 1e9, max_retries)
        ),
    )


def test_allocate_stock(spark, data, out):
    lines = rows_of(orders.allocate_stock(spark, data.path, out))
    assert_same_rows(lines, tables.allocate_stock(data))

    products = index_by_key(data["productos"], *PRODUCTS.key)
    for line in group_by_key(lines, lambda line: line["outcome"])["accepted"]:
        products[line["local_id"], line["producto_id"]]["stock"] -= line["cantidad"]
    assert_same_rows(read_rows(out / PRODUCTS.file_name), products.values())


def test_stock_shortages(spark, data):
    assert_same_rows(
        orders.stock_shortages(spark, data.path), tables.stock_shortages(data)
    )
