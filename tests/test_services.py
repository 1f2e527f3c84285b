"""Tests for jobs that replay a whole service in time order, and for per-chain configuration."""

from __future__ import annotations

import random

import pytest

from comanda.plans import audits, catalog, orders, people
from comanda.sources.tables import EMPLOYEES, PRODUCTS
from comanda.streaming import jobs
from comanda.transforms import account_replay
from tests.brute_force import events, requests
from tests.brute_force.values import select_fields
from tests.support.compare import assert_same_rows, select_columns, rows_of
from tests.support.datasets import (
    at,
    make_event,
    read_rows,
    make_request_log,
    make_token,
    write_dataset,
)


@pytest.mark.also_on_samples
def test_catalog_flow_matches_reference(spark, data, out):
    result = rows_of(catalog.catalog_flow_end_to_end(spark, data.path, out))
    assert_same_rows(result, requests.catalog_flow_end_to_end(data))
    assert len(read_rows(out / PRODUCTS.file_name)) == len(result)
    stored_images = sorted(row["object_key"] for row in read_rows(out / "assets"))
    assert stored_images == sorted({row["object_key"] for row in result} - {None})


@pytest.mark.also_on_samples
def test_roster_history_matches_reference(spark, data, out):
    expected_history = requests.staff_roster_history(data)
    assert_same_rows(
        people.staff_roster_history(spark, data.path, out), expected_history
    )
    current_employees = [
        select_fields(row, *EMPLOYEES.schema.names)
        for row in expected_history
        if not row["ended_by"]
    ]
    assert_same_rows(read_rows(out / EMPLOYEES.file_name), current_employees)


@pytest.mark.also_on_samples
def test_action_audit_matches_reference(spark, data):
    assert_same_rows(
        audits.order_action_audit(spark, data.path), events.order_action_audit(data)
    )


def test_roster_and_audit_handle_hot_employee_key(spark, tmp_path, always_sliced):
    rng = random.Random(0)
    routes = ["employee_create", "employee_update", "employee_delete"]
    roles = ["Cocinero", "Repartidor"]
    bodies = [
        {
            "local_id": "L0",
            "dni": "E",
            "nombre": rng.choice("AB"),
            "apellido": "C",
            "role": role,
        }
        for role in rng.choices(roles, k=600)
    ]
    request_log = make_request_log(
        *[(rng.choice(routes), body, "boss") for body in bodies]
    )
    actions = [
        {**make_event(n, n / 2, "A", "o"), "empleado_id": "E"} for n in range(1, 500)
    ]
    data = write_dataset(
        tmp_path,
        tokens=[make_token("boss", "Admin")],
        api_requests=[{**row, "ts": at(row["request_id"] // 3)} for row in request_log],
        order_events=[make_event(0, 0, "C", "o"), *actions],
    )
    history_df = people.staff_roster_history(spark, data.path)
    assert_same_rows(history_df, requests.staff_roster_history(data))
    assert_same_rows(
        audits.order_action_audit(spark, data.path), events.order_action_audit(data)
    )


def test_alternating_account_updates_are_compacted_before_replay(
    spark, tmp_path, always_sliced, monkeypatch
):
    rng, api_calls = random.Random(1), []
    for i in range(9000):
        email = "hot@x.example" if i % 3 else f"u{rng.randrange(500)}@x.example"
        choices = [{"nombre": f"N{i}"}, {"rol": rng.choice(["Cliente", "Gerente"])}]
        choices += [choices[0] | choices[1]]
        if i % 15 == 0 or i % 2000 == 1:
            choices += [{"nuevo_correo": f"u{rng.randrange(600)}@x.example"}] * 9
        body = {"correo": email, **rng.choice(choices)}
        api_calls.append(("user_update", body, rng.choice(["admin", "manager"])))
    usernames = ["hot", *(f"u{i}" for i in range(500))]
    users = [
        {"correo": f"{name}@x.example", "rol": rng.choice(["Cliente", "Admin"])}
        for name in usernames
    ]
    tokens = [make_token("admin", "Admin"), make_token("manager", "Gerente")]
    data = write_dataset(
        tmp_path,
        usuarios=users,
        tokens=tokens,
        api_requests=make_request_log(*api_calls),
    )

    captured_dfs = []
    original_fn = account_replay._without_repeats
    monkeypatch.setattr(
        account_replay,
        "_without_repeats",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    accounts_df = people.account_change_replay(spark, data.path)
    assert_same_rows(accounts_df, requests.account_change_replay(data))
    assert captured_dfs[0].filter("correo = 'hot@x.example'").count() <= 25


def test_register_delete_cycles_are_compacted_before_replay(
    spark, tmp_path, always_sliced, monkeypatch
):
    rng, api_calls = random.Random(2), []
    for i in range(6000):
        email = "hot@x.example" if i % 3 else f"u{rng.randrange(200)}@x.example"
        name = f"N{i}"
        role = rng.choice(["Cliente", "Gerente"])
        # The password is a dummy test value.
        choices = [
            ("user_register", {"nombre": name, "role": role, "contrasena": "made-up"}),
            ("user_update", rng.choice([{"nombre": name}, {"rol": role}])),
            ("user_delete", {}),
        ]
        if i % 15 == 0 or i % 2000 == 1:
            choices = [
                ("user_update", {"nuevo_correo": f"u{rng.randrange(250)}@x.example"})
            ]
        route, body = rng.choice(choices)
        api_calls.append(
            (route, {"correo": email, **body}, rng.choice(["admin", "manager"]))
        )
    users = [{"correo": f"u{i}@x.example", "rol": "Cliente"} for i in range(0, 200, 2)]
    tokens = [make_token("admin", "Admin"), make_token("manager", "Gerente")]
    data = write_dataset(
        tmp_path,
        usuarios=users,
        tokens=tokens,
        api_requests=make_request_log(*api_calls),
    )

    captured_dfs = []
    original_fn = account_replay._without_repeats
    monkeypatch.setattr(
        account_replay,
        "_without_repeats",
        lambda df: captured_dfs.append(df) or original_fn(df),
    )
    accounts_df = people.account_change_replay(spark, data.path)
    assert_same_rows(accounts_df, requests.account_change_replay(data))
    assert captured_dfs[0].filter("correo = 'hot@x.example'").count() <= 50


def test_product_categories_are_configurable(spark, odd):
    result_df = catalog.product_intake(spark, odd.path, categories=["Sopas", "Tacos"])
    assert_same_rows(
        result_df.drop("producto_id"), requests.product_intake(odd, ["Sopas", "Tacos"])
    )
    unknown_category_df = catalog.catalog_flow_end_to_end(
        spark, odd.path, categories=["no such dish"]
    )
    assert unknown_category_df.filter("request_id IS NOT NULL").isEmpty()


def test_event_source_prefix_is_configurable(spark, odd, tmp_path):
    prefixed_events = [
        {**row, "source": f"chain.{row['source']}"} for row in odd["order_events"]
    ]
    data = write_dataset(
        tmp_path, order_events=[*prefixed_events, make_event(-7, 0, "C", "unprefixed")]
    )
    changes_df = orders.order_lifecycle_replay(spark, data.path, source_prefix="chain")
    assert_same_rows(changes_df, events.order_lifecycle_replay(odd))

    routed_df = jobs.event_routing(
        spark, data.path, deliveries=1, source_prefix="chain"
    )
    expected_routes = dict(
        select_columns(events.event_routing(odd), "event_id", "route")
    )
    assert dict(select_columns(routed_df, "event_id", "route")) == {
        **expected_routes,
        -7: "unrouted",
    }
