"""Tests for the results and output tables of the jobs that process the API request log."""

from __future__ import annotations

import hashlib
import json

import pytest

from comanda.cli import discover_jobs
from comanda.plans import catalog, orders, people
from comanda.sources.tables import EMPLOYEES, ORDERS, PRODUCTS, STORES, USERS
from tests.brute_force import requests as expected
from tests.brute_force import tables
from tests.brute_force.values import (
    index_by_key,
    instant,
    select_fields,
    get_effective_role,
)
from tests.support.compare import assert_same_rows, select_columns, rows_of
from tests.support.datasets import (
    read_rows,
    make_request_log,
    make_token,
    write_dataset,
)


def filter_by_outcome(rows, outcome):
    return [row for row in rows if row["outcome"] == outcome]


def drop_column(rows, column):
    return [
        {name: value for name, value in row.items() if name != column} for row in rows
    ]


def assert_quarantined(out, rows, *success_outcomes):
    rejected = [
        (row["request_id"], row["outcome"])
        for row in rows
        if row["outcome"] not in success_outcomes
    ]
    assert sorted(
        select_columns(read_rows(out / "quarantine"), "request_id", "reason")
    ) == sorted(rejected)


def assert_rows_appended(out, data, table, new_rows):
    """Assert that the output table contains exactly the existing rows plus ``new_rows``.

    Appended rows are compared only on the columns present in ``new_rows``.
    """
    written = index_by_key(read_rows(out / table.file_name), *table.key)
    assert_same_rows(
        [written.pop(key) for key in index_by_key(data[table.name], *table.key)],
        data[table.name],
    )
    assert_same_rows(
        [select_fields(row, *new_rows[0]) for row in written.values()], new_rows
    )


@pytest.mark.parametrize(
    "job",
    [
        "token_audit",
        "access_audit",
        "order_status_lookup",
        "reprice_order_requests",
        "product_lookup",
        "product_list_pages",
        "product_keyset_pages",
        "product_price_history",
        "asset_cleanup_manifest",
        "employee_list_pages",
        "user_profile_lookup",
        "account_change_replay",
    ],
)
def test_job_matches_brute_force(spark, data, job):
    assert_same_rows(
        discover_jobs()[job](spark, data.path), getattr(expected, job)(data)
    )


@pytest.mark.also_on_samples
def test_order_intake(spark, data, out):
    result = rows_of(orders.order_intake(spark, data.path, out))
    assert_same_rows(drop_column(result, "pedido_id"), expected.order_intake(data))
    assert_quarantined(out, result, "created")

    created = filter_by_outcome(result, "created")
    assert len({row["pedido_id"] for row in result} - {None}) == len(created)
    assert_rows_appended(
        out,
        data,
        ORDERS,
        [
            select_fields(row, *ORDERS.key, "correo", "costo", "estado")
            for row in created
        ],
    )
    written = index_by_key(read_rows(out / ORDERS.file_name), *ORDERS.key)
    for key, row in index_by_key(created, *ORDERS.key).items():
        assert len(written[key]["productos"]) == row["line_count"]
        assert instant(written[key]["created_at"]) == row["created_at"]
    assert sorted(select_columns(read_rows(out / "events"), *ORDERS.key)) == sorted(
        select_columns(created, *ORDERS.key)
    )


def test_order_created_events(spark, data):
    result = rows_of(orders.order_created_events(spark, data.path))
    parsed = [{**row, "detail": json.loads(row["detail"])} for row in result]
    assert_same_rows(parsed, tables.order_created_events(data))


def test_product_intake(spark, data, out):
    result = rows_of(catalog.product_intake(spark, data.path, out))
    assert_same_rows(drop_column(result, "producto_id"), expected.product_intake(data))
    assert_quarantined(out, result, "created")

    created = filter_by_outcome(result, "created")
    new_rows = [
        {
            **select_fields(row, *PRODUCTS.key, "nombre", "precio", "stock"),
            "imagen_url": f"s3://fotos-carta/{row['object_key']}",
        }
        for row in created
    ]
    assert_rows_appended(out, data, PRODUCTS, new_rows)
    assets = sorted(select_columns(read_rows(out / "assets"), "object_key"))
    assert assets == sorted(set(select_columns(created, "object_key")))


def test_product_image_ingest(spark, data, out):
    result = rows_of(catalog.product_image_ingest(spark, data.path, out))
    assert_same_rows(result, expected.product_image_ingest(data))
    assert_quarantined(out, result, "stored", "overwritten")
    assets = [
        (row["object_key"], hashlib.sha256(row["content"]).hexdigest())
        for row in read_rows(out / "assets")
    ]
    assert sorted(assets) == sorted(
        select_columns(filter_by_outcome(result, "stored"), "object_key", "sha256")
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [("product_patch_merge", PRODUCTS), ("employee_patch_merge", EMPLOYEES)],
)
def test_patch_merge(spark, data, out, job, table):
    result = rows_of(discover_jobs()[job](spark, data.path, out))
    assert_same_rows(result, getattr(expected, job)(data))

    merged = index_by_key(result, *table.key)
    existing = index_by_key(data[table.name], *table.key)
    assert_same_rows(
        read_rows(out / table.file_name),
        [select_fields({**row, **merged[key]}, *row) for key, row in existing.items()],
    )
    decisions = read_rows(out / "decisions")
    assert len(filter_by_outcome(decisions, "updated")) == sum(
        row["patches_applied"] for row in result
    )
    assert_quarantined(out, decisions, "updated")


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("product_deletion", PRODUCTS),
        ("employee_deletion", EMPLOYEES),
        ("user_deletion", USERS),
    ],
)
def test_deletion(spark, data, out, job, table):
    result = rows_of(discover_jobs()[job](spark, data.path, out))
    assert_same_rows(result, getattr(expected, job)(data))
    assert_quarantined(out, result, "deleted")

    remaining = index_by_key(data[table.name], *table.key)
    deleted = [
        remaining.pop(key)
        for key in index_by_key(filter_by_outcome(result, "deleted"), *table.key)
    ]
    assert_same_rows(read_rows(out / table.file_name), remaining.values())
    if table is PRODUCTS:
        assert_same_rows(read_rows(out / "deleted"), deleted)
    if table is USERS:
        assert_same_rows(
            read_rows(out / "deleted"),
            [
                {
                    **select_fields(row, "correo", "nombre"),
                    "role": get_effective_role(row),
                }
                for row in deleted
            ],
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [("employee_registration", EMPLOYEES), ("user_registration", USERS)],
)
def test_registration(spark, data, out, job, table):
    result = rows_of(discover_jobs()[job](spark, data.path, out))
    assert_same_rows(result, getattr(expected, job)(data))
    assert_quarantined(out, result, "created")
    assert_rows_appended(
        out,
        data,
        table,
        [
            select_fields(row, *table.schema.names)
            for row in filter_by_outcome(result, "created")
        ],
    )


def test_user_update_merge(spark, data, out):
    result = rows_of(people.user_update_merge(spark, data.path, out))
    assert_same_rows(result, expected.user_update_merge(data))
    assert_quarantined(out, result, "updated")

    def to_account(row):
        return {
            **select_fields(row, "correo", "nombre", "contrasena"),
            "role": get_effective_role(row),
        }

    accounts = {row["correo"]: to_account(row) for row in data["usuarios"]}
    for row in filter_by_outcome(result, "updated"):
        accounts[row["target"]].update(
            {name: row[f"final_{name}"] for name in ("correo", "nombre", "role")}
        )
    assert_same_rows(
        map(to_account, read_rows(out / USERS.file_name)), accounts.values()
    )
    assert len({row["correo"] for row in accounts.values()}) == len(accounts)


def test_user_directory_merge(spark, data, out):
    assert_same_rows(
        people.user_directory_merge(spark, data.path, out),
        tables.user_directory_merge(data),
    )
    stores = [
        {
            **row,
            "gerente": row["gerente"]
            and select_fields(row["gerente"], "nombre", "correo"),
        }
        for row in data["locales"]
    ]
    assert_same_rows(read_rows(out / STORES.file_name), stores)


def test_registration_does_not_persist_plaintext_passwords(spark, tmp_path, out):
    # Dummy password, not a real credential.
    valid_body = {
        "nombre": "Ana",
        "correo": "ana@x.example",
        "contrasena": "never-on-disk",
        "role": "Cliente",
    }
    request_log = make_request_log(
        *[
            ("user_register", body)
            for body in (valid_body, valid_body, {**valid_body, "role": "Jefe"})
        ]
    )
    result = people.user_registration(
        spark, write_dataset(tmp_path / "data", api_requests=request_log).path, out
    )

    assert sorted(select_columns(result, "request_id", "outcome")) == [
        (0, "created"),
        (1, "duplicate"),
        (2, "bad_role"),
    ]
    assert "never-on-disk" not in repr(
        [read_rows(file) for file in out.rglob("part-*.parquet")]
    )


def test_released_email_is_reusable_in_replay_but_not_in_batch_merge(spark, tmp_path):
    data = write_dataset(
        tmp_path / "data",
        usuarios=[
            {"correo": "ana@x.example", "nombre": "Ana"},
            {"correo": "bo@x.example", "nombre": "Bo"},
        ],
        tokens=[make_token("ana", "Cliente"), make_token("bo", "Cliente")],
        api_requests=make_request_log(
            ("user_update", {"nuevo_correo": "anna@x.example"}, "ana"),
            ("user_update", {"nuevo_correo": "ana@x.example"}, "bo"),
            *[("user_update", {"nombre": f"Name {i}"}, "ana") for i in range(5)],
            ("user_update", {}, "ana"),
        ),
    )
    replayed = select_columns(
        people.account_change_replay(spark, data.path),
        "stored_correo",
        "correo",
        "nombre",
    )
    assert sorted(replayed) == [
        ("ana@x.example", "anna@x.example", "Ana"),
        ("bo@x.example", "ana@x.example", "Name 4"),
    ]
    merge_outcomes = dict(
        select_columns(
            people.user_update_merge(spark, data.path), "request_id", "outcome"
        )
    )
    assert (merge_outcomes[0], merge_outcomes[1]) == ("updated", "email_taken")
