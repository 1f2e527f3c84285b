"""Brute-force reference implementations of table jobs that are hard to express in SQL."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from operator import itemgetter

import numpy as np

from tests.brute_force import values as v
from tests.support.datasets import Dataset


def allocate_order_lines(
    data: Dataset, cooked_orders: Iterable[tuple]
) -> Iterator[dict]:
    """Allocate stock to ``(time, order)`` pairs chronologically and yield each line's outcome."""
    stock = {
        (row["local_id"], row["producto_id"]): row["stock"] or 0
        for row in data["productos"]
    }
    for _, order in sorted(
        cooked_orders, key=lambda pair: (pair[0], pair[1]["pedido_id"])
    ):
        for line_no, line in enumerate(order["productos"] or []):
            line = v.select_fields(line, "producto_id", "cantidad")
            key = order["local_id"], line["producto_id"]
            quantity = 1 if line["cantidad"] is None else line["cantidad"]
            if key not in stock:
                outcome = "unknown_product"
            else:
                outcome = (
                    "bad_quantity"
                    if quantity < 1
                    else "refused" if stock[key] < quantity else "accepted"
                )
                stock[key] -= quantity if outcome == "accepted" else 0
            line_key = {
                **v.select_fields(order, "local_id", "pedido_id"),
                "line_no": line_no,
            }
            yield {
                **line_key,
                **line,
                "cantidad": quantity,
                "outcome": outcome,
                "stock_after": stock.get(key),
            }


def allocate_stock(data: Dataset) -> Iterator[dict]:
    cooked_at = {}
    for row in data["historial_estados"]:
        if row["estado"] == "cocina_completa" and (
            start := v.instant(row["hora_inicio"])
        ):
            cooked_at[row["pedido_id"]] = min(
                start, cooked_at.get(row["pedido_id"], start)
            )
    orders = [order for order in data["pedidos"] if order["pedido_id"] in cooked_at]
    return allocate_order_lines(
        data, [(cooked_at[order["pedido_id"]], order) for order in orders]
    )


def stock_shortages(data: Dataset) -> Iterator[dict]:
    lines = v.group_by_key(
        allocate_stock(data), itemgetter("local_id", "producto_id", "outcome")
    )
    for key, product in v.index_by_key(
        data["productos"], "local_id", "producto_id"
    ).items():
        served_units, refused_units = [
            sum(line["cantidad"] for line in lines[*key, outcome])
            for outcome in ("accepted", "refused")
        ]
        if refused_units:
            yield {
                **v.select_fields(
                    product, "local_id", "producto_id", "nombre", "stock"
                ),
                "served_units": served_units,
                "refused_units": refused_units,
                "lost_value": refused_units * (product["precio"] or 0),
            }


def delivery_odds_by_state(data: Dataset) -> Iterator[dict]:
    state_events = sorted(
        (row["pedido_id"], start, row["estado_id"], row["estado"])
        for row in data["historial_estados"]
        if row["estado"] is not None and row["empleado"] != "SYSTEM_RETRY"
        if (start := v.instant(row["hora_inicio"]))
    )
    events_by_order = v.group_by_key(state_events, itemgetter(0))
    for store_id, orders in v.group_by_key(
        data["pedidos"], itemgetter("local_id")
    ).items():
        paths = [
            [event[-1] for event in events_by_order[order["pedido_id"]]]
            for order in orders
        ]
        states = sorted({state for path in paths for state in path})
        transition_counts = np.zeros((len(states), len(states)))
        for from_state, to_state in (pair for path in paths for pair in pairwise(path)):
            transition_counts[states.index(from_state), states.index(to_state)] += 1
        outgoing_counts = transition_counts.sum(axis=1)
        is_absorbing = np.isin(states, ["recibido", "fallido"]) | (outgoing_counts == 0)
        transition_matrix = np.where(
            is_absorbing[:, None],
            np.eye(len(states)),
            transition_counts / np.maximum(outgoing_counts, 1)[:, None],
        )
        delivery_probabilities = np.linalg.matrix_power(
            transition_matrix, 2**16
        ) @ np.isin(states, ["recibido"])
        for state, count, probability in zip(
            states, outgoing_counts, delivery_probabilities
        ):
            yield {
                "local_id": store_id,
                "estado": state,
                "transitions": int(count),
                "p_delivered": probability,
            }


def customer_households(data: Dataset) -> Iterator[dict]:
    orders = [order for order in data["pedidos"] if order["correo"]]
    orders_by_customer = v.group_by_key(orders, itemgetter("correo"))
    households = {customer: {customer} for customer in orders_by_customer}
    for address, address_orders in v.group_by_key(
        orders, lambda order: (order["direccion"] or "").strip().lower()
    ).items():
        if address:
            household = set().union(
                *[households[order["correo"]] for order in address_orders]
            )
            households.update(dict.fromkeys(household, household))
    for customer, household in households.items():
        order_count = sum(len(orders_by_customer[member]) for member in household)
        yield {
            "correo": customer,
            "household": min(household),
            "members": len(household),
            "household_orders": order_count,
        }


def user_directory_merge(data: Dataset) -> Iterator[dict]:
    accounts = [
        {
            **v.select_fields(user, "correo", "nombre", "local_id"),
            "role": v.get_effective_role(user),
        }
        for user in data["usuarios"]
    ]
    managers = [
        {
            **v.select_fields(store["gerente"], "correo", "nombre"),
            "role": "Gerente",
            "local_id": store["local_id"],
        }
        for store in sorted(data["locales"], key=itemgetter("local_id"))
    ]
    candidates = [
        *[{**user, "origin": "admin"} for user in accounts if user["role"] == "Admin"],
        *[{**manager, "origin": "manager"} for manager in managers],
        *[{**user, "origin": "user"} for user in accounts if user["role"] != "Admin"],
    ]
    for email, matches in v.group_by_key(candidates, itemgetter("correo")).items():
        if email:
            yield {**matches[0], "candidates": len(matches)}


def catalog_image_urls(data: Dataset) -> Iterator[dict]:
    for product in data["productos"]:
        slug = url = None
        if product["nombre"] is not None:
            normalized_name = (
                product["nombre"].lower().translate(str.maketrans("áéíóúñ ", "aeioun-"))
            )
            slug = re.sub(r"[^\w-]", "", normalized_name)
            url = f"https://cdn.tienda.example/productos/{product['local_id'].lower()}/{slug}.jpg"
        urls = {
            "standard_url": url,
            "imagen_url": product["imagen_url"] or product["image_url"] or url,
        }
        yield {
            **v.select_fields(product, "local_id", "producto_id"),
            "slug": slug,
            **urls,
        }


def order_created_events(data: Dataset) -> Iterator[dict]:
    for order in data["pedidos"]:
        lines = [
            v.select_fields(line, "nombre", "cantidad")
            for line in order["productos"] or []
        ]
        valid_lines = [line for line in lines if None not in line.values()]
        key = v.select_fields(order, "pedido_id", "local_id")
        yield {
            **key,
            "source": "pedidos",
            "event_type": "CrearPedido",
            "detail": {**key, "productos": valid_lines},
            "kept_lines": len(valid_lines),
            "dropped_lines": len(lines) - len(valid_lines),
            "kept_units": sum(line["cantidad"] for line in valid_lines),
        }


def harmonize_legacy_fields(data: Dataset) -> Iterator[dict]:
    def coalesce_field(
        table: str, key: list, field: str, candidates: dict, default: str | None = None
    ) -> dict:
        source, value = next(
            ((name, value) for name, value in candidates.items() if value),
            ("default", default),
        )
        key_fields = dict(zip(("key1", "key2"), [*key, None]))
        return {
            "table_name": table,
            **key_fields,
            "field": field,
            "value": value,
            "taken_from": source,
        }

    for row in data["usuarios"]:
        yield coalesce_field(
            "usuarios",
            [row["correo"]],
            "role",
            v.select_fields(row, "rol", "role"),
            "Cliente",
        )
    for row in data["tokens"]:
        yield coalesce_field(
            "tokens",
            [row["token"]],
            "role",
            v.select_fields(row, "rol", "role"),
            "Cliente",
        )
        yield coalesce_field(
            "tokens",
            [row["token"]],
            "correo",
            v.select_fields(row, "correo", "user_id"),
        )
    for row in data["productos"]:
        key = [row["local_id"], row["producto_id"]]
        yield coalesce_field(
            "productos",
            key,
            "imagen_url",
            v.select_fields(row, "imagen_url", "image_url"),
        )
    for row in data["historial_estados"]:
        details = v.parse_json(row["details"], dict) or {}
        nested_details = (
            details["details"] if isinstance(details.get("details"), dict) else {}
        )
        store_id_candidates = {
            "local_id": v.text(details.get("local_id")),
            "details.local_id": v.text(nested_details.get("local_id")),
        }
        yield coalesce_field(
            "historial_estados",
            [row["pedido_id"], row["estado_id"]],
            "local_id",
            store_id_candidates,
            "UNKNOWN",
        )
