"""Brute-force reference implementations that replay the API request log sequentially."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from tests.brute_force import values as v
from tests.support.datasets import Dataset

PRODUCT_KEY = ("local_id", "producto_id")
EMPLOYEE_KEY = ("local_id", "dni")
PRODUCT_FIELDS = {
    "nombre": v.text,
    "descripcion": v.text,
    "categoria": v.text,
    "imagen_url": v.text,
    "precio": v.money,
    "stock": v.integer,
}


@dataclass
class ApiRequest:
    id: int
    ts: datetime
    route: str
    body: dict
    verdict: str
    email: str | None
    role: str | None

    def text(self, name: str) -> str | None:
        return v.text(self.body.get(name))

    def key(self, names: tuple[str, ...]) -> tuple:
        return tuple(self.text(name) or None for name in names)

    def answer(self, outcome: str, **columns: object) -> dict:
        return {"request_id": self.id, "outcome": outcome, **columns}

    @property
    def manages(self) -> bool:
        return self.role in ("Admin", "Gerente")

    def may_touch(self, email: str, role: str) -> bool:
        return (
            self.email == email
            or self.role == "Admin"
            or (self.role, role) == ("Gerente", "Cliente")
        )


def iter_requests(data: Dataset, *routes: str) -> Iterator[ApiRequest]:
    tokens = {row["token"]: row for row in data["tokens"]}
    log = v.deduplicate(data["api_requests"], "request_id")
    for row in sorted(log, key=lambda row: (row["ts"], row["request_id"])):
        if routes and row["route"] not in routes:
            continue
        bearer = re.sub("(?i)^bearer ", "", (row["auth_header"] or "").strip()).strip()
        token = tokens.get(bearer)
        verdict = (
            "no_token"
            if not bearer
            else "unknown" if not token else _check_token_expiry(token, row["ts"])
        )
        caller = (None, None)
        if verdict == "valid":
            caller = token["correo"] or token["user_id"] or None, v.get_effective_role(
                token
            )
        body = v.parse_json(row["body"], dict) or {}
        yield ApiRequest(
            row["request_id"], row["ts"], row["route"], body, verdict, *caller
        )


def _check_token_expiry(token: dict, now: datetime) -> str:
    if not token["expires"]:
        return "no_expiry"
    format_match = re.fullmatch(r"\S{10} \S{8}", token["expires"])
    expires_at = format_match and v.instant(token["expires"].replace(" ", "T"))
    return (
        "bad_expiry" if not expires_at else "expired" if now > expires_at else "valid"
    )


def _index_users_by_email(data: Dataset) -> dict[str, dict]:
    return {
        row["correo"]: {
            "correo": row["correo"],
            "nombre": row["nombre"],
            "role": v.get_effective_role(row),
        }
        for row in data["usuarios"]
    }


def token_audit(data: Dataset) -> Iterator[dict]:
    for request in iter_requests(data):
        caller = {"correo": request.email, "role": request.role}
        yield {
            "request_id": request.id,
            "route": request.route,
            "verdict": request.verdict,
            **caller,
        }


def access_audit(data: Dataset) -> Iterator[dict]:
    users = _index_users_by_email(data)
    product_routes = ("product_create", "product_update", "product_delete")
    employee_routes = (
        "employee_create",
        "employee_update",
        "employee_delete",
        "employee_list",
    )
    account_routes = ("password_change", "user_get", "user_update", "user_delete")
    for request in iter_requests(
        data, "order_create", *product_routes, *employee_routes, *account_routes
    ):
        target = (
            (request.text("correo") or request.email)
            if request.route in account_routes
            else None
        )
        identity_fields = {
            "caller": request.email,
            "caller_role": request.role,
            "target": target,
        }
        if request.route == "order_create":
            allowed = (request.role or "").lower() == "cliente"
        elif request.route not in account_routes[1:]:
            allowed = request.manages or (
                target is not None and target == request.email
            )
        elif target not in users:
            allowed = None
        elif request.route == "user_update" and request.text("rol") is not None:
            allowed = request.role == "Admin"
        else:
            allowed = request.may_touch(target, users[target]["role"])
        decision = {True: "allowed", False: "denied", None: "unknown_target"}[allowed]
        if not (request.role if request.route in product_routes else request.email):
            decision = "unauthenticated"
            identity_fields = dict.fromkeys(identity_fields)
        yield {
            "request_id": request.id,
            "route": request.route,
            **identity_fields,
            "decision": decision,
        }


def _validate_order(request: ApiRequest) -> tuple[str, int | None]:
    body = request.body
    if not request.email or request.role.lower() != "cliente":
        return "denied", None
    if not {"local_id", "direccion", "costo"} <= body.keys():
        return "missing_field", None
    for name in ("local_id", "direccion"):
        if not v.strip_to_none(body[name]):
            return f"bad_{name}", None
    if v.money(body["costo"]) is None or body["costo"] < 0:
        return "bad_costo", None
    if not isinstance(body.get("productos"), list) or not body["productos"]:
        return "bad_productos", None
    for line_no, line in enumerate(body["productos"]):
        line = line if isinstance(line, dict) else {}
        if (
            len(v.text(line.get("producto_id")) or "") < 3
            or (v.integer(line.get("cantidad")) or 0) < 1
        ):
            return "bad_line", line_no
    return "created", None


def order_intake(data: Dataset) -> Iterator[dict]:
    for request in iter_requests(data, "order_create"):
        outcome, bad_line_no = _validate_order(request)
        order = outcome == "created" and {
            **request.body,
            "correo": request.email,
            "costo": v.money(request.body["costo"]),
            "line_count": len(request.body["productos"]),
            "estado": "procesando",
            "created_at": request.ts,
        }
        output_columns = (
            "local_id correo direccion costo line_count estado created_at".split()
        )
        yield request.answer(
            outcome, bad_line_no=bad_line_no, **v.select_fields(order, *output_columns)
        )


def order_status_lookup(data: Dataset) -> Iterator[dict]:
    orders = v.index_by_key(data["pedidos"], "local_id", "pedido_id")
    for request in iter_requests(data, "order_status"):
        key = {
            name: v.strip_to_none(request.body.get(name))
            for name in ("local_id", "pedido_id")
        }
        order = orders.get(tuple(key.values()))
        if not request.email:
            outcome = "denied"
        elif None in key.values():
            outcome = "missing_key"
        else:
            outcome = (
                "not_found"
                if not order
                else "ok" if order["correo"] == request.email else "forbidden"
            )
        yield request.answer(
            outcome, **key, estado=order["estado"] if outcome == "ok" else None
        )


def _iter_product_patches(data: Dataset) -> Iterator[tuple[ApiRequest, tuple, dict]]:
    products = v.index_by_key(data["productos"], *PRODUCT_KEY)
    for request in iter_requests(data, "product_update"):
        raw_patch = {
            name: value
            for name, value in request.body.items()
            if name not in PRODUCT_KEY
        }
        if not (
            request.manages
            and request.key(PRODUCT_KEY) in products
            and raw_patch.keys() <= PRODUCT_FIELDS.keys()
        ):
            continue
        patch = {name: PRODUCT_FIELDS[name](value) for name, value in raw_patch.items()}
        if patch and all(
            patch[name] is not None or raw_patch[name] is None for name in patch
        ):
            yield request, request.key(PRODUCT_KEY), patch


def product_patch_merge(data: Dataset) -> list[dict]:
    products = {
        key: {
            **v.select_fields(row, *PRODUCT_KEY, *PRODUCT_FIELDS),
            "patches_applied": 0,
            "last_patched_at": None,
        }
        for key, row in v.index_by_key(data["productos"], *PRODUCT_KEY).items()
    }
    for request, key, patch in _iter_product_patches(data):
        products[key].update(patch, last_patched_at=request.ts)
        products[key]["patches_applied"] += 1
    return list(products.values())


def product_price_history(data: Dataset) -> Iterator[dict]:
    prices = {
        key: [(None, row["precio"])]
        for key, row in v.index_by_key(data["productos"], *PRODUCT_KEY).items()
    }
    for request, key, patch in _iter_product_patches(data):
        if "precio" in patch and patch["precio"] != prices[key][-1][1]:
            prices[key].append((request.ts, patch["precio"]))
    for key, versions in prices.items():
        end_times = [start for start, _ in versions[1:]] + [None]
        for version, ((start, price), end) in enumerate(zip(versions, end_times)):
            version_fields = {
                "version": version,
                "precio": price,
                "valid_from": start,
                "valid_to": end,
            }
            yield {**dict(zip(PRODUCT_KEY, key)), **version_fields}


def reprice_order_requests(data: Dataset) -> Iterator[dict]:
    versions_by_product = v.group_by_key(
        product_price_history(data), lambda row: (row["local_id"], row["producto_id"])
    )
    for request in iter_requests(data, "order_create"):
        if _validate_order(request)[0] != "created":
            continue
        catalog_total = 0
        unpriced_lines = 0
        stated_total = v.money(request.body["costo"])
        for line in request.body["productos"]:
            versions = versions_by_product.get(
                (request.body["local_id"], line["producto_id"]), []
            )
            prices_to_date = [
                row["precio"]
                for row in versions
                if (row["valid_from"] or request.ts) <= request.ts
            ]
            if prices_to_date and prices_to_date[-1] is not None:
                catalog_total += prices_to_date[-1] * line["cantidad"]
            else:
                unpriced_lines += 1
        yield {
            "request_id": request.id,
            "local_id": request.body["local_id"],
            "costo": stated_total,
            "unpriced_lines": unpriced_lines,
            "catalog_total": catalog_total,
            "difference": None if unpriced_lines else stated_total - catalog_total,
        }


def _validate_image_upload(request: ApiRequest) -> tuple[str | None, dict | None]:
    if not v.strip_to_none(request.body.get("imagen_b64")):
        return "no_image", None
    file_type = (
        (v.strip_to_none(request.body.get("file_type")) or "")
        .lower()
        .removeprefix("image/")
    )
    if file_type not in ("png", "jpg", "jpeg"):
        return "bad_file_type", None
    try:
        content = base64.b64decode(
            re.sub("^data:.*?;base64,", "", request.text("imagen_b64")), validate=True
        )
    except ValueError:
        return "bad_base64", None
    slug = re.sub(r"[\W_]", "-", request.text("nombre")).strip("-").lower()
    extension = "png" if file_type == "png" else "jpg"
    return None, {
        "object_key": f"{request.text('local_id').strip()}-{slug}.{extension}",
        "content_type": "image/png" if file_type == "png" else "image/jpeg",
        "size_bytes": len(content),
        "sha256": hashlib.sha256(content).hexdigest(),
    }


def product_image_ingest(data: Dataset) -> Iterator[dict]:
    seen_keys = set()
    for request in reversed(list(iter_requests(data, "product_create"))):
        if v.strip_to_none(request.body.get("local_id")) and v.strip_to_none(
            request.body.get("nombre")
        ):
            outcome, image = _validate_image_upload(request)
            if image:
                outcome = (
                    "overwritten" if image["object_key"] in seen_keys else "stored"
                )
                seen_keys.add(image["object_key"])
            yield request.answer(
                outcome,
                **v.select_fields(
                    image, "object_key", "content_type", "size_bytes", "sha256"
                ),
            )


def product_intake(data: Dataset, categories=v.CATEGORIES) -> Iterator[dict]:
    required = {
        "local_id",
        "nombre",
        "precio",
        "categoria",
        "stock",
        "imagen_b64",
        "file_type",
    }
    for request in iter_requests(data, "product_create"):
        body = request.body
        price = request.body.get("precio")
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", v.text(price) or ""):
            price = Decimal(price)
        product = {
            "local_id": v.strip_to_none(body.get("local_id")),
            "nombre": v.strip_to_none(body.get("nombre")),
            "precio": v.money(price),
            "descripcion": body.get("descripcion") or "",
            "categoria": body.get("categoria"),
            "stock": v.count(body.get("stock")),
        }
        error_checks = {
            "denied": not request.manages,
            "missing_field": not required <= body.keys(),
            "bad_nombre": not product["nombre"],
            "bad_local_id": not product["local_id"],
            "bad_precio": product["precio"] is None or price < 0,
            "bad_descripcion": not isinstance(body.get("descripcion"), str | None),
            "bad_categoria": product["categoria"] not in categories,
            "bad_stock": product["stock"] is None or product["stock"] < 0,
        }
        error = next((name for name, failed in error_checks.items() if failed), None)
        error, image = (error, None) if error else _validate_image_upload(request)
        output_fields = v.select_fields(
            image and {**product, **image}, *product, "object_key"
        )
        yield request.answer(error or "created", **output_fields)


def _evaluate_deletions(
    data: Dataset, route: str, table: str, key: tuple, *output_columns: str
) -> Iterator[dict]:
    rows = v.index_by_key(data[table], *key)
    for request in iter_requests(data, route):
        deleted = None
        if not request.manages or (table == "empleados" and not request.email):
            outcome = "denied"
        elif None in request.key(key):
            outcome = "missing_key"
        else:
            deleted = rows.pop(request.key(key), None)
            outcome = "deleted" if deleted else "not_found"
        yield request.answer(
            outcome,
            **dict(zip(key, request.key(key))),
            **v.select_fields(deleted, *output_columns),
        )


def product_deletion(data: Dataset) -> Iterator[dict]:
    return _evaluate_deletions(
        data, "product_delete", "productos", PRODUCT_KEY, "nombre", "precio", "stock"
    )


def employee_deletion(data: Dataset) -> Iterator[dict]:
    return _evaluate_deletions(
        data, "employee_delete", "empleados", EMPLOYEE_KEY, "nombre", "apellido", "role"
    )


def _get_deleted_product_keys(data: Dataset) -> set[tuple]:
    return set(
        v.index_by_key(
            (row for row in product_deletion(data) if row["outcome"] == "deleted"),
            *PRODUCT_KEY,
        )
    )


def catalog_change_stream(data: Dataset) -> Iterator[dict]:
    deleted_keys = _get_deleted_product_keys(data)
    for key, row in v.index_by_key(product_patch_merge(data), *PRODUCT_KEY).items():
        if key not in deleted_keys:
            yield v.select_fields(row, *PRODUCT_KEY, *PRODUCT_FIELDS)


def _parse_s3_url(url: str) -> tuple[str, str]:
    scheme, separator, rest = url.partition("://")
    if not separator or scheme not in ("s3", "http", "https"):
        return "fotos-carta", url if "/" in url and url == url.strip() else ""
    host, _, path = re.split("[?#]", rest)[0].partition("/")
    if scheme == "s3":
        return host, path.lstrip("/")
    if len(host.split(".")) > 3 and ".s3." in host:
        return host.partition(".s3.")[0], path.lstrip("/")
    return path.partition("/")[::2] if host.startswith("s3.") else ("", "")


def asset_cleanup_manifest(data: Dataset) -> Iterator[dict]:
    deleted_keys = _get_deleted_product_keys(data)
    deleted_counts = Counter()
    remaining_counts = Counter()
    for key, row in v.index_by_key(data["productos"], *PRODUCT_KEY).items():
        (deleted_counts if key in deleted_keys else remaining_counts)[
            _parse_s3_url(row["imagen_url"] or row["image_url"] or "")
        ] += 1
    for (bucket, key), num_deleted in deleted_counts.items():
        if bucket and key:
            counts = {
                "deleted_products": num_deleted,
                "remaining_products": remaining_counts[bucket, key],
            }
            yield {"bucket": bucket, "object_key": key, **counts}


def catalog_flow_end_to_end(data: Dataset) -> Iterator[dict]:
    products = v.index_by_key(data["productos"], *PRODUCT_KEY)
    categories = [
        row["categoria"] for row in products.values() if row["categoria"] is not None
    ]
    patches = {request.id: patch for request, _, patch in _iter_product_patches(data)}

    def get_image_location(row: dict) -> tuple[str, str]:
        return _parse_s3_url(row["imagen_url"] or row["image_url"] or "")

    deleted_images = set()
    for request in iter_requests(data, "product_update", "product_delete"):
        key = request.key(PRODUCT_KEY)
        if request.route == "product_delete" and request.manages and key in products:
            deleted_images.add(get_image_location(products.pop(key)))
        products.get(key, {}).update(patches.get(request.id, {}))

    output_columns = (
        *PRODUCT_KEY,
        "request_id",
        "nombre",
        "categoria",
        "precio",
        "stock",
        "object_key",
    )
    for row in products.values():
        yield {
            **v.select_fields(row, *output_columns),
            "image_lost": all(get_image_location(row))
            and get_image_location(row) in deleted_images,
        }
    for row in product_intake(data, categories):
        if row["outcome"] == "created":
            yield {**v.select_fields(row, *output_columns), "image_lost": False}


def product_lookup(data: Dataset) -> Iterator[dict]:
    products = v.index_by_key(data["productos"], *PRODUCT_KEY)
    for request in iter_requests(data, "product_get"):
        key = request.key(PRODUCT_KEY)
        outcome = (
            "missing_key"
            if None in key
            else "found" if key in products else "not_found"
        )
        output_fields = v.select_fields(
            products.get(key), "nombre", "precio", "categoria", "stock"
        )
        yield request.answer(outcome, **dict(zip(PRODUCT_KEY, key)), **output_fields)


def _filter_rows(rows: list[dict], **filters: str | None) -> list[dict]:
    return [
        row
        for row in rows
        if all(row[name] == value for name, value in filters.items() if value)
    ]


def _get_page_size(request: ApiRequest) -> int:
    size = v.count(request.body.get("size")) or 0
    return size if 1 <= size <= 100 else 10


def _build_page_response(
    request: ApiRequest, item_ids: list[str], column: str, refusal: str | None
) -> dict:
    size = _get_page_size(request)
    page = max(v.count(request.body.get("page")) or 0, 0)
    response = {
        "page": page,
        "size": size,
        "total_items": len(item_ids),
        "total_pages": -(-len(item_ids) // size),
        column: ",".join(item_ids[page * size :][:size]),
    }
    return (
        request.answer(refusal, **dict.fromkeys(response))
        if refusal
        else request.answer("ok", **response)
    )


def _iter_product_listings(data: Dataset) -> Iterator[tuple[ApiRequest, list[str]]]:
    products = data["productos"]
    for request in iter_requests(data, "product_list"):
        matches = _filter_rows(
            products,
            local_id=request.text("local_id"),
            categoria=request.text("categoria"),
        )
        yield request, sorted(row["producto_id"] for row in matches)


def product_list_pages(data: Dataset) -> Iterator[dict]:
    for request, product_ids in _iter_product_listings(data):
        if not request.text("after"):
            yield _build_page_response(
                request,
                product_ids,
                "producto_ids",
                None if request.text("local_id") else "missing_store",
            )


def product_keyset_pages(data: Dataset) -> Iterator[dict]:
    for request, product_ids in _iter_product_listings(data):
        if request.text("after") and not request.text("local_id"):
            yield request.answer(
                "missing_store", size=None, producto_ids=None, next_after=None
            )
        elif request.text("after"):
            page = [
                product_id
                for product_id in product_ids
                if product_id > request.text("after")
            ][: _get_page_size(request)]
            next_cursor = page[-1] if page else None
            yield request.answer(
                "ok",
                size=_get_page_size(request),
                producto_ids=",".join(page),
                next_after=next_cursor,
            )


def employee_list_pages(data: Dataset) -> Iterator[dict]:
    employees = data["empleados"]
    for request in iter_requests(data, "employee_list"):
        role = request.text("role") or request.text("rol")
        matches = v.index_by_key(
            _filter_rows(employees, local_id=request.text("local_id"), role=role),
            *EMPLOYEE_KEY,
        )
        employee_ids = ["/".join(key) for key in sorted(matches)]
        yield _build_page_response(
            request,
            employee_ids,
            "employees",
            None if request.manages and request.email else "denied",
        )


def employee_registration(data: Dataset) -> Iterator[dict]:
    conflict_outcomes = dict.fromkeys(
        v.index_by_key(data["empleados"], *EMPLOYEE_KEY), "exists"
    )
    required = (*EMPLOYEE_KEY, "nombre", "apellido", "role")
    for request in iter_requests(data, "employee_create"):
        row = {name: v.strip_to_none(request.body.get(name)) for name in required}
        missing = ",".join(name for name in required if not row[name])
        if not (request.manages and request.email):
            yield request.answer("denied", missing_fields=None, **dict.fromkeys(row))
        elif missing:
            yield request.answer(
                "missing_field", missing_fields=missing, **dict.fromkeys(row)
            )
        elif row["role"] not in v.STAFF_ROLES:
            yield request.answer("bad_role", missing_fields=None, **dict.fromkeys(row))
        else:
            key = row["local_id"], row["dni"]
            yield request.answer(
                conflict_outcomes.get(key, "created"), missing_fields=None, **row
            )
            conflict_outcomes.setdefault(key, "duplicate")


def employee_patch_merge(data: Dataset) -> list[dict]:
    employees = v.index_by_key(
        ({**row, "patches_applied": 0} for row in data["empleados"]), *EMPLOYEE_KEY
    )
    for request in iter_requests(data, "employee_update"):
        employee = employees.get(request.key(EMPLOYEE_KEY))
        patch = {
            name: request.text(name)
            for name in ("nombre", "apellido", "role")
            if request.text(name)
        }
        is_role_valid = (
            "role" not in request.body or request.body["role"] in v.STAFF_ROLES
        )
        if request.manages and request.email and employee and patch and is_role_valid:
            employee.update(patch, patches_applied=employee["patches_applied"] + 1)
    return list(employees.values())


def staff_roster_history(data: Dataset) -> list[dict]:
    tracked_fields = ("nombre", "apellido", "role")
    open_end_fields = {"valid_to": None, "ended_by": None}
    initial_rows = [
        {**row, "version": 0, "valid_from": None, **open_end_fields}
        for row in data["empleados"]
    ]
    current = v.index_by_key(initial_rows, *EMPLOYEE_KEY)
    version_numbers = Counter()
    history = list(current.values())
    registrations = {
        row["request_id"]: row for row in employee_registration(data) if row["dni"]
    }

    def open_version(row: dict, ts: datetime) -> None:
        key = row["local_id"], row["dni"]
        version_numbers[key] += 1
        values = v.select_fields(row, *EMPLOYEE_KEY, *tracked_fields)
        current[key] = {
            **values,
            "version": version_numbers[key],
            "valid_from": ts,
            **open_end_fields,
        }
        history.append(current[key])

    for request in iter_requests(
        data, "employee_create", "employee_update", "employee_delete"
    ):
        registration, key = registrations.get(request.id), request.key(EMPLOYEE_KEY)
        if (
            registration
            and (registration["local_id"], registration["dni"]) not in current
        ):
            open_version(registration, request.ts)
        if request.route == "employee_create" or not (
            request.manages and request.email and key in current
        ):
            continue
        updated = current[key] | {
            name: request.text(name) for name in tracked_fields if request.text(name)
        }
        if request.route == "employee_delete":
            current.pop(key).update(valid_to=request.ts, ended_by="delete")
        elif (
            request.body.get("role", "Cocinero") in v.STAFF_ROLES
            and updated != current[key]
        ):
            current[key].update(valid_to=request.ts, ended_by="update")
            open_version(updated, request.ts)
    return history


def _validate_sign_up(request: ApiRequest) -> tuple[str | None, dict | None]:
    user = {
        name: v.strip_to_none(request.body.get(name))
        for name in ("correo", "nombre", "role")
    }
    if not all([*user.values(), request.text("contrasena")]):
        return "missing_field", None
    if not re.fullmatch(v.EMAIL_PATTERN, user["correo"]):
        return "bad_email", None
    if len(request.text("contrasena")) < 6:
        return "short_password", None
    if user["role"] not in v.USER_ROLES:
        return "bad_role", None
    return None, {**user, "correo": user["correo"].lower()}


def user_registration(data: Dataset) -> Iterator[dict]:
    conflict_outcomes = dict.fromkeys(_index_users_by_email(data), "exists")
    for request in iter_requests(data, "user_register"):
        outcome, user = _validate_sign_up(request)
        if user:
            outcome = conflict_outcomes.get(user["correo"], "created")
            conflict_outcomes.setdefault(user["correo"], "duplicate")
        yield request.answer(
            outcome, **v.select_fields(user, "correo", "nombre", "role")
        )


def _check_account_access(
    request: ApiRequest, users: dict[str, dict], email: str | None
) -> str | None:
    if not request.email:
        return "denied"
    if email not in users:
        return "missing_key" if email is None else "not_found"
    return None if request.may_touch(email, users[email]["role"]) else "forbidden"


def user_deletion(data: Dataset) -> Iterator[dict]:
    users = _index_users_by_email(data)
    for request in iter_requests(data, "user_delete"):
        email = request.text("correo") or None
        error = _check_account_access(request, users, email)
        deleted = None if error else users.pop(email)
        yield request.answer(
            error or "deleted",
            correo=email,
            **v.select_fields(deleted, "nombre", "role"),
        )


def user_profile_lookup(data: Dataset) -> Iterator[dict]:
    users = _index_users_by_email(data)
    for request in iter_requests(data, "user_get"):
        email = request.email and (
            request.email if request.text("correo") is None else request.text("correo")
        )
        error = _check_account_access(request, users, email)
        output_fields = v.select_fields(
            None if error else users[email], "nombre", "role"
        )
        yield request.answer(error or "ok", correo=email, **output_fields)


def _evaluate_user_update(
    request: ApiRequest, users: dict[str, dict], taken
) -> tuple[str | None, str, dict]:
    """Validate a user update and return the target email, the outcome and the changed fields."""
    target = request.email and (request.text("correo") or request.email)
    if error := _check_account_access(request, users, target):
        return target, error, {}
    patch = {
        "nombre": request.text("nombre"),
        "role": request.text("rol"),
        "correo": request.text("nuevo_correo") or None,
    }
    if patch["role"] is not None and (
        request.role != "Admin" or patch["role"] not in v.USER_ROLES
    ):
        return target, "bad_role" if request.role == "Admin" else "forbidden", {}
    changes = {
        name: value
        for name, value in patch.items()
        if value not in (None, users[target][name])
    }
    if "correo" in changes and not re.search(r"@[^@]*\.[^@]*\Z", changes["correo"]):
        return target, "bad_email", {}
    if changes.get("correo") in taken:
        return target, "email_taken", {}
    return target, "updated" if changes else "no_change", changes


def user_update_merge(data: Dataset) -> Iterator[dict]:
    original_users = _index_users_by_email(data)
    updated_users = _index_users_by_email(data)
    results = []
    taken_emails = set(original_users)
    for request in iter_requests(data, "user_update"):
        target, outcome, changes = _evaluate_user_update(
            request, original_users, taken_emails
        )
        results.append((request, target, outcome, changes))
        if changes:
            updated_users[target].update(changes)
            taken_emails.add(updated_users[target]["correo"])
    for request, target, outcome, changes in results:
        final_fields = v.select_fields(
            changes and updated_users[target], "nombre", "role", "correo"
        )
        yield request.answer(
            outcome,
            target=target,
            campos_cambiados=",".join(changes).replace("role", "rol") or None,
            **{f"final_{name}": value for name, value in final_fields.items()},
        )


def account_change_replay(data: Dataset) -> list[dict]:
    users = {
        email: {**user, "stored_correo": email}
        for email, user in _index_users_by_email(data).items()
    }
    for request in iter_requests(data, "user_register", "user_update", "user_delete"):
        if request.route == "user_register":
            if user := _validate_sign_up(request)[1]:
                users.setdefault(user["correo"], {**user, "stored_correo": None})
        elif request.route == "user_delete":
            if not _check_account_access(
                request, users, request.text("correo") or None
            ):
                del users[request.text("correo")]
        else:
            target, _, changes = _evaluate_user_update(request, users, taken=users)
            if changes:
                user = {**users.pop(target), **changes}
                users[user["correo"]] = user
    return list(users.values())


def staff_actions_to_events(data: Dataset) -> Iterator[dict]:
    events_by_route = {
        "kitchen_start": ("cocina", "EnPreparacion"),
        "kitchen_done": ("cocina", "CocinaCompleta"),
        "packing_done": ("cocina", "Empaquetado"),
        "delivery_start": ("delivery", "PedidoEnCamino"),
        "delivery_done": ("delivery", "EntregaDelivery"),
        "order_confirm": ("cliente", "ConfirmarPedidoCliente"),
    }
    event_columns = ("source", "event_type", "order_id", "empleado_id", "status")
    for request in iter_requests(data, *events_by_route, "manual_event"):
        if request.route == "manual_event":
            detail = (
                request.body["detail"]
                if isinstance(request.body.get("detail"), dict)
                else {}
            )
            detail_values = [
                v.text(detail.get(name)) or None for name in event_columns[2:]
            ]
            event = request.text("type") and [
                request.text("source") or "manual",
                request.text("type"),
                *detail_values,
            ]
        else:
            actor = request.text("empleado_id") or (
                request.route == "order_confirm" and "CLIENTE"
            )
            event = [
                *events_by_route[request.route],
                request.text("order_id"),
                actor,
                "ACEPTADO",
            ]
            event = all(event) and event
        output_fields = v.select_fields(
            event and dict(zip(event_columns, event)), *event_columns
        )
        yield request.answer(
            "published" if event else "refused", ts=request.ts, **output_fields
        )
