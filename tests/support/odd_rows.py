"""Generate a small edge-case dataset. All values are synthetic test data, including the
passwords, the tokens and the corrupted JSON.

Values are sampled from short lists so that ties, duplicates and key collisions are common. Keys
are skewed: one store, order, customer and product each account for about a third of their rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

from comanda.vocabulary import ADVANCE_SOURCES, ADVANCE_TYPES, LEGACY_STAGES, STAGES

UTC = timezone.utc
STORES = ["LOCAL-001", "LOCAL-002", "local-002", "007", "Ñ 😀", "UNKNOWN", ""]
EMAILS = [f"{name}@x.example" for name in "ana bo cy di ed flo gus hal Ana ñu".split()]
UNREGISTERED_EMAILS = [f"new{number}@x.example" for number in range(6)]
PRODUCTS = [
    "p-hot",
    *[f"p-{number:02}" for number in range(12)],
    "P-01",
    "p-\uffee",
    "p-😀",
    "p,x",
]
EMPLOYEE_IDS = [f"E{number}" for number in range(8)]
STATES = [
    *STAGES,
    *LEGACY_STAGES,
    "fallido",
    "fallido",
    "entregado",
    "RECIBIDO",
    "recibido ",
    "",
    None,
]
NAMES = [
    "Sopa",
    "Ají  de Ñu!",
    " Té\u00a0",
    "ΟΔΟΣ",
    "🌶",
    "a\nb",
    'say "x"\\',
    "Crème_2-½",
    "",
    None,
]
ROLES = ["Cliente", "Cliente", "Gerente", "Admin", "cliente", "", None]
AMOUNTS = [
    Decimal(text) for text in "0 0.01 10.00 10.01 33.35 -5.25 99999999.99".split()
] + [None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2025",
    "2025-02-30T10:00:00",
    "2025-04-01 10:00:00",
    "2025-04-01T10:00:00\n",
]
URLS = [
    "s3://b/k 1.png",
    "s3://b//k 1.png?v=2",
    "s3://b",
    "https://b.c.s3.z.example/k%20.png#x",
    "https://b.s3.example/k.png",
    "http://s3.z.example/b/dir/k.png",
    "https://s3.z.example/b",
    "https://cdn.example/k.png",
    "S3://b/k.png",
    "dir/k.png?x",
    " dir/k.png",
    "k.png",
    "",
    None,
]


class RawJson(str):
    """JSON text that is written to a document verbatim, without encoding."""


EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -1,
    7,
    [],
    {},
    [1],
    "",
    " ",
    "\u2003",
    "x",
    "12",
    " 3",
    "12.505",
    "-1",
]
EDGE_CASE_VALUES += map(
    RawJson, "2.0 2.5 1e1 -0.001 1.005 3000000000 1e30 123456789012345678901".split()
)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table. The output is deterministic for a given seed."""
    generator = _TableGenerator(seed)
    orders = generator.orders()
    return {
        "locales": generator.stores(),
        "usuarios": generator.users(),
        "empleados": generator.employees(),
        "productos": generator.products(),
        "pedidos": orders,
        "historial_estados": generator.history(),
        "tokens": generator.tokens(),
        "order_events": generator.events(orders),
        "api_requests": generator.requests(orders),
        "status_messages": generator.status_messages(),
        "export_lines": generator.export_lines(),
        "load_files": generator.load_files(),
    }


def _to_json(value: object) -> str:
    if isinstance(value, RawJson):
        return value
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(f"{json.dumps(k)}: {_to_json(v)}" for k, v in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",\n".join(map(_to_json, value)) + "]"
    return json.dumps(value)


def _deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


class _TableGenerator(random.Random):
    def skewed(self, values):
        """Return the first of ``values`` a third of the time, otherwise a uniform choice."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def order_id(self) -> str:
        return f"o{self.randrange(150)}"

    def iso(self, timestamp: datetime) -> str | None:
        if self.random() < 0.08:
            return self.choice(INVALID_TIMESTAMPS)
        lima_iso = timestamp.astimezone(timezone(timedelta(hours=-5))).isoformat()
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        return self.choice([naive_iso, naive_iso, naive_iso + "Z", lima_iso])

    def log_time(self) -> datetime:
        return datetime(2025, 5, 10, tzinfo=UTC) + timedelta(
            hours=self.randrange(40), milliseconds=7
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * 20

    def spoiled(self, document: dict) -> dict:
        """Return a copy of ``document``, occasionally with a field dropped, mistyped or added."""
        document, field_name = dict(document), self.choice([*document, "extra"])
        random_draw = self.random()
        if random_draw < 0.1:
            document.pop(field_name, None)
        elif random_draw < 0.35:
            document[field_name] = self.choice(EDGE_CASE_VALUES)
        return document

    def json_text(self, value: object) -> str:
        text = _to_json(value)
        if self.random() < 0.07:
            return self.choice(
                [text[:-1], text + " x", text + text, f"[{text}]", "null", "", " ", "5"]
            )
        return self.choice([text, f" {text}\t"])

    def stores(self) -> list[dict]:
        def make_manager() -> dict | None:
            email = self.choice([*EMAILS[:4], "boss@x.example", "", None])
            return {
                "nombre": self.choice(NAMES),
                "correo": email,
                "contrasena": "made-up-secret",
            }

        store_ids = [*STORES[:2], "007", *[f"idle-{number}" for number in range(12)]]
        return [
            {"local_id": store_id, "gerente": make_manager()} for store_id in store_ids
        ] + [{"local_id": "bare"}]

    def users(self) -> list[dict]:
        return [
            {
                "correo": email,
                "nombre": self.choice(NAMES),
                "contrasena": "made-up-stored",
                "role": self.choice(ROLES),
                "rol": self.skewed([None, *ROLES]),
            }
            for email in [*EMAILS[:-1], ""]
        ]

    def employees(self) -> list[dict]:
        roles = ["Cocinero", "Repartidor", "Despachador", "cocinero", "", None]
        rows = [
            {
                "local_id": self.skewed(STORES),
                "dni": self.choice(EMPLOYEE_IDS),
                "nombre": self.choice(NAMES),
                "apellido": self.choice(NAMES),
                "role": self.skewed(roles),
            }
            for _ in range(50)
        ]
        return _deduplicate(rows, "local_id", "dni")

    def products(self) -> list[dict]:
        rows = [
            {
                "local_id": self.skewed(STORES),
                "producto_id": self.skewed(PRODUCTS),
                "nombre": self.choice(NAMES),
                "precio": self.choice(AMOUNTS),
                "categoria": self.choice(
                    ["Sopas", "Sopas", "Postres", "sopas", "", None]
                ),
                "stock": self.choice([0, 1, 5, 17, 60, 200, -2, None]),
                "imagen_url": self.choice(URLS),
                "image_url": self.choice(URLS),
            }
            for _ in range(170)
        ]
        return _deduplicate(rows, "local_id", "producto_id")

    def lines(self) -> list[dict | None] | None:
        if self.random() < 0.05:
            bulk_products = self.sample(
                [*PRODUCTS, *[f"bulk-{number}" for number in range(40)]], 40
            )
            return [
                {"producto_id": product, "cantidad": 1} for product in bulk_products
            ]
        lines = [
            {
                "producto_id": self.skewed([*PRODUCTS, "gone", None]),
                "cantidad": self.choice([1, 1, 2, 3, 4, 9, 40, 0, -1, None]),
                "nombre": self.choice(NAMES),
            }
            for _ in range(self.randrange(7))
        ]
        return self.choice([lines] * 12 + [None, [None, *lines]])

    def orders(self) -> list[dict]:
        streets = [f"Calle {number}" for number in range(250)]
        addresses = [*streets, *["\u00a0CALLE 1\t", "calle 2", " ", "", None] * 15]
        customers = [
            *EMAILS,
            *[f"guest{number}@x.example" for number in range(40)],
            "",
            None,
        ]
        period_end = datetime(2025, 5, 26, tzinfo=UTC)
        ages_seconds = [
            -5,
            0,
            59.999999,
            60,
            3600,
            *range(86400, 80 * 86400, 86400 * 3 // 2),
        ]
        rows = [
            {
                "local_id": self.skewed(STORES),
                "pedido_id": "o0" if number < 2 else self.order_id(),
                "correo": self.skewed(customers),
                "productos": self.lines(),
                "costo": self.choice(AMOUNTS),
                "direccion": self.choice(addresses),
                "estado": self.choice(STATES),
                "created_at": self.iso(
                    period_end - timedelta(seconds=self.choice(ages_seconds))
                ),
            }
            for number in range(260)
        ]
        return _deduplicate(rows, "local_id", "pedido_id")

    def history(self) -> list[dict]:
        details = [
            '{"local_id": "A", "error": "timeout"}',
            '{"local_id": "", "details": {"local_id": "B"}, "error": ""}',
            '{"local_id": 5, "details": "{\\"local_id\\": \\"C\\"}", "error": 5}',
            '{"error": "cut"',
            '{"error": "tail"} x',
            '"text"',
            None,
        ]
        rows = []
        for order_number in [*range(160), *[0] * 70]:
            start = datetime(2025, 5, 4, 22, tzinfo=UTC) + timedelta(
                minutes=self.randrange(0, 120, 5)
            )
            for state in self.choice(
                [STAGES, STAGES, LEGACY_STAGES, STAGES[:3], [*STAGES[:2], "fallido"]]
            ):
                end = start + timedelta(
                    seconds=self.choice([0, 20.5, 60, 300, 300, 900, -90])
                )
                rows.append(
                    {
                        "pedido_id": f"o{order_number}",
                        "estado_id": f"{self.getrandbits(48):012x}",
                        "estado": self.choice(STATES) if self.random() < 0.1 else state,
                        "hora_inicio": self.iso(start),
                        "hora_fin": self.iso(end),
                        "empleado": self.choice(
                            [*EMPLOYEE_IDS, "SYSTEM", "SYSTEM_RETRY", None]
                        ),
                        "details": self.choice(details),
                    }
                )
                start = max(start, end)
        return rows

    def tokens(self) -> list[dict]:
        expiries = [
            "2025-05-10 20:00:00",
            "2025-05-10T20:00:00",
            "2025-02-30 00:00:00",
            " ",
            "",
            None,
        ]
        token_owners = [
            ("Admin", EMAILS[0]),
            ("Gerente", EMAILS[1]),
            ("Gerente", None),
            ("CLIENTE", EMAILS[2]),
        ]
        token_owners += [(role, email) for role, email in zip(ROLES, EMAILS)]
        valid_tokens = [
            {
                "token": f"t{number}",
                "user_id": email,
                "rol": role,
                "expires": "2030-01-01 00:00:00",
            }
            for number, (role, email) in enumerate(token_owners)
        ]
        legacy_tokens = [
            {
                "token": f"t{number}",
                "correo": EMAILS[3],
                "user_id": "x",
                "role": "Admin",
                "expires": expiry,
            }
            for number, expiry in enumerate(expiries, len(valid_tokens))
        ]
        return [*valid_tokens, *legacy_tokens, {**valid_tokens[0], "token": ""}]

    def events(self, orders: list[dict]) -> list[dict]:
        rows = []
        for order in [*orders[:90], *[orders[0]] * 40]:
            event_time = datetime(2025, 5, 25, 18, tzinfo=UTC) + timedelta(
                minutes=self.randrange(0, 365, 5)
            )
            rejection_rate = self.choice([0, 0.3, 0.8])
            for step in range(self.randrange(1, 14)):
                is_start_event = self.random() < (0.9 if step == 0 else 0.05)
                delay = self.choice(
                    [0, 1, 1, 1, 120, 590, 600, 600, 600.000001, 3000, -7200]
                )
                rows.append(
                    {
                        "ts": event_time,
                        "arrived_at": event_time + timedelta(seconds=delay),
                        "source": (
                            "pedidos"
                            if is_start_event
                            else self.choice([*ADVANCE_SOURCES * 6, "Cocina"])
                        ),
                        "event_type": (
                            "CrearPedido"
                            if is_start_event
                            else self.choice([*ADVANCE_TYPES * 4, "X"])
                        ),
                        "order_id": self.choice([order["pedido_id"]] * 30 + ["", None]),
                        "local_id": (
                            self.choice([order["local_id"]] * 5 + [None])
                            if is_start_event
                            else None
                        ),
                        "empleado_id": self.skewed(
                            [*EMPLOYEE_IDS, *[f"T{n}" for n in range(30)], "", None]
                        ),
                        "status": (
                            "RECHAZADO"
                            if self.random() < rejection_rate
                            else self.choice(["ACEPTADO", "rechazado", None])
                        ),
                    }
                )
                event_time += timedelta(
                    seconds=self.choice(
                        [0, 0.5, 60, 60, 60, 300] * 3 + [900, 900.000001]
                    )
                )
        rows.sort(key=lambda row: row["arrived_at"])
        return self.with_repeats(
            [{"event_id": number, **row} for number, row in enumerate(rows)]
        )

    def document(self, table: str) -> dict:
        """Generate a document for a stored table. Most, but not all, are valid."""
        store = self.skewed(STORES)
        timestamp = self.iso(self.log_time())
        person = {
            "nombre": self.choice(NAMES),
            "correo": self.choice([*EMAILS, "a@b", "a b@c.d"]),
        }
        person["contrasena"] = self.choice(
            ["made-up-secret", "made-up-secret", "😀😀😀😀😀"]
        )
        line = {
            "producto_id": self.skewed([*PRODUCTS, "ab"]),
            "cantidad": self.randrange(1, 4),
        }
        return {
            "pedidos": {
                "local_id": store,
                "pedido_id": f"o{self.randrange(15)}",
                "correo": EMAILS[0],
                "productos": [
                    self.choice(
                        [
                            line,
                            line,
                            line,
                            self.spoiled(line),
                            self.choice(EDGE_CASE_VALUES),
                        ]
                    )
                    for _ in range(self.choice([0, 1, 1, 1, 2, 3]))
                ],
                "costo": self.choice([10, 10.0, 12.345, 0, -3]),
                "direccion": self.choice(["Calle 1", " Calle 1 "]),
                "estado": self.choice(["procesando", "cocinando", "fallido"]),
                "created_at": timestamp,
            },
            "historial_estados": {
                "pedido_id": f"o{self.randrange(5)}",
                "estado_id": str(self.randrange(5)),
                "estado": self.choice(STATES),
                "hora_inicio": timestamp,
                "hora_fin": timestamp,
                "empleado": "E1",
            },
            "productos": {
                "local_id": store,
                "producto_id": self.skewed([*PRODUCTS, ""]),
                "nombre": self.choice(NAMES),
                "precio": self.choice([1, 2.5, 2.5, 2.504, 2.505]),
                "descripcion": self.choice(NAMES),
                "categoria": self.choice(["Sopas"] * 5 + ["sopas"]),
                "stock": self.choice([0, 4, 4, 4, RawJson("4.0")]),
                "imagen_url": self.choice(URLS),
            },
            "locales": {
                "local_id": store,
                "direccion": "Calle 1",
                "telefono": self.choice(
                    ["+00 555-1\u00a02", "12345", "123456\n", "abcdefg"]
                ),
                "hora_apertura": self.choice(["08:00", "8:00", "24:00", "08:00\n"]),
                "hora_finalizacion": "23:59",
                "gerente": self.spoiled(person),
            },
            "usuarios": {**person, "role": self.choice(ROLES)},
            "empleados": {
                "local_id": store,
                "dni": self.choice([*EMPLOYEE_IDS, " E9 "]),
                "nombre": self.choice(NAMES),
                "apellido": self.choice(NAMES),
                "role": self.choice(["Cocinero", "Repartidor", " Cocinero", "Cajero"]),
            },
        }[table]

    def bodies(self, orders: list[dict]) -> dict[str, dict]:
        """Generate a plausible request body for each route."""

        def sample_fields(fields: dict, *required: str) -> dict:
            return {
                k: v for k, v in fields.items() if k in required or self.random() < 0.5
            }

        product = self.document("productos")
        employee = self.document("empleados")
        order = self.choice(orders)
        email = self.skewed(EMAILS + UNREGISTERED_EMAILS)
        images = [
            "QUJD",
            "QQ==",
            "QUI=",
            "data:image/png;base64,QUJDRA==",
            "QQ",
            "QU JD",
            "QUJD\n",
            " ",
        ]
        pagination = {
            "size": self.choice([1, 2, 3, "2", 100, 101]),
            "page": self.choice([0, 1, "1", 2, 2**31 - 1]),
        }
        action = {
            "order_id": order["pedido_id"],
            "empleado_id": self.choice(EMPLOYEE_IDS),
        }
        user_update = {
            "correo": email,
            "nombre": self.choice(NAMES),
            "rol": self.choice(ROLES),
            "nuevo_correo": self.choice(
                [*UNREGISTERED_EMAILS, *EMAILS[:4], "a.b@c", "a@b@c.d", "a.b"]
            ),
        }
        return {
            "order_create": self.document("pedidos"),
            "order_status": {
                "local_id": f" {order['local_id']}",
                "pedido_id": order["pedido_id"],
            },
            "product_create": {
                **product,
                "imagen_b64": self.skewed(images),
                "file_type": self.skewed(
                    ["png", " Image/JPEG\n", "jpg", "gif", "image/"]
                ),
            },
            "product_update": sample_fields(product, "local_id", "producto_id"),
            "product_get": product,
            "product_delete": (
                product
                if self.random() < 0.4
                else {"local_id": "nowhere", "producto_id": "p"}
            ),
            "product_list": sample_fields(
                {**product, **pagination, "after": self.choice([*PRODUCTS, "p"])},
                "local_id",
            ),
            "employee_create": employee,
            "employee_update": sample_fields(employee, "local_id", "dni"),
            "employee_delete": employee,
            "employee_list": sample_fields(
                {**employee, **pagination, "rol": "Repartidor"}
            ),
            "user_register": {
                **self.document("usuarios"),
                **sample_fields({"correo": f" {email.upper()}"}),
            },
            "user_update": sample_fields(user_update),
            "user_delete": {"correo": email},
            "user_get": sample_fields({"correo": email}),
            "password_change": sample_fields({"correo": email}),
            "order_confirm": sample_fields(action, "order_id"),
            self.choice(["kitchen_start", "kitchen_done", "packing_done"]): action,
            self.choice(["delivery_start", "delivery_done"]): action,
            "manual_event": sample_fields(
                {
                    "type": "Empaquetado",
                    "source": "cocina",
                    "detail": self.spoiled({**action, "status": "X"}),
                },
                "type",
            ),
        }

    def requests(self, orders: list[dict]) -> list[dict]:
        rows = []
        for _ in range(150):
            for route, body in self.bodies(orders).items():
                default_token = "t4" if route.startswith("order") else "t0"
                token = self.choice(
                    [default_token, default_token, "t1", f"t{self.randrange(19)}"]
                )
                headers = [f"Bearer {token}"] * 15 + [
                    token,
                    f"\tbEARER  {token}\n",
                    "Bearer ",
                    " ",
                    None,
                ]
                rows.append(
                    {
                        "request_id": len(rows),
                        "ts": self.log_time(),
                        "route": route,
                        "auth_header": self.choice(headers),
                        "body": (
                            self.json_text(self.spoiled(body))
                            if self.random() < 0.98
                            else None
                        ),
                    }
                )
        return self.with_repeats(rows)

    def status_messages(self) -> list[dict]:
        def make_body() -> str:
            if self.random() < 0.5:
                return self.json_text(
                    self.spoiled({"id_pedido": " o1 ", "estado": "Listo"})
                )
            return "".join(
                self.choices(["a", "B", " ", "\u00a0", "\n", ",", "|", ":", ";"], k=4)
            )

        rows = [
            {"message_id": n, "sent_at": self.log_time(), "body": make_body()}
            for n in range(600)
        ]
        return self.with_repeats(rows)

    def export_lines(self) -> list[dict]:
        files = [("pedidos", f"2025030{day}_020000") for day in (1, 2, 4)]
        files += [
            ("historial_estados", "20250301_020000"),
            ("usuarios", "20250309_020000"),
        ]
        lines = [
            (table, snapshot, self.json_text(self.spoiled(self.document(table))))
            for table, snapshot in files
            for _ in range(70)
        ]
        lines += [
            ("pedidos", "20250303_020000", " "),
            ("historial_estados", "20250302_020000", "{"),
        ]
        lines += [
            (
                "pedidos",
                "20250302_020000",
                '{"Costo": 1, "a b`": null, "snapshot": 1, "": 2}',
            )
        ]
        columns = ("table_name", "snapshot", "line")
        return [
            {"line_id": number, **dict(zip(columns, line))}
            for number, line in enumerate(lines)
        ]

    def load_files(self) -> list[dict]:
        files = [
            ("tokens", "[{}]"),
            ("", "[]"),
            ("pedidos", "[]"),
            ("pedidos", ""),
            ("locales", ""),
        ]
        for table in [
            "pedidos",
            "historial_estados",
            "productos",
            "locales",
            "usuarios",
            "empleados",
        ] * 8:
            documents = [
                self.spoiled(self.document(table)) for _ in range(self.randrange(30))
            ]
            files.append(
                (table, self.json_text([*documents, self.choice(EDGE_CASE_VALUES)]))
            )
        return [
            {"file_id": number, "table_name": table, "content": content}
            for number, (table, content) in enumerate([*files, files[-1]])
        ]
