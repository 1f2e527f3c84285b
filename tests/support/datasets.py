"""Parquet test datasets that jobs can read and tests can inspect as plain Python rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from comanda.sources.tables import ALL_TABLES

NOON = datetime(2025, 5, 10, 12, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Dataset:
    """A directory of Parquet tables."""

    path: str

    def __getitem__(self, table: str) -> list[dict]:
        return read_rows(f"{self.path}/{table}.parquet")

    def query(self, statement: str) -> list[dict]:
        """Run a DuckDB SQL statement against the dataset's tables and return the rows."""
        with duckdb.connect() as connection:
            for table in ALL_TABLES:
                connection.read_parquet(table.path(self.path)).create_view(table.name)
            return connection.sql(statement).to_arrow_table().to_pylist()


def write_dataset(data_dir: Path, **tables: Sequence[dict]) -> Dataset:
    """Write the given rows as a dataset. Omitted tables are empty and missing columns are null."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        rows = pa.Table.from_pylist(
            list(tables.pop(table.name, [])), to_arrow_schema(table.schema)
        )
        pq.write_table(rows, data_dir / table.file_name)
    assert not tables, f"unknown tables: {list(tables)}"
    return Dataset(str(data_dir))


def read_rows(path: Path | str) -> list[dict]:
    """Read a Parquet file or directory as a list of dicts."""
    return pq.read_table(path).to_pylist()


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``NOON``, which falls within the logged period."""
    return NOON + timedelta(seconds=seconds)


def make_request_log(*requests: tuple) -> list[dict]:
    """Build log rows one second apart from ``(route, body)`` or ``(route, body, token)`` tuples."""
    return [
        {
            "request_id": request_id,
            "ts": at(request_id),
            "route": route,
            "body": body if isinstance(body, str) else json.dumps(body),
            "auth_header": f"Bearer {token[0]}" if token else None,
        }
        for request_id, (route, body, *token) in enumerate(requests)
    ]


def make_token(username: str, role: str) -> dict:
    """Build a fake auth token named after its user, with an expiry beyond the logged period."""
    return {
        "token": username,
        "user_id": f"{username}@x.example",
        "rol": role,
        "expires": "2030-01-01 00:00:00",
    }


def make_event(
    event_id: int, seconds: float, kind: str, order_id: str, delay: float = 0
) -> dict:
    """Build a bus event that creates (C), advances (A) or rejects (R) an order."""
    return {
        "event_id": event_id,
        "ts": at(seconds),
        "arrived_at": at(seconds + delay),
        "source": "pedidos" if kind == "C" else "cocina",
        "event_type": "CrearPedido" if kind == "C" else "Empaquetado",
        "order_id": order_id,
        "local_id": f"L{event_id}",
        "empleado_id": f"E{event_id}",
        "status": "RECHAZADO" if kind == "R" else None,
    }
