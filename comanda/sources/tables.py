"""Table definitions for the restaurant chain, with declared schemas and primary keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_MONEY = DecimalType(18, 2)
_TIME = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table stored in a data folder as ``<name>.parquet``, either a file or a folder."""

    name: str
    key: tuple[str, ...]
    schema: StructType

    @property
    def file_name(self) -> str:
        """The table's file or folder name within a data folder."""
        return f"{self.name}.parquet"

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.file_name}"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table using its declared schema."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))


STORES = Table(
    "locales",
    ("local_id",),
    _struct(
        local_id=_TEXT,
        direccion=_TEXT,
        telefono=_TEXT,
        hora_apertura=_TEXT,
        hora_finalizacion=_TEXT,
        gerente=_struct(nombre=_TEXT, correo=_TEXT, contrasena=_TEXT),
    ),
)
USERS = Table(
    "usuarios",
    ("correo",),
    _struct(correo=_TEXT, nombre=_TEXT, contrasena=_TEXT, role=_TEXT, rol=_TEXT),
)
EMPLOYEES = Table(
    "empleados",
    ("local_id", "dni"),
    _struct(local_id=_TEXT, dni=_TEXT, nombre=_TEXT, apellido=_TEXT, role=_TEXT),
)
PRODUCTS = Table(
    "productos",
    ("local_id", "producto_id"),
    _struct(
        local_id=_TEXT,
        producto_id=_TEXT,
        nombre=_TEXT,
        precio=_MONEY,
        descripcion=_TEXT,
        categoria=_TEXT,
        stock=_INT,
        imagen_url=_TEXT,
        image_url=_TEXT,
    ),
)
ORDERS = Table(
    "pedidos",
    ("local_id", "pedido_id"),
    _struct(
        local_id=_TEXT,
        pedido_id=_TEXT,
        correo=_TEXT,
        productos=ArrayType(_struct(producto_id=_TEXT, cantidad=_INT, nombre=_TEXT)),
        costo=_MONEY,
        direccion=_TEXT,
        estado=_TEXT,
        created_at=_TEXT,
    ),
)
HISTORY = Table(
    "historial_estados",
    ("pedido_id", "estado_id"),
    _struct(
        pedido_id=_TEXT,
        estado_id=_TEXT,
        estado=_TEXT,
        hora_inicio=_TEXT,
        hora_fin=_TEXT,
        empleado=_TEXT,
        details=_TEXT,
    ),
)
TOKENS = Table(
    "tokens",
    ("token",),
    _struct(
        token=_TEXT, user_id=_TEXT, rol=_TEXT, expires=_TEXT, correo=_TEXT, role=_TEXT
    ),
)

# Log tables. Delivery is at-least-once, so rows with the same key are duplicates.
EVENTS = Table(
    "order_events",
    ("event_id",),
    _struct(
        event_id=_LONG,
        ts=_TIME,
        arrived_at=_TIME,
        source=_TEXT,
        event_type=_TEXT,
        order_id=_TEXT,
        local_id=_TEXT,
        empleado_id=_TEXT,
        status=_TEXT,
    ),
)
# Optional: events for orders that have only been requested, referenced by ``request_id``.
NEW_ORDER_EVENTS = Table(
    "new_order_events",
    ("event_id",),
    _struct(
        event_id=_LONG,
        ts=_TIME,
        arrived_at=_TIME,
        source=_TEXT,
        event_type=_TEXT,
        request_id=_LONG,
        empleado_id=_TEXT,
        status=_TEXT,
    ),
)
REQUESTS = Table(
    "api_requests",
    ("request_id",),
    _struct(request_id=_LONG, ts=_TIME, route=_TEXT, auth_header=_TEXT, body=_TEXT),
)
STATUS_MESSAGES = Table(
    "status_messages",
    ("message_id",),
    _struct(message_id=_LONG, sent_at=_TIME, body=_TEXT),
)

# File archives, with one row per line or per file.
EXPORT_LINES = Table(
    "export_lines",
    ("line_id",),
    _struct(line_id=_LONG, table_name=_TEXT, snapshot=_TEXT, line=_TEXT),
)
LOAD_FILES = Table(
    "load_files", ("file_id",), _struct(file_id=_LONG, table_name=_TEXT, content=_TEXT)
)

LOADABLE_TABLES = (STORES, USERS, EMPLOYEES, PRODUCTS, ORDERS, HISTORY)
EXPORTED_TABLES = (ORDERS, HISTORY)
ALL_TABLES = (
    *LOADABLE_TABLES,
    TOKENS,
    EVENTS,
    REQUESTS,
    STATUS_MESSAGES,
    EXPORT_LINES,
    LOAD_FILES,
)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read multiple tables from ``data_dir`` and return them in the order given."""
    return [table.read(spark, data_dir) for table in tables]
