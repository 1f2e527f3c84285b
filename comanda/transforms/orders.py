"""Order request transforms: order creation, status lookups and reconciliation of order totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from comanda.functions import json_values, times
from comanda.functions.numbers import MONEY_TOTAL, money_sum, coalesce_zero
from comanda.functions.rules import (
    any_null,
    first_matching_rule,
    holds,
    mask_columns_unless,
)
from comanda.functions.text import trim_to_null, stable_uuid
from comanda.operators.keyed import lookup_join
from comanda.operators.ordering import last_non_null, with_window_measures
from comanda.operators.projection import with_columns_no_pushdown
from comanda.session import materialize
from comanda.sources.tables import ORDERS, PRODUCTS
from comanda.transforms.requests import (
    body_field,
    get_body_string,
    is_anonymous,
    has_missing_fields,
    can_place_order,
    parse_requests,
)
from comanda.vocabulary import PLACED, START_SOURCE, START_TYPE

MIN_PRODUCT_ID_LENGTH = 3
NEW_ORDER_COLUMNS = (
    "pedido_id",
    "local_id",
    "correo",
    "direccion",
    "costo",
    "line_count",
    "estado",
    "created_at",
)


def evaluate_new_orders(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Validate order creation requests, returning each outcome and, if created, the order fields.

    The order ID is derived from the request ID, so reprocessing a log yields the same orders.
    """
    parsed_requests = with_columns_no_pushdown(
        parse_requests(requests, "order_create", tokens=tokens),
        local_id=get_body_string("local_id"),
        direccion=get_body_string("direccion"),
        costo=json_values.as_money(body_field("costo")),
        productos=transform(
            json_values.as_array(body_field("productos")), _parse_order_line
        ),
    )
    first_invalid_index = (
        array_position(transform("productos", _is_valid_line), False) - 1
    )
    outcome = first_matching_rule(
        {
            "denied": ~can_place_order(),
            "missing_field": has_missing_fields("local_id", "direccion", "costo"),
            "bad_local_id": trim_to_null(col("local_id")).isNull(),
            "bad_direccion": trim_to_null(col("direccion")).isNull(),
            "bad_costo": col("costo").isNull()
            | (json_values.as_double(body_field("costo")) < 0),
            "bad_productos": coalesce_zero(array_size("productos")) == 0,
            "bad_line": col("bad_line_no") >= 0,
        },
        "created",
    )
    candidate_orders = parsed_requests.withColumn(
        "bad_line_no", first_invalid_index.cast("int")
    ).withColumns(
        {
            "pedido_id": stable_uuid(ORDERS.name, col("request_id")),
            "correo": col("caller"),
            "line_count": array_size("productos"),
            "estado": lit(PLACED),
            "created_at": col("ts"),
        }
    )
    return with_columns_no_pushdown(candidate_orders, outcome=outcome).select(
        "request_id",
        "outcome",
        *mask_columns_unless(col("outcome") == "bad_line", "bad_line_no"),
        *mask_columns_unless(
            col("outcome") == "created", *NEW_ORDER_COLUMNS, "productos"
        ),
        "turn",
        "body",
    )


def _parse_order_line(item: Column) -> Column:
    line = json_values.as_object(item)
    return struct(
        json_values.as_text(line["producto_id"]).alias("producto_id"),
        json_values.as_integer(line["cantidad"]).alias("cantidad"),
        json_values.as_text(line["nombre"]).alias("nombre"),
    )


def _is_valid_line(line: Column) -> Column:
    return holds(
        (length(line["producto_id"]) >= MIN_PRODUCT_ID_LENGTH) & (line["cantidad"] >= 1)
    )


def to_order_rows(evaluated_requests: DataFrame) -> DataFrame:
    """Project the orders created by ``evaluate_new_orders`` onto the orders table schema."""
    created_orders = evaluated_requests.filter(col("outcome") == "created")
    formatted_orders = created_orders.withColumn(
        "created_at", times.format_iso_timestamp(col("created_at"))
    )
    return formatted_orders.select(*ORDERS.schema.names)


def build_creation_events(orders: DataFrame) -> DataFrame:
    """Build each order's creation event, including only lines with a name and a quantity."""
    lines = transform(
        coalesce("productos", array()),
        lambda line: struct(
            line["nombre"].alias("nombre"), line["cantidad"].alias("cantidad")
        ),
    )
    valid_lines = F.filter(
        lines, lambda line: line["nombre"].isNotNull() & line["cantidad"].isNotNull()
    )
    detail = struct("pedido_id", "local_id", col("kept").alias("productos"))
    total_units = aggregate(
        "kept", lit(0).cast("long"), lambda total, line: total + line["cantidad"]
    )
    return orders.withColumn("kept", valid_lines).select(
        "local_id",
        "pedido_id",
        lit(START_SOURCE).alias("source"),
        lit(START_TYPE).alias("event_type"),
        to_json(detail).alias("detail"),
        size("kept").alias("kept_lines"),
        (coalesce_zero(array_size("productos")) - size("kept")).alias("dropped_lines"),
        total_units.alias("kept_units"),
    )


def build_status_responses(
    requests: DataFrame, tokens: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build a response per status request. Only the customer who owns the order sees its state."""
    key_columns = [
        trim_to_null(get_body_string(name)).alias(name) for name in ORDERS.key
    ]
    status_requests = parse_requests(requests, "order_status", tokens=tokens).select(
        "request_id", "caller", *key_columns
    )
    outcome = first_matching_rule(
        {
            "denied": is_anonymous(),
            "missing_key": any_null(*ORDERS.key),
            "not_found": ~col("found"),
            "forbidden": ~col("correo").eqNullSafe(col("caller")),
        },
        "ok",
    )
    return lookup_join(status_requests, orders, ORDERS.key, "correo", "estado").select(
        "request_id",
        outcome.alias("outcome"),
        *ORDERS.key,
        *mask_columns_unless(outcome == "ok", "estado"),
    )


def reprice_orders(evaluated_requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Recompute each created order's total using the prices in effect when it was placed.

    ``prices`` has one ``precio`` per product and ``turn``; ``turn`` is null for the stored price.
    The as-of join unions lines and prices into one timeline per product and forward-fills the
    price, which avoids joining each line to every version of its product.
    """
    lines = evaluated_requests.filter(col("outcome") == "created").select(
        "local_id", "turn", "costo", inline("productos"), lit(True).alias("is_line")
    )
    timeline = lines.drop("nombre").unionByName(
        prices.withColumn("is_line", lit(False)), allowMissingColumns=True
    )
    priced_timeline = with_window_measures(
        materialize(timeline),
        PRODUCTS.key,
        ["turn.ts", "is_line", "turn.request_id"],
        in_force=last_non_null(when(~col("is_line"), struct("precio"))),
    )
    price = col("in_force.precio")
    totals = (
        priced_timeline.filter("is_line")
        .groupBy("turn.request_id", "local_id", "costo")
        .agg(
            count_if(price.isNull()).cast("int").alias("unpriced_lines"),
            money_sum(price * col("cantidad")).alias("catalog_total"),
        )
    )
    difference = when(col("unpriced_lines") == 0, col("costo") - col("catalog_total"))
    return totals.withColumn("difference", difference.cast(MONEY_TOTAL))
