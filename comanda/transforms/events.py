"""Transforms for bus events and status messages. All support both batch and streaming input."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_trunc,
    get,
    get_json_object,
    lit,
    split,
    struct,
    when,
)

from comanda.functions import json_values, times
from comanda.functions.rules import (
    any_null,
    first_matching_rule,
    mask_columns_unless,
    map_value,
)
from comanda.functions.text import first_non_empty, matches, trim_to_null, null_if_empty
from comanda.operators.projection import with_columns_no_pushdown
from comanda.transforms.requests import body_field, get_body_string, parse_requests
from comanda.vocabulary import (
    ACCEPTED,
    ADVANCE_SOURCES,
    ADVANCE_TYPES,
    START_SOURCE,
    START_TYPE,
)

# Maximum delay between event time and arrival for an event to count in the streaming jobs.
MAX_DELAY_SECONDS = 600

# The source and type of the event that each action route publishes.
ACTION_EVENTS = {
    "kitchen_start": ("cocina", "EnPreparacion"),
    "kitchen_done": ("cocina", "CocinaCompleta"),
    "packing_done": ("cocina", "Empaquetado"),
    "delivery_start": ("delivery", "PedidoEnCamino"),
    "delivery_done": ("delivery", "EntregaDelivery"),
    "order_confirm": ("cliente", "ConfirmarPedidoCliente"),
}
MANUAL_ROUTE = "manual_event"
ACTION_ROUTES = (*ACTION_EVENTS, MANUAL_ROUTE)

# Delimiters accepted between the two values of a plain-text status message, in priority order.
SEPARATORS = (",", "|", ":", ";")


def is_late(max_delay_seconds: int = MAX_DELAY_SECONDS) -> Column:
    """Check whether an event reached the bus more than the allowed delay after its event time."""
    return times.micros_between("ts", "arrived_at") > max_delay_seconds * times.SECOND


def qualify_source_name(name: str, source_prefix: str = "") -> str:
    """Return the source name used on the bus: ``<prefix>.<name>``, or ``name`` if unprefixed."""
    return f"{source_prefix.removesuffix('.')}.{name}" if source_prefix else name


def is_from_source(names: Sequence[str], source_prefix: str = "") -> Column:
    """Check whether an event comes from one of the named sources."""
    return col("source").isin(
        *[qualify_source_name(name, source_prefix) for name in names]
    )


def route(source_prefix: str = "") -> Column:
    """Return an event's route: ``start``, ``advance``, ``no_order_id`` or ``unrouted``."""
    event_type = col("event_type")
    is_start = is_from_source([START_SOURCE], source_prefix) & (
        event_type == START_TYPE
    )
    is_advance = is_from_source(ADVANCE_SOURCES, source_prefix) & event_type.isin(
        *ADVANCE_TYPES
    )
    return first_matching_rule(
        {
            "unrouted": ~(is_start | is_advance),
            "no_order_id": null_if_empty("order_id").isNull(),
            "start": is_start,
        },
        "advance",
    )


def is_routed(source_prefix: str = "") -> Column:
    """Check whether an event starts or advances an order."""
    return route(source_prefix).isin("start", "advance")


def routed(events: DataFrame, source_prefix: str = "") -> DataFrame:
    """Deduplicate events, add ``route`` and ``is_late``, and default a null ``status``."""
    status = coalesce("status", lit(ACCEPTED))
    return events.dropDuplicates(["event_id"]).withColumns(
        {"route": route(source_prefix), "status": status, "is_late": is_late()}
    )


def evaluate_actions(requests: DataFrame, source_prefix: str = "") -> DataFrame:
    """Convert staff, customer and manual actions to events, marking incomplete ones ``refused``."""
    action = col("route")
    is_manual = action == MANUAL_ROUTE
    detail = json_values.as_object(body_field("detail"))
    default_actor = when(action == "order_confirm", "CLIENTE")
    sources = {
        name: qualify_source_name(pair[0], source_prefix)
        for name, pair in ACTION_EVENTS.items()
    }
    standard_columns = {
        "source": map_value(action, sources),
        "event_type": map_value(
            action, {name: pair[1] for name, pair in ACTION_EVENTS.items()}
        ),
        "order_id": get_body_string("order_id"),
        "empleado_id": first_non_empty(get_body_string("empleado_id"), default_actor),
        "status": lit(ACCEPTED),
    }
    manual_columns = {
        "source": first_non_empty(get_body_string("source"), lit("manual")),
        "event_type": get_body_string("type"),
        **{
            name: json_values.as_text(detail[name])
            for name in ("order_id", "empleado_id", "status")
        },
    }
    events = with_columns_no_pushdown(
        parse_requests(requests, *ACTION_ROUTES),
        **{
            name: null_if_empty(
                when(is_manual, manual_columns[name]).otherwise(standard_columns[name])
            )
            for name in manual_columns
        },
    )
    is_complete = ~any_null("event_type") & (
        is_manual | ~any_null("order_id", "empleado_id")
    )
    return events.select(
        "request_id",
        "ts",
        when(is_complete, "published").otherwise("refused").alias("outcome"),
        *mask_columns_unless(is_complete, *standard_columns),
        *mask_columns_unless(~is_complete, "route", "body"),
    )


def evaluate_status_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate status messages and parse the order ID and state. Invalid ones keep ``body``."""
    parsed = with_columns_no_pushdown(
        messages.dropDuplicates(["message_id"]), fields=json_values.parse_object("body")
    )
    json_status = when(
        col("fields")["estado"].isNotNull(),
        _build_status_struct(
            "json", _extract_json_scalar("id_pedido"), _extract_json_scalar("estado")
        ),
    )
    statuses = with_columns_no_pushdown(
        parsed, note=coalesce(json_status, *map(_parse_delimited_status, SEPARATORS))
    )
    is_valid = ~any_null("id_pedido", "estado")
    outcome = first_matching_rule(
        {"logged": is_valid, "unparsable": col("format").isNull()}, "blank"
    )
    created_at = date_trunc("second", "sent_at").alias("created_at")
    return statuses.select("*", "note.*", created_at).select(
        "message_id",
        outcome.alias("outcome"),
        "format",
        *mask_columns_unless(is_valid, "id_pedido", "estado", "created_at"),
        *mask_columns_unless(~is_valid, "body"),
    )


def _build_status_struct(
    message_format: str, order_id: Column, state: Column
) -> Column:
    return struct(
        lit(message_format).alias("format"),
        trim_to_null(order_id).alias("id_pedido"),
        trim_to_null(state).alias("estado"),
    )


def _extract_json_scalar(name: str) -> Column:
    """Extract a string field unchanged, or an integer field of any length as a digit string."""
    value = col("fields")[name]
    raw_text = get_json_object("body", f"$.{name}")
    digits = when(
        json_values.is_number(value) & matches(raw_text, "-?[0-9]+"), raw_text
    )
    return coalesce(json_values.as_text(value), digits)


def _parse_delimited_status(separator: str) -> Column:
    parts = split("body", re.escape(separator), 2)
    state = get(parts, 1)
    return when(
        trim_to_null(state).isNotNull(),
        _build_status_struct("text", get(parts, 0), state),
    )
