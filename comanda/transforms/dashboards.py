"""Metrics and order listings for the staff dashboard."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    greatest,
    lit,
    struct,
    transform,
    unix_micros,
    when,
)

from comanda.functions import times
from comanda.functions.numbers import (
    MONEY_TOTAL,
    mean_money,
    money_sum,
    coalesce_zero,
    percent,
    integer_divide,
)
from comanda.functions.rules import map_value
from comanda.functions.states import dashboard_state
from comanda.functions.text import first_non_empty
from comanda.operators.ordering import (
    nulls_last,
    position,
    sample_rows,
    with_window_measures,
)
from comanda.transforms.history import parse_timestamps
from comanda.vocabulary import DASHBOARD_LABELS

IN_STORE_STATES = ("en_preparacion", "en_cocina", "empaquetado")

# The dashboard states included in each KPI and each rate. Orders out for delivery count as in
# process for the KPIs, but have a separate rate.
KPI_STATES = {
    "entregados": ("entregado",),
    "en_proceso": (*IN_STORE_STATES, "en_delivery"),
    "pendientes": ("pendiente",),
    "cancelados": ("cancelado",),
}
RATE_STATES = {
    "delivered": ("entregado",),
    "in_process": IN_STORE_STATES,
    "in_delivery": ("en_delivery",),
    "cancelled": ("cancelado",),
}

MAX_DISPLAYED_LINES = 3
AGE_UNITS = {"days": times.DAY, "hours": times.HOUR, "minutes": times.MINUTE}


def build_scorecard(stores: DataFrame, orders: DataFrame) -> DataFrame:
    """Return order count, revenue and average order value per store, or zeros if it has none."""
    sales = orders.groupBy("local_id").agg(
        F.count("*").alias("orders"),
        F.count("costo").alias("priced"),
        F.sum("costo").alias("total"),
    )
    return stores.join(sales, "local_id", "left").select(
        "local_id",
        coalesce_zero("orders").alias("total_pedidos"),
        coalesce_zero("total").cast(MONEY_TOTAL).alias("ganancias_totales"),
        mean_money(col("total"), col("priced")).alias("ganancia_promedio"),
    )


def _with_dashboard_state(orders: DataFrame) -> DataFrame:
    return orders.withColumn("state", dashboard_state(col("estado")))


def _count_in_states(*states: str) -> Column:
    return count_if(col("state").isin(*states))


def compute_kpis(orders: DataFrame) -> DataFrame:
    """Compute KPIs per store, plus a chain-wide total row with a null ``local_id``.

    Unlike the revenue report, ``ingresos`` counts delivered orders only.
    """
    count_cols = ["total_pedidos", *KPI_STATES]
    store_totals = (
        _with_dashboard_state(orders)
        .groupBy("local_id")
        .agg(
            F.count("*").alias("total_pedidos"),
            *[
                _count_in_states(*states).alias(name)
                for name, states in KPI_STATES.items()
            ],
            money_sum(when(col("state") == "entregado", col("costo"))).alias(
                "ingresos"
            ),
        )
    )
    grand_total = store_totals.agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in count_cols],
        money_sum("ingresos").alias("ingresos"),
    )
    delivery_rate = percent(col("entregados"), greatest("total_pedidos", lit(1)))
    return store_totals.unionByName(grand_total, allowMissingColumns=True).withColumns(
        {
            "tasa_entrega": delivery_rate,
            "ticket_promedio": mean_money(col("ingresos"), col("entregados")),
        }
    )


def compute_state_shares(orders: DataFrame) -> DataFrame:
    """Count orders by store and dashboard state, with percentages of all and known-state orders."""
    by_state = [
        item
        for state in DASHBOARD_LABELS
        for item in (lit(state), _count_in_states(state))
    ]
    count = col("total_pedidos")
    return (
        _with_dashboard_state(orders)
        .groupBy("local_id")
        .agg(
            F.count("*").alias("orders"),
            _count_in_states(*DASHBOARD_LABELS).alias("known"),
            create_map(*by_state).alias("counts"),
        )
        .select("*", explode("counts").alias("dashboard_state", "total_pedidos"))
        .select(
            "local_id",
            "dashboard_state",
            count,
            percent(count, col("orders")).alias("pct_of_all"),
            when(count > 0, percent(count, col("known"))).alias("pct_of_known"),
        )
    )


def compute_operational_rates(orders: DataFrame) -> DataFrame:
    """Compute each store's delivered, in-process, in-delivery and cancelled order percentages."""
    by_metric = [
        item
        for name, states in RATE_STATES.items()
        for item in (lit(name), _count_in_states(*states))
    ]
    return (
        _with_dashboard_state(orders)
        .groupBy("local_id")
        .agg(F.count("*").alias("orders"), create_map(*by_metric).alias("counts"))
        .select("*", explode("counts").alias("metric", "value"))
        .select(
            "local_id",
            "metric",
            "value",
            percent(col("value"), col("orders")).alias("pct"),
        )
    )


def build_order_board(orders: DataFrame) -> DataFrame:
    """Rank orders newest first, both globally and within each stored state."""
    projected = orders.select("local_id", "pedido_id", "estado", "created_at")
    parsed = parse_timestamps(projected, "created_at")
    newest_first = [*nulls_last(-unix_micros("created_at")), "local_id", "pedido_id"]
    sample = sample_rows(parsed, ["local_id", "pedido_id"])
    ranked = with_window_measures(parsed, [], newest_first, sample, place=position())
    return with_window_measures(
        ranked, ["estado"], newest_first, sample, place_in_state=position()
    )


def summaries(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Format orders for the dashboard: state label, total, first lines, and age at ``as_of``."""
    state = dashboard_state(first_non_empty("estado", lit("pendiente")))
    total = when(col("costo") != 0, concat(lit("$"), col("costo").cast("string")))
    line_count = coalesce_zero(array_size("productos"))
    first_lines = array_join(
        transform(F.slice("productos", 1, MAX_DISPLAYED_LINES), _format_order_line),
        "; ",
    )
    age = _to_age_struct(
        times.micros_between("created_at", times.timestamp_literal(as_of))
    )
    return parse_timestamps(orders, "created_at").select(
        "local_id",
        "pedido_id",
        coalesce(map_value(state, DASHBOARD_LABELS), state).alias("label"),
        total.otherwise("N/A").alias("total"),
        when(line_count > 0, first_lines).alias("first_lines"),
        greatest(line_count - MAX_DISPLAYED_LINES, lit(0)).alias("more_lines"),
        age["unit"].alias("age_unit"),
        age["amount"].alias("age"),
    )


def _format_order_line(line: Column) -> Column:
    name = first_non_empty(line["nombre"], lit("Producto"))
    quantity = when(line["cantidad"] != 0, line["cantidad"]).otherwise(1)
    return concat(name, lit(" (x"), quantity.cast("string"), lit(")"))


def _to_age_struct(micros: Column) -> Column:
    """Convert microseconds to a (unit, amount) struct, truncated to the largest unit that fits."""

    def build_struct(unit: str, amount: Column) -> Column:
        return struct(lit(unit).alias("unit"), amount.cast("long").alias("amount"))

    age = when(micros < times.MINUTE, build_struct("now", lit(0)))
    for unit, unit_micros in AGE_UNITS.items():
        age = age.when(
            micros >= unit_micros,
            build_struct(unit, integer_divide(micros, lit(unit_micros))),
        )
    return age
