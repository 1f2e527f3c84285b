"""Audit actions against order state and the staff roster, which the live system never checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from comanda.functions.rules import first_matching_rule, map_value
from comanda.operators.joins import skew_join
from comanda.session import materialize_as_table
from comanda.transforms import events as bus
from comanda.transforms import lifecycle, roster
from comanda.transforms.lifecycle import LifecycleRules
from comanda.vocabulary import ADVANCE_TYPES, FINAL_STATES, STAFF_SOURCES, STAGES


def audit_actions(
    events: DataFrame, staff_history: DataFrame, rules: LifecycleRules
) -> DataFrame:
    """Return each advance event with the prior order state, a ``verdict`` and a staff check.

    The verdict is not_started, after_end, in_step or wrong_step. ``on_staff`` is null for a
    customer's action and for an order that had not started.
    """
    actions = materialize_as_table(_with_state_at_action(events, rules))
    by_staff = col("local_id").isNotNull() & col("by_staff")
    staff_actions = roster.join_role_as_of(
        actions.filter(by_staff), staff_history, "event_id"
    )

    state = col("found_estado")
    verdict = first_matching_rule(
        {
            "not_started": state.isNull(),
            "after_end": state.isin(*FINAL_STATES),
            "in_step": col("event_type")
            == map_value(state, dict(zip(STAGES, ADVANCE_TYPES))),
        },
        "wrong_step",
    )
    return staff_actions.unionByName(
        actions.filter(~by_staff), allowMissingColumns=True
    ).select(
        "event_id",
        "pedido_id",
        "local_id",
        "found_estado",
        verdict.alias("verdict"),
        "on_staff",
        "staff_role",
    )


def _with_state_at_action(events: DataFrame, rules: LifecycleRules) -> DataFrame:
    """Add the order's state as of each advance event.

    The lifecycle bounds the number of state changes per order, so they can be searched in an array.
    """
    change_struct = struct("seq", "ts", "event_id", "cause", "estado", "local_id")
    signals = lifecycle.select_effective_signals(
        lifecycle.extract_signals(events, rules), rules
    )
    state_histories = (
        lifecycle.derive_changes(signals, rules)
        .groupBy("pedido_id")
        .agg(sort_array(collect_list(change_struct)).alias("course"))
    )
    is_advance = bus.route(rules.source_prefix) == "advance"
    advances = events.filter(is_advance & rules.before_cutoff(col("ts"))).select(
        "event_id",
        "ts",
        "event_type",
        col("order_id").alias("pedido_id"),
        col("empleado_id").alias("dni"),
        bus.is_from_source(STAFF_SOURCES, rules.source_prefix).alias("by_staff"),
    )
    ts, event_id = col("ts"), col("event_id")
    prior_changes = F.filter(
        "course",
        lambda change: (change["ts"] < ts)
        | (
            (change["ts"] == ts)
            & (change["event_id"] < event_id)
            & (change["cause"] != "timeout")
        ),
    )
    return (
        skew_join(
            advances, state_histories, ["pedido_id"], "left", salt_by=["event_id"]
        )
        .withColumn("last", try_element_at(prior_changes, lit(-1)))
        .select(
            *advances.columns, col("last.estado").alias("found_estado"), "last.local_id"
        )
        .dropDuplicates(["event_id"])
    )
