"""Process mining on order history: funnels, transitions, dwell time, load, failures and workload."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    lead,
    lit,
    max_by,
    percentile_approx,
    posexplode,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from comanda.functions import json_values, times
from comanda.functions.numbers import money_sum, integer_divide
from comanda.functions.states import is_retry_marker, stage_number
from comanda.operators.joins import skew_join
from comanda.operators.ordering import lead_struct, running_sum, with_window_measures
from comanda.session import materialize
from comanda.sources.tables import HISTORY
from comanda.transforms.history import (
    START_SORT_KEYS,
    entries,
    get_finished_visits,
    join_order_stores,
    map_orders_to_stores,
    parse_history_timestamps,
)
from comanda.vocabulary import DELIVERED, FAILED, FINAL_STATES, STAGES

DWELL_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def compute_funnel(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Count, per store and stage, the orders that got at least that far and that stopped there."""
    furthest_stages = (
        history.where(~is_retry_marker())
        .groupBy("pedido_id")
        .agg(F.max(stage_number(col("estado"))).alias("furthest"))
        .dropna(subset="furthest")
    )
    stopped_counts = array(
        *[
            count_if(col("furthest") == stage_index)
            for stage_index in range(len(STAGES))
        ]
    )
    stage_counts = (
        furthest_stages.join(map_orders_to_stores(orders), "pedido_id")
        .groupBy("local_id")
        .agg(stopped_counts.alias("stops"))
        .select("local_id", posexplode("stops").alias("stage_no", "stopped"))
    )
    stage_desc_window = Window.partitionBy("local_id").orderBy(desc("stage_no"))
    reached_previous = lead("reached").over(stage_desc_window)
    return stage_counts.withColumn(
        "reached", F.sum("stopped").over(stage_desc_window)
    ).select(
        "local_id",
        "stage_no",
        "reached",
        "stopped",
        try_divide("reached", reached_previous).alias("conversion"),
    )


def _with_next_state(
    history: DataFrame, order_stores: DataFrame | None = None
) -> DataFrame:
    state_entries = (
        entries(history)
        .dropna(subset="estado")
        .select("pedido_id", "estado", *START_SORT_KEYS)
    )
    next_entry = lead_struct("estado", "hora_inicio")
    return with_window_measures(
        state_entries,
        ["pedido_id"],
        START_SORT_KEYS,
        join_with=order_stores,
        next=next_entry,
    )


def transitions(history: DataFrame) -> DataFrame:
    """Compute the count, distinct orders, share and mean duration of each state transition."""
    transition_stats = (
        _with_next_state(history)
        .where(col("next").isNotNull())
        .groupBy(
            col("estado").alias("from_estado"), col("next.estado").alias("to_estado")
        )
        .agg(
            F.count("*").alias("transitions"),
            count_distinct("pedido_id").alias("total_pedidos"),
            avg(times.micros_between("hora_inicio", "next.hora_inicio")).alias(
                "mean_micros"
            ),
        )
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_estado"))
    return transition_stats.select(
        "from_estado",
        "to_estado",
        "transitions",
        "total_pedidos",
        (col("transitions") / outgoing_total).alias("share"),
        (col("mean_micros") / times.SECOND).alias("mean_seconds"),
    )


def compute_delivery_probabilities(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute, per store and state, the probability that an order is eventually delivered.

    Each store's transition counts define an absorbing Markov chain. Spark aggregates the history
    to those counts, so the size of each store's system depends only on the number of states.
    """
    counts = (
        _with_next_state(
            history.where(~is_retry_marker()), map_orders_to_stores(orders)
        )
        .groupBy("local_id", "estado", col("next.estado").alias("next_estado"))
        .count()
    )
    return counts.groupBy("local_id").applyInPandas(
        _compute_store_probabilities,
        "local_id string, estado string, transitions bigint, p_delivered double",
    )


def _compute_store_probabilities(counts: pd.DataFrame) -> pd.DataFrame:
    out_edges = {state: Counter() for state in counts["estado"]}
    for state, target, count in (
        counts[["estado", "next_estado", "count"]].dropna().to_numpy()
    ):
        out_edges[state][target] = count
    outgoing_totals = [weights.total() for weights in out_edges.values()]
    probabilities = _solve_absorption_probabilities(
        {state: out_edges[state] for state in out_edges if state not in FINAL_STATES}
    )
    return pd.DataFrame(
        {
            "local_id": counts["local_id"].iloc[0],
            "estado": list(out_edges),
            "transitions": outgoing_totals,
            "p_delivered": [min(probabilities[state], 1.0) for state in out_edges],
        }
    )


def _solve_absorption_probabilities(
    out_edges: dict[str, Counter],
) -> defaultdict[str, float]:
    """Solve for each state's delivery probability, given non-final states' outgoing edge weights.

    Uses state elimination: states are removed least frequent first, and their incoming edges are
    redistributed over their outgoing edges. Misspelled states therefore add little cost, even in
    large numbers. A state with no edge to another state remains absorbing, with probability zero.
    ``out_edges`` is emptied in place.
    """
    predecessors = defaultdict(set)
    for state, weights in out_edges.items():
        for target in weights:
            predecessors[target].add(state)

    eliminated = {}
    for state in sorted(out_edges, key=lambda state: (out_edges[state].total(), state)):
        weights = out_edges.pop(state)
        del weights[state]
        total = weights.total()
        eliminated[state] = {
            target: weight / total for target, weight in weights.items()
        }
        for predecessor in filter(
            out_edges.__contains__, predecessors[state] if total else ()
        ):
            incoming_weight = out_edges[predecessor].pop(state)
            for target, share in eliminated[state].items():
                out_edges[predecessor][target] += incoming_weight * share
                predecessors[target].add(predecessor)

    probabilities = defaultdict(float, {DELIVERED: 1.0})
    for state, shares in reversed(eliminated.items()):
        probabilities[state] = math.fsum(
            share * probabilities[target] for target, share in shares.items()
        )
    return probabilities


def aggregate_failures(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate failed order count and value by store, state before failure and logged error."""
    visits = entries(history.where(~is_retry_marker())).withColumn(
        "turn", struct(*START_SORT_KEYS)
    )
    error = json_values.as_text(json_values.parse_object("failure.details")["error"])
    first_failures = materialize(
        visits.where(col("estado") == FAILED)
        .groupBy("pedido_id")
        .agg(F.min(struct("turn", "details")).alias("failure"))
        .select(
            "pedido_id", col("failure.turn").alias("failed_turn"), error.alias("error")
        )
    )
    pre_failure_sort_key = when(col("turn") < col("failed_turn"), col("turn"))
    failure_causes = (
        skew_join(visits, first_failures, ["pedido_id"], salt_by=HISTORY.key)
        .groupBy("pedido_id", "error")
        .agg(max_by("estado", pre_failure_sort_key).alias("failed_in"))
    )
    return (
        failure_causes.join(orders, "pedido_id")
        .groupBy("local_id", "failed_in", "error")
        .agg(
            F.count("*").alias("failed_orders"), money_sum("costo").alias("lost_costo")
        )
    )


def compute_peak_load(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute peak concurrent visits, time of the peak and total busy time per store and state.

    Uses a sweep line: each visit contributes +1 at its start and -1 at its end. The running sum of
    these deltas is the load, which avoids comparing visits pairwise.
    """
    visits = get_finished_visits(history).where(
        col("estado").isNotNull() & (col("micros") > 0)
    )
    endpoints = array(
        struct(unix_micros("hora_inicio").alias("at"), lit(1).alias("step")),
        struct(unix_micros("hora_fin").alias("at"), lit(-1).alias("step")),
    )
    tiebreaker = F.hash(*HISTORY.key).alias("visit")
    group_keys = ["local_id", "estado"]
    intervals = join_order_stores(visits, orders).select(
        *group_keys, "hora_inicio", "hora_fin", tiebreaker
    )
    deltas = materialize(intervals).select(*group_keys, "visit", inline(endpoints))
    # Ends sort before starts, so back-to-back visits do not count as overlapping.
    running_loads = with_window_measures(
        deltas, group_keys, ["at", "step", "visit"], load=running_sum("step")
    )

    load, delta = col("load"), col("step")
    earliest_peak = F.min(struct((-load).alias("shortfall"), "at"))
    # A busy period starts when the load rises from zero and ends when it returns to zero.
    busy_micros = F.sum(
        when((load == 0) | (load == delta), -delta * col("at").cast("decimal(18,0)"))
    )
    return running_loads.groupBy(*group_keys).agg(
        count_if(delta > 0).alias("intervals"),
        F.max("load").alias("peak"),
        timestamp_micros(earliest_peak["at"]).alias("peak_at"),
        (busy_micros.cast("double") / times.SECOND).alias("busy_seconds"),
    )


def compute_workload(
    employees: DataFrame, history: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count each employee's actions on their own store's orders and rank within store and role."""
    micros = times.micros_between("hora_inicio", "hora_fin")
    seconds = when(micros >= 0, micros / times.SECOND)
    per_order = (
        parse_history_timestamps(history)
        .groupBy("pedido_id", col("empleado").alias("dni"))
        .agg(
            F.count("*").alias("actions"),
            F.count(seconds).alias("timed_actions"),
            F.sum(seconds).alias("seconds"),
        )
    )
    per_actor = (
        per_order.join(map_orders_to_stores(orders), "pedido_id")
        .groupBy("local_id", "dni")
        .agg(
            F.sum("actions").alias("actions"),
            F.count("*").alias("total_pedidos"),
            try_divide(F.sum("seconds"), F.sum("timed_actions")).alias("mean_seconds"),
        )
    )
    workload = materialize(
        employees.select("local_id", "dni", "role")
        .join(per_actor, ["local_id", "dni"], "left")
        .fillna(0, ["actions", "total_pedidos"])
    )
    # Rank distinct action counts to keep window partitions small regardless of team size.
    workload_with_team = workload.withColumn("team", struct("local_id", "role"))
    rank_window = Window.partitionBy("team").orderBy(desc("actions"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    ranks = (
        workload_with_team.groupBy("team", "actions").count().withColumn("place", rank)
    )
    return skew_join(workload_with_team, ranks, ["team", "actions"]).select(
        *workload.columns, "place"
    )


def estimate_dwell_percentiles(
    history: DataFrame, orders: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate dwell time percentiles in seconds, by store and state and by state (null store).

    Each estimate is a value from its group, with relative rank error up to about ``1 / accuracy``.
    """
    seconds = integer_divide(col("micros"), lit(times.SECOND))
    samples = (
        get_finished_visits(history)
        .dropna(subset="estado")
        .withColumn("seconds", seconds)
    )
    quantiles = percentile_approx("seconds", list(DWELL_QUANTILES.values()), accuracy)
    return (
        join_order_stores(samples, orders)
        .unionByName(samples, allowMissingColumns=True)
        .groupBy("local_id", "estado")
        .agg(
            F.count("*").alias("samples"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(DWELL_QUANTILES)
            ],
        )
    )
