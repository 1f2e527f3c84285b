"""Employee history: creates, updates and deletes, each validated against the state at request time.

No request depends on the outcome of an earlier one. An employee exists after any valid create and
does not exist after any valid delete, even if that request was a no-op. The latest preceding create
or delete therefore determines the outcome, and one ordered scan finds it regardless of how many
requests a key has.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from comanda.functions.rules import any_null, first_matching_rule, holds, map_value
from comanda.operators import keyed
from comanda.operators.ordering import (
    lead_struct,
    last_non_null_before,
    running_sum,
    with_window_measures,
)
from comanda.session import materialize
from comanda.transforms import staff
from comanda.transforms.staff import EMPLOYEE_KEY, PATCH_FIELDS

_OUTCOME_BY_ACTION = {"create": "created", "update": "updated", "delete": "deleted"}
ACCEPTED_OUTCOMES = tuple(_OUTCOME_BY_ACTION.values())

_union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)


def evaluate_staff_requests_in_order(
    requests: DataFrame, tokens: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return each create, update and delete with its ``action``, patch columns and ``outcome``."""
    requests_by_action = {
        "create": _to_full_patches(staff.parse_employee_creations(requests, tokens)),
        "update": staff.parse_employee_updates(requests, tokens),
        "delete": staff.parse_employee_deletions(requests, tokens),
    }
    events = reduce(
        _union_by_name,
        (df.withColumn("action", lit(name)) for name, df in requests_by_action.items()),
    )
    rejection_reason = coalesce("refusal", when(any_null(*EMPLOYEE_KEY), "missing_key"))
    events = materialize(events.withColumn("outcome", rejection_reason).drop("refusal"))

    action = col("action")
    exists = holds(col("exists"))
    initial_events = employees.select(*EMPLOYEE_KEY, lit("create").alias("action"))
    valid_events = with_window_measures(
        _union_by_name(events.filter(col("outcome").isNull()), initial_events),
        EMPLOYEE_KEY,
        ["turn"],
        exists=last_non_null_before(when(action != "update", action == "create")),
    )
    outcome = first_matching_rule(
        {
            "exists": exists & (action == "create"),
            "not_found": ~exists & (action != "create"),
        },
        map_value(action, _OUTCOME_BY_ACTION),
    )
    evaluated = (
        valid_events.dropna(subset="request_id")
        .withColumn("outcome", outcome)
        .drop("exists")
    )
    return _union_by_name(events.dropna(subset="outcome"), evaluated)


def versions(employees: DataFrame, accepted_events: DataFrame) -> DataFrame:
    """Build the SCD Type 2 employee history from the stored rows and ``accepted_events``.

    The result has one row per employee and version. A stored row is version 0 and has a null
    ``valid_from``. Each create, and each update that changes a value, starts the next version.
    ``valid_to`` and ``ended_by`` are null for current versions.
    """
    initial_events = employees.withColumn(
        "turn", lit(None).cast(accepted_events.schema["turn"].dataType)
    )
    initial_events = _to_full_patches(initial_events).withColumn(
        "action", lit("create")
    )
    previous_values = {
        name: last_non_null_before(col(f"set_{name}")) for name in PATCH_FIELDS
    }
    events = with_window_measures(
        initial_events.union(accepted_events.select(*initial_events.columns)),
        EMPLOYEE_KEY,
        ["turn"],
        **previous_values,
    )
    events = events.withColumns({name: col(name)["value"] for name in PATCH_FIELDS})

    action = col("action")
    has_changes = reduce(
        or_, (~keyed.patched_value(name).eqNullSafe(col(name)) for name in PATCH_FIELDS)
    )
    changes = events.filter((action != "update") | has_changes).select(
        *EMPLOYEE_KEY,
        "turn",
        "action",
        *[keyed.patched_value(name).alias(name) for name in PATCH_FIELDS],
    )
    starts_version = (col("turn").isNotNull() & (action != "delete")).cast("long")
    versioned = with_window_measures(
        materialize(changes),
        EMPLOYEE_KEY,
        ["turn"],
        version=running_sum(starts_version),
        next=lead_struct("turn", "action"),
    )
    return versioned.filter(action != "delete").select(
        *EMPLOYEE_KEY,
        "version",
        *PATCH_FIELDS,
        col("turn.ts").alias("valid_from"),
        col("next.turn.ts").alias("valid_to"),
        col("next.action").alias("ended_by"),
    )


def join_role_as_of(df: DataFrame, history: DataFrame, id_column: str) -> DataFrame:
    """Add ``on_staff`` and ``staff_role`` for each row's ``local_id`` and ``dni`` as of its ``ts``.

    This is an as-of join to the version starts and deletions in ``history``, built by ``versions``.
    """

    def build_status_columns(ts_column: str, is_employed: bool) -> list:
        role = col("role") if is_employed else lit(None).cast("string")
        status = struct(lit(is_employed).alias("on_staff"), role.alias("staff_role"))
        tiebreaker = 2 * col("version") + int(not is_employed)
        return [
            *EMPLOYEE_KEY,
            col(ts_column).alias("ts"),
            tiebreaker.alias(id_column),
            status.alias("status"),
        ]

    start_events = history.select(*build_status_columns("valid_from", True))
    end_events = history.filter(col("ended_by") == "delete").select(
        *build_status_columns("valid_to", False)
    )
    is_input_row = col("status").isNull()
    timeline = materialize(_union_by_name(df, start_events.union(end_events)))
    forward_filled = with_window_measures(
        timeline,
        EMPLOYEE_KEY,
        ["ts", is_input_row, id_column],
        then=last_non_null_before(col("status")),
    )
    on_staff = holds(col("then.on_staff")).alias("on_staff")
    return forward_filled.filter(is_input_row).select(
        *df.columns, on_staff, "then.staff_role"
    )


def _to_full_patches(df: DataFrame) -> DataFrame:
    """Convert full rows to patches that set every field, so no earlier value is carried forward."""
    assignments = [
        keyed.assignment(name, col(name), lit(True)) for name in PATCH_FIELDS
    ]
    return df.select("*", *assignments).drop(*PATCH_FIELDS)
