"""Rebuild account state by replaying the request log sequentially, as the live service would.

The batch merges validate each request against the pre-batch snapshot. Here each request sees the
effects of all earlier ones: a user can sign up, change email and be deleted, and someone else can
then take the freed email. Only renames (email changes) create dependencies between emails, so the
log splits into small connected components (the ``circle`` column) that are replayed in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from comanda.functions.rules import holds
from comanda.operators.graph import connected_components
from comanda.operators.joins import skew_join
from comanda.operators.ordering import (
    lead_struct,
    last_non_null,
    last_non_null_before,
    lag_struct,
    running_sum,
    with_window_measures,
)
from comanda.session import materialize
from comanda.transforms import users as user_rules
from comanda.transforms.requests import can_assign_role, can_manage_account
from comanda.vocabulary import ADMIN, CUSTOMER

_ACCOUNT_COLUMNS = ("correo", "nombre", "role", "stored_correo")
_ROWS_PER_BATCH = 10_000


def replay_accounts(
    requests: DataFrame, tokens: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the accounts after applying all sign-ups, edits and deletions in strict time order.

    ``stored_correo`` is the account's original email in ``users``, or null for a new account.
    """
    steps = materialize(_extract_candidate_steps(requests, tokens))
    steps = materialize(_drop_unavailable_email_claims(steps, users))
    steps = materialize(_drop_steps_before_deletion(steps))
    steps = materialize(_compact_edits(steps))
    rename_edges = steps.select(col("correo").alias("a"), col("new_correo").alias("b"))
    components = materialize(
        steps.select(_explode_emails().alias("node"))
        .distinct()
        .join(connected_components(rename_edges), "node", "left")
        .select(
            col("node").alias("correo"), coalesce("component", "node").alias("circle")
        )
    )
    existing = user_rules.select_profiles(users).withColumn(
        "stored_correo", col("correo")
    )
    initial_state = existing.join(components, "correo").withColumn(
        "action", lit("create")
    )
    replayed = (
        _without_repeats(materialize(skew_join(steps, components, ["correo"])))
        .unionByName(initial_state, allowMissingColumns=True)
        .repartition("circle")
        .sortWithinPartitions("circle", "turn")
        .drop("turn")
        .mapInArrow(
            _replay_partition, ", ".join(f"{name} string" for name in _ACCOUNT_COLUMNS)
        )
    )
    return existing.join(components, "correo", "left_anti").unionByName(replayed)


def _extract_candidate_steps(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return the requests that could modify an account, depending on the table's state."""
    sign_ups = user_rules.parse_sign_ups(requests).filter(col("refusal").isNull())
    deletions = user_rules.parse_user_deletions(requests, tokens).filter(
        col("refusal").isNull()
    )
    edits = (
        user_rules.parse_user_updates(requests, tokens)
        .filter(col("flaw").isNull() & can_assign_role(col("new_rol")))
        .withColumnsRenamed(
            {"target": "correo", "new_nombre": "nombre", "new_rol": "role"}
        )
    )
    email = col("correo")
    authorized = (
        edits.withColumn("action", lit("edit"))
        .unionByName(
            deletions.withColumn("action", lit("delete")), allowMissingColumns=True
        )
        .filter(email.isNotNull() & can_manage_account(email, lit(CUSTOMER)))
        .withColumn("customers_only", ~can_manage_account(email, lit(ADMIN)))
    )
    return authorized.unionByName(
        sign_ups.withColumn("action", lit("create")), allowMissingColumns=True
    ).select(
        "turn", "action", "correo", "customers_only", "nombre", "role", "new_correo"
    )


def _explode_emails() -> Column:
    """Explode a step into one row for its current email and, for a rename, one for the new one."""
    return explode(array_compact(array("correo", "new_correo")))


def _drop_unavailable_email_claims(steps: DataFrame, users: DataFrame) -> DataFrame:
    """Drop sign-ups and renames that request an existing email which no step can release.

    Otherwise one heavily requested email would merge all its requesters into a single component.
    """
    may_release = (col("action") == "delete") | col("new_correo").isNotNull()
    releasable = steps.filter(may_release).select("correo").distinct()
    unavailable = (
        users.select("correo").join(releasable, "correo", "left_anti").toDF("claim")
    )
    claim = when(col("action") == "create", col("correo")).otherwise(col("new_correo"))
    claims = steps.withColumn("claim", claim)
    return skew_join(claims, unavailable, ["claim"], "left_anti").drop("claim")


def _drop_steps_before_deletion(steps: DataFrame) -> DataFrame:
    """Drop the steps before an email's last unconditional deletion within each segment.

    A segment is the steps between two renames from or to the email. The deletion frees the email
    regardless of earlier steps, and only a rename could propagate their effects to another email.
    Repeated sign-ups and deletions of one email therefore collapse to a single cycle.
    """
    is_rename = col("new_correo").isNotNull()
    segment_key = ["email", "renames_so_far"]
    segmented = with_window_measures(
        steps.withColumn("email", _explode_emails()),
        ["email"],
        ["turn"],
        renames_so_far=running_sum(is_rename.cast("long")),
    )
    non_renames = materialize(segmented.filter(~is_rename))
    deletions = non_renames.filter((col("action") == "delete") & ~col("customers_only"))
    last_deletions = deletions.groupBy(*segment_key).agg(
        F.max("turn").alias("erased_at")
    )
    is_superseded = holds(col("turn") < col("erased_at"))
    retained = skew_join(non_renames, last_deletions, segment_key, "left").filter(
        ~is_superseded
    )
    return steps.filter(is_rename).union(retained.select(*steps.columns))


def _compact_edits(steps: DataFrame) -> DataFrame:
    """Keep at most three edits between steps that could create, rename or delete an account.

    Only admins assign roles, and they may edit anyone, so the last role assignment wins. A
    manager's edit applies only while the account has the customer role. That is known once a role
    has been assigned; before then, either all such edits apply or none do. The edits kept are the
    last role assignment, the last name change guaranteed to apply, and the last name change that
    depends on the initial role.
    """
    is_plain_edit = (col("action") == "edit") & col("new_correo").isNull()
    assigned_role = when(is_plain_edit, col("role")).alias("role")
    edits = with_window_measures(
        steps.withColumn("email", _explode_emails()),
        ["email"],
        ["turn"],
        since=last_non_null(when(~is_plain_edit, col("turn"))),
        known=last_non_null_before(
            when(~is_plain_edit | col("role").isNotNull(), struct(assigned_role))
        ),
    ).filter(is_plain_edit)

    sets_name = col("nombre").isNotNull()
    customers_only = col("customers_only")
    applies = ~customers_only | (col("known.role") == CUSTOMER)
    step = struct(*steps.columns).withField("customers_only", applies.isNull())
    conditions = (
        col("role").isNotNull(),
        sets_name & applies,
        sets_name & applies.isNull(),
    )
    latest_edits = array(
        *[max_by(step, when(cond, col("turn"))) for cond in conditions]
    )
    compacted = edits.groupBy("email", "since").agg(
        array_compact(latest_edits).alias("steps")
    )
    return steps.filter(~is_plain_edit).union(
        compacted.select(inline(array_distinct("steps")))
    )


def _without_repeats(steps: DataFrame) -> DataFrame:
    """Keep the first and last of each run of consecutive steps that differ only in the name set.

    Only the first step of a run can create, rename or delete the account, and only the last name
    persists. A flood of repeated requests for one account therefore replays as two steps.
    """
    sets_name = col("nombre").isNotNull().alias("gives_name")
    run_key = ("action", "correo", "customers_only", "role", "new_correo", sets_name)
    neighbours = {"before": lag_struct(*run_key), "after": lead_struct(*run_key)}
    is_mid_run = (col("before") == struct(*run_key)) & (
        col("after") == struct(*run_key)
    )
    runs = with_window_measures(steps, ["circle"], ["turn"], **neighbours)
    return runs.filter(~holds(is_mid_run)).select(*steps.columns)


def _replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay steps sorted by component and time, keeping state for one component at a time."""
    schema = pa.schema([(name, pa.string()) for name in _ACCOUNT_COLUMNS])
    steps = chain.from_iterable(batch.to_pylist() for batch in batches)
    replayed = (
        _replay_component(group) for _, group in groupby(steps, itemgetter("circle"))
    )
    for accounts in batched(chain.from_iterable(replayed), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(accounts), schema)


def _replay_component(steps: Iterable[dict]) -> Iterable[dict]:
    accounts: dict[str, dict] = {}
    for step in steps:
        email = step["correo"]
        if step["action"] == "create":
            accounts.setdefault(email, step)
            continue
        account = accounts.get(email)
        if account is None or (step["customers_only"] and account["role"] != CUSTOMER):
            continue
        if step["action"] == "delete":
            del accounts[email]
        elif step["new_correo"] not in accounts:
            updates = {
                "nombre": step["nombre"],
                "role": step["role"],
                "correo": step["new_correo"],
            }
            account.update(
                {name: value for name, value in updates.items() if value is not None}
            )
            accounts[account["correo"]] = accounts.pop(email)
    return accounts.values()
