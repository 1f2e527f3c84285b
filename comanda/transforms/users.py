"""Transforms for user account requests and the user directory.

Request bodies on these routes can contain passwords, so no output includes the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from comanda.functions.rules import (
    all_matching_rules,
    any_null,
    first_matching_rule,
    holds,
    mask_columns_unless,
    map_value,
)
from comanda.functions.states import account_role
from comanda.functions.text import (
    EMAIL_PATTERN,
    first_non_empty,
    matches,
    trim_to_null,
    null_if_empty,
)
from comanda.operators import keyed
from comanda.operators.joins import skew_join
from comanda.operators.projection import with_columns_no_pushdown
from comanda.sources.tables import USERS
from comanda.transforms.requests import (
    get_body_key_columns,
    get_body_string,
    is_anonymous,
    can_assign_role,
    can_manage_account,
    parse_requests,
)
from comanda.vocabulary import ADMIN, MANAGER, USER_ROLES

USER_KEY = USERS.key
MIN_PASSWORD_LENGTH = 6
SECRET_FIELDS = ("contrasena", "password", "password_hash")
EDITABLE_FIELDS = ("nombre", "rol", "correo")
ORIGIN_PRIORITY = {"admin": 1, "manager": 2, "user": 3}


def drop_secret_fields(df: DataFrame) -> DataFrame:
    """Drop password columns, including those nested one level deep in a struct."""
    redacted_structs = {
        field.name: col(field.name).dropFields(*SECRET_FIELDS)
        for field in df.schema
        if isinstance(field.dataType, StructType)
    }
    return df.withColumns(redacted_structs).drop(*SECRET_FIELDS)


def select_profiles(users: DataFrame) -> DataFrame:
    """Select the account fields that are safe to expose: email, name and effective role."""
    return users.select("correo", "nombre", account_role().alias("role"))


def parse_sign_ups(requests: DataFrame) -> DataFrame:
    """Parse sign-up requests into cleaned values or a rejection reason in ``refusal``.

    Passwords are validated but never returned.
    """
    parsed = with_columns_no_pushdown(
        parse_requests(requests, "user_register"),
        correo=lower(trim_to_null(get_body_string("correo"))),
        nombre=trim_to_null(get_body_string("nombre")),
        role=trim_to_null(get_body_string("role")),
        password_length=length(null_if_empty(get_body_string("contrasena"))),
    )
    rejection_reason = first_matching_rule(
        {
            "missing_field": any_null("correo", "nombre", "role", "password_length"),
            "bad_email": ~matches(col("correo"), EMAIL_PATTERN),
            "short_password": col("password_length") < MIN_PASSWORD_LENGTH,
            "bad_role": ~col("role").isin(*USER_ROLES),
        }
    )
    return with_columns_no_pushdown(parsed, refusal=rejection_reason).select(
        "request_id",
        "refusal",
        *mask_columns_unless(col("refusal").isNull(), "correo", "nombre", "role"),
        "turn",
    )


def evaluate_sign_ups(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Return each sign-up's outcome. The first valid request per new email creates the account."""
    return keyed.validate_inserts(users, parse_sign_ups(requests), USER_KEY)


def parse_user_deletions(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Parse account delete requests and resolve their callers."""
    return parse_requests(requests, "user_delete", tokens=tokens).select(
        "request_id",
        when(is_anonymous(), "denied").alias("refusal"),
        *get_body_key_columns("correo"),
        "turn",
        "caller",
        "caller_role",
    )


def evaluate_user_deletions(
    requests: DataFrame, tokens: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the outcome of each account delete request, with the deleted profile on success."""
    is_allowed = can_manage_account(col("correo"), col("role"))
    evaluated = keyed.validate_deletions(
        select_profiles(users),
        parse_user_deletions(requests, tokens),
        USER_KEY,
        is_allowed,
    )
    return evaluated.drop("caller", "caller_role")


def build_profile_responses(
    requests: DataFrame, tokens: DataFrame, users: DataFrame
) -> DataFrame:
    """Build the response to each profile request, defaulting to the caller if no email is given."""
    target_email = when(~is_anonymous(), coalesce(get_body_string("correo"), "caller"))
    profile_requests = parse_requests(requests, "user_get", tokens=tokens).select(
        "request_id", "caller", "caller_role", target_email.alias("correo")
    )
    outcome = first_matching_rule(
        {
            "denied": is_anonymous(),
            "not_found": ~col("found"),
            "forbidden": ~can_manage_account(col("correo"), col("role")),
        },
        "ok",
    )
    return keyed.lookup_join(
        profile_requests, select_profiles(users), USER_KEY, "nombre", "role"
    ).select(
        "request_id",
        outcome.alias("outcome"),
        "correo",
        *mask_columns_unless(outcome == "ok", "nombre", "role"),
    )


def parse_user_updates(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Parse account updates into a ``target`` email and a ``new_<field>`` column per field.

    ``flaw`` holds the validation error, if any.
    """
    updates = with_columns_no_pushdown(
        parse_requests(requests, "user_update", tokens=tokens),
        target=when(
            ~is_anonymous(), first_non_empty(get_body_string("correo"), "caller")
        ),
        new_nombre=get_body_string("nombre"),
        new_rol=get_body_string("rol"),
        new_correo=null_if_empty(get_body_string("nuevo_correo")),
    ).withColumn("new_correo", nullif("new_correo", "target"))
    new_email = col("new_correo")
    validation_error = first_matching_rule(
        {
            "bad_role": ~col("new_rol").isin(*USER_ROLES),
            "bad_email": ~(
                new_email.contains("@")
                & substring_index(new_email, "@", -1).contains(".")
            ),
        }
    )
    return updates.select(
        "request_id",
        "turn",
        "caller",
        "caller_role",
        "target",
        *[f"new_{name}" for name in EDITABLE_FIELDS],
        validation_error.alias("flaw"),
    )


def evaluate_user_updates(
    requests: DataFrame, tokens: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the outcome of each account update, with a ``set_<field>`` column per changed field.

    Each update is validated against the accounts as they were before the batch. If several updates
    request the same unused email, the earliest one gets it.
    """
    profiles = select_profiles(users).toDF("target", "nombre", "rol")
    updates = keyed.lookup_join(
        parse_user_updates(requests, tokens), profiles, ["target"], "nombre", "rol"
    )
    existing_emails = users.select(
        col("correo").alias("new_correo"), lit(True).alias("taken")
    )
    is_allowed = can_manage_account(col("target"), col("rol")) & can_assign_role(
        col("new_rol")
    )
    rejection_reason = first_matching_rule(
        {
            "denied": is_anonymous(),
            "not_found": ~col("found"),
            "forbidden": ~is_allowed,
        },
        coalesce("flaw", when(col("taken"), "email_taken")),
    )
    updates = skew_join(
        updates, existing_emails, ["new_correo"], "left", spread_nulls_by=["request_id"]
    )
    sequenced_updates = keyed.with_winning_sequence(
        updates.withColumn("refusal", rejection_reason),
        ["new_correo"],
        competes=col("refusal").isNull(),
    ).withColumn("correo", col("target"))

    change_flags = {name: _is_field_changed(name) for name in EDITABLE_FIELDS}
    update_outcome = first_matching_rule(
        {
            "email_taken": col("turn") > col("winning_turn"),
            "no_change": all_matching_rules(change_flags).isNull(),
        },
        "updated",
    )
    is_updated = col("outcome") == "updated"
    return sequenced_updates.withColumn(
        "outcome", coalesce("refusal", update_outcome)
    ).select(
        "request_id",
        "target",
        "outcome",
        when(is_updated, all_matching_rules(change_flags)).alias("campos_cambiados"),
        *[
            keyed.assignment(name, col(f"new_{name}"), is_updated & change_flags[name])
            for name in EDITABLE_FIELDS
        ],
        "turn",
    )


def _is_field_changed(field: str) -> Column:
    new_value = col(f"new_{field}")
    return new_value.isNotNull() & ~holds(new_value == col(field))


def apply_user_updates(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the accepted ``updates`` to ``users``, keeping each original email as ``target``.

    A new role is written to both ``rol`` and ``role``, so readers of either column see it.
    """
    accepted = updates.filter(col("outcome") == "updated")
    merged_patches = keyed.merge_patches(accepted, ["target"], EDITABLE_FIELDS)
    patched_values = {name: keyed.patched_value(name) for name in EDITABLE_FIELDS}
    return (
        users.withColumn("target", col("correo"))
        .join(merged_patches, "target", "left")
        .withColumns({**patched_values, "role": coalesce("set_rol.value", "role")})
        .select("target", *users.columns)
    )


def build_update_outcomes(updates: DataFrame, updated_users: DataFrame) -> DataFrame:
    """Return each update's outcome, with the account's end-of-batch state for accepted updates."""
    final_profiles = updated_users.select(
        "target",
        col("nombre").alias("final_nombre"),
        account_role().alias("final_role"),
        col("correo").alias("final_correo"),
    )
    return skew_join(updates, final_profiles, ["target"], "left").select(
        "request_id",
        "target",
        "outcome",
        "campos_cambiados",
        *mask_columns_unless(
            col("outcome") == "updated", "final_nombre", "final_role", "final_correo"
        ),
    )


def directory(users: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one entry per email, preferring admins, then store managers, then other accounts."""
    accounts = select_profiles(users).withColumn(
        "origin", when(col("role") == ADMIN, "admin").otherwise("user")
    )
    managers = stores.select(
        "gerente.correo",
        "gerente.nombre",
        lit(MANAGER).alias("role"),
        lit("manager").alias("origin"),
        "local_id",
    )
    entry = struct("nombre", "role", "origin", "local_id")
    precedence = struct(map_value(col("origin"), ORIGIN_PRIORITY), "local_id")
    return (
        accounts.unionByName(managers, allowMissingColumns=True)
        .filter(col("correo") != "")
        .groupBy("correo")
        .agg(min_by(entry, precedence).alias("winner"), count("*").alias("candidates"))
        .select("correo", "winner.*", "candidates")
    )
