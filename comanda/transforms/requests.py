"""Request log transforms: caller authentication, body parsing and authorization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, struct, when

from comanda.functions import json_values, times
from comanda.functions.rules import (
    any_null,
    first_matching_rule,
    holds,
    mask_columns_unless,
)
from comanda.functions.states import account_role
from comanda.functions.text import (
    first_non_empty,
    matches,
    trim_to_null,
    null_if_empty,
    trim_whitespace,
)
from comanda.operators.keyed import lookup_join
from comanda.operators.projection import with_columns_no_pushdown
from comanda.vocabulary import ADMIN, CUSTOMER, MANAGER

PRODUCT_ROUTES = ("product_create", "product_update", "product_delete")
STAFF_ROUTES = (
    "employee_create",
    "employee_update",
    "employee_delete",
    "employee_list",
)
ACCOUNT_ROUTES = ("user_get", "user_update", "user_delete")


def extract_bearer_token() -> Column:
    """Return the token in ``auth_header`` without any "Bearer" prefix, or null if there is none."""
    return trim_to_null(
        regexp_replace(trim_whitespace(col("auth_header")), "(?i)^bearer ", "")
    )


def resolve_callers(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Replace each request's ``auth_header`` with its token validation result, ``verdict``.

    A valid token also populates ``caller_role`` and, if the token has an email, ``caller``.
    """
    joined = lookup_join(
        with_columns_no_pushdown(requests, token=extract_bearer_token()),
        tokens,
        ["token"],
        null_if_empty("expires").isNotNull().alias("has_expiry"),
        times.parse_plain_timestamp(col("expires")).alias("valid_until"),
        first_non_empty("correo", "user_id").alias("caller"),
        account_role().alias("caller_role"),
        salt_by=["request_id"],
    )
    token_status = first_matching_rule(
        {
            "no_token": col("token").isNull(),
            "unknown": ~col("found"),
            "no_expiry": ~col("has_expiry"),
            "bad_expiry": col("valid_until").isNull(),
            "expired": col("ts") > col("valid_until"),
        },
        "valid",
    )
    return joined.withColumn("verdict", token_status).select(
        *requests.drop("auth_header").columns,
        "verdict",
        *mask_columns_unless(col("verdict") == "valid", "caller", "caller_role"),
    )


def parse_requests(
    requests: DataFrame, *routes: str, tokens: DataFrame | None = None
) -> DataFrame:
    """Deduplicate requests to ``routes``, adding the parsed body ``fields`` and sort key ``turn``.

    With ``tokens``, also add the caller, resolved separately to keep bodies out of the token
    lookup's shuffle. Without ``tokens``, both streaming and batch DataFrames are supported.
    """
    filtered = requests.filter(col("route").isin(*routes))
    deduplicated = filtered.drop("auth_header").dropDuplicates(["request_id"])
    if tokens is not None:
        callers = resolve_callers(
            filtered.select("request_id", "ts", "auth_header"), tokens
        )
        deduplicated = deduplicated.join(
            callers.drop("ts").dropDuplicates(["request_id"]), "request_id"
        )
    parsed = with_columns_no_pushdown(
        deduplicated, fields=json_values.parse_object("body")
    )
    return parsed.withColumn("turn", struct("ts", "request_id"))


def body_field(name: str) -> Column:
    """Return a body field as a variant, or null if it is absent or the body isn't a JSON object."""
    return col("fields")[name]


def get_body_string(name: str) -> Column:
    """Return a body field if it is a JSON string, otherwise null."""
    return json_values.as_text(body_field(name))


def get_body_key_columns(*names: str) -> list[Column]:
    """Return the named body fields as columns, each null unless it is a non-empty string."""
    return [null_if_empty(get_body_string(name)).alias(name) for name in names]


def has_missing_fields(*names: str) -> Column:
    """Check whether any named field is absent from the body. A JSON null counts as present."""
    return any_null(*map(body_field, names))


def get_quarantined_requests(evaluated: DataFrame, is_accepted: Column) -> DataFrame:
    """Return the rejected requests with their reason and, if the input has it, their ``body``."""
    body_columns = [name for name in evaluated.columns if name == "body"]
    reason = col("outcome").alias("reason")
    return evaluated.filter(~is_accepted).select(
        "request_id", "turn.ts", reason, *body_columns
    )


def is_anonymous() -> Column:
    """Check whether a request lacks a valid token with an email."""
    return col("caller").isNull()


def can_place_order() -> Column:
    """Check whether the caller has an email and the customer role (case-insensitive)."""
    return ~is_anonymous() & matches(col("caller_role"), f"(?i){CUSTOMER}")


def can_manage_catalog() -> Column:
    """Check whether the caller is an admin or a manager."""
    return holds(col("caller_role").isin(ADMIN, MANAGER))


def can_manage_staff() -> Column:
    """Check whether the caller has an email and is an admin or a manager."""
    return ~is_anonymous() & can_manage_catalog()


def can_manage_account(email: Column, role: Column) -> Column:
    """Check whether the caller is the owner, an admin, or a manager acting on a customer."""
    caller_role = col("caller_role")
    is_manager_of_customer = (caller_role == MANAGER) & (role == CUSTOMER)
    return holds(
        (col("caller") == email) | (caller_role == ADMIN) | is_manager_of_customer
    )


def can_assign_role(role: Column) -> Column:
    """Check that ``role`` is null or the caller is an admin, since only admins assign roles."""
    return role.isNull() | col("caller_role").eqNullSafe(ADMIN)


def validate_tokens(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each request's token validation result, with the caller for valid tokens."""
    callers = resolve_callers(requests.drop("body"), tokens)
    return callers.select(
        "request_id",
        "route",
        "verdict",
        col("caller").alias("correo"),
        col("caller_role").alias("role"),
    ).distinct()


def evaluate_access_policy(
    requests: DataFrame, tokens: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the authorization decision for each request to a role-protected route."""
    route, target = col("route"), col("target")
    targeted_routes = ("password_change", *ACCOUNT_ROUTES)
    # Keep the body only for requests that target an account; other bodies may contain whole images.
    pruned = requests.withColumn(
        "body", when(route.isin(*targeted_routes), col("body"))
    )
    protected_routes = (
        "order_create",
        *PRODUCT_ROUTES,
        *STAFF_ROUTES,
        *targeted_routes,
    )
    target_email = first_non_empty(get_body_string("correo"), "caller")
    parsed = parse_requests(pruned, *protected_routes, tokens=tokens).select(
        "request_id",
        "route",
        "caller",
        "caller_role",
        when(route.isin(*targeted_routes), target_email).alias("target"),
        when(route == "user_update", get_body_string("rol")).alias("new_role"),
    )
    accounts = users.withColumnRenamed("correo", "target")
    target_role = account_role().alias("target_role")
    parsed = lookup_join(
        parsed, accounts, ["target"], target_role, spread_nulls_by=["request_id"]
    )

    principal = when(route.isin(*PRODUCT_ROUTES), col("caller_role")).otherwise(
        col("caller")
    )
    is_allowed = (
        when(route == "order_create", can_place_order())
        .when(route.isin(*PRODUCT_ROUTES), can_manage_catalog())
        .when(route.isin(*STAFF_ROUTES), can_manage_staff())
        .when(
            route == "password_change", (target == col("caller")) | can_manage_staff()
        )
        .otherwise(
            can_manage_account(target, col("target_role"))
            & can_assign_role(col("new_role"))
        )
    )
    decision = first_matching_rule(
        {
            "unauthenticated": principal.isNull(),
            "unknown_target": route.isin(*ACCOUNT_ROUTES) & ~col("found"),
            "allowed": is_allowed,
        },
        "denied",
    )
    return parsed.select(
        "request_id",
        "route",
        *mask_columns_unless(principal.isNotNull(), "caller", "caller_role", "target"),
        decision.alias("decision"),
    )
