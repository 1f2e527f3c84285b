"""Transforms for employee create, update, delete and list requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, col, concat_ws, when

from comanda.functions import json_values
from comanda.functions.rules import (
    all_matching_rules,
    any_null,
    first_matching_rule,
    holds,
    mask_columns_unless,
)
from comanda.functions.text import first_non_empty, trim_to_null
from comanda.operators import keyed, paging
from comanda.operators.projection import with_columns_no_pushdown
from comanda.sources.tables import EMPLOYEES
from comanda.transforms.requests import (
    body_field,
    get_body_key_columns,
    get_body_string,
    can_manage_staff,
    parse_requests,
)
from comanda.vocabulary import STAFF_ROLES

EMPLOYEE_KEY = EMPLOYEES.key
PATCH_FIELDS = ("nombre", "apellido", "role")


def _has_valid_role() -> Column:
    return holds(col("role").isin(*STAFF_ROLES))


def evaluate_employee_creations(
    requests: DataFrame, tokens: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return the outcome of each employee create request, with cleaned values for valid ones."""
    return keyed.validate_inserts(
        employees, parse_employee_creations(requests, tokens), EMPLOYEE_KEY
    )


def parse_employee_creations(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Parse employee create requests into cleaned values or a rejection reason in ``refusal``."""
    field_names = EMPLOYEES.schema.names
    parsed = with_columns_no_pushdown(
        parse_requests(requests, "employee_create", tokens=tokens),
        **{name: trim_to_null(get_body_string(name)) for name in field_names},
    ).withColumn(
        "missing_fields",
        all_matching_rules({name: col(name).isNull() for name in field_names}),
    )
    rejection_reason = first_matching_rule(
        {
            "denied": ~can_manage_staff(),
            "missing_field": col("missing_fields").isNotNull(),
            "bad_role": ~_has_valid_role(),
        }
    )
    return parsed.withColumn("refusal", rejection_reason).select(
        "request_id",
        "refusal",
        *mask_columns_unless(col("refusal") == "missing_field", "missing_fields"),
        *mask_columns_unless(col("refusal").isNull(), *field_names),
        "turn",
        "body",
    )


def evaluate_employee_updates(
    requests: DataFrame, tokens: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return the outcome of each employee update request, with its patch columns."""
    return keyed.validate_patches(
        employees, parse_employee_updates(requests, tokens), EMPLOYEE_KEY
    )


def parse_employee_updates(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Parse employee updates into ``set_<field>`` columns and any rejection reason in ``refusal``.

    Empty names are ignored, but if a role is provided it must be one of ``STAFF_ROLES``.
    """
    parsed = parse_requests(requests, "employee_update", tokens=tokens)
    rejection_reason = first_matching_rule(
        {
            "denied": ~can_manage_staff(),
            "missing_key": any_null(*EMPLOYEE_KEY),
            "bad_role": body_field("role").isNotNull() & ~_has_valid_role(),
            "empty_patch": coalesce(*PATCH_FIELDS).isNull(),
        }
    )
    return parsed.select(
        "*", *get_body_key_columns(*EMPLOYEE_KEY, *PATCH_FIELDS)
    ).select(
        "request_id",
        rejection_reason.alias("refusal"),
        *EMPLOYEE_KEY,
        *[
            keyed.assignment(name, col(name), col(name).isNotNull())
            for name in PATCH_FIELDS
        ],
        "turn",
        "body",
    )


def evaluate_employee_deletions(
    requests: DataFrame, tokens: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return the outcome of each employee delete request, with the deleted row on success."""
    return keyed.validate_deletions(
        employees, parse_employee_deletions(requests, tokens), EMPLOYEE_KEY
    )


def parse_employee_deletions(requests: DataFrame, tokens: DataFrame) -> DataFrame:
    """Extract each delete request's employee key, setting ``refusal`` for unauthorized callers."""
    return parse_requests(requests, "employee_delete", tokens=tokens).select(
        "request_id",
        when(~can_manage_staff(), "denied").alias("refusal"),
        *get_body_key_columns(*EMPLOYEE_KEY),
        "turn",
        "body",
    )


def build_employee_list_responses(
    requests: DataFrame, tokens: DataFrame, employees: DataFrame
) -> DataFrame:
    """Build the paginated response to each employee list request, for one store or all stores."""
    is_allowed = can_manage_staff()
    page, size = [json_values.as_count(body_field(name)) for name in ("page", "size")]
    list_requests = parse_requests(requests, "employee_list", tokens=tokens).select(
        "request_id",
        when(is_allowed, "ok").otherwise("denied").alias("outcome"),
        when(is_allowed, paging.resolve_page_number(page)).alias("page"),
        when(is_allowed, paging.resolve_page_size(size)).alias("size"),
        *get_body_key_columns("local_id"),
        first_non_empty(get_body_string("role"), get_body_string("rol")).alias("role"),
    )
    pages = paging.paginate_by_offset(
        list_requests,
        employees,
        filters=["local_id", "role"],
        order=EMPLOYEE_KEY,
        label=concat_ws("/", *EMPLOYEE_KEY),
    )
    employee_list = array_join("items", ",").alias("employees")
    return pages.select(
        "request_id",
        "outcome",
        "page",
        "size",
        "total_items",
        "total_pages",
        employee_list,
    )
