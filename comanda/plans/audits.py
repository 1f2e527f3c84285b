"""Audits of the request log and of the stored tables."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from comanda.periods import PERIOD_END
from comanda.session import materialize
from comanda.sources.tables import (
    EMPLOYEES,
    EVENTS,
    HISTORY,
    LOADABLE_TABLES,
    ORDERS,
    PRODUCTS,
    REQUESTS,
    STORES,
    TOKENS,
    USERS,
    read_tables,
)
from comanda.transforms import document_rules, quality, requests, roster
from comanda.transforms.action_audit import audit_actions
from comanda.transforms.lifecycle import LifecycleRules


def token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged request's token as missing, unknown, malformed, expired or valid."""
    return requests.validate_tokens(*read_tables(spark, data_dir, REQUESTS, TOKENS))


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the access policy for each logged request to a protected route."""
    return requests.evaluate_access_policy(
        *read_tables(spark, data_dir, REQUESTS, TOKENS, USERS)
    )


def order_action_audit(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = PERIOD_END,
    source_prefix: str = "",
) -> DataFrame:
    """Check each action against the order's stage and the store's staff roster at that time."""
    request_log, tokens, employees = read_tables(
        spark, data_dir, REQUESTS, TOKENS, EMPLOYEES
    )
    evaluated = roster.evaluate_staff_requests_in_order(request_log, tokens, employees)
    accepted = materialize(
        evaluated.filter(evaluated["outcome"].isin(*roster.ACCEPTED_OUTCOMES)).drop(
            "body"
        )
    )
    staff_history = materialize(roster.versions(employees, accepted))
    rules = LifecycleRules(cutoff=cutoff, source_prefix=source_prefix)
    return audit_actions(EVENTS.read(spark, data_dir), staff_history, rules)


def reference_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dangling foreign key references between the stored tables."""
    tables = read_tables(
        spark, data_dir, ORDERS, HISTORY, PRODUCTS, EMPLOYEES, USERS, STORES
    )
    return quality.count_dangling_references(*tables)


def harmonize_legacy_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each field stored under several legacy names and report the source of its value."""
    tables = read_tables(spark, data_dir, USERS, TOKENS, PRODUCTS, HISTORY)
    return quality.harmonize_fields(*tables)


def stored_row_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each declared schema rule in the stored tables."""
    counts = [
        document_rules.count_stored_violations(table.read(spark, data_dir), table)
        for table in LOADABLE_TABLES
    ]
    return reduce(DataFrame.union, counts)
