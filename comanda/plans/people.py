"""Jobs that maintain and query user accounts and employees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comanda.operators import keyed
from comanda.plans.ledger import write_decisions
from comanda.sources.folders import resolve_output_folder
from comanda.sources.runs import resumable
from comanda.sources.tables import (
    EMPLOYEES,
    REQUESTS,
    STORES,
    TOKENS,
    USERS,
    read_tables,
)
from comanda.transforms import roster, staff, users
from comanda.transforms.account_replay import replay_accounts


@resumable(REQUESTS, USERS)
def user_registration(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate sign-ups and insert accounts for new emails, excluding passwords."""
    folder = resolve_output_folder(spark, out, "user_registration")
    requests, accounts = read_tables(spark, data_dir, REQUESTS, USERS)
    decision_log = write_decisions(
        folder, users.evaluate_sign_ups(requests, accounts), "created"
    )
    folder.save_table(
        USERS, keyed.insert_if_absent(accounts, decision_log.accepted, USERS.key)
    )
    return decision_log.outcomes("correo", "nombre", "role")


@resumable(REQUESTS, TOKENS, USERS)
def user_update_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply a batch of updates to user names, roles and emails, and report the effective changes."""
    folder = resolve_output_folder(spark, out, "user_update_merge")
    requests, tokens, accounts = read_tables(spark, data_dir, REQUESTS, TOKENS, USERS)
    decision_log = write_decisions(
        folder, users.evaluate_user_updates(requests, tokens, accounts), "updated"
    )
    updated_accounts = users.apply_user_updates(accounts, decision_log.decisions)
    folder.save_table(USERS, updated_accounts)
    return users.build_update_outcomes(decision_log.decisions, updated_accounts)


@resumable(REQUESTS, TOKENS, USERS)
def user_deletion(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply authorized deletion requests, and write the remaining accounts and deleted profiles."""
    folder = resolve_output_folder(spark, out, "user_deletion")
    requests, tokens, accounts = read_tables(spark, data_dir, REQUESTS, TOKENS, USERS)
    decision_log = write_decisions(
        folder, users.evaluate_user_deletions(requests, tokens, accounts), "deleted"
    )
    (folder / "deleted").save(decision_log.accepted.select("correo", "nombre", "role"))
    folder.save_table(
        USERS, keyed.delete_by_keys(accounts, decision_log.accepted, USERS.key)
    )
    return decision_log.outcomes("correo", "nombre", "role")


@resumable(REQUESTS, TOKENS, USERS)
def account_change_replay(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay all sign-ups, updates, renames and deletions in time order, and write the accounts."""
    accounts = replay_accounts(*read_tables(spark, data_dir, REQUESTS, TOKENS, USERS))
    return (
        resolve_output_folder(spark, out, "account_change_replay") / "accounts"
    ).save(accounts)


def user_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each logged profile request, applying the access rules."""
    return users.build_profile_responses(
        *read_tables(spark, data_dir, REQUESTS, TOKENS, USERS)
    )


@resumable(USERS, STORES)
def user_directory_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the stores and a merged directory of admins, managers and users, excluding passwords."""
    folder = resolve_output_folder(spark, out, "user_directory_merge")
    accounts, stores = read_tables(spark, data_dir, USERS, STORES)
    folder.save_table(STORES, users.drop_secret_fields(stores))
    return (folder / "directory").save(users.directory(accounts, stores))


@resumable(REQUESTS, TOKENS, EMPLOYEES)
def employee_registration(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate employee creation requests and insert the employees whose key is new."""
    folder = resolve_output_folder(spark, out, "employee_registration")
    requests, tokens, employees = read_tables(
        spark, data_dir, REQUESTS, TOKENS, EMPLOYEES
    )
    decision_log = write_decisions(
        folder,
        staff.evaluate_employee_creations(requests, tokens, employees),
        "created",
    )
    folder.save_table(
        EMPLOYEES,
        keyed.insert_if_absent(employees, decision_log.accepted, EMPLOYEES.key),
    )
    return decision_log.outcomes("missing_fields", *employees.columns)


@resumable(REQUESTS, TOKENS, EMPLOYEES)
def employee_patch_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply the logged updates to the employees table as field-level patches, in time order."""
    folder = resolve_output_folder(spark, out, "employee_patch_merge")
    requests, tokens, employees = read_tables(
        spark, data_dir, REQUESTS, TOKENS, EMPLOYEES
    )
    patches = write_decisions(
        folder, staff.evaluate_employee_updates(requests, tokens, employees), "updated"
    ).accepted
    patched_employees = keyed.apply_patches(
        employees, patches, EMPLOYEES.key, staff.PATCH_FIELDS
    )
    employees_with_counts = keyed.with_patch_counts(
        folder.save_table(EMPLOYEES, patched_employees), patches, EMPLOYEES.key
    )
    return employees_with_counts.drop("last_turn")


@resumable(REQUESTS, TOKENS, EMPLOYEES)
def employee_deletion(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Apply employee deletion requests and write the remaining employees."""
    folder = resolve_output_folder(spark, out, "employee_deletion")
    requests, tokens, employees = read_tables(
        spark, data_dir, REQUESTS, TOKENS, EMPLOYEES
    )
    decision_log = write_decisions(
        folder,
        staff.evaluate_employee_deletions(requests, tokens, employees),
        "deleted",
    )
    folder.save_table(
        EMPLOYEES, keyed.delete_by_keys(employees, decision_log.accepted, EMPLOYEES.key)
    )
    return decision_log.outcomes(*employees.columns)


@resumable(REQUESTS, TOKENS, EMPLOYEES)
def staff_roster_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay employee inserts, updates and deletes in time order into an SCD Type 2 roster history."""
    folder = resolve_output_folder(spark, out, "staff_roster_history")
    requests, tokens, employees = read_tables(
        spark, data_dir, REQUESTS, TOKENS, EMPLOYEES
    )
    decision_log = write_decisions(
        folder,
        roster.evaluate_staff_requests_in_order(requests, tokens, employees),
        *roster.ACCEPTED_OUTCOMES,
    )
    history = (folder / "history").save(
        roster.versions(employees, decision_log.accepted)
    )
    folder.save_table(EMPLOYEES, history.filter(history["ended_by"].isNull()))
    return history


def employee_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the paginated response to each logged employee list request."""
    return staff.build_employee_list_responses(
        *read_tables(spark, data_dir, REQUESTS, TOKENS, EMPLOYEES)
    )
