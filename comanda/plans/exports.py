"""Jobs that write, register, read and compare the JSON Lines exports."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from comanda.functions import json_values
from comanda.operators.paging import DEFAULT_PAGE_SIZE
from comanda.periods import LAST_EXPORT_TIME, PREVIOUS_EXPORT_TIME
from comanda.session import cached_on_disk, materialize_as_table
from comanda.sources import exports as export_files
from comanda.sources import metastore
from comanda.sources.folders import Folder, resolve_output_folder
from comanda.sources.runs import claim, resumable
from comanda.sources.tables import EXPORT_LINES, EXPORTED_TABLES, HISTORY, ORDERS
from comanda.transforms import exports, reports
from comanda.transforms.history import parse_history_timestamps

ARCHIVE_DATABASE = "comanda_archive"


def export_snapshot(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    at: datetime = LAST_EXPORT_TIME,
) -> DataFrame:
    """Export a full, timestamped JSON Lines snapshot of orders and history, and return the manifest.

    Snapshots accumulate in ``out``. Reusing a timestamp is rejected if the tables have changed.
    """
    export_root = resolve_output_folder(spark, out, "export_snapshot") / "exports"
    if out:
        input_paths = [table.path(data_dir) for table in EXPORTED_TABLES]
        claim(
            export_root / "_stamps" / export_files.format_snapshot_stamp(at),
            "export_snapshot",
            {},
            input_paths,
        )
    tables = {table.name: table.read(spark, data_dir) for table in EXPORTED_TABLES}
    return export_files.write_snapshot(export_root, tables, at)


def analytics_refresh(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    export_times: Sequence[datetime] = (PREVIOUS_EXPORT_TIME, LAST_EXPORT_TIME),
    database: str = metastore.DEFAULT_DATABASE,
    store: str | None = None,
) -> DataFrame:
    """Run the nightly export, register it, and publish the four reports from the latest snapshot.

    Reuse ``out`` across runs: any of ``export_times`` missing from it is exported, which backfills
    missed runs. The reports are saved under the timestamp of their source snapshot.
    If ``store`` is given, they cover only that store.
    """
    folder = resolve_output_folder(spark, out, "analytics_refresh")
    existing_stamps = (folder / "exports" / "manifests").children()
    for export_time in export_times:
        if (
            export_time == export_times[-1]
            or export_files.format_snapshot_stamp(export_time) not in existing_stamps
        ):
            export_snapshot(spark, data_dir, folder.path, export_time)
    metastore.register_exports(folder / "exports", database)

    latest_stamp = export_files.get_latest_complete_stamp(folder / "exports")
    orders = metastore.registered_snapshot(spark, database, ORDERS.name, latest_stamp)
    history = metastore.registered_snapshot(spark, database, HISTORY.name, latest_stamp)
    if store:
        orders = reports.filter_by_store(orders, store)
        history = reports.filter_history_by_orders(history, orders)
    report_dir_name = (
        f"{latest_stamp}-{store.encode().hex()}" if store else latest_stamp
    )
    published = _publish_reports(folder / "reports" / report_dir_name, orders, history)
    metric_dfs = [reports.unpivot_report(df, name) for name, df in published.items()]
    return reduce(DataFrame.union, metric_dfs)


def _publish_reports(
    folder: Folder, orders: DataFrame, history: DataFrame
) -> dict[str, DataFrame]:
    """Save the four reports, caching the inputs so JSON and timestamps are parsed only once."""
    orders = orders.select(*ORDERS.key, "costo")
    history = parse_history_timestamps(
        history.select(*HISTORY.key, "estado", "hora_inicio", "hora_fin")
    )
    cache_context = nullcontext if folder.exists() else cached_on_disk
    with cache_context(orders), cache_context(history):
        return folder.save_together(
            {
                "orders_per_store": reports.count_orders_by_store(orders),
                "revenue_per_store": reports.revenue(orders),
                "lead_time_per_store": reports.compute_lead_time_by_store(
                    history, orders
                ),
                "state_dwell_stats": reports.compute_dwell_by_state(history),
            }
        )


@resumable(EXPORT_LINES)
def store_report_packs(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    store: str | None = None,
    page: int | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Publish each store's reports from the latest archived exports, and return all metrics.

    If ``page`` is given, return that page of lead times instead, for ``store`` or for all stores.
    """
    folder = resolve_output_folder(spark, out, "store_report_packs")
    orders, history = _read_latest_archived_tables(folder, data_dir)
    orders = reports.filter_by_store(orders, store)
    lead_times = materialize_as_table(reports.compute_lead_times(history, orders))
    if page is not None:
        return reports.get_lead_time_page(
            lead_times, store, page, page_size
        ).with_totals()

    store_reports = {
        "orders_per_store": reports.count_orders_by_store(orders),
        "revenue_per_store": reports.revenue(orders),
        "store_state_dwell_stats": reports.compute_dwell_by_store_and_state(
            history, orders
        ),
        "store_lead_time_pages": reports.paginate_lead_times(lead_times, page_size),
        "lead_time_per_store": reports.paginate_store_summaries(
            reports.summarize_lead_times(lead_times), page_size
        ),
    }
    # Sort by store to enable data skipping for single-store reads.
    sorted_reports = {
        name: df.sortWithinPartitions("local_id") for name, df in store_reports.items()
    }
    published = (folder / "reports").save_together(sorted_reports)
    metric_dfs = [
        reports.unpivot_store_report(df, name) for name, df in published.items()
    ]
    return reduce(DataFrame.union, metric_dfs)


def _read_latest_archived_tables(folder: Folder, data_dir: str) -> list[DataFrame]:
    """Read the orders and history needed for reporting, each from its own latest archived export."""
    export_root = folder / "numbered_exports"
    export_files.restore_archive(
        export_root, EXPORT_LINES.read(folder.spark, data_dir), numbered=True
    )
    field_parsers = {
        ORDERS.name: {"costo": json_values.as_double},
        HISTORY.name: dict.fromkeys(
            ("estado", "hora_inicio", "hora_fin"), json_values.as_text
        ),
    }
    outputs = {}
    for table in EXPORTED_TABLES:
        lines = export_files.read_numbered_lines(export_root, table.name)
        outputs[table.name] = exports.parse_latest_rows(
            lines, table, **field_parsers[table.name]
        )
        outputs[f"unusable_{table.name}"] = exports.find_invalid_lines(lines, table)
    saved = (folder / "newest").save_together(outputs)
    return [saved[table.name] for table in EXPORTED_TABLES]


def _restore_export_archive(folder: Folder, data_dir: str) -> Folder:
    export_root = folder / "exports"
    export_files.restore_archive(export_root, EXPORT_LINES.read(folder.spark, data_dir))
    return export_root


@resumable(EXPORT_LINES)
def register_export_tables(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str = ARCHIVE_DATABASE,
) -> DataFrame:
    """Register the archived exports as SQL tables, and report each snapshot's contribution."""
    folder = resolve_output_folder(spark, out, "register_export_tables")
    metastore.register_exports(_restore_export_archive(folder, data_dir), database)
    lines = metastore.read_registered_lines(spark, database)
    return (folder / "snapshots").save(exports.compute_snapshot_contributions(lines))


@resumable(EXPORT_LINES)
def read_latest_export(
    spark: SparkSession, data_dir: str, out: str | None = None, newest_only: bool = True
) -> DataFrame:
    """Read the orders from the latest archived export, quarantining malformed lines.

    If ``newest_only`` is false, all exports are read and an order appears once per export containing it.
    """
    folder = resolve_output_folder(spark, out, "read_latest_export")
    export_root = _restore_export_archive(folder, data_dir)
    lines = export_files.read_lines(export_root, ORDERS.name, newest_only)
    (folder / "unreadable").save(exports.find_malformed_lines(lines))
    return exports.parse_exported_orders(lines)


@resumable(EXPORT_LINES)
def export_schema_drift(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    database: str = ARCHIVE_DATABASE,
) -> DataFrame:
    """Report added, retyped and removed fields per export, and register additions and type changes."""
    folder = resolve_output_folder(spark, out, "export_schema_drift")
    export_root = _restore_export_archive(folder, data_dir)
    declared_schemas = export_files.DECLARED_SCHEMAS
    lines = reduce(
        DataFrame.union,
        [export_files.read_lines(export_root, table) for table in declared_schemas],
    )
    drift = (folder / "drift").save(
        exports.detect_schema_drift(lines, declared_schemas)
    )
    metastore.register_exports(export_root, database, metastore.evolve_schemas(drift))
    return drift


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added, removed or changed between consecutive archived exports."""
    lines = EXPORT_LINES.read(spark, data_dir)
    return exports.diff_order_snapshots(lines.filter(col("table_name") == ORDERS.name))
