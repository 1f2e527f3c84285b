"""Management reports for all stores or a single store."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last, lit

from comanda.operators.paging import DEFAULT_PAGE_SIZE
from comanda.sources import metastore
from comanda.sources.folders import Folder, resolve_output_folder
from comanda.sources.tables import HISTORY, ORDERS
from comanda.transforms import reports

STORE_REVENUE_SQL = """
SELECT local_id,
       count(*) AS total_pedidos,
       CAST(sum(costo) AS DOUBLE) AS ganancias_totales,
       try_divide(CAST(sum(costo) AS DOUBLE), count(costo)) AS ganancia_promedio
FROM IDENTIFIER(:orders)
WHERE :store = '' OR local_id = :store
GROUP BY local_id
"""

# The busiest store, all stores, and a SQL injection probe that returns no rows if safely bound.
SAVED_REPORT_STORES = ("LOCAL-001", "", "x' OR '1'='1")


def _read_orders(spark: SparkSession, data_dir: str, store: str | None) -> DataFrame:
    return reports.filter_by_store(ORDERS.read(spark, data_dir), store)


def _read_history_and_orders(
    spark: SparkSession, data_dir: str, store: str | None
) -> tuple[DataFrame, DataFrame]:
    """Read history and orders, applying any ``store`` filter before history timestamps are parsed."""
    history = HISTORY.read(spark, data_dir)
    orders = _read_orders(spark, data_dir, store)
    return (
        reports.filter_history_by_orders(history, orders) if store else history
    ), orders


def orders_per_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count orders per store, highest count first."""
    return reports.count_orders_by_store(_read_orders(spark, data_dir, store))


def revenue_per_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return order count, revenue and mean order value per store, highest revenue first."""
    return reports.revenue(_read_orders(spark, data_dir, store))


def order_lead_times(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return each completed order's lead time from placement to confirmation, longest first."""
    lead_times = reports.compute_lead_times(
        *_read_history_and_orders(spark, data_dir, store)
    )
    return lead_times.orderBy(desc_nulls_last("tiempo_total_minutos"), *ORDERS.key)


def lead_time_per_store(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return the completed order count and mean, min and max lead time per store, slowest first."""
    return reports.compute_lead_time_by_store(
        *_read_history_and_orders(spark, data_dir, store)
    )


def store_lead_time_pages(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    page: int | None = None,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Paginate each store's lead times, or return a single ``page``.

    A single page lists the orders of ``store``, or per-store summaries if no store is given. An
    empty page is returned as one row containing only the pagination totals.
    """
    lead_times = reports.compute_lead_times(
        *_read_history_and_orders(spark, data_dir, store)
    )
    if page is None:
        return reports.paginate_lead_times(lead_times, page_size)
    return reports.get_lead_time_page(lead_times, store, page, page_size).with_totals()


def state_dwell_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time statistics per state across all stores, slowest state first."""
    return reports.compute_dwell_by_state(HISTORY.read(spark, data_dir))


def store_state_dwell_stats(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute dwell time statistics per store and state."""
    return reports.compute_dwell_by_store_and_state(
        *_read_history_and_orders(spark, data_dir, store)
    )


def run_saved_report(
    results_folder: Folder, sql: str, params: Mapping[str, object]
) -> DataFrame:
    """Run ``sql`` with its named parameters bound, save the result and read it back with its schema.

    Each run writes to its own subfolder of ``results_folder``, since the tables may have changed.
    """
    return (results_folder / f"run-{uuid.uuid4().hex}").save(
        results_folder.spark.sql(sql, args=dict(params))
    )


def saved_store_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    sql: str = STORE_REVENUE_SQL,
    stores: Sequence[str] = SAVED_REPORT_STORES,
    database: str = "comanda_tables",
) -> DataFrame:
    """Run a SQL report once per value in ``stores`` and return the union of the saved results.

    Each value is bound to ``:store``, and the registered table names are bound to ``:orders``
    and ``:history``.
    """
    folder = resolve_output_folder(spark, out, "saved_store_report")
    metastore.create_database(folder, database)
    table_names = {}
    for param_name, table in {"orders": ORDERS, "history": HISTORY}.items():
        table_names[param_name] = metastore.qualify_table_name(database, table.name)
        location = Folder(spark, table.path(data_dir))
        metastore.replace_external_table(
            table_names[param_name], location, "parquet", table.schema
        )

    def run_for_store(store: str) -> DataFrame:
        report = run_saved_report(
            folder / "results", sql, {**table_names, "store": store}
        )
        return report.select(lit(store).alias("argument"), "*")

    return reduce(DataFrame.union, map(run_for_store, stores))
