"""Scale up the tables, optionally skew them with hot keys, and report stage metrics per query.

    python tools/scale_probe.py build SOURCE_DIR TARGET_DIR COPIES [hot]
    python tools/scale_probe.py run TARGET_DIR [query pattern ...]

``run`` prints, per query, wall time, task time, shuffled and spilled bytes, and the largest share
of a stage's shuffle rows read by a single task. The metrics come from Spark's event log. Set
``PROBE_NO_BROADCAST=1`` to disable automatic broadcast joins and lower the skew thresholds, which
simulates much larger tables.
"""

from __future__ import annotations

import json
import os
import re
import sys
import tempfile
import time
from collections import defaultdict
from pathlib import Path

import duckdb

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

UUID_PREFIX_PATTERN = "'([0-9a-f]{8}-[0-9a-f]{4})-'"

# The most frequent order, product and token IDs in the sample data, with the first copy's suffix.
HOT_ORDER = "00000000-0000x0-4000-8000-00000000cafe"
HOT_PRODUCT = "00000000-0000x0-4000-8000-0000000000a1"
HOT_TOKEN = "00000000-0000x0-4000-8000-00000000beef"

MIN_STAGE_ROWS = int(os.environ.get("PROBE_MIN_STAGE_ROWS", "200000"))
TASK_END_PREFIX = '{"Event":"SparkListenerTaskEnd"'


def build_id_suffix_sql(column: str) -> str:
    """Return a SQL expression that adds a per-copy suffix to the IDs and emails in a text column."""
    uuid_sql = (
        rf"regexp_replace({column}, {UUID_PREFIX_PATTERN}, '\1x' || copy || '-', 'g')"
    )
    employee_id_sql = (
        rf"regexp_replace({uuid_sql}, '\bE([0-9]{{8}})', 'E\1x' || copy, 'g')"
    )
    return f"replace({employee_id_sql}, '@', '.' || copy || '@')"


def build(source_dir: str, target_dir: str, num_copies: int, hot: bool) -> None:
    """Replicate the tables ``num_copies`` times. If ``hot``, assign a third of the rows to one key."""

    def build_skew_sql(hash_key: str, hot_value: str, default_value: str) -> str:
        return f"CASE WHEN {hot} AND hash({hash_key}, copy) % 3 = 0 THEN {hot_value} ELSE {default_value} END"

    def renumber_ids(column: str) -> dict[str, str]:
        return {column: f"{column} * {num_copies} + copy"}

    def suffix_ids(*columns: str) -> dict[str, str]:
        return {column: build_id_suffix_sql(column) for column in columns}

    [(hot_email,)] = duckdb.sql(
        f"SELECT max(correo) FROM '{source_dir}/usuarios.parquet'"
    ).fetchall()
    hot_email = hot_email.replace("@", ".0@")
    hot_body_sql = build_id_suffix_sql("body")
    hot_fields = {
        "local_id": "LOCAL-001",
        "producto_id": HOT_PRODUCT,
        "correo": hot_email,
        "dni": "E1",
    }
    for name, value in hot_fields.items():
        hot_body_sql = f"""regexp_replace({hot_body_sql}, '"{name}": ?"[^"]*"', '"{name}": "{value}"', 'g')"""
    product_id_sql = build_skew_sql(
        "pedido_id, i > 2", f"'{HOT_PRODUCT}'", build_id_suffix_sql("l.producto_id")
    )
    overrides_by_table = {
        "locales": None,
        "usuarios": suffix_ids("correo"),
        "empleados": suffix_ids("dni"),
        "productos": suffix_ids("producto_id"),
        "tokens": suffix_ids("token", "user_id", "correo"),
        "pedidos": {
            **suffix_ids("pedido_id"),
            "local_id": f"""CASE WHEN local_id = 'UNKNOWN' THEN local_id
                ELSE {build_skew_sql("pedido_id, false", "'LOCAL-001'", "local_id")} END""",
            "correo": build_skew_sql(
                "pedido_id", f"'{hot_email}'", build_id_suffix_sql("correo")
            ),
            "direccion": build_skew_sql(
                "correo", "'Plaza 1'", "direccion || ' ' || copy"
            ),
            "productos": f"""list_transform(productos, lambda l, i:
                {{'producto_id': {product_id_sql}, 'cantidad': l.cantidad, 'nombre': l.nombre}})""",
        },
        "historial_estados": {
            "pedido_id": build_skew_sql(
                "pedido_id", f"'{HOT_ORDER}'", build_id_suffix_sql("pedido_id")
            ),
            "estado_id": "estado_id || '/' || copy || pedido_id[:6]",
            **suffix_ids("empleado"),
        },
        "order_events": {
            **renumber_ids("event_id"),
            "order_id": build_skew_sql(
                "order_id", f"'{HOT_ORDER}'", build_id_suffix_sql("order_id")
            ),
            "empleado_id": build_skew_sql(
                "event_id", "'E1'", build_id_suffix_sql("empleado_id")
            ),
        },
        "api_requests": {
            **renumber_ids("request_id"),
            "auth_header": build_skew_sql(
                "request_id, 1", f"'{HOT_TOKEN}'", build_id_suffix_sql("auth_header")
            ),
            "body": build_skew_sql(
                "request_id", hot_body_sql, build_id_suffix_sql("body")
            ),
        },
        "status_messages": {**renumber_ids("message_id"), **suffix_ids("body")},
        "export_lines": {
            **renumber_ids("line_id"),
            "line": build_skew_sql("line_id", "line", build_id_suffix_sql("line")),
        },
        "load_files": {**renumber_ids("file_id"), **suffix_ids("content")},
    }
    for table, overrides in overrides_by_table.items():
        query = f"SELECT * FROM '{source_dir}/{table}.parquet'"
        if overrides:
            replace_clause = ", ".join(
                f"{value} AS {name}" for name, value in overrides.items()
            )
            from_clause = f"({query}), range({num_copies}) AS copies (copy)"
            query = (
                f"SELECT * EXCLUDE (copy) REPLACE ({replace_clause}) FROM {from_clause}"
            )
        duckdb.sql(
            f"COPY ({query}) TO '{target_dir}/{table}.parquet' (ROW_GROUP_SIZE 20000)"
        )


def run(data_dir: str, patterns: list[str]) -> None:
    """Run the jobs matching any pattern (all jobs if none is given) and print metrics for each."""
    from pyspark.sql import SparkSession

    from comanda.cli import discover_jobs

    temp_dir = Path(tempfile.mkdtemp(prefix="run-"))
    (temp_dir / "events").mkdir()
    spark_conf = {
        "spark.driver.memory": "20g",
        "spark.sql.shuffle.partitions": os.environ.get("PROBE_PARTITIONS", "32"),
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(temp_dir / "events"),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if os.environ.get("PROBE_NO_BROADCAST"):
        spark_conf["spark.sql.autoBroadcastJoinThreshold"] = "-1"
        spark_conf["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"] = "8k"
        spark_conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "8k"
        spark_conf["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "4k"
        spark_conf["spark.sql.files.maxPartitionBytes"] = "2m"
    spark = SparkSession.builder.master("local[8]").config(map=spark_conf).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")

    discover_jobs()["latest_state"](spark, data_dir).write.format("noop").mode(
        "append"
    ).save()
    with next((temp_dir / "events").glob("local-*")).open() as event_log:
        for name, job in discover_jobs().items():
            if not patterns or any(re.search(pattern, name) for pattern in patterns):
                start_time = time.time()
                job(spark, data_dir).write.format("noop").mode("append").save()
                elapsed = time.time() - start_time
                time.sleep(0.3)
                task_end_lines = [
                    line
                    for line in event_log
                    if line.startswith(TASK_END_PREFIX) and line.endswith("\n")
                ]
                tasks = [json.loads(line) for line in task_end_lines]
                job_tasks = [
                    task
                    for task in tasks
                    if task["Task Info"]["Launch Time"] >= start_time * 1000
                ]
                print(
                    f"{name:30} {elapsed:5.1f}s {summarise_tasks(job_tasks)}",
                    flush=True,
                )


def summarise_tasks(tasks: list[dict]) -> str:
    task_metrics = [
        task["Task Metrics"] | {"stage": task["Stage ID"]}
        for task in tasks
        if "Task Metrics" in task
    ]
    rows_read_by_stage = defaultdict(list)
    for metrics in task_metrics:
        rows_read_by_stage[metrics["stage"]].append(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
        )
    stage_skews = [
        (max(row_counts) / sum(row_counts), max(row_counts))
        for row_counts in rows_read_by_stage.values()
        if sum(row_counts) > MIN_STAGE_ROWS
    ]
    top_task_share, top_task_rows = max(stage_skews, default=(0, 0))
    task_seconds = [metrics["Executor Run Time"] / 1000 for metrics in task_metrics]
    shuffle_bytes = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
    spill_bytes = sum(metrics["Disk Bytes Spilled"] for metrics in task_metrics)
    return (
        f"tasks {sum(task_seconds):5.0f}s longest {max(task_seconds):5.1f}s stages {len(rows_read_by_stage):3} "
        f"shuffle {shuffle_bytes >> 20:5} MB spill {spill_bytes >> 20} MB "
        f"top task {top_task_share:4.0%} ({top_task_rows} rows)"
    )


if __name__ == "__main__":
    if sys.argv[1] == "build":
        build(sys.argv[2], sys.argv[3], int(sys.argv[4]), hot=sys.argv[5:] == ["hot"])
    else:
        run(sys.argv[2], sys.argv[3:])
