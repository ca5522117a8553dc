"""Long-running streaming jobs over the sensor topic.

``start_monitor`` is the production job: a landing query decodes the topic
once into typed events, which feed the event-type window, the department
window and the risk alerts. Each is a named query with its own checkpoint
folder under a root the caller supplies, so every query resumes where it
stopped after a restart or a lost driver.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sentinela.schemas import AGGREGATE_TRIGGER, ALERT_TRIGGER, RECORD_TIME, WATERMARK_DELAY, WINDOW_SIZE
from sentinela.sources.files import list_files, remove
from sentinela.sources.messages import stream_message_files
from sentinela.streaming import windows as W
from sentinela.streaming.decode import decode_messages, risk_alerts
from sentinela.streaming.sinks import (
    AVAILABLE_NOW,
    read_latest,
    read_or_empty,
    read_snapshot,
    run_to_end,
    run_until_any_stops,
    write_append_files,
    write_snapshot,
    write_update_log,
)

MONITOR_QUERIES = ("eventos_por_tipo", "stats_departamento", "alertas_riesgo")
# Query that lands the decoded events the monitor queries read.
LANDING = "eventos"
# How long landed events stay; the monitor's queries must never lag this far behind.
RETENTION_HOURS = 24.0


_REPORT = "window struct<start:timestamp,end:timestamp>, {} string, total_eventos long, temp_promedio double"
REPORT_SCHEMAS = {
    MONITOR_QUERIES[0]: _REPORT.format("tipo_evento") + ", humedad_promedio double",
    MONITOR_QUERIES[1]: _REPORT.format("departamento"),
}
ALERT_SCHEMA = f"{RECORD_TIME} timestamp, nivel_riesgo string"

# How each output mode writes the windows.
WINDOW_SINKS = {"complete": write_snapshot, "append": write_append_files, "update": write_update_log}


def start_monitor(
    messages: DataFrame,
    root: str,
    *,
    aggregate_trigger: str = AGGREGATE_TRIGGER,
    alert_trigger: str = ALERT_TRIGGER,
    watermark: str = WATERMARK_DELAY,
    output_mode: str = "complete",
    suffix: str = "",
    retention_hours: float = RETENTION_HOURS,
) -> list[StreamingQuery]:
    """Decode the topic once, then start the three monitor queries on the decoded events.

    A landing query decodes every message exactly once into typed events in
    ``<root>/eventos/output`` (append mode, at the alert trigger). The two
    window tables in ``<root>/<query>/table`` (``output`` in append mode) and the alerts, appended to
    ``<root>/<query>/output`` at each alert trigger, stream from that
    columnar table and read only the columns they use. Query names are
    ``eventos`` and the entries of ``MONITOR_QUERIES``, plus ``suffix``.
    With available-now triggers the landing finishes before the readers start.

    In ``complete`` mode the window tables are replaced at each aggregate
    trigger and keep every window in state. For runs without an end use
    ``append``, which writes each window once, when it is closed, or
    ``update``, which writes changed windows to a log that ``read_latest``
    merges. In both, windows past the watermark leave the state.
    """
    if output_mode not in WINDOW_SINKS:
        raise ValueError(f"output_mode must be one of {', '.join(WINDOW_SINKS)}")
    write_windows = WINDOW_SINKS[output_mode]
    spark = messages.sparkSession
    decoded = decode_messages(messages)
    landing = f"{root}/{LANDING}"
    land = write_append_files(
        decoded, f"{landing}/output", f"{landing}/checkpoint", trigger=alert_trigger, name=LANDING + suffix,
        retention=f"{round(retention_hours * 3600)}s",
    )
    if alert_trigger == AVAILABLE_NOW:
        run_to_end(land)
    events = spark.readStream.schema(decoded.schema).parquet(f"{landing}/output")
    by_type, by_dept, alerts = (f"{root}/{q}" for q in MONITOR_QUERIES)
    windows = "output" if output_mode == "append" else "table"
    return [
        land,
        write_windows(
            W.type_window(events, watermark=watermark), f"{by_type}/{windows}", f"{by_type}/checkpoint",
            trigger=aggregate_trigger, name=MONITOR_QUERIES[0] + suffix,
        ),
        write_windows(
            W.department_window(events, watermark=watermark), f"{by_dept}/{windows}", f"{by_dept}/checkpoint",
            trigger=aggregate_trigger, name=MONITOR_QUERIES[1] + suffix,
        ),
        write_append_files(
            risk_alerts(events), f"{alerts}/output", f"{alerts}/checkpoint",
            trigger=alert_trigger, name=MONITOR_QUERIES[2] + suffix,
        ),
    ]


def run_monitor(
    messages: DataFrame, root: str, timeout: float | None = None, retention_hours: float = RETENTION_HOURS, **options
) -> None:
    """Run the monitor until any of its queries stops, then stop the others.

    Landed events of this run go ``retention_hours`` after they came. What an
    earlier run left is for the storage's own expiry rules.
    """
    started = time.time()
    queries = start_monitor(messages, root, retention_hours=retention_hours, **options)
    run_until_any_stops(queries, timeout, lambda: expire_landed(messages.sparkSession, root, started, retention_hours))


def expire_landed(spark: SparkSession, root: str, since: float, retention_hours: float = RETENTION_HOURS) -> int:
    """Delete event files that the monitor at ``root`` landed after ``since`` and that are older than the retention time.

    ``since`` is when this run began, in seconds of the epoch. Returns the number of files deleted.
    """
    last = time.time() - retention_hours * 3600
    old = [name for name, changed in list_files(spark, f"{root}/{LANDING}/output/part-*") if since <= changed <= last]
    for name in old:
        remove(spark, name)
    return len(old)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """All reports of a monitor in ``append`` mode as one table.

    One row per ``REPORTE``, minute and ``CLAVE``: event types and departments
    with their means once the minute is closed, and risk levels with the number
    of alerts passed on so far.
    """
    number = F.lit(None).cast("double")

    def report(name: str, key: str, humidity: Column) -> DataFrame:
        rows = spark.read.schema(REPORT_SCHEMAS[name]).parquet(f"{root}/{name}/output")
        return rows.select(F.lit(name).alias("REPORTE"), "window", F.col(key).alias("CLAVE"), W.COUNT, "temp_promedio", humidity.alias("humedad_promedio"))

    by_type, by_department, alerts = MONITOR_QUERIES
    passed = spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/{alerts}/output")
    passed = passed.groupBy(F.window(RECORD_TIME, WINDOW_SIZE).alias("window"), "nivel_riesgo").agg(F.count(F.lit(1)).alias(W.COUNT))
    return (
        report(by_type, "tipo_evento", F.col("humedad_promedio"))
        .unionByName(report(by_department, "departamento", number))
        .unionByName(
            passed.select(
                F.lit(alerts).alias("REPORTE"), "window", F.col("nivel_riesgo").alias("CLAVE"), W.COUNT,
                number.alias("temp_promedio"), number.alias("humedad_promedio"),
            )
        )
    )


def monitor_summary(spark: SparkSession, root: str, messages: DataFrame, output_mode: str = "complete") -> DataFrame:
    """Rows in each monitor output: query name and row count, one row per query."""
    events = decode_messages(messages)

    def window_table(name: str, aggregate: DataFrame, key: str) -> DataFrame:
        table = f"{root}/{name}/{'output' if output_mode == 'append' else 'table'}"
        if output_mode == "complete":
            return read_snapshot(spark, table, aggregate.schema)
        if output_mode == "append":
            return read_or_empty(spark, table, aggregate.schema)
        return read_latest(spark, table, ["window", key], aggregate.schema)

    outputs = {
        LANDING: read_or_empty(spark, f"{root}/{LANDING}/output", events.schema),
        MONITOR_QUERIES[0]: window_table(MONITOR_QUERIES[0], W.type_window(events), "tipo_evento"),
        MONITOR_QUERIES[1]: window_table(MONITOR_QUERIES[1], W.department_window(events), "departamento"),
        MONITOR_QUERIES[2]: read_or_empty(spark, f"{root}/{MONITOR_QUERIES[2]}/output", risk_alerts(events).schema),
    }
    parts = [
        rows.agg(F.count(F.lit(1)).alias("FILAS")).select(F.lit(name).alias("CONSULTA"), "FILAS") for name, rows in outputs.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def type_window_with_restart(
    spark: SparkSession,
    folder: str,
    root: str,
    *,
    file_glob: str | None = None,
    stop_after_batches: int = 1,
    files_per_batch: int = 1,
    name: str = "eventos_por_tipo",
    poll_seconds: float = 0.2,
) -> DataFrame:
    """Run the event-type window over message files, stop it mid-stream, restart it.

    Each micro-batch reads ``files_per_batch`` files. The first run is stopped once
    ``stop_after_batches`` batches are committed; the second run uses the
    same query name and checkpoint and reads to the end. The checkpoint's
    offset and commit logs make the final table count every record once.
    """
    table, checkpoint = f"{root}/table", f"{root}/checkpoint"

    def start(trigger: str, max_files: int | None) -> StreamingQuery:
        events = decode_messages(
            stream_message_files(spark, folder, file_glob=file_glob, max_files_per_trigger=max_files)
        )
        agg = W.type_window(events, watermark=WATERMARK_DELAY)
        return write_snapshot(agg, table, checkpoint, trigger=trigger, name=name)

    first = start("0 seconds", files_per_batch)
    try:
        while first.isActive:
            done = [p for p in first.recentProgress if p["numInputRows"] > 0]
            if len(done) >= stop_after_batches:
                break
            status = first.status
            if done and not status["isDataAvailable"] and not status["isTriggerActive"]:
                break  # the folder ran dry before the stop point
            time.sleep(poll_seconds)
    finally:
        first.stop()
    if first.exception() is not None:
        raise first.exception()
    run_to_end(start(AVAILABLE_NOW, files_per_batch))
    events = decode_messages(stream_message_files(spark, folder, file_glob=file_glob))
    return read_snapshot(spark, table, W.type_window(events).schema)
