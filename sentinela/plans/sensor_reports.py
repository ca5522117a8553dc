"""Sensor reports: each function reads the sensor tables in ``folder`` and returns a DataFrame.

Reports on the topic run as real Structured Streaming queries over the
landed message files (the same plans run on a Kafka source): the folder is
replayed with an available-now trigger into a sink under the session's
checkpoint folder, and the returned DataFrame reads that sink back. In
production the same plans run with processing-time triggers (30 seconds for
aggregates, 10 seconds for alerts) on ``stream_kafka``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.labels import plain_upper
from sentinela.operators.aggregates import label_consistency
from sentinela.operators.sequences import activity_bursts, late_rate, late_records, silences
from sentinela.schemas import EVENT_FIELDS, RECORD_TIME, WATERMARK_DELAY
from sentinela.sources.messages import MESSAGE_TABLE, publish_message_files, read_messages, stream_message_files
from sentinela.sources.tables import read_table, table_path
from sentinela.streaming import windows as W
from sentinela.streaming.decode import (
    decode_messages,
    drop_redeliveries,
    encode_events,
    key_payload_mismatch,
    malformed_messages,
    risk_alerts,
)
from sentinela.streaming.jobs import expire_landed, monitor_summary, read_reports, start_monitor
from sentinela.streaming.sinks import (
    AVAILABLE_NOW,
    read_latest,
    read_or_empty,
    read_snapshot,
    run_to_end,
    write_append_files,
    write_snapshot,
    write_update_log,
)
from sentinela.workspace import new_folder

READINGS_TABLE = "sensor_readings"


# --- helpers -------------------------------------------------------------------


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed sensor topic in ``folder``, one file or a folder of files, read as a stream."""
    # A file stream takes a single file only by a pattern, here one that matches just this name.
    table = table_path(folder, f"{{{MESSAGE_TABLE}}}")
    return stream_message_files(spark, table, max_files_per_trigger=max_files_per_trigger)


def decoded_stream(spark: SparkSession, folder: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded sensor events from the landed topic, as a stream."""
    return decode_messages(message_stream(spark, folder), keep)


def _run_name(name: str) -> str:
    return f"{name}_{uuid.uuid4().hex[:8]}"


def replay_complete(spark: SparkSession, name: str, aggregate: DataFrame, *, flatten_window: bool = False) -> DataFrame:
    """Run a streaming aggregate to the end in complete mode; read its final table."""
    run = new_folder(spark, name)
    table = f"{run}/table"
    run_to_end(
        write_snapshot(
            aggregate, table, f"{run}/checkpoint", trigger=AVAILABLE_NOW, name=_run_name(name),
            flatten_window=flatten_window,
        )
    )
    if flatten_window:
        return _read_flat(spark, table, aggregate)
    return read_snapshot(spark, table, aggregate.schema)


def _read_flat(spark: SparkSession, table: str, aggregate: DataFrame) -> DataFrame:
    flat = aggregate.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in aggregate.columns if c != "window"],
    )
    return read_snapshot(spark, table, flat.schema)


def replay_append(spark: SparkSession, name: str, stream: DataFrame) -> DataFrame:
    """Run a stream to the end in append mode into files; read the files back."""
    run = new_folder(spark, name)
    out = f"{run}/output"
    run_to_end(write_append_files(stream, out, f"{run}/checkpoint", trigger=AVAILABLE_NOW, name=_run_name(name)))
    return read_or_empty(spark, out, stream.schema)


def replay_update(spark: SparkSession, name: str, aggregate: DataFrame, keys: list[str]) -> DataFrame:
    """Run a streaming aggregate to the end in update mode; read the merged change log."""
    run = new_folder(spark, name)
    table = f"{run}/table"
    run_to_end(write_update_log(aggregate, table, f"{run}/checkpoint", trigger=AVAILABLE_NOW, name=_run_name(name)))
    return read_latest(spark, table, keys, aggregate.schema)


# --- decoding and validation ---------------------------------------------------


def stream_decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record decoded into key, record time and the twelve payload fields.

    The typed event table every other sensor report starts from; malformed
    payloads keep their row (with null fields) so nothing is silently lost.
    """
    return replay_append(spark, "stream_decode_messages", decoded_stream(spark, folder))


def stream_malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose payload is not one JSON object, written to a quarantine folder.

    Lets operators see and replay what the producers broke instead of
    counting it as null events only.
    """
    return replay_append(spark, "stream_malformed_messages", malformed_messages(message_stream(spark, folder)))


def stream_key_payload_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose key differs from the event type in their payload.

    The key drives topic partitioning, so a wrong key routes events
    unevenly; listing them points at the faulty producer.
    """
    decoded = decoded_stream(spark, folder, keep=("partition", "offset"))
    return replay_append(spark, "stream_key_payload_mismatch", key_payload_mismatch(decoded))


def stream_duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of records with identical key, payload bytes and record time, delivered twice or more.

    Measures at-least-once redelivery, which inflates every count that does
    not remove it.
    """
    messages = read_messages(spark, folder)
    return (
        messages.groupBy("key", "value", "timestamp")
        .agg(F.count(F.lit(1)).alias("COPIAS"), F.min("offset").alias("PRIMER_OFFSET"))
        .where(F.col("COPIAS") >= 2)
    )


def sensor_place_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: events, exact spellings of its department and municipality, and distinct places.

    Sensors keep their place, so ``LUGARES`` above 1 flags a moved or
    misconfigured sensor, and ``GRAFIAS`` above ``LUGARES`` flags a producer
    spelling the same place in several ways.
    """
    events = decode_messages(read_messages(spark, folder)).where(F.col("sensor_id").isNotNull())
    return label_consistency(events, "sensor_id", ["departamento", "municipio"], plain_upper, name="total_eventos")


def late_record_audit(spark: SparkSession, folder: str, delay_seconds: float = 120.0) -> DataFrame:
    """Records more than the watermark delay behind their partition, written to a side output.

    These are the records an append- or update-mode window would drop; the
    side output keeps them for correction and shows whether the delay fits.
    """
    target = new_folder(spark, "late_record_audit")
    late_records(read_messages(spark, folder), delay_seconds).write.parquet(target)
    return spark.read.parquet(target)


def late_record_rate_by_partition(spark: SparkSession, folder: str, delay_seconds: float = 120.0) -> DataFrame:
    """Per topic partition and hour of record time: records, records late beyond the delay, share."""
    return late_rate(read_messages(spark, folder), delay_seconds)


# --- alerts --------------------------------------------------------------------


def stream_risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """High and critical risk events, passed on in append mode.

    The feed an on-call team or dispatcher subscribes to.
    """
    return replay_append(spark, "stream_risk_alerts", risk_alerts(decoded_stream(spark, folder)))


def stream_alert_sink(spark: SparkSession, folder: str) -> DataFrame:
    """High-risk alerts appended to an output folder with an exactly-once file sink."""
    return replay_append(spark, "stream_alert_sink", risk_alerts(decoded_stream(spark, folder)))


def alert_bursts_by_sensor(spark: SparkSession, folder: str, gap_minutes: int = 10) -> DataFrame:
    """Bursts of high-risk alerts per sensor: alerts no more than ``gap_minutes`` apart form one burst.

    One row per burst with its first and last alert time, its alerts and how
    many of them were critical; a long burst marks a sustained incident.
    """
    alerts = risk_alerts(decode_messages(read_messages(spark, folder)))
    return activity_bursts(
        alerts, "sensor_id", RECORD_TIME, gap_minutes * 60,
        {"criticas": F.col("nivel_riesgo") == F.lit("CRITICO")}, total="total_alertas",
    )


def sensor_silence_gaps(spark: SparkSession, folder: str, gap_minutes: int = 60) -> DataFrame:
    """Per sensor, each stretch of more than ``gap_minutes`` without any decoded record.

    A sensor that goes quiet may be broken or disconnected; each row gives
    the last record before the silence, the first after it and the minutes between.
    A sensor that has not come back has no end; its minutes run to the topic's newest record.
    """
    events = decode_messages(read_messages(spark, folder))
    return silences(events, "sensor_id", RECORD_TIME, gap_minutes * 60)


def stream_alerts_by_department_window(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts per minute, department and risk level, complete mode."""
    alerts = risk_alerts(decoded_stream(spark, folder))
    return replay_complete(
        spark, "stream_alerts_by_department_window", W.alerts_by_department_window(alerts, watermark=WATERMARK_DELAY)
    )


def stream_alert_rate_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Events, alerts and alert percentage per department and municipality."""
    events = decoded_stream(spark, folder)
    return replay_complete(
        spark, "stream_alert_rate_by_municipality", W.alert_rate(events, ["departamento", "municipio"])
    )


# --- windowed statistics -------------------------------------------------------


def stream_type_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and event type: events, mean temperature and humidity, complete mode.

    The main live dashboard: how many thefts, alerts and emergencies each minute.
    """
    agg = W.type_window(decoded_stream(spark, folder), watermark=WATERMARK_DELAY)
    return replay_complete(spark, "stream_type_window", agg)


def stream_type_window_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and event type: the same statistics on a coarser grid."""
    agg = W.type_window(decoded_stream(spark, folder), size="1 hour", watermark=WATERMARK_DELAY)
    return replay_complete(spark, "stream_type_window_hourly", agg)


def stream_type_window_append(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute event-type statistics emitted once per closed window; too-late records dropped."""
    agg = W.type_window(decoded_stream(spark, folder), watermark=WATERMARK_DELAY)
    return replay_append(spark, "stream_type_window_append", agg)


def stream_type_window_update(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute event-type statistics in update mode; closed windows leave the state store."""
    agg = W.type_window(decoded_stream(spark, folder), watermark=WATERMARK_DELAY)
    return replay_update(spark, "stream_type_window_update", agg, ["window", "tipo_evento"])


def stream_dedup_type_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute event-type statistics counting each redelivered record once."""
    unique = drop_redeliveries(message_stream(spark, folder))
    agg = W.type_window(decode_messages(unique), watermark=WATERMARK_DELAY)
    return replay_complete(spark, "stream_dedup_type_window", agg)


def stream_department_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and department: events and mean temperature, complete mode."""
    agg = W.department_window(decoded_stream(spark, folder), watermark=WATERMARK_DELAY)
    return replay_complete(spark, "stream_department_window", agg)


def stream_department_snapshot_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The department-window table, replaced in an output table at every trigger."""
    agg = W.department_window(decoded_stream(spark, folder), watermark=WATERMARK_DELAY)
    return replay_complete(spark, "stream_department_snapshot_sink", agg, flatten_window=True)


def stream_sensor_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per minute and sensor: events, mean temperature and humidity, complete mode."""
    agg = W.sensor_window(decoded_stream(spark, folder), watermark=WATERMARK_DELAY)
    return replay_complete(spark, "stream_sensor_window", agg)


def approx_distinct_sensors_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct sensors reporting in each minute."""
    agg = W.distinct_sensors_window(decoded_stream(spark, folder), watermark=WATERMARK_DELAY)
    return replay_complete(spark, "approx_distinct_sensors_window", agg)


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th temperature percentile per department."""
    agg = W.temperature_quantiles(decoded_stream(spark, folder))
    return replay_complete(spark, "approx_temperature_quantiles", agg)


def sensor_fault_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: faulty (-999.0) and missing temperatures, missing humidity and the fault share."""
    return replay_complete(spark, "sensor_fault_readings", W.sensor_faults(decoded_stream(spark, folder)))


def sensor_clock_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: gap between record time and payload time, mean, largest, and events beyond two minutes."""
    return replay_complete(spark, "sensor_clock_skew", W.clock_skew(decoded_stream(spark, folder)))


def risk_level_spelling_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per risk-level spelling sent by producers: events and the canonical level it stands for."""
    return replay_complete(spark, "risk_level_spelling_audit", W.risk_spellings(decoded_stream(spark, folder)))


def sensor_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and sensor: events, alerts and temperature range and mean."""
    agg = W.daily_sensor_summary(decoded_stream(spark, folder))
    return replay_complete(spark, "sensor_daily_summary", agg)


def stream_sensor_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest reading of every sensor, upserted as records arrive (update mode).

    A map of current conditions per sensor; late records never overwrite a
    newer reading.
    """
    events = decoded_stream(spark, folder, keep=("partition", "offset"))
    values = ["departamento", "municipio", "tipo_evento", "nivel_riesgo", "temperatura", "humedad"]
    latest = W.latest_by_key(events, "sensor_id", [RECORD_TIME, "partition", "offset"], values)
    table = replay_update(spark, "stream_sensor_latest", latest, ["sensor_id"])
    return table.select("sensor_id", RECORD_TIME, *values)


# --- typed readings ------------------------------------------------------------


def readings_type_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per-minute event-type statistics over typed readings, on the payload epoch time."""
    readings = read_table(spark, folder, READINGS_TABLE)
    timed = readings.where(F.col("timestamp").isNotNull()).withColumn(
        "_event_time", F.timestamp_seconds(F.col("timestamp"))
    )
    return W.window_stats(
        timed,
        ["tipo_evento"],
        {"temp_promedio": "temperatura", "humedad_promedio": "humedad"},
        time_column="_event_time",
    )


def publish_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every reading as a keyed JSON message and publish it to a message folder."""
    target = new_folder(spark, "publish_readings")
    publish_message_files(encode_events(read_table(spark, folder, READINGS_TABLE), fields=EVENT_FIELDS), target)
    return spark.read.parquet(target)


# --- the streaming job ---------------------------------------------------------


def stream_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Run the monitor's three queries over the landed topic; report rows per output.

    The same ``start_monitor`` runs in production on a Kafka stream with
    processing-time triggers until any query stops.
    """
    root = new_folder(spark, "stream_monitor")
    queries = start_monitor(
        message_stream(spark, folder), root, aggregate_trigger=AVAILABLE_NOW, alert_trigger=AVAILABLE_NOW,
        suffix="_" + uuid.uuid4().hex[:8],
    )
    run_to_end(*queries)
    return monitor_summary(spark, root, message_stream(spark, folder))


def stream_monitor_bounded(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor as it runs for months: closed minutes are reported once, alerts pass on, old state and events go.

    Replays the landed topic; returns the three reports as one table.
    """
    root, started = new_folder(spark, "stream_monitor_bounded"), time.time()
    queries = start_monitor(
        message_stream(spark, folder), root, aggregate_trigger=AVAILABLE_NOW, alert_trigger=AVAILABLE_NOW,
        output_mode="append", suffix="_" + uuid.uuid4().hex[:8],
    )
    run_to_end(*queries)
    expire_landed(spark, root, started)
    return read_reports(spark, root)
