"""Structured Streaming runs: late data per output mode, restarts, state and sinks."""

from __future__ import annotations

import datetime
import json
import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sentinela.plans import place_reports as P
from sentinela.plans import sensor_reports as S
from sentinela.schemas import INCIDENT_SCHEMA
from sentinela.sources.messages import read_messages, stream_message_files
from sentinela.streaming import windows as W
from sentinela.streaming.decode import decode_messages, risk_alerts
from sentinela.streaming.jobs import type_window_with_restart
from sentinela.streaming.sinks import (
    AVAILABLE_NOW,
    read_latest,
    read_or_empty,
    run_to_end,
    write_append_files,
    read_snapshot,
    write_snapshot,
    write_update_log,
)
from tests.helpers import rows, same_multiset

MESSAGE_ARROW = pa.schema(
    [
        ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
        ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
    ]
)

# Made-up sensor events for the tests: one event type, times chosen per batch.
LATE_BATCHES = [["10:00:00", "10:00:59", "10:01:00"], ["10:10:00"], ["10:10:30"], ["10:00:30", "10:09:00"], ["10:20:00"]]


def _event(sensor: int, when: datetime.datetime, risk: str = "ALTO", temp: float | None = 20.0) -> bytes:
    body = {
        "sensor_id": sensor, "timestamp": int(when.timestamp()), "datetime": when.strftime("%Y-%m-%d %H:%M:%S"),
        "departamento": "D", "municipio": "M", "tipo_evento": "HURTO_PERSONA", "zona": "URBANA",
        "latitud": 1.0, "longitud": -70.0, "nivel_riesgo": risk, "temperatura": temp, "humedad": 50.0,
    }
    return json.dumps(body).encode()


def _write_batches(folder: str, batches: list[list[tuple]]) -> None:
    """One Parquet file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for i, batch in enumerate(batches):
        records = []
        for sensor, when, risk in batch:
            records.append(
                {"key": b"HURTO_PERSONA", "value": _event(sensor, when, risk), "topic": "t", "partition": 0,
                 "offset": offset, "timestamp": when, "timestampType": 0}
            )
            offset += 1
        path = f"{folder}/batch-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema=MESSAGE_ARROW), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _late_folder(scratch: str) -> str:
    day = datetime.datetime(2024, 3, 4, tzinfo=datetime.timezone.utc)
    batches = [
        [(1, day.replace(hour=int(t[:2]), minute=int(t[3:5]), second=int(t[6:])), "ALTO") for t in b]
        for b in LATE_BATCHES
    ]
    folder = f"{scratch}/topic"
    _write_batches(folder, batches)
    return folder


# Rows of each report over the made-up topic of ``_topic_table``.
WHOLE_TOPIC = {
    S.stream_alert_sink: 8,
    P.stream_alert_theft_history: 8,
    P.stream_confirmed_alerts: 8,
    S.stream_decode_messages: 9,
    S.stream_key_payload_mismatch: 1,
    S.stream_malformed_messages: 1,
    S.stream_monitor: 4,
    S.stream_risk_alerts: 8,
    S.stream_type_window_append: 4,
}


def _topic_table(spark, scratch: str) -> str:
    """A table folder whose made-up topic is stored as several files: the late events and one broken record."""
    folder = f"{scratch}/tables"
    os.makedirs(folder)
    os.rename(_late_folder(scratch), f"{folder}/sensor_messages.parquet")
    when = datetime.datetime(2024, 3, 4, 10, 20, tzinfo=datetime.timezone.utc)
    broken = {"key": b"HURTO_PERSONA", "value": b"{", "topic": "t", "partition": 0, "offset": 99, "timestamp": when, "timestampType": 0}
    pq.write_table(pa.Table.from_pylist([broken], schema=MESSAGE_ARROW), f"{folder}/sensor_messages.parquet/broken.parquet")
    spark.createDataFrame([], INCIDENT_SCHEMA).write.parquet(f"{folder}/incident_reports.parquet")
    return folder


@pytest.mark.parametrize("report", WHOLE_TOPIC, ids=lambda report: report.__name__)
def test_topic_stored_in_several_files_is_read_whole(spark, scratch, report):
    assert report(spark, _topic_table(spark, scratch)).count() == WHOLE_TOPIC[report]


def test_sink_without_files_reads_as_empty(spark, scratch):
    os.makedirs(f"{scratch}/topic")
    assert S.replay_append(spark, "empty", stream_message_files(spark, f"{scratch}/topic")).count() == 0


def _counts(df) -> dict[str, int]:
    return {r["window"]["start"].strftime("%H:%M"): r["total_eventos"] for r in df.collect()}


def _late_stream(spark, folder):
    events = decode_messages(stream_message_files(spark, folder, max_files_per_trigger=1))
    return W.type_window(events, watermark="2 minutes")


def test_late_data_complete_mode(spark, scratch):
    folder = _late_folder(scratch)
    agg = _late_stream(spark, folder)
    run_to_end(write_snapshot(agg, f"{scratch}/t", f"{scratch}/c", trigger=AVAILABLE_NOW, name=f"c{uuid.uuid4().hex[:6]}"))
    assert _counts(read_snapshot(spark, f"{scratch}/t", agg.schema)) == {"10:00": 3, "10:01": 1, "10:09": 1, "10:10": 2, "10:20": 1}


def test_late_data_update_mode(spark, scratch):
    folder = _late_folder(scratch)
    agg = _late_stream(spark, folder)
    run_to_end(write_update_log(agg, f"{scratch}/t", f"{scratch}/c", trigger=AVAILABLE_NOW, name=f"u{uuid.uuid4().hex[:6]}"))
    got = read_latest(spark, f"{scratch}/t", ["window", "tipo_evento"], agg.schema)
    assert _counts(got) == {"10:00": 2, "10:01": 1, "10:09": 1, "10:10": 2, "10:20": 1}


def test_late_data_append_mode(spark, scratch):
    folder = _late_folder(scratch)
    agg = _late_stream(spark, folder)
    run_to_end(write_append_files(agg, f"{scratch}/o", f"{scratch}/c", trigger=AVAILABLE_NOW, name=f"a{uuid.uuid4().hex[:6]}"))
    assert _counts(spark.read.parquet(f"{scratch}/o")) == {"10:00": 2, "10:01": 1, "10:09": 1, "10:10": 2}


def _many_batches(scratch: str, n: int = 6) -> str:
    base = datetime.datetime(2024, 3, 4, 10, tzinfo=datetime.timezone.utc)
    batches = [
        [(s, base + datetime.timedelta(seconds=37 * (i * 10 + s)), "ALTO" if s % 2 else "BAJO") for s in range(10)]
        for i in range(n)
    ]
    folder = f"{scratch}/topic"
    _write_batches(folder, batches)
    return folder


def test_restart_counts_every_record_once(spark, scratch):
    folder = _many_batches(scratch)
    for stop_after in (1, 3):
        root = f"{scratch}/restart-{stop_after}"
        got = type_window_with_restart(spark, folder, root, stop_after_batches=stop_after)
        expected = W.type_window(decode_messages(spark.read.parquet(folder)))
        assert same_multiset(rows(got.collect()), rows(expected.collect()))


def test_alert_sink_exactly_once_across_restart(spark, scratch):
    folder = _many_batches(scratch)
    out, ckpt = f"{scratch}/alerts", f"{scratch}/ckpt"
    name = f"alerts{uuid.uuid4().hex[:6]}"

    def start(trigger):
        alerts = risk_alerts(decode_messages(stream_message_files(spark, folder, max_files_per_trigger=1)))
        return write_append_files(alerts, out, ckpt, trigger=trigger, name=name)

    first = start("0 seconds")
    while first.isActive and not [p for p in first.recentProgress if p["numInputRows"] > 0]:
        first.awaitTermination(0.2)
    first.stop()
    run_to_end(start(AVAILABLE_NOW))
    run_to_end(start(AVAILABLE_NOW))  # a second restart finds nothing new
    expected = risk_alerts(decode_messages(spark.read.parquet(folder)))
    assert same_multiset(rows(spark.read.parquet(out).collect()), rows(expected.collect()))


def test_sensor_latest_ignores_late_records(spark, scratch):
    base = datetime.datetime(2024, 3, 4, 10, tzinfo=datetime.timezone.utc)
    batches = [
        [(7, base, "BAJO"), (8, base, "BAJO")],
        [(7, base + datetime.timedelta(minutes=5), "ALTO")],
        [(7, base + datetime.timedelta(minutes=1), "CRITICO"), (8, base, "MEDIO")],  # late, and a tie on time
    ]
    folder = f"{scratch}/topic"
    _write_batches(folder, batches)
    events = decode_messages(stream_message_files(spark, folder, max_files_per_trigger=1), keep=("partition", "offset"))
    latest = W.latest_by_key(events, "sensor_id", ["kafka_timestamp", "partition", "offset"], ["nivel_riesgo"])
    run_to_end(write_update_log(latest, f"{scratch}/t", f"{scratch}/c", trigger=AVAILABLE_NOW, name=f"l{uuid.uuid4().hex[:6]}"))
    got = {r["sensor_id"]: r["nivel_riesgo"] for r in read_latest(spark, f"{scratch}/t", ["sensor_id"], latest.schema).collect()}
    assert got == {7: "ALTO", 8: "MEDIO"}


@pytest.mark.parametrize(
    "query,batch",
    [
        (S.stream_type_window, lambda e: W.type_window(e)),
        (S.stream_department_window, lambda e: W.department_window(e)),
        (S.stream_sensor_window, lambda e: W.sensor_window(e)),
        (S.stream_type_window_hourly, lambda e: W.type_window(e, size="1 hour")),
        (S.stream_alerts_by_department_window, lambda e: W.alerts_by_department_window(risk_alerts(e))),
        (S.sensor_daily_summary, lambda e: W.daily_sensor_summary(e)),
        (S.stream_alert_rate_by_municipality, lambda e: W.alert_rate(e, ["departamento", "municipio"])),
        (S.stream_risk_alerts, lambda e: risk_alerts(e)),
        (S.stream_alert_sink, lambda e: risk_alerts(e)),
        (S.stream_decode_messages, lambda e: e),
        (S.stream_type_window_update, lambda e: W.type_window(e)),
        (S.sensor_fault_readings, lambda e: W.sensor_faults(e)),
        (S.risk_level_spelling_audit, lambda e: W.risk_spellings(e)),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_stream_equals_batch_over_whole_table(spark, data_root, folder_name, query, batch):
    folder = f"{data_root}/{folder_name}"
    expected = batch(decode_messages(read_messages(spark, folder)))
    assert same_multiset(rows(query(spark, folder).collect()), rows(expected.collect()))


def test_dedup_window_law(spark, sf001):
    got = S.stream_dedup_type_window(spark, sf001)
    distinct = read_messages(spark, sf001).select("key", "value", "timestamp").distinct().count()
    assert got.agg(F.sum("total_eventos")).first()[0] == distinct


def test_snapshot_sink_flattens_window(spark, sf001):
    got = S.stream_department_snapshot_sink(spark, sf001)
    assert got.columns == ["window_start", "window_end", "departamento", "total_eventos", "temp_promedio"]
    expected = W.department_window(decode_messages(read_messages(spark, sf001))).select(
        "window.start", "window.end", "departamento", "total_eventos", "temp_promedio"
    )
    assert same_multiset(rows(got.collect()), rows(expected.collect()))


def test_hourly_law(spark, sf001):
    hourly = S.stream_type_window_hourly(spark, sf001).select(
        F.col("window.start").alias("h"), "tipo_evento", F.col("total_eventos").alias("n")
    )
    minutes = (
        S.stream_type_window(spark, sf001)
        .groupBy(F.date_trunc("hour", F.col("window.start")).alias("h"), "tipo_evento")
        .agg(F.sum("total_eventos").alias("n"))
    )
    assert same_multiset(rows(hourly.collect()), rows(minutes.collect()))


def test_approximate_reports_within_bounds(spark, sf001):
    events = decode_messages(read_messages(spark, sf001))
    exact = {
        r["window"]: r["n"]
        for r in events.groupBy(F.window("kafka_timestamp", "1 minute").alias("window"))
        .agg(F.count_distinct("sensor_id").alias("n")).collect()
    }
    got = {r["window"]: r["SENSORES"] for r in S.approx_distinct_sensors_window(spark, sf001).collect()}
    assert set(got) == set(exact)
    for w, n in exact.items():
        assert abs(got[w] - n) <= max(1, 0.05 * n) if n < 20 else abs(got[w] - n) <= 0.05 * n

    temps = {}
    for r in events.where(F.col("temperatura").isNotNull()).select("departamento", "temperatura").collect():
        temps.setdefault(r[0], []).append(float(r[1]))
    quantiles = {r["departamento"]: r for r in S.approx_temperature_quantiles(spark, sf001).collect()}
    assert set(quantiles) == set(temps)
    for dept, values in temps.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = quantiles[dept][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_empty_stream_gives_empty_table(spark, scratch):
    folder = f"{scratch}/empty"
    os.makedirs(folder)
    events = decode_messages(stream_message_files(spark, folder))
    agg = W.type_window(events)
    run_to_end(write_snapshot(agg, f"{scratch}/t", f"{scratch}/c", trigger=AVAILABLE_NOW, name=f"e{uuid.uuid4().hex[:6]}"))
    assert read_snapshot(spark, f"{scratch}/t", agg.schema).count() == 0


def test_publish_a_stream_of_readings(spark, sf001, scratch):
    from sentinela.schemas import EVENT_SCHEMA
    from sentinela.sources.messages import publish_message_stream
    from sentinela.streaming.decode import encode_events

    readings = spark.readStream.schema(EVENT_SCHEMA).option("pathGlobFilter", "sensor_readings.parquet").parquet(sf001)
    query = publish_message_stream(encode_events(readings), f"{scratch}/out", f"{scratch}/ckpt", trigger=AVAILABLE_NOW)
    run_to_end(query)
    published = spark.read.parquet(f"{scratch}/out")
    expected = encode_events(spark.read.parquet(f"{sf001}/sensor_readings.parquet"))
    assert published.count() == expected.count()
    decoded = decode_messages(published.withColumns({"timestamp": F.current_timestamp(), "partition": F.lit(0), "offset": F.lit(0)}))
    typed = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    assert decoded.select(*EVENT_SCHEMA.names).exceptAll(typed).count() == 0


def test_restart_when_stop_point_is_beyond_the_data(spark, scratch):
    folder = _many_batches(scratch, n=2)
    got = type_window_with_restart(spark, folder, f"{scratch}/r", stop_after_batches=5)
    expected = W.type_window(decode_messages(spark.read.parquet(folder)))
    assert same_multiset(rows(got.collect()), rows(expected.collect()))


def test_monitor_decodes_once_and_matches_batch(spark, sf001, scratch):
    from sentinela.streaming.jobs import LANDING, MONITOR_QUERIES, monitor_summary, start_monitor

    messages = S.message_stream(spark, sf001)
    queries = start_monitor(messages, scratch, aggregate_trigger=AVAILABLE_NOW, alert_trigger=AVAILABLE_NOW,
                            suffix=uuid.uuid4().hex[:6])
    run_to_end(*queries)
    events = decode_messages(read_messages(spark, sf001))
    by_type, by_department = W.type_window(events), W.department_window(events)
    outputs = [
        (spark.read.parquet(f"{scratch}/{LANDING}/output"), events),
        (read_snapshot(spark, f"{scratch}/{MONITOR_QUERIES[0]}/table", by_type.schema), by_type),
        (read_snapshot(spark, f"{scratch}/{MONITOR_QUERIES[1]}/table", by_department.schema), by_department),
        (spark.read.parquet(f"{scratch}/{MONITOR_QUERIES[2]}/output"), risk_alerts(events)),
    ]
    for got, expected in outputs:
        assert same_multiset(rows(got.collect()), rows(expected.collect()))
    counts = {r["CONSULTA"]: r["FILAS"] for r in monitor_summary(spark, scratch, messages).collect()}
    assert counts[LANDING] == read_messages(spark, sf001).count()


def test_streaming_aggregates_combine_before_the_state_store(spark, sf001):
    import contextlib
    import io

    for agg in (
        W.type_window(S.decoded_stream(spark, sf001), watermark="2 minutes"),
        W.latest_by_key(S.decoded_stream(spark, sf001, keep=("partition", "offset")), "sensor_id",
                        ["kafka_timestamp", "partition", "offset"], ["nivel_riesgo"]),
    ):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            agg.explain()
        plan = out.getvalue()
        assert "StateStoreSave" in plan
        assert plan.index("StateStoreSave") < plan.rindex("partial_")
        assert "Python" not in plan


def test_monitor_update_mode_drops_closed_windows_from_state(spark, sf001, scratch):
    from sentinela.streaming.jobs import MONITOR_QUERIES, monitor_summary, start_monitor

    messages = S.message_stream(spark, sf001)
    options = {"aggregate_trigger": AVAILABLE_NOW, "alert_trigger": AVAILABLE_NOW, "output_mode": "update", "suffix": uuid.uuid4().hex[:6]}
    queries = start_monitor(messages, scratch, **options)
    run_to_end(*queries)
    windows = {r["CONSULTA"]: r["FILAS"] for r in monitor_summary(spark, scratch, messages, "update").collect()}[MONITOR_QUERIES[0]]
    state = queries[1].recentProgress[-1]["stateOperators"][0]["numRowsTotal"]
    assert windows == W.type_window(decode_messages(read_messages(spark, sf001))).count()
    assert state < windows / 10


def test_failed_snapshot_leaves_the_last_one_readable(spark, scratch):
    table = f"{scratch}/t"

    def run(name, failing):
        source = spark.readStream.schema("k int").parquet(f"{scratch}/in")
        value = F.when(F.col("k") > 1, F.raise_error(F.lit("made to fail"))).otherwise(F.col("k")) if failing else F.col("k")
        counts = source.groupBy(value.cast("int").alias("k")).count()
        run_to_end(write_snapshot(counts, table, f"{scratch}/{name}", trigger=AVAILABLE_NOW, name=name + uuid.uuid4().hex[:6]))
        return counts.schema

    spark.createDataFrame([(1,), (1,)], "k int").write.parquet(f"{scratch}/in")
    schema = run("first", failing=False)
    spark.createDataFrame([(2,)], "k int").write.mode("append").parquet(f"{scratch}/in")
    with pytest.raises(Exception, match="made to fail"):
        run("second", failing=True)
    assert [tuple(r) for r in read_snapshot(spark, table, schema).collect()] == [(1, 2)]
    run("third", failing=False)
    assert sorted(tuple(r) for r in read_snapshot(spark, table, schema).collect()) == [(1, 2), (2, 1)]


def test_distinct_sensor_estimates_stay_within_five_percent(spark):
    # made-up windows of 20 to 70 sensors, where one sensor is several percent
    events = spark.range(3000).selectExpr(
        "id", "timestamp_seconds(1700000040 + id * 60) AS kafka_timestamp", "explode(sequence(1, cast(20 + id % 51 as int))) AS n"
    ).selectExpr("id", "kafka_timestamp", "cast(hash(id, n) as int) AS sensor_id")
    exact = events.groupBy("kafka_timestamp").agg({"sensor_id": "count"}).toDF("t", "exact")
    estimated = W.distinct_sensors_window(events).selectExpr("window.start AS t", "SENSORES")
    assert estimated.join(exact, "t").where("abs(SENSORES - exact) > 0.05 * exact").count() == 0


def test_filters_on_decoded_fields_parse_once(spark, sf001):
    import contextlib
    import io

    events = decode_messages(read_messages(spark, sf001))
    for report in (risk_alerts(events), events.where("abs(temperatura) + abs(humedad) > 1")):
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            report.explain()
        assert plan.getvalue().count("from_json(") == 1
