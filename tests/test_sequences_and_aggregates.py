"""Late-record scan against brute force, aggregate edge cases, batch job and plan shape."""

from __future__ import annotations

import contextlib
import datetime
import io
import random

from pyspark.sql import functions as F

from sentinela.operators import aggregates as agg
from sentinela.operators.cleaning import clean_incidents
from sentinela.operators.sequences import late_records
from sentinela.plans import batch_report as B
from sentinela.plans import incident_reports as R
from sentinela.schemas import INCIDENT_SCHEMA
from tests.helpers import rows, same_multiset


def _brute_force_late(records, delay):
    out = []
    by_part = {}
    for topic, part, off, ts in records:
        by_part.setdefault((topic, part), []).append((off, ts))
    for (topic, part), recs in by_part.items():
        recs.sort()
        newest = None
        for off, ts in recs:
            if newest is not None and (newest - ts).total_seconds() > delay:
                out.append((part, off, ts, round((newest - ts).total_seconds(), 9)))
            newest = ts if newest is None else max(newest, ts)
    return out


def test_late_records_match_brute_force_across_chunks(spark):
    # Made-up record times: mostly ascending, with one in ten pushed back by one minute to an hour.
    rnd = random.Random(5)
    base = datetime.datetime(2024, 3, 4, 0, 0)
    records = []
    for part in range(3):
        t = base
        for off in range(400):
            t = t + datetime.timedelta(seconds=rnd.randint(0, 40))
            late = rnd.random() < 0.1
            ts = t - datetime.timedelta(seconds=rnd.randint(60, 3600)) if late else t
            records.append(("topic", part, off + 1000 * part, ts))
    df = spark.createDataFrame(records, "topic string, partition int, offset long, timestamp timestamp")
    expected = _brute_force_late(records, 120)
    for chunk in (7, 64, 1 << 20):
        got = rows(late_records(df, 120, chunk_size=chunk).collect())
        assert same_multiset(got, rows(expected)), chunk


def _incidents(spark, departments):
    # Made-up incidents: one per department name given.
    data = [(d, "M", "2024-01-01", "10:00", "MASCULINO", None, None, None, 1) for d in departments]
    return clean_incidents(spark.createDataFrame(data, INCIDENT_SCHEMA))


def test_top_k_breaks_ties_by_name(spark):
    names = [f"DEPT_{c}" for c in "LKJIHGFEDCBA"]
    got = [r[0] for r in agg.top_k(_incidents(spark, names), "DEPARTAMENTO", 10).collect()]
    assert got == sorted(names)[:10]


def test_shares_of_empty_input(spark):
    empty = _incidents(spark, [])
    assert agg.share_by(empty, "GENERO").count() == 0
    assert agg.top_k(empty, "DEPARTAMENTO", 10).count() == 0


def test_rollup_laws(spark, sf001):
    roll = R.department_municipality_rollup(spark, sf001)
    lvl = {n: roll.where(F.col("NIVEL") == n) for n in (0, 1, 2)}
    total = lvl[2].first()["TOTAL"]
    assert lvl[1].agg(F.sum("TOTAL")).first()[0] == total
    by_dept = {r[0]: r[1] for r in lvl[0].groupBy("DEPARTAMENTO").agg(F.sum("TOTAL")).collect()}
    assert by_dept == {r["DEPARTAMENTO"]: r["TOTAL"] for r in lvl[1].collect()}


def test_top5_is_prefix_of_top_departments(spark, sf001):
    top10 = [tuple(r) for r in R.top_departments(spark, sf001).collect()]
    top5 = [tuple(r) for r in R.top5_departments(spark, sf001).collect()]
    assert top5 == top10[:5]


def test_sample_size_within_four_sigma(spark, sf001):
    n = R.clean_incidents_report(spark, sf001).count()
    k = R.sample_incidents(spark, sf001).count()
    assert abs(k - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5


def test_approx_distinct_municipalities_within_bound(spark, odd):
    cleaned = R.clean_incidents_report(spark, odd)
    exact = {r[0]: r[1] for r in cleaned.groupBy("DEPARTAMENTO").agg(F.count_distinct("MUNICIPIO")).collect()}
    got = {r[0]: r[1] for r in R.approx_distinct_municipalities(spark, odd).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (1 if n < 20 else 0.05 * n)


def test_batch_report_equals_standalone_reports(spark, odd):
    stacked = B.batch_incident_report(spark, odd)
    got = {}
    for r in stacked.collect():
        got.setdefault(r["REPORTE"], set()).add((r["CLAVE_1"], r["CLAVE_2"], r["TOTAL"], r["PORCENTAJE"]))

    def text(x):
        return None if x is None else str(x)

    expected = {
        "dataset_overview": {(None, None, r[0], None) for r in R.dataset_overview(spark, odd).collect()},
        "top_departments": {(text(r[0]), None, r[1], None) for r in R.top_departments(spark, odd).collect()},
        "count_by_weekday": {(text(r[0]), None, r[1], None) for r in R.count_by_weekday(spark, odd).collect()},
        "top_municipalities": {(r[0], r[1], r[2], None) for r in R.top_municipalities(spark, odd).collect()},
        "top_gender_weapon": {(r[0], r[1], r[2], None) for r in R.top_gender_weapon(spark, odd).collect()},
    }
    for name in ["share_by_gender", "share_by_age_group", "share_by_weapon", "share_by_zone", "share_by_time_band"]:
        expected[name] = {(r[0], None, r[1], r[2]) for r in getattr(R, name)(spark, odd).collect()}
    assert got == expected


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_plans_stay_native_and_use_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in _plan(R.top_departments(spark, sf001))
    for query in (R.share_by_gender, R.time_band_by_zone, R.top_weapon_per_department, R.place_name_variants):
        text = _plan(query(spark, sf001))
        assert "Python" not in text and "ArrowEval" not in text
    scan = _plan(R.count_by_department(spark, sf001))
    assert "PushedFilters: [IsNotNull(DEPARTAMENTO), IsNotNull(MUNICIPIO), IsNotNull(GENERO)]" in scan
    assert "ReadSchema: struct<DEPARTAMENTO:string,MUNICIPIO:string,GENERO:string>" in scan


def test_group_totals_add_up_to_the_cleaned_rows(spark, odd):
    cleaned = R.clean_incidents_report(spark, odd).count()
    audit = R.cleaning_audit_report(spark, odd).first()
    assert audit["REGISTROS_ELIMINADOS"] + audit["REGISTROS_FINALES"] == audit["REGISTROS_INICIALES"]
    assert audit["REGISTROS_FINALES"] == cleaned
    assert R.incident_quarantine(spark, odd).count() == audit["REGISTROS_ELIMINADOS"]
    for query in (
        R.share_by_gender, R.share_by_age_group, R.share_by_weapon, R.share_by_zone, R.share_by_time_band,
        R.count_by_weekday, R.count_by_department, R.gender_age_crosstab, R.weighted_count_by_department,
        R.time_band_by_zone, R.municipality_share_within_department, R.daily_incidents_by_department,
        R.monthly_trend_by_department, R.weekday_hour_matrix, R.chart_weapon_counts, R.chart_time_band_order,
    ):
        assert query(spark, odd).agg(F.sum("TOTAL")).first()[0] == cleaned, query.__name__


def test_batch_report_of_an_empty_input(spark, scratch):
    empty = spark.createDataFrame([], INCIDENT_SCHEMA)
    stacked = B.run_incident_report(spark, empty, f"{scratch}/out")
    got = [tuple(r) for r in stacked.collect()]
    assert got == [("dataset_overview", None, None, 0, None)]


def test_every_incident_report_runs_on_an_empty_table(spark, scratch):
    spark.createDataFrame([], INCIDENT_SCHEMA).write.parquet(f"{scratch}/incident_reports.parquet")
    fixed = {"cleaning_audit_report": 1, "dataset_overview": 1, "incident_quality_profile": 9,
             "department_municipality_rollup": 1}
    names = [n for n in dir(R) if not n.startswith("_") and n not in ("cleaned_incidents", "new_folder",
             "read_incidents", "clean_incidents", "cleaning_audit", "duplicate_rows", "fill_missing_labels",
             "quality_profile", "quarantine_incidents", "plain_upper") and callable(getattr(R, n))
             and getattr(getattr(R, n), "__module__", "") == R.__name__]
    assert len(names) >= 35
    for name in names:
        got = getattr(R, name)(spark, scratch).count()
        assert got == fixed.get(name, 0), name


def test_activity_bursts_match_brute_force(spark):
    from sentinela.operators.sequences import activity_bursts

    # Made-up alert times for two sensors: exact-gap, just-over-gap and same-minute cases.
    base = datetime.datetime(2024, 3, 4, 10, 0, 0)
    offsets = {1: [0, 30, 59, 60, 659, 1260, 1260.5, 1860.5, 1860.6, 5000], 2: [0, 600.000001, 1200]}
    rows_in, expected = [], []
    for sensor, secs in offsets.items():
        times = [base + datetime.timedelta(seconds=s) for s in secs]
        rows_in += [(sensor, t, "CRITICO" if i % 3 == 0 else "ALTO") for i, t in enumerate(times)]
        run = [times[0]]
        for prev, cur in zip(times, times[1:]):
            if (cur - prev).total_seconds() > 600:
                expected.append((sensor, run[0], run[-1], len(run)))
                run = []
            run.append(cur)
        expected.append((sensor, run[0], run[-1], len(run)))
    df = spark.createDataFrame(rows_in, "sensor_id int, t timestamp, nivel string")
    got = activity_bursts(df, "sensor_id", "t", 600).select("sensor_id", "INICIO", "FIN", "TOTAL").collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)
    assert len(expected) == 5  # sensor 1: three bursts (601 s splits, 600 s does not); sensor 2: two


def test_sequence_plans_never_order_a_whole_partition(spark, sf001):
    from sentinela.operators.sequences import late_records
    from sentinela.plans import sensor_reports as S
    from sentinela.sources.messages import read_messages

    late_plan = _plan(late_records(read_messages(spark, sf001)))
    blocks = [b.splitlines() for b in late_plan.split("\n\n") if ") Window" in b.splitlines()[0]]
    # Windows over raw records (their input carries the offset) must partition by the offset chunk too.
    raw = [b for b in blocks if "offset" in b[1]]
    assert raw
    for block in raw:
        partition_keys = block[2].split("], [")[1]
        assert "_chunk" in partition_keys and "partition" in partition_keys
    burst_plan = _plan(S.alert_bursts_by_sensor(spark, sf001))
    assert "partial_count" in burst_plan or "partial_min" in burst_plan
    first_window = burst_plan.index("Window")
    assert burst_plan.index("HashAggregate") < first_window


def test_silences_match_brute_force(spark):
    from sentinela.operators.sequences import silences

    # Made-up record times for one sensor, with silences just under, at and over one hour.
    base = datetime.datetime(2024, 3, 4, 0, 0, 0)
    secs = [0, 10, 3610, 7210.5, 7211, 10900, 14500, 14501]
    times = [base + datetime.timedelta(seconds=s) for s in secs]
    later = base + datetime.timedelta(hours=9)
    df = spark.createDataFrame([(5, t) for t in times] + [(6, later)], "sensor_id int, t timestamp")
    got = {tuple(r) for r in silences(df, "sensor_id", "t", 3600).collect()}
    expected = [(5, a, b, (b - a).total_seconds() / 60) for a, b in zip(times, times[1:]) if (b - a).total_seconds() > 3600]
    assert len(expected) == 2
    # sensor 5 has not come back by the newest record, which sensor 6 sent
    assert got == {*expected, (5, times[-1], None, (later - times[-1]).total_seconds() / 60)}
