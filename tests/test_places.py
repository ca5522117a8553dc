"""Place names, the nearest-in-time join, prevailing spellings and the forecast."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sentinela.functions import local_hour, local_moment, place_name
from sentinela.operators.forecast import daily_forecast
from sentinela.operators.nearest import nearest_in_time
from sentinela.operators.places import sensor_coverage, standardize_places
from sentinela.plans.place_reports import incident_forecast, theft_sensor_evidence
from tests.helpers import rows, same_multiset


def test_place_names_fold_case_accents_and_outer_blanks_only(spark):
    names = [" Bogotá\t", "BOGOTÁ", " bogota ", "San  José", "PEÑA", "", " ", None]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, n string")
    got = [r[0] for r in df.orderBy("i").select(place_name(F.col("n"))).collect()]
    assert got == ["BOGOTA", "BOGOTA", "BOGOTA", "SAN  JOSE", "PENA", "", "", None]


def test_local_times_ignore_the_session_time_zone(spark):
    texts = ["23:30", "00:00:59", "24:00", "9:15", "08:10 ", "08:10\n", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("d", F.lit(date(2024, 3, 4)))
    got = df.orderBy("i").select(F.unix_seconds(local_moment(F.col("d"), F.col("t")))).collect()
    midnight = 1709510400  # 2024-03-04 00:00 UTC
    assert [r[0] for r in got] == [midnight + 5 * 3600 + 84600, midnight + 5 * 3600 + 59, *[None] * 6]
    hours = spark.sql("SELECT timestamp_seconds(0) AS a, timestamp_seconds(18000) AS b").select(local_hour(F.col("a")), local_hour(F.col("b")))
    assert tuple(hours.first()) == (19, 0)


@pytest.mark.parametrize("range_seconds", [7, 60, 100_000])
def test_nearest_event_equals_trying_every_event(spark, range_seconds):
    chance = random.Random(range_seconds)
    start = datetime(2024, 3, 4)

    def at(latest: int) -> datetime:
        return start + timedelta(seconds=chance.randrange(latest) / 2)

    events = [(chance.choice("aab"), at(600), chance.randrange(5)) for _ in range(120)] + [(None, start, 1), ("a", None, 1)]
    asked = [(i, chance.choice(["a", "b", "c", None]), chance.choice([at(900), None, start])) for i in range(300)]
    got = nearest_in_time(
        spark.createDataFrame(asked, "i int, k string, t timestamp").repartition(3),
        spark.createDataFrame(events, "k string, e timestamp, s int"),
        keys=["k"], row_time="t", event_time="e", payload=["s"], range_seconds=range_seconds,
    )
    expected = []
    for i, k, t in asked:
        near = [(abs(e - t), e, s) for key, e, s in events if key == k and k and e and t]
        expected.append((i, k, t, min(near)[1:] if near else None))
    assert same_multiset([(r.i, r.k, r.t, r.nearest and tuple(r.nearest)) for r in got.collect()], expected)


def test_nearest_join_keeps_columns_and_never_pairs_rows_with_events(spark):
    import contextlib
    import io

    df = spark.createDataFrame([("a", datetime(2024, 1, 1), 1)], "k string, t timestamp, s int")
    got = nearest_in_time(df, df, keys=["k"], row_time="t", event_time="t", payload=["s"], name="found")
    assert got.columns == ["k", "t", "s", "found"] and got.first().found.s == 1
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        got.explain()
    assert "NestedLoop" not in plan.getvalue() and "Cartesian" not in plan.getvalue()


def test_spellings_become_the_prevailing_one_and_stay_so(spark):
    raw = [
        ("Cauca", "Popayán"), ("CAUCA", "POPAYAN"), ("CAUCA", "POPAYAN"), ("cauca ", None), (None, "popayan"), (None, "POPAYAN"),
        ("META", "Popayán"), ("META", "popayan norte"), ("", ""), (" ", "x"), (None, None), ("Cauca", "Popayán"),
    ]
    df = spark.createDataFrame([(d, m, i) for i, (d, m) in enumerate(raw)], "DEPARTAMENTO string, MUNICIPIO string, n int")
    once = standardize_places(df)
    assert once.columns == df.columns
    assert [tuple(r)[:2] for r in once.orderBy("n").collect()] == [
        *[("CAUCA", "POPAYAN")] * 3, ("CAUCA", None), (None, "POPAYAN"), (None, "POPAYAN"),
        ("META", "Popayán"), ("META", "popayan norte"), ("", ""), ("", "x"), (None, None), ("CAUCA", "POPAYAN"),
    ]
    assert same_multiset(rows(standardize_places(once).collect()), rows(once.collect()))


def test_coverage_counts_every_incident_once(spark):
    incidents = spark.createDataFrame([("A ", "x"), ("á", "X"), ("b", "y"), ("", "y")], "DEPARTAMENTO string, MUNICIPIO string")
    events = spark.createDataFrame(
        [("a", "x", 1), ("A", "x ", 1), ("a", "X", 2), ("c", "z", None), (None, "x", 3), ("b", None, 4)],
        "departamento string, municipio string, sensor_id int",
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in sensor_coverage(incidents, events).collect()}
    assert got == {("A", "X"): (2, 2, 1.0), ("B", "Y"): (1, 0, None), ("", "Y"): (1, 0, None), ("C", "Z"): (0, 0, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_forecast_is_closer_than_the_same_weekday_last_week(spark, data_root, folder):
    first = date(2024, 12, 1)
    got = incident_forecast(spark, f"{data_root}/{folder}", first).collect()
    week_before = {(r.DEPARTAMENTO, r.FECHA): r.TOTAL for r in incident_forecast(spark, f"{data_root}/{folder}", first - timedelta(7), 7).collect()}
    errors = [0.0, 0.0]
    for r in got:
        last = week_before.get((r.DEPARTAMENTO, first - timedelta(7) + timedelta((r.FECHA - first).days % 7)), 0)
        errors[0] += (r.PRONOSTICO - r.TOTAL) ** 2
        errors[1] += (last - r.TOTAL) ** 2
    assert len(got) % 28 == 0 and all(r.PRONOSTICO >= 0 for r in got)
    assert errors[0] <= errors[1]


def test_forecast_ignores_later_rows_and_follows_weekday_and_trend(spark):
    first = date(2024, 6, 3)
    past = [("a", first - timedelta(d), i) for d in range(1, 183) for i in range((20 if (first - timedelta(d)).weekday() < 5 else 40) - d // 20)]
    past += [("old", date(2015, 1, 1), 0), (None, first - timedelta(1), 0), ("a", None, 0)]
    later = [("a", first + timedelta(d), 0) for d in range(40)] + [("new", first, 0)]

    def forecast(data):
        df = spark.createDataFrame(data, "g string, d date, i int")
        return {(r.g, r.d): r.PRONOSTICO for r in daily_forecast(df, "g", "d", first_day=first, horizon_days=14).collect()}

    got = forecast(past)
    assert got == pytest.approx(forecast(past + later * 50))
    assert len(got) == 3 * 14 and got["old", first] == 0
    assert 19 < got["a", first] < 23 and 36 < got["a", first + timedelta(5)] < 44


def test_evidence_does_not_clean_all_incidents_for_each_side_of_the_match(spark, sf001):
    evidence = theft_sensor_evidence(spark, sf001)
    assert evidence.count() > 0 and not [f for f in evidence.inputFiles() if "incident_reports" in f or "sensor_messages" in f]
