"""Scalar expressions: dates, hours, time bands and exact percentage rounding."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from sentinela.functions.calendar import epoch_day, hour_of_day, strict_date, time_band, weekday_name, weekday_number
from sentinela.functions.numeric import percent_half_up, ratio_half_up


@pytest.mark.parametrize(
    "text,band",
    [
        ("00:00", "MADRUGADA"), ("05:59", "MADRUGADA"), ("22:00", "MADRUGADA"), ("23:59", "MADRUGADA"),
        ("06:00", "MAÑANA"), ("11:59", "MAÑANA"), ("12:00", "TARDE"), ("17:59", "TARDE"),
        ("18:00", "NOCHE"), ("21:59", "NOCHE"), (None, "MADRUGADA"), ("", "MADRUGADA"),
        ("9:15", "MADRUGADA"), ("25:00", "MADRUGADA"), ("08:10:00", "MAÑANA"), (" 07:15", "MADRUGADA"),
        ("8.30", "MADRUGADA"),
    ],
)
def test_time_band_limits(spark, text, band):
    df = spark.createDataFrame([(text,)], "h string")
    got = df.select(time_band(hour_of_day(F.col("h")))).first()[0]
    assert got == band


def test_hour_of_day(spark):
    cases = {"08:10": 8, "9:15": None, "08:10:00": 8, "25:00": 25, "": None, None: None, " 07:15": 0, "8.30": None}
    df = spark.createDataFrame([(k,) for k in cases], "h string")
    got = {r[0]: r[1] for r in df.select("h", hour_of_day(F.col("h"))).collect()}
    assert got == cases


def test_strict_date_and_weekday(spark):
    cases = {
        "2024-02-29": 5, "2024-03-03": 1, "2024-03-09": 7,
        "2024-02-30": None, "31/12/2020": None, "2024-1-5": None, "2024-03-05 00:00:00": None,
        "n/a": None, "": None, None: None, " 2024-03-05": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r[0]: r[1] for r in df.select("d", weekday_number(strict_date(F.col("d")))).collect()}
    assert got == cases


def test_unknown_hours_can_have_a_band_of_their_own(spark):
    df = spark.createDataFrame([("9:15",), (None,), ("05:00",), ("23:00",), ("07:00",)], "h string")
    got = [r[0] for r in df.select(time_band(hour_of_day(F.col("h")), unknown="SIN HORA")).collect()]
    assert got == ["SIN HORA", "SIN HORA", "MADRUGADA", "MADRUGADA", "MAÑANA"]


def test_weekday_names(spark):
    df = spark.createDataFrame([("2024-03-03",), ("2024-03-09",), (None,)], "d string")
    got = [r[0] for r in df.select(weekday_name(weekday_number(strict_date(F.col("d"))))).collect()]
    assert got == ["DOMINGO", "SÁBADO", None]


def test_epoch_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(1709683199,), (1709683200,)], "s long")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
        got = [str(r[0]) for r in df.select(epoch_day(F.timestamp_seconds("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["2024-03-05", "2024-03-06"]


def _half_up(n: int, d: int, scale: int, digits: int) -> float:
    q = (Decimal(n) * scale / Decimal(d)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP)
    return float(q)


def test_percent_half_up_matches_decimal_arithmetic(spark):
    rnd = random.Random(11)
    pairs = [(201, 20000), (1, 8), (3, 8), (5, 8), (1, 3), (2, 3), (0, 7), (7, 7)]
    pairs += [(rnd.randint(0, 10**6), rnd.randint(1, 10**6)) for _ in range(2000)]
    pairs = [(n, d) for n, d in pairs if n <= d]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", percent_half_up(F.col("n"), F.col("d")), percent_half_up(F.col("n"), F.col("d"), 1))
    for n, d, two, one in got.collect():
        assert two == _half_up(n, d, 100, 2), (n, d)
        assert one == _half_up(n, d, 100, 1), (n, d)


def test_ratio_half_up_negative_and_zero(spark):
    df = spark.createDataFrame([(-1, 8), (-3, 8), (5, 0), (None, 3)], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up(F.col("n"), F.col("d"))).collect()]
    assert got == [-12.5, -37.5, None, None]


def test_strict_date_under_legacy_parser_policy(spark):
    df = spark.createDataFrame([("2024-02-30",), ("2024-02-29",), ("2023-13-01",)], "d string")
    old = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    try:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
        got = [r[0] for r in df.select(strict_date(F.col("d"))).collect()]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", old)
    assert [None if g is None else str(g) for g in got] == [None, "2024-02-29", None]


def test_hour_is_read_from_the_first_two_characters(spark):
    df = spark.createDataFrame([(" 07:15",), (" 9:15",), ("9:15",), ("07:15",)], "h string")
    assert [r[0] for r in df.select(hour_of_day(F.col("h"))).collect()] == [0, 9, None, 7]


def test_shares_of_very_large_counts_are_exact(spark):
    import random
    from fractions import Fraction

    from sentinela.functions.numeric import percent_half_up

    rng = random.Random(5)
    pairs = [(rng.randrange(whole), whole) for whole in (rng.randrange(10**12, 4 * 10**12) for _ in range(5000))]
    got = spark.createDataFrame(pairs, "part long, whole long").select("part", "whole", percent_half_up(F.col("part"), F.col("whole"))).collect()
    assert all(share == int(Fraction(part * 10_000, whole) + Fraction(1, 2)) / 100 for part, whole, share in got)
