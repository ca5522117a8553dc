"""Property tests: scalar rules against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sentinela.functions.calendar import hour_of_day, strict_date, time_band
from sentinela.functions.labels import canonical_risk
from sentinela.functions.numeric import percent_half_up

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_hour(text):
    if text is None:
        return None
    head = text[:2].strip(" ")
    sign = head[:1] in "+-" and len(head) > 1
    digits = head[1:] if sign else head
    return int(head) if digits.isdigit() and digits.isascii() else None


def py_band(hour):
    if hour is not None and 6 <= hour < 12:
        return "MAÑANA"
    if hour is not None and 12 <= hour < 18:
        return "TARDE"
    if hour is not None and 18 <= hour < 22:
        return "NOCHE"
    return "MADRUGADA"


def py_date(text):
    if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
        return None
    parts = text[:4], text[5:7], text[8:]
    if not all(p.isdigit() and p.isascii() for p in parts):
        return None
    try:
        return datetime.date(*(int(p) for p in parts))
    except ValueError:
        return None


hours = st.one_of(
    st.none(),
    st.builds(lambda h, m: f"{h:02d}:{m:02d}", st.integers(0, 30), st.integers(0, 59)),
    st.builds(lambda h, m: f"{h}:{m:02d}", st.integers(0, 23), st.integers(0, 59)),
    st.builds(lambda h, m: f" {h:02d}.{m:02d} ", st.integers(0, 23), st.integers(0, 59)),
    st.text(alphabet="0123456789:. -+", max_size=6),
)
dates = st.one_of(
    st.none(),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32)),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", st.integers(2020, 2025), st.integers(1, 12), st.integers(1, 28)),
    st.builds(lambda d, m, y: f"{d:02d}/{m:02d}/{y}", st.integers(1, 28), st.integers(1, 12), st.integers(2015, 2024)),
    st.text(alphabet="0123456789-/ :", max_size=12),
)


@SETTINGS
@given(st.lists(st.tuples(hours, dates), min_size=1, max_size=60))
def test_hour_band_and_date_rules(spark, values):
    df = spark.createDataFrame(values, "h string, d string")
    hour = hour_of_day(F.col("h"))
    got = df.select("h", "d", hour, time_band(hour), strict_date(F.col("d"))).collect()
    for h, d, gh, gb, gd in got:
        assert gh == py_hour(h), h
        assert gb == py_band(py_hour(h)), h
        assert gd == py_date(d), d


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(1, 10**9)), min_size=1, max_size=60))
def test_percent_half_up_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    for n, d, got in df.select("n", "d", percent_half_up(F.col("n"), F.col("d"))).collect():
        exact = (Decimal(n) * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert got == float(exact), (n, d)


RISK_SPELLINGS = ["ALTO", "alto", " Alto ", "CRÍTICO", "Critico", "crítico", "MEDIO", "bajo", "otro", ""]


@SETTINGS
@given(st.lists(st.sampled_from(RISK_SPELLINGS) | st.none(), min_size=1, max_size=20))
def test_canonical_risk(spark, levels):
    df = spark.createDataFrame([(x,) for x in levels], "r string")
    for r, got in df.select("r", canonical_risk(F.col("r"))).collect():
        plain = None if r is None else r.strip().upper().replace("Í", "I")
        assert got == (plain if plain in {"BAJO", "MEDIO", "ALTO", "CRITICO"} else None)
