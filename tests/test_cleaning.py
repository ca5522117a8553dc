"""Cleaning, audit, quarantine, quality profile and duplicates on rows the tests build."""

from __future__ import annotations

from collections import Counter

from sentinela.operators.cleaning import (
    clean_incidents,
    cleaning_audit,
    duplicate_rows,
    fill_missing_labels,
    quality_profile,
    quarantine_incidents,
)
from sentinela.schemas import CLEANED_COLUMNS, INCIDENT_COLUMNS, INCIDENT_SCHEMA

# Made-up incident rows for the tests, with repeats, nulls, blanks and bad dates and hours.
ROWS = [
    ("ALTIPLANO CENTRAL", "SAN JOSÉ DE BOGOTÁ", "2024-02-29", "08:10", "MASCULINO", "ADULTOS", "ARMA DE FUEGO", "URBANA", 1),
    ("ALTIPLANO CENTRAL", "SAN JOSÉ DE BOGOTÁ", "2024-02-29", "08:10", "MASCULINO", "ADULTOS", "ARMA DE FUEGO", "URBANA", 1),
    (None, "X", "2024-01-01", "10:00", "FEMENINO", None, None, None, 3),
    ("D", None, "2024-02-30", "9:15", None, "JOVENES", "CONTUNDENTES", "rural", 0),
    ("D", "M", "2024-1-5", None, None, "JOVENES", "CONTUNDENTES", "RURAL", None),
    ("", "", "", "", "", "", "", "", 300),
    (" d ", "m", "  ", "25:00", "masculino", None, None, None, None),
]


def _raw(spark):
    return spark.createDataFrame(ROWS, INCIDENT_SCHEMA)


def test_clean_keeps_columns_and_repeats(spark):
    cleaned = clean_incidents(_raw(spark))
    assert cleaned.columns == CLEANED_COLUMNS
    got = cleaned.collect()
    assert len(got) == 4
    first = got[0].asDict()
    assert (first["ANIO"], first["MES"], first["DIA_SEMANA"], first["HORA_INT"], first["FRANJA_HORARIA"]) == (
        2024, 2, 5, 8, "MAÑANA",
    )
    blank = [r for r in got if r["DEPARTAMENTO"] == ""][0]
    assert blank["FECHA"] is None and blank["HORA_INT"] is None and blank["FRANJA_HORARIA"] == "MADRUGADA"
    odd = [r for r in got if r["DEPARTAMENTO"] == " d "][0]
    assert odd["HORA_INT"] == 25 and odd["FRANJA_HORARIA"] == "MADRUGADA"


def test_audit_law_and_empty_input(spark):
    (initial, removed, final) = cleaning_audit(_raw(spark)).first()
    assert (initial, removed, final) == (7, 3, 4)
    empty = spark.createDataFrame([], INCIDENT_SCHEMA)
    assert tuple(cleaning_audit(empty).first()) == (0, 0, 0)


def test_quarantine_complements_cleaning(spark):
    raw = _raw(spark)
    quarantined = quarantine_incidents(raw).collect()
    assert [r["MOTIVO"] for r in quarantined] == ["DEPARTAMENTO", "MUNICIPIO", "GENERO"]
    kept = clean_incidents(raw).select(*INCIDENT_COLUMNS).collect()
    together = Counter(tuple(r) for r in kept) + Counter(tuple(r)[:9] for r in quarantined)
    assert together == Counter(ROWS)


def test_fill_missing_labels(spark):
    got = fill_missing_labels(_raw(spark)).collect()
    assert len(got) == len(ROWS)
    assert got[2]["DEPARTAMENTO"] == "NO ESPECIFICADO" and got[3]["GENERO"] == "NO ESPECIFICADO"
    assert got[5]["DEPARTAMENTO"] == "" and got[6]["GENERO"] == "masculino"
    assert got[3]["MUNICIPIO"] is None


def test_quality_profile_matches_python(spark):
    got = {r["COLUMNA"]: tuple(r)[1:] for r in quality_profile(_raw(spark)).collect()}
    assert list(got) == INCIDENT_COLUMNS
    assert got["DEPARTAMENTO"] == (7, 1, 1, 0)
    assert got["FECHA_HECHO"] == (7, 0, 2, 2)  # '2024-02-30' and '2024-1-5' fail
    assert got["HORA_HECHO"] == (7, 1, 1, 2)  # '9:15' and '25:00' fail
    assert got["CANTIDAD"] == (7, 2, 0, 1)  # 0 is below one


def test_duplicate_rows_law(spark):
    raw = _raw(spark)
    dup = duplicate_rows(raw).collect()
    assert len(dup) == 1 and dup[0]["COPIAS"] == 2
    counts = Counter(ROWS)
    assert sum(r["COPIAS"] for r in dup) - len(dup) == len(ROWS) - len(counts)


def test_duplicate_rows_are_dealt_out_before_any_are_collected(spark):
    plan = duplicate_rows(_raw(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RebalancePartitions")  # the plan lists the last step first
