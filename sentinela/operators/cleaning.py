"""Cleaning of raw incident rows, and the audits that account for it.

Cleaning is one narrow stage: a null filter plus projections, pipelined by
whole-stage code generation with the Parquet scan, so it never shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.calendar import hour_of_day, strict_date, time_band, weekday_number
from sentinela.schemas import (
    CLEANED_COLUMNS,
    FILLED_COLUMNS,
    INCIDENT_COLUMNS,
    MISSING_LABEL,
    REQUIRED_COLUMNS,
    TIME_BANDS,
    EARLY_HOURS_BAND,
)


# Characters that make a text blank when nothing else is left.
WHITESPACE = " \t\n\r\f\u000b"


def _any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def drop_incomplete(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Drop rows where any required column is null; empty strings stay.

    Written as ``IS NOT NULL`` conjuncts rather than ``dropna`` so that the
    predicates reach the Parquet reader as pushed filters.
    """
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required]))


def fill_missing_labels(
    df: DataFrame, columns: list[str] = FILLED_COLUMNS, label: str = MISSING_LABEL
) -> DataFrame:
    """Replace nulls in ``columns`` with ``label``; other values stay as they are."""
    return df.fillna(label, subset=columns)


def derive_fields(
    df: DataFrame, bands=TIME_BANDS, default_band: str = EARLY_HOURS_BAND, unknown_band: str | None = None
) -> DataFrame:
    """Add date, year, month, weekday, hour and time band from the raw text.

    With ``unknown_band`` rows without a readable hour get that band instead of the default one.
    """
    fecha = strict_date(F.col("FECHA_HECHO"))
    hora = hour_of_day(F.col("HORA_HECHO"))
    return df.withColumns(
        {
            "FECHA": fecha,
            "ANIO": F.year(fecha),
            "MES": F.month(fecha),
            "DIA_SEMANA": weekday_number(fecha),
            "HORA_INT": hora,
            "FRANJA_HORARIA": time_band(hora, bands, default_band, unknown_band),
        }
    )


def clean_incidents(raw: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Nine raw columns in, fifteen out: drop incomplete rows, derive fields.

    The input columns pass unchanged (no trimming or case change) and
    repeated rows are kept, since every report counts rows.
    """
    return derive_fields(drop_incomplete(raw.select(*INCIDENT_COLUMNS), required)).select(*CLEANED_COLUMNS)


def cleaning_audit(raw: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """One row: rows before cleaning, rows removed, rows left.

    A single global aggregate that reads only the required columns; an
    empty input gives a row of zeros.
    """
    removed = F.count_if(_any_null(required))
    return raw.agg(
        F.count(F.lit(1)).alias("REGISTROS_INICIALES"),
        removed.alias("REGISTROS_ELIMINADOS"),
    ).select(
        "REGISTROS_INICIALES",
        "REGISTROS_ELIMINADOS",
        (F.col("REGISTROS_INICIALES") - F.col("REGISTROS_ELIMINADOS")).alias("REGISTROS_FINALES"),
    )


def quarantine_incidents(raw: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """The raw rows cleaning drops, with MOTIVO naming the first null required column."""
    reason = None
    for c in required:
        reason = F.when(F.col(c).isNull(), c) if reason is None else reason.when(F.col(c).isNull(), c)
    return raw.select(*INCIDENT_COLUMNS).where(_any_null(required)).withColumn("MOTIVO", reason)


def quality_profile(raw: DataFrame) -> DataFrame:
    """Nulls, blank text and unparsable values per raw incident column.

    One pass: a single global aggregate of conditional counts, unpivoted
    into one row per column. Dates fail when the cleaning rule gives no
    date, hours when it gives no hour or one outside 0..23, quantities
    when below 1.
    """
    text_cols = [c for c in INCIDENT_COLUMNS if c != "CANTIDAD"]
    aggs = [F.count(F.lit(1)).alias("TOTAL")]
    for c in INCIDENT_COLUMNS:
        col = F.col(c)
        stripped = F.trim(col.cast("string"), F.lit(WHITESPACE))
        blank = col.isNotNull() & (stripped == "")
        filled = col.isNotNull() & (stripped != "")
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__NULOS"))
        if c in text_cols:
            aggs.append(F.count_if(blank).alias(f"{c}__VACIOS"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"{c}__VACIOS"))
        if c == "FECHA_HECHO":
            bad = filled & strict_date(col).isNull()
        elif c == "HORA_HECHO":
            hour = hour_of_day(col)
            bad = filled & (hour.isNull() | (hour < 0) | (hour > 23))
        elif c == "CANTIDAD":
            bad = col.isNotNull() & (col < 1)
        else:
            bad = F.lit(False)
        aggs.append(F.count_if(bad).alias(f"{c}__INVALIDOS"))
    wide = raw.agg(*aggs)
    stack_args = ", ".join(
        f"'{c}', `{c}__NULOS`, `{c}__VACIOS`, `{c}__INVALIDOS`" for c in INCIDENT_COLUMNS
    )
    return wide.selectExpr(
        f"stack({len(INCIDENT_COLUMNS)}, {stack_args}) AS (COLUMNA, NULOS, VACIOS, INVALIDOS)", "TOTAL"
    ).select("COLUMNA", "TOTAL", "NULOS", "VACIOS", "INVALIDOS")


def duplicate_rows(raw: DataFrame, columns: list[str] = INCIDENT_COLUMNS, name: str = "COPIAS") -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies.

    Grouping on all columns treats two nulls as equal; partial aggregation
    collapses copies inside each task before the shuffle, so even one group
    holding a large share of the rows moves one row per task. The rows are
    dealt out evenly before, because a task collects all its different rows
    in memory and a large file would give it too many.
    """
    even = raw.select(*columns, F.xxhash64(*columns).alias("_row")).hint("rebalance", "_row")
    return even.groupBy(*columns).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) >= 2)
