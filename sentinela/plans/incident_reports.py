"""Incident reports: each function reads the incident table in ``folder`` and
returns one lazy report DataFrame.

Every report starts from ``cleaned_incidents``: one narrow stage of scan,
null filter and projections. Catalyst prunes the scan to the columns the
report needs (plus the three required ones the cleaning filter reads) and
pushes the ``IS NOT NULL`` filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.labels import plain_upper
from sentinela.functions.numeric import percent_half_up
from sentinela.operators import aggregates as agg
from sentinela.operators.cleaning import (
    clean_incidents,
    cleaning_audit,
    duplicate_rows,
    fill_missing_labels,
    quality_profile,
    quarantine_incidents,
)
from sentinela.schemas import CAPITAL_SEARCH_TEXT, CLEANED_COLUMNS, TIME_BAND_ORDER
from sentinela.sources.incidents import read_incidents
from sentinela.workspace import new_folder


def cleaned_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned fifteen-column incident table (lazy)."""
    return clean_incidents(read_incidents(spark, folder))


# --- cleaning and data quality -------------------------------------------------


def clean_incidents_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a department, municipality and gender, plus derived fields."""
    return cleaned_incidents(spark, folder)


def fill_missing_labels_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with a null department or gender labelled ``NO ESPECIFICADO``."""
    return fill_missing_labels(read_incidents(spark, folder))


def cleaning_audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows before cleaning, removed for a missing required field, and left."""
    return cleaning_audit(read_incidents(spark, folder))


def dataset_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column count of the cleaned table."""
    cleaned = cleaned_incidents(spark, folder)
    return cleaned.agg(F.count(F.lit(1)).alias("TOTAL_REGISTROS")).withColumn(
        "TOTAL_COLUMNAS", F.lit(len(cleaned.columns)).cast("int")
    )


def incident_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows cleaning drops to their own table, tagged with the reason.

    The table lands under the session's checkpoint folder so it can be
    inspected and corrected; the returned DataFrame reads it back.
    """
    target = new_folder(spark, "incident_quarantine")
    quarantine_incidents(read_incidents(spark, folder)).write.parquet(target)
    return spark.read.parquet(target)


def incident_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks and unparsable values per raw column, in one pass.

    Tells how much of each column the reports can trust before reading them.
    """
    return quality_profile(read_incidents(spark, folder))


def duplicate_incident_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies.

    Repeated rows count in every report; this shows how much of a count
    may come from double filing.
    """
    return duplicate_rows(read_incidents(spark, folder))


def preview_rows(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """A few cleaned rows' department, municipality and gender; which rows is not defined."""
    return cleaned_incidents(spark, folder).select("DEPARTAMENTO", "MUNICIPIO", "GENERO").limit(n)


def sample_incidents(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample of cleaned rows: each row kept independently with ``fraction``."""
    return cleaned_incidents(spark, folder).sample(withReplacement=False, fraction=fraction, seed=seed)


def place_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw department and municipality spellings grouped by a case-, blank- and accent-free key.

    One row per spelling with its count and the number of spellings sharing
    its key: the raw material for a cleaning dictionary.
    """
    raw = read_incidents(spark, folder)
    return agg.spelling_variants(raw, ["DEPARTAMENTO", "MUNICIPIO"], plain_upper)


# --- shares and counts ---------------------------------------------------------


def share_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per gender and their share of all cleaned rows."""
    return agg.share_by(cleaned_incidents(spark, folder), "GENERO")


def share_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per age group and their share of all cleaned rows."""
    return agg.share_by(cleaned_incidents(spark, folder), "GRUPO_ETARIO")


def share_by_weapon(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per weapon or means and their share of all cleaned rows."""
    return agg.share_by(cleaned_incidents(spark, folder), "ARMA_MEDIO")


def share_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per zone and their share of all cleaned rows."""
    return agg.share_by(cleaned_incidents(spark, folder), "ZONA")


def share_by_time_band(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per time band of the day and their share of all cleaned rows."""
    return agg.share_by(cleaned_incidents(spark, folder), "FRANJA_HORARIA")


def count_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per weekday number (Sunday = 1), unparsed dates first."""
    return agg.count_by(cleaned_incidents(spark, folder), "DIA_SEMANA").orderBy(
        F.col("DIA_SEMANA").asc_nulls_first()
    )


def count_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per department, every department."""
    return agg.count_by(cleaned_incidents(spark, folder), "DEPARTAMENTO")


def distinct_genders(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct gender values of the cleaned rows."""
    return cleaned_incidents(spark, folder).select("GENERO").distinct()


def gender_age_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Gender by age group counts and shares of all cleaned rows, long form."""
    return agg.share_by(cleaned_incidents(spark, folder), ["GENERO", "GRUPO_ETARIO"], ordered=False)


def weighted_count_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Per department, incident records and the victims they report."""
    return agg.count_and_sum(cleaned_incidents(spark, folder), "DEPARTAMENTO", "CANTIDAD", total="VICTIMAS")


def time_band_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Time-band counts within each zone and their share of the zone's rows."""
    return agg.share_within(cleaned_incidents(spark, folder), ["ZONA", "FRANJA_HORARIA"], ["ZONA"])


def municipality_share_within_department(spark: SparkSession, folder: str) -> DataFrame:
    """Municipality counts and their share of their department's rows."""
    return agg.share_within(cleaned_incidents(spark, folder), ["DEPARTAMENTO", "MUNICIPIO"], ["DEPARTAMENTO"])


def department_municipality_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per municipality, per department and overall, with their level."""
    return agg.rollup_counts(cleaned_incidents(spark, folder), ["DEPARTAMENTO", "MUNICIPIO"])


def top_weapon_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's most frequent weapon or means and the department total."""
    return agg.top_per_group(
        cleaned_incidents(spark, folder), "DEPARTAMENTO", "ARMA_MEDIO", group_total="TOTAL_DEPARTAMENTO"
    )


def incident_hotspot_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Per municipality, the hour of day with the most incidents and its share, for patrol planning.

    Only rows with an hour in 0..23 take part; ties go to the earliest hour.
    """
    timed = cleaned_incidents(spark, folder).where(F.col("HORA_INT").between(0, 23))
    top = agg.top_per_group(timed, ["DEPARTAMENTO", "MUNICIPIO"], "HORA_INT", group_total="TOTAL_MUNICIPIO")
    return top.withColumn("PORCENTAJE", percent_half_up(F.col("TOTAL"), F.col("TOTAL_MUNICIPIO")))


def approx_distinct_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct municipality spellings per department."""
    return agg.approx_distinct_by(cleaned_incidents(spark, folder), "DEPARTAMENTO", "MUNICIPIO", "MUNICIPIOS")


# --- time series ---------------------------------------------------------------


def daily_incidents_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per day and department; unparsed dates form the null day."""
    return agg.count_by(cleaned_incidents(spark, folder), ["FECHA", "DEPARTAMENTO"])


def monthly_trend_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per year, month and department."""
    return agg.count_by(cleaned_incidents(spark, folder), ["ANIO", "MES", "DEPARTAMENTO"])


def weekday_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows per weekday and hour, long form for a heat map."""
    return agg.count_by(cleaned_incidents(spark, folder), ["DIA_SEMANA", "HORA_INT"])


def year_over_year_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly rows per department with the previous year's count and the change.

    Only the immediately preceding year counts as previous, so a gap year
    never produces a misleading change.
    """
    return agg.change_over_previous(cleaned_incidents(spark, folder), "DEPARTAMENTO", "ANIO")


# --- top-k and charts ----------------------------------------------------------


def top_departments(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The departments with the most cleaned rows."""
    return agg.top_k(cleaned_incidents(spark, folder), "DEPARTAMENTO", k, "TOTAL_HURTOS")


def top_municipalities(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The (municipality, department) pairs with the most cleaned rows."""
    return agg.top_k(cleaned_incidents(spark, folder), ["MUNICIPIO", "DEPARTAMENTO"], k, "TOTAL_HURTOS")


def top_gender_weapon(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The most frequent gender and weapon pairs, long form."""
    return agg.top_k(cleaned_incidents(spark, folder), ["GENERO", "ARMA_MEDIO"], k)


def top5_departments(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The five departments with the most cleaned rows, from per-department totals."""
    return agg.top_k(cleaned_incidents(spark, folder), "DEPARTAMENTO", k)


def chart_gender_share(spark: SparkSession, folder: str) -> DataFrame:
    """Pie-chart data: rows per gender and their share to one decimal."""
    return agg.share_by(cleaned_incidents(spark, folder), "GENERO", digits=1, ordered=False)


def chart_weapon_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-chart data: rows per weapon or means, largest first, every weapon."""
    return agg.sorted_counts(cleaned_incidents(spark, folder), "ARMA_MEDIO")


def chart_time_band_order(spark: SparkSession, folder: str) -> DataFrame:
    """Bar-chart data: rows per time band in the day's order."""
    return agg.ordered_counts(cleaned_incidents(spark, folder), "FRANJA_HORARIA", TIME_BAND_ORDER)


def search_municipality(spark: SparkSession, folder: str, text: str = CAPITAL_SEARCH_TEXT) -> DataFrame:
    """Cleaned rows whose upper-cased municipality contains ``text``; accents still count."""
    cleaned = cleaned_incidents(spark, folder)
    return cleaned.where(F.upper(F.col("MUNICIPIO")).contains(text)).select(*CLEANED_COLUMNS)
