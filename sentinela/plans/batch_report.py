"""The batch job: load, clean and audit incidents, then produce the ten exploratory reports.

All ten reports come from one pass over the cleaned rows: a single
``GROUPING SETS`` aggregate computes every grouping at once (partial
aggregation map-side, one shuffle of small partial counts), and its small
result is cached while the reports are cut from it. The audit and the
stacked reports are written as tables, one folder per report, and the
cache is released at the end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.numeric import percent_half_up
from sentinela.operators.cleaning import clean_incidents, cleaning_audit
from sentinela.sources.incidents import read_incidents
from sentinela.workspace import new_folder

# Report name, its grouping keys, whether it carries a share, and its row limit.
# The dataset overview (rows left after cleaning) comes from the cleaning audit.
REPORTS = [
    ("top_departments", ["DEPARTAMENTO"], False, 10),
    ("share_by_gender", ["GENERO"], True, None),
    ("share_by_age_group", ["GRUPO_ETARIO"], True, None),
    ("share_by_weapon", ["ARMA_MEDIO"], True, None),
    ("share_by_zone", ["ZONA"], True, None),
    ("share_by_time_band", ["FRANJA_HORARIA"], True, None),
    ("count_by_weekday", ["DIA_SEMANA"], False, None),
    ("top_municipalities", ["MUNICIPIO", "DEPARTAMENTO"], False, 10),
    ("top_gender_weapon", ["GENERO", "ARMA_MEDIO"], False, 10),
]

STACKED_COLUMNS = ["REPORTE", "CLAVE_1", "CLAVE_2", "TOTAL", "PORCENTAJE"]


def _grouping_columns() -> list[str]:
    cols: list[str] = []
    for _, keys, _, _ in REPORTS:
        cols += [k for k in keys if k not in cols]
    return cols


def _grouping_id(keys: list[str], columns: list[str]) -> int:
    """Spark's grouping_id() for a set: bit set for every column not grouped on."""
    n = len(columns)
    return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in keys)


def report_counts(cleaned: DataFrame) -> DataFrame:
    """Row counts for every report grouping in one ``GROUPING SETS`` aggregate."""
    columns = _grouping_columns()
    sets = [[F.col(k) for k in keys] for _, keys, _, _ in REPORTS]
    return cleaned.groupingSets(sets, *columns).agg(
        F.count(F.lit(1)).alias("TOTAL"), F.grouping_id().alias("_set")
    )


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def stacked_reports(counts: DataFrame, audit: DataFrame) -> DataFrame:
    """The ten reports, stacked in long form: the overview from the audit, the rest from the counts.

    The audit is a plain global aggregate, so it has its one row even for an
    empty input, where grouping sets give no grand-total row.
    """
    columns = _grouping_columns()
    cleaned_rows = F.col("REGISTROS_FINALES")
    whole = audit.select(cleaned_rows).scalar()
    parts = [
        audit.select(
            F.lit("dataset_overview").alias("REPORTE"),
            F.lit(None).cast("string").alias("CLAVE_1"),
            F.lit(None).cast("string").alias("CLAVE_2"),
            cleaned_rows.alias("TOTAL"),
            F.lit(None).cast("double").alias("PORCENTAJE"),
        )
    ]
    for name, keys, with_share, limit in REPORTS:
        rows = counts.where(F.col("_set") == _grouping_id(keys, columns))
        if limit is not None:
            rows = rows.orderBy(F.col("TOTAL").desc(), *[F.col(k).asc_nulls_first() for k in keys]).limit(limit)
        first = _text(keys[0])
        second = _text(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        share = percent_half_up(F.col("TOTAL"), whole) if with_share else F.lit(None).cast("double")
        parts.append(
            rows.select(
                F.lit(name).alias("REPORTE"),
                first.alias("CLAVE_1"),
                second.alias("CLAVE_2"),
                F.col("TOTAL"),
                share.alias("PORCENTAJE"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def batch_incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job over the incident table in ``folder``; return the stacked reports."""
    return run_incident_report(spark, read_incidents(spark, folder))


def run_incident_report(spark: SparkSession, raw: DataFrame, output: str | None = None) -> DataFrame:
    """Run the batch job over raw incident rows from any source; return the stacked reports.

    Writes ``audit`` (the cleaning audit), ``counts`` and ``reports`` (one
    folder per report, partitioned by REPORTE) under ``output``, by default
    a new run folder below the session's checkpoint folder.
    """
    run = output or new_folder(spark, "batch_incident_report")
    cleaning_audit(raw).write.parquet(f"{run}/audit")
    # The grouping-sets result is small (one row per group value); writing it
    # cuts the lineage, so the ten reports never re-scan the incident table.
    report_counts(clean_incidents(raw)).write.parquet(f"{run}/counts")
    counts = spark.read.parquet(f"{run}/counts").persist()
    try:
        stacked = stacked_reports(counts, spark.read.parquet(f"{run}/audit"))
        stacked.write.partitionBy("REPORTE").parquet(f"{run}/reports")
    finally:
        counts.unpersist()
    return spark.read.parquet(f"{run}/reports").select(*STACKED_COLUMNS)
