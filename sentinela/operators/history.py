"""All versions of every record, from a feed of changes that may arrive late, twice or in any order.

Two versioned tables make up a store: the changes that count, and the history
drawn from them. A change that arrives late may split a version, and may need a
state that looked like a mere repeat before, so the changes are kept as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.schemas import INCIDENT_COLUMNS, INCIDENT_SCHEMA
from sentinela.sources.versions import read_version, write_version

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("CAMBIO_ID", T.LongType()), T.StructField("REPORTE_ID", T.LongType()),
        T.StructField("CAMBIADO", T.TimestampType()), T.StructField("BORRADO", T.BooleanType()), *INCIDENT_SCHEMA.fields,
    ]
)
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("REPORTE_ID", T.LongType()), T.StructField("VIGENTE_DESDE", T.TimestampType()),
        T.StructField("VIGENTE_HASTA", T.TimestampType()), *INCIDENT_SCHEMA.fields,
    ]
)


def changes_that_count(changes: DataFrame) -> DataFrame:
    """One change per report and time: the one with the greatest number. Redeliveries go with it."""
    rest = [c for c in CHANGE_SCHEMA.names if c not in ("REPORTE_ID", "CAMBIADO")]
    latest = changes.groupBy("REPORTE_ID", "CAMBIADO").agg(F.max_by(F.struct(*rest), F.col("CAMBIO_ID")).alias("_latest"))
    return latest.select(*[F.col(f"_latest.{c}") if c in rest else F.col(c) for c in CHANGE_SCHEMA.names])


def versions_of(changes: DataFrame) -> DataFrame:
    """The versions that follow from ``changes_that_count``, one row each, with the time from and until which it holds.

    Successive equal states are one version. A withdrawal ends a version and is
    none itself. The version that still holds has no end.
    """
    in_turn = Window.partitionBy("REPORTE_ID").orderBy("CAMBIADO")
    withdrawn = F.coalesce("BORRADO", F.lit(False))
    states = changes.withColumn("_state", F.when(~withdrawn, F.struct(*INCIDENT_COLUMNS)))
    turns = states.withColumn("_before", F.lag("_state").over(in_turn)).where(~F.col("_state").eqNullSafe(F.col("_before")))
    timed = turns.select(
        "REPORTE_ID", F.col("CAMBIADO").alias("VIGENTE_DESDE"), F.lead("CAMBIADO").over(in_turn).alias("VIGENTE_HASTA"), "_state"
    )
    return timed.where(F.col("_state").isNotNull()).select("REPORTE_ID", "VIGENTE_DESDE", "VIGENTE_HASTA", "_state.*")


def apply_changes(changes: DataFrame, store: str) -> None:
    """Add a portion of the feed to the history at ``store``; loading it again changes nothing."""
    spark = changes.sparkSession
    known = read_version(spark, f"{store}/changes", CHANGE_SCHEMA)
    write_version(changes_that_count(known.unionByName(changes.select(*CHANGE_SCHEMA.names))), f"{store}/changes")
    write_version(versions_of(read_version(spark, f"{store}/changes", CHANGE_SCHEMA)), f"{store}/history")


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """Every version of every report. Those with ``VIGENTE_DESDE <= t < VIGENTE_HASTA`` give the figures of time t."""
    return read_version(spark, f"{store}/history", HISTORY_SCHEMA)
