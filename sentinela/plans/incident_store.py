"""The lasting table of cleaned incidents, replaced by each new extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.functions.calendar import weekday_name
from sentinela.operators.cleaning import clean_incidents, cleaning_audit
from sentinela.schemas import CLEANED_COLUMNS, INCIDENT_SCHEMA, MISSING_LABEL
from sentinela.sources.incidents import read_incidents
from sentinela.sources.versions import read_version, write_version
from sentinela.workspace import new_folder

_DERIVED = {"FECHA": T.DateType(), "FRANJA_HORARIA": T.StringType()}
STORE_SCHEMA = T.StructType(
    [
        *INCIDENT_SCHEMA.fields,
        *[T.StructField(c, _DERIVED.get(c, T.IntegerType())) for c in CLEANED_COLUMNS[len(INCIDENT_SCHEMA) :]],
        T.StructField("NOMBRE_DIA", T.StringType()),
    ]
)
AUDIT_SCHEMA = "REGISTROS_INICIALES long, REGISTROS_ELIMINADOS long, REGISTROS_FINALES long, VERSION string, CARGADO timestamp"


def stored_form(raw: DataFrame) -> DataFrame:
    """Cleaned incidents with weekday names and a time band of their own for unknown hours."""
    known = F.coalesce(F.col("HORA_INT").between(0, 23), F.lit(False))
    return clean_incidents(raw).withColumns(
        {
            "FRANJA_HORARIA": F.when(known, F.col("FRANJA_HORARIA")).otherwise(MISSING_LABEL),
            "NOMBRE_DIA": weekday_name(F.col("DIA_SEMANA")),
        }
    )


def load_incidents(raw: DataFrame, store: str) -> None:
    """Replace the table at ``store`` by the cleaned rows of ``raw``, divided by year and month.

    If the load fails, readers keep the former table. What cleaning removed is
    noted in the store's audit, one row per load.
    """
    version = write_version(stored_form(raw), f"{store}/incidents", partition_by=["ANIO", "MES"])
    audit = cleaning_audit(raw).withColumns({"VERSION": F.lit(version.rsplit("/", 1)[1]), "CARGADO": F.current_timestamp()})
    audit.write.mode("append").parquet(f"{store}/audit")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The incidents of the last complete load."""
    return read_version(spark, f"{store}/incidents", STORE_SCHEMA)


def incident_store_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load the extract twice, as when a publisher sends it again, and read the store."""
    store = new_folder(spark, "incident_store")
    for _ in range(2):
        load_incidents(read_incidents(spark, folder), store)
    return read_store(spark, store)
