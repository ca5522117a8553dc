"""Readers for the incident extract: Parquet tables and published CSV files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.schemas import INCIDENT_SCHEMA
from sentinela.sources.files import first_line
from sentinela.sources.tables import read_table

INCIDENT_TABLE = "incident_reports"
# Marker the CSV parser returns for an unquoted empty field, which Spark then reads as null;
# a quoted empty field ("") keeps the parser's empty value and stays an empty string.
_UNQUOTED_EMPTY = "\u0000"


def _header_name(name: str) -> str:
    """Column name as written in a header, without a byte-order mark or surrounding blanks."""
    return name.lstrip("\ufeff").strip()


def bind_incident_columns(df: DataFrame) -> DataFrame:
    """Select the nine incident columns by name with their declared types.

    Names match after dropping a byte-order mark and surrounding blanks.
    Columns missing from ``df`` become null and extra ones are dropped.
    Text stays verbatim; a quantity that is not an integer becomes null.
    """
    present = {_header_name(c): c for c in df.columns}
    cols = []
    for field in INCIDENT_SCHEMA.fields:
        if field.name in present:
            source = present[field.name]
            c = F.col(f"`{source}`")
            c = c if df.schema[source].dataType == field.dataType else c.try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_incidents(spark: SparkSession, folder: str, table: str = INCIDENT_TABLE) -> DataFrame:
    """The incident table stored as Parquet in ``folder``."""
    return bind_incident_columns(read_table(spark, folder, table))


def read_incident_csv(
    spark: SparkSession,
    paths: str | Iterable[str],
    *,
    multiline: bool = False,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read published incident CSV files, binding columns by header name.

    Each file is bound by its own header line, so the files of a folder may
    order their columns differently. Every column is read as text, never inferred, so ``08:10``
    stays text and leading zeros, accents and blanks are kept; the declared
    incident schema is then applied by name. Files with equal headers are read
    together, and finding them out takes no Spark job. ``multiline`` is needed only when quoted
    fields hold line breaks; it makes each file a single split.
    """
    reader = (
        spark.read.option("inferSchema", False)
        .option("encoding", encoding)
        .option("multiLine", multiline)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _UNQUOTED_EMPTY)
        .option("emptyValue", "")
        .option("mode", "PERMISSIVE")
    )
    files = spark.read.text([paths] if isinstance(paths, str) else list(paths)).inputFiles()
    layouts: dict[str, list[str]] = {}
    for file in map(unquote, sorted(files)):
        header = first_line(spark, file)
        if header is not None:
            layouts.setdefault(header, []).append(file)
    if not layouts:
        return spark.createDataFrame([], INCIDENT_SCHEMA)
    frames = [bind_incident_columns(reader.option("header", True).csv(same)) for same in layouts.values()]
    return reduce(DataFrame.unionByName, frames)
