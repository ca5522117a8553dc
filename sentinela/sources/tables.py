"""Parquet tables laid out as one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (local path or URI)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily scan a Parquet table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))
