"""Tables that are replaced as a whole, by versions that never change once written.

Each load goes to a folder of its own, and readers take the newest one that was
written to its end. So a reader that started before a load finishes on the old
version, and a load that fails leaves the old one in place.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sentinela.sources.files import list_files


def written_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders below ``pattern`` that Spark wrote to the end, by name."""
    return [mark.rsplit("/", 1)[0] for mark, _ in list_files(spark, f"{pattern}/_SUCCESS")]


def write_version(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the new content of ``table``; return the version's folder.

    With ``partition_by`` the version is divided into folders by these columns;
    Spark evens out the file sizes first, splitting large divisions and joining small ones.
    """
    earlier = written_folders(df.sparkSession, f"{table}/version=*")
    # a clock that runs behind must not make a new version look old
    number = max([time.time_ns(), *(int(v.rsplit("=", 1)[1]) + 1 for v in earlier[-1:])])
    folder = f"{table}/version={number:020}"
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(folder)
    else:
        df.write.parquet(folder)
    return folder


def read_version(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest complete version of ``table``; empty if there is none."""
    complete = written_folders(spark, f"{table}/version=*")
    if not complete:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(complete[-1]).select(*schema.names)
