"""Helpers that several training-data operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.workspace import new_folder


def write_and_read(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    This cuts the lineage, survives lost executors and gives the optimizer real
    sizes. The files stay until the owner of the checkpoint folder clears it,
    because lazy results may still read them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def byte_texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null is the empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and every other byte as it is."""
    return text.lower().split()


def map_batches(
    df: DataFrame, per_batch: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Run ``per_batch`` on each Arrow batch; it returns the columns of ``schema`` by name."""
    wanted = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = per_batch(batch)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in wanted], schema=wanted)

    return df.mapInArrow(run, schema)


def _arrow_schema(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row: CRC-32 of the key's text modulo ``folds``; null is fold 0."""
    return F.coalesce(F.crc32(F.encode(key.cast("string"), "UTF-8")) % folds, F.lit(0))


def write_in_order(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Write ``df`` sorted by ``order`` and read it back with each row's place in that order.

    Adds ``part``, which grows with the order, and ``place``, which counts up
    inside a part. Rows are dealt by range, so a value that fills much of the
    table still spreads over many tasks if a later column of ``order`` tells
    its rows apart. The places hold because the written files never change.
    Spark samples ``df`` first, so pass a small or written table.
    """
    in_parts = df.repartitionByRange(*order).sortWithinPartitions(*order)
    at = F.monotonically_increasing_id()  # part number in the upper 31 bits, row number in the lower 33
    placed = write_and_read(in_parts.withColumn("at", at), name)
    return placed.select(
        *df.columns, F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND(F.lit((1 << 33) - 1)).alias("place")
    )
