"""Streaming sinks and the helpers that start and finish streaming queries.

Every query gets a name and its own checkpoint folder, so a restart with the
same name and checkpoint resumes where it stopped and counts nothing twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sentinela.sources.files import remove
from sentinela.sources.versions import read_version, write_version

# Trigger value meaning "process everything available now, then stop".
AVAILABLE_NOW = "available-now"
# Seconds for which a replaced snapshot stays, so that readers that use it can finish.
KEEP_SNAPSHOT = 3_600.0


def _with_trigger(writer: DataStreamWriter, trigger: str) -> DataStreamWriter:
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def write_snapshot(
    aggregate: DataFrame,
    table: str,
    checkpoint: str,
    *,
    trigger: str,
    name: str,
    flatten_window: bool = False,
    keep_seconds: float = KEEP_SNAPSHOT,
) -> StreamingQuery:
    """Complete mode: replace the table at ``table`` with the whole aggregate at each trigger.

    Read it with ``read_snapshot``. Each trigger writes a new version, so the
    last good table stays readable meanwhile, or when writing fails. Versions
    of this run go ``keep_seconds`` after they were replaced. With ``flatten_window`` the window struct becomes
    ``window_start`` and ``window_end`` columns.
    """
    written: list[tuple[str, float]] = []

    def replace(batch: DataFrame, _epoch: int) -> None:
        if flatten_window:
            rest = [c for c in batch.columns if c != "window"]
            batch = batch.select(
                F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
            )
        written.append((write_version(batch, table), time.monotonic()))
        while len(written) > 1 and written[1][1] <= time.monotonic() - keep_seconds:
            remove(batch.sparkSession, written.pop(0)[0])

    writer = (
        aggregate.writeStream.outputMode("complete")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
    )
    return _with_trigger(writer, trigger).start()


def read_snapshot(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest complete table of ``write_snapshot``; empty if none was completed."""
    return read_version(spark, table, schema)


def write_append_files(
    stream: DataFrame,
    folder: str,
    checkpoint: str,
    *,
    trigger: str,
    name: str,
    fmt: str = "parquet",
    retention: str | None = None,
) -> StreamingQuery:
    """Append mode to files: each micro-batch adds files, listed in the sink's log.

    Readers of ``folder`` see only committed batches, and a restarted query
    never writes a batch twice, so reads give each row exactly once. Files older
    than ``retention`` leave the log, which else grows for ever.
    """
    writer = (
        stream.writeStream.outputMode("append")
        .queryName(name)
        .format(fmt)
        .option("path", folder)
        .option("checkpointLocation", checkpoint)
    )
    if retention:
        writer = writer.option("retention", retention)
    return _with_trigger(writer, trigger).start()


def write_update_log(
    aggregate: DataFrame,
    table: str,
    checkpoint: str,
    *,
    trigger: str,
    name: str,
) -> StreamingQuery:
    """Update mode: append the rows changed in each micro-batch to a change log.

    Each batch lands in its own ``batch_id=<n>`` folder, overwritten if the
    batch is retried, so the log holds every change exactly once. The current
    table is the latest change per key (see ``read_latest``).
    """

    def log(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={epoch}")

    writer = (
        aggregate.writeStream.outputMode("update")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(log)
    )
    return _with_trigger(writer, trigger).start()


def read_latest(spark: SparkSession, table: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """Current rows of an update log: for each key, its row from the latest batch.

    ``schema`` is the aggregate's schema. The merge is a partial/final
    aggregate, so it stays distributed.
    """
    log = read_or_empty(spark, table, T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())]))
    rest = [c for c in schema.names if c not in keys]
    row = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("batch_id"))
    return log.groupBy(*keys).agg(row.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait until every query has stopped; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def run_until_any_stops(
    queries: list[StreamingQuery], timeout: float | None = None, upkeep: Callable[[], None] | None = None, every: float = 600.0
) -> None:
    """Wait until one of ``queries`` stops or fails (or ``timeout`` seconds pass), then stop them all.

    ``upkeep`` is called once ``every`` so many seconds meanwhile.

    Only these queries are watched: other queries of the session that ended
    earlier do not cut the run short. A failure is re-raised after the stop.
    """
    deadline = None if timeout is None else time.monotonic() + timeout
    due = time.monotonic() + every
    try:
        while all(q.isActive for q in queries):
            if deadline is not None and time.monotonic() >= deadline:
                break
            queries[0].awaitTermination(0.5)
            if upkeep and time.monotonic() >= due:
                upkeep()
                due = time.monotonic() + every
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        err = q.exception()
        if err is not None:
            raise err


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet folder written by a sink; an empty DataFrame if nothing was written."""
    try:
        # without the schema, a folder to which a sink has not yet added a file would fail
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
