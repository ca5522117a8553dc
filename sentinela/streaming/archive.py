"""A lasting table of the sensor topic: every event once, by day, with broken records beside it.

Copies of a record carry the same record time, so they belong to the same day
however far apart they arrive. Each micro-batch is therefore compared with the
archived records of its own days only, and no stream state grows with the
archive. Every batch has folders of its own that a retry writes anew, so a stop
at any point loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sentinela.functions.calendar import epoch_day
from sentinela.functions.payloads import parse_payload, payload_object
from sentinela.schemas import EVENT_FIELDS, EVENT_KEY, EVENT_SCHEMA, RECORD_TIME
from sentinela.sources.versions import written_folders
from sentinela.streaming.sinks import AVAILABLE_NOW, read_or_empty

DAY = "DIA"
ARCHIVE_SCHEMA = T.StructType(
    [T.StructField(EVENT_KEY, T.StringType()), T.StructField(RECORD_TIME, T.TimestampType()), *EVENT_SCHEMA.fields]
    + [T.StructField("record_id", T.BinaryType()), T.StructField("batch", T.LongType()), T.StructField(DAY, T.DateType())]
)
QUARANTINE_SCHEMA = "partition int, offset long, key binary, value binary, timestamp timestamp"


def record_id() -> Column:
    """SHA-256 of a message's record time, key and value; a null key differs from an empty one."""
    head = F.concat_ws(":", F.unix_micros("timestamp"), F.coalesce(F.octet_length("key"), F.lit(-1)), F.lit(""))
    empty = F.lit(b"")
    return F.unhex(F.sha2(F.concat(F.encode(head, "UTF-8"), F.coalesce("key", empty), F.coalesce("value", empty)), 256))


def archive_messages(messages: DataFrame, root: str, *, trigger: str = "10 minutes", name: str = "archivo") -> StreamingQuery:
    """Stream ``messages`` into the archive at ``root``; start it again on the same root to resume.

    Records with equal key, value and record time are one event. Records whose
    value is not one JSON object go to the quarantine, as they came.
    """

    def archive(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        # one file or topic partition may hold most of a batch, which else one task would parse and keep
        texts = batch.hint("rebalance", "partition", "offset").select("*", F.explode(F.array(parse_payload(F.col("value").cast("string")))).alias("parsed"))
        parsed = texts.select(*batch.columns, payload_object(F.col("parsed")).alias("payload"), epoch_day(F.col("timestamp")).alias(DAY))
        parsed.persist()
        try:
            broken = parsed.where("payload is null").select("partition", "offset", "key", "value", "timestamp")
            broken.write.mode("overwrite").parquet(f"{root}/quarantine/batch={epoch}")
            events = parsed.where("payload is not null").select(
                F.col("key").cast("string").alias(EVENT_KEY), F.col("timestamp").alias(RECORD_TIME),
                *[F.col(f"payload.{c}") for c in EVENT_FIELDS], record_id().alias("record_id"), DAY,
            )
            days = [r[0] for r in events.select(DAY).distinct().collect()]
            known = _archived(spark, root).where(F.col(DAY).isin(days) & (F.col("batch") != epoch))
            new = events.dropDuplicates([DAY, "record_id"]).join(known.select(DAY, "record_id"), [DAY, "record_id"], "left_anti")
            new.write.mode("overwrite").partitionBy(DAY).parquet(f"{root}/events/batch={epoch}")
        finally:
            parsed.unpersist()

    writer = messages.writeStream.queryName(name).option("checkpointLocation", f"{root}/checkpoint").foreachBatch(archive)
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.start()


def _archived(spark: SparkSession, root: str) -> DataFrame:
    """All batches that were written to the end."""
    batches = written_folders(spark, f"{root}/events/batch=*")
    if not batches:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).option("basePath", f"{root}/events").parquet(*batches)


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archived events with the UTC day of their record time; a filter on it reads only these days."""
    return _archived(spark, root).select(EVENT_KEY, RECORD_TIME, *EVENT_FIELDS, DAY)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The records set aside, repeats included."""
    return read_or_empty(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).select("partition", "offset", "key", "value", "timestamp")
