"""Transport of keyed sensor messages: Kafka, or a folder of message files.

Both backends carry the columns of the Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``), so
every downstream operator runs unchanged on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sentinela.schemas import MESSAGE_SCHEMA, SENSOR_TOPIC
from sentinela.sources.tables import read_table

MESSAGE_TABLE = "sensor_messages"


def read_messages(spark: SparkSession, folder: str, table: str = MESSAGE_TABLE) -> DataFrame:
    """A landed copy of the topic, read as a bounded table."""
    return read_table(spark, folder, table)


def stream_message_files(
    spark: SparkSession,
    folder: str,
    *,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream message files from ``folder``, oldest first, with the fixed schema.

    ``file_glob`` limits the stream to matching file names in the folder,
    and ``max_files_per_trigger`` paces the replay, one micro-batch per file
    when set to 1.
    """
    reader: DataStreamReader = spark.readStream.schema(MESSAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic: str = SENSOR_TOPIC,
    *,
    starting_offsets: str = "latest",
    fail_on_data_loss: bool = False,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Subscribe to one Kafka topic; lost offsets are tolerated, not fatal.

    Needs the ``spark-sql-kafka-0-10`` package matching the Spark version on
    the classpath. ``startingOffsets`` applies to the first start only; a
    restarted query resumes from its checkpoint. ``min_partitions`` splits
    the offset range of a busy topic partition over several tasks (a topic
    with one partition otherwise feeds one task), and
    ``max_offsets_per_trigger`` caps the records in one micro-batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", str(fail_on_data_loss).lower())
    )
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def publish_message_files(messages: DataFrame, folder: str, *, mode: str = "append") -> None:
    """Write ``key``/``value`` messages to a message folder as Parquet.

    The write is a Spark job that commits atomically: when it returns every
    message is on storage, which is the flush of a producer.
    """
    messages.select("key", "value").write.mode(mode).parquet(folder)


def publish_kafka(messages: DataFrame, servers: str, topic: str = SENSOR_TOPIC, **options: str) -> None:
    """Publish ``key``/``value`` messages to a Kafka topic in one batch job.

    The Kafka sink partitions by key and the job ends only after every
    producer has flushed.
    """
    writer = (
        messages.select("key", "value").write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def publish_message_stream(
    messages: DataFrame, folder: str, checkpoint: str, *, trigger: str = "10 seconds", name: str | None = None
):
    """Continuously publish a stream of ``key``/``value`` messages to a message folder.

    Runs as an append-mode file sink with its own checkpoint, so every
    message lands exactly once even across restarts. Returns the running
    ``StreamingQuery``.
    """
    writer = (
        messages.select("key", "value").writeStream.outputMode("append").format("parquet")
        .option("path", folder).option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if trigger == "available-now":
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()


def publish_kafka_stream(
    messages: DataFrame, servers: str, checkpoint: str, topic: str = SENSOR_TOPIC, *, trigger: str = "10 seconds",
    **options: str,
):
    """Continuously publish a stream of ``key``/``value`` messages to a Kafka topic.

    With the trigger ``available-now`` it publishes what is there and stops.
    """
    writer = (
        messages.select("key", "value").writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers).option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    for k, v in options.items():
        writer = writer.option(k, v)
    if trigger == "available-now":
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()
