"""Options handed to the Kafka source and sinks, recorded by stand-ins; no broker is needed."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from sentinela.sources.messages import publish_kafka, publish_kafka_stream, stream_kafka


class Recorder:
    """Stands in for a Spark reader or writer: notes its options and returns itself from every call."""

    def __init__(self):
        self.options, self.calls = {}, {}

    def option(self, key, value):
        self.options[key] = value
        return self

    def __getattr__(self, name):
        def call(*args, **kwargs):
            self.calls[name] = args or kwargs
            return self

        return call


def stand_in_messages(writer: Recorder) -> SimpleNamespace:
    def select(*columns):
        assert columns == ("key", "value")
        return SimpleNamespace(write=writer, writeStream=writer)

    return SimpleNamespace(select=select)


def test_source_starts_at_the_latest_offset_and_tolerates_lost_ones():
    reader = Recorder()
    stream_kafka(SimpleNamespace(readStream=reader), "broker:9092", "sensors")
    assert reader.calls["format"] == ("kafka",) and "load" in reader.calls
    assert reader.options == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "sensors", "startingOffsets": "latest", "failOnDataLoss": "false",
    }


def test_source_passes_pacing_and_other_options():
    reader = Recorder()
    stream_kafka(
        SimpleNamespace(readStream=reader), "broker:9092", starting_offsets="earliest", fail_on_data_loss=True,
        min_partitions=12, max_offsets_per_trigger=5000, includeHeaders="true",
    )
    assert reader.options["startingOffsets"] == "earliest" and reader.options["failOnDataLoss"] == "true"
    assert reader.options["minPartitions"] == 12 and reader.options["maxOffsetsPerTrigger"] == 5000
    assert reader.options["includeHeaders"] == "true"


def test_batch_sink():
    writer = Recorder()
    publish_kafka(stand_in_messages(writer), "broker:9092", "sensors", **{"kafka.acks": "all"})
    assert writer.calls["format"] == ("kafka",) and "save" in writer.calls
    assert writer.options == {"kafka.bootstrap.servers": "broker:9092", "topic": "sensors", "kafka.acks": "all"}


@pytest.mark.parametrize(
    "trigger, passed", [("10 seconds", {"processingTime": "10 seconds"}), ("available-now", {"availableNow": True})]
)
def test_stream_sink(trigger, passed):
    writer = Recorder()
    publish_kafka_stream(stand_in_messages(writer), "broker:9092", "/checkpoints/publish", "sensors", trigger=trigger)
    assert writer.calls["trigger"] == passed and "start" in writer.calls
    assert writer.options == {
        "kafka.bootstrap.servers": "broker:9092", "topic": "sensors", "checkpointLocation": "/checkpoints/publish",
    }
