"""Readers and writers for incident tables, CSV extracts and message transports."""

from sentinela.sources.incidents import bind_incident_columns, read_incident_csv, read_incidents
from sentinela.sources.messages import (
    publish_kafka,
    publish_kafka_stream,
    publish_message_files,
    publish_message_stream,
    read_messages,
    stream_kafka,
    stream_message_files,
)
from sentinela.sources.tables import read_table, table_path

__all__ = [
    "bind_incident_columns",
    "publish_kafka",
    "publish_kafka_stream",
    "publish_message_files",
    "publish_message_stream",
    "read_incident_csv",
    "read_incidents",
    "read_messages",
    "read_table",
    "stream_kafka",
    "stream_message_files",
    "table_path",
]
