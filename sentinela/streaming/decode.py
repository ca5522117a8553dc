"""Decoding and validation of sensor messages; the same code serves streams and tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentinela.functions.payloads import encode_key, encode_payload, parse_payload, payload_object
from sentinela.schemas import ALERT_LEVELS, EVENT_FIELDS, EVENT_KEY, RECORD_TIME


def decode_messages(messages: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Key as text, record time, and the twelve payload fields, one row per record.

    Malformed payloads keep their row with every payload field null.
    ``keep`` carries envelope columns such as ``partition`` and ``offset``
    after the record time.
    """
    # A filter on a field is not pushed below explode, so each record's JSON is read a single time.
    parsed = messages.select(
        F.col("key").cast("string").alias(EVENT_KEY),
        F.col("timestamp").alias(RECORD_TIME),
        *[F.col(c) for c in keep],
        F.explode(F.array(parse_payload(F.col("value").cast("string")))).alias("_parsed"),
    )
    payload = payload_object(F.col("_parsed"))
    return parsed.select(EVENT_KEY, RECORD_TIME, *keep, *[payload[c].alias(c) for c in EVENT_FIELDS])


def encode_events(events: DataFrame, key: str = "tipo_evento", fields: list[str] = EVENT_FIELDS) -> DataFrame:
    """Keyed JSON messages: ``key`` bytes (null when empty) and a JSON object of ``fields``."""
    return events.select(encode_key(key).alias("key"), encode_payload(fields).alias("value"))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Records whose value is null, empty, not UTF-8 or not a single JSON object."""
    parsed = messages.select("*", F.explode(F.array(parse_payload(F.col("value").cast("string")))).alias("_parsed"))
    return parsed.where(payload_object(F.col("_parsed")).isNull()).select("partition", "offset", "key", "value", "timestamp")


def key_payload_mismatch(decoded: DataFrame) -> DataFrame:
    """Records whose key differs from the payload's event type (two nulls are equal)."""
    return decoded.where(~F.col(EVENT_KEY).eqNullSafe(F.col("tipo_evento"))).select(
        "partition", "offset", EVENT_KEY, "tipo_evento"
    )


def risk_alerts(events: DataFrame, levels: list[str] = ALERT_LEVELS) -> DataFrame:
    """Events whose risk level is exactly one of ``levels``; stateless."""
    return events.where(F.col("nivel_riesgo").isin(levels))


def is_alert(levels: list[str] = ALERT_LEVELS):
    """Column: true when the event's risk level is exactly one of ``levels``."""
    return F.coalesce(F.col("nivel_riesgo").isin(levels), F.lit(False))


def drop_redeliveries(
    messages: DataFrame,
    keys: tuple[str, ...] = ("key", "value", "timestamp"),
    *,
    salt_buckets: int = 16,
    record_id: tuple[str, ...] = ("partition", "offset"),
) -> DataFrame:
    """Keep one record per (key, value, record time) over the whole stream.

    Copies of one record all hash to the same task, so a record redelivered
    very many times would load a single task. The first pass deduplicates
    within ``salt_buckets`` buckets drawn from the record id, spreading the
    copies over that many tasks; the second pass sees at most one copy per
    bucket. Both passes keep state for every distinct record (two nulls
    compare equal), as exact deduplication over an unbounded stream must; the
    state holds a SHA-256 digest in place of the payload.
    """
    columns = messages.columns
    by = ["_digest" if k == "value" else k for k in keys]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in record_id]), F.lit(salt_buckets))
    marked = messages.withColumns({"_salt": salt, "_digest": F.sha2("value", 256)})
    return marked.dropDuplicates([*by, "_salt"]).dropDuplicates(by).select(columns)
