"""Column expressions that encode and decode keyed JSON sensor messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.schemas import EVENT_SCHEMA

# Closes the array that wraps a payload for parsing; see parse_payload.
_END_FIELD = "_end"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(text: Column, schema: T.StructType = EVENT_SCHEMA) -> Column:
    """What the parser makes of ``text``, for ``payload_object`` to judge.

    The text is parsed as the first of two elements of an array whose second
    one is known. Truncated text, arrays, numbers, ``null`` and anything before
    or after the object change that shape.
    """
    closed = T.StructType([*schema.fields, T.StructField(_END_FIELD, T.BooleanType())])
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_FIELD}":true}}]'))
    return F.struct(
        F.is_valid_utf8(text).alias("is_text"), F.from_json(wrapped, T.ArrayType(closed), _STRICT).alias("elements")
    )


def payload_object(parsed: Column) -> Column:
    """Struct of the payload's fields, or null unless it was UTF-8 holding exactly one JSON object.

    A field takes the member of exactly its name; a missing member, JSON null or
    a value of the wrong type gives null for that field only.
    """
    elements = parsed["elements"]
    one = parsed["is_text"] & (F.size(elements) == 2) & F.get(elements, F.lit(1))[_END_FIELD]
    return F.when(one, F.get(elements, F.lit(0)))


def encode_payload(fields: list[str]) -> Column:
    """UTF-8 JSON object bytes holding ``fields``, nulls written as JSON null."""
    body = F.to_json(F.struct(*[F.col(c) for c in fields]), {"ignoreNullFields": "false"})
    return body.cast("binary")


def encode_key(column: str) -> Column:
    """Message key: UTF-8 bytes of the column, null when it is null or empty."""
    return F.nullif(F.col(column), F.lit("")).cast("binary")
