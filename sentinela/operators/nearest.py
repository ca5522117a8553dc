"""Join each row with the event of its group that is nearest in time, before or after.

A join on the group alone would pair every row with every event of a busy
place. Here rows and events lie on one time line per group, cut into ranges:
inside a range a running maximum finds the last event so far and a running
minimum the next one, and one summary row per range hands on what lies beyond
it. So no task holds a whole group and no pairs are built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_in_time(
    rows: DataFrame,
    events: DataFrame,
    *,
    keys: list[str],
    row_time: str,
    event_time: str,
    payload: list[str],
    name: str = "nearest",
    range_seconds: int = 3_600,
) -> DataFrame:
    """``rows`` with a struct ``name`` of the nearest event: its ``event_time`` and ``payload``.

    Events count for rows with equal ``keys``, at any distance. Of two equally
    near ones the earlier is taken, and of several at one time the one with the
    smallest ``payload``. The struct is null without an event in the group and for rows whose
    key or time is null. Every row is kept, repeats included. ``range_seconds``
    divides the work only.
    """
    seen = (
        _timed(events, keys, event_time)
        .groupBy(*keys, "_at")
        .agg(F.min(F.struct(*payload)).alias("_payload"))
        .select(*keys, "_at", F.struct("_at", "_payload").alias("_event"))
    )
    # many rows may share a group and time, so each such pair is looked up once
    asked = _timed(rows, keys, row_time).select(*keys, "_at").distinct()
    line = seen.unionByName(asked, allowMissingColumns=True).withColumn(
        "_range", F.floor(F.col("_at") / F.lit(range_seconds * 1_000_000))
    )

    so_far = (Window.unboundedPreceding, Window.currentRow)
    beyond = (Window.unboundedPreceding, -1)
    group, part = Window.partitionBy(*keys), Window.partitionBy(*keys, "_range")
    summary = line.groupBy(*keys, "_range").agg(F.min("_event").alias("_first"), F.max("_event").alias("_last"))
    carried = summary.select(
        *keys,
        "_range",
        F.max("_last").over(group.orderBy("_range").rowsBetween(*beyond)).alias("_last_before"),
        F.min("_first").over(group.orderBy(F.desc("_range")).rowsBetween(*beyond)).alias("_first_after"),
    )
    around = line.withColumns(
        {
            "_last": F.max("_event").over(part.orderBy("_at").rangeBetween(*so_far)),
            "_next": F.min("_event").over(part.orderBy(F.desc("_at")).rangeBetween(*so_far)),
        }
    ).where(F.col("_event").isNull())
    last, following = F.coalesce("_last", "_last_before"), F.coalesce("_next", "_first_after")
    wait, gone = following["_at"] - F.col("_at"), F.col("_at") - last["_at"]
    found = around.join(carried, [*keys, "_range"]).select(
        *keys, "_at", F.when(following.isNull() | (gone <= wait), last).otherwise(following).alias("_event")
    )

    event = F.when(
        F.col("_event").isNotNull(),
        F.struct(F.timestamp_micros("_event._at").alias(event_time), *[F.col(f"_event._payload.{c}").alias(c) for c in payload]),
    )
    timed = rows.withColumn("_at", F.unix_micros(row_time))
    return timed.join(found, [*keys, "_at"], "left").select(*[F.col(c) for c in rows.columns], event.alias(name))


def _timed(df: DataFrame, keys: list[str], time: str) -> DataFrame:
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, time]])
    return df.where(known).withColumn("_at", F.unix_micros(time))
