"""Order-dependent checks over a message log, split so no task holds a whole partition.

A topic partition can carry a large share of all records (a single-partition
topic carries all of them), so a window over the whole partition would put
every record in one task. Offsets are cut into fixed-size chunks instead:
each chunk is ordered in its own task, and the running maximum carried in
from earlier chunks comes from a small per-chunk summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.functions.numeric import percent_half_up

# Offsets per chunk: the most rows one task sorts for the running maximum.
DEFAULT_CHUNK = 1 << 20


def lag_behind_newest(
    messages: DataFrame,
    *,
    chunk_size: int = DEFAULT_CHUNK,
    group: tuple[str, ...] = ("topic", "partition"),
    order: str = "offset",
    time_column: str = "timestamp",
    lag_name: str = "RETRASO_SEGUNDOS",
) -> DataFrame:
    """Every record with how far (in seconds) it trails the newest earlier record of its partition.

    For each record, M is the greatest ``time_column`` among records of the
    same ``group`` with a smaller ``order`` value, and the lag is M - time
    (negative when the record is the newest so far, null for the first
    record of a partition). Exact, with work split into chunks of
    ``chunk_size`` offsets.
    """
    keys = list(group)
    base = messages.select(*keys, order, time_column).withColumn(
        "_chunk", F.floor(F.col(order) / F.lit(chunk_size)).cast("long")
    )
    before = Window.unboundedPreceding
    # Greatest time of all earlier chunks, from one summary row per chunk.
    summary = base.groupBy(*keys, "_chunk").agg(F.max(time_column).alias("_chunk_max"))
    carried = summary.select(
        *keys,
        "_chunk",
        F.max("_chunk_max").over(Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(before, -1)).alias("_carried"),
    )
    # Greatest time of the earlier records of the same chunk.
    within = base.withColumn(
        "_within",
        F.max(time_column).over(Window.partitionBy(*keys, "_chunk").orderBy(order).rowsBetween(before, -1)),
    )
    newest = F.greatest(F.col("_within"), F.col("_carried"))
    lag = (F.unix_micros(newest) - F.unix_micros(F.col(time_column))) / F.lit(1_000_000.0)
    return within.join(carried, [*keys, "_chunk"], "left").select(*keys, order, time_column, lag.alias(lag_name))


def late_records(
    messages: DataFrame,
    delay_seconds: float = 120.0,
    *,
    chunk_size: int = DEFAULT_CHUNK,
    lag_name: str = "RETRASO_SEGUNDOS",
) -> DataFrame:
    """Records more than ``delay_seconds`` behind the newest earlier record of their partition.

    The first record of a partition is never late.
    """
    lagged = lag_behind_newest(messages, chunk_size=chunk_size, lag_name=lag_name)
    return lagged.where(F.col(lag_name) > F.lit(float(delay_seconds))).select(
        "partition", "offset", "timestamp", lag_name
    )


def late_rate(
    messages: DataFrame,
    delay_seconds: float = 120.0,
    *,
    size: str = "1 hour",
    chunk_size: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Per topic partition and record-time window: records, late records and their share.

    Tells how much data a watermark of ``delay_seconds`` would drop, hour by
    hour, to tune the delay.
    """
    lagged = lag_behind_newest(messages, chunk_size=chunk_size, lag_name="_lag")
    late = F.coalesce(F.col("_lag") > F.lit(float(delay_seconds)), F.lit(False))
    return (
        lagged.groupBy("topic", "partition", F.window("timestamp", size).alias("window"))
        .agg(F.count(F.lit(1)).alias("REGISTROS"), F.count_if(late).alias("TARDIOS"))
        .withColumn("PORCENTAJE", percent_half_up(F.col("TARDIOS"), F.col("REGISTROS")))
    )


def activity_bursts(
    events: DataFrame,
    key: str,
    time_column: str,
    gap_seconds: int,
    counts: dict[str, Column] | None = None,
    *,
    start: str = "INICIO",
    end: str = "FIN",
    total: str = "TOTAL",
) -> DataFrame:
    """Maximal runs of a key's events no more than ``gap_seconds`` apart, one row per run.

    Events are first combined into one row per key and minute (partial
    aggregation, so a hot key is reduced map-side). Two events of the same
    minute are less than a minute apart, so a run never breaks inside a
    minute when the gap is at least 60 seconds; runs are then found by
    ordering at most one row per key and minute, a number bounded by the time
    span rather than by the data volume. ``counts`` adds, per run, the
    number of events meeting each condition.
    """
    if gap_seconds < 60:
        raise ValueError("gap_seconds must be at least 60 for minute pre-aggregation to be exact")
    counts = counts or {}
    ts = F.col(time_column)
    minute = F.floor(F.unix_micros(ts) / F.lit(60_000_000)).cast("long")
    buckets = events.where(F.col(key).isNotNull() & ts.isNotNull()).groupBy(key, minute.alias("_minute")).agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(cond).alias(f"_c_{name}") for name, cond in counts.items()],
    )
    ordered = Window.partitionBy(key).orderBy("_minute")
    gap = F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(ordered))
    starts = buckets.withColumn("_new", F.when(gap.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(key, "_run").agg(
        F.min("_first").alias(start),
        F.max("_last").alias(end),
        F.sum("_n").alias(total),
        *[F.sum(f"_c_{name}").alias(name) for name in counts],
    ).drop("_run")


def silences(
    events: DataFrame, key: str, time_column: str, gap_seconds: int, *, since: str = "DESDE", until: str = "HASTA"
) -> DataFrame:
    """Stretches longer than ``gap_seconds`` with no event of a key: last event before, first after, minutes.

    A key that is still silent at the newest event of all has a null end, and
    minutes up to that event. Built on ``activity_bursts``: consecutive runs of
    a key are more than the gap apart, so each pair of neighbours is one
    silence. The ordering runs over runs, never over raw events.
    """
    runs = activity_bursts(events, key, time_column, gap_seconds, start="_inicio", end="_fin", total="_n")
    next_start = F.lead("_inicio").over(Window.partitionBy(key).orderBy("_inicio"))
    silent = runs.select(key, F.col("_fin").alias(since), next_start.alias(until))
    newest = events.select(F.max(time_column)).scalar()
    length = F.unix_micros(F.coalesce(until, newest)) - F.unix_micros(since)
    return silent.withColumn("MINUTOS", length / F.lit(60_000_000.0)).where(F.col("MINUTOS") > gap_seconds / 60)
