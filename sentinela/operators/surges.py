"""The period in which a place's incidents rose most unusually, by a scan statistic.

The score compares a period's incidents with what the place's share of all
incidents on the same days would give, so seasons and long weekends that all
places share do not count as surges.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def strongest_periods(counts: np.ndarray, overall: np.ndarray, longest: int) -> tuple[np.ndarray, ...]:
    """Per row of daily ``counts``: first day, last day, incidents, expected incidents and score of its best period.

    ``overall`` has the incidents of all places per day. Ties go to the earliest
    first day, then the earliest last day.
    """
    rows, days = counts.shape
    sums = np.hstack([np.zeros((rows, 1)), counts.cumsum(1)])
    all_sums = np.r_[0, overall.cumsum()]
    total, everything = sums[:, -1:], all_sums[-1]
    best = np.full(rows, -1.0)
    start, end, inside, expected = (np.zeros(rows, kind) for kind in (int, int, float, float))
    for length in range(1, min(longest, days) + 1):
        c = sums[:, length:] - sums[:, :-length]
        e = total * (all_sums[length:] - all_sums[:-length]) / everything
        with np.errstate(divide="ignore", invalid="ignore"):
            score = np.where(c > 0, c * np.log(c / e), 0) + np.where(total > c, (total - c) * np.log((total - c) / (total - e)), 0)
        score = np.where(c > e, score, 0.0)
        at = score.argmax(1)  # the earliest of equal ones
        top = score[np.arange(rows), at]
        better = (top > best) | ((top == best) & (at < start))
        best, start, end = np.where(better, top, best), np.where(better, at, start), np.where(better, at + length - 1, end)
        inside = np.where(better, c[np.arange(rows), at], inside)
        expected = np.where(better, e[np.arange(rows), at], expected)
    return start, end, inside, expected, best


def surge_periods(rows: DataFrame, keys: list[str], day: str, *, first_day: date, last_day: date, longest: int = 28) -> DataFrame:
    """Per group: ``DESDE``, ``HASTA``, ``INCIDENTES``, ``ESPERADOS`` and ``PUNTAJE`` of its strongest period.

    Periods are all runs of 1 to ``longest`` days between the two days. Rows are
    counted per group and day first; a group then is one row of at most one number
    a day. Rows outside the days, or without one, take no part.
    """
    days = (last_day - first_day).days + 1
    daily = rows.where(F.col(day).between(F.lit(first_day), F.lit(last_day))).groupBy(
        *keys, F.date_diff(day, F.lit(first_day)).alias("_day")
    ).agg(F.count(F.lit(1)).alias("_n"))
    overall = np.zeros(days)
    for r in daily.groupBy("_day").agg(F.sum("_n").alias("_n")).collect():  # one number for each day
        overall[r["_day"]] = r["_n"]
    series = daily.groupBy(*keys).agg(F.collect_list(F.struct("_day", "_n")).alias("_series"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                listed = part.column("_series")
                owner = np.repeat(np.arange(len(part)), np.diff(listed.offsets.to_numpy()))
                flat = listed.flatten()
                counts = np.zeros((len(part), days))
                counts[owner, flat.field("_day").to_numpy()] = flat.field("_n").to_numpy()
                start, end, inside, expected, best = strongest_periods(counts, overall, longest)
                dates = [pa.array([first_day + timedelta(days=int(d)) for d in at], pa.date32()) for at in (start, end)]
                numbers = [pa.array(inside.astype(np.int64)), pa.array(expected), pa.array(best)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(k) for k in keys), *dates, *numbers], [*keys, "DESDE", "HASTA", "INCIDENTES", "ESPERADOS", "PUNTAJE"]
                )

    names = ", ".join(f"`{k}` {series.schema[k].dataType.simpleString()}" for k in keys)
    return series.mapInArrow(find, f"{names}, DESDE date, HASTA date, INCIDENTES long, ESPERADOS double, PUNTAJE double")
