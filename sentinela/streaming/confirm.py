"""Confirmation of alerts by other sensors, as the alerts arrive.

A stream cannot join itself without waiting for later records, so the recent
alerts of each place and event type are kept as state, and every new alert is
compared with them at once.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sentinela.operators.places import with_place
from sentinela.schemas import RECORD_TIME

ALERT_FIELDS = {
    RECORD_TIME: "timestamp", "sensor_id": "int", "departamento": "string", "municipio": "string", "tipo_evento": "string", "nivel_riesgo": "string",
}


def others_before(times: np.ndarray, sensors: np.ndarray, span: int) -> np.ndarray:
    """For each alert, how many other sensors have one at most ``span`` older and not newer."""
    order = np.argsort(times, kind="stable")
    last_equal = np.searchsorted(times[order], times[order], "right")
    recent: deque[int] = deque()
    seen: Counter[int] = Counter()
    found, upto = np.zeros(len(times), np.int64), 0
    for i, end in zip(order, last_equal):
        for later in order[upto:end]:
            recent.append(later)
            seen[sensors[later]] += 1
        upto = max(upto, end)
        while times[recent[0]] < times[i] - span:
            gone = sensors[recent.popleft()]
            seen[gone] -= 1
            if not seen[gone]:
                del seen[gone]
        found[i] = len(seen) - 1
    return found


def confirmed_alerts(alerts: DataFrame, *, minutes: int = 5, lateness_minutes: int = 2, name: str = "SENSORES_APOYO") -> DataFrame:
    """Streaming ``alerts`` with the number of other sensors that reported the same in the last ``minutes``.

    The same is an alert of equal ``tipo_evento`` in the same place. Every alert
    passes once, at once and however late. Alerts that lack a sensor, type or
    place confirm nothing and get 0. State holds the alerts of the last ``minutes`` and
    ``lateness_minutes`` before the newest one of each place and type, so it does not grow with time.
    """
    span, kept = minutes * 60_000_000, (minutes + lateness_minutes) * 60_000_000
    placed = with_place(alerts, "departamento", "municipio")
    keys = ["_department", "_municipality", "tipo_evento"]
    incomplete = F.col("sensor_id").isNull() | F.greatest(*[F.col(k).isNull() for k in keys])
    # alerts that match nothing need no common state, so they spread over many groups
    spread = F.when(incomplete, 1 + F.pmod(F.xxhash64(RECORD_TIME, "sensor_id"), F.lit(64))).otherwise(0)
    timed = placed.select(*ALERT_FIELDS, *keys[:2], spread.alias("_spread"), F.unix_micros(RECORD_TIME).alias("_at"))

    def confirm(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(parts), ignore_index=True)
        if key[-1]:
            yield new[list(ALERT_FIELDS)].assign(**{name: 0})
            return
        times, sensors = new["_at"].to_numpy(np.int64), new["sensor_id"].to_numpy(np.int64)
        if state.exists:
            old_times, old_sensors = state.get
            times, sensors = np.r_[old_times, times].astype(np.int64), np.r_[old_sensors, sensors].astype(np.int64)
        found = others_before(times, sensors, span)[len(times) - len(new) :]
        yield new[list(ALERT_FIELDS)].assign(**{name: found})
        recent = times >= times.max() - kept
        state.update((times[recent].tolist(), sensors[recent].tolist()))

    output = ", ".join(f"{c} {kind}" for c, kind in ALERT_FIELDS.items()) + f", {name} long"
    return timed.groupBy(*keys, "_spread").applyInPandasWithState(
        confirm, output, "times array<long>, sensors array<long>", "append", GroupStateTimeout.NoTimeout
    )
