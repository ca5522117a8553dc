"""Windowed and keyed statistics over decoded sensor events.

Each function works on a streaming or a bounded DataFrame alike. Windows
are tumbling, half-open and aligned to the epoch; ``count`` counts every
record, averages skip nulls and are not rounded, empty windows give no row.
Aggregation is partial/final, so the hot sensor or department is combined
inside each task before the shuffle to the state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.calendar import epoch_day
from sentinela.functions.labels import canonical_risk
from sentinela.functions.numeric import percent_half_up
from sentinela.schemas import ALERT_LEVELS, RECORD_TIME, WINDOW_SIZE
from sentinela.streaming.decode import is_alert

COUNT = "total_eventos"


def with_watermark(events: DataFrame, delay: str | None, time_column: str = RECORD_TIME) -> DataFrame:
    """Declare allowed lateness on ``time_column``.

    In append and update mode it lets Spark close windows and evict their
    state; in complete mode late rows still count and nothing is evicted.
    """
    return events.withWatermark(time_column, delay) if delay else events


def _mean(column: str) -> Column:
    return F.avg(F.col(column).cast("double"))


def window_stats(
    events: DataFrame,
    keys: list[str],
    measures: dict[str, str],
    *,
    size: str = WINDOW_SIZE,
    time_column: str = RECORD_TIME,
    watermark: str | None = None,
) -> DataFrame:
    """Per tumbling window and key: record count and the mean of each measure.

    ``measures`` maps an output name to the column averaged as a double.
    """
    events = with_watermark(events, watermark, time_column)
    return events.groupBy(F.window(time_column, size).alias("window"), *keys).agg(
        F.count(F.lit(1)).alias(COUNT), *[_mean(col).alias(name) for name, col in measures.items()]
    )


def type_window(events: DataFrame, *, size: str = WINDOW_SIZE, watermark: str | None = None) -> DataFrame:
    """Per window and event type: events, mean temperature and mean humidity."""
    return window_stats(
        events,
        ["tipo_evento"],
        {"temp_promedio": "temperatura", "humedad_promedio": "humedad"},
        size=size,
        watermark=watermark,
    )


def department_window(events: DataFrame, *, size: str = WINDOW_SIZE, watermark: str | None = None) -> DataFrame:
    """Per window and department: events and mean temperature."""
    return window_stats(events, ["departamento"], {"temp_promedio": "temperatura"}, size=size, watermark=watermark)


def sensor_window(events: DataFrame, *, size: str = WINDOW_SIZE, watermark: str | None = None) -> DataFrame:
    """Per window and sensor: events, mean temperature and mean humidity."""
    return window_stats(
        events,
        ["sensor_id"],
        {"temp_promedio": "temperatura", "humedad_promedio": "humedad"},
        size=size,
        watermark=watermark,
    )


def alerts_by_department_window(
    alerts: DataFrame, *, size: str = WINDOW_SIZE, watermark: str | None = None
) -> DataFrame:
    """Per window, department and risk level: number of alert records."""
    alerts = with_watermark(alerts, watermark)
    return alerts.groupBy(F.window(RECORD_TIME, size).alias("window"), "departamento", "nivel_riesgo").agg(
        F.count(F.lit(1)).alias("total_alertas")
    )


def distinct_sensors_window(
    events: DataFrame, *, size: str = WINDOW_SIZE, lg_registers: int = 12, watermark: str | None = None
) -> DataFrame:
    """Per window: HyperLogLog estimate of distinct non-null sensors.

    The sketch lists its first sensors one by one, so windows of a few dozen,
    where one sensor is several percent, are all but exact and need little
    state; with 2 ** 12 registers large windows stay within about 2 percent.
    """
    events = with_watermark(events, watermark)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("sensor_id", lg_registers))
    return events.groupBy(F.window(RECORD_TIME, size).alias("window")).agg(F.coalesce(estimate, F.lit(0)).alias("SENSORES"))


def temperature_quantiles(
    events: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 1_000
) -> DataFrame:
    """Approximate temperature quantiles per department (Greenwald-Khanna sketches).

    The rank error is at most ``1 / accuracy`` of the group's non-null
    values; groups without any temperature give no row.
    """
    temp = F.col("temperatura").cast("double")
    probes = F.percentile_approx(temp, list(quantiles), accuracy)
    names = [f"p{round(q * 100)}" for q in quantiles]
    return (
        events.where(temp.isNotNull())
        .groupBy("departamento")
        .agg(probes.alias("_q"))
        .select("departamento", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    )


def alert_rate(events: DataFrame, keys: list[str], levels: list[str] = ALERT_LEVELS) -> DataFrame:
    """Per key: events, alerts and the alert percentage rounded half up."""
    return (
        events.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(COUNT), F.count_if(is_alert(levels)).alias("total_alertas"))
        .withColumn("PORCENTAJE", percent_half_up(F.col("total_alertas"), F.col(COUNT)))
    )


def daily_sensor_summary(events: DataFrame, levels: list[str] = ALERT_LEVELS) -> DataFrame:
    """Per UTC day of record time and sensor: events, alerts, min/mean/max temperature."""
    temp = F.col("temperatura").cast("double")
    return (
        events.withColumn("DIA", epoch_day(F.col(RECORD_TIME)))
        .groupBy("DIA", "sensor_id")
        .agg(
            F.count(F.lit(1)).alias(COUNT),
            F.count_if(is_alert(levels)).alias("total_alertas"),
            F.min(temp).alias("temp_min"),
            F.avg(temp).alias("temp_promedio"),
            F.max(temp).alias("temp_max"),
        )
    )


def latest_by_key(
    events: DataFrame, key: str, order: list[str], values: list[str]
) -> DataFrame:
    """The row with the greatest ``order`` tuple per non-null ``key``.

    A ``max`` over a struct compares fields left to right, so it is an
    ordinary streaming aggregate: its state holds one struct per key, and
    a late record can never replace a newer one.
    """
    latest = F.max(F.struct(*[F.col(c) for c in order + values])).alias("_latest")
    return events.where(F.col(key).isNotNull()).groupBy(key).agg(latest).select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in order + values]
    )


def sensor_faults(events: DataFrame, fault_value: float = -999.0) -> DataFrame:
    """Per sensor: events, fault-value and missing temperatures, missing humidity, fault share.

    A temperature is missing when the payload lacks it, sends null or sends
    text; ``PORCENTAJE_FALLA`` is the share of events with a faulty or
    missing temperature, rounded half up.
    """
    temp = F.col("temperatura")
    return (
        events.groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias(COUNT),
            F.count_if(temp == F.lit(fault_value)).alias("temp_falla"),
            F.count_if(temp.isNull()).alias("temp_ausente"),
            F.count_if(F.col("humedad").isNull()).alias("humedad_ausente"),
        )
        .withColumn(
            "PORCENTAJE_FALLA", percent_half_up(F.col("temp_falla") + F.col("temp_ausente"), F.col(COUNT))
        )
    )


def risk_spellings(events: DataFrame) -> DataFrame:
    """Per risk-level spelling as sent: events, the level it stands for, and whether it is canonical."""
    canonical = canonical_risk(F.col("nivel_riesgo"))
    return (
        events.groupBy("nivel_riesgo")
        .agg(F.count(F.lit(1)).alias(COUNT))
        .select(
            "nivel_riesgo",
            canonical.alias("nivel_canonico"),
            F.coalesce(F.col("nivel_riesgo") == canonical, F.lit(False)).alias("es_canonico"),
            COUNT,
        )
    )


def clock_skew(events: DataFrame, tolerance_seconds: float = 120.0) -> DataFrame:
    """Per sensor: how far record time runs ahead of the payload's own epoch time.

    ``DESFASE`` is record time minus payload time in seconds; events without
    a payload time are counted but not measured. ``FUERA_DE_TOLERANCIA``
    counts events whose gap exceeds ``tolerance_seconds`` either way.
    """
    gap = F.unix_micros(F.col(RECORD_TIME)) / F.lit(1_000_000.0) - F.col("timestamp")
    return (
        events.where(F.col("sensor_id").isNotNull())
        .withColumn("_gap", gap)
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias(COUNT),
            F.count("_gap").alias("con_hora"),
            F.avg("_gap").alias("DESFASE_MEDIO"),
            F.max(F.abs("_gap")).alias("DESFASE_MAX"),
            F.count_if(F.abs("_gap") > F.lit(float(tolerance_seconds))).alias("FUERA_DE_TOLERANCIA"),
        )
    )
