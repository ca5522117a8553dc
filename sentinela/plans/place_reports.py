"""Reports that join thefts and sensor events by place, each ``(spark, folder) -> DataFrame``.

Places match when department and municipality match, ignoring case, accents and
surrounding white space.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.functions.calendar import local_hour, local_moment
from sentinela.functions.labels import place_name
from sentinela.operators.coverage import choose_sites
from sentinela.operators.forecast import daily_forecast
from sentinela.operators.nearest import nearest_in_time
from sentinela.operators.places import PLACE, sensor_coverage, standardize_places, theft_history, theft_rates, thefts_by_block, with_place
from sentinela.operators.surges import surge_periods
from sentinela.plans.incident_reports import cleaned_incidents
from sentinela.plans.sensor_reports import decoded_stream, replay_append
from sentinela.schemas import RECORD_TIME
from sentinela.sources.incidents import read_incidents
from sentinela.sources.messages import read_messages
from sentinela.sources.tables import read_table
from sentinela.streaming.confirm import confirmed_alerts
from sentinela.streaming.decode import decode_messages, risk_alerts
from sentinela.workspace import new_folder

THEFT_EVENT = "HURTO_PERSONA"


def theft_sensor_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Each theft reported while the sensors ran, with the nearest theft event a sensor in its place recorded.

    Shows which reports have evidence, and how soon sensors notice a theft.
    ``DESFASE_SEGUNDOS`` is negative when the sensor was first.
    """
    messages = read_messages(spark, folder)
    first, last = messages.agg(F.min("timestamp"), F.max("timestamp")).first()
    moment = local_moment(F.col("FECHA"), F.col("HORA_HECHO"))
    thefts = cleaned_incidents(spark, folder).select("DEPARTAMENTO", "MUNICIPIO", moment.alias("MOMENTO"))
    thefts = thefts.where(F.col("MOMENTO").between(F.lit(first), F.lit(last)))
    events = decode_messages(messages).where((F.col("tipo_evento") == THEFT_EVENT) & F.col("sensor_id").isNotNull())
    # The match reads both sides several times; stored, the few rows that count are cleaned and decoded once.
    stored = new_folder(spark, "theft_sensor_evidence")
    thefts.write.parquet(f"{stored}/thefts")
    events.select("sensor_id", RECORD_TIME, "departamento", "municipio").write.parquet(f"{stored}/events")
    matched = nearest_in_time(
        with_place(spark.read.parquet(f"{stored}/thefts"), "DEPARTAMENTO", "MUNICIPIO"),
        with_place(spark.read.parquet(f"{stored}/events"), "departamento", "municipio"),
        keys=["_department", "_municipality"], row_time="MOMENTO", event_time=RECORD_TIME, payload=["sensor_id"],
    )
    gap = F.unix_micros(f"nearest.{RECORD_TIME}") - F.unix_micros("MOMENTO")
    return matched.select(
        "DEPARTAMENTO", "MUNICIPIO", "MOMENTO", "nearest.sensor_id", f"nearest.{RECORD_TIME}",
        (gap / F.lit(1_000_000.0)).alias("DESFASE_SEGUNDOS"),
    )


def sensor_coverage_by_municipality(spark: SparkSession, folder: str) -> DataFrame:
    """Thefts, sensors and thefts per sensor of every municipality, to decide where sensors are needed."""
    return sensor_coverage(cleaned_incidents(spark, folder), decode_messages(read_messages(spark, folder)))


def stream_alert_theft_history(spark: SparkSession, folder: str) -> DataFrame:
    """High-risk alerts, as they arrive, with the theft history of their municipality.

    The history is aggregated and written once, so a micro-batch only reads one
    row per place; alerts pass on in append mode.
    """
    table = new_folder(spark, "theft_history")
    theft_history(cleaned_incidents(spark, folder)).write.parquet(table)
    history = spark.read.parquet(table)
    alerts = with_place(risk_alerts(decoded_stream(spark, folder)), "departamento", "municipio")
    at_hour = F.try_element_at("_by_hour", local_hour(F.col(RECORD_TIME)))
    ranked = alerts.join(history, ["_department", "_municipality"], "left").select(
        RECORD_TIME, "sensor_id", "departamento", "municipio", "tipo_evento", "nivel_riesgo",
        F.coalesce("INCIDENTES", F.lit(0)).alias("INCIDENTES"),
        F.coalesce(at_hour, F.lit(0)).alias("INCIDENTES_HORA"),
        "ARMA_FRECUENTE",
    )
    return replay_append(spark, "stream_alert_theft_history", ranked)


def standardize_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Raw incidents with every department and municipality in its prevailing spelling."""
    return standardize_places(read_incidents(spark, folder))


def incident_forecast(
    spark: SparkSession, folder: str, first_day: date = date(2024, 12, 1), horizon_days: int = 28
) -> DataFrame:
    """Expected thefts per department and day of the coming four weeks, next to what was reported so far.

    For planning patrols; ``TOTAL`` lets a forecast of the past be judged.
    """
    named = cleaned_incidents(spark, folder).select(place_name(F.col("DEPARTAMENTO")).alias("DEPARTAMENTO"), "FECHA")
    forecast = daily_forecast(named, "DEPARTAMENTO", "FECHA", first_day=first_day, horizon_days=horizon_days)
    ahead = F.col("FECHA").between(F.lit(first_day), F.lit(first_day + timedelta(days=horizon_days - 1)))
    counted = named.where(ahead).groupBy("DEPARTAMENTO", "FECHA").agg(F.count(F.lit(1)).alias("TOTAL"))
    return forecast.join(counted, ["DEPARTAMENTO", "FECHA"], "left").withColumn("TOTAL", F.coalesce("TOTAL", F.lit(0)))


def theft_rates_by_population(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Thefts of a year per 100,000 residents of every municipality, so that large and small ones compare."""
    thefts = cleaned_incidents(spark, folder).where(F.col("ANIO") == year)
    return theft_rates(thefts, read_table(spark, folder, "census_blocks"))


def sensor_site_plan(spark: SparkSession, folder: str, sites: int = 20, reach_m: float = 500.0) -> DataFrame:
    """Blocks on which new sensors bring the most thefts within reach, best first, to extend the network.

    A municipality's thefts are spread over its blocks by residents; those
    within reach of a sensor's events, or of an earlier site, do not count again.
    """
    census = read_table(spark, folder, "census_blocks")
    blocks = thefts_by_block(census, theft_rates_by_population(spark, folder)).where("LATITUD <> 0 or LONGITUD <> 0")
    seen = decode_messages(read_messages(spark, folder)).select(F.col("latitud").alias("LATITUD"), F.col("longitud").alias("LONGITUD"))
    chosen = choose_sites(
        blocks, seen, key="MANZANA_ID", weight="HURTOS", latitude="LATITUD", longitude="LONGITUD", reach_m=reach_m, sites=sites
    )
    plan = spark.createDataFrame(
        [(order, row["MANZANA_ID"], row["_gain"]) for order, row in enumerate(chosen, 1)],
        "ORDEN int, MANZANA_ID bigint, HURTOS_NUEVOS double",
    )
    located = census.where(F.col("MANZANA_ID").isin([row["MANZANA_ID"] for row in chosen])).select("MANZANA_ID", "LATITUD", "LONGITUD")
    return plan.join(located, "MANZANA_ID").select("ORDEN", "MANZANA_ID", "LATITUD", "LONGITUD", "HURTOS_NUEVOS").orderBy("ORDEN")


def theft_surge_periods(
    spark: SparkSession, folder: str, first_day: date = date(2023, 1, 1), last_day: date = date(2024, 12, 31)
) -> DataFrame:
    """The days, four weeks at most, in which each municipality's thefts rose most above its usual share."""
    named = cleaned_incidents(spark, folder).select(*[place_name(F.col(c)).alias(c) for c in PLACE], "FECHA")
    return surge_periods(named, PLACE, "FECHA", first_day=first_day, last_day=last_day)


def stream_confirmed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """High-risk alerts, as they arrive, with how many other sensors there just reported the same."""
    alerts = confirmed_alerts(risk_alerts(decoded_stream(spark, folder)))
    return replay_append(spark, "stream_confirmed_alerts", alerts)
