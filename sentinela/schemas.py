"""Schemas, labels and thresholds shared by the batch and streaming jobs.

Column names and category labels are Spanish because that is how the
published incident extract and the sensor topic name them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine columns of the published incident extract, in publication order.
INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("DEPARTAMENTO", T.StringType()),
        T.StructField("MUNICIPIO", T.StringType()),
        T.StructField("FECHA_HECHO", T.StringType()),
        T.StructField("HORA_HECHO", T.StringType()),
        T.StructField("GENERO", T.StringType()),
        T.StructField("GRUPO_ETARIO", T.StringType()),
        T.StructField("ARMA_MEDIO", T.StringType()),
        T.StructField("ZONA", T.StringType()),
        T.StructField("CANTIDAD", T.IntegerType()),
    ]
)
INCIDENT_COLUMNS = [f.name for f in INCIDENT_SCHEMA.fields]

# Columns whose null value makes an incident unusable; cleaning drops such rows.
REQUIRED_COLUMNS = ["DEPARTAMENTO", "MUNICIPIO", "GENERO"]

# Label that replaces a missing department or gender when rows are kept.
MISSING_LABEL = "NO ESPECIFICADO"
FILLED_COLUMNS = ["DEPARTAMENTO", "GENERO"]

# Date layout of FECHA_HECHO and the derived columns added by cleaning.
DATE_PATTERN = "yyyy-MM-dd"
DERIVED_COLUMNS = ["FECHA", "ANIO", "MES", "DIA_SEMANA", "HORA_INT", "FRANJA_HORARIA"]
CLEANED_COLUMNS = INCIDENT_COLUMNS + DERIVED_COLUMNS

# Local time of incidents and sensors, in hours from UTC; there is no summer time.
UTC_OFFSET_HOURS = -5

# Time bands of the day as (label, first hour, first hour after the band).
# Any other hour, unknown hours included, falls in the early-hours band.
TIME_BANDS = [("MAÑANA", 6, 12), ("TARDE", 12, 18), ("NOCHE", 18, 22)]
EARLY_HOURS_BAND = "MADRUGADA"
# Order of the bands through the day, for charts.
TIME_BAND_ORDER = ["MADRUGADA", "MAÑANA", "TARDE", "NOCHE"]

# Weekday names by Spark's dayofweek number (Sunday = 1); opt-in labels.
WEEKDAY_NAMES = {
    1: "DOMINGO",
    2: "LUNES",
    3: "MARTES",
    4: "MIÉRCOLES",
    5: "JUEVES",
    6: "VIERNES",
    7: "SÁBADO",
}

# Text searched for by the municipality search report.
CAPITAL_SEARCH_TEXT = "BOGOTÁ"

# Payload of one sensor event, as published on the sensor topic.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("sensor_id", T.IntegerType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("departamento", T.StringType()),
        T.StructField("municipio", T.StringType()),
        T.StructField("tipo_evento", T.StringType()),
        T.StructField("zona", T.StringType()),
        T.StructField("latitud", T.FloatType()),
        T.StructField("longitud", T.FloatType()),
        T.StructField("nivel_riesgo", T.StringType()),
        T.StructField("temperatura", T.FloatType()),
        T.StructField("humedad", T.FloatType()),
    ]
)
EVENT_FIELDS = [f.name for f in EVENT_SCHEMA.fields]

# Envelope columns kept next to the payload after decoding.
EVENT_KEY = "event_key"
RECORD_TIME = "kafka_timestamp"
DECODED_COLUMNS = [EVENT_KEY, RECORD_TIME] + EVENT_FIELDS

# Records as a message broker delivers them (the Kafka source's columns).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Name of the sensor topic.
SENSOR_TOPIC = "public-safety-sensors"

# Risk levels, lowest first, and the ones that raise an alert.
RISK_LEVELS = ["BAJO", "MEDIO", "ALTO", "CRITICO"]
ALERT_LEVELS = ["ALTO", "CRITICO"]

# Stream defaults: window size, allowed lateness and trigger intervals.
WINDOW_SIZE = "1 minute"
WATERMARK_DELAY = "2 minutes"
AGGREGATE_TRIGGER = "30 seconds"
ALERT_TRIGGER = "10 seconds"
