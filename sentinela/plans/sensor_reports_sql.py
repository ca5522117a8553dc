"""Reference SQL (DuckDB dialect) for the sensor reports that need no JSON decoding.

Views are named after the tables: ``sensor_messages`` and ``sensor_readings``.
Record times are turned into plain UTC timestamps, as Spark returns them in
a UTC session.
"""

STREAM_DUPLICATE_DELIVERIES_SQL = """
SELECT "key", "value", timezone('UTC', "timestamp") AS "timestamp",
       CAST(count(*) AS BIGINT) AS COPIAS, min("offset") AS PRIMER_OFFSET
FROM sensor_messages
GROUP BY "key", "value", "timestamp"
HAVING count(*) >= 2
"""

LATE_RECORD_AUDIT_SQL = """
SELECT "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       (epoch_us(newest) - epoch_us("timestamp")) / 1000000.0 AS RETRASO_SEGUNDOS
FROM (
  SELECT "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM sensor_messages
)
WHERE epoch_us(newest) - epoch_us("timestamp") > 120000000
"""

READINGS_TYPE_WINDOW_SQL = """
SELECT struct_pack("start" := make_timestamp(w * 60000000), "end" := make_timestamp((w + 1) * 60000000)) AS "window",
       tipo_evento, CAST(count(*) AS BIGINT) AS total_eventos,
       avg(CAST(temperatura AS DOUBLE)) AS temp_promedio, avg(CAST(humedad AS DOUBLE)) AS humedad_promedio
FROM (SELECT *, CAST(floor("timestamp" / 60) AS BIGINT) AS w FROM sensor_readings WHERE "timestamp" IS NOT NULL)
GROUP BY w, tipo_evento
"""

LATE_RECORD_RATE_BY_PARTITION_SQL = """
SELECT topic, "partition",
       struct_pack("start" := make_timestamp(h * 3600000000), "end" := make_timestamp((h + 1) * 3600000000))
         AS "window",
       CAST(count(*) AS BIGINT) AS REGISTROS,
       CAST(count(*) FILTER (WHERE epoch_us(newest) - epoch_us("timestamp") > 120000000) AS BIGINT) AS TARDIOS,
       ((count(*) FILTER (WHERE epoch_us(newest) - epoch_us("timestamp") > 120000000) * 20000 + count(*))
         // (2 * count(*))) / 100.0 AS PORCENTAJE
FROM (
  SELECT topic, "partition", "timestamp", CAST(floor(epoch_us("timestamp") / 3600000000) AS BIGINT) AS h,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
  FROM sensor_messages
)
GROUP BY topic, "partition", h
"""


def _int_field(name: str, sql_type: str, low: int, high: int) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN json_type(obj, {path}) IN ('UBIGINT', 'BIGINT') "
        f"AND TRY_CAST(json_extract_string(obj, {path}) AS HUGEINT) BETWEEN {low} AND {high} "
        f"THEN TRY_CAST(json_extract_string(obj, {path}) AS {sql_type}) END AS {name}"
    )


def _float_field(name: str) -> str:
    path = f"'$.{name}'"
    return (
        f"CASE WHEN json_type(obj, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
        f"THEN CAST(CAST(json_extract_string(obj, {path}) AS DOUBLE) AS FLOAT) END AS {name}"
    )


def _text_field(name: str) -> str:
    path = f"'$.{name}'"
    return f"CASE WHEN json_type(obj, {path}) = 'VARCHAR' THEN json_extract_string(obj, {path}) END AS {name}"


# Every topic record decoded: key as text, record time, the twelve payload fields (null
# unless the value is valid UTF-8 holding one JSON object and the member has the right type).
# ``obj`` is the payload text when it is one JSON object, else null.
DECODED_MESSAGES_SQL = f"""
SELECT "partition", "offset", "key", "value", "timestamp" AS record_time,
       TRY(decode("key")) AS event_key, timezone('UTC', "timestamp") AS kafka_timestamp,
       {_int_field("sensor_id", "INTEGER", -2**31, 2**31 - 1)},
       {_int_field("timestamp", "BIGINT", -2**63, 2**63 - 1)},
       {_text_field("datetime")}, {_text_field("departamento")}, {_text_field("municipio")},
       {_text_field("tipo_evento")}, {_text_field("zona")},
       {_float_field("latitud")}, {_float_field("longitud")},
       {_text_field("nivel_riesgo")}, {_float_field("temperatura")}, {_float_field("humedad")}
FROM (
  SELECT *, CASE WHEN json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT' THEN txt END AS obj
  FROM (SELECT *, TRY(decode("value")) AS txt FROM sensor_messages)
)
"""

_EVENT_COLUMNS = (
    "event_key, kafka_timestamp, sensor_id, timestamp, datetime, departamento, municipio, tipo_evento, zona, "
    "latitud, longitud, nivel_riesgo, temperatura, humedad"
)


def _over_decoded(body: str) -> str:
    return f"WITH decoded AS ({DECODED_MESSAGES_SQL})\n{body}"


def _window(unit_us: int) -> str:
    return (
        f"struct_pack(\"start\" := make_timestamp((epoch_us(kafka_timestamp) // {unit_us}) * {unit_us}), "
        f"\"end\" := make_timestamp((epoch_us(kafka_timestamp) // {unit_us} + 1) * {unit_us}))"
    )


MINUTE_US = 60_000_000
HOUR_US = 3_600_000_000

STREAM_DECODE_MESSAGES_SQL = _over_decoded(f"SELECT {_EVENT_COLUMNS} FROM decoded")

STREAM_RISK_ALERTS_SQL = _over_decoded(
    f"SELECT {_EVENT_COLUMNS} FROM decoded WHERE nivel_riesgo IN ('ALTO', 'CRITICO')"
)

STREAM_MALFORMED_MESSAGES_SQL = """
SELECT "partition", "offset", "key", "value", timezone('UTC', "timestamp") AS "timestamp"
FROM (SELECT *, TRY(decode("value")) AS txt FROM sensor_messages)
WHERE json_type(CASE WHEN json_valid(txt) THEN txt END) IS DISTINCT FROM 'OBJECT'
"""

STREAM_KEY_PAYLOAD_MISMATCH_SQL = _over_decoded(
    'SELECT "partition", "offset", event_key, tipo_evento FROM decoded WHERE event_key IS DISTINCT FROM tipo_evento'
)


def _type_window(unit_us: int, source: str = "decoded") -> str:
    return (
        f"SELECT {_window(unit_us)} AS \"window\", tipo_evento, CAST(count(*) AS BIGINT) AS total_eventos, "
        "avg(CAST(temperatura AS DOUBLE)) AS temp_promedio, avg(CAST(humedad AS DOUBLE)) AS humedad_promedio "
        f"FROM {source} GROUP BY ALL"
    )


STREAM_TYPE_WINDOW_SQL = _over_decoded(_type_window(MINUTE_US))
STREAM_TYPE_WINDOW_HOURLY_SQL = _over_decoded(_type_window(HOUR_US))
STREAM_DEDUP_TYPE_WINDOW_SQL = _over_decoded(
    _type_window(MINUTE_US, '(SELECT DISTINCT ON ("key", "value", record_time) * FROM decoded)')
)

STREAM_DEPARTMENT_WINDOW_SQL = _over_decoded(
    f"SELECT {_window(MINUTE_US)} AS \"window\", departamento, CAST(count(*) AS BIGINT) AS total_eventos, "
    "avg(CAST(temperatura AS DOUBLE)) AS temp_promedio FROM decoded GROUP BY ALL"
)

STREAM_SENSOR_WINDOW_SQL = _over_decoded(
    f"SELECT {_window(MINUTE_US)} AS \"window\", sensor_id, CAST(count(*) AS BIGINT) AS total_eventos, "
    "avg(CAST(temperatura AS DOUBLE)) AS temp_promedio, avg(CAST(humedad AS DOUBLE)) AS humedad_promedio "
    "FROM decoded GROUP BY ALL"
)

STREAM_ALERTS_BY_DEPARTMENT_WINDOW_SQL = _over_decoded(
    f"SELECT {_window(MINUTE_US)} AS \"window\", departamento, nivel_riesgo, CAST(count(*) AS BIGINT) AS total_alertas "
    "FROM decoded WHERE nivel_riesgo IN ('ALTO', 'CRITICO') GROUP BY ALL"
)

STREAM_ALERT_RATE_BY_MUNICIPALITY_SQL = _over_decoded(
    """SELECT departamento, municipio, CAST(n AS BIGINT) AS total_eventos, CAST(a AS BIGINT) AS total_alertas,
       ((a * 20000 + n) // (2 * n)) / 100.0 AS PORCENTAJE
FROM (SELECT departamento, municipio, count(*) AS n,
             count(*) FILTER (WHERE nivel_riesgo IN ('ALTO', 'CRITICO')) AS a
      FROM decoded GROUP BY ALL)"""
)

SENSOR_DAILY_SUMMARY_SQL = _over_decoded(
    """SELECT CAST(kafka_timestamp AS DATE) AS DIA, sensor_id, CAST(count(*) AS BIGINT) AS total_eventos,
       CAST(count(*) FILTER (WHERE nivel_riesgo IN ('ALTO', 'CRITICO')) AS BIGINT) AS total_alertas,
       min(CAST(temperatura AS DOUBLE)) AS temp_min, avg(CAST(temperatura AS DOUBLE)) AS temp_promedio,
       max(CAST(temperatura AS DOUBLE)) AS temp_max
FROM decoded GROUP BY ALL"""
)

STREAM_SENSOR_LATEST_SQL = _over_decoded(
    """SELECT sensor_id, kafka_timestamp, departamento, municipio, tipo_evento, nivel_riesgo, temperatura, humedad
FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id
                                   ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) AS rn
      FROM decoded WHERE sensor_id IS NOT NULL)
WHERE rn = 1"""
)

SENSOR_FAULT_READINGS_SQL = _over_decoded(
    """SELECT sensor_id, CAST(n AS BIGINT) AS total_eventos, CAST(f AS BIGINT) AS temp_falla,
       CAST(m AS BIGINT) AS temp_ausente, CAST(h AS BIGINT) AS humedad_ausente,
       (((f + m) * 20000 + n) // (2 * n)) / 100.0 AS PORCENTAJE_FALLA
FROM (SELECT sensor_id, count(*) AS n, count(*) FILTER (WHERE temperatura = -999.0) AS f,
             count(*) FILTER (WHERE temperatura IS NULL) AS m, count(*) FILTER (WHERE humedad IS NULL) AS h
      FROM decoded GROUP BY ALL)"""
)

STREAM_ALERT_SINK_SQL = STREAM_RISK_ALERTS_SQL

STREAM_DEPARTMENT_SNAPSHOT_SINK_SQL = _over_decoded(
    f"SELECT {_window(MINUTE_US)}.start AS window_start, {_window(MINUTE_US)}.end AS window_end, departamento, "
    "CAST(count(*) AS BIGINT) AS total_eventos, avg(CAST(temperatura AS DOUBLE)) AS temp_promedio "
    "FROM decoded GROUP BY ALL"
)

RISK_LEVEL_SPELLING_AUDIT_SQL = _over_decoded(
    """SELECT nivel_riesgo, canonico AS nivel_canonico, coalesce(nivel_riesgo = canonico, FALSE) AS es_canonico,
       CAST(n AS BIGINT) AS total_eventos
FROM (SELECT nivel_riesgo, count(*) AS n,
             CASE WHEN regexp_replace(upper(strip_accents(trim(nivel_riesgo))), '\\s+', ' ', 'g')
                       IN ('BAJO', 'MEDIO', 'ALTO', 'CRITICO')
                  THEN regexp_replace(upper(strip_accents(trim(nivel_riesgo))), '\\s+', ' ', 'g') END AS canonico
      FROM decoded GROUP BY nivel_riesgo)"""
)

SENSOR_PLACE_CONSISTENCY_SQL = _over_decoded(
    """SELECT sensor_id, CAST(sum(n) AS BIGINT) AS total_eventos, CAST(count(*) AS BIGINT) AS GRAFIAS,
       CAST(count(DISTINCT {'d': regexp_replace(upper(strip_accents(trim(departamento))), '\\s+', ' ', 'g'),
                             'm': regexp_replace(upper(strip_accents(trim(municipio))), '\\s+', ' ', 'g')})
            AS BIGINT) AS LUGARES
FROM (SELECT sensor_id, departamento, municipio, count(*) AS n FROM decoded WHERE sensor_id IS NOT NULL GROUP BY ALL)
GROUP BY sensor_id"""
)

SENSOR_CLOCK_SKEW_SQL = _over_decoded(
    """SELECT sensor_id, CAST(count(*) AS BIGINT) AS total_eventos, CAST(count(gap) AS BIGINT) AS con_hora,
       avg(gap) AS DESFASE_MEDIO, max(abs(gap)) AS DESFASE_MAX,
       CAST(count(*) FILTER (WHERE abs(gap) > 120) AS BIGINT) AS FUERA_DE_TOLERANCIA
FROM (SELECT sensor_id, epoch_us(kafka_timestamp) / 1000000.0 - "timestamp" AS gap
      FROM decoded WHERE sensor_id IS NOT NULL)
GROUP BY sensor_id"""
)

ALERT_BURSTS_BY_SENSOR_SQL = _over_decoded(
    """SELECT sensor_id, min(kafka_timestamp) AS INICIO, max(kafka_timestamp) AS FIN,
       CAST(count(*) AS BIGINT) AS total_alertas,
       CAST(count(*) FILTER (WHERE nivel_riesgo = 'CRITICO') AS BIGINT) AS criticas
FROM (
  SELECT *, sum(nueva) OVER (PARTITION BY sensor_id ORDER BY kafka_timestamp
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rafaga
  FROM (
    SELECT sensor_id, kafka_timestamp, nivel_riesgo,
           CASE WHEN lag(kafka_timestamp) OVER w IS NULL
                  OR epoch_us(kafka_timestamp) - epoch_us(lag(kafka_timestamp) OVER w) > 600000000
                THEN 1 ELSE 0 END AS nueva
    FROM decoded
    WHERE sensor_id IS NOT NULL AND nivel_riesgo IN ('ALTO', 'CRITICO')
    WINDOW w AS (PARTITION BY sensor_id ORDER BY kafka_timestamp)
  )
)
GROUP BY sensor_id, rafaga"""
)

SENSOR_SILENCE_GAPS_SQL = _over_decoded(
    """SELECT sensor_id, kafka_timestamp AS DESDE, siguiente AS HASTA,
       (epoch_us(coalesce(siguiente, ultimo)) - epoch_us(kafka_timestamp)) / 60000000.0 AS MINUTOS
FROM (SELECT sensor_id, kafka_timestamp, (SELECT max(kafka_timestamp) FROM decoded) AS ultimo,
             lead(kafka_timestamp) OVER (PARTITION BY sensor_id ORDER BY kafka_timestamp) AS siguiente
      FROM decoded WHERE sensor_id IS NOT NULL)
WHERE epoch_us(coalesce(siguiente, ultimo)) - epoch_us(kafka_timestamp) > 3600000000"""
)

# Each well-formed record once, however often it was delivered.
SENSOR_EVENT_ARCHIVE_SQL = _over_decoded(
    f"""SELECT {_EVENT_COLUMNS}, CAST(kafka_timestamp AS DATE) AS DIA FROM (
  SELECT *, row_number() OVER (PARTITION BY "key", "value", record_time) AS copy
  FROM decoded
  WHERE json_type(CASE WHEN json_valid(TRY(decode("value"))) THEN TRY(decode("value")) END) = 'OBJECT'
) WHERE copy = 1"""
)

# Closed windows end at least two minutes before the newest record; in a replay as one batch no record is too late.
STREAM_MONITOR_BOUNDED_SQL = f"""
WITH events AS (SELECT *, {_window(MINUTE_US)} AS w FROM ({DECODED_MESSAGES_SQL})),
closed AS (SELECT * FROM events WHERE w."end" <= (SELECT max(kafka_timestamp) FROM events) - INTERVAL 2 MINUTE)
SELECT 'eventos_por_tipo' AS REPORTE, w AS "window", tipo_evento AS CLAVE, count(*) AS total_eventos,
       avg(CAST(temperatura AS DOUBLE)) AS temp_promedio, avg(CAST(humedad AS DOUBLE)) AS humedad_promedio
FROM closed GROUP BY w, tipo_evento
UNION ALL
SELECT 'stats_departamento', w, departamento, count(*), avg(CAST(temperatura AS DOUBLE)), NULL FROM closed GROUP BY w, departamento
UNION ALL
SELECT 'alertas_riesgo', w, nivel_riesgo, count(*), NULL, NULL
FROM events WHERE nivel_riesgo IN ('ALTO', 'CRITICO') GROUP BY w, nivel_riesgo
"""
