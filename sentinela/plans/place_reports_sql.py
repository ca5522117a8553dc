"""Reference SQL (DuckDB dialect) of the reports that join thefts and sensor events by place."""

from sentinela.plans.incident_reports_sql import CLEANED_INCIDENTS_SQL
from sentinela.plans.sensor_reports_sql import DECODED_MESSAGES_SQL

_TRIMMED = "regexp_replace(strip_accents(upper({0})), '^\\s+|\\s+$', '', 'g')"


def _name(column: str) -> str:
    return _TRIMMED.format(column)


_TABLES = f"""WITH thefts AS (
  SELECT *, {_name("DEPARTAMENTO")} AS dep, {_name("MUNICIPIO")} AS mun FROM ({CLEANED_INCIDENTS_SQL})
), events AS (
  SELECT *, {_name("departamento")} AS dep, {_name("municipio")} AS mun FROM ({DECODED_MESSAGES_SQL})
)"""

THEFT_SENSOR_EVIDENCE_SQL = f"""{_TABLES}, timed AS (
  SELECT row_number() OVER () AS id, DEPARTAMENTO, MUNICIPIO, dep, mun,
         FECHA + CAST(HORA_HECHO AS TIME) + INTERVAL 5 HOUR AS MOMENTO
  FROM thefts
  WHERE FECHA IS NOT NULL AND regexp_full_match(HORA_HECHO, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
), asked AS (
  SELECT * FROM timed, (SELECT timezone('UTC', min("timestamp")) AS a, timezone('UTC', max("timestamp")) AS b FROM sensor_messages)
  WHERE MOMENTO BETWEEN a AND b
), ranked AS (
  SELECT id, sensor_id, kafka_timestamp,
         row_number() OVER (PARTITION BY id ORDER BY abs(epoch_us(kafka_timestamp) - epoch_us(MOMENTO)), kafka_timestamp, sensor_id) AS place
  FROM asked JOIN events USING (dep, mun)
  WHERE tipo_evento = 'HURTO_PERSONA' AND sensor_id IS NOT NULL
)
SELECT DEPARTAMENTO, MUNICIPIO, MOMENTO, sensor_id, kafka_timestamp,
       (epoch_us(kafka_timestamp) - epoch_us(MOMENTO)) / 1000000.0 AS DESFASE_SEGUNDOS
FROM asked LEFT JOIN (SELECT * FROM ranked WHERE place = 1) USING (id)
"""

SENSOR_COVERAGE_BY_MUNICIPALITY_SQL = f"""{_TABLES}
SELECT coalesce(t.dep, e.dep) AS DEPARTAMENTO, coalesce(t.mun, e.mun) AS MUNICIPIO,
       coalesce(INCIDENTES, 0) AS INCIDENTES, coalesce(SENSORES, 0) AS SENSORES,
       INCIDENTES / nullif(coalesce(SENSORES, 0), 0) AS INCIDENTES_POR_SENSOR
FROM (SELECT dep, mun, count(*) AS INCIDENTES FROM thefts GROUP BY ALL) t
FULL JOIN (SELECT dep, mun, count(DISTINCT sensor_id) AS SENSORES FROM events
           WHERE dep IS NOT NULL AND mun IS NOT NULL GROUP BY ALL) e ON t.dep = e.dep AND t.mun = e.mun
"""

STREAM_ALERT_THEFT_HISTORY_SQL = f"""{_TABLES}, weapons AS (
  SELECT dep, mun, ARMA_MEDIO, row_number() OVER (PARTITION BY dep, mun ORDER BY count(*) DESC, ARMA_MEDIO) AS place
  FROM thefts WHERE ARMA_MEDIO IS NOT NULL GROUP BY dep, mun, ARMA_MEDIO
), totals AS (SELECT dep, mun, count(*) AS n FROM thefts GROUP BY ALL),
hours AS (SELECT dep, mun, HORA_INT, count(*) AS n FROM thefts GROUP BY ALL)
SELECT kafka_timestamp, sensor_id, departamento, municipio, tipo_evento, nivel_riesgo,
       coalesce(totals.n, 0) AS INCIDENTES, coalesce(hours.n, 0) AS INCIDENTES_HORA, weapons.ARMA_MEDIO AS ARMA_FRECUENTE
FROM events
LEFT JOIN totals ON totals.dep = events.dep AND totals.mun = events.mun
LEFT JOIN hours ON hours.dep = events.dep AND hours.mun = events.mun
  AND hours.HORA_INT = hour(kafka_timestamp - INTERVAL 5 HOUR)
LEFT JOIN weapons ON weapons.dep = events.dep AND weapons.mun = events.mun AND weapons.place = 1
WHERE nivel_riesgo IN ('ALTO', 'CRITICO')
"""

STANDARDIZE_PLACE_NAMES_SQL = f"""WITH named AS (
  SELECT *, {_name("DEPARTAMENTO")} AS dep, {_name("MUNICIPIO")} AS mun FROM incident_reports
), departments AS (
  SELECT dep, DEPARTAMENTO AS name, row_number() OVER (PARTITION BY dep ORDER BY count(*) DESC, DEPARTAMENTO) AS place
  FROM named GROUP BY dep, DEPARTAMENTO
), municipalities AS (
  SELECT dep, mun, MUNICIPIO AS name, row_number() OVER (PARTITION BY dep, mun ORDER BY count(*) DESC, MUNICIPIO) AS place
  FROM named GROUP BY dep, mun, MUNICIPIO
)
SELECT d.name AS DEPARTAMENTO, m.name AS MUNICIPIO, FECHA_HECHO, HORA_HECHO, GENERO, GRUPO_ETARIO, ARMA_MEDIO, ZONA, CANTIDAD
FROM named
JOIN departments d ON d.dep IS NOT DISTINCT FROM named.dep AND d.place = 1
JOIN municipalities m ON m.dep IS NOT DISTINCT FROM named.dep AND m.mun IS NOT DISTINCT FROM named.mun AND m.place = 1
"""

_AGES = {"MENORES": "MENORES", "ADOLESCENTES": "ADOLESCENTES", "JOVENES": "JOVENES", "ADULTOS": "ADULTOS", "ADULTOS MAYORES": "ADULTOS_MAYORES"}
_RESIDENTS = ", ".join(f"sum(greatest(coalesce({c}, 0), 0)) AS r_{c}" for c in _AGES.values())
_ADJUSTED = " + ".join(
    f"coalesce(count(*) FILTER (GRUPO_ETARIO = '{g}') / nullif(any_value(r_{c}), 0), 0) * (SELECT sum(r_{c}) / sum(n) FROM people)"
    for g, c in _AGES.items()
)

THEFT_RATES_BY_POPULATION_SQL = f"""{_TABLES}, blocks AS (
  SELECT {_name("DEPARTAMENTO")} AS dep, {_name("MUNICIPIO")} AS mun, {_RESIDENTS} FROM census_blocks
  WHERE DEPARTAMENTO IS NOT NULL AND MUNICIPIO IS NOT NULL GROUP BY ALL
), people AS (SELECT *, {" + ".join(f"r_{c}" for c in _AGES.values())} AS n FROM blocks),
places AS (
  SELECT coalesce(t.dep, p.dep) AS dep, coalesce(t.mun, p.mun) AS mun, t.GENERO, GRUPO_ETARIO, p.*
  FROM (SELECT * FROM thefts WHERE ANIO = 2024) t FULL JOIN people p ON t.dep = p.dep AND t.mun = p.mun
)
SELECT dep AS DEPARTAMENTO, mun AS MUNICIPIO, count(GENERO) AS INCIDENTES, CAST(coalesce(any_value(n), 0) AS BIGINT) AS HABITANTES,
       count(GENERO) * 100000 / nullif(any_value(n), 0) AS TASA,
       CASE WHEN any_value(n) > 0 THEN 100000 * ({_ADJUSTED}) END AS TASA_AJUSTADA
FROM places GROUP BY dep, mun
"""

THEFT_SURGE_PERIODS_SQL = f"""{_TABLES}, dated AS (
  SELECT dep, mun, date_diff('day', DATE '2023-01-01', FECHA) AS d FROM thefts WHERE FECHA BETWEEN '2023-01-01' AND '2024-12-31'
), days AS (SELECT unnest(range(0, 731)) AS d),
overall AS (SELECT days.d, count(dated.d) AS n FROM days LEFT JOIN dated USING (d) GROUP BY ALL),
periods AS (
  SELECT a.d AS a, b.d AS b, sum(b.n) OVER (PARTITION BY a.d ORDER BY b.d) AS w
  FROM overall a JOIN overall b ON b.d BETWEEN a.d AND a.d + 27
), places AS (SELECT dep, mun, count(*) AS t FROM dated GROUP BY ALL),
counted AS (
  SELECT dep, mun, t, a, b, w, (SELECT count(*) FROM dated) AS total, count(dated.d) AS c
  FROM places JOIN dated USING (dep, mun) JOIN periods ON dated.d BETWEEN a AND b GROUP BY ALL
), scored AS (
  SELECT *, t * w / total AS e,
         CASE WHEN c > t * w / total
              THEN c * ln(c / (t * w / total)) + CASE WHEN t > c THEN (t - c) * ln((t - c) / (t - t * w / total)) ELSE 0 END ELSE 0 END AS score
  FROM counted
), ranked AS (SELECT *, row_number() OVER (PARTITION BY dep, mun ORDER BY round(score, 9) DESC, a, b) AS place FROM scored)
SELECT dep AS DEPARTAMENTO, mun AS MUNICIPIO, DATE '2023-01-01' + CAST(a AS INTEGER) AS DESDE, DATE '2023-01-01' + CAST(b AS INTEGER) AS HASTA,
       c AS INCIDENTES, e AS ESPERADOS, score AS PUNTAJE
FROM ranked WHERE place = 1
"""

# All alerts with a match in the five minutes up to them; in a replay as one batch every one is seen.
STREAM_CONFIRMED_ALERTS_SQL = f"""{_TABLES}, alerts AS (SELECT * FROM events WHERE nivel_riesgo IN ('ALTO', 'CRITICO')),
confirmed AS (
  SELECT a."partition" AS p, a."offset" AS o, count(DISTINCT b.sensor_id) AS n
  FROM alerts a JOIN alerts b ON a.dep = b.dep AND a.mun = b.mun AND a.tipo_evento = b.tipo_evento AND a.sensor_id <> b.sensor_id
    AND b.kafka_timestamp BETWEEN a.kafka_timestamp - INTERVAL 5 MINUTE AND a.kafka_timestamp
  GROUP BY ALL
)
SELECT kafka_timestamp, sensor_id, departamento, municipio, tipo_evento, nivel_riesgo, coalesce(n, 0) AS SENSORES_APOYO
FROM alerts LEFT JOIN confirmed ON p = "partition" AND o = "offset"
"""
