"""Reference SQL (DuckDB dialect) stating what each incident report returns.

Each constant runs over a view named ``incident_reports`` and serves as an
independent check of the Spark plans. DuckDB numbers Sunday 0, sorts nulls
last and accepts unpadded dates, so the cleaning step spells those rules out.
"""

# The cleaned incident rows: required fields present, strict dates and hours.
CLEANED_INCIDENTS_SQL = """
SELECT *,
       CAST(year(FECHA) AS INTEGER) AS ANIO,
       CAST(month(FECHA) AS INTEGER) AS MES,
       CAST(dayofweek(FECHA) + 1 AS INTEGER) AS DIA_SEMANA,
       HORA_INT,
       CASE WHEN HORA_INT >= 6 AND HORA_INT < 12 THEN 'MAÑANA'
            WHEN HORA_INT >= 12 AND HORA_INT < 18 THEN 'TARDE'
            WHEN HORA_INT >= 18 AND HORA_INT < 22 THEN 'NOCHE'
            ELSE 'MADRUGADA' END AS FRANJA_HORARIA
FROM (
  SELECT DEPARTAMENTO, MUNICIPIO, FECHA_HECHO, HORA_HECHO, GENERO, GRUPO_ETARIO, ARMA_MEDIO, ZONA, CANTIDAD,
         CASE WHEN regexp_full_match(FECHA_HECHO, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(FECHA_HECHO AS DATE) END AS FECHA,
         CASE WHEN regexp_full_match(substr(HORA_HECHO, 1, 2), ' *[+-]?[0-9]+ *')
              THEN CAST(trim(substr(HORA_HECHO, 1, 2)) AS INTEGER) END AS HORA_INT
  FROM incident_reports
  WHERE DEPARTAMENTO IS NOT NULL AND MUNICIPIO IS NOT NULL AND GENERO IS NOT NULL
)
"""


def _over_cleaned(body: str) -> str:
    return f"WITH cleaned AS ({CLEANED_INCIDENTS_SQL})\n{body}"


def _share(key: str, decimals: int = 2) -> str:
    unit = 10**decimals
    return _over_cleaned(
        f"""SELECT {key}, CAST(count(*) AS BIGINT) AS TOTAL,
       ((count(*) * {200 * unit} + n) // (2 * n)) / {unit}.0 AS PORCENTAJE
FROM cleaned, (SELECT count(*) AS n FROM cleaned) t
GROUP BY {key}, n
ORDER BY TOTAL DESC, {key} ASC NULLS FIRST"""
    )


CLEAN_INCIDENTS_SQL = _over_cleaned(
    "SELECT DEPARTAMENTO, MUNICIPIO, FECHA_HECHO, HORA_HECHO, GENERO, GRUPO_ETARIO, ARMA_MEDIO, ZONA, "
    "CANTIDAD, FECHA, ANIO, MES, DIA_SEMANA, HORA_INT, FRANJA_HORARIA FROM cleaned"
)

FILL_MISSING_LABELS_SQL = """
SELECT coalesce(DEPARTAMENTO, 'NO ESPECIFICADO') AS DEPARTAMENTO, MUNICIPIO, FECHA_HECHO, HORA_HECHO,
       coalesce(GENERO, 'NO ESPECIFICADO') AS GENERO, GRUPO_ETARIO, ARMA_MEDIO, ZONA, CANTIDAD
FROM incident_reports
"""

CLEANING_AUDIT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS REGISTROS_INICIALES,
       CAST(count(*) FILTER (WHERE DEPARTAMENTO IS NULL OR MUNICIPIO IS NULL OR GENERO IS NULL) AS BIGINT)
         AS REGISTROS_ELIMINADOS,
       CAST(count(*) FILTER (WHERE DEPARTAMENTO IS NOT NULL AND MUNICIPIO IS NOT NULL AND GENERO IS NOT NULL)
         AS BIGINT) AS REGISTROS_FINALES
FROM incident_reports
"""

DATASET_OVERVIEW_SQL = _over_cleaned(
    "SELECT CAST(count(*) AS BIGINT) AS TOTAL_REGISTROS, CAST(15 AS INTEGER) AS TOTAL_COLUMNAS FROM cleaned"
)

INCIDENT_QUARANTINE_SQL = """
SELECT DEPARTAMENTO, MUNICIPIO, FECHA_HECHO, HORA_HECHO, GENERO, GRUPO_ETARIO, ARMA_MEDIO, ZONA, CANTIDAD,
       CASE WHEN DEPARTAMENTO IS NULL THEN 'DEPARTAMENTO'
            WHEN MUNICIPIO IS NULL THEN 'MUNICIPIO'
            ELSE 'GENERO' END AS MOTIVO
FROM incident_reports
WHERE DEPARTAMENTO IS NULL OR MUNICIPIO IS NULL OR GENERO IS NULL
"""

DUPLICATE_INCIDENT_ROWS_SQL = """
SELECT DEPARTAMENTO, MUNICIPIO, FECHA_HECHO, HORA_HECHO, GENERO, GRUPO_ETARIO, ARMA_MEDIO, ZONA, CANTIDAD,
       CAST(count(*) AS BIGINT) AS COPIAS
FROM incident_reports
GROUP BY ALL
HAVING count(*) >= 2
"""

SHARE_BY_GENDER_SQL = _share("GENERO")
SHARE_BY_AGE_GROUP_SQL = _share("GRUPO_ETARIO")
SHARE_BY_WEAPON_SQL = _share("ARMA_MEDIO")
SHARE_BY_ZONE_SQL = _share("ZONA")
SHARE_BY_TIME_BAND_SQL = _share("FRANJA_HORARIA")
CHART_GENDER_SHARE_SQL = _share("GENERO", 1)

COUNT_BY_WEEKDAY_SQL = _over_cleaned(
    "SELECT DIA_SEMANA, CAST(count(*) AS BIGINT) AS TOTAL FROM cleaned GROUP BY DIA_SEMANA "
    "ORDER BY DIA_SEMANA ASC NULLS FIRST"
)

COUNT_BY_DEPARTMENT_SQL = _over_cleaned(
    "SELECT DEPARTAMENTO, CAST(count(*) AS BIGINT) AS TOTAL FROM cleaned GROUP BY DEPARTAMENTO"
)

DISTINCT_GENDERS_SQL = _over_cleaned("SELECT DISTINCT GENERO FROM cleaned")

GENDER_AGE_CROSSTAB_SQL = _over_cleaned(
    """SELECT GENERO, GRUPO_ETARIO, CAST(count(*) AS BIGINT) AS TOTAL,
       ((count(*) * 20000 + n) // (2 * n)) / 100.0 AS PORCENTAJE
FROM cleaned, (SELECT count(*) AS n FROM cleaned) t
GROUP BY GENERO, GRUPO_ETARIO, n"""
)

WEIGHTED_COUNT_BY_DEPARTMENT_SQL = _over_cleaned(
    "SELECT DEPARTAMENTO, CAST(count(*) AS BIGINT) AS TOTAL, CAST(sum(CANTIDAD) AS BIGINT) AS VICTIMAS "
    "FROM cleaned GROUP BY DEPARTAMENTO"
)

TIME_BAND_BY_ZONE_SQL = _over_cleaned(
    """SELECT ZONA, FRANJA_HORARIA, CAST(TOTAL AS BIGINT) AS TOTAL,
       ((TOTAL * 20000 + Z) // (2 * Z)) / 100.0 AS PORCENTAJE
FROM (SELECT ZONA, FRANJA_HORARIA, count(*) AS TOTAL,
             sum(count(*)) OVER (PARTITION BY ZONA) AS Z
      FROM cleaned GROUP BY ZONA, FRANJA_HORARIA)"""
)

MUNICIPALITY_SHARE_WITHIN_DEPARTMENT_SQL = _over_cleaned(
    """SELECT DEPARTAMENTO, MUNICIPIO, CAST(TOTAL AS BIGINT) AS TOTAL,
       ((TOTAL * 20000 + D) // (2 * D)) / 100.0 AS PORCENTAJE
FROM (SELECT DEPARTAMENTO, MUNICIPIO, count(*) AS TOTAL,
             sum(count(*)) OVER (PARTITION BY DEPARTAMENTO) AS D
      FROM cleaned GROUP BY DEPARTAMENTO, MUNICIPIO)"""
)

DEPARTMENT_MUNICIPALITY_ROLLUP_SQL = _over_cleaned(
    """SELECT CAST(grouping(DEPARTAMENTO) + grouping(MUNICIPIO) AS INTEGER) AS NIVEL,
       DEPARTAMENTO, MUNICIPIO, CAST(count(*) AS BIGINT) AS TOTAL
FROM cleaned GROUP BY ROLLUP (DEPARTAMENTO, MUNICIPIO)"""
)

TOP_WEAPON_PER_DEPARTMENT_SQL = _over_cleaned(
    """SELECT DEPARTAMENTO, ARMA_MEDIO, CAST(TOTAL AS BIGINT) AS TOTAL,
       CAST(TOTAL_DEPARTAMENTO AS BIGINT) AS TOTAL_DEPARTAMENTO
FROM (SELECT DEPARTAMENTO, ARMA_MEDIO, count(*) AS TOTAL,
             sum(count(*)) OVER (PARTITION BY DEPARTAMENTO) AS TOTAL_DEPARTAMENTO,
             row_number() OVER (PARTITION BY DEPARTAMENTO
                                ORDER BY count(*) DESC, ARMA_MEDIO ASC NULLS FIRST) AS rn
      FROM cleaned GROUP BY DEPARTAMENTO, ARMA_MEDIO)
WHERE rn = 1"""
)

DAILY_INCIDENTS_BY_DEPARTMENT_SQL = _over_cleaned(
    "SELECT FECHA, DEPARTAMENTO, CAST(count(*) AS BIGINT) AS TOTAL FROM cleaned GROUP BY FECHA, DEPARTAMENTO"
)

MONTHLY_TREND_BY_DEPARTMENT_SQL = _over_cleaned(
    "SELECT ANIO, MES, DEPARTAMENTO, CAST(count(*) AS BIGINT) AS TOTAL FROM cleaned "
    "GROUP BY ANIO, MES, DEPARTAMENTO"
)

WEEKDAY_HOUR_MATRIX_SQL = _over_cleaned(
    "SELECT DIA_SEMANA, HORA_INT, CAST(count(*) AS BIGINT) AS TOTAL FROM cleaned GROUP BY DIA_SEMANA, HORA_INT"
)

YEAR_OVER_YEAR_BY_DEPARTMENT_SQL = _over_cleaned(
    """SELECT c.DEPARTAMENTO, c.ANIO, CAST(c.TOTAL AS BIGINT) AS TOTAL, CAST(p.TOTAL AS BIGINT) AS TOTAL_ANTERIOR,
       CASE WHEN p.TOTAL IS NULL THEN NULL
            ELSE sign(c.TOTAL - p.TOTAL) * ((abs(c.TOTAL - p.TOTAL) * 20000 + p.TOTAL) // (2 * p.TOTAL)) / 100.0
       END AS VARIACION_PCT
FROM (SELECT DEPARTAMENTO, ANIO, count(*) AS TOTAL FROM cleaned WHERE ANIO IS NOT NULL
      GROUP BY DEPARTAMENTO, ANIO) c
LEFT JOIN (SELECT DEPARTAMENTO, ANIO, count(*) AS TOTAL FROM cleaned WHERE ANIO IS NOT NULL
           GROUP BY DEPARTAMENTO, ANIO) p
  ON c.DEPARTAMENTO = p.DEPARTAMENTO AND p.ANIO = c.ANIO - 1"""
)

TOP_DEPARTMENTS_SQL = _over_cleaned(
    "SELECT DEPARTAMENTO, CAST(count(*) AS BIGINT) AS TOTAL_HURTOS FROM cleaned GROUP BY DEPARTAMENTO "
    "ORDER BY TOTAL_HURTOS DESC, DEPARTAMENTO ASC NULLS FIRST LIMIT 10"
)

TOP_MUNICIPALITIES_SQL = _over_cleaned(
    "SELECT MUNICIPIO, DEPARTAMENTO, CAST(count(*) AS BIGINT) AS TOTAL_HURTOS FROM cleaned "
    "GROUP BY MUNICIPIO, DEPARTAMENTO "
    "ORDER BY TOTAL_HURTOS DESC, MUNICIPIO ASC NULLS FIRST, DEPARTAMENTO ASC NULLS FIRST LIMIT 10"
)

TOP_GENDER_WEAPON_SQL = _over_cleaned(
    "SELECT GENERO, ARMA_MEDIO, CAST(count(*) AS BIGINT) AS TOTAL FROM cleaned GROUP BY GENERO, ARMA_MEDIO "
    "ORDER BY TOTAL DESC, GENERO ASC NULLS FIRST, ARMA_MEDIO ASC NULLS FIRST LIMIT 10"
)

TOP5_DEPARTMENTS_SQL = _over_cleaned(
    "SELECT DEPARTAMENTO, CAST(count(*) AS BIGINT) AS TOTAL FROM cleaned GROUP BY DEPARTAMENTO "
    "ORDER BY TOTAL DESC, DEPARTAMENTO ASC NULLS FIRST LIMIT 5"
)

CHART_WEAPON_COUNTS_SQL = _over_cleaned(
    "SELECT ARMA_MEDIO, CAST(count(*) AS BIGINT) AS TOTAL FROM cleaned GROUP BY ARMA_MEDIO "
    "ORDER BY TOTAL DESC, ARMA_MEDIO ASC NULLS FIRST"
)

CHART_TIME_BAND_ORDER_SQL = _over_cleaned(
    "SELECT FRANJA_HORARIA, CAST(count(*) AS BIGINT) AS TOTAL FROM cleaned GROUP BY FRANJA_HORARIA "
    "ORDER BY list_position(['MADRUGADA', 'MAÑANA', 'TARDE', 'NOCHE'], FRANJA_HORARIA)"
)

SEARCH_MUNICIPALITY_SQL = _over_cleaned(
    "SELECT DEPARTAMENTO, MUNICIPIO, FECHA_HECHO, HORA_HECHO, GENERO, GRUPO_ETARIO, ARMA_MEDIO, ZONA, "
    "CANTIDAD, FECHA, ANIO, MES, DIA_SEMANA, HORA_INT, FRANJA_HORARIA FROM cleaned "
    "WHERE contains(upper(MUNICIPIO), 'BOGOTÁ')"
)


def _profile_row(column: str) -> str:
    text = column != "CANTIDAD"
    filled = f"{column} IS NOT NULL" + (f" AND regexp_replace({column}, '\\s', '', 'g') <> ''" if text else "")
    if column == "FECHA_HECHO":
        invalid = (
            f"{filled} AND (NOT regexp_full_match(FECHA_HECHO, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            "OR TRY_CAST(FECHA_HECHO AS DATE) IS NULL)"
        )
    elif column == "HORA_HECHO":
        hour = "substr(HORA_HECHO, 1, 2)"
        invalid = (
            f"{filled} AND (NOT regexp_full_match({hour}, ' *[+-]?[0-9]+ *') "
            f"OR coalesce(TRY_CAST(trim({hour}) AS INTEGER) NOT BETWEEN 0 AND 23, TRUE))"
        )
    elif column == "CANTIDAD":
        invalid = "CANTIDAD IS NOT NULL AND CANTIDAD < 1"
    else:
        invalid = "FALSE"
    blank = f"{column} IS NOT NULL AND regexp_replace({column}, '\\s', '', 'g') = ''" if text else "FALSE"
    return (
        f"SELECT '{column}' AS COLUMNA, CAST(count(*) AS BIGINT) AS TOTAL, "
        f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS NULOS, "
        f"CAST(count(*) FILTER (WHERE {blank}) AS BIGINT) AS VACIOS, "
        f"CAST(count(*) FILTER (WHERE {invalid}) AS BIGINT) AS INVALIDOS FROM incident_reports"
    )


INCIDENT_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_row(c)
    for c in [
        "DEPARTAMENTO", "MUNICIPIO", "FECHA_HECHO", "HORA_HECHO", "GENERO",
        "GRUPO_ETARIO", "ARMA_MEDIO", "ZONA", "CANTIDAD",
    ]
)

PLACE_NAME_VARIANTS_SQL = """
SELECT COLUMNA, CLAVE, VARIANTE, CAST(TOTAL AS BIGINT) AS TOTAL,
       CAST(count(*) OVER (PARTITION BY COLUMNA, CLAVE) AS BIGINT) AS VARIANTES
FROM (
  SELECT COLUMNA, VARIANTE, regexp_replace(upper(strip_accents(trim(VARIANTE))), '\\s+', ' ', 'g') AS CLAVE,
         count(*) AS TOTAL
  FROM (SELECT 'DEPARTAMENTO' AS COLUMNA, DEPARTAMENTO AS VARIANTE FROM incident_reports
        UNION ALL
        SELECT 'MUNICIPIO' AS COLUMNA, MUNICIPIO AS VARIANTE FROM incident_reports)
  WHERE VARIANTE IS NOT NULL
  GROUP BY COLUMNA, VARIANTE
)
"""


def _stacked(report: str, sql: str, first: str | None, second: str | None, total: str, share: str | None) -> str:
    one = f"CAST({first} AS VARCHAR)" if first else "CAST(NULL AS VARCHAR)"
    two = f"CAST({second} AS VARCHAR)" if second else "CAST(NULL AS VARCHAR)"
    pct = share or "CAST(NULL AS DOUBLE)"
    return f"SELECT '{report}' AS REPORTE, {one} AS CLAVE_1, {two} AS CLAVE_2, {total} AS TOTAL, {pct} AS PORCENTAJE FROM ({sql})"


INCIDENT_HOTSPOT_HOURS_SQL = _over_cleaned(
    """SELECT DEPARTAMENTO, MUNICIPIO, HORA_INT, CAST(TOTAL AS BIGINT) AS TOTAL,
       CAST(TOTAL_MUNICIPIO AS BIGINT) AS TOTAL_MUNICIPIO,
       ((TOTAL * 20000 + TOTAL_MUNICIPIO) // (2 * TOTAL_MUNICIPIO)) / 100.0 AS PORCENTAJE
FROM (SELECT DEPARTAMENTO, MUNICIPIO, HORA_INT, count(*) AS TOTAL,
             sum(count(*)) OVER (PARTITION BY DEPARTAMENTO, MUNICIPIO) AS TOTAL_MUNICIPIO,
             row_number() OVER (PARTITION BY DEPARTAMENTO, MUNICIPIO ORDER BY count(*) DESC, HORA_INT ASC) AS rn
      FROM cleaned WHERE HORA_INT BETWEEN 0 AND 23 GROUP BY DEPARTAMENTO, MUNICIPIO, HORA_INT)
WHERE rn = 1"""
)


# The batch job's ten reports stacked in long form, one statement per report.
BATCH_INCIDENT_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _stacked("dataset_overview", DATASET_OVERVIEW_SQL, None, None, "TOTAL_REGISTROS", None),
        _stacked("top_departments", TOP_DEPARTMENTS_SQL, "DEPARTAMENTO", None, "TOTAL_HURTOS", None),
        _stacked("share_by_gender", SHARE_BY_GENDER_SQL, "GENERO", None, "TOTAL", "PORCENTAJE"),
        _stacked("share_by_age_group", SHARE_BY_AGE_GROUP_SQL, "GRUPO_ETARIO", None, "TOTAL", "PORCENTAJE"),
        _stacked("share_by_weapon", SHARE_BY_WEAPON_SQL, "ARMA_MEDIO", None, "TOTAL", "PORCENTAJE"),
        _stacked("share_by_zone", SHARE_BY_ZONE_SQL, "ZONA", None, "TOTAL", "PORCENTAJE"),
        _stacked("share_by_time_band", SHARE_BY_TIME_BAND_SQL, "FRANJA_HORARIA", None, "TOTAL", "PORCENTAJE"),
        _stacked("count_by_weekday", COUNT_BY_WEEKDAY_SQL, "DIA_SEMANA", None, "TOTAL", None),
        _stacked("top_municipalities", TOP_MUNICIPALITIES_SQL, "MUNICIPIO", "DEPARTAMENTO", "TOTAL_HURTOS", None),
        _stacked("top_gender_weapon", TOP_GENDER_WEAPON_SQL, "GENERO", "ARMA_MEDIO", "TOTAL", None),
    ]
)

INCIDENT_STORE_REFRESH_SQL = _over_cleaned(
    """SELECT DEPARTAMENTO, MUNICIPIO, FECHA_HECHO, HORA_HECHO, GENERO, GRUPO_ETARIO, ARMA_MEDIO, ZONA, CANTIDAD,
       FECHA, ANIO, MES, DIA_SEMANA, HORA_INT,
       CASE WHEN HORA_INT BETWEEN 0 AND 23 THEN FRANJA_HORARIA ELSE 'NO ESPECIFICADO' END AS FRANJA_HORARIA,
       (['DOMINGO', 'LUNES', 'MARTES', 'MIÉRCOLES', 'JUEVES', 'VIERNES', 'SÁBADO'])[DIA_SEMANA] AS NOMBRE_DIA
FROM cleaned"""
)
