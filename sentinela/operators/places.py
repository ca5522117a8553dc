"""Operators on place names: prevailing spellings, and what happened in each place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentinela.functions.labels import place_name

PLACE = ["DEPARTAMENTO", "MUNICIPIO"]


def most_frequent(value: str, weight: Column) -> Column:
    """Aggregate: the non-null ``value`` with the greatest ``weight``, ties going to the first by code point."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(-weight, F.col(value).alias("value"))))["value"]


def standardize_places(df: DataFrame, department: str = "DEPARTAMENTO", municipality: str = "MUNICIPIO") -> DataFrame:
    """``df`` with each spelling of a department or municipality replaced by the prevailing one.

    Spellings belong together when they differ only in case, accents or
    surrounding white space, municipalities only inside one department. Nulls
    stay. The spelling in most rows wins, ties going to the first by code point.
    """
    spelled = df.groupBy(F.col(department).alias("_d"), F.col(municipality).alias("_m")).agg(F.count(F.lit(1)).alias("_n"))
    spelled = spelled.withColumns({"_dk": _group_key("_d"), "_mk": _group_key("_m")})

    def prevailing(spelling: str, group: list[str]) -> DataFrame:
        totals = spelled.groupBy(*group, spelling).agg(F.sum("_n").alias("_n"))
        return totals.groupBy(*group).agg(most_frequent(spelling, F.col("_n")).alias(f"{spelling}_new"))

    renamed = (
        spelled.join(prevailing("_d", ["_dk"]), "_dk")
        .join(prevailing("_m", ["_dk", "_mk"]), ["_dk", "_mk"])
        .select("_d", "_m", "_d_new", "_m_new")
        # most rows carry the prevailing spelling already and meet no partner below
        .where(~(F.col("_d").eqNullSafe(F.col("_d_new")) & F.col("_m").eqNullSafe(F.col("_m_new"))))
        .withColumn("_found", F.lit(True))
    )
    joined = df.join(renamed, df[department].eqNullSafe(renamed["_d"]) & df[municipality].eqNullSafe(renamed["_m"]), "left")
    new = {department: "_d_new", municipality: "_m_new"}
    return joined.select(
        *[F.when(F.col("_found"), F.col(new[c])).otherwise(df[c]).alias(c) if c in new else df[c] for c in df.columns]
    )


def _group_key(column: str) -> Column:
    """Folded name with a mark before it, so that null has a key of its own: the empty text."""
    return F.coalesce(F.concat(F.lit("="), place_name(F.col(column))), F.lit(""))


def with_place(df: DataFrame, department: str, municipality: str) -> DataFrame:
    """``df`` with the folded names of its place in ``_department`` and ``_municipality``."""
    return df.withColumns({"_department": place_name(F.col(department)), "_municipality": place_name(F.col(municipality))})


def sensor_coverage(incidents: DataFrame, events: DataFrame) -> DataFrame:
    """Per place in either table: incidents, distinct sensors and incidents per sensor.

    Both sides are counted before they meet, so the full join sees one row per
    place. Events without a department or municipality have no place.
    """
    thefts = with_place(incidents, *PLACE).groupBy("_department", "_municipality").agg(F.count(F.lit(1)).alias("_thefts"))
    placed = with_place(events, "departamento", "municipio").where("_department is not null and _municipality is not null")
    sensors = placed.groupBy("_department", "_municipality").agg(F.count_distinct("sensor_id").alias("_sensors"))
    both = thefts.join(sensors, ["_department", "_municipality"], "full")
    counted = both.select(
        F.col("_department").alias("DEPARTAMENTO"),
        F.col("_municipality").alias("MUNICIPIO"),
        F.coalesce("_thefts", F.lit(0)).alias("INCIDENTES"),
        F.coalesce("_sensors", F.lit(0)).alias("SENSORES"),
    )
    return counted.withColumn("INCIDENTES_POR_SENSOR", F.col("INCIDENTES") / F.nullif("SENSORES", F.lit(0)))


def theft_history(incidents: DataFrame) -> DataFrame:
    """Per place: incidents, incidents by hour of day as a map, and the most frequent weapon or means."""
    place = ["_department", "_municipality"]
    counts = with_place(incidents, *PLACE).groupBy(*place, "HORA_INT", "ARMA_MEDIO").agg(F.count(F.lit(1)).alias("_n"))
    hour = F.when(F.col("HORA_INT").isNotNull(), F.struct("HORA_INT", "_n"))
    by_hour = counts.groupBy(*place, "HORA_INT").agg(F.sum("_n").alias("_n")).groupBy(*place).agg(
        F.sum("_n").alias("INCIDENTES"), F.map_from_entries(F.collect_list(hour)).alias("_by_hour")
    )
    by_weapon = counts.groupBy(*place, "ARMA_MEDIO").agg(F.sum("_n").alias("_n")).groupBy(*place).agg(
        most_frequent("ARMA_MEDIO", F.col("_n")).alias("ARMA_FRECUENTE")
    )
    return by_hour.join(by_weapon, place)


# Age groups of the incidents and the census column that counts their residents.
AGE_GROUPS = {
    "MENORES": "MENORES",
    "ADOLESCENTES": "ADOLESCENTES",
    "JOVENES": "JOVENES",
    "ADULTOS": "ADULTOS",
    "ADULTOS MAYORES": "ADULTOS_MAYORES",
}


def _counted(residents: str) -> Column:
    """Residents of a block, null or negative counting as 0."""
    return F.greatest(F.coalesce(residents, F.lit(0)), F.lit(0))


def theft_rates(incidents: DataFrame, blocks: DataFrame, per: float = 100_000.0) -> DataFrame:
    """Per place in either table: incidents, residents, and incidents per 100,000 residents, plain and age-adjusted.

    The adjusted rate is what the place would have if its residents' ages were
    those of all places together: each age group's own rate, weighted by the
    group's share of all residents. Unknown age groups count in the plain rate only.
    """
    place = ["_department", "_municipality"]
    ages = list(AGE_GROUPS.items())
    thefts = with_place(incidents, *PLACE).groupBy(*place).agg(
        F.count(F.lit(1)).alias("_thefts"), *[F.count_if(F.col("GRUPO_ETARIO") == group).alias(f"_t_{column}") for group, column in ages]
    )
    people = with_place(blocks, *PLACE).where("_department is not null and _municipality is not null").groupBy(*place).agg(
        *[F.sum(_counted(column)).alias(f"_r_{column}") for _, column in ages]
    )
    totals = people.agg(*[F.coalesce(F.sum(f"_r_{column}"), F.lit(0)).alias(column) for _, column in ages]).first()
    everyone = max(sum(totals), 1)

    def residents(column: str) -> Column:
        return F.coalesce(f"_r_{column}", F.lit(0))

    inhabitants = sum((residents(column) for _, column in ages), F.lit(0))
    rates = (
        F.coalesce(F.coalesce(f"_t_{column}", F.lit(0)) / F.nullif(residents(column), F.lit(0)), F.lit(0.0)) * (totals[column] / everyone)
        for _, column in ages
    )
    both = thefts.join(people, place, "full").select(
        F.col("_department").alias("DEPARTAMENTO"), F.col("_municipality").alias("MUNICIPIO"),
        F.coalesce("_thefts", F.lit(0)).alias("INCIDENTES"), inhabitants.cast("long").alias("HABITANTES"),
        (sum(rates, F.lit(0.0)) * per).alias("_adjusted"),
    )
    return both.select(
        "DEPARTAMENTO", "MUNICIPIO", "INCIDENTES", "HABITANTES",
        (F.col("INCIDENTES") * per / F.nullif("HABITANTES", F.lit(0))).alias("TASA"),
        F.when(F.col("HABITANTES") > 0, F.col("_adjusted")).alias("TASA_AJUSTADA"),
    )


def thefts_by_block(blocks: DataFrame, rates: DataFrame) -> DataFrame:
    """``blocks`` with ``HURTOS``: the part of its place's incidents that falls to each by its share of residents.

    ``rates`` is a result of ``theft_rates``. Blocks with a null name get 0.
    """
    residents = sum((_counted(column).cast("long") for column in AGE_GROUPS.values()), F.lit(0))
    each = rates.where("HABITANTES > 0").select(
        F.col("DEPARTAMENTO").alias("_department"), F.col("MUNICIPIO").alias("_municipality"),
        (F.col("INCIDENTES") / F.col("HABITANTES")).alias("_each"),
    )
    shared = with_place(blocks, *PLACE).join(each, ["_department", "_municipality"], "left")
    return shared.select(*[blocks[c] for c in blocks.columns], F.coalesce(residents * F.col("_each"), F.lit(0.0)).alias("HURTOS"))
