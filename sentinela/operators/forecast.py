"""Expected daily counts per group, from a damped trend, a weekday pattern and the season.

Everything is learned from sums over daily totals, one row per group and day,
so the work is spread by group and no series is ever loaded as a whole.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_forecast(
    rows: DataFrame,
    group: str,
    day: str,
    *,
    first_day: date,
    horizon_days: int = 28,
    history_weeks: int = 26,
    weekday_weeks: float = 4.0,
    season_rows: float = 200.0,
) -> DataFrame:
    """``(group, day, PRONOSTICO)``: expected rows per group and day of the horizon.

    Learns only from rows dated before ``first_day``; every group with such a
    row gets a forecast, 0 if it has none in the last ``history_weeks``. Days
    without rows count as 0. The straight line through the days' totals is
    flattened the more, the less it stands out from their scatter, and each
    weekday's share is drawn towards an even one as if ``weekday_weeks`` more
    weeks had been even. The season is that of all groups together: how each
    week of the horizon stood out a year before, drawn towards not at all as if
    ``season_rows`` more rows had been ordinary.
    """
    n = 7 * history_weeks
    past = rows.where(F.col(day) < F.lit(first_day))
    daily = past.groupBy(group, day).agg(F.count(F.lit(1)).alias("_y"))
    # days are numbered around the middle of the history, so that their sum is zero
    at = F.date_diff(F.lit(first_day), day).cast("double")
    recent = at <= n
    place = (n + 1) / 2 - at

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(F.when(recent, value)), F.lit(0.0))

    y = F.col("_y").cast("double")
    sums = daily.groupBy(group).agg(
        total(y).alias("_sum"), total(y * place).alias("_tilt"), total(y * y).alias("_squares"),
        F.array(*[total(F.when(F.dayofweek(day) == d, y)) for d in range(1, 8)]).alias("_weekdays"),
    )
    spread = n * (n * n - 1) / 12  # sum of the squared day numbers
    mean, slope = F.col("_sum") / n, F.col("_tilt") / spread
    scatter = (F.col("_squares") - n * mean * mean - slope * slope * spread) / (n - 2)
    damped = slope * F.greatest(F.lit(0.0), 1 - scatter / F.nullif(slope * slope * spread, F.lit(0.0)))
    fitted = sums.select(group, "_weekdays", mean.alias("_mean"), F.coalesce(damped, F.lit(0.0)).alias("_slope"))

    ahead = F.sequence(F.lit(first_day), F.lit(first_day + timedelta(days=horizon_days - 1)))
    days = fitted.withColumn(day, F.explode(ahead))
    even_weeks = F.lit(weekday_weeks) * F.col("_mean")
    on_weekday = (F.element_at("_weekdays", F.dayofweek(day)) + even_weeks) / (history_weeks + weekday_weeks)
    season = _season(daily, day, first_day, horizon_days, season_rows)
    days = days.withColumn("_week", _week(day, first_day)).join(season, "_week")
    level = F.col("_mean") + F.col("_slope") * ((n + 1) / 2 + F.date_diff(day, F.lit(first_day)))
    expected = F.coalesce(level * on_weekday * F.col("_season") / F.nullif("_mean", F.lit(0.0)), F.lit(0.0))
    return days.select(group, day, F.greatest(expected, F.lit(0.0)).alias("PRONOSTICO"))


def _week(day: str, first_day: date) -> Column:
    return F.floor(F.date_diff(day, F.lit(first_day)) / 7).cast("int")


def _season(daily: DataFrame, day: str, first_day: date, horizon_days: int, season_rows: float, weeks_before: int = 12) -> DataFrame:
    """``(_week, _season)``: rows per week of the horizon a year earlier, against the weeks before it."""
    year_ago = first_day - timedelta(weeks=52)
    start = F.lit(year_ago - timedelta(weeks=weeks_before))
    last_week = (horizon_days - 1) // 7
    by_week = daily.where(F.col(day) >= start).groupBy(_week(day, year_ago).alias("_week")).agg(F.sum("_y").alias("_rows"))
    usual = F.coalesce(F.sum(F.when(F.col("_week") < 0, F.col("_rows"))), F.lit(0)) / weeks_before
    then = F.map_from_entries(F.collect_list(F.when(F.col("_week").between(0, last_week), F.struct("_week", "_rows"))))
    weeks = by_week.agg(usual.alias("_usual"), then.alias("_then")).select(
        "_usual", "_then", F.explode(F.sequence(F.lit(0), F.lit(last_week))).alias("_week")
    )
    rows = F.coalesce(F.try_element_at("_then", "_week"), F.lit(0))
    ratio = (rows + season_rows) / (F.col("_usual") + season_rows)
    # a series that began or paused a year ago says little about the season
    return weeks.select("_week", F.least(F.greatest(ratio, F.lit(0.5)), F.lit(2.0)).alias("_season"))
