"""Column expressions for incident dates, hours and time bands.

All of them are native Spark expressions, so they stay inside whole-stage
code generation and never raise on bad input: a value that does not parse
becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.schemas import DATE_PATTERN, EARLY_HOURS_BAND, TIME_BANDS, UTC_OFFSET_HOURS, WEEKDAY_NAMES

# A date is only read when it has exactly four, two and two digits.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_CLOCK_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?\z"


def strict_date(text: Column) -> Column:
    """Date of ``yyyy-MM-dd`` text that names a real calendar day, else null.

    Unpadded parts, trailing times, other layouts, placeholders and
    impossible days such as 2024-02-30 all give null. The parsed date must
    format back to the same text, so a lenient (legacy) parser policy cannot
    roll an impossible day over into the next month.
    """
    parsed = F.try_to_date(text, DATE_PATTERN)
    return F.when(text.rlike(_ISO_DATE) & (F.date_format(parsed, DATE_PATTERN) == text), parsed)


def weekday_number(date: Column) -> Column:
    """Weekday with Sunday = 1 through Saturday = 7; null stays null."""
    return F.dayofweek(date)


def weekday_name(number: Column, names: dict[int, str] = WEEKDAY_NAMES) -> Column:
    """Name of a weekday given as the number of ``weekday_number``; null for any other number."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), number)


def hour_of_day(text: Column) -> Column:
    """Hour read from the first two characters of an ``HH:mm`` text.

    Blanks among the two are ignored, so `` 9:15`` gives 9 and `` 07:15`` gives
    0. No range check is made, so ``25:00`` gives 25. Text that is not an integer, such as ``9:`` from ``9:15``,
    gives null.
    """
    return F.trim(F.substring(text, 1, 2)).try_cast("int")


def local_moment(date: Column, clock: Column, utc_offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Instant of a local date and an ``HH:mm`` or ``HH:mm:ss`` time; null for any other text.

    The offset is given in hours, so the session's time zone plays no part.
    """

    def part(start: int) -> Column:
        return F.coalesce(F.substring(clock, start, 2).try_cast("long"), F.lit(0))

    seconds = F.unix_date(date).cast("long") * 86_400 + (part(1) - utc_offset_hours) * 3_600 + part(4) * 60 + part(7)
    return F.when(clock.rlike(_CLOCK_TIME), F.timestamp_seconds(seconds))


def local_hour(ts: Column, utc_offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """Hour of day of an instant in local time."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) + utc_offset_hours, F.lit(24)).cast("int")


def time_band(hour: Column, bands=TIME_BANDS, default: str = EARLY_HOURS_BAND, unknown: str | None = None) -> Column:
    """Label of the half-open hour band ``[first, end)`` holding ``hour``.

    Hours outside every band, null included, get ``default``; with ``unknown``
    null hours get that label instead.
    """
    expr = None if unknown is None else F.when(hour.isNull(), unknown)
    for label, first, end in bands:
        cond = (hour >= first) & (hour < end)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.lit(default) if expr is None else expr.otherwise(default)


def epoch_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
