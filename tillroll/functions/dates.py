"""Column expressions for business dates, calendar attributes and timestamps.

All functions are independent of the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_day(text: Column) -> Column:
    """Parse ``text`` as a yyyy-M-d date with optional zero padding; return null if invalid."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def date_literal(day: date) -> Column:
    """Return ``day`` as a SQL date literal."""
    return F.expr(f"DATE '{day.isoformat()}'")


def format_iso_date(day: Column) -> Column:
    """Format a date as yyyy-MM-dd, so that the strings sort chronologically."""
    return day.cast("date").cast("string")


def day_spellings(day: Column) -> Column:
    """Return the one to four zero-padding variants that ``parse_day`` parses as ``day``."""
    padded = format_iso_date(day)
    return F.array_distinct(
        F.array(
            padded,
            F.regexp_replace(padded, "-0(?=.-)", "-"),
            F.regexp_replace(padded, "-0(?=.$)", "-"),
            F.regexp_replace(padded, "-0", "-"),
        )
    )


def yearmonth(day: Column) -> Column:
    """Return the year and month of a date as a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def iso_year(day: Column) -> Column:
    """Return the ISO week-numbering year, e.g. 2020 for 2021-01-03."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return the nine numeric attributes of a calendar row, in column order.

    ``the_week`` is the ISO week while ``the_year`` is the calendar year, so the pair does not
    uniquely identify a week around New Year. ``the_period`` is the ten-day period of the month
    (days 1-10, 11-20, or 21 onward).
    """
    day_of_month = F.dayofmonth(day)
    return {
        "yearmonth": yearmonth(day),
        "the_year": F.year(day),
        "the_month": F.month(day),
        "the_day": day_of_month,
        "the_weekday": iso_weekday(day),
        "the_week": F.weekofyear(day),
        "the_quarter": F.quarter(day),
        "the_period": F.when(day_of_month <= 10, 1)
        .when(day_of_month <= 20, 2)
        .otherwise(3),
        "half_month": F.when(day_of_month <= 15, 1).otherwise(2),
    }


def week_index(day: Column) -> Column:
    """Return a sequential week index, with weeks running from Monday to Sunday."""
    return F.floor((F.unix_date(day) + 3) / 7).cast("int")


def month_index(day: Column) -> Column:
    """Return a sequential month index."""
    return F.year(day) * 12 + F.month(day) - 1


def quarter_index(day: Column) -> Column:
    """Return a sequential quarter index."""
    return F.year(day) * 4 + F.quarter(day) - 1


def to_utc_instant(clock_time: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC, for functions that require a TIMESTAMP.

    A plain cast would use the session time zone and shift times around DST transitions.
    """
    return F.timestamp_seconds((clock_time - F.expr(_EPOCH)).cast("decimal(18,6)"))


def clock_micros(clock_time: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return F.unix_micros(to_utc_instant(clock_time))


def time_bucket(clock_time: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of ``duration`` that contains ``clock_time``."""
    return F.floor(
        F.unix_seconds(to_utc_instant(clock_time)) / duration.total_seconds()
    )


def interval(duration: timedelta) -> Column:
    """Return ``duration`` as a SQL interval literal, rounded down to whole seconds."""
    return F.expr(f"INTERVAL '{duration // timedelta(seconds=1)}' SECOND")
