"""Build, validate and join the calendar dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    calendar_attributes,
    day_spellings,
    format_iso_date,
    parse_day,
)
from tillroll.sizing import fits_tasks


def build_calendar(days: DataFrame) -> DataFrame:
    """Derive the ten calendar columns from the date column ``day``."""
    day = F.col("day")
    attributes = (
        column.alias(name) for name, column in calendar_attributes(day).items()
    )
    return days.select(format_iso_date(day).alias("date_id"), *attributes)


def calendar_for_orders(headers: DataFrame) -> DataFrame:
    """Build a calendar covering every day of each year that appears in ``headers``."""
    dates = headers.select("date_id").distinct()
    years = dates.select(
        F.trunc(parse_day(F.col("date_id")), "year").alias("first")
    ).distinct()
    days = F.sequence("first", F.last_day(F.add_months("first", 11)))
    return build_calendar(years.select(F.explode(days).alias("day")))


def calendar_errors(calendar: DataFrame) -> DataFrame:
    """Find rows whose attributes do not match their date, and list the mismatched columns."""
    day = F.col("day")
    mismatches = (
        F.when(~F.col(name).eqNullSafe(expected), name)
        for name, expected in calendar_attributes(day).items()
    )
    wrong_fields = F.when(day.isNull(), "date_id").otherwise(
        F.concat_ws(",", *mismatches)
    )
    return (
        calendar.withColumn("day", parse_day(F.col("date_id")))
        .select("date_id", wrong_fields.alias("wrong_fields"))
        .where(F.col("wrong_fields") != "")
    )


def invalid_dates(df: DataFrame) -> DataFrame:
    """Return the rows whose ``date_id`` cannot be parsed as a date."""
    return df.where(parse_day(F.col("date_id")).isNull())


def _explode_date_formats(calendar: DataFrame) -> DataFrame:
    """Explode valid calendar rows into one row per ``date_id`` format, adding the parsed ``day``."""
    valid_dates = calendar.withColumn("day", parse_day(F.col("date_id"))).where(
        "day IS NOT NULL"
    )
    return valid_dates.withColumn("date_id", F.explode(day_spellings(F.col("day"))))


def join_days(
    df: DataFrame, calendar: DataFrame, how: str, once: bool = False
) -> DataFrame:
    """Join ``df`` to the calendar by date. With ``once``, deduplicate dates and add only ``day``.

    Joining on every supported date format avoids parsing dates on the large side.
    Falls back to a shuffle join if the calendar is too large to broadcast.
    """
    date_lookup = _explode_date_formats(calendar)
    if once:
        date_lookup = date_lookup.select("date_id", "day").distinct()
    return df.join(
        F.broadcast(date_lookup) if fits_tasks(calendar) else date_lookup,
        "date_id",
        how,
    )


def join_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Inner-join ``df`` to the calendar by date, adding ``day`` and zero-padding ``date_id``."""
    return join_days(df, calendar, "inner").withColumn(
        "date_id", format_iso_date(F.col("day"))
    )


def dated_orders(headers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return distinct, non-null (order_number, location_id, day) for dates in the calendar."""
    dated_headers = join_days(headers.dropna(), calendar, "inner")
    return dated_headers.select("order_number", "location_id", "day").distinct()
