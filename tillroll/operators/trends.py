"""Revenue time series.

All windows run over daily, weekly or monthly aggregates, so a window partition has at most one row
per calendar day. ``per`` lists extra grouping columns, such as ``["location_id"]``, and produces
one series per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.functions.dates import format_iso_date, iso_year, yearmonth
from tillroll.functions.money import from_cents
from tillroll.operators.revenue import sales_by, totals
from tillroll.operators.sales import Sales, sum_columns


def _growth(current: Column, prior: Column) -> Column:
    return F.try_divide(current - prior, prior).alias("growth")


def year_to_date(sales: Sales, per: Sequence[str] = ()) -> DataFrame:
    """Compute monthly revenue with a running total that resets each year."""
    ytd_window = Window.partitionBy(*per, "the_year").orderBy("yearmonth")
    running_total = from_cents(F.sum("cents").over(ytd_window)).alias("amount_ytd")
    keys = [*per, "the_year", "yearmonth"]
    return totals(sales, *keys).select(*keys, "amount", running_total)


def month_growth(sales: Sales, per: Sequence[str] = ()) -> DataFrame:
    """Compute monthly revenue and its growth over the previous month with sales."""
    prior_cents = F.lag("cents").over(Window.partitionBy(*per).orderBy("yearmonth"))
    monthly_totals = totals(sales, *per, "yearmonth")
    return monthly_totals.select(
        *per, "yearmonth", "amount", _growth(F.col("cents"), prior_cents)
    )


def moving_average(sales: Sales, days: int, per: Sequence[str] = ()) -> DataFrame:
    """Compute daily revenue and its moving average over the last ``days`` days with sales."""
    check_between(1, days=days)
    window = (
        Window.partitionBy(*per).orderBy("day").rowsBetween(1 - days, Window.currentRow)
    )
    mean = F.sum("cents").over(window) / F.count("*").over(window)
    return totals(sales, *per, "day").select(
        *per,
        format_iso_date(F.col("day")).alias("date_id"),
        "amount",
        from_cents(mean).alias("amount_ma")
    )


def like_for_like_growth(sales: Sales) -> DataFrame:
    """Compute monthly year-over-year growth across locations with sales in both months."""
    month_window = Window.partitionBy("location_id").orderBy(
        F.col("yearmonth").cast("long")
    )
    return (
        sales.at_known_locations()
        .totals("location_id", "yearmonth")
        .withColumn("prior", F.sum("cents").over(month_window.rangeBetween(-100, -100)))
        .where("prior IS NOT NULL")
        .groupBy("yearmonth")
        .agg(F.count("*").alias("locations"), *sum_columns("cents", "prior"))
        .select(
            "yearmonth",
            "locations",
            from_cents("cents").alias("amount"),
            from_cents("prior").alias("prior_amount"),
            _growth(F.col("cents"), F.col("prior")),
        )
    )


def weekly_year_over_year(sales: Sales) -> DataFrame:
    """Compute orders and revenue per location and ISO week, with that week's prior-year revenue."""
    day = F.col("day")
    weekly = sales.at_known_locations().with_order_columns(
        iso_year=iso_year(day), iso_week=F.weekofyear(day)
    )
    week_window = Window.partitionBy("location_id", "iso_week").orderBy("iso_year")
    return (
        sales_by(weekly, ["location_id", "iso_year", "iso_week"])
        .withColumn(
            "prior_amount", F.max("amount").over(week_window.rangeBetween(-1, -1))
        )
        .drop("lines", "units")
    )


def seasonal_adjustment(sales: Sales) -> DataFrame:
    """Seasonally adjust each location's monthly revenue using the ratio-to-moving-average method.

    The trend is a centred 13-month moving average with half-weighted endpoints. A calendar month's
    factor is its mean revenue-to-trend ratio where the trend is positive, normalized so the twelve
    factors average 1. A location's factors are null unless all twelve are known and positive.
    """
    monthly = sales.at_known_locations().with_order_columns(
        month=F.trunc("day", "month")
    )
    location_window = Window.partitionBy("location_id")
    month_window = location_window.orderBy("month")
    fill_end = F.coalesce(F.add_months(F.lead("month").over(month_window), -1), "month")
    gap_filled = (
        monthly.totals("location_id", "month")
        .withColumn("months", F.sequence("month", fill_end, F.expr("INTERVAL 1 MONTH")))
        .select("location_id", "cents", F.posexplode("months").alias("pause", "month"))
        .withColumn("cents", F.when(F.col("pause") == 0, F.col("cents")).otherwise(0))
    )
    endpoint_sum = F.lag("cents", 6).over(month_window) + F.lead("cents", 6).over(
        month_window
    )
    trend = (
        2 * F.sum("cents").over(month_window.rowsBetween(-5, 5)) + endpoint_sum
    ) / 24
    ratio = F.when(F.col("trend") > 0, F.try_divide("cents", "trend"))
    # The first twelve rows cover each calendar month exactly once.
    valid_factor = F.when(
        (F.col("number") <= 12) & (F.col("season") > 0), F.col("season")
    )
    has_all_factors = F.count(valid_factor).over(location_window) == 12
    factor = F.when(
        has_all_factors, F.col("season") / F.avg(valid_factor).over(location_window)
    )
    season_window = Window.partitionBy("location_id", F.month("month"))
    return (
        gap_filled.withColumns(
            {"trend": trend, "number": F.row_number().over(month_window)}
        )
        .withColumn("season", F.avg(ratio).over(season_window))
        .withColumn("seasonal_factor", factor)
        .select(
            "location_id",
            yearmonth(F.col("month")).alias("yearmonth"),
            from_cents("cents").alias("amount"),
            from_cents("trend").alias("trend"),
            "seasonal_factor",
            (from_cents("cents") / F.col("seasonal_factor")).alias("adjusted_amount"),
        )
    )
