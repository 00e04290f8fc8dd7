"""Item demand metrics. Periods without sales are accounted for without generating rows for them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import format_iso_date, week_index
from tillroll.functions.money import to_wide_decimal
from tillroll.operators.joins import join_aggregated
from tillroll.operators.sales import Sales, sum_columns
from tillroll.sources.workspace import materialize


def _weekly_units(sales: Sales) -> DataFrame:
    sales_with_week = sales.sold().with_order_columns(week=week_index(F.col("day")))
    return sales_with_week.totals("item_id", "week", units=F.col("quantity"))


def demand_variability(sales: Sales) -> DataFrame:
    """Compute the mean, standard deviation and coefficient of variation of weekly units.

    Each item's statistics cover all weeks from its first sale to its last.
    """
    item_stats = (
        _weekly_units(sales)
        .groupBy("item_id")
        .agg(
            (F.max("week") - F.min("week") + 1).alias("weeks"),
            F.count("*").cast("int").alias("sale_weeks"),
            F.sum(to_wide_decimal("units") * to_wide_decimal("units")).alias("squares"),
            *sum_columns("units"),
        )
    )
    # Use exact integers until the square root, so that a constant series has a stddev of exactly 0.
    scaled_stddev = F.sqrt(
        F.col("squares") * F.col("weeks")
        - to_wide_decimal("units") * to_wide_decimal("units")
    )
    return item_stats.select(
        "item_id",
        "weeks",
        (F.col("weeks") - F.col("sale_weeks")).alias("zero_weeks"),
        (F.col("units") / F.col("weeks")).alias("mean_units"),
        (scaled_stddev / F.col("weeks")).alias("stddev_units"),
        (scaled_stddev / F.col("units")).alias("variation"),
    )


def croston_demand_rate(sales: Sales, alpha: float) -> DataFrame:
    """Estimate weekly demand with Croston's method, smoothing demand sizes and intervals.

    The recurrence is unrolled into one weight per week, so it can be computed as a weighted sum.
    """
    latest_first_window = Window.partitionBy("item_id").orderBy(F.desc("week"))
    interval = F.col("week") - F.lead("week").over(latest_first_window)
    decay = F.pow(F.lit(1 - alpha), F.row_number().over(latest_first_window) - 1)
    weighted_weeks = _weekly_units(sales).select(
        "item_id",
        "units",
        F.coalesce(interval, F.lit(1)).alias("gap"),
        (decay * F.when(interval.isNull(), 1.0).otherwise(alpha)).alias("weight"),
    )
    item_stats = weighted_weeks.groupBy("item_id").agg(
        F.count("*").cast("int").alias("sale_weeks"),
        F.sum(F.col("weight") * F.col("units")).alias("demand_size"),
        F.sum(F.col("weight") * F.col("gap")).alias("demand_interval"),
    )
    return item_stats.withColumn(
        "weekly_rate", F.col("demand_size") / F.col("demand_interval")
    )


def suspected_stockouts(sales: Sales, min_expected_lines: int) -> DataFrame:
    """Find gaps in an item's sales that are unlikely given the location's sales volume.

    Gaps are measured in lines sold at the location, so closures and slow weeks do not cause false
    positives. Expected lines are the gap length times the item's share of the location's lines
    from its first sale day there to its last.
    """
    location_item_key = ["location_id", "item_id"]
    daily = materialize(
        sales.sold()
        .at_known_locations()
        .totals(*location_item_key, "day", lines=F.lit(1))
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("location_id").orderBy("day")
    )
    running_totals = (
        daily.groupBy("location_id", "day")
        .agg(*sum_columns("lines"))
        .withColumns(
            {"opens": cumulative_lines - F.col("lines"), "closes": cumulative_lines}
        )
        .drop("lines")
    )
    item_window = Window.partitionBy(*location_item_key).orderBy("day")
    lifetime_window = item_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gaps = join_aggregated(daily, running_totals, ["location_id", "day"]).select(
        *location_item_key,
        F.date_add(F.lag("day").over(item_window), 1).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
        (F.col("opens") - F.lag("closes").over(item_window)).alias("location_lines"),
        F.sum("lines").over(lifetime_window).alias("own"),
        (
            F.max("closes").over(lifetime_window) - F.min("opens").over(lifetime_window)
        ).alias("all"),
    )
    scaled_expected_lines = to_wide_decimal("location_lines") * to_wide_decimal("own")
    return gaps.where(
        scaled_expected_lines >= to_wide_decimal("all") * min_expected_lines
    ).select(
        *location_item_key,
        format_iso_date(F.col("first_day")).alias("first_date"),
        format_iso_date(F.col("last_day")).alias("last_date"),
        "location_lines",
        (scaled_expected_lines.cast("double") / F.col("all")).alias("expected_lines"),
    )
