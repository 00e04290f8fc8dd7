"""Revenue reports and extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import revenue, trends
from tillroll.operators.calendar import join_calendar
from tillroll.operators.sales import join_headers
from tillroll.plans._inputs import read_sales
from tillroll.sources.schemas import CALENDAR_NUMBERS, HEADER_SCHEMA
from tillroll.sources.stored import read_calendar, read_headers, read_lines


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count, net units and revenue by year.

    Returns are subtracted. An order with headers in two years counts toward both.
    """
    return sales_by_levels(spark, data_dir, ["the_year"])


def sales_by_levels(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[str] = ("location_id", "the_period", "the_weekday"),
) -> DataFrame:
    """Aggregate order count, net units and revenue by any calendar, location or item columns.

    Units and revenue are additive. Order counts may not be, because an order can span several
    groups. An unknown location or item forms its own group.
    """
    return revenue.sales_by(read_sales(spark, data_dir), levels).drop("lines")


def sales_in_calendar_slice(
    spark: SparkSession,
    data_dir: str,
    the_year: int | None = 2023,
    the_quarter: int | None = 2,
    the_month: int | None = None,
    half_month: int | None = 1,
    the_period: int | None = None,
) -> DataFrame:
    """Return sales rows matching the given calendar attributes; ``None`` disables a filter."""
    filtered_sales = read_sales(spark, data_dir).in_slice(
        the_year=the_year,
        the_quarter=the_quarter,
        the_month=the_month,
        half_month=half_month,
        the_period=the_period,
    )
    return filtered_sales.extract()


def sales_at_locations(
    spark: SparkSession,
    data_dir: str,
    location_ids: Sequence[str] = ("LC00001", "LC00003", "LC00102"),
) -> DataFrame:
    """Return sales rows for the given locations.

    IDs must match exactly; use ``misspelt_codes`` to find spelling variants to include.
    """
    return read_sales(spark, data_dir).at_locations(*location_ids).extract()


def lines_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join lines to their header's location and date, keeping dates missing from the calendar."""
    return join_headers(read_lines(spark, data_dir), read_headers(spark, data_dir))


def orders_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join headers to their calendar attributes, for counting visits without reading lines."""
    joined_df = join_calendar(
        read_headers(spark, data_dir), read_calendar(spark, data_dir)
    )
    return joined_df.select(*HEADER_SCHEMA.names, *CALENDAR_NUMBERS)


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, net units and revenue by year and order."""
    return revenue.totals(read_sales(spark, data_dir), "the_year", "order_number").drop(
        "cents"
    )


def item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate net units and revenue by year and item.

    Lines without an item are grouped under null, so totals reconcile with ``sales_by_year``.
    """
    totals_df = revenue.totals(read_sales(spark, data_dir), "the_year", "item_id")
    return totals_df.drop("lines", "cents")


def sales_rollup(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[str] = ("the_year", "the_quarter", "the_month"),
) -> DataFrame:
    """Roll up revenue along a hierarchy, by default from months to the grand total.

    ``gid`` is the grouping ID: 0 at the finest grain, with a bit set for each rolled-up level.
    """
    return revenue.rollup(read_sales(spark, data_dir), levels)


def sales_cube(
    spark: SparkSession,
    data_dir: str,
    levels: Sequence[str] = ("location_id", "the_year"),
) -> DataFrame:
    """Compute a revenue cube with all subtotals, by default over location and year.

    ``gid`` has a bit set for each rolled-up level, which distinguishes a subtotal from an unknown
    location.
    """
    return revenue.cube(read_sales(spark, data_dir), levels)


def sales_grouping_sets(
    spark: SparkSession,
    data_dir: str,
    sets: Sequence[Sequence[str]] = (
        ("the_year",),
        ("location_id",),
        ("the_year", "the_weekday"),
    ),
) -> DataFrame:
    """Aggregate revenue by several grouping sets in a single pass.

    ``gid`` identifies a row's grouping set, with a bit set for each level excluded from it.
    """
    return revenue.grouping_sets(read_sales(spark, data_dir), sets)


def location_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's share of annual revenue.

    The share is negative when refunds exceed sales, and null when the year's net revenue is zero.
    """
    return revenue.revenue_shares(
        read_sales(spark, data_dir), "the_year", "location_id"
    )


def largest_order_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue order per year, including ties at cent precision."""
    return revenue.top_members_by_revenue(
        read_sales(spark, data_dir), "the_year", "order_number"
    )


def best_item_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-revenue item per year, including ties at cent precision."""
    return revenue.top_members_by_revenue(
        read_sales(spark, data_dir).of_known_items(), "the_year", "item_id"
    )


def top_orders(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top ``count`` orders by revenue across all years.

    Ties are broken by order number, so the result is deterministic.
    """
    return revenue.top_orders(read_sales(spark, data_dir), count)


def top_items_per_location_quarter(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` items by revenue per location and quarter.

    Ties are broken by item ID. Sales with an unknown item or location are excluded.
    """
    sales = read_sales(spark, data_dir).at_known_locations()
    return revenue.top_items(sales, ["location_id", "the_year", "the_quarter"], count)


def discounts_and_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down gross revenue into discounts, refunds and net revenue by year and location.

    Gross revenue is units sold times unit price. The return rate is based on units, not on
    revenue.
    """
    return revenue.gross_to_net(
        read_sales(spark, data_dir), ["the_year", "location_id"]
    )


def order_value_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact order value percentiles by year and location.

    Percentiles are discrete: each is an observed order value, with no interpolation.
    """
    sales = read_sales(spark, data_dir)
    return revenue.order_value_percentiles(sales, ["the_year", "location_id"], percents)


def approx_order_value_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Compute approximate order value percentiles by year, without a full sort.

    An estimate's rank may be off by up to ``rank_error`` times the year's order count.
    """
    sales = read_sales(spark, data_dir)
    return revenue.approx_order_value_quantiles(
        sales, ["the_year"], percents, rank_error
    )


def year_to_date(
    spark: SparkSession, data_dir: str, per: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly revenue and its year-to-date running total.

    ``per`` lists additional grouping columns, such as location, giving one series per group.
    """
    return trends.year_to_date(read_sales(spark, data_dir), per)


def month_growth(
    spark: SparkSession, data_dir: str, per: Sequence[str] = ()
) -> DataFrame:
    """Compute monthly revenue and its growth over the previous month with sales.

    Growth is a fraction, and is null when there is no prior revenue to divide by.
    """
    return trends.month_growth(read_sales(spark, data_dir), per)


def moving_average(
    spark: SparkSession, data_dir: str, days: int = 7, per: Sequence[str] = ()
) -> DataFrame:
    """Compute daily revenue and its moving average over the last ``days`` trading days.

    Days without sales are skipped rather than counted as 0.
    """
    return trends.moving_average(read_sales(spark, data_dir), days, per)


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly year-over-year growth, excluding the effect of openings and closures.

    Only locations with sales in both months are compared.
    """
    return trends.like_for_like_growth(read_sales(spark, data_dir))


def weekly_sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each location's sales per ISO week with the same week of the prior year.

    Weeks are derived from the date, not the calendar table, so year boundaries do not split them.
    ``prior_amount`` is null when the prior-year week had no sales or does not exist.
    """
    return trends.weekly_year_over_year(read_sales(spark, data_dir))


def seasonally_adjusted_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seasonally adjusted monthly revenue per location, making months comparable.

    Months without sales count as 0. Estimating a location's seasonality takes two years of history.
    """
    return trends.seasonal_adjustment(read_sales(spark, data_dir))
