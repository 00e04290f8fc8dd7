"""Data quality checks and audit reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import AMOUNT_TOLERANCE
from tillroll.operators import (
    activity,
    calendar,
    pricing,
    quality,
    resubmissions,
    returns,
    senders,
)
from tillroll.operators.profiling import profile
from tillroll.plans._inputs import apply_per_order, read_dated_orders, read_sales
from tillroll.sources.delivered import LAYOUTS
from tillroll.sources.stored import (
    read_calendar,
    read_delivered,
    read_headers,
    read_lines,
    read_star_tables,
    read_stored,
)
from tillroll.sources.table import Table
from tillroll.sources.workspace import output_folder


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers with no matching lines.

    Headers with a null order number are always included.
    """
    return apply_per_order(spark, data_dir, quality.orphans)


def lines_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with no matching header, which are excluded from all reports."""
    return apply_per_order(
        spark, data_dir, lambda headers, lines: quality.orphans(lines, headers)
    )


def orders_off_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers excluded from reports because their date is null, invalid or unmatched.

    ``reason`` indicates what to fix: the header (null_date, bad_date) or possibly the calendar
    (not_in_calendar).
    """
    headers = read_headers(spark, data_dir)
    calendar_days = read_calendar(spark, data_dir)
    return quality.orders_off_calendar(headers, calendar_days)


def orders_with_item(
    spark: SparkSession, data_dir: str, item_id: str = "SK100000007"
) -> DataFrame:
    """Return the headers of all orders containing an item, for example to trace a recall."""
    headers = read_headers(spark, data_dir)
    lines = read_lines(spark, data_dir)
    return quality.orders_with_item(headers, lines, item_id)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (order_number, row_num) keys in the order lines.

    ``n`` counts the lines per key, whether or not their other columns match.
    """
    return apply_per_order(
        spark, data_dir, lambda _, lines: quality.repeated_lines(lines)
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order numbers with multiple headers, which fan out their lines when joined."""
    return apply_per_order(
        spark, data_dir, lambda headers, _: quality.repeated_orders(headers)
    )


def amount_mismatch(
    spark: SparkSession, data_dir: str, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Find lines whose amount differs from price times quantity.

    ``difference`` is negative for a discount. Lines with a non-finite price or amount are also
    included.
    """
    return quality.amount_mismatches(read_lines(spark, data_dir), tolerance)


def calendar_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid calendar rows and the columns that need correcting."""
    return calendar.calendar_errors(read_calendar(spark, data_dir))


def data_quality_scorecard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tolerance: float = AMOUNT_TOLERANCE,
) -> DataFrame:
    """Write the failed row count for each of ten checks on keys, dates, orphans and amounts.

    The checks are independent of each other, so one row can fail several.
    """
    scorecard = quality.scorecard(*read_star_tables(spark, data_dir), tolerance)
    return (
        Table(spark, f"{output_folder(spark, out_dir)}/scorecard")
        .replace(scorecard)
        .read()
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three source tables to detect skew and bad values.

    A high ``top_count`` indicates a hot key. An extreme length suggests a value in the wrong field.
    """
    tables = ("order_headers", "order_lines", "calendar_days")
    return profile({table: read_stored(spark, data_dir, table) for table in tables})


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported revenue with the source lines, showing dropped and duplicated amounts.

    Each line is classified as no_header, not_dated, once or multiplied. The source columns hold the
    recorded totals, and the fact columns hold the reported totals.
    """
    return quality.reconcile_revenue(*read_star_tables(spark, data_dir))


def line_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each order's row numbers, which suggest missing lines.

    Consecutive missing numbers form one row. Lines missing from the end of an order go undetected.
    """
    return quality.line_number_gaps(read_lines(spark, data_dir))


def resubmitted_orders(
    spark: SparkSession, data_dir: str, min_size: int = 3
) -> DataFrame:
    """Find likely resubmissions of another order from the same location and day.

    Two orders match if they have the same items, quantities and amounts. Orders with fewer than
    ``min_size`` distinct lines can match by chance, so they are ignored.
    """
    headers = read_headers(spark, data_dir)
    lines = read_lines(spark, data_dir)
    return resubmissions.resubmitted_orders(headers, lines, min_size)


def price_outlier_lines(
    spark: SparkSession, data_dir: str, factor: float = 4, min_lines: int = 10
) -> DataFrame:
    """Find lines with a likely mistyped price by comparing it with the item's median.

    A price is an outlier if it is non-finite or off by more than ``factor`` in either direction.
    Items with fewer than ``min_lines`` valid prices are skipped.
    """
    return pricing.price_outliers(read_lines(spark, data_dir), factor, min_lines)


def match_returns_to_sales(
    spark: SparkSession, data_dir: str, max_days: int = 90
) -> DataFrame:
    """Match each return to its most likely sale, keeping unmatched returns for review.

    The match is the item's latest sale at the same location, 1 to ``max_days`` days earlier.
    Quantities are not compared, and one sale can match several returns.
    """
    return returns.match_returns(read_sales(spark, data_dir), max_days)


def misspelt_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location and item code variants that split totals, with their canonical spelling."""
    locations = senders.spelling_variants(read_headers(spark, data_dir), "location_id")
    return locations.union(
        senders.spelling_variants(read_lines(spark, data_dir), "item_id")
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files that duplicate records from another file, which a load would double-count.

    Records are compared after parsing, so padding and date or number formats don't hide duplicates.
    """
    valid_dfs = (
        layout.accepted_by_file(read_delivered(spark, data_dir, layout))
        for layout in LAYOUTS
    )
    return senders.file_overlaps(reduce(DataFrame.union, valid_dfs))


def feed_delay_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 50, 99)
) -> DataFrame:
    """Compute header feed latency percentiles per location; negative values mean clock skew."""
    return senders.delay_percentiles(
        read_stored(spark, data_dir, "header_feed"), percents
    )


def location_trading_gaps(
    spark: SparkSession, data_dir: str, min_days: int = 7
) -> DataFrame:
    """Find each location's periods without orders, which indicate a closure or missing uploads.

    A gap must last at least ``min_days`` days and have an order both before and after it.
    """
    return activity.trading_gaps(read_dated_orders(spark, data_dir), min_days)


def daily_order_spikes(
    spark: SparkSession,
    data_dir: str,
    days: int = 28,
    deviations: int = 3,
    min_orders: int = 3,
) -> DataFrame:
    """Detect spikes in each location's daily order count.

    A spike is more than ``deviations`` standard deviations above the mean of the previous
    ``days`` days. A location is skipped until it has that much history.
    """
    return activity.order_spikes(
        read_dated_orders(spark, data_dir), days, deviations, min_orders
    )


def audit_sample_orders(
    spark: SparkSession, data_dir: str, percent: int = 2, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of orders, stratified by location and year.

    Each stratum contributes ``percent`` of its orders, rounded up. Change ``seed`` to resample.
    """
    return activity.audit_sample(read_dated_orders(spark, data_dir), percent, seed)
