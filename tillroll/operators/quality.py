"""Data quality checks on the source tables: orphans, duplicates, gaps and amount mismatches.

Strings are compared exactly, and null keys never match.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_day
from tillroll.functions.money import total_amount
from tillroll.operators.calendar import join_days
from tillroll.operators.joins import as_build_side, join_stored
from tillroll.operators.ordered import missing_runs
from tillroll.operators.sales import standard_measures, sum_columns
from tillroll.sources.schemas import ORDER_KEY
from tillroll.sources.workspace import materialize

# Most orders have no more lines than this.
_ROWS_PER_PAGE = 8


def _order_numbers(rows: DataFrame) -> DataFrame:
    return rows.select("order_number").distinct()


def _amount_difference() -> Column:
    return F.col("amount") - F.col("price") * F.col("quantity")


def _is_amount_mismatch(tolerance: float) -> Column:
    # NaN is greater than any number in Spark, so this also catches non-finite differences.
    return F.abs(_amount_difference()) > tolerance


def orphans(rows: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the ``rows`` whose order number has no match in ``partners``."""
    return join_stored(rows, _order_numbers(partners), ORDER_KEY, "left_anti")


def orders_with_item(headers: DataFrame, lines: DataFrame, item_id: str) -> DataFrame:
    """Return headers with at least one line for the item, regardless of quantity."""
    matching_orders = materialize(
        _order_numbers(lines.where(F.col("item_id") == item_id))
    )
    return join_stored(headers, matching_orders, ORDER_KEY, "left_semi")


def orders_off_calendar(headers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return headers that match no calendar row, with a ``reason`` column."""
    reason = (
        F.when(F.isnull("date_id"), "null_date")
        .when(parse_day(F.col("date_id")).isNull(), "bad_date")
        .otherwise("not_in_calendar")
    )
    unmatched = join_days(headers, calendar, "left_anti")
    return unmatched.select(*headers.columns, reason.alias("reason"))


def repeated_orders(headers: DataFrame) -> DataFrame:
    """Return duplicate order numbers in ``headers`` with their occurrence count ``n``."""
    keyed_headers = headers.where("order_number IS NOT NULL")
    return (
        keyed_headers.groupBy("order_number")
        .agg(F.count("*").alias("n"))
        .where("n > 1")
    )


def _count_row_numbers_by_page(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count row number occurrences (``uses``) per order, in small pages starting at ``first_row``.

    Line keys are nearly unique, so grouping by them would shuffle every line. Paging reduces a
    typical order to one row before the shuffle, while spreading large orders across partitions.
    """
    offset = F.pmod("row_num", F.lit(_ROWS_PER_PAGE))
    offset_counts = F.array(
        *(F.count_if(offset == i) for i in range(_ROWS_PER_PAGE))
    ).alias("uses")
    first_row = (F.col("row_num") - offset).alias("first_row")
    return lines.groupBy("order_number", first_row).agg(offset_counts, *extra_aggs)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Return duplicate (order number, row number) keys with their occurrence count ``n``."""
    return (
        _count_row_numbers_by_page(lines.where("order_number IS NOT NULL"))
        .select("order_number", "first_row", F.posexplode("uses").alias("offset", "n"))
        .where("n > 1")
        .selectExpr("order_number", "first_row + offset AS row_num", "n")
    )


def amount_mismatches(lines: DataFrame, tolerance: float) -> DataFrame:
    """Return lines whose amount differs from price times quantity by more than ``tolerance``."""
    return lines.where(_is_amount_mismatch(tolerance)).withColumn(
        "difference", _amount_difference()
    )


def line_number_gaps(lines: DataFrame) -> DataFrame:
    """Return the ranges of missing row numbers between 1 and each order's maximum."""
    return missing_runs(
        lines.where("order_number IS NOT NULL"), "order_number", "row_num"
    )


def reconcile_revenue(
    headers: DataFrame, lines: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Reconcile source and fact lines and revenue by join fan-out, without a line-level join."""
    line_measures = lines.withColumns(standard_measures())
    source_totals = line_measures.groupBy("order_number").agg(
        *sum_columns("lines", "cents", "excess")
    )
    match_counts = (
        join_days(headers, calendar, "left")
        .groupBy("order_number")
        .agg(F.count("day").alias("times"))
    )
    fan_out = F.col("times")
    status = (
        F.when(fan_out.isNull(), "no_header")
        .when(fan_out == 0, "not_dated")
        .when(fan_out == 1, "once")
        .otherwise("multiplied")
    )
    return (
        source_totals.join(as_build_side(match_counts, headers), "order_number", "left")
        .groupBy(status.alias("status"))
        .agg(
            F.sum("lines").alias("source_lines"),
            total_amount().alias("source_amount"),
            F.sum(F.col("lines") * F.zeroifnull(fan_out)).alias("fact_lines"),
            total_amount(F.zeroifnull(fan_out)).alias("fact_amount"),
        )
    )


# Check name -> (rows checked, rows failed), as SQL expressions over per-order or per-day counts.
_ORDER_CHECKS = {
    "header_null_key": ("headers", "if(order_number IS NULL, headers, 0)"),
    "header_repeated_key": (
        "headers",
        "if(order_number IS NOT NULL AND headers > 1, headers, 0)",
    ),
    "header_bad_date": ("headers", "bad_dates"),
    "header_off_calendar": ("headers", "unknown_days - bad_dates"),
    "header_without_lines": ("headers", "if(lines IS NULL, headers, 0)"),
    "line_null_item": ("lines", "null_items"),
    "line_repeated_key": ("lines", "if(order_number IS NOT NULL, repeats, 0)"),
    "line_without_header": ("lines", "if(headers IS NULL, lines, 0)"),
    "line_amount_mismatch": ("lines", "mismatches"),
}
_DAY_CHECKS = {
    "calendar_repeated_day": ("count", "if(day IS NOT NULL AND count > 1, count, 0)")
}


def _evaluate_checks(
    counts: DataFrame, checks: Mapping[str, tuple[str, str]]
) -> DataFrame:
    results = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.zeroifnull(F.sum(checked_col)).alias("rows_checked"),
            F.zeroifnull(F.sum(F.expr(failed_expr))).alias("rows_failed"),
        )
        for name, (checked_col, failed_expr) in checks.items()
    )
    return counts.agg(F.array(*results).alias("results")).select(F.inline("results"))


def scorecard(
    headers: DataFrame, lines: DataFrame, calendar: DataFrame, tolerance: float
) -> DataFrame:
    """Return checked and failed row counts for all ten checks, scanning each table once."""
    header_counts = (
        join_days(headers, calendar, "left", once=True)
        .groupBy("order_number")
        .agg(
            F.count("*").alias("headers"),
            F.count_if(F.isnull("day")).alias("unknown_days"),
            F.count_if(F.isnull("day") & parse_day(F.col("date_id")).isNull()).alias(
                "bad_dates"
            ),
        )
    )
    page_counts = _count_row_numbers_by_page(
        lines,
        F.count("*").alias("lines"),
        F.count_if(F.isnull("item_id")).alias("null_items"),
        F.count_if(_is_amount_mismatch(tolerance)).alias("mismatches"),
    )
    unique_line_count = F.size("uses") - F.size(F.array_remove("uses", 1))
    line_counts = (
        page_counts.withColumn("repeats", F.col("lines") - unique_line_count)
        .groupBy("order_number")
        .agg(*sum_columns("lines", "null_items", "mismatches", "repeats"))
    )
    per_order = line_counts.join(
        as_build_side(header_counts, headers), "order_number", "full"
    )
    per_day = calendar.groupBy(parse_day(F.col("date_id")).alias("day")).count()
    return _evaluate_checks(per_order, _ORDER_CHECKS).unionByName(
        _evaluate_checks(per_day, _DAY_CHECKS)
    )
