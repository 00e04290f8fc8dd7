"""Deduplicate and validate headers and lines, leaving at most one valid row per key.

Both validators collapse identical rows into one with a ``copies`` count, and add a rejection
``reason`` that is null for valid rows, so every input row is accounted for.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import format_iso_date, parse_day
from tillroll.operators.joins import HotKeys, as_build_side, salted_join
from tillroll.sources.schemas import HEADER_SCHEMA, LINE_KEY, ORDER_KEY, SALES_COLUMNS


def _deduplicate_and_flag_conflicts(
    df: DataFrame, key: Sequence[str], hot_orders: HotKeys
) -> DataFrame:
    """Deduplicate rows, count their ``copies``, and set ``conflict`` where a key's rows differ."""
    deduplicated = (
        hot_orders.gather(df).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    hot_keys = HotKeys(df, key)
    if hot_orders.hashes and hot_keys.hashes:
        conflicts = deduplicated.groupBy(*key).agg((F.count("*") > 1).alias("conflict"))
        return salted_join(
            deduplicated, conflicts.where("conflict"), key, "left", hot_keys
        )
    # Order numbers share a common prefix, so sorting by hash is much faster than by string.
    key_window = Window.partitionBy(F.xxhash64(*key), *key)
    return deduplicated.withColumn("conflict", F.count("*").over(key_window) > 1)


def validate_headers(headers: DataFrame) -> DataFrame:
    """Zero-pad dates and flag headers with a null key, an invalid date or conflicting values."""
    iso_date = format_iso_date(parse_day(F.col("date_id")))
    error_code = F.when(F.isnull("order_number"), "null_order_number").when(
        iso_date.isNull(), "bad_date"
    )
    flagged = headers.withColumns(
        {"date_id": F.coalesce(iso_date, "date_id"), "flaw": error_code.otherwise("")}
    )
    # Include the error code in the key so that an invalid header cannot conflict with a valid one.
    deduplicated = _deduplicate_and_flag_conflicts(
        flagged, [*ORDER_KEY, "flaw"], HotKeys(headers)
    )
    reason = F.when(F.col("flaw") != "", F.col("flaw")).when(
        F.col("conflict"), "conflicting_headers"
    )
    return deduplicated.select(*HEADER_SCHEMA.names, "copies", reason.alias("reason"))


def validate_lines(lines: DataFrame, clean_headers: DataFrame) -> DataFrame:
    """Add the location and date, and flag null order numbers, conflicts and missing headers."""
    hot_orders = HotKeys(lines)
    deduplicated = _deduplicate_and_flag_conflicts(lines, LINE_KEY, hot_orders)
    headers = as_build_side(clean_headers, clean_headers)
    reason = (
        F.when(F.isnull("order_number"), "null_order_number")
        .when(F.col("conflict"), "conflicting_lines")
        .when(F.isnull("date_id"), "no_usable_header")
    )
    enriched = salted_join(deduplicated, headers, ORDER_KEY, "left", hot_orders)
    return enriched.select(*SALES_COLUMNS, "copies", reason.alias("reason"))
