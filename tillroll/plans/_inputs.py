"""Input readers shared by the jobs."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.baskets import Baskets, basket_entries
from tillroll.operators.calendar import dated_orders
from tillroll.operators.restatement import CorrectedOrders, correct_orders
from tillroll.operators.sales import Sales, combined_sales, fact_sales, join_sales
from tillroll.sources.stored import (
    in_catalog,
    read_calendar,
    read_headers,
    read_lines,
    read_order_parts,
    read_star_tables,
    read_stored,
)
from tillroll.sources.table import Table


def read_sales(spark: SparkSession, data_dir: str) -> Sales:
    """Read sales from the source tables, or from a published fact table if ``data_dir`` is one."""
    if not in_catalog(data_dir) and (fact := Table(spark, data_dir)).exists:
        return fact_sales(fact.read())
    calendar = read_calendar(spark, data_dir)
    parts = read_order_parts(spark, data_dir)
    return combined_sales(
        [join_sales(*dfs, calendar, bucketed=bucketed) for *dfs, bucketed in parts]
    )


def apply_per_order(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``check(headers, lines)``, which must process each order independently."""
    parts = read_order_parts(spark, data_dir)
    return reduce(
        DataFrame.union, (check(part.order_headers, part.order_lines) for part in parts)
    )


def read_corrected_orders(spark: SparkSession, data_dir: str) -> CorrectedOrders:
    """Read the orders affected by the line batches and header changes in ``data_dir``."""
    batches = read_stored(spark, data_dir, "line_batches")
    changes = read_stored(spark, data_dir, "header_changes")
    return correct_orders(*read_star_tables(spark, data_dir), batches, changes)


def read_dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct (order_number, location_id, day) rows from ``data_dir``."""
    return dated_orders(read_headers(spark, data_dir), read_calendar(spark, data_dir))


def read_basket_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (order_number, item_id) for every sold item in ``data_dir``."""
    return basket_entries(read_lines(spark, data_dir))


def read_baskets(spark: SparkSession, data_dir: str) -> Baskets:
    """Read the baskets from ``data_dir``."""
    return Baskets.of(read_basket_entries(spark, data_dir))
