"""Ingestion of raw text files into typed tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillroll.concurrency import run_concurrently
from tillroll.operators.revenue import annual_report
from tillroll.operators.sales import join_sales
from tillroll.sources.delivered import (
    CALENDAR_FILES,
    HEADER_FILES,
    LAYOUTS,
    LINE_FILES,
    Layout,
)
from tillroll.sources.stored import read_delivered
from tillroll.sources.table import Table
from tillroll.sources.workspace import output_folder


def _load(
    spark: SparkSession, data_dir: str, out_dir: str | None, layout: Layout
) -> DataFrame:
    return layout.load(
        read_delivered(spark, data_dir, layout), output_folder(spark, out_dir)
    )


def load_order_headers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load header files into the ``order_headers`` table, with zero-padded dates.

    A record needs three fields and a valid date; the order number and location may be empty. Blank
    lines are skipped, and invalid records go to ``order_headers_quarantine``. A rerun overwrites
    both tables.
    """
    return _load(spark, data_dir, out_dir, HEADER_FILES)


def load_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load line files into the ``order_lines`` table, quarantining records with invalid numbers.

    A record needs six fields, of which only the order number and item may be empty. Numbers are
    stored as received. Rejects go to ``order_lines_quarantine``. A rerun overwrites both tables.
    """
    return _load(spark, data_dir, out_dir, LINE_FILES)


def load_calendar(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load calendar files into the ``calendar_days`` table, keeping numeric fields as received.

    Only the record format is validated here; ``calendar_errors`` checks the numeric fields against
    the date. Invalid records go to ``calendar_days_quarantine``.
    """
    return _load(spark, data_dir, out_dir, CALENDAR_FILES)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all rejected records to one quarantine table so that senders can find and fix them.

    Each row has the file, line number, raw text and the first applicable reason: wrong field count,
    invalid date or invalid number. The table is partitioned by ``source_table``.
    """
    rejected = [
        layout.rejected(read_delivered(spark, data_dir, layout)) for layout in LAYOUTS
    ]
    quarantine = Table(
        spark, f"{output_folder(spark, out_dir)}/quarantine", "source_table"
    )
    return quarantine.replace(reduce(DataFrame.union, rejected)).read()


def annual_report_from_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw files and write the annual report from the deduplicated records.

    The three loaded tables and their quarantine tables are written alongside ``annual_report``.
    Ties for the top order or item go to the code that sorts first.
    """
    output_dir = output_folder(spark, out_dir)
    load_tasks = (
        partial(_load, spark, data_dir, output_dir, layout) for layout in LAYOUTS
    )
    headers, lines, calendar = run_concurrently(spark, *load_tasks)
    report = annual_report(join_sales(headers, lines, calendar, drop_repeats=True))
    return Table(spark, f"{output_dir}/annual_report").replace(report).read()
