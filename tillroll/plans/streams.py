"""Streaming jobs that replay the archived feeds in a data directory.

``deliveries`` is the number of batches the archive is split into; it does not affect the result.
Rerunning with the same ``out_dir`` processes only newly archived rows. Jobs that join both feeds
wait ``max_disorder_hours`` for out-of-order messages and route older ones to a late-data table.
The other jobs process messages regardless of arrival order.

To consume a live landing directory instead, schedule the jobs in ``tillroll.streaming``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import clock_micros
from tillroll.operators.corrections import with_default_change_columns
from tillroll.sources.stored import read_headers, read_stored
from tillroll.sources.table import Table
from tillroll.sources.workspace import output_folder
from tillroll.streaming import (
    alerts,
    counters,
    landing,
    matching,
    periods,
    reorder,
    sessions,
)
from tillroll.streaming.intake import MAX_OUT_OF_ORDER_HOURS
from tillroll.streaming.replay import StreamJob, replay

_HEADER_FEEDS = ("header_feed",)
_LINE_FEEDS = ("line_feed",)
_ALL_FEEDS = _HEADER_FEEDS + _LINE_FEEDS


def _replay(
    job: StreamJob,
    tables: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    deliveries: int | None,
    order: Column | None = None,
) -> DataFrame:
    archives = {table: read_stored(spark, data_dir, table) for table in tables}
    order = clock_micros(F.col("received_at")) if order is None else order
    return replay(job, archives, order, output_folder(spark, out_dir), deliveries)


def ingest_new_line_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Ingest each new line file once and record its control totals in a ledger.

    The ledger counts each file's skipped, accepted and rejected lines, and sums the accepted
    amounts for reconciliation with the sender's total.
    """
    job = landing.ingest_line_files
    file_hash = F.hash("file_name")
    return _replay(job, ["line_csv"], spark, data_dir, out_dir, deliveries, file_hash)


def apply_header_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Seed a table from the stored headers and apply the change data capture (CDC) log to it.

    The latest change per order is chosen by event time, not arrival order. Changes without an
    order number go to ``header_changes_quarantine``.
    """
    resolved_out_dir = output_folder(spark, out_dir)
    headers_table = Table(spark, f"{resolved_out_dir}/{landing.CURRENT_HEADERS}")
    if not headers_table.exists:
        headers_table.replace(
            with_default_change_columns(read_headers(spark, data_dir))
        )
    job = landing.follow_header_changes
    batch_no = F.col("batch_no")
    return _replay(
        job, ["header_changes"], spark, data_dir, resolved_out_dir, deliveries, batch_no
    )


def order_header_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of changed headers for point-in-time lookups.

    No-op changes do not create a version. The current version has a null ``valid_to``.
    """
    job = landing.keep_header_history
    batch_no = F.col("batch_no")
    return _replay(
        job, ["header_changes"], spark, data_dir, out_dir, deliveries, batch_no
    )


def land_line_feed_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Store deduplicated line messages by receipt date, separating those with timing anomalies."""
    return _replay(
        landing.land_line_feed, _LINE_FEEDS, spark, data_dir, out_dir, deliveries
    )


def daily_orders_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Maintain a running order count per business day, finalised at the end of the next day.

    Lateness depends only on a header's receipt time, so clock skew at the till does not affect
    the count.
    """
    return _replay(
        counters.count_daily_orders, _HEADER_FEEDS, spark, data_dir, out_dir, deliveries
    )


def feed_lateness_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Monitor late messages and clock skew by location and day.

    A message is late if its latency exceeds 24 hours, and early if ``received_at`` precedes
    ``sent_at``.
    """
    return _replay(
        counters.monitor_lateness, _HEADER_FEEDS, spark, data_dir, out_dir, deliveries
    )


def trending_items_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Track the top ten items by units in 24-hour windows that slide every six hours.

    Windows use event time from the till's clock. Open windows are included.
    """
    return _replay(
        counters.track_trending_items, _LINE_FEEDS, spark, data_dir, out_dir, deliveries
    )


def location_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Group each location's orders into trading sessions with a maximum gap of 30 minutes.

    Open sessions are included, and a late header can merge two sessions.
    """
    return _replay(
        sessions.track_sessions, _HEADER_FEEDS, spark, data_dir, out_dir, deliveries
    )


def reorder_signals_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
) -> DataFrame:
    """Emit a signal to reorder one pack of an item for every 50 net units sold.

    Returns reduce the count, and crossing the same threshold again emits no duplicate signal.
    """
    return _replay(
        reorder.signal_reorders, _LINE_FEEDS, spark, data_dir, out_dir, deliveries
    )


def join_order_feeds_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
    max_disorder_hours: float = MAX_OUT_OF_ORDER_HOURS,
) -> DataFrame:
    """Join streaming lines to the location and date of headers sent within an hour of them.

    Either message may arrive first. A line that matches two headers appears twice.
    """
    job = partial(matching.join_order_feeds, max_disorder_hours=max_disorder_hours)
    return _replay(job, _ALL_FEEDS, spark, data_dir, out_dir, deliveries)


def orders_without_lines_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
    max_disorder_hours: float = MAX_OUT_OF_ORDER_HOURS,
) -> DataFrame:
    """Alert on streaming headers with no matching line sent within an hour of them.

    The result also includes recent headers whose lines may still arrive.
    """
    job = partial(alerts.alert_on_missing_lines, max_disorder_hours=max_disorder_hours)
    return _replay(job, _ALL_FEEDS, spark, data_dir, out_dir, deliveries)


def period_sales_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int | None = None,
    max_disorder_hours: float = MAX_OUT_OF_ORDER_HOURS,
) -> DataFrame:
    """Maintain line count, units and revenue by location and period (a third of a month).

    A line is counted once for each header of its order sent within an hour of it.
    """
    options = {"data_dir": data_dir, "max_disorder_hours": max_disorder_hours}
    job = partial(periods.total_period_sales, **options)
    return _replay(job, _ALL_FEEDS, spark, data_dir, out_dir, deliveries)
