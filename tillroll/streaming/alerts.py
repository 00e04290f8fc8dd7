"""Streaming alerts for order headers with no matching line.

An outer join of the feeds would pair every header of an order with every one of its lines just to
check that one exists. Instead, lines are aggregated into a few coverage intervals per order, and
each header is anti-joined against the intervals for its send date.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import format_iso_date, interval, time_bucket
from tillroll.sources.schemas import HEADER_SCHEMA, schema_to_ddl
from tillroll.sources.table import Table
from tillroll.sources.workspace import materialize
from tillroll.streaming import feeds
from tillroll.streaming.intake import (
    MAX_OUT_OF_ORDER_HOURS,
    MessageBatch,
    consume_feeds,
)
from tillroll.streaming.sinks import append_idempotently, is_uncommitted_batch

_ALERT_SCHEMA = (
    f"message_id bigint, sent_at timestamp_ntz, {schema_to_ddl(HEADER_SCHEMA)}"
)
# Every matching line with a valid event time is received within this long of the header's send time.
_ALERT_TIMEOUT = feeds.MAX_SEND_TIME_GAP + feeds.MAX_CLOCK_SKEW


def _get_coverage_intervals(lines: DataFrame) -> DataFrame:
    """Return the intervals in which a header would match a line, per order and ``sent_date``."""
    max_gap = interval(feeds.MAX_SEND_TIME_GAP)
    # Lines in the same bucket are close enough that their match windows form one contiguous interval.
    bucket = time_bucket(F.col("sent_at"), 2 * feeds.MAX_SEND_TIME_GAP)
    dates = F.sequence(F.col("since").cast("date"), F.col("until").cast("date"))
    return (
        lines.where("order_number IS NOT NULL")
        .groupBy("order_number", bucket)
        .agg(
            (F.min("sent_at") - max_gap).alias("since"),
            (F.max("sent_at") + max_gap).alias("until"),
        )
        .withColumn("day", F.explode(dates))
        .select(
            "order_number",
            "since",
            "until",
            format_iso_date(F.col("day")).alias("sent_date"),
        )
    )


def _find_unmatched_headers(headers: DataFrame, coverage_df: DataFrame) -> DataFrame:
    join_conditions = [
        F.col("h.order_number") == F.col("c.order_number"),
        format_iso_date(F.col("sent_at")) == F.col("sent_date"),
        F.col("sent_at").between(F.col("since"), F.col("until")),
    ]
    return headers.alias("h").join(coverage_df.alias("c"), join_conditions, "left_anti")


def _is_overdue(watermark: datetime | None) -> Column:
    """Check whether a header timed out before ``watermark`` or has no order number to match on."""
    cutoff = F.lit(watermark and str(watermark - _ALERT_TIMEOUT)).cast("timestamp_ntz")
    return F.coalesce(F.col("sent_at") < cutoff, F.lit(False)) | F.isnull(
        "order_number"
    )


def alert_on_missing_lines(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    max_disorder_hours: float = MAX_OUT_OF_ORDER_HOURS,
) -> DataFrame:
    """Return the header messages with no matching line, both overdue and pending.

    A header stays in ``waiting_headers`` until its first line arrives. If both feeds advance past
    its timeout first, it moves to the append-only ``missing_line_alerts`` table.
    """
    alerts_table = Table(spark, f"{out_dir}/missing_line_alerts").create(_ALERT_SCHEMA)
    pending_table = Table(spark, f"{out_dir}/waiting_headers").create(_ALERT_SCHEMA)
    coverage_table = Table(spark, f"{out_dir}/covered_times", "sent_date")
    feed_names = [feeds.HEADERS, feeds.LINES]

    def process_batch(batch: MessageBatch) -> None:
        if not is_uncommitted_batch(pending_table, batch.batch_id):
            return
        headers, lines = (
            batch.of(feed).where(feeds.has_valid_event_time()) for feed in feed_names
        )
        batch.remember(coverage_table, _get_coverage_intervals(lines))
        pending_df = pending_table.read().unionByName(headers.drop("received_at"))
        (dates,) = pending_df.agg(
            F.collect_set(format_iso_date(F.col("sent_at")))
        ).first()
        unmatched_df = materialize(
            _find_unmatched_headers(pending_df, coverage_table.partitions(dates).rows)
        )
        is_overdue = _is_overdue(batch.next_horizon)
        append_idempotently(
            alerts_table, unmatched_df.where(is_overdue), batch.batch_id
        )
        # Commit last so that a retry starts from the same pending headers.
        pending_table.replace(
            unmatched_df.where(~is_overdue), micro_batch=batch.batch_id
        )

    consume_feeds(
        spark,
        inbox,
        feed_names,
        out_dir,
        "missing_line_alerts",
        process_batch,
        max_disorder_hours,
    )
    return alerts_table.read().unionByName(pending_table.read())
