"""Incrementally sessionize header messages into periods of continuous trading.

Spark's session windows emit a session only after it closes, and send all messages for a busy
location to one task. Instead, each batch is pre-aggregated to one span per location and time bucket
(30 minutes by default), and the spans are merged with the stored sessions they could extend.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import format_iso_date, interval, time_bucket
from tillroll.sources.table import Table
from tillroll.streaming.feeds import HEADERS, has_valid_event_time
from tillroll.streaming.intake import MessageBatch, consume_feeds
from tillroll.streaming.sinks import is_uncommitted_batch

_SESSIONS_SCHEMA = (
    "location_id string, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, "
    "messages bigint, end_date string"
)


def _aggregate_spans(spans: DataFrame, group_key: Column) -> DataFrame:
    return (
        spans.groupBy("location_id", group_key.alias("part"))
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("messages").alias("messages"),
        )
        .drop("part")
    )


def _build_spans(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate messages into one span per location and time bucket of length ``gap``.

    A location's messages within one such bucket always belong to the same session.
    """
    message_spans = messages.selectExpr(
        "location_id",
        "sent_at AS first_sent_at",
        "sent_at AS last_sent_at",
        "1 AS messages",
    )
    return _aggregate_spans(message_spans, time_bucket(F.col("first_sent_at"), gap))


def _merge_spans_into_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each location's spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy("location_id").orderBy("first_sent_at")
    previous_max_end = F.max("last_sent_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", F.col("first_sent_at") - previous_max_end > interval(gap)
    )
    sessionized_spans = flagged_spans.withColumn(
        "session", F.count_if("opens").over(window)
    )
    return _aggregate_spans(sessionized_spans, F.col("session"))


def track_sessions(
    spark: SparkSession, inbox: str, out_dir: str, gap_minutes: int = 30
) -> DataFrame:
    """Maintain per-location sessions of consecutive headers sent at most ``gap_minutes`` apart."""
    gap = timedelta(minutes=gap_minutes)
    table = Table(spark, f"{out_dir}/location_sessions", "end_date").create(
        _SESSIONS_SCHEMA
    )

    def process_batch(batch: MessageBatch) -> None:
        messages = batch.messages.where(
            has_valid_event_time() & F.isnotnull("location_id")
        )
        (cutoff_date,) = messages.agg(
            format_iso_date(F.min("sent_at") - interval(gap))
        ).first()
        if cutoff_date is None or not is_uncommitted_batch(table, batch.batch_id):
            return
        affected_partitions = table.partitions(
            date for date in table.partition_values if date >= cutoff_date
        )
        sessions = _merge_spans_into_sessions(
            affected_partitions.rows.drop("end_date").unionByName(
                _build_spans(messages, gap)
            ),
            gap,
        )
        sessions_with_end_date = sessions.withColumn(
            "end_date", format_iso_date(F.col("last_sent_at"))
        )
        table.rewrite(
            affected_partitions, sessions_with_end_date, micro_batch=batch.batch_id
        )

    consume_feeds(spark, inbox, [HEADERS], out_dir, "location_sessions", process_batch)
    return table.read().drop("end_date")
