"""Streaming join of the line feed to the header feed.

Messages that may still match are buffered in a state table. Each micro-batch runs a batch join
against the relevant date partitions, so hot order keys can be salted across the whole cluster.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import interval, time_bucket
from tillroll.operators.joins import HotKeys, salted_join
from tillroll.sources.schemas import HEADER_SCHEMA, LINE_SCHEMA, schema_to_ddl
from tillroll.sources.table import Table
from tillroll.streaming.feeds import HEADERS, LINES, MAX_SEND_TIME_GAP
from tillroll.streaming.intake import (
    MAX_OUT_OF_ORDER_HOURS,
    MessageBatch,
    consume_feeds,
)
from tillroll.streaming.sinks import append_idempotently

_TIME_SLOT_DURATION = 8 * MAX_SEND_TIME_GAP
_JOIN_KEYS = ("order_number", "slot")
_MATCHED_LINES_SCHEMA = (
    f"line_message_id bigint, header_message_id bigint, {schema_to_ddl(LINE_SCHEMA)}, "
    "location_id string, date_id string"
)


def match_messages(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each line to every header of the same order that was sent within an hour of it.

    A line is compared only with headers whose match window overlaps its ``sent_at`` time bucket.
    """
    sent_at = F.col("sent_at")
    max_gap = interval(MAX_SEND_TIME_GAP)
    buckets = F.sequence(
        time_bucket(sent_at - max_gap, _TIME_SLOT_DURATION),
        time_bucket(sent_at + max_gap, _TIME_SLOT_DURATION),
    )
    headers = headers.select(
        F.col("message_id").alias("header_message_id"),
        sent_at.alias("header_sent_at"),
        *HEADER_SCHEMA.names,
        F.explode(buckets).alias("slot"),
    )
    lines = lines.select(
        F.col("message_id").alias("line_message_id"),
        sent_at,
        *LINE_SCHEMA.names,
        time_bucket(sent_at, _TIME_SLOT_DURATION).alias("slot"),
    )
    return (
        salted_join(
            lines,
            headers,
            _JOIN_KEYS,
            "inner",
            HotKeys(lines, _JOIN_KEYS),
            HotKeys(headers, _JOIN_KEYS),
        )
        .where(F.abs(sent_at - F.col("header_sent_at")) <= max_gap)
        .select(
            "line_message_id",
            "header_message_id",
            *LINE_SCHEMA.names,
            "location_id",
            "date_id",
        )
    )


def join_order_feeds(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    max_disorder_hours: float = MAX_OUT_OF_ORDER_HOURS,
) -> DataFrame:
    """Append each line enriched with its header's location and date, regardless of arrival order."""
    matched_table = Table(spark, f"{out_dir}/placed_lines").create(
        _MATCHED_LINES_SCHEMA
    )
    state_table = Table(spark, f"{out_dir}/pairable_messages", "sent_date")

    def process_batch(batch: MessageBatch) -> None:
        messages = batch.with_partners(state_table)
        headers, lines = (
            messages.where(F.col("feed") == feed) for feed in (HEADERS, LINES)
        )
        new_line_matches = match_messages(headers, lines.where("is_new"))
        new_header_matches = match_messages(
            headers.where("is_new"), lines.where("NOT is_new")
        )
        append_idempotently(
            matched_table, new_line_matches.union(new_header_matches), batch.batch_id
        )

    consume_feeds(
        spark,
        inbox,
        [HEADERS, LINES],
        out_dir,
        "placed_lines",
        process_batch,
        max_disorder_hours,
    )
    return matched_table.read()
