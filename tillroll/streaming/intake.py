"""Exactly-once ingestion of feed messages, regardless of file arrival order.

Spark's watermarks cannot distinguish a duplicate from a first delivery delayed by a slow upload,
and drop both. Each job therefore stores the IDs it has seen in a table partitioned by received
date. Redeliveries are exact copies, so a batch is deduplicated against only the dates it contains.
Duplicates within a batch are combined before the shuffle, however many there are.

Jobs that join the feeds must eventually evict old state. They set a limit on out-of-order arrival,
and first deliveries that exceed it are written to a separate table of late messages.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.functions.dates import format_iso_date, interval
from tillroll.operators.joins import thin_out
from tillroll.sources.schemas import ORDER_KEY, SCHEMAS
from tillroll.sources.table import Table
from tillroll.sources.workspace import materialize
from tillroll.streaming.feeds import (
    MAX_CLOCK_SKEW,
    MAX_SEND_TIME_GAP,
    has_valid_event_time,
    read_inbox,
)
from tillroll.streaming.sinks import (
    append_idempotently,
    process_micro_batches,
    is_uncommitted_batch,
)

MAX_OUT_OF_ORDER_HOURS = 24


@dataclass(frozen=True)
class MessageBatch:
    """The new, deduplicated ``messages`` of a micro-batch, each tagged with its ``feed``.

    ``horizon`` and ``next_horizon`` are watermarks: lower bounds on ``received_at`` for this batch
    and for later batches, respectively. Both are ``None`` if there is no out-of-order limit.
    """

    batch_id: int
    messages: DataFrame
    horizon: datetime | None
    next_horizon: datetime | None

    def of(self, feed: str) -> DataFrame:
        """Return the messages from ``feed``, with only the columns in its schema."""
        return self.messages.where(F.col("feed") == feed).select(*SCHEMAS[feed].names)

    def remember(self, state_table: Table, df: DataFrame) -> None:
        """Append ``df`` to ``state_table`` and evict ``sent_date`` partitions too old to match."""
        if not is_uncommitted_batch(state_table, self.batch_id):
            return
        if not state_table.exists or self.horizon is None:
            state_table.append(df, micro_batch=self.batch_id)
            return
        cutoff = (self.horizon - MAX_CLOCK_SKEW - MAX_SEND_TIME_GAP).date().isoformat()
        expired = state_table.partitions(
            date for date in state_table.partition_values if date < cutoff
        )
        state_table.rewrite(expired, df, micro_batch=self.batch_id)

    def with_partners(self, state_table: Table) -> DataFrame:
        """Return this batch's valid messages along with their join candidates from earlier batches.

        A valid message has a valid event time and an order number. New messages are flagged with
        ``is_new`` and saved to ``state_table`` for later batches.
        """
        valid_df = self.messages.where(
            has_valid_event_time() & F.isnotnull("order_number")
        )
        state_columns = {
            "sent_date": format_iso_date(F.col("sent_at")),
            "batch": F.lit(self.batch_id),
        }
        self.remember(state_table, valid_df.withColumns(state_columns))
        max_gap = interval(MAX_SEND_TIME_GAP)
        boundary_dates = (
            F.collect_set(format_iso_date(F.col("sent_at") + sign * max_gap))
            for sign in (-1, 1)
        )
        (dates,) = valid_df.agg(F.array_union(*boundary_dates)).first()
        candidates_df = thin_out(
            state_table.partitions(dates).rows, valid_df.select(*ORDER_KEY).distinct()
        )
        return candidates_df.withColumn("is_new", F.col("batch") == self.batch_id)


def consume_feeds(
    spark: SparkSession,
    inbox: str,
    feeds: Sequence[str],
    out_dir: str,
    name: str,
    process_batch: Callable[[MessageBatch], None],
    max_disorder_hours: float | None = None,
    bounded: bool = True,
) -> None:
    """Deduplicate each micro-batch and pass it to ``process_batch``; retries get the same messages.

    If ``max_disorder_hours`` is set, messages whose ``received_at`` is more than that far behind
    the latest in their feed's previous batches go to ``<name>_stragglers`` instead.
    """
    if max_disorder_hours is not None:
        check_between(0, max_disorder_hours=max_disorder_hours)
    seen_table = Table(spark, f"{out_dir}/{name}_seen", "received_date")
    late_table = Table(spark, f"{out_dir}/{name}_stragglers")
    received_date = format_iso_date(F.col("received_at")).alias("received_date")

    def get_watermarks(latest_by_feed: dict[str, str]) -> dict[str, datetime]:
        if max_disorder_hours is None:
            return {}
        max_delay = timedelta(hours=max_disorder_hours)
        return {
            feed: datetime.fromisoformat(ts) - max_delay
            for feed, ts in latest_by_feed.items()
        }

    def get_global_watermark(watermarks: dict[str, datetime]) -> datetime | None:
        return min(watermarks.values()) if len(watermarks) == len(feeds) else None

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_uncommitted_batch(seen_table, batch_id):
            return
        time_bounds = F.min("received_at").alias("earliest"), F.max(
            "received_at"
        ).alias("latest")
        id_bounds = F.array(F.min("message_id"), F.max("message_id")).alias("ids")
        daily_stats = (
            batch_df.groupBy("feed", received_date)
            .agg(*time_bounds, id_bounds)
            .collect()
        )
        new_df = batch_df.distinct()
        if seen_table.exists and daily_stats:
            # IDs mostly increase over time, so a range filter lets the scan skip most of a day's files.
            min_id, *_, max_id = sorted(
                bound for row in daily_stats for bound in row.ids
            )
            seen_df = seen_table.partitions(
                row.received_date for row in daily_stats
            ).rows
            seen_df = seen_df.where(F.col("message_id").between(min_id, max_id))
            new_df = new_df.join(seen_df, ["feed", "message_id"], "left_anti")
        on_time_df = new_df = materialize(new_df)

        latest_by_feed = dict(seen_table.progress.get("latest", {}))
        watermarks = get_watermarks(latest_by_feed)
        late_feeds = {
            row.feed
            for row in daily_stats
            if row.earliest < watermarks.get(row.feed, datetime.min)
        }
        if late_feeds:
            predicates = (
                f"feed = '{f}' AND received_at < TIMESTAMP_NTZ '{watermarks[f]}'"
                for f in late_feeds
            )
            is_late = F.expr(" OR ".join(predicates))
            append_idempotently(late_table, new_df.where(is_late), batch_id)
            on_time_df = new_df.where(~is_late)

        for row in daily_stats:
            latest_by_feed[row.feed] = max(
                latest_by_feed.get(row.feed, ""), row.latest.isoformat()
            )
        process_batch(
            MessageBatch(
                batch_id,
                on_time_df,
                get_global_watermark(watermarks),
                get_global_watermark(get_watermarks(latest_by_feed)),
            )
        )
        # Record the IDs last so that a retry still treats these messages as new.
        ids_df = new_df.select("feed", "message_id", received_date)
        seen_table.append(ids_df, micro_batch=batch_id, latest=latest_by_feed)

    streams = (
        read_inbox(spark, inbox, f, bounded).withColumn("feed", F.lit(f)) for f in feeds
    )
    combined_stream = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), streams
    )
    process_micro_batches(combined_stream, out_dir, name, ingest_batch)
