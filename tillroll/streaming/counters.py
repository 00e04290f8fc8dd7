"""Streaming aggregations over a single feed.

Each micro-batch is aggregated and merged into the stored totals of the affected date partitions.
Partial results for open days and windows can therefore be queried, and a message is still counted
if its file arrives long after the others.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import clock_micros, format_iso_date, interval, parse_day
from tillroll.operators.ordered import top_per_group
from tillroll.operators.sales import ITEM_SOLD, sum_columns
from tillroll.sources.table import Table
from tillroll.streaming import feeds
from tillroll.streaming.intake import MessageBatch, consume_feeds
from tillroll.streaming.sinks import merge_idempotently

_LATENESS_SCHEMA = (
    "received_date string, location_id string, messages bigint, late_messages bigint, "
    "early_messages bigint, max_delay_us bigint"
)
_ITEM_UNITS_SCHEMA = (
    "start_date string, window_start timestamp_ntz, item_id string, units bigint"
)


def count_daily_orders(
    spark: SparkSession, inbox: str, out_dir: str, days_late: int = 1
) -> DataFrame:
    """Count header messages per business date, if received that day or up to ``days_late`` later."""
    table = Table(spark, f"{out_dir}/daily_orders", "date_id")
    table.create("date_id string, orders bigint")
    business_date = parse_day(F.col("date_id"))
    is_on_time = F.datediff(F.col("received_at").cast("date"), business_date).between(
        0, days_late
    )

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("date_id").agg(*sum_columns("orders"))

    def process_batch(batch: MessageBatch) -> None:
        on_time_df = batch.messages.where(is_on_time)
        counts_df = on_time_df.select(
            format_iso_date(business_date).alias("date_id"), F.lit(1).alias("orders")
        )
        merge_idempotently(table, counts_df, batch.batch_id, aggregate_counts)

    consume_feeds(spark, inbox, [feeds.HEADERS], out_dir, "daily_orders", process_batch)
    return table.read()


def monitor_lateness(spark: SparkSession, inbox: str, out_dir: str) -> DataFrame:
    """Count total, late and early header messages per received date and location."""
    table = Table(spark, f"{out_dir}/feed_lateness", "received_date").create(
        _LATENESS_SCHEMA
    )

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy("received_date", "location_id").agg(
            *sum_columns("messages", "late_messages", "early_messages"),
            F.max("max_delay_us").alias("max_delay_us"),
        )

    def process_batch(batch: MessageBatch) -> None:
        sent_at = F.col("sent_at")
        received_at = F.col("received_at")
        metrics_df = batch.messages.select(
            format_iso_date(received_at).alias("received_date"),
            "location_id",
            F.lit(1).alias("messages"),
            (feeds.arrival_delay() > interval(feeds.MAX_CLOCK_SKEW))
            .cast("int")
            .alias("late_messages"),
            (received_at < sent_at).cast("int").alias("early_messages"),
            (clock_micros(received_at) - clock_micros(sent_at)).alias("max_delay_us"),
        )
        merge_idempotently(table, metrics_df, batch.batch_id, aggregate_metrics)

    consume_feeds(
        spark, inbox, [feeds.HEADERS], out_dir, "feed_lateness", process_batch
    )
    return table.read()


def track_trending_items(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    count: int = 10,
    window: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Maintain the top ``count`` items by units sold in each sliding window over ``sent_at``.

    ``window_units`` stores the totals for all items, and ``trending_items`` only the top items.
    """
    totals_table = Table(spark, f"{out_dir}/window_units", "start_date").create(
        _ITEM_UNITS_SCHEMA
    )
    top_items_table = Table(spark, f"{out_dir}/trending_items", "start_date")
    top_items_table.create(f"{_ITEM_UNITS_SCHEMA}, place int")
    window_keys = ["start_date", "window_start"]

    def aggregate_units(df: DataFrame) -> DataFrame:
        return df.groupBy(*window_keys, "item_id").agg(*sum_columns("units"))

    def process_batch(batch: MessageBatch) -> None:
        sales_df = batch.messages.where(feeds.has_valid_event_time()).where(ITEM_SOLD)
        units_df = sales_df.select(
            F.window("sent_at", window, slide), "item_id", "quantity"
        ).select(
            format_iso_date(F.col("window.start")).alias("start_date"),
            F.col("window.start").alias("window_start"),
            "item_id",
            F.col("quantity").alias("units"),
        )
        updated_dates = merge_idempotently(
            totals_table, units_df, batch.batch_id, aggregate_units
        )
        updated_df = totals_table.partitions(updated_dates).rows
        ranked_df = top_per_group(
            updated_df, window_keys, [F.desc("units"), "item_id"], count
        )
        top_items_table.rewrite(top_items_table.partitions(updated_dates), ranked_df)

    consume_feeds(spark, inbox, [feeds.LINES], out_dir, "trending_items", process_batch)
    return top_items_table.read().select("window_start", "place", "item_id", "units")
