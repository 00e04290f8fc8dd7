"""Streaming revenue totals per location and ten-day period.

A header matches the lines of its order that were sent within an hour of it. Joining the feeds would
produce every such pair, which is quadratic when a till keeps reusing one order number. Instead, each
header takes the difference in its order's running line totals between the start and end of its window.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import interval
from tillroll.functions.money import from_cents, to_wide_decimal
from tillroll.operators.calendar import join_calendar
from tillroll.operators.ordered import OrderedGroups, running_sum
from tillroll.operators.sales import standard_measures, sum_columns
from tillroll.sources.schemas import ORDER_KEY
from tillroll.sources.stored import read_calendar
from tillroll.sources.table import Table
from tillroll.sources.workspace import materialize
from tillroll.streaming import feeds
from tillroll.streaming.intake import (
    MAX_OUT_OF_ORDER_HOURS,
    MessageBatch,
    consume_feeds,
)
from tillroll.streaming.sinks import merge_idempotently

_PERIOD_KEYS = ("location_id", "yearmonth", "the_period")
_MEASURE_COLUMNS = ("lines", "units", "cents", "excess")
_TOTALS_SCHEMA = (
    "location_id string, yearmonth int, the_period int, "
    "lines bigint, units bigint, cents bigint, excess double"
)


def _with_measures(messages: DataFrame) -> DataFrame:
    """Select each message's keys, location and date, and add sales measures (0 for headers)."""
    is_line = F.col("feed") == feeds.LINES
    measures = (
        F.when(is_line, expr).otherwise(0).alias(name)
        for name, expr in standard_measures().items()
    )
    base_columns = (
        "message_id",
        "order_number",
        "sent_at",
        "location_id",
        "date_id",
        "is_new",
    )
    return messages.select(*base_columns, *measures)


def _compute_incremental_sales(messages: DataFrame, is_new: Column) -> DataFrame:
    """Sum sales per location and date over the header-line pairs in which either side is new."""
    # Lines have sign 0, so on ties they sort after a window start (-1) and before a window end (1).
    signs = F.when(F.col("lines") == 0, F.lit([-1, 1])).otherwise(F.lit([0]))
    events_df = messages.withColumn("sign", F.explode(signs)).withColumn(
        "at", F.col("sent_at") + F.col("sign") * interval(feeds.MAX_SEND_TIME_GAP)
    )
    running_totals = OrderedGroups.of_stored(
        events_df, ORDER_KEY, ["at", "sign", "message_id"]
    ).scan(
        **{f"all_{name}": running_sum(F.col(name)) for name in _MEASURE_COLUMNS},
        **{
            f"new_{name}": running_sum(F.col(name) * is_new.cast("int"))
            for name in _MEASURE_COLUMNS
        },
    )

    def compute_delta(name: str) -> Column:
        running_total = F.when(is_new, F.col(f"all_{name}")).otherwise(
            F.col(f"new_{name}")
        )
        signed_total = F.col("sign") * running_total
        return (
            F.sum(signed_total)
            if name == "excess"
            else F.sum(to_wide_decimal(signed_total)).cast("long")
        ).alias(name)

    daily_groups = (
        running_totals.rows().where("sign != 0").groupBy("location_id", "date_id")
    )
    return daily_groups.agg(*map(compute_delta, _MEASURE_COLUMNS)).where("lines > 0")


def total_period_sales(
    spark: SparkSession,
    inbox: str,
    out_dir: str,
    data_dir: str,
    max_disorder_hours: float = MAX_OUT_OF_ORDER_HOURS,
) -> DataFrame:
    """Incrementally update sales totals per location and period, using the calendar in ``data_dir``."""
    calendar = read_calendar(spark, data_dir)
    state_table = Table(spark, f"{out_dir}/period_messages", "sent_date")
    totals_table = Table(spark, f"{out_dir}/period_sales", "yearmonth").create(
        _TOTALS_SCHEMA
    )

    def aggregate_sales(df: DataFrame) -> DataFrame:
        return df.groupBy(*_PERIOD_KEYS).agg(*sum_columns(*_MEASURE_COLUMNS))

    def process_batch(batch: MessageBatch) -> None:
        incremental_df = _compute_incremental_sales(
            _with_measures(batch.with_partners(state_table)), F.col("is_new")
        )
        period_sales_df = materialize(
            join_calendar(incremental_df, calendar).select(
                *_PERIOD_KEYS, *_MEASURE_COLUMNS
            )
        )
        merge_idempotently(
            totals_table, period_sales_df, batch.batch_id, aggregate_sales
        )

    feed_names = [feeds.HEADERS, feeds.LINES]
    consume_feeds(
        spark,
        inbox,
        feed_names,
        out_dir,
        "period_sales",
        process_batch,
        max_disorder_hours,
    )
    amount = from_cents("cents") + F.col("excess")
    return totals_table.read().select(
        *_PERIOD_KEYS, "lines", "units", amount.alias("amount")
    )
