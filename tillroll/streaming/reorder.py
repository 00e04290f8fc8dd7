"""Generate reorder signals from a running total of units sold.

A stateful function keyed by item would send every message for a hot key through one task. Instead,
state is stored in a table with one row per item, and each batch computes a running sum in blocks.
The table is partitioned by a hash of the item ID, and a batch rewrites only the affected buckets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.hashing import BUCKET, hash_bucket
from tillroll.operators.ordered import OrderedGroups, preceding_max, running_sum
from tillroll.operators.sales import sum_columns
from tillroll.sources.table import Table
from tillroll.sources.workspace import materialize
from tillroll.streaming.feeds import LINES
from tillroll.streaming.intake import MessageBatch, consume_feeds
from tillroll.streaming.sinks import append_idempotently, is_uncommitted_batch

_SIGNALS_SCHEMA = (
    "message_id bigint, item_id string, running_units bigint, packs bigint"
)
_POSITIONS_SCHEMA = f"item_id string, units bigint, level bigint, {BUCKET} int"


def _detect_reorder_signals(
    messages: DataFrame, positions: DataFrame, pack_size: int
) -> DataFrame:
    """Return a signal for each message that raises its item's pack level to a new maximum."""
    running_totals = (
        OrderedGroups.of_stored(messages, ["item_id"], ["received_at", "message_id"])
        .scan(sold=running_sum(F.col("quantity")))
        .scan(peak=preceding_max(F.col("sold")))
        .rows()
        .where("peak IS NULL OR sold > peak")
        .join(positions, "item_id", "left")
        .fillna(0, ["units", "level"])
    )
    # DIV truncates towards zero, which differs from floor only below the initial level of 0.
    current_level = f"(units + sold) DIV {pack_size:d}"
    previous_level = f"greatest(level, (units + peak) DIV {pack_size:d})"
    return running_totals.selectExpr(
        "message_id",
        "item_id",
        "units + sold AS running_units",
        f"{current_level} - {previous_level} AS packs",
    ).where("packs > 0")


def signal_reorders(
    spark: SparkSession, inbox: str, out_dir: str, pack_size: int = 50
) -> DataFrame:
    """Append a signal whenever an item's net units first reach a new multiple of ``pack_size``.

    A late-arriving message is counted from the batch it arrives in, not retroactively.
    """
    signals = Table(spark, f"{out_dir}/reorder_signals").create(_SIGNALS_SCHEMA)
    positions = Table(spark, f"{out_dir}/item_positions", BUCKET).create(
        _POSITIONS_SCHEMA
    )
    bucket = hash_bucket("item_id")

    def process_batch(batch: MessageBatch) -> None:
        if not is_uncommitted_batch(positions, batch.batch_id):
            return
        sales = batch.messages.select(
            "message_id", "received_at", "item_id", "quantity"
        ).dropna()
        affected_partitions = positions.partitions(
            sales.agg(F.collect_set(bucket)).first()[0]
        )
        previous_positions = affected_partitions.rows.drop(BUCKET)
        new_signals = materialize(
            _detect_reorder_signals(sales, previous_positions, pack_size)
        )
        append_idempotently(signals, new_signals, batch.batch_id)
        # Update positions last so that a retry starts from the same state.
        updated_positions = (
            previous_positions.union(sales.select("item_id", "quantity", F.lit(0)))
            .union(new_signals.select("item_id", F.lit(0), "packs"))
            .groupBy("item_id", bucket)
            .agg(*sum_columns("units", "level"))
        )
        positions.rewrite(
            affected_partitions,
            updated_positions.hint("rebalance", BUCKET),
            micro_batch=batch.batch_id,
        )

    # Results depend on the order messages were received, so sort any backlog as a single batch.
    consume_feeds(
        spark, inbox, [LINES], out_dir, "reorder_signals", process_batch, bounded=False
    )
    return signals.read()
