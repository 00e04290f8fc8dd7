"""Apply line correction batches and header changes to existing records.

The latest correction is determined by its batch number or timestamp, not by arrival order. Results
are therefore the same regardless of how the corrections are batched or ordered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import KeySet, join_stored
from tillroll.operators.ordered import OrderedGroups, next_value, previous, running_sum
from tillroll.sources.schemas import HEADER_SCHEMA, LINE_KEY, ORDER_KEY
from tillroll.sources.workspace import materialize


def with_default_batch(lines: DataFrame) -> DataFrame:
    """Add a null ``batch_no`` to source lines to match the ``upsert_lines`` schema."""
    return lines.withColumn("batch_no", F.lit(None).cast("int"))


def upsert_lines(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Keep all rows with the highest ``batch_no`` per line key, plus rows with a null key."""
    combined = lines.unionByName(batches)
    corrections = combined.where("batch_no IS NOT NULL")
    latest_batches = materialize(
        corrections.groupBy(*LINE_KEY).agg(F.max("batch_no").alias("top"))
    )
    unchanged = KeySet.of(latest_batches.select(*LINE_KEY)).drop(
        combined.where("batch_no IS NULL")
    )
    joined = join_stored(corrections, latest_batches, LINE_KEY, "left")
    return unchanged.unionByName(
        joined.where("top IS NULL OR batch_no = top").drop("top")
    )


def with_default_change_columns(headers: DataFrame) -> DataFrame:
    """Add default change-tracking columns to headers to match the ``apply_changes`` schema."""
    return headers.selectExpr(
        "*",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "CAST(NULL AS BIGINT) AS change_id",
        "false AS cancelled",
    )


def apply_changes(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Replace the rows of each changed order with its latest change.

    A cancellation is kept as a tombstone with ``cancelled`` set, so that a late-arriving older
    change cannot restore the order.
    """
    combined = headers.unionByName(
        changes.where("order_number IS NOT NULL").select(*headers.columns)
    )
    version = F.struct("changed_at", "change_id", "cancelled", "location_id", "date_id")
    changed = combined.where("change_id IS NOT NULL")
    latest_changes = materialize(
        changed.groupBy("order_number").agg(F.max(version).alias("latest"))
    )
    original_headers = headers.where("change_id IS NULL")
    unchanged = KeySet.of(latest_changes.select(*ORDER_KEY)).drop(original_headers)
    return unchanged.unionByName(latest_changes.select("order_number", "latest.*"))


def current_headers(headers: DataFrame) -> DataFrame:
    """Return the non-cancelled headers from ``apply_changes``, each with its ``change_id``."""
    return headers.where("NOT cancelled").select(*HEADER_SCHEMA.names, "change_id")


def header_versions(changes: DataFrame) -> DataFrame:
    """Build each order's SCD Type 2 history, with validity intervals, from a change log."""
    sort_cols = ["changed_at", "change_id"]
    sort_key = F.struct(*sort_cols)
    state = F.struct("location_id", "date_id", "cancelled")
    return (
        OrderedGroups.of_stored(
            changes.where("order_number IS NOT NULL"), ORDER_KEY, sort_cols
        )
        .scan(before=previous(state, sort_key))
        .where(~state.eqNullSafe(F.col("before")))
        .scan(
            version_no=running_sum(F.lit(1)),
            valid_to=next_value(F.col("changed_at"), sort_key),
        )
        .rows()
        .select(
            "change_id",
            *HEADER_SCHEMA.names,
            "cancelled",
            F.col("version_no").cast("int"),
            F.col("changed_at").alias("valid_from"),
            "valid_to",
        )
    )
