"""Apply corrections to stored tables and archive closed years.

Each operation rewrites only the affected files or year partitions in a single commit, and is safe
to rerun after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.hashing import BUCKET, hash_bucket
from tillroll.functions.money import total_amount, to_wide_decimal
from tillroll.operators import corrections
from tillroll.operators.joins import KeySet, join_stored
from tillroll.operators.restatement import CorrectedOrders
from tillroll.operators.sales import fact_sales, sum_columns
from tillroll.sources.schemas import LINE_KEY, ORDER_KEY
from tillroll.sources.table import TableSubset, Table
from tillroll.sources.workspace import materialize

_ARCHIVE_KEY = ("the_year", "location_id", "item_id")


def _find_matching_files(table: Table, keys: DataFrame) -> TableSubset:
    """Find the files containing rows that match ``keys``, scanning only the key columns."""
    return table.files(KeySet.of(keys.distinct()).keep(table.locate(*keys.columns)))


def merge_line_batches(table: Table, batches: DataFrame) -> None:
    """Upsert unapplied batches into a line table and record their numbers in the same commit."""
    applied = set(table.progress.get("batches", ()))
    pending = {
        number for (number,) in batches.select("batch_no").distinct().collect()
    } - applied
    if not pending:
        return
    batches = batches.where(F.col("batch_no").isin(sorted(pending)))
    affected_files = _find_matching_files(table, batches.select(*LINE_KEY))
    merged = corrections.upsert_lines(affected_files.rows, batches)
    table.rewrite(affected_files, merged, batches=sorted(applied | pending))


def merge_header_changes(table: Table, changes: DataFrame) -> None:
    """Apply inserts, updates and cancellations to a header table."""
    affected_files = _find_matching_files(table, changes.select(*ORDER_KEY))
    table.rewrite(
        affected_files, corrections.apply_changes(affected_files.rows, changes)
    )


def merge_header_history(history: Table, change_log: Table, changes: DataFrame) -> None:
    """Append new changes to ``change_log`` and rebuild the ``history`` of the affected orders.

    The log retains changes that create no version, since a late-arriving change can cause them to
    create one. It is partitioned by order hash, and only the affected orders' buckets are read.
    """
    changes = materialize(changes.distinct().select("*", hash_bucket("order_number")))
    order_keys = changes.select(*ORDER_KEY).distinct()
    (buckets,) = changes.agg(F.collect_set(BUCKET)).first()
    logged = change_log.create(changes.schema).partitions(buckets).rows
    existing = materialize(join_stored(logged, order_keys, ORDER_KEY, "left_semi"))
    new_changes = changes.where("order_number IS NOT NULL").join(
        existing, "change_id", "left_anti"
    )
    change_log.append(new_changes.hint("rebalance", BUCKET))
    affected_files = _find_matching_files(history, order_keys)
    unchanged = join_stored(affected_files.rows, order_keys, ORDER_KEY, "left_anti")
    rebuilt = corrections.header_versions(
        existing.unionByName(new_changes).drop(BUCKET)
    )
    history.rewrite(affected_files, unchanged.unionByName(rebuilt))


def _find_changed_years(old: DataFrame, new: DataFrame) -> list[int]:
    """Find the years that differ, using per-year checksums to avoid shuffling the rows."""
    checksum = to_wide_decimal(F.xxhash64(*old.columns))
    signed = new.select("the_year", checksum.alias("net")).union(
        old.select("the_year", -checksum)
    )
    years = signed.groupBy("the_year").agg(F.sum("net").alias("net")).where("net != 0")
    return [year for year, _ in years.collect()]


def refresh_fact(fact: Table, corrected: CorrectedOrders) -> None:
    """Rewrite the year partitions where the corrected orders differ from the stored rows."""
    updated = materialize(corrected.after.fact())
    order_keys = KeySet.of(corrected.numbers)
    years = _find_changed_years(order_keys.keep(fact.read()), updated)
    if years:
        unchanged = order_keys.drop(fact.partitions(years).rows)
        fact.rewrite_partitions(years, unchanged.unionByName(updated))


def _control_totals(subtotals: DataFrame) -> list:
    yearly_totals = subtotals.groupBy("the_year").agg(
        *sum_columns("lines", "units", "cents")
    )
    return sorted(yearly_totals.collect())


def archive_years(fact: Table, archive: Table, first_open_year: int) -> None:
    """Roll up years before ``first_open_year`` by location and item, then delete their detail rows.

    Detail rows are deleted only after the written totals have been reconciled against them. If an
    interrupted run leaves a year in both tables, its totals are recomputed and overwritten.
    """
    archive.create(fact_sales(fact.read()).subtotals(*_ARCHIVE_KEY).schema)
    years = [year for year in fact.partition_values if int(year) < first_open_year]
    if not years:
        return
    closed_partitions = fact.partitions(years)
    detail = fact_sales(closed_partitions.rows)
    archive.rewrite(archive.partitions(years), detail.subtotals(*_ARCHIVE_KEY))
    archived_totals = _control_totals(archive.partitions(years).rows)
    if archived_totals != _control_totals(detail.subtotals("the_year")):
        raise ValueError(
            f"the totals in {archive.path} differ from the detail, which is kept"
        )
    fact.rewrite(closed_partitions, closed_partitions.rows.limit(0))


def storage_summary(fact: Table, archive: Table) -> DataFrame:
    """Summarize stored row counts and sales by year, location and table (fact or archive)."""
    detail = fact_sales(fact.read()).subtotals("the_year", "location_id")
    combined = detail.selectExpr(
        "*", "'fact' AS held_in", "lines AS stored_rows"
    ).unionByName(
        archive.read().selectExpr(
            "* EXCEPT (item_id)", "'archive' AS held_in", "1 AS stored_rows"
        )
    )
    return combined.groupBy("the_year", "location_id", "held_in").agg(
        *sum_columns("stored_rows", "lines", "units"), total_amount().alias("amount")
    )
