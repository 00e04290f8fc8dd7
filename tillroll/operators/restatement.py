"""Sales before and after corrections, limited to the affected orders."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.functions.money import from_cents
from tillroll.operators import corrections
from tillroll.operators.joins import KeySet
from tillroll.operators.sales import Sales, join_sales, standard_measures, sum_columns
from tillroll.sources.schemas import HEADER_SCHEMA, LINE_SCHEMA, ORDER_KEY
from tillroll.sources.workspace import materialize


class CorrectedOrders(NamedTuple):
    """The order ``numbers`` referenced by corrections, and their sales ``before`` and ``after``."""

    numbers: DataFrame
    before: Sales
    after: Sales


def correct_orders(
    headers: DataFrame,
    lines: DataFrame,
    calendar: DataFrame,
    batches: DataFrame,
    changes: DataFrame,
) -> CorrectedOrders:
    """Build the original and corrected sales, joining only the orders that have corrections."""
    correction_keys = batches.select(*ORDER_KEY).union(changes.select(*ORDER_KEY))
    order_numbers = materialize(correction_keys.dropna().distinct())
    affected_keys = KeySet.of(order_numbers)

    def build_header_versions() -> tuple[DataFrame, DataFrame]:
        original = materialize(affected_keys.keep(headers))
        updated = corrections.apply_changes(
            corrections.with_default_change_columns(original), changes
        )
        return original, materialize(
            corrections.current_headers(updated).select(*HEADER_SCHEMA.names)
        )

    def build_line_versions() -> tuple[DataFrame, DataFrame]:
        original = materialize(affected_keys.keep(lines))
        merged = corrections.upsert_lines(
            corrections.with_default_batch(original), batches
        )
        return original, materialize(merged.select(*LINE_SCHEMA.names))

    (old_headers, new_headers), (old_lines, new_lines) = run_concurrently(
        order_numbers.sparkSession, build_header_versions, build_line_versions
    )
    return CorrectedOrders(
        order_numbers,
        before=join_sales(old_headers, old_lines, calendar),
        after=join_sales(new_headers, new_lines, calendar),
    )


def restatement(corrected: CorrectedOrders, *levels: str) -> DataFrame:
    """Return the net change in lines, units and revenue by ``levels``, omitting unchanged groups."""
    measures = standard_measures()
    reversals = corrected.before.totals(
        *levels, **{name: -expr for name, expr in measures.items()}
    )
    return (
        reversals.unionByName(corrected.after.subtotals(*levels))
        .groupBy(*levels)
        .agg(*sum_columns(*measures))
        .where("lines != 0 OR units != 0 OR cents != 0 OR excess != 0")
        .select(
            *levels,
            F.col("lines").alias("lines_change"),
            F.col("units").alias("units_change"),
            (from_cents("cents") + F.col("excess")).alias("amount_change"),
        )
    )
