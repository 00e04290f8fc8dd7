"""Column profiling, computed from a single value-count aggregation per table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import is_finite
from tillroll.operators.ordered import exact_percentiles
from tillroll.sources.workspace import materialize

_COLUMN_KEY = ["table_name", "column_name"]


def _encode_cell(position: int, name: str, dtype: str) -> Column:
    """Encode a value as a struct with ``text`` or ``number`` set. Both are null if it is missing."""
    text = F.lit(None).cast("string")
    number = F.lit(None).cast("double")
    if dtype == "string":
        text = F.col(name)
    else:
        # Adding 0.0 normalizes -0.0 to 0.0.
        number = F.when(is_finite(F.col(name).cast("double")), F.col(name) + 0.0)
    return F.struct(
        F.lit(position).alias("position"), text.alias("text"), number.alias("number")
    )


def _value_counts(table: str, rows: DataFrame) -> DataFrame:
    """Count the occurrences (``uses``) of each value in each column.

    A null placeholder with a zero count ensures that every column has at least one row.
    """
    cells = F.array(
        *(_encode_cell(position, *field) for position, field in enumerate(rows.dtypes))
    )
    counts = rows.select(F.inline(cells)).groupBy("position", "text", "number").count()
    placeholders = rows.sparkSession.range(len(rows.columns), numPartitions=1)
    return counts.union(placeholders.selectExpr("int(id)", "NULL", "NULL", "0")).select(
        F.lit(table).alias("table_name"),
        F.lit(rows.columns)[F.col("position")].alias("column_name"),
        "text",
        "number",
        F.coalesce("number", F.length("text")).alias("size"),
        F.col("count").alias("uses"),
    )


def profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute missing and distinct counts, mode, min, median and max for each column in ``tables``.

    Nulls and non-finite numbers count as missing. Ties for the mode resolve to the smallest value.
    Min, max and the exact median use the value for numbers and the length for strings.
    """
    counts = materialize(
        reduce(DataFrame.union, map(_value_counts, tables, tables.values()))
    )
    is_present = F.isnotnull("size")
    mode = F.min(
        F.when(is_present, F.struct(F.negative("uses"), "text", "number", "uses"))
    )
    summaries = counts.groupBy(*_COLUMN_KEY).agg(
        F.sum("uses").alias("row_count"),
        F.sum(F.when(~is_present, F.col("uses"))).alias("missing_count"),
        F.count("size").alias("distinct_count"),
        F.zeroifnull(mode["uses"]).alias("top_count"),
        mode["text"].alias("top_text"),
        mode["number"].alias("top_number"),
        F.min("size").alias("min_value"),
        F.max("size").alias("max_value"),
    )
    present_values = counts.where(is_present)
    medians = exact_percentiles(
        present_values, _COLUMN_KEY, "size", {"median_value": 50}, F.col("uses")
    )
    return summaries.join(medians, _COLUMN_KEY, "left").select(
        *summaries.columns[:-1], "median_value", "max_value"
    )
