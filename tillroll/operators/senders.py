"""Upstream data issues that senders must fix: misspelt codes, resent files and feed latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import clock_micros
from tillroll.functions.fields import fold_code
from tillroll.operators.joins import join_stored, join_aggregated
from tillroll.operators.ordered import exact_percentiles
from tillroll.sources.workspace import materialize


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find codes in ``column`` that match a more frequent code once normalized by ``fold_code``.

    Ties for the canonical spelling go to the already normalized code, then to the smallest.
    """
    spellings = (
        df.where(F.isnotnull(column))
        .groupBy(F.col(column).alias("spelling"))
        .agg(F.count("*").alias("uses"))
        .withColumn("folded", fold_code(F.col("spelling")))
    )
    sort_keys = F.negative("uses"), F.expr("spelling != folded")
    most_frequent = F.min(F.struct(*sort_keys, "spelling", "uses"))
    canonical = spellings.groupBy("folded").agg(most_frequent.alias("usual"))
    return (
        join_aggregated(spellings, canonical, ["folded"])
        .where("spelling != usual.spelling")
        .select(
            F.lit(column).alias("code_column"),
            "spelling",
            "uses",
            F.col("usual.spelling").alias("usual_spelling"),
            F.col("usual.uses").alias("usual_uses"),
        )
    )


def file_overlaps(records: DataFrame) -> DataFrame:
    """Count, per file pair, the lines in one that duplicate a ``record`` first seen in the other.

    Files are ordered by name. Each duplicate is attributed to a single earlier file, so a record
    that appears in every file produces one row per file rather than one per pair of files.
    """
    keys = ["source_table", "record"]
    line_counts = materialize(
        records.groupBy(*keys, "file_name").agg(F.count("*").alias("lines"))
    )
    shared_keys = materialize(
        line_counts.groupBy(*keys).count().where("count > 1").drop("count")
    )
    duplicates = join_stored(line_counts, shared_keys, keys, "left_semi")
    first_files = duplicates.groupBy(*keys).agg(
        F.min("file_name").alias("first_file_name")
    )
    return (
        join_aggregated(duplicates, first_files, keys)
        .where("file_name != first_file_name")
        .groupBy("source_table", "file_name", "first_file_name")
        .agg(F.sum("lines").alias("repeated_lines"))
    )


def delay_percentiles(messages: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute exact percentiles of send-to-receive latency per location, in whole seconds."""
    delay_us = clock_micros(F.col("received_at")) - clock_micros(F.col("sent_at"))
    delays = messages.select(
        "message_id", "location_id", F.floor(delay_us / 1e6).alias("seconds")
    )
    percentile_cols = {f"p{percent}_seconds": percent for percent in percents}
    percentiles = exact_percentiles(
        delays.distinct(), ["location_id"], "seconds", percentile_cols
    )
    return percentiles.withColumnRenamed("n", "messages")
