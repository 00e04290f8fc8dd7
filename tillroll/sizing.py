"""Size estimates for choosing a join strategy.

Estimates are based on on-disk size, so they suit stored tables and DataFrames derived from them by
filters and aggregations. Thresholds come from Spark's partition size and broadcast settings; the
library defines none of its own.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
BROADCAST_BYTES = "spark.sql.autoBroadcastJoinThreshold"

# Approximate ratio of in-memory size to Parquet size. Sales records compress well.
_MEMORY_EXPANSION_FACTOR = 16
_ROW_BYTES = 100
_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}


def _setting_in_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(key).lower()
    ).groups()
    return int(number) * _UNITS[unit]


def _stored_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_rows(df: DataFrame) -> int:
    """Estimate the row count (at least 1) from plan statistics, without scanning the data."""
    return _stored_bytes(df) * _MEMORY_EXPANSION_FACTOR // _ROW_BYTES + 1


def estimated_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, assuming numeric and string columns."""
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    return sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_cols), F.lit(_ROW_BYTES)
    )


def split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes."""
    return _setting_in_bytes(spark, "spark.sql.files.maxPartitionBytes")


def tasks_needed(df: DataFrame) -> float:
    """Estimate the tasks needed to hold ``df`` in memory at the advisory partition size."""
    return (
        _stored_bytes(df)
        * _MEMORY_EXPANSION_FACTOR
        / _setting_in_bytes(df.sparkSession, TASK_BYTES)
    )


def fits_tasks(df: DataFrame, num_tasks: int = 1) -> bool:
    """Return whether ``df`` fits in memory across ``num_tasks`` partitions of the advisory size."""
    return tasks_needed(df) <= num_tasks


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, assuming its rows are distinct."""
    max_bytes = _setting_in_bytes(df.sparkSession, BROADCAST_BYTES)
    return _stored_bytes(df) <= max_bytes and fits_tasks(df)


def broadcast_memory(spark: SparkSession) -> int:
    """Return the maximum in-memory bytes that ``fits_broadcast`` allows, or 0 if nothing fits."""
    max_bytes = _setting_in_bytes(spark, BROADCAST_BYTES) * _MEMORY_EXPANSION_FACTOR
    return max(min(max_bytes, _setting_in_bytes(spark, TASK_BYTES)), 0)


def fits_broadcast_with_repeats(df: DataFrame) -> bool:
    """Check ``fits_broadcast`` and the row count, since duplicates compress to almost nothing."""
    max_bytes = _setting_in_bytes(df.sparkSession, TASK_BYTES)
    return fits_broadcast(df) and df.count() * _ROW_BYTES <= max_bytes
