"""Flag and filter documents by key, avoiding a shuffle of the text where possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.blocks import make_temp_column_name
from tillroll.operators.joins import as_build_side
from tillroll.sources.workspace import materialize

# At this limit, a hash table of 64-bit keys takes about 32 MB.
MAX_BROADCAST_KEYS = 1_000_000


def row_key() -> Column:
    """Return a hash key that distinguishes documents even if their ids are null or duplicated.

    The key depends only on content, so it is stable across task retries. Duplicate rows share it.
    """
    # xxhash64 skips nulls, so without the null flag an all-null row would hash to a small number.
    return F.xxhash64(F.isnull("doc_id"), "doc_id", "text")


def mark(
    docs: DataFrame, key: Column, keys: DataFrame, name: str, reused: bool = False
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether ``key`` appears in ``keys``.

    ``keys`` must have a single 64-bit column, and is counted to choose the join strategy. Small key
    sets are broadcast. Larger ones use a shuffle join, which is materialized if ``reused`` is set.
    """
    key_col = make_temp_column_name()
    keys = materialize(keys.toDF(key_col).distinct())
    can_broadcast = keys.count() <= MAX_BROADCAST_KEYS
    keys = F.broadcast(keys) if can_broadcast else as_build_side(keys, keys)
    joined = docs.join(keys, key == F.col(key_col), "left")
    flagged = joined.withColumn(name, F.isnotnull(key_col)).drop(key_col)
    return materialize(flagged) if reused and not can_broadcast else flagged


def keep_rows(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is in ``row_keys``."""
    flag_col = make_temp_column_name()
    return (
        mark(docs, row_key(), row_keys, flag_col).where(F.col(flag_col)).drop(flag_col)
    )


def drop_rows(docs: DataFrame, row_keys: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in ``row_keys``."""
    flag_col = make_temp_column_name()
    return (
        mark(docs, row_key(), row_keys, flag_col).where(~F.col(flag_col)).drop(flag_col)
    )
