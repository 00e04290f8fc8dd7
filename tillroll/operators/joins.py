"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows.

Stored tables are cheap to sample, so their hot keys are detected and salted (``join_stored``). For
inputs that are expensive to recompute, adaptive query execution handles the skew
(``join_aggregated``). Sampling affects only the choice of plan, never the result.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.key_filter import KeyFilter
from tillroll.sizing import (
    broadcast_memory,
    estimated_rows,
    fits_broadcast,
    fits_tasks,
    estimated_row_bytes,
    shuffle_partitions,
    tasks_needed,
)
from tillroll.sources.schemas import ORDER_KEY, empty_dataframe
from tillroll.sources.workspace import materialize

_SAMPLED_ROWS_PER_TASK = 200
_MIN_SAMPLE, _MAX_SAMPLE = 5_000, 500_000
_MIN_SAMPLED_FRACTION = 1e-6
_SAMPLED_FILES = 1000
_MAX_CACHED_SAMPLES = 64
# Key counts at or below this threshold may be sampling noise.
_SAMPLE_NOISE_THRESHOLD = 10
_MAX_HOT_KEYS = 1000
_SALTS_PER_TASK = 4
# Keys of similar frequency are hashed into slices so that a subset of them can be broadcast.
_SLICES = 16


class _KeySample(NamedTuple):
    """A sample's ``size`` and most frequent keys (``commonest``) as ((hash, has_null), count)."""

    size: int
    commonest: list[tuple[tuple[int, bool], int]]


_sample_cache: dict[tuple, _KeySample] = {}


def _has_null(key: Sequence[str]) -> Column:
    return reduce(lambda acc, is_null: acc | is_null, map(F.isnull, key))


def _sample_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows of about one in N input files, along with N. Spark skips the other files."""
    step = len(df.inputFiles()) // _SAMPLED_FILES
    if step < 2:
        return df, 1
    try:
        return (
            df.where(F.pmod(F.xxhash64("_metadata.file_path"), F.lit(step)) == 0),
            step,
        )
    except AnalysisException:
        # File metadata is unavailable after a join or aggregation.
        return df, 1


def _draw(df: DataFrame, key: Sequence[str], size: int) -> _KeySample:
    file_sample, step = _sample_files(df)
    fraction = max(size / estimated_rows(df), _MIN_SAMPLED_FRACTION) * step
    keys = file_sample.sample(min(fraction, 1.0), seed=0).select(
        F.xxhash64(*key), _has_null(key)
    )
    key_counts = Counter(map(tuple, keys.orderBy(F.rand(1)).take(size)))
    return _KeySample(key_counts.total(), key_counts.most_common(_MAX_HOT_KEYS))


@dataclass(frozen=True)
class HotKeys:
    """Values of ``key`` whose rows exceed both a task's capacity and half an average partition.

    Hot keys are estimated from a bounded sample, which is cached for later jobs on the same
    table. Sampling is skipped if the data fits in one task or is ``bucketed`` by the key.
    """

    rows: DataFrame
    key: Sequence[str] = ORDER_KEY
    bucketed: bool = False

    @cached_property
    def _tasks(self) -> float:
        """The task count N such that a key with more than 1/N of the rows is hot."""
        return min(
            tasks_needed(self.rows), 2 * shuffle_partitions(self.rows.sparkSession)
        )

    @cached_property
    def _sample(self) -> _KeySample:
        if self.bucketed or self._tasks <= 1:
            return _KeySample(0, [])
        size = int(
            min(max(_SAMPLED_ROWS_PER_TASK * self._tasks / 2, _MIN_SAMPLE), _MAX_SAMPLE)
        )
        cache_key = (
            self.rows.semanticHash(),
            estimated_rows(self.rows),
            tuple(self.key),
            size,
        )
        if len(_sample_cache) >= _MAX_CACHED_SAMPLES:
            _sample_cache.clear()
        return _sample_cache.get(cache_key) or _sample_cache.setdefault(
            cache_key, _draw(self.rows, self.key, size)
        )

    @cached_property
    def _hot(self) -> list[tuple[int, bool]]:
        size, top_keys = self._sample
        return [
            key
            for key, n in top_keys
            if n > _SAMPLE_NOISE_THRESHOLD and n * self._tasks > size
        ]

    @property
    def hashes(self) -> frozenset[int]:
        """The hashes of the hottest keys, including keys that contain nulls."""
        return frozenset(key_hash for key_hash, _ in self._hot)

    @property
    def matchable(self) -> frozenset[int]:
        """The ``hashes`` of keys without nulls, the only ones that can match in a join."""
        return frozenset(key_hash for key_hash, has_null in self._hot if not has_null)

    @property
    def all_rare(self) -> bool:
        """Whether a non-empty sample was taken and no key count exceeded the noise threshold."""
        return (
            0
            < max((n for _, n in self._sample.commonest), default=0)
            <= _SAMPLE_NOISE_THRESHOLD
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the key so that aggregations and joins on it share one shuffle.

        Skipped if the data is bucketed or a key is hot. With a hot key, each aggregation relies
        on partial aggregation before its own shuffle instead.
        """
        return df if self.bucketed or self.hashes else df.repartition(*self.key)


def as_build_side(df: DataFrame, sized_like: DataFrame) -> DataFrame:
    """Add a join strategy hint to the smaller side of a join between two large tables.

    If ``sized_like`` fits in the shuffle partitions, use a shuffle hash join to avoid sorting both
    sides. Otherwise use a sort-merge join, which spills safely at any size.
    """
    fits = fits_tasks(sized_like, shuffle_partitions(df.sparkSession))
    return df.hint("shuffle_hash" if fits else "merge")


def _left_columns_first(joined: DataFrame, left: DataFrame) -> DataFrame:
    return joined.select(*dict.fromkeys([*left.columns, *joined.columns]))


def _with_salt(
    df: DataFrame, on: Sequence[str], num_salts: int, hot_hashes: frozenset[int]
) -> DataFrame:
    """Add ``_salt``: one per row for keys in ``hot_hashes``; other rows are replicated per salt."""
    # The partition ID spreads out exact duplicates. Unlike a random number, it is stable on retry.
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_salts))
    salts = F.when(
        F.xxhash64(*on).isin(sorted(hot_hashes)), F.array(row_salt)
    ).otherwise(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    return df.withColumn("_salt", salts).withColumn("_salt", F.explode("_salt"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, salting hot keys to spread their rows across tasks.

    Matching rows on the other side are replicated for every salt, so ``how`` must not preserve
    unmatched right rows, and ``hot_right`` requires an inner join. All other keys use a regular
    join, which can reuse their existing partitioning. Hot null keys are not shuffled at all.
    """
    if how not in (
        ("inner",) if hot_right else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"a salted {how} join would repeat the copied rows")
    left_hashes = hot_left.matchable if hot_left else frozenset()
    right_hashes = hot_right.matchable - left_hashes if hot_right else frozenset()
    remaining, parts = left, []
    if how in ("left", "left_anti") and hot_left and hot_left.hashes != left_hashes:
        empty_right = empty_dataframe(left.sparkSession, right.schema)
        parts.append(remaining.where(_has_null(on)).join(empty_right, list(on), how))
        remaining = remaining.where(~_has_null(on))
    if left_hashes or right_hashes:
        is_hot = F.xxhash64(*on).isin(sorted(left_hashes | right_hashes))
        num_salts = _SALTS_PER_TASK * shuffle_partitions(left.sparkSession)
        salted = _with_salt(remaining.where(is_hot), on, num_salts, left_hashes).join(
            _with_salt(right.where(is_hot), on, num_salts, right_hashes),
            [*on, "_salt"],
            how,
        )
        parts.append(salted.drop("_salt"))
        remaining = remaining.where(~is_hot)
        right = right.where(~is_hot)
    joined = reduce(DataFrame.unionByName, parts, remaining.join(right, list(on), how))
    return _left_columns_first(joined, left)


def join_stored(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Join a stored ``df`` to ``lookup``, broadcasting it if small and salting hot keys otherwise.

    ``lookup`` must have at most one row per key. If ``df`` is itself a join result, pass a stored
    table with the same keys as ``sampled`` for hot key detection.
    """
    if fits_broadcast(lookup):
        return _left_columns_first(df.join(F.broadcast(lookup), list(on), how), df)
    hot_keys = HotKeys(df if sampled is None else sampled, on)
    return salted_join(df, as_build_side(lookup, lookup), on, how, hot_keys)


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sampled: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left ``join_stored``, optimized for when most rows have a match.

    A large ``dimension`` is partially broadcast: the entries that match the most rows per byte
    are chosen, up to the memory budget. Only rows with the remaining keys are shuffled.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a {how} join looks nothing up")
    budget = broadcast_memory(df.sparkSession)
    if not budget or fits_broadcast(dimension):
        return join_stored(df, dimension, on, how, sampled)
    stored = df if sampled is None else sampled
    row_bytes = estimated_row_bytes(dimension)
    key_counts = stored.groupBy(*on).agg(F.count("*").alias("_uses"))
    priority = F.floor(F.log2((F.zeroifnull("_uses") + 1) / row_bytes))
    ranked = materialize(
        dimension.join(key_counts, list(on), "left")
        .withColumn("_rank", F.pmod(F.hash(*on), F.lit(_SLICES)) - priority * _SLICES)
        .drop("_uses")
    )
    sizes = dict(sorted(ranked.groupBy("_rank").agg(F.sum(row_bytes)).collect()))
    top_ranks = [
        rank
        for rank, total in zip(sizes, accumulate(sizes.values()))
        if total <= budget
    ]
    in_budget = F.col("_rank").isin(top_ranks)
    broadcast_df = F.broadcast(ranked.where(in_budget).drop("_rank"))
    if len(top_ranks) == len(sizes):
        return _left_columns_first(df.join(broadcast_df, list(on), how), df)
    unmatched, stored_unmatched = (
        source.join(broadcast_df, list(on), "left_anti") for source in (df, stored)
    )
    shuffled = join_stored(
        unmatched, ranked.where(~in_budget).drop("_rank"), on, how, stored_unmatched
    )
    return _left_columns_first(
        df.join(broadcast_df, list(on)).unionByName(shuffled), df
    )


@dataclass(frozen=True)
class KeySet:
    """Distinct stored ``keys`` used to filter a much larger table without shuffling it.

    Small sets are broadcast directly, and larger ones as a Bloom filter (``key_filter``). Only
    keys that pass the filter are shuffled, to identify false positives. Sets too large for a
    Bloom filter fall back to a shuffle join.
    """

    keys: DataFrame
    key_filter: KeyFilter | None

    @classmethod
    def of(cls, keys: DataFrame) -> "KeySet":
        """Build a set from ``keys``, whose column names must match the table to be filtered."""
        return cls(keys, None if fits_broadcast(keys) else KeyFilter.of(keys))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return exactly the stored rows whose key is in the set (semi join)."""
        if self.key_filter is None:
            return join_stored(df, self.keys, self.keys.columns, "left_semi")
        return self._join_strays(df, "left_anti")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return exactly the stored rows whose key is not in the set (anti join)."""
        if self.key_filter is None:
            return join_stored(df, self.keys, self.keys.columns, "left_anti")
        return self.key_filter.stopped(df).union(self._join_strays(df, "left_semi"))

    def thin_out(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` without a shuffle, keeping all matching rows and possibly others."""
        if self.key_filter is not None:
            return self.key_filter.passed(df)
        return self.keep(df) if fits_broadcast(self.keys) else df

    def _join_strays(self, df: DataFrame, how: str) -> DataFrame:
        on = self.keys.columns
        candidates = self.key_filter.passed(df)
        keys = as_build_side(self.keys, self.keys)
        false_positives = materialize(
            candidates.select(*on).distinct().join(keys, on, "left_anti")
        )
        return join_stored(candidates, false_positives, on, how, df)


def thin_out(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter ``df`` by the stored ``keys`` without a shuffle. Unmatched rows may remain.

    This is only an optimization for a downstream step that already ignores unmatched rows.
    """
    return KeySet.of(keys).thin_out(df)


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Compute ``df.join(aggregated, on, how)`` where the right side was just grouped by ``on``.

    A regular join would reuse the aggregate's partitioning, but adaptive query execution splits
    skewed partitions only when both sides come directly from a shuffle. Adding the key's hash to
    the join keys forces that shuffle on the small side.
    """
    key_hash = F.hash(*on)
    joined = df.withColumn("_hash", key_hash).join(
        aggregated.withColumn("_hash", key_hash), ["_hash", *on], how
    )
    return _left_columns_first(joined.drop("_hash"), df)
