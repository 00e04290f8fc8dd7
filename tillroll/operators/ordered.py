"""Window functions, percentiles and gaps for ordered groups that are too large for one task.

Spark evaluates each window partition in a single task. This module range-partitions each group
into consecutive blocks instead: windows run within each block, and one summary row per block
carries state across block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.operators.joins import HotKeys, join_aggregated
from tillroll.sources.workspace import materialize


@dataclass(frozen=True)
class Scan:
    """A window function evaluated in three steps.

    ``summary`` aggregates a block. ``carry`` computes the value carried into a block from its
    group's summaries. ``finish`` combines that value with a window over the block's own rows.
    """

    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    finish: Callable[[Column, WindowSpec], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum of ``value``, including the current row."""
    return Scan(
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        lambda carry, window: F.sum(value).over(_cumulative_frame(window))
        + F.zeroifnull(carry),
    )


def preceding_max(value: Column) -> Scan:
    """Build a scan for the maximum ``value`` over all preceding rows; null for the first row."""
    return Scan(
        F.max(value),
        lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        lambda carry, window: F.greatest(
            F.max(value).over(_preceding_frame(window)), carry
        ),
    )


def previous(value: Column, position: Column) -> Scan:
    """Build a lag scan for a non-null ``value``. ``position`` must increase in sort order."""
    return Scan(
        F.max_by(value, position),
        lambda summary, window: F.lag(summary).over(window),
        lambda carry, window: F.coalesce(F.lag(value).over(window), carry),
    )


def next_value(value: Column, position: Column) -> Scan:
    """Build a lead scan for a non-null ``value``. ``position`` must increase in sort order."""
    return Scan(
        F.min_by(value, position),
        lambda summary, window: F.lead(summary).over(window),
        lambda carry, window: F.coalesce(F.lead(value).over(window), carry),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` (nulls form a group), each group totally ordered by ``order``."""

    blocked: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition the groups into evenly sized blocks, regardless of skew.

        Range boundaries are sampled, so the result is materialized: later steps and retried tasks
        must all see the same blocks.
        """
        ranges = df.repartitionByRange(*keys, *order)
        return cls(
            materialize(ranges.withColumn("_block", F.spark_partition_id())),
            keys,
            order,
        )

    @classmethod
    def of_stored(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Split the groups into blocks only if a key is hot. ``df`` should be cheap to sample."""
        return (
            cls.of(df, keys, order)
            if HotKeys(df, keys).hashes
            else cls(df, keys, order)
        )

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan."""
        if "_block" not in self.blocked.columns:
            group_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            results = {
                name: scan.finish(F.lit(None), group_window)
                for name, scan in scans.items()
            }
            return replace(self, blocked=self.blocked.withColumns(results))

        # A struct key makes the join null-safe and lets it share a shuffle with the window.
        segment = F.struct(*self.keys, "_block").alias("_segment")
        summary_window = Window.partitionBy(*self.keys).orderBy("_block")
        carry_names = {name: f"_carry_{name}" for name in scans}
        carries = (
            self.blocked.groupBy(*self.keys, "_block")
            .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
            .withColumns(
                {
                    carry_names[n]: scan.carry(F.col(n), summary_window)
                    for n, scan in scans.items()
                }
            )
            .select(segment, *carry_names.values())
            .where(
                " OR ".join(f"{carry} IS NOT NULL" for carry in carry_names.values())
            )
        )
        row_window = Window.partitionBy("_segment").orderBy(*self.order)
        scanned = (
            self.blocked.select("*", segment)
            .join(carries, "_segment", "left")
            .withColumns(
                {
                    n: scan.finish(F.col(carry_names[n]), row_window)
                    for n, scan in scans.items()
                }
            )
        )
        return replace(self, blocked=scanned.drop("_segment", *carry_names.values()))

    def where(self, condition: Column | str) -> "OrderedGroups":
        """Filter the rows used by subsequent scans."""
        return replace(self, blocked=self.blocked.where(condition))

    def rows(self) -> DataFrame:
        """Return the rows with all scan columns added so far."""
        return self.blocked.drop("_block")


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Mapping[str, int],
    weight: Column | int = 1,
) -> DataFrame:
    """Compute the value count ``n`` and the named exact percentiles for each group.

    Percentile p is the value at position ceil(n * p / 100) in ascending order (nearest rank).
    Equal values are counted before the shuffle, and no task has to hold a whole group. Each row
    counts as ``weight`` values.
    """
    check_between(1, 100, **percents)
    histogram = materialize(
        df.groupBy(*keys, column).agg(F.sum(F.lit(weight)).alias("copies"))
    )
    groups = OrderedGroups.of_stored(histogram, keys, [column])
    group_key = F.struct(*keys).alias("_group")
    group_sizes = groups.rows().groupBy(group_key).agg(F.sum("copies").alias("n"))
    ranked = (
        groups.scan(reached=running_sum(F.col("copies"))).rows().select("*", group_key)
    )
    percentiles = (
        F.min(
            F.when(F.col("reached") * 100 >= F.col("n") * percent, F.col(column))
        ).alias(name)
        for name, percent in percents.items()
    )
    return (
        join_aggregated(ranked, group_sizes, ["_group"])
        .groupBy(*keys, "n")
        .agg(*percentiles)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the per-group limit within each partition before the shuffle, so large groups
    are safe.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= count)


def missing_runs(df: DataFrame, key: str, column: str) -> DataFrame:
    """Find gaps (first_missing, last_missing) per ``key`` in the 1-based sequence in ``column``.

    Numbers are packed into 64-bit bitmaps before the shuffle, which deduplicates them and shrinks
    a group up to 64-fold. Only bitmaps that contain or follow a gap are unpacked.
    """
    bitmaps = (
        df.where(F.col(column) > 0)
        .select(key, (F.col(column).cast("long") - 1).alias("slot"))
        .groupBy(key, F.expr("slot - slot % 64").alias("base"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits"))
        .withColumn("highest", F.expr("base + length(bin(bits))"))
    )
    window = Window.partitionBy(key).orderBy("base")
    unpack_expr = (
        "filter(sequence(base + 1, highest), n -> bit_get(bits, int(n - base - 1)) = 1)"
    )
    return (
        bitmaps.withColumn("before", F.lag("highest", 1, 0).over(window))
        .where("highest - before > bit_count(bits)")
        .withColumn("present", F.array_prepend(F.expr(unpack_expr), F.col("before")))
        .select(
            key, "present", F.posexplode(F.slice("present", 2, 64)).alias("at", "next")
        )
        .selectExpr(
            key,
            "int(present[at] + 1) AS first_missing",
            "int(next - 1) AS last_missing",
        )
        .where("first_missing <= last_missing")
    )
