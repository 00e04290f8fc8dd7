"""Shard rows over a weighted tree of regions, racks and shards, based on CRUSH (Weil et al., 2006).

Rows are routed from the root by weighted rendezvous hashing. At each level, every child draws
``-ln(u) / weight``, where ``u`` is a hash of the row's key and the child's name, and the smallest
draw is selected. Each child therefore receives rows in proportion to its weight, and its draw is
independent of its siblings. When weights change, a row is rerouted at a given level only into a
subtree whose weight increased or out of one whose weight decreased.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.llm.blocks import make_temp_column_name
from tillroll.sizing import shuffle_partitions
from tillroll.sources.workspace import materialize

_LEVEL_TYPE = "array<array<struct<name: string, weight: double, node: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree.

    A rack's or region's weight is the sum of its shard weights. Zero-weight shards get no rows.
    """

    region: str
    rack: str
    number: int
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        """The path from the root to this shard."""
        return self.region, self.rack, self.number


def build_uniform_tree(
    shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    check_between(
        1, shards=shards, per_rack=shards_per_rack, per_region=racks_per_region
    )
    racks = [shard_id // shards_per_rack for shard_id in range(shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def _next_unused_name(level: str, used_names: set[str]) -> str:
    return next(
        name for index in count() if (name := f"{level}-{index}") not in used_names
    )


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the tree with one more shard, which receives rows in proportion to its weight.

    The shard gets a new region, so existing subtree weights are unchanged and no rows move between
    existing shards. Adding it to an existing rack would also move some rows to the other shards in
    that region.
    """
    shard_id = max(shard.number for shard in tree) + 1
    region = _next_unused_name("region", {shard.region for shard in tree})
    rack = _next_unused_name("rack", {shard.rack for shard in tree})
    return [*tree, Shard(region, rack, shard_id, weight)]


def _draw(key: Column, child: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 12) + 0.5) / 2**52
    return F.struct(
        (-F.log(uniform) / child["weight"]).alias("draw"), child["node"].alias("node")
    )


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null keys are routed like any other value."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("every shard needs a number of its own")
    active_shards = sorted(
        (shard for shard in tree if shard.weight), key=lambda shard: shard.path
    )
    if not active_shards or not all(
        0 < shard.weight < math.inf for shard in active_shards
    ):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    selected, parents = F.lit(0), [()]
    for depth in (1, 2, 3):
        weights, children = defaultdict(float), defaultdict(list)
        for shard in active_shards:
            weights[shard.path[:depth]] += shard.weight
        for index, (path, weight) in enumerate(weights.items()):
            node = path[-1] if depth == 3 else index
            children[path[:-1]].append(
                {"name": json.dumps(path), "weight": weight, "node": node}
            )
        level = F.from_json(
            F.lit(json.dumps([children[path] for path in parents])), _LEVEL_TYPE
        )
        selected = F.array_min(
            F.transform(level[selected], lambda child: _draw(key, child))
        )["node"]
        parents = list(weights)
    return selected


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by key hash, which shuffles each shard deterministically. Rows with the same
    key, including null, share a shard and get adjacent slots in no particular order. To avoid
    indexing a whole shard in one task, sorted ranges are indexed separately and then offset.
    """
    hash_col, salt_col, row_id_col, partition_col, offset_col = (
        make_temp_column_name() for _ in range(5)
    )
    sort_keys = {"shard": shard_for_key(F.col(key), tree), hash_col: F.xxhash64(key)}
    # The input partition id is only used as a salt to spread heavily skewed keys.
    salted = df.withColumns(sort_keys).withColumn(salt_col, F.spark_partition_id())
    indexed = materialize(
        salted.repartitionByRange(
            shuffle_partitions(df.sparkSession), "shard", hash_col, salt_col
        )
        .sortWithinPartitions("shard", hash_col)
        .withColumns(
            {
                partition_col: F.spark_partition_id(),
                row_id_col: F.monotonically_increasing_id(),
            }
        )
        .drop(hash_col, salt_col)
    )
    # Rows are sorted by shard, so the range count is less than partition count + shard count.
    ranges = indexed.groupBy("shard", partition_col).agg(
        F.count("*").alias("n"), F.min(row_id_col).alias("low")
    )
    preceding_rows = F.sum("n").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - F.col("n")
    offsets = ranges.select(
        "shard", partition_col, (preceding_rows - F.col("low")).alias(offset_col)
    )
    return (
        indexed.join(F.broadcast(offsets), ["shard", partition_col])
        .withColumn("slot", F.col(offset_col) + F.col(row_id_col))
        .drop(partition_col, row_id_col, offset_col)
    )


def write_shards(
    df: DataFrame, tree: Sequence[Shard], out_dir: str, key: str = "doc_id"
) -> None:
    """Write rows and their slots to a new directory as Parquet, partitioned by ``shard``."""
    assign_shards(df, tree, key).write.partitionBy("shard").parquet(out_dir)
