"""Find each location's top-k most similar peers by the items they sell.

Nearly all locations share an item, so the exact result is a dense matrix product. A self-join on
item would produce one row per item and location pair. Instead, assortments are encoded as bitmaps
and locations are grouped into tiles. The task comparing two tiles counts their shared items 1,024
at a time and emits only each location's top k peers.

Each tile holds locations of similar assortment size. Adjacent tiles are compared first, giving
each location a lower bound on its k-th best similarity. Jaccard similarity cannot exceed the ratio
of the assortment sizes, so non-adjacent tiles are compared only if that ratio reaches the lower
bound of one of their locations.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_aggregated
from tillroll.operators.ordered import OrderedGroups, running_sum, top_per_group
from tillroll.operators.sales import Sales
from tillroll.sizing import shuffle_partitions
from tillroll.sources.workspace import materialize

_WORDS = [f"word_{index}" for index in range(16)]
_PAGE_BITS = 64 * len(_WORDS)
_PAGE_KEY = ["shelf", "page"]


def _build_item_bitmaps(assortments: DataFrame, item_count: int) -> DataFrame:
    """Encode each location's items as bitmap pages, skipping items sold at only one location."""
    num_buckets = math.ceil((item_count + 1) / (16 * _PAGE_BITS))
    positions = (
        assortments.groupBy("item_id")
        .count()
        .where("count > 1")
        .withColumn("shelf", F.pmod(F.hash("item_id"), F.lit(num_buckets)))
        .withColumn(
            "slot", F.row_number().over(Window.partitionBy("shelf").orderBy("item_id"))
        )
        .selectExpr(
            "item_id",
            "shelf",
            f"slot DIV {_PAGE_BITS} page",
            f"slot % {_PAGE_BITS} bit",
        )
    )
    words = (
        F.expr(
            f"bit_or(if(bit DIV 64 = {index}, shiftleft(1L, bit % 64), 0L)) AS {word}"
        )
        for index, word in enumerate(_WORDS)
    )
    return (
        assortments.join(positions, "item_id")
        .groupBy("location_id", *_PAGE_KEY)
        .agg(*words)
    )


def _compare(tiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute location overlaps and Jaccard similarities for tile ``pairs``, in both directions."""
    overlap_expr = " + ".join(f"bit_count(a.{word} & b.{word})" for word in _WORDS)
    overlaps = (
        pairs.join(tiles.toDF(*_PAGE_KEY, "tile_a", "members_a"), "tile_a")
        .join(tiles.toDF(*_PAGE_KEY, "tile_b", "members_b"), [*_PAGE_KEY, "tile_b"])
        .repartition(shuffle_partitions(tiles.sparkSession), "tile_a", "tile_b")
        .withColumn("a", F.explode("members_a"))
        .withColumn("b", F.explode("members_b"))
        .where("tile_a < tile_b OR a.location_id < b.location_id")
        .groupBy(
            "tile_a",
            "tile_b",
            F.expr("a.location_id AS one"),
            F.expr("b.location_id AS two"),
        )
        .agg(
            F.expr(f"sum({overlap_expr}) AS shared_items"),
            F.expr("max(a.size + b.size) AS sizes"),
        )
        .where("shared_items > 0")
    )
    return overlaps.selectExpr(
        "stack(2, one, two, two, one) AS (location_id, peer_id)",
        "shared_items",
        "shared_items / (sizes - shared_items) AS similarity",
    )


def _candidate_tile_pairs(
    locations: DataFrame, kth_peers: DataFrame, last_tile: int
) -> DataFrame:
    """Return non-adjacent tile pairs that could yield a better peer for one of their locations."""
    bounds = materialize(
        locations.join(kth_peers, "location_id", "left")
        .groupBy("tile")
        .agg(F.min("size"), F.max("size"), F.min(F.zeroifnull("similarity")))
    )
    return (
        bounds.toDF("tile_a", "smallest_a", "largest_a", "floor_a")
        .where(F.col("tile_a") + 2 <= last_tile)
        .withColumn(
            "tile_b", F.explode(F.sequence(F.col("tile_a") + 2, F.lit(last_tile)))
        )
        .join(bounds.toDF("tile_b", "smallest_b", "largest_b", "floor_b"), "tile_b")
        .where("largest_a / smallest_b >= least(floor_a, floor_b)")
        .select("tile_a", "tile_b")
    )


def peer_locations(sales: Sales, count: int, tile_size: int = 64) -> DataFrame:
    """Return each location's top ``count`` peers by Jaccard similarity of items sold."""
    key = ["location_id", "item_id"]
    assortments = materialize(
        sales.sold().at_known_locations().totals(*key).select(*key)
    )
    sizes = materialize(
        assortments.groupBy("location_id").agg(F.count("*").alias("size"))
    )
    ranked = OrderedGroups.of(sizes, [], ["size", "location_id"]).scan(
        rank=running_sum(F.lit(1))
    )
    tile_expr = f"(rank - 1) DIV {tile_size:d} AS tile"
    locations = materialize(ranked.rows().selectExpr("location_id", "size", tile_expr))
    (item_count,) = assortments.agg(F.approx_count_distinct("item_id")).first()
    tiles = materialize(
        join_aggregated(
            _build_item_bitmaps(assortments, item_count), locations, ["location_id"]
        )
        .groupBy(*_PAGE_KEY, "tile")
        .agg(F.collect_list(F.struct("location_id", "size", *_WORDS)).alias("members"))
    )

    def select_top_peers(peers: DataFrame) -> DataFrame:
        top = top_per_group(
            peers, ["location_id"], [F.desc("similarity"), "peer_id"], count
        )
        return top.select(
            "location_id", "place", "peer_id", "shared_items", "similarity"
        )

    adjacent_pairs = locations.selectExpr(
        "tile AS tile_a", "explode(array(tile, tile + 1)) AS tile_b"
    )
    initial_peers = materialize(
        select_top_peers(_compare(tiles, adjacent_pairs.distinct()))
    )
    kth_peers = initial_peers.where(F.col("place") == count)
    candidate_pairs = _candidate_tile_pairs(
        locations, kth_peers, (locations.count() - 1) // tile_size
    )
    return select_top_peers(
        initial_peers.drop("place").unionByName(_compare(tiles, candidate_pairs))
    )
