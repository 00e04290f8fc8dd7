"""Near-duplicate order detection using bottom-k sketches to avoid an all-pairs comparison."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.functions.hashing import bottom_k_sketch, set_fingerprint, array_smallest
from tillroll.operators.joins import join_stored, join_aggregated
from tillroll.operators.tiles import matching_pairs
from tillroll.sources.schemas import ORDER_KEY
from tillroll.sources.workspace import materialize

_SKETCH_SIZE = 6
_ITEMS_PER_CHUNK = 4096


def sketch_plan(min_items: int, min_percent: int, miss_rate: float) -> tuple[int, int]:
    """Return the sketch size and count for a worst-case false negative rate of ``miss_rate``.

    The worst case is a pair of small baskets whose similarity is right at the threshold.
    """
    min_shared = math.ceil(2 * min_items * min_percent / (100 + min_percent))
    size = min(_SKETCH_SIZE, math.ceil(min_shared * 2 / 3))
    match_prob = min(
        math.comb(shared, size) / math.comb(shared * 100 // min_percent, size)
        for shared in range(min_shared, min_shared + 100)
    )
    return size, (
        1
        if match_prob == 1
        else math.ceil(math.log(miss_rate) / math.log1p(-match_prob))
    )


def _compute_signatures(
    basket_items: DataFrame, sketch_size: int, num_sketches: int
) -> DataFrame:
    """Compute ``num_sketches`` signatures per basket from distinct (basket, item_id) rows."""
    num_chunks = F.ceil(F.col("basket.size") / _ITEMS_PER_CHUNK)
    sketches = (
        basket_items.groupBy("basket", F.pmod(F.hash("item_id"), num_chunks))
        .agg(F.collect_list(F.xxhash64("item_id")).alias("items"))
        .withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(num_sketches))))
        .withColumn(
            "sketch", bottom_k_sketch(F.col("items"), F.col("seed"), sketch_size)
        )
        .select("basket", "seed", "sketch")
    )
    merged = (
        sketches.where(num_chunks > 1)
        .groupBy("basket", "seed")
        .agg(
            array_smallest(F.flatten(F.collect_list("sketch")), sketch_size).alias(
                "sketch"
            )
        )
    )
    basket_sketches = sketches.where(num_chunks == 1).unionByName(merged)
    return basket_sketches.select("basket", F.xxhash64("sketch").alias("signature"))


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, min_percent: int
) -> DataFrame:
    """Count items shared by baskets ``a`` and ``b`` and filter on exact Jaccard similarity."""
    union_size = F.col("a.size") + F.col("b.size") - F.col("count")
    return (
        candidates.withColumn("order_number", F.col("a.model"))
        .join(items, "order_number")
        .withColumn("order_number", F.col("b.model"))
        .join(items, ["order_number", "item_id"], "left_semi")
        .groupBy("a", "b")
        .count()
        .where(F.col("count") * 100 >= union_size * min_percent)
        .select(
            F.col("a.model").alias("model_a"),
            F.col("b.model").alias("model_b"),
            F.col("count").alias("shared"),
            (F.col("count") / union_size).alias("similarity"),
        )
    )


def similar_orders(
    entries: DataFrame, min_items: int, min_percent: int, miss_rate: float = 0.002
) -> DataFrame:
    """Find basket pairs with at least ``min_items`` items and ``min_percent`` Jaccard similarity.

    Identical baskets are always found by fingerprint and share one representative order, ``model``.
    Representatives become candidates when a bottom-k sketch matches. That requires k shared items,
    so one ubiquitous item, such as a carrier bag, creates none. Candidates are verified exactly.
    """
    check_between(1, min_items=min_items)
    check_between(1, 100, min_percent=min_percent)
    entry_counts = entries.groupBy("order_number").count()
    eligible_orders = materialize(
        entry_counts.where(F.col("count") >= min_items).drop("count")
    )
    items = materialize(
        join_stored(entries, eligible_orders, ORDER_KEY, "left_semi").distinct()
    )
    fingerprints = (
        items.groupBy("order_number")
        .agg(set_fingerprint("item_id").alias("content"), F.count("*").alias("size"))
        .where(F.col("size") >= min_items)
    )
    unique = fingerprints.groupBy("content", "size").agg(
        F.min("order_number").alias("model")
    )
    orders = materialize(
        join_aggregated(fingerprints, unique, ["content", "size"]).drop("content")
    )

    basket_items = items.join(
        orders.where("order_number = model"), "order_number"
    ).select(F.struct("size", "model").alias("basket"), "item_id")
    signatures = _compute_signatures(
        basket_items, *sketch_plan(min_items, min_percent, miss_rate)
    )
    candidates = (
        matching_pairs(materialize(signatures), ["signature"], "basket")
        .where(F.col("a.size") * 100 >= F.col("b.size") * min_percent)
        .select("a", "b")
        .distinct()
    )
    order_lookup = orders.select("model", "order_number")
    similar_pairs = (
        _verify_candidates(candidates, items, min_percent)
        .join(order_lookup.toDF("model_a", "a"), "model_a")
        .join(order_lookup.toDF("model_b", "b"), "model_b")
        .select("a", "b", "shared", "similarity")
    )
    identical_pairs = matching_pairs(orders, ["model", "size"], "order_number")
    return similar_pairs.union(
        identical_pairs.select("a", "b", "size", F.lit(1.0))
    ).select(
        F.least("a", "b").alias("order_a"),
        F.greatest("a", "b").alias("order_b"),
        F.col("shared").cast("int").alias("shared_items"),
        "similarity",
    )
