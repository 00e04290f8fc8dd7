"""Recommend new items for each location based on sales at similar locations.

Locations are clustered by their sales mix. An item's score blends its recent share of segment sales
with its share of chain-wide sales. All locations in a segment share one ranking, so a location's
best candidates are the top-ranked items it has not sold. This avoids a cross join of locations
and items without missing any candidates.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_literal, month_index
from tillroll.functions.vectors import random_projection, unit_length
from tillroll.models.clustering import with_segments
from tillroll.operators.ordered import (
    OrderedGroups,
    missing_runs,
    running_sum,
    top_per_group,
)
from tillroll.operators.sales import Sales
from tillroll.sources.workspace import materialize

_HALF_LIFE_MONTHS = 6
# Use integer weights so that equal scores tie regardless of row order.
_FULL_WEIGHT = 2**16
_CHAIN_WEIGHT = 0.3


def _interaction_weights(sales: Sales, cutoff: date) -> DataFrame:
    """Compute a time-decayed ``weight`` and a ``sold_later`` flag per location and item.

    ``weight`` is null if there are no lines before ``cutoff``.
    """
    start, day = date_literal(cutoff), F.col("day")
    age = F.when(day < start, month_index(start) - month_index(day))
    sales_with_age = sales.sold().at_known_locations().with_order_columns(age=age)
    decay_weight = (
        F.floor(_FULL_WEIGHT * F.pow(F.lit(0.5), F.col("age") / _HALF_LIFE_MONTHS)) + 1
    )
    return (
        sales_with_age.totals("location_id", "item_id", "age")
        .groupBy("location_id", "item_id")
        .agg(
            F.sum(F.col("lines") * decay_weight).alias("weight"),
            F.max(F.isnull("age")).alias("sold_later"),
        )
    )


def _segment_locations(history: DataFrame, num_segments: int) -> DataFrame:
    item_weights = history.select(
        "location_id", F.xxhash64("item_id").alias("key"), "weight"
    )
    embedding = unit_length(random_projection("key", "sqrt(weight)")).alias("taste")
    embeddings = materialize(item_weights.groupBy("location_id").agg(embedding))
    return with_segments(embeddings, "taste", num_segments, max_iterations=20).drop(
        "taste"
    )


def _rank_items_by_segment(history: DataFrame) -> DataFrame:
    """Compute the ``score`` and ``rank`` of every item in every segment."""
    segment_totals = dict(history.groupBy("segment").agg(F.sum("weight")).collect())
    totals_array = F.lit(
        [segment_totals[segment] for segment in sorted(segment_totals)]
    ).cast("array<double>")
    segment_item_weights = history.groupBy("item_id", "segment").agg(
        F.sum("weight").alias("local")
    )
    segment_share = F.zeroifnull("local") / F.col("size")
    chain_share = F.col("chain") / sum(segment_totals.values())
    scored = (
        history.groupBy("item_id")
        .agg(F.sum("weight").alias("chain"))
        .select("*", F.posexplode(totals_array).alias("segment", "size"))
        .join(segment_item_weights, ["item_id", "segment"], "left")
        .withColumn(
            "score", (1 - _CHAIN_WEIGHT) * segment_share + _CHAIN_WEIGHT * chain_share
        )
        .select("segment", "item_id", "score")
    )
    ranked = OrderedGroups.of(scored, ["segment"], [F.desc("score"), "item_id"])
    return ranked.scan(rank=running_sum(F.lit(1))).rows()


def recommend_items(
    sales: Sales, cutoff: date, top_n: int, num_segments: int
) -> DataFrame:
    """Recommend ``top_n`` items per location that only other locations sold before ``cutoff``.

    Locations are clustered into ``num_segments``, capped at the number of distinct sales mixes.
    """
    interactions = materialize(_interaction_weights(sales, cutoff))
    history = interactions.where("weight IS NOT NULL")
    segments = materialize(_segment_locations(history, num_segments))
    history = history.join(segments, "location_id")
    rankings = materialize(_rank_items_by_segment(history))

    # Add a sentinel rank so that ranks after a location's last sold item also form a gap.
    sentinels = segments.select("location_id", F.lit(2**31 - 1).alias("rank"))
    sold_ranks = history.join(rankings, ["segment", "item_id"]).select(
        "location_id", "rank"
    )
    gaps = missing_runs(sold_ranks.union(sentinels), "location_id", "rank")
    leading_ranks = F.sequence(
        "first_missing", F.least("last_missing", F.col("first_missing") + top_n)
    )
    unsold_ranks = top_per_group(
        gaps, ["location_id"], ["first_missing"], top_n
    ).select("location_id", F.explode(leading_ranks).alias("rank"))
    candidates = unsold_ranks.join(segments, "location_id").join(
        rankings, ["segment", "rank"]
    )
    recommendations = top_per_group(candidates, ["location_id"], ["rank"], top_n)
    outcomes = interactions.where("sold_later AND weight IS NULL")
    return recommendations.join(outcomes, ["location_id", "item_id"], "left").select(
        "location_id",
        "place",
        "item_id",
        "score",
        F.isnotnull("sold_later").alias("sold_later"),
    )
