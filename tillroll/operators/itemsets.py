"""Frequent itemset mining and association rules for itemsets of any size.

Itemsets are mined by pattern growth over projected baskets. With an itemset's items in ascending
frequency order, all but the last two form its ``prefix``, and the last two are a frequent pair in
the baskets containing that prefix. Each level counts these pairs, appends the less frequent item
to the prefix, and prunes the baskets to the items that frequently co-occur with it. The most
frequent items therefore never start a projection, and no candidates or trees are held in memory.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.operators.baskets import (
    MAX_PACKED_LINES,
    Baskets,
    explode_pairs,
    take_census,
)
from tillroll.operators.joins import join_stored, join_aggregated
from tillroll.sources.workspace import materialize


def _encode_items(line_counts: DataFrame, min_baskets: int) -> DataFrame:
    """Assign each potentially frequent item a ``code`` that increases with its line count."""
    # An item's line count is an upper bound on its basket count, which prunes most items early.
    candidates = line_counts.where(F.col("count") >= min_baskets).orderBy("count")
    return materialize(
        candidates.select("item_id", F.monotonically_increasing_id().alias("code"))
    )


def _project(projected: DataFrame, pairs: DataFrame) -> DataFrame:
    """Project each (prefix, items, copies) row onto longer prefixes.

    An item extends the prefix if it is the less frequent member of at least two ``pairs``.
    """
    cooccurring_items = (
        pairs.groupBy("prefix", "item_a")
        .agg(F.collect_list("item_b").alias("partners"))
        .where(F.size("partners") >= 2)
    )
    extensions = (
        projected.select("*", F.posexplode("items").alias("at", "item_a"))
        .where(F.size("items") - F.col("at") > 2)
        .withColumn("items", F.slice("items", F.col("at") + 2, F.size("items")))
    )
    return join_aggregated(extensions, cooccurring_items, ["prefix", "item_a"]).select(
        F.array_append("prefix", F.col("item_a")).alias("prefix"),
        F.sort_array(F.array_intersect("partners", "items")).alias("items"),
        "copies",
    )


def _project_oversized(oversized: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the first projection for baskets too large to pack into arrays beforehand."""
    order_items = oversized.select("order_number", "item_id")
    return (
        order_items.toDF("order_number", "item_a")
        .join(pairs, "item_a")
        .join(
            order_items.toDF("order_number", "item_b"),
            ["order_number", "item_b"],
            "left_semi",
        )
        .groupBy("order_number", "item_a")
        .agg(F.sort_array(F.collect_list("item_b")).alias("items"))
        .select(F.array("item_a").alias("prefix"), "items", F.lit(1).alias("copies"))
    )


def _frequent_pairs(projected: DataFrame, min_baskets: int) -> DataFrame:
    grouped = explode_pairs(projected, "items").groupBy("prefix", "item_a", "item_b")
    return grouped.agg(F.sum("copies").alias("baskets")).where(
        F.col("baskets") >= min_baskets
    )


def _grow_itemsets(baskets: Baskets, min_baskets: int) -> list[DataFrame]:
    """Return one (prefix, item_a, item_b, baskets) DataFrame per itemset size, starting at two."""
    empty_prefix = F.array().cast("array<bigint>")
    levels = [
        materialize(baskets.pair_counts(min_baskets).withColumn("prefix", empty_prefix))
    ]
    base = baskets.packed.select("items").withColumns(
        {"prefix": empty_prefix, "copies": F.lit(1)}
    )
    projected = _project(base, levels[0])
    if baskets.oversized is not None:
        projected = projected.unionByName(
            _project_oversized(baskets.oversized, levels[0])
        )
    while not levels[-1].isEmpty():
        aggregated = projected.groupBy("prefix", "items").agg(
            F.sum("copies").alias("copies")
        )
        projected = materialize(aggregated)
        levels.append(materialize(_frequent_pairs(projected, min_baskets)))
        projected = _project(projected, levels[-1])
    return levels


def frequent_itemsets(
    entries: DataFrame,
    min_baskets: int,
    min_share: float,
    max_packed_lines: int = MAX_PACKED_LINES,
) -> DataFrame:
    """Find all itemsets that meet both support thresholds, ``min_baskets`` and ``min_share``.

    The result has the sorted ``item_ids``, ``set_size``, number of ``baskets`` and their ``share``.
    """
    basket_stats, line_counts = run_concurrently(
        entries.sparkSession,
        lambda: take_census(entries, max_packed_lines),
        lambda: materialize(entries.groupBy("item_id").count()),
    )
    min_baskets = max(
        min_baskets, math.ceil(basket_stats.baskets * Fraction(str(min_share)))
    )
    codes = _encode_items(line_counts, min_baskets)
    encoded = join_stored(entries, codes, ["item_id"]).selectExpr(
        "order_number", "code AS item_id"
    )
    baskets = Baskets.of(encoded, basket_stats)

    singletons = baskets.item_counts.where(F.col("baskets") >= min_baskets)
    larger_itemsets = reduce(
        DataFrame.unionByName, _grow_itemsets(baskets, min_baskets)
    )
    itemsets = singletons.select(F.array("item_id").alias("codes"), "baskets").union(
        larger_itemsets.select(
            F.concat("prefix", F.array("item_a", "item_b")), "baskets"
        )
    )
    decoded = (
        itemsets.withColumn("code", F.explode("codes"))
        .join(codes, "code")
        .groupBy("codes", "baskets")
        .agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    )
    return decoded.select(
        "item_ids",
        F.size("item_ids").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(basket_stats.baskets)).alias("share"),
    )


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Derive single-consequent association rules from the output of ``frequent_itemsets``."""
    itemsets = materialize(itemsets)
    antecedents = itemsets.selectExpr(
        "item_ids AS antecedent", "baskets AS antecedent_baskets"
    )
    consequents = itemsets.where("set_size = 1").selectExpr(
        "item_ids[0] AS consequent", "share"
    )
    return (
        itemsets.where("set_size > 1")
        .select("item_ids", "baskets", F.explode("item_ids").alias("consequent"))
        .withColumn("antecedent", F.array_remove("item_ids", F.col("consequent")))
        .join(antecedents, "antecedent")
        .withColumn("confidence", F.col("baskets") / F.col("antecedent_baskets"))
        .where(F.col("confidence") >= min_confidence)
        .join(consequents, "consequent")
        .withColumn("lift", F.col("confidence") / F.col("share"))
        .select("antecedent", "consequent", "baskets", "confidence", "lift")
    )
