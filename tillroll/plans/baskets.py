"""Market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, itemsets, similarity
from tillroll.plans._inputs import read_basket_entries, read_baskets


def item_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Measure co-purchase affinity between item pairs, for shelf placement and promotions.

    ``confidence_a`` is the share of baskets with ``item_a`` that also contain ``item_b``. A
    ``lift`` above 1 means that the items co-occur more often than expected by chance.
    """
    return baskets.pair_affinity(read_baskets(spark, data_dir), min_baskets)


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_baskets: int = 10, min_share: float = 0.0002
) -> DataFrame:
    """Find all itemsets that meet the minimum support.

    An itemset must appear in at least ``min_baskets`` baskets and ``min_share`` of all baskets.
    Counts are exact, and there is no limit on itemset or basket size.
    """
    entries = read_basket_entries(spark, data_dir)
    return itemsets.frequent_itemsets(entries, min_baskets, min_share).drop("share")


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 10,
    min_share: float = 0.0002,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules for recommending an item based on a basket's contents.

    ``confidence`` is the share of baskets with the antecedent that also contain the consequent.
    """
    frequent = itemsets.frequent_itemsets(
        read_basket_entries(spark, data_dir), min_baskets, min_share
    )
    return itemsets.association_rules(frequent, min_confidence)


def item_affinity_groups(
    spark: SparkSession, data_dir: str, min_baskets: int = 3, min_percent: int = 2
) -> DataFrame:
    """Cluster items by co-purchase, as a proxy for the product categories that the data lacks.

    Two items are linked if they share ``min_baskets`` baskets and ``min_percent`` of the baskets
    containing either. Each group is labelled with its smallest item code and may be a single item.
    """
    return baskets.affinity_groups(
        read_baskets(spark, data_dir), min_baskets, min_percent
    )


def item_centrality(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 3,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score how much other sales depend on each item, to flag items that are risky to delist.

    The score is the item's PageRank in the graph of pairs sharing at least ``min_baskets`` baskets.
    Scores sum to 1.
    """
    return baskets.centrality(
        read_baskets(spark, data_dir), min_baskets, iterations, damping
    )


def similar_orders(
    spark: SparkSession, data_dir: str, min_items: int = 10, min_percent: int = 80
) -> DataFrame:
    """Find near-duplicate pairs of large orders, such as standing orders or corrected re-entries.

    Each pair has a Jaccard similarity of at least ``min_percent``, verified exactly. Identical
    baskets are always found, while about one borderline pair in 500 is missed.
    """
    return similarity.similar_orders(
        read_basket_entries(spark, data_dir), min_items, min_percent
    )
