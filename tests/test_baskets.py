"""Tests for item pairs, itemsets, graphs and order similarity against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import assert_rows_equal, create_df, line
from tillroll.operators.graph import connected_components, page_rank
from tillroll.operators.itemsets import frequent_itemsets
from tillroll.operators.peers import peer_locations
from tillroll.operators.sales import fact_sales
from tillroll.operators.similarity import similar_orders

ITEMS = ["", " ", "Ａ", "😀", *"abcdefgh"]


@pytest.fixture(scope="module")
def baskets() -> dict[str, set[str]]:
    rng = random.Random(7)
    sizes = [1, 2, 3, 4] * 12 + [7, 8, 8, 9, 12]
    return {f"o{i}": set(rng.sample(ITEMS, size)) for i, size in enumerate(sizes)}


def count_itemsets(baskets: dict[str, set[str]], size: int) -> Counter:
    return Counter(
        itemset
        for items in baskets.values()
        for itemset in combinations(sorted(items), size)
    )


@pytest.mark.parametrize("edges_per_task", [0, 40, 1000])
def test_connected_components_handles_long_chains(spark, edges_per_task):
    chain = random.Random(8).sample(range(100, 400), 300)
    edges = [*zip(chain, chain[1:]), *((7, leaf) for leaf in range(1, 7))]
    nodes_df = create_df(spark, [(node,) for node in [*range(9), *chain]], "node int")
    expected = [(0, 0, 1), (8, 8, 1), *((node, 1, 7) for node in range(1, 8))]
    expected += [(node, 100, 300) for node in chain]
    components_df = connected_components(
        nodes_df, create_df(spark, edges, "a int, b int"), edges_per_task
    )
    assert_rows_equal(components_df, expected)


def test_page_rank_with_sharded_hub_node(spark):
    edges = [(0, leaf, leaf) for leaf in range(1, 12)] + [(1, 2, 5), (20, 21, 3)]
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(7):
        contribs = {
            node: scores[node] / sum(adjacency[node].values()) for node in adjacency
        }
        inflow = {
            node: sum(contribs[src] * w for src, w in adjacency[node].items())
            for node in adjacency
        }
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * inflow[node] for node in adjacency
        }
    ranks_df = page_rank(
        create_df(spark, edges, "a int, b int, w int"), 7, 0.85, max_links_per_shard=4
    )
    assert_rows_equal(
        ranks_df, [(node, len(adjacency[node]), scores[node]) for node in adjacency]
    )


def test_peer_locations_across_multiple_tiles_and_pages(spark):
    rng = random.Random(9)
    sizes = [3, 40, 900, 2500] * 4
    assortments = {
        f"L{i}": set(rng.sample(range(4000), size)) for i, size in enumerate(sizes)
    }
    assortments |= {"twin": assortments["L1"], "unlike any": {-1}}
    expected = []
    for location, items in assortments.items():
        overlaps = [
            (
                peer,
                len(items & peer_items),
                len(items & peer_items) / len(items | peer_items),
            )
            for peer, peer_items in sorted(assortments.items())
            if peer != location and items & peer_items
        ]
        top_peers = sorted(overlaps, key=lambda overlap: -overlap[2])[:3]
        expected += [(location, rank, *peer) for rank, peer in enumerate(top_peers, 1)]
    rows = [
        (name, str(item), 1, 1.0, "2024-01-01")
        for name in assortments
        for item in assortments[name]
    ]
    schema = "location_id string, item_id string, quantity int, amount double, date_id string"
    assert_rows_equal(
        peer_locations(fact_sales(create_df(spark, rows, schema)), 3, tile_size=4),
        expected,
    )
