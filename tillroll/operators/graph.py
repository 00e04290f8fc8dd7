"""Iterative algorithms on undirected graphs represented as edge lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_stored, join_aggregated
from tillroll.sources.workspace import materialize

_CHECKPOINT_INTERVAL = 5
EDGES_PER_TASK = 250_000


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", "* EXCEPT (a, b)"
    )


def _relabel(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    joined = df.join(parents.toDF(column, "_parent"), column, "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).select(*df.columns)


def _label_components_in_single_task(edges: DataFrame) -> DataFrame:
    """Return (node, parent) with one parent per component. The edges must fit in a single task."""

    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [column for batch in batches for column in batch.columns]
        encoded = pa.concat_arrays(endpoints[::2] + endpoints[1::2]).dictionary_encode()
        a, b = encoded.indices.to_numpy().reshape(2, -1)
        roots = np.arange(len(encoded.dictionary))
        while (roots[a] != roots[b]).any():
            np.minimum.at(
                roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        yield pa.record_batch(
            {"a": encoded.dictionary, "b": encoded.dictionary.take(roots)}
        )

    return edges.coalesce(1).mapInArrow(union_find, edges.schema).toDF("node", "parent")


def component_labels(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node in the single-column ``nodes`` with its component's root as ``parent``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node maps to the node with
    the smallest hash among itself and its neighbours, and the merged nodes form the next graph.
    Each iteration shrinks the graph by a constant factor, even along long paths. Once at most
    ``edges_per_task`` edges remain, they are merged in a single task.
    """
    edges = materialize(edges.toDF("a", "b"))
    parent_mappings: list[DataFrame] = []
    while (edge_count := edges.count()) > edges_per_task:
        seed = F.lit(len(parent_mappings))
        node_hash = F.xxhash64(seed, "node")
        neighbour_hash = F.xxhash64(seed, "neighbour")
        candidate = F.when(neighbour_hash < node_hash, F.col("neighbour")).otherwise(
            F.col("node")
        )
        parent = F.min_by(candidate, F.least(node_hash, neighbour_hash)).alias("parent")
        parents = materialize(_symmetrize_edges(edges).groupBy("node").agg(parent))
        contracted = _relabel(_relabel(edges, "a", parents), "b", parents).where(
            "a != b"
        )
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        parent_mappings.append(parents)
    if edge_count:
        parent_mappings.append(materialize(_label_components_in_single_task(edges)))

    # Compose the mappings in reverse order, so that most joins are small.
    parent_mappings.insert(0, nodes.toDF("node").withColumn("parent", F.col("node")))
    roots = parent_mappings.pop()
    while parent_mappings:
        roots = _relabel(parent_mappings.pop(), "parent", roots)
    return roots


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node in the single-column ``nodes`` with its component's minimum node and size."""
    roots = materialize(component_labels(nodes, edges, edges_per_task))
    components = roots.groupBy("parent").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_aggregated(roots, components, ["parent"]).drop("parent")


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    max_links_per_shard: int = 100_000,
) -> DataFrame:
    """Run fixed-iteration PageRank on (a, b, weight) ``edges`` and return (node, links, score).

    Links are stored as adjacency lists, so each iteration joins nodes rather than links. The list
    of a high-degree node is split into shards, and its score is replicated to each shard.
    """
    links = _symmetrize_edges(materialize(edges.toDF("a", "b", "weight")))
    degree_aggs = [F.count("*").alias("links"), F.sum("weight").alias("total_weight")]
    nodes = materialize(links.groupBy("node").agg(*degree_aggs))
    node_count, max_degree = nodes.agg(F.count("*"), F.max("links")).first()
    if not node_count:
        return nodes.select("node", "links", F.lit(0.0).alias("score"))

    last_shard = F.floor((F.col("links") - 1) / max_links_per_shard)
    join_key = ["node"]
    if max_degree > max_links_per_shard:
        join_key.append("shard")
        shard = F.pmod(F.hash("neighbour"), last_shard + 1).alias("shard")
        links = join_stored(links, nodes, ["node"]).select(*links.columns, shard)
    outgoing = F.collect_list(F.struct("neighbour", "weight")).alias("outgoing")
    adjacency_lists = materialize(links.groupBy(*join_key).agg(outgoing))

    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("total_weight"))
    score = ((1 - damping) / node_count + damping * incoming_score).alias("score")
    scores = nodes.withColumn("score", F.lit(1 / node_count))
    for iteration in range(iterations):
        if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
        if "shard" in join_key:
            scores = scores.withColumn(
                "shard", F.explode(F.sequence(F.lit(0), last_shard))
            )
        scored = adjacency_lists.join(scores.hint("shuffle_hash"), join_key)
        contributions = scored.select("score", "total_weight", F.inline("outgoing"))
        # Links are symmetric, so aggregating incoming links also recovers each node's degree.
        scores = contributions.groupBy(F.col("neighbour").alias("node")).agg(
            *degree_aggs, score
        )
    return scores.select("node", "links", "score")
