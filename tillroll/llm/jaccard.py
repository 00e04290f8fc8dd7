"""Exact Jaccard self-join on word n-grams, implemented as a blocked sparse matrix product.

The incidence matrix ``A`` has one row per distinct shingle set and one column per shingle, so
``A @ A.T`` gives all intersection sizes. Most of that product is never computed. For a set of ``n``
shingles, at most ``slack(n) = n - ceil(threshold * n)`` can be missing from a similar set, so:

1. A row with more than ``slack`` columns unique to it cannot link to any other, and is pruned.
2. Linked rows share one of their ``slack + 1`` rarest columns (prefix filtering). Rows are grouped
   into blocks, and two blocks are multiplied only if they share such a column and their set sizes
   are close enough (length filtering).

Each block product is reduced to link counts and a spanning forest within its task. Document pairs
are never materialized as rows, and exact duplicates are collapsed into one matrix row up front.

Large clusters of near-duplicates (cores) are connected first in linear time, and blocks of the same
core are never multiplied with each other. When links are counted, a core keeps only the rows close
enough to its consensus set that their sizes alone guarantee they form a clique.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.arguments import check_between
from tillroll.llm import arrays
from tillroll.llm.blocks import (
    add_computed_columns,
    map_partitions,
    make_temp_column_name,
)
from tillroll.llm.rows import drop_rows, keep_rows, row_key
from tillroll.llm.words import Words
from tillroll.operators.graph import component_labels
from tillroll.operators.joins import join_aggregated
from tillroll.sizing import shuffle_partitions
from tillroll.sources.workspace import materialize, materialize_with_cleanup

# The prefilter samples this multiple of ``1 - threshold`` of the columns. That is enough to rule
# out a typical document, and the remaining ones are checked in full.
_PREFILTER_SLACK_FACTOR = 2.5
_CELLS_PER_BLOCK_ROW = 256
# Above this many blocks per blocking key, finding the core is cheaper than multiplying all pairs.
_HOT_GROUP_BLOCKS = 8
# Dense multiplication is cheaper for columns that fill more than this fraction of the product.
_DENSITY_THRESHOLD = 1 / 256
_DENSE_COLUMN_BATCH_SIZE = 2048
_LINK_FIELDS = "set_id binary, anchor binary, links long"


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents link if their ``width``-word shingle sets meet the Jaccard ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        check_between(1, width=self.width)
        check_between(0.001, 1, threshold=self.threshold)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def reached(self, overlap, total):
        """Check whether ``overlap / total`` meets the threshold, for integer columns or arrays."""
        return overlap * self._ratio.denominator >= total * self._ratio.numerator

    def slack(self, size: str) -> Column:
        """Return how many shingles of a set of this size can be missing from a linked set."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return F.expr(f"{size} * {denominator - numerator} div {denominator}")


def _compute_shingle_sets(width: int, share: float, texts: pa.Array) -> list:
    words = Words.split(pc.ascii_lower(texts))
    starts, hashes = words.ngrams(width)
    offsets = np.searchsorted(starts, words.offsets)
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    ids, sizes, samples = [], [], []
    for start, end in zip(offsets, offsets[1:]):
        shingles = np.sort(hashes[start:end])
        shingles = shingles[arrays.find_run_offsets(shingles)[:-1]]
        ids.append(xxhash.xxh3_128_digest(shingles))
        sizes.append(len(shingles))
        samples.append(shingles[: shingles.searchsorted(max_hash, "right")])
    flat = np.concatenate(samples).view(np.int64)
    return [
        ids,
        sizes,
        arrays.to_list_array(flat, arrays.lengths_to_offsets(list(map(len, samples)))),
    ]


def _with_shingles(docs: DataFrame, width: int, share: float) -> DataFrame:
    """Add each set's fingerprint, size and shingles in the lowest ``share`` of the hash range."""
    fields = "set_id binary, size long, shingles array<long>"
    return add_computed_columns(
        docs, partial(_compute_shingle_sets, width, share), fields
    )


def _prefilter_sets(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop sets with too many sampled shingles that occur in no other set."""
    sample_fraction = min(1.0, _PREFILTER_SLACK_FACTOR * (1 - similarity.threshold))
    set_hash = F.xxhash64("set_id").alias("owner")
    entries = _with_shingles(docs, similarity.width, sample_fraction).select(
        set_hash, F.explode("shingles")
    )
    columns = entries.groupBy("col").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    )
    singleton_counts = columns.where("owner = last").groupBy("owner").count()
    set_stats = (
        sets.where("size > 0")
        .select("*", set_hash)
        .join(singleton_counts, "owner", "left")
    )
    return set_stats.where(F.coalesce("count", F.lit(0)) <= similarity.slack("size"))


def _build_matrix_rows(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build candidate rows with their shared ``columns`` (rarest first) and prefix (``probes``)."""
    representatives = keep_rows(
        docs, _prefilter_sets(docs, sets, similarity).select("example")
    )
    shingled = _with_shingles(representatives, similarity.width, 1.0)
    entries = materialize(shingled.select("set_id", "shingles")).select(
        "set_id", F.explode("shingles").alias("column")
    )
    shared_columns = entries.groupBy("column").count().where("count > 1")
    sorted_columns = F.sort_array(F.collect_set(F.struct("count", "column")))["column"]
    rows = (
        join_aggregated(entries, shared_columns, ["column"])
        .groupBy("set_id")
        .agg(sorted_columns.alias("columns"))
    )
    prefix_length = similarity.slack("size") + 1 - (F.col("size") - F.size("columns"))
    return (
        rows.join(sets, "set_id")
        .where(prefix_length > 0)
        .withColumn("probes", F.slice("columns", 1, prefix_length))
        .select("set_id", "size", "copies", "columns", "probes")
    )


def _assign_blocking_keys(rows: DataFrame) -> DataFrame:
    """Use each row's most frequent probe as its blocking key (``home``) to group similar rows."""
    probes = rows.select("set_id", F.explode("probes").alias("column"))
    probe_counts = probes.groupBy("column").count().where("count > 1")
    top_probe = F.max(F.struct("count", "column"))["column"].alias("home")
    blocking_keys = (
        join_aggregated(probes, probe_counts, ["column"])
        .groupBy("set_id")
        .agg(top_probe)
    )
    weight = F.greatest(F.lit(1), F.col("size") / _CELLS_PER_BLOCK_ROW).alias("load")
    return rows.select("set_id", weight, F.lit(False).alias("in_core")).join(
        blocking_keys, "set_id"
    )


def _assign_row_blocks(
    rows: DataFrame, blocking_keys: DataFrame, block_rows: int
) -> DataFrame:
    """Hash-partition the rows of each blocking key into blocks, sized by row and entry counts.

    Each block is its own ``unit``, except that all blocks of a core share one.
    """
    block_counts = blocking_keys.groupBy("home").agg(
        F.ceil(F.sum("load") / block_rows).alias("parts")
    )
    block_id = F.xxhash64("home", F.pmod(F.xxhash64("set_id"), "parts")).alias("block")
    keyed_rows = rows.join(
        join_aggregated(blocking_keys, block_counts, ["home"]), "set_id"
    )
    blocks = keyed_rows.groupBy("home", "in_core", "parts", block_id).agg(
        F.collect_list(F.struct("set_id", "size", "copies", "columns")).alias("rows"),
        F.array_distinct(F.flatten(F.collect_list("probes"))).alias("probes"),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    return materialize(blocks.withColumn("unit", F.expr("if(in_core, home, block)")))


def _find_candidate_unit_pairs(
    blocks: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find (unit, other) pairs, cores first, that share a probe and pass the length filter."""
    probes = (
        blocks.withColumn("column", F.explode("probes"))
        .groupBy("column", "unit", "in_core")
        .agg(F.min("smallest").alias("smallest"), F.max("largest").alias("largest"))
    )
    other_probes = probes.toDF(
        "column", "other", "other_in_core", "other_smallest", "other_largest"
    )
    return (
        probes.join(other_probes, "column")
        .where("if(in_core = other_in_core, unit < other, in_core)")
        .where(similarity.reached(F.col("largest"), F.col("other_smallest")))
        .where(similarity.reached(F.col("other_largest"), F.col("smallest")))
        .select("unit", "other")
        .distinct()
    )


def _count_shared_columns(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Multiply two blocks to count the columns shared by each pair of rows."""
    (left_values, left_offsets), (right_values, right_offsets) = arrays.from_list_array(
        left
    ), arrays.from_list_array(right)
    shingles, col_indices = np.unique(
        np.concatenate([left_values, right_values]), return_inverse=True
    )
    coords = [
        (arrays.get_parent_indices(left_offsets), col_indices[: len(left_values)]),
        (arrays.get_parent_indices(right_offsets), col_indices[len(left_values) :]),
    ]
    shape = len(left), len(right)
    pair_counts = np.prod(
        [np.bincount(cols, minlength=len(shingles)) for _, cols in coords], axis=0
    )
    is_dense = pair_counts > _DENSITY_THRESHOLD * shape[0] * shape[1]
    sparse_coords = [
        (rows[~is_dense[cols]], cols[~is_dense[cols]]) for rows, cols in coords
    ]
    overlaps = arrays.sparse_product(
        *((*side, np.ones(len(side[0]))) for side in sparse_coords), shape
    )

    batch_ids, batch_cols = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _DENSE_COLUMN_BATCH_SIZE
    )
    for batch_id in range(batch_ids.max() + 1):
        matrices = [
            np.zeros((n_rows, _DENSE_COLUMN_BATCH_SIZE), np.float32) for n_rows in shape
        ]
        for matrix, (rows, cols) in zip(matrices, coords):
            in_batch = batch_ids[cols] == batch_id
            matrix[rows[in_batch], batch_cols[cols[in_batch]]] = 1
        overlaps += matrices[0] @ matrices[1].T
    return overlaps.astype(np.int64)


def _find_component_anchors(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with the lowest row index in its connected component."""
    n_rows = len(adjacency)
    row_labels = np.arange(n_rows, dtype=np.int32)
    while True:
        col_labels = np.where(adjacency, row_labels[:, None], n_rows).min(axis=0)
        new_labels = np.minimum(
            row_labels, np.where(adjacency, col_labels, n_rows).min(axis=1)
        )
        if (new_labels == row_labels).all():
            return row_labels, col_labels
        row_labels = new_labels[new_labels]


def _compute_block_links(
    similarity: SimilarityConfig, left: pa.StructArray, right: pa.StructArray | None
) -> list:
    """Multiply two blocks and return (set id, anchor, linked document count) per linked row."""
    is_self_join = right is None
    right = left if is_self_join else right
    overlaps = _count_shared_columns(left.field("columns"), right.field("columns"))
    size_sums = np.add.outer(
        left.field("size").to_numpy(), right.field("size").to_numpy()
    )
    adjacency = similarity.reached(overlaps, size_sums - overlaps)
    self_loops = np.eye(*adjacency.shape, dtype=bool) & is_self_join
    left_anchors, right_anchors = _find_component_anchors(adjacency | self_loops)
    sides = [
        (
            left,
            left_anchors,
            (adjacency & ~self_loops) @ right.field("copies").to_numpy(),
        )
    ]
    if not is_self_join:
        sides.append(
            (right, right_anchors, left.field("copies").to_numpy() @ adjacency)
        )
    anchor_ids = left.field("set_id").to_pylist()
    return [
        (set_id, anchor_ids[anchor], count)
        for rows, anchors, counts in sides
        for set_id, anchor, count in zip(
            rows.field("set_id").to_pylist(), anchors, counts
        )
        if count
    ]


def _multiply_pair_batches(
    similarity: SimilarityConfig, pairs: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in pairs:
        products = (
            _compute_block_links(similarity, a.values, b.values)
            for a, b in zip(*batch.columns)
        )
        if links := [row for product in products for row in product]:
            yield list(zip(*links))


def _build_block_pairs(blocks: DataFrame, unit_pairs: DataFrame) -> DataFrame:
    """Expand (unit, other) pairs into the (left, right) rows of every pair of their blocks.

    One right-side block may be paired with every block of a hot group. The join is salted, which
    replicates that block across tasks so that the group never ends up in a single task.
    """
    n_partitions = shuffle_partitions(blocks.sparkSession)
    block_ids = blocks.select("unit", "block")
    pairs = materialize(
        unit_pairs.join(block_ids, "unit")
        .join(block_ids.toDF("other", "other_block"), "other")
        .select(
            "block", "other_block", F.pmod("block", F.lit(n_partitions)).alias("salt")
        )
    )
    join_keys = ["other_block", "salt"]
    block_data = blocks.select("block", "rows")
    left = pairs.join(block_data.toDF("block", "left"), "block")
    right = (
        pairs.select(join_keys)
        .distinct()
        .join(block_data.toDF("other_block", "right"), join_keys[0])
    )
    joined = left.repartition(n_partitions, *join_keys).join(
        right.repartition(n_partitions, *join_keys), join_keys
    )
    return joined.select("left", "right")


def _multiply_blocks(
    blocks: DataFrame, unit_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute links between the blocks of each unit pair and within each non-core block."""
    self_pairs = blocks.where("NOT in_core AND size(rows) > 1").select(
        F.col("rows").alias("left")
    )
    block_pairs = _build_block_pairs(blocks, unit_pairs).unionByName(
        self_pairs, allowMissingColumns=True
    )
    return materialize(
        map_partitions(
            block_pairs, partial(_multiply_pair_batches, similarity), _LINK_FIELDS
        )
    )


def _find_component_parents(links: DataFrame) -> DataFrame:
    """Map each linked set to the representative (``parent``) of its connected component."""
    edges = links.where("set_id != anchor").select("set_id", "anchor")
    return component_labels(links.select("set_id").distinct(), edges).toDF(
        "set_id", "parent"
    )


def _find_core_links(hot_blocks: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find links within each block of a hot blocking key, and to that key's first block (the hub).

    Near-duplicates that lack their group's blocking column get a different key, so the hubs are
    also multiplied with each other.
    """
    hub_ids = hot_blocks.groupBy("home").agg(F.min("unit").alias("other"))
    spokes = (
        join_aggregated(hot_blocks, hub_ids, ["home"])
        .where("unit != other")
        .select("unit", "other")
    )
    hubs = hot_blocks.join(hub_ids.select(F.col("other").alias("unit")), "unit")
    return _multiply_blocks(
        hot_blocks,
        spokes.union(_find_candidate_unit_pairs(hubs, similarity)),
        similarity,
    )


def _find_cores(links: DataFrame, block_rows: int) -> DataFrame:
    """Return (set_id, core) for rows in components with at least ``block_rows`` members."""
    parents = materialize(_find_component_parents(links))
    large_components = (
        parents.groupBy("parent").count().where(F.col("count") >= block_rows)
    )
    cores = join_aggregated(parents, large_components, ["parent"]).select(
        "set_id", F.xxhash64("parent").alias("core")
    )
    return materialize(cores)


def _find_cliques(
    rows: DataFrame, cores: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (set_id, core, copies) for the rows of each core that are guaranteed to form a clique.

    The consensus is the ``c`` columns present in a majority of rows, so it is less than twice the
    mean row length. Two rows with ``a`` and ``b`` of these columns share at least ``a + b - c``.
    The threshold check on that bound is a sum of one term per row, so if two rows each pass when
    paired with themselves, they also pass when paired with each other.
    """
    members = rows.join(cores, "set_id")
    core_sizes = cores.groupBy("core").agg(F.count("*").alias("voters"))
    column_counts = (
        members.withColumn("column", F.explode("columns"))
        .groupBy("core", "column")
        .count()
    )
    majority_columns = join_aggregated(column_counts, core_sizes, ["core"]).where(
        "2 * count > voters"
    )
    consensus = majority_columns.groupBy("core").agg(
        F.collect_list("column").alias("consensus")
    )
    min_overlap = 2 * F.size(F.array_intersect("columns", "consensus")).cast(
        "long"
    ) - F.size("consensus")
    in_clique = similarity.reached(min_overlap, 2 * F.col("size") - min_overlap)
    cliques = join_aggregated(members, consensus, ["core"]).where(in_clique)
    return materialize(cliques.select("set_id", "core", "copies"))


def _compute_clique_links(cliques: DataFrame) -> DataFrame:
    """Derive each clique's links from its total document count, without multiplying its blocks."""
    aggregates = F.min("set_id").alias("anchor"), F.sum("copies").alias("total")
    members = join_aggregated(
        cliques, cliques.groupBy("core").agg(*aggregates), ["core"]
    )
    return members.selectExpr("set_id", "anchor", "total - copies AS links")


def _assign_core_blocking_keys(blocking_keys: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign each core its own blocking key."""
    updates = {"home": F.coalesce("core", "home"), "in_core": F.isnotnull("core")}
    return materialize(
        blocking_keys.join(cores, "set_id", "left")
        .withColumns(updates)
        .select(blocking_keys.columns)
    )


def _find_linked_sets(
    docs: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
    all_links: bool,
) -> DataFrame:
    """Return sets linked to other sets, with their ``links`` count and component ``parent``.

    ``links`` counts documents. If ``all_links`` is false, links within a core may be undercounted.
    """
    rows = materialize_with_cleanup(
        docs.sparkSession, partial(_build_matrix_rows, docs, sets, similarity)
    )
    blocking_keys = materialize(_assign_blocking_keys(rows))
    blocks = _assign_row_blocks(rows, blocking_keys, block_rows)
    link_dfs = []
    hot_blocks = blocks.where(F.col("parts") > _HOT_GROUP_BLOCKS)
    if not hot_blocks.isEmpty():
        core_links = _find_core_links(hot_blocks, similarity)
        cores = _find_cores(core_links, block_rows)
        if all_links:
            cores = _find_cliques(rows, cores, similarity)
            core_links = _compute_clique_links(cores)
        link_dfs.append(core_links)
        blocks = _assign_row_blocks(
            rows, _assign_core_blocking_keys(blocking_keys, cores), block_rows
        )
    link_dfs.append(
        _multiply_blocks(
            blocks, _find_candidate_unit_pairs(blocks, similarity), similarity
        )
    )
    links = reduce(DataFrame.union, link_dfs)
    counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    return counts.join(_find_component_parents(links), "set_id")


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_rows: int, all_links: bool
) -> DataFrame:
    """Return (doc_id, row_key, size, n_links, class) per document; ``class`` is its component."""
    check_between(1, 2048, block_rows=block_rows)
    docs = docs.select("doc_id", "text")
    doc_sets = _with_shingles(docs, similarity.width, 0.0)
    doc_sets = materialize(
        doc_sets.select("doc_id", row_key().alias("row_key"), "set_id", "size")
    )
    aggregates = F.count("*").alias("copies"), F.min("row_key").alias("example")
    sets = materialize(doc_sets.groupBy("set_id", "size").agg(*aggregates))
    find_links = partial(
        _find_linked_sets, docs, sets, similarity, block_rows, all_links
    )
    linked_sets = materialize_with_cleanup(docs.sparkSession, find_links)
    set_components = sets.join(linked_sets, "set_id", "left").selectExpr(
        "set_id",
        "if(size = 0, 0, copies - 1 + coalesce(links, 0)) AS n_links",
        "coalesce(parent, set_id) AS class",
    )
    return materialize(
        join_aggregated(doc_sets, set_components, ["set_id"]).drop("set_id")
    )


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, n_links) per document.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    the shingle width forms a single shingle, and a text with no words has no links.
    ``component_id`` is the smallest non-null id in the connected component. ``n_links`` counts the
    other similar rows, including duplicates. Shingles are compared by 64-bit hashes.

    Counting links requires multiplying each large near-duplicate cluster with those of its members
    that exceed half of the allowed difference. Set ``count_links`` to false to skip that work and
    omit ``n_links``. ``block_rows`` bounds per-task memory and does not affect results.
    """
    components = _assign_components(docs, similarity, block_rows, count_links)
    min_ids = components.groupBy("class").agg(F.min("doc_id").alias("first"))
    joined = join_aggregated(components, min_ids, ["class"]).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "if(size = 0, doc_id, first) AS component_id",
        "n_links",
    )
    return joined if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 512,
) -> DataFrame:
    """Keep exactly one row per connected component: the one with the smallest id, nulls last.

    Texts with no words never match, so they are all kept.
    """
    components = _assign_components(
        docs, similarity, block_rows, all_links=False
    ).where("n_links > 0")
    canonical_key = F.min(F.struct(F.isnull("doc_id"), "doc_id", "row_key"))[
        "row_key"
    ].alias("best")
    key_mapping = join_aggregated(
        components, components.groupBy("class").agg(canonical_key), ["class"]
    )
    key_mapping = materialize(key_mapping.groupBy("row_key", "best").count())
    unique_docs = drop_rows(
        docs, key_mapping.where("row_key != best OR count > 1").select("row_key")
    )
    duplicate_keys = key_mapping.where("row_key = best AND count > 1").select("row_key")
    if duplicate_keys.isEmpty():
        return unique_docs
    key_col = make_temp_column_name()
    deduplicated = (
        keep_rows(docs, duplicate_keys)
        .withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return unique_docs.union(deduplicated)
