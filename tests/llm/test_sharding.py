"""Tests that the hash tree assigns rows by shard weight and moves them only where weights change."""

import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    read_parquet_rows,
)
from tests.support import assert_rows_equal, settings
from tillroll.llm import jobs
from tillroll.llm.sharding import (
    Shard,
    assign_shards,
    add_shard,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)

NUM_KEYS = 60_000
TREE = build_uniform_tree(8)


def count_shard_moves(
    spark, old_tree: list[Shard], new_tree: list[Shard]
) -> dict[tuple[int, int], int]:
    assignments_df = spark.range(NUM_KEYS).select(
        *(shard_for_key(F.col("id"), tree) for tree in (old_tree, new_tree))
    )
    return {
        (src, dst): n
        for src, dst, n in assignments_df.toDF("a", "b")
        .groupBy("a", "b")
        .count()
        .collect()
    }


def assert_contiguous_slots(df) -> None:
    rows = df.select("shard", "slot").collect()
    sizes = Counter(shard for shard, _ in rows)
    assert sorted(rows) == sorted(
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [replace(shard, weight=shard.number) for shard in build_uniform_tree(7)]
    sizes = {
        shard: n for (shard, _), n in count_shard_moves(spark, tree, tree[::-1]).items()
    }
    assert sizes == pytest.approx(
        {shard_id: NUM_KEYS * shard_id / 21 for shard_id in range(1, 7)}, rel=0.06
    )


@pytest.mark.parametrize("tree", [TREE, add_shard(TREE), build_uniform_tree(3)])
def test_adding_shard_moves_only_its_share_of_rows(spark, tree):
    moves = {
        pair: n
        for pair, n in count_shard_moves(spark, tree, add_shard(tree)).items()
        if pair[0] != pair[1]
    }
    assert set(moves) == {(shard.number, len(tree)) for shard in tree}
    assert sum(moves.values()) == pytest.approx(NUM_KEYS / (len(tree) + 1), rel=0.05)


def test_reweighting_within_region_does_not_affect_other_regions(spark):
    reweighted_tree = [
        replace(TREE[0], weight=0.2),
        TREE[1],
        replace(TREE[2], weight=1.8),
        *TREE[3:],
    ]
    moves = {
        pair
        for pair in count_shard_moves(spark, TREE, reweighted_tree)
        if pair[0] != pair[1]
    }
    assert moves == {(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (3, 2)}


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "a", 0, 0)], [Shard("a", "a", 0, -1)], [TREE[0], TREE[0]]]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), tree)


def test_slots_are_independent_of_partitioning(spark):
    docs_df = spark.range(3000).toDF("doc_id")
    with settings(spark, {"spark.sql.shuffle.partitions": 37}):
        repartitioned_rows = assign_shards(docs_df.repartition(5), TREE).collect()
    assert_rows_equal(assign_shards(docs_df, TREE), repartitioned_rows)


def test_writes_all_edge_case_rows_with_contiguous_slots(spark, out_dir):
    rows = EDGE_CASE_ROWS + [(4, "often")] * 500
    write_shards(
        add_conflicting_columns(
            create_docs_df(spark, rows), "shard", "slot", "n", "low"
        ),
        TREE,
        out_dir,
    )
    written_df = spark.read.parquet(out_dir)
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    assert_contiguous_slots(written_df)
    assert assign_shards(create_docs_df(spark, []), TREE).collect() == []


def test_shard_placement_job_reports_metadata_and_shard_for_every_document(
    spark, sample_dir
):
    placement_df = jobs.shard_placement(spark, sample_dir)
    docs = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for i, text in docs
    ]
    assert_rows_equal(
        placement_df.select("doc_id", "size", "text_crc32", "law"), expected
    )
    assert_contiguous_slots(placement_df)
    moves_df = (
        placement_df.where("shard != grown_shard")
        .select("shard", "grown_shard")
        .distinct()
    )
    assert_rows_equal(moves_df, [(shard, 8) for shard in range(8)])
    resharded_df = jobs.shard_placement(spark, sample_dir, added_shards=1)
    assert_rows_equal(
        resharded_df.select("doc_id", "shard"),
        placement_df["doc_id", "grown_shard"].collect(),
    )
