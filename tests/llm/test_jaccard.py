"""Test the block-matrix Jaccard join against a brute-force all-pairs comparison."""

import random
import string
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    create_numbered_docs_df,
    generate_text,
    run_duckdb_sql,
    split_words,
)
from tests.support import LARGE_DATA_CONF, assert_rows_equal, settings, to_tuples
from tillroll.llm import jaccard, jobs, rows
from tillroll.llm.jaccard import SimilarityConfig, drop_near_duplicates, jaccard_join

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_join(
    docs: list[tuple], width: int, threshold: str
) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = split_words(text and text.translate(ASCII_LOWERCASE_MAP))
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    def is_similar(a: set, b: set) -> bool:
        return bool(a) and len(a & b) >= Fraction(threshold) * len(a | b)

    shingles = dict(enumerate(get_shingles(text) for _, text in docs))
    adjacency = [
        {j for j in shingles if i != j and is_similar(shingles[i], shingles[j])}
        for i in shingles
    ]
    result = []
    for i, (doc_id, _) in enumerate(docs):
        component = {i}
        while frontier := set().union(*(adjacency[j] for j in component)) - component:
            component |= frontier
        min_doc_id = min(
            (docs[j][0] for j in component if docs[j][0] is not None), default=None
        )
        result.append((doc_id, len(shingles[i]), min_doc_id, len(adjacency[i])))
    return result


def generate_edit_chains(seed: int) -> list[str]:
    """Generate text clusters by randomly editing earlier members. Many texts share a passage."""
    rng = random.Random(seed)
    passage = generate_text(25, 99).split()
    texts = []
    for cluster_id, size in enumerate([90, 30, 12, 5, 3, 2, 2, 1, 1, 1]):
        members = [
            generate_text(rng.randint(3, 90), cluster_id).split()
            + passage * (cluster_id % 2)
        ]
        for _ in range(size - 1):
            words = list(rng.choice(members))
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = [
                f"w{rng.randrange(40)}"
            ] * rng.randint(0, 2)
            members.append(words or ["gone"])
        texts += [" ".join(words) for words in members]
    return texts + [" ".join([f"own{n}"] * (n % 6) + passage) for n in range(30)]


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"), [(4, "0.85", 512), (2, "0.6", 7)]
)
def test_links_and_components_match_brute_force(spark, width, threshold, block_rows):
    docs = list(enumerate(generate_edit_chains(width)))
    result_df = jaccard_join(
        create_docs_df(spark, docs),
        SimilarityConfig(width, float(threshold)),
        block_rows,
    )
    assert_rows_equal(result_df, brute_force_jaccard_join(docs, width, threshold))


@pytest.fixture
def products(monkeypatch) -> list[list[int]]:
    """Record the number of block products per partition for each block multiplication."""
    original_map_partitions = jaccard.map_partitions
    partition_sizes = []

    def spy_map_partitions(df, *args):
        partition_sizes.append(
            [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
        )
        return original_map_partitions(df, *args)

    monkeypatch.setattr(jaccard, "map_partitions", spy_map_partitions)
    return partition_sizes


def generate_near_duplicates(num_docs: int) -> list[str]:
    """Generate variants of a 150-word text, each with one word replaced by a unique token."""
    words = generate_text(150, 7).split()
    return [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 + 1 :]])
        for n in range(num_docs)
    ]


@pytest.mark.parametrize("count_links", [False, True])
def test_dense_cluster_with_borderline_docs_matches_brute_force(spark, count_links):
    cluster = generate_near_duplicates(150)
    borderline = [f"{cluster[n]} {generate_text(2 + n, n)}" for n in range(45)]
    docs = list(
        enumerate(
            cluster
            + cluster[::7]
            + borderline
            + borderline[::4]
            + generate_edit_chains(0)
        )
    )
    result_df = jaccard_join(
        create_docs_df(spark, docs), block_rows=3, count_links=count_links
    )
    assert_rows_equal(
        result_df,
        [row[: 3 + count_links] for row in brute_force_jaccard_join(docs, 5, "0.8")],
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_dense_cluster_work_is_linear_and_spread_across_partitions(
    spark, products, count_links
):
    num_docs, block_rows = 6000, 6
    with settings(spark, LARGE_DATA_CONF):
        result_df = jaccard_join(
            create_numbered_docs_df(spark, generate_near_duplicates(num_docs)),
            SimilarityConfig(),
            block_rows,
            count_links,
        )
        assert_rows_equal(
            result_df,
            [(n, 146, 0, num_docs - 1)[: 3 + count_links] for n in range(num_docs)],
        )
    assert sum(map(sum, products)) < 10 * num_docs / block_rows
    assert max(products[0]) < sum(products[0]) * 0.6


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    words = [f"w{i}" for i in range(23)]
    texts = [" ".join(words[:size]) for size in (23, 20, 17, 14)] + [
        "É a",
        "é A",
        "é\ta",
    ]
    expected = [(0, 23, 0, 1), (1, 20, 0, 2), (2, 17, 0, 1), (3, 14, 3, 0)]
    expected += [(4, 2, 4, 0), (5, 2, 5, 1), (6, 2, 5, 1)]
    assert_rows_equal(
        jaccard_join(create_numbered_docs_df(spark, texts), SimilarityConfig(1, 0.85)),
        expected,
    )


def test_edge_case_rows_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(rows, "MAX_BROADCAST_KEYS", -1)
    docs = [
        *EDGE_CASE_ROWS,
        (8, generate_text(30, 1) + " more"),
        (9, "start " + generate_text(60_000, 6)),
    ]
    with settings(spark, LARGE_DATA_CONF):
        result_df = jaccard_join(
            add_conflicting_columns(create_docs_df(spark, docs), "set_id", "shingles")
        )
        assert_rows_equal(result_df, brute_force_jaccard_join(docs, 5, "0.8"))


def test_deduplication_keeps_one_row_per_component(spark):
    docs_df = add_conflicting_columns(
        create_docs_df(
            spark,
            [
                *EDGE_CASE_ROWS,
                (8, generate_text(30, 1) + " more"),
                (9, generate_text(40, 4)),
            ],
        )
    )
    expected = [*EDGE_CASE_ROWS, (8, generate_text(30, 1) + " more")]
    expected.remove((None, generate_text(30, 1)))
    expected.remove((4, generate_text(40, 3)))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_has_no_components(spark):
    assert jaccard_join(create_docs_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_sql(sample_dir, jobs.get_job_sql("near_duplicate_components"))
    result_df = jobs.near_duplicate_components(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, to_tuples(expected))
