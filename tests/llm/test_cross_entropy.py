"""Test partitioned cross-entropy scoring against two in-memory reference bigram models."""

import math
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    create_numbered_docs_df,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import create_df
from tillroll.llm import jobs
from tillroll.llm.cross_entropy import cross_entropy_difference


def compute_reference_scores(docs: list[tuple], prior: float) -> list[tuple]:
    """Compute leave-one-out cross-entropy scores for each (doc_id, text, in_target) row."""
    lowered = ("".join(char.lower()[0] for char in text or "") for _, text, _ in docs)
    doc_tokens = [[*split_words(text), " "] for text in lowered]
    doc_bigrams = [list(zip([" ", *tokens], tokens)) for tokens in doc_tokens]
    vocab_size = len({word for tokens in doc_tokens for word in tokens})
    train_indices = [[i for i, doc in enumerate(docs) if doc[2]], range(len(docs))]
    unigram_counts = [
        Counter(word for i in indices for word in doc_tokens[i])
        for indices in train_indices
    ]
    bigram_counts = [
        Counter(bigram for i in indices for bigram in doc_bigrams[i])
        for indices in train_indices
    ]
    totals = [counts.total() for counts in unigram_counts]

    def compute_cross_entropy(i: int, model: int) -> float:
        in_train = i in train_indices[model]
        held_out_unigrams = Counter(doc_tokens[i] * in_train)
        held_out_bigrams = Counter(doc_bigrams[i] * in_train)
        scale = max(totals[model], 1) / max(totals[0], 1)
        smoothed_total = totals[model] + scale / 2 * vocab_size

        def compute_bigram_prob(previous: str, word: str) -> float:
            unigram_prob = (
                unigram_counts[model][word] - held_out_unigrams[word] + scale / 2
            ) / smoothed_total
            bigram_count = (
                bigram_counts[model][previous, word] - held_out_bigrams[previous, word]
            )
            context_count = (
                unigram_counts[model][previous] - held_out_unigrams[previous]
            )
            return (bigram_count + prior * scale * unigram_prob) / (
                context_count + prior * scale
            )

        return mean(
            -math.log2(compute_bigram_prob(*bigram)) for bigram in doc_bigrams[i]
        )

    losses = [
        (compute_cross_entropy(i, 0), compute_cross_entropy(i, 1))
        for i in range(len(docs))
    ]
    return [
        (doc_id, bool(in_target), len(tokens), target, background, target - background)
        for (doc_id, _, in_target), tokens, (target, background) in zip(
            docs, doc_tokens, losses
        )
    ]


def assert_close(result_df, expected: list[tuple]) -> None:
    sorted_rows = [
        sorted(rows, key=lambda row: repr(row[:3]))
        for rows in (result_df.collect(), expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert tuple(actual_row) == pytest.approx(expected_row, abs=1e-5)


@pytest.mark.parametrize(("max_common", "bucket_tokens"), [(2**17, 500_000), (6, 900)])
def test_edge_case_scores_are_independent_of_partitioning(
    spark, max_common, bucket_tokens
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(80, n) + " of the" * 40) for n in range(10, 60)),
    ]
    docs = [(i, text, i and i % 3 == 1) for i, text in rows]
    docs_df = add_conflicting_columns(
        create_df(spark, docs, "doc_id long, text string, good boolean"), "in_target"
    )
    result_df = cross_entropy_difference(
        docs_df, F.col("good"), 20.0, max_common, bucket_tokens
    )
    assert_close(result_df, compute_reference_scores(docs, 20.0))


def test_held_out_target_domain_docs_score_lowest(spark):
    texts = [
        generate_text(200, n).replace("a", "y") if n % 4 == 0 else generate_text(200, n)
        for n in range(120)
    ]
    in_target = F.expr("doc_id % 8 = 0")
    scores_df = cross_entropy_difference(
        create_numbered_docs_df(spark, texts), in_target
    ).where("NOT in_target")
    in_domain_by_rank = [
        row.doc_id % 4 == 0 for row in scores_df.orderBy("score").collect()
    ]
    assert in_domain_by_rank == [True] * 15 + [False] * 90


def test_handles_empty_target_or_input(spark):
    docs = [(0, "a b a", False), (1, "b a", False)]
    result_df = cross_entropy_difference(
        create_numbered_docs_df(spark, ["a b a", "b a"]), F.lit(False), 5.0
    )
    assert_close(result_df, compute_reference_scores(docs, 5.0))
    assert (
        cross_entropy_difference(create_docs_df(spark, []), F.lit(True)).collect() == []
    )


def test_job_uses_high_quality_docs_as_target(spark, tiny_dir):
    quality_labels = dict(read_parquet_rows(tiny_dir, "labels", "doc_id", "quality"))
    rows = read_parquet_rows(tiny_dir, "documents", "doc_id", "text")
    docs = [(doc_id, text, quality_labels.get(doc_id)) for doc_id, text in rows]
    assert_close(
        jobs.target_likeness(spark, tiny_dir), compute_reference_scores(docs, 1000.0)
    )
