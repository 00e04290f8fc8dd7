"""Test quality metrics and the label model's accuracy estimates. The bad texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    create_numbered_docs_df,
    generate_text,
    read_parquet_rows,
    split_words,
)
from tests.support import assert_rows_equal, create_df
from tillroll.llm import jobs
from tillroll.llm.quality import (
    LabelingRule,
    assess_quality,
    fit_label_model,
    apply_label_model,
    add_quality_metrics,
)

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_metrics_match_reference_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "é|\t", "\n", "\n", "\r", " ", " "]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, k=n % 40))) for n in range(10, 400)
    ]
    result_df = assess_quality(
        add_conflicting_columns(create_docs_df(spark, rows), "n_words", "kept", "votes")
    )
    assert_rows_equal(
        result_df.select("doc_id", *BASE_METRICS),
        [(i, *compute_reference_metrics(text)) for i, text in rows],
    )
    assert result_df.where("quality IS NULL OR quality NOT BETWEEN 0 AND 1").isEmpty()
    assert assess_quality(create_docs_df(spark, [])).collect() == []


def test_additional_metrics_match_hand_computed_values(spark):
    metrics_df = add_quality_metrics(
        create_numbered_docs_df(
            spark, ["I saw the CAT, the dog.\n\nBUY 4 $$$ now \nWhy? "]
        )
    )
    names = (
        "distinct_words",
        "short_words",
        "plain_words",
        "capital_words",
        "lines",
        "closed_lines",
    )
    assert_rows_equal(
        metrics_df.select(*(f"n_{name}" for name in names)), [(10, 5, 9, 2, 3, 2)]
    )


def test_label_model_recovers_accuracies_and_strong_rule_outweighs_two_weak_rules(
    spark,
):
    rng = random.Random(0)
    accuracies = {"a": 0.97, "b": 0.85, "c": 0.8, "d": 0.6, "e": 0.6}

    def simulate_votes(label: int) -> list[int]:
        votes = (
            label if rng.random() < accuracy else -label
            for accuracy in accuracies.values()
        )
        return [vote * (rng.random() < 0.7) for vote in votes]

    schema = ", ".join(f"{name} int" for name in accuracies)
    votes_df = create_df(
        spark,
        [simulate_votes(1 if rng.random() < 0.6 else -1) for _ in range(20_000)],
        schema,
    )
    rules = [LabelingRule(name, f"{name} < 0", f"{name} > 0") for name in accuracies]
    model = fit_label_model(votes_df, rules, prior_weight=1e-4)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.6, abs=0.02)
    conflicts_df = create_df(spark, [(1, 0, None, -1, -1), (-1, 0, None, 1, 1)], schema)
    assert_rows_equal(
        apply_label_model(conflicts_df, model).select("a", "kept"),
        [(1, True), (-1, False)],
    )


def test_keeps_all_docs_in_clean_corpus(spark):
    texts = [generate_text(20 + 3 * seed, seed) for seed in range(150)]
    assert (
        assess_quality(create_numbered_docs_df(spark, texts))
        .where("NOT kept")
        .isEmpty()
    )


def test_job_agrees_with_held_out_labels(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text"):
        metrics, row = compute_reference_metrics(text), rows_by_id[doc_id]
        assert row[1:7] == (
            *metrics,
            metrics[0] < 10 or 100 * metrics[4] > 20 * metrics[0],
        )
        assert not (row.kept and row.base_failed)
    labels = read_parquet_rows(sample_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, rows_by_id[i].kept)
        for i, label in labels
        if not rows_by_id[i].base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
