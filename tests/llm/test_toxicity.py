"""Tests for the string kernel and toxicity classifier. The labelled sentences are synthetic."""

import math
import random
import shutil
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    create_numbered_docs_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows_equal, create_df
from tillroll.llm import jobs
from tillroll.llm.string_kernel import KernelMachine, SubsequenceKernel
from tillroll.llm.toxicity import fit_toxicity, labelled_sample, score_toxicity

INSULTS = ["idiot", "stupid", "worthless", "scumbag"]
WORDS = [
    "idiot",
    "idixot",
    "idiom",
    "a",
    "aaaaaaa",
    "banana",
    "éléphant",
    "漢字漢字",
    "stupid",
]
TRAINING_SCHEMA = "text string, toxic int"


def compute_reference_kernel(a: str, b: str, kernel: SubsequenceKernel) -> float:
    def vectorize(word: str) -> Counter:
        padded, features = f"^{word}$", Counter()
        for length in kernel.lengths:
            for indices in combinations(range(len(padded)), length):
                if (gaps := indices[-1] - indices[0] + 1 - length) <= kernel.max_gaps:
                    features["".join(padded[i] for i in indices)] += kernel.decay**gaps
        return features

    u, v = vectorize(a), vectorize(b)
    return (
        sum(u[key] * v[key] for key in u)
        / math.hypot(*u.values())
        / math.hypot(*v.values())
    )


@pytest.fixture(scope="module")
def model(spark):
    rng, sentences = random.Random(0), []
    for seed in range(500):
        words = [
            *generate_text(8, seed).replace(".", "").split(),
            rng.choice(["study", "worth", "idea"]),
        ]
        if is_toxic := seed % 5 == 0:
            words.insert(rng.randrange(9), rng.choice(INSULTS))
        sentences.append((" ".join(words) + ".", int(is_toxic)))
    return fit_toxicity(
        create_df(
            spark, [*sentences, (None, 1), ("", 1), ("idiot", None)], TRAINING_SCHEMA
        )
    )


def test_kernel_sums_over_all_gapped_subsequences():
    kernel = SubsequenceKernel()
    expected = [[compute_reference_kernel(a, b, kernel) for b in WORDS] for a in WORDS]
    assert kernel.matrix(pa.array(WORDS), pa.array(WORDS)) == pytest.approx(
        np.array(expected)
    )


def test_margins_are_weighted_sum_of_landmark_similarities():
    kernel = SubsequenceKernel()
    words = pa.array(WORDS)
    landmarks = pa.array(WORDS[:3])
    labels = np.array([1, 1] + [-1] * 7)
    classifier = KernelMachine.fit(kernel, landmarks, words, labels, np.full(9, 100.0))
    assert (np.sign(classifier.margins(words, classifier.bias)) == labels).all()
    test_words = pa.array(["idiot", "idiots", "iddiot", "idixot", "xidiot", "idot"])
    margins = classifier.margins(test_words, classifier.bias) - classifier.bias
    _, (residual,), _, _ = np.linalg.lstsq(
        kernel.matrix(test_words, landmarks), margins
    )
    assert residual < 1e-6


def test_flags_obfuscated_insults_but_not_similar_words(spark, model):
    toxic = [
        "IDIOT!",
        "i.d.i.o.t",
        "s t u p i d",
        "stu*pid",
        "stuupid",
        "idixot",
        "worthxless",
    ]
    toxic += ["sc0umbag", "idiots", "stupd"]
    clean = ["study", "idea", "worth", "a b c d e", "stupendous", "radio"]
    texts = [
        f"{generate_text(30, 1000 + n)} {word} {generate_text(9, n)}"
        for n, word in enumerate(toxic + clean)
    ]
    predictions = score_toxicity(create_numbered_docs_df(spark, texts), model).collect()
    assert {(toxic + clean)[row.doc_id] for row in predictions if row.predicted} == set(
        toxic
    )


def test_scores_edge_case_rows_without_truncation(spark, model):
    rows = [*EDGE_CASE_ROWS, (8, generate_text(60_000, 6) + " You idiot.")]
    scored_df = score_toxicity(
        add_conflicting_columns(create_docs_df(spark, rows), "predicted"), model
    )
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"), [(i, int(i == 8)) for i, _ in rows]
    )
    assert scored_df.where("score BETWEEN 0 AND 1").count() == len(rows)
    assert score_toxicity(create_docs_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [("fine", 0)], [("idiot", 1)], [("", 1), ("12 ?", 0)]]
)
def test_predicts_non_toxic_without_training_words_from_both_classes(spark, rows):
    degenerate_model = fit_toxicity(create_df(spark, rows, TRAINING_SCHEMA))
    assert (
        score_toxicity(create_numbered_docs_df(spark, ["idiot"]), degenerate_model)
        .first()
        .predicted
        == 0
    )


def test_unseen_words_are_non_toxic_despite_class_imbalance(spark):
    imbalanced_model = fit_toxicity(
        create_df(
            spark, [("fine", 0), *((word, 1) for word in INSULTS)], TRAINING_SCHEMA
        )
    )
    scored_df = score_toxicity(
        create_numbered_docs_df(spark, [None, "weather", "idiot"]), imbalanced_model
    )
    assert_rows_equal(scored_df.select("doc_id", "predicted"), [(0, 0), (1, 0), (2, 1)])


def test_labelled_sample_is_bounded_and_skips_invalid_rows(spark):
    docs = [
        (0, "both"),
        (0, "both"),
        (1, "unlabelled"),
        (2, "x" * 99),
        (3, None),
        (None, "no id"),
    ]
    labels = [(0, 0), (0, 1), (1, None), (2, 0), (3, 0), (None, 1)]
    labels = add_conflicting_columns(
        create_df(spark, labels, "doc_id long, toxic int"), "text"
    )
    sample_df = labelled_sample(
        add_conflicting_columns(create_docs_df(spark, docs), "toxic"),
        labels,
        max_chars=50,
    )
    assert_rows_equal(sample_df, [("both", True)])
    large_df = spark.range(100).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS toxic"
    )
    assert_rows_equal(
        labelled_sample(large_df, large_df, 8).groupBy("toxic").count(),
        [(True, 2), (False, 6)],
    )


def test_job_is_accurate_on_holdout_without_label_leakage(spark, sample_dir, tmp_path):
    labels = dict(read_parquet_rows(sample_dir, "labels", "doc_id", "toxic"))
    holdout_ids = {i for i in labels if zlib.crc32(str(i).encode()) % 4 == 2}
    rows = {
        row.doc_id: row for row in jobs.toxicity_scores(spark, sample_dir).collect()
    }
    assert {i for i in labels if rows[i].held_out} == holdout_ids
    assert sum(rows[i].predicted == labels[i] for i in holdout_ids) >= 0.93 * len(
        holdout_ids
    )
    toxic_scores, clean_scores = (
        [rows[i].score for i in holdout_ids if labels[i] == label] for label in (1, 0)
    )
    assert np.mean(np.greater.outer(toxic_scores, clean_scores)) > 0.95

    shutil.copyfile(f"{sample_dir}/documents.parquet", tmp_path / "documents.parquet")
    flipped_labels = [
        1 - label if i in holdout_ids else label for i, label in labels.items()
    ]
    table = pa.table({"doc_id": list(labels), "toxic": flipped_labels})
    pq.write_table(table, tmp_path / "labels.parquet")
    assert_rows_equal(jobs.toxicity_scores(spark, str(tmp_path)), rows.values())
