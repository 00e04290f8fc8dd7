"""Test the output of each corpus pipeline stage. The toxic texts and password are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
)
from tests.support import assert_rows_equal, create_df
from tillroll.sources.workspace import materialize

BENCHMARK_TEXT = generate_text(20, 77)
CLEAN_DOCS = [(n, generate_text(120, n)) for n in range(100, 200)]
TOXIC_DOCS = [
    (n, f"{generate_text(30, n)} idiot {generate_text(30, n + 500)}")
    for n in range(200, 220)
]
NEAR_DUPLICATE_DOC = 300, generate_text(120, 100) + " again"
CONTAMINATED_DOC = 301, f"{generate_text(50, 301)} {BENCHMARK_TEXT}"
SECRET_DOC = 302, "log in with password=correct-horse-battery today"


def write_corpus_tables(spark, data_dir, docs, labels, benchmark_items) -> str:
    tables = {
        "documents": create_docs_df(spark, docs).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": create_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_df(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        add_conflicting_columns(df, "predicted", "decoded").write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    labels = [(i, 0) for i, _ in CLEAN_DOCS] + [(i, 1) for i, _ in TOXIC_DOCS[:15]]
    docs = [
        *EDGE_CASE_ROWS,
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        NEAR_DUPLICATE_DOC,
        CONTAMINATED_DOC,
        SECRET_DOC,
    ]
    data_dir = write_corpus_tables(
        spark, tmp_path_factory.mktemp("corpus"), docs, labels, [(0, BENCHMARK_TEXT)]
    )
    stage_outputs = {"documents": spark.read.parquet(f"{data_dir}/documents.parquet")}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize(
            stage(spark, list(stage_outputs.values())[-1], data_dir)
        )
    return stage_outputs


@pytest.mark.parametrize(
    ("before", "after", "gone"),
    [
        ("documents", "toxicity", TOXIC_DOCS),
        (
            "toxicity",
            "near_duplicates",
            [NEAR_DUPLICATE_DOC, (4, generate_text(40, 3))],
        ),
        ("near_duplicates", "decontamination", [CONTAMINATED_DOC]),
        ("decontamination", "secrets", [SECRET_DOC]),
    ],
)
def test_stage_preserves_schema_and_removes_only_expected_rows(
    results, before, after, gone
):
    assert results[after].dtypes == results["documents"].dtypes
    removed_df = materialize(results[before].exceptAll(results[after]))
    assert_rows_equal(removed_df.select("doc_id", "text"), gone)


def test_redacts_secret_in_place(results):
    changed_df = materialize(results["secrets"].exceptAll(results["decontamination"]))
    expected = [(302, "log in with [REDACTED] today", 28)]
    assert_rows_equal(changed_df.select("doc_id", "text", "n_chars"), expected)


def test_encodes_retained_docs_losslessly(results, tiktoken_encoding):
    retained_docs = results["secrets"].select("doc_id", "text").collect()
    expected = [
        (doc_id, tiktoken_encoding.encode_ordinary(text or ""))
        for doc_id, text in retained_docs
    ]
    assert_rows_equal(
        results["byte_bpe"], [(doc_id, len(ids), ids, True) for doc_id, ids in expected]
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, [], [], [])
    )
    assert (
        result_df.columns == ["doc_id", "n_tokens", "token_ids", "lossless"]
        and result_df.isEmpty()
    )
