"""Tests for per-section token attribution against a token-by-token reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    generate_text,
    read_parquet_rows,
)
from tests.support import assert_rows_equal, create_df
from tillroll.llm import jobs, token_counts

SPANS_SCHEMA = "text string, spans array<struct<name: string, start: int, end: int>>"


def get_token_spans(encoding, text: str) -> list[range]:
    byte_to_char = [i for i, char in enumerate(text) for _ in char.encode()]
    spans, offset = [], 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        spans.append(
            range(byte_to_char[offset], byte_to_char[offset + len(token) - 1] + 1)
        )
        offset += len(token)
    return spans


def compute_token_share(rule: str, token: range, section: range) -> float:
    if rule == "proportional":
        return sum(pos in section for pos in token) / len(token)
    return (
        token[{"first": 0, "last": -1, "majority": (len(token) - 1) // 2}[rule]]
        in section
    )


@pytest.mark.parametrize("rule", token_counts.ATTRIBUTION_RULES)
def test_overlapping_spans_follow_attribution_rule(
    spark, codec, tiktoken_encoding, rule
):
    rng = random.Random(0)
    texts = [
        generate_text(20, seed).replace("a", rng.choice("aé漢😀")) for seed in range(30)
    ]
    rows = [
        (
            text,
            [
                ("any", *sorted(rng.choices(range(len(text) + 5), k=2)))
                for _ in range(8)
            ],
        )
        for text in texts
    ]
    counts_df = token_counts.count_by_span(
        create_df(spark, rows, SPANS_SCHEMA), codec, F.col("spans"), rule
    )
    for row in counts_df.collect():
        tokens = get_token_spans(tiktoken_encoding, row.text)
        assert row.n_tokens == len(tokens) and len(row.sections) == 8
        for section in row.sections:
            span = range(section.start, section.end)
            assert section.tokens == pytest.approx(
                sum(compute_token_share(rule, token, span) for token in tokens)
            )
            shares = [
                compute_token_share("proportional", token, span) for token in tokens
            ]
            assert section.crossing == sum(0 < share < 1 for share in shares)


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        ("first", [1, 0, 0]),
        ("last", [0, 0, 1]),
        ("majority", [0, 0, 1]),
        ("proportional", [0.4, 0, 0.6]),
    ],
)
def test_token_spanning_two_fields_is_counted_once(spark, codec, rule, expected):
    df = create_df(
        spark, [("he", None, "llo")], "title string, lead string, body string"
    )
    counts_df = token_counts.count_by_field(df, codec, df.columns, "", rule)
    actual_df = counts_df.select("n_tokens", "sections.name", "sections.tokens")
    assert_rows_equal(actual_df, [(1, df.columns, expected)])


def test_invalid_or_null_spans_have_zero_tokens(spark, codec):
    spans = [
        ("reversed", 4, 2),
        ("beyond", 50, 60),
        ("open", None, 3),
        ("open", 3, None),
        None,
    ]
    df = create_df(
        spark,
        [("hello", spans), ("hello", None), (None, [("all", 0, 9)])],
        SPANS_SCHEMA,
    )
    counts_df = token_counts.count_by_span(df, codec, F.col("spans"))
    assert_rows_equal(
        counts_df.select("n_tokens", "sections.tokens"),
        [(1, [0] * 5), (1, []), (0, [0])],
    )


def test_section_counts_sum_to_total_for_edge_case_rows(
    spark, codec, tiktoken_encoding
):
    docs_df = add_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS), "sections")
    rows = token_counts.count_by_section(
        docs_df, codec, token_counts.LINE_END_PATTERN
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        expected = len(tiktoken_encoding.encode_ordinary(row.text or ""))
        assert (
            row.n_tokens == sum(section.tokens for section in row.sections) == expected
        )
    assert (
        token_counts.count_by_section(create_docs_df(spark, []), codec).collect() == []
    )


def test_job_counts_tokens_per_sentence(spark, tiny_dir, tiktoken_encoding):
    texts = dict(read_parquet_rows(tiny_dir, "documents", "doc_id", "text"))
    rows = jobs.sentence_token_counts(spark, tiny_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, n_tokens, sections in rows:
        tokens = get_token_spans(tiktoken_encoding, texts[doc_id])
        midpoints = {token[(len(token) - 1) // 2] for token in tokens}
        assert (
            "".join(texts[doc_id][section.start : section.end] for section in sections)
            == texts[doc_id]
        )
        assert sum(section.tokens for section in sections) == n_tokens
        assert all(
            section.tokens >= len(midpoints & {*range(section.start, section.end)})
            for section in sections
        )


def test_rejects_unknown_attribution_rule(spark, codec):
    with pytest.raises(ValueError, match="rule must be"):
        token_counts.count_by_section(create_docs_df(spark, []), codec, rule="random")
