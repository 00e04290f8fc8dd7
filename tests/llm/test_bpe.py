"""Test that BPE encoding matches tiktoken and that decoding restores the input."""

import struct
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    read_parquet_rows,
)
from tests.support import assert_rows_equal, create_df, get_query_plan
from tillroll.llm import blocks, bpe, jobs

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
EDGE_CASE_FRAGMENTS = list("aab!!  \n\n\t'sdé漢😀09=-") + [
    "\x1c",
    "\x85",
    " ",
    " ",
    "́",
    "'ll",
]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=60).map("".join),
        max_size=8,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, tiktoken_encoding, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        tiktoken_encoding.encode_ordinary(text) for text in texts
    ]
    assert codec.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_pretokenization_matches_tiktoken_across_unicode_versions(
    codec, tiktoken_encoding
):
    chars = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    texts = [f"a{char}'s 1{char}" for char in chars]
    encoded = codec.encode(pa.array(texts)).to_pylist()
    assert [
        t
        for t, ids in zip(texts, encoded)
        if ids != tiktoken_encoding.encode_ordinary(t)
    ] == []


def test_merges_apply_by_rank_then_left_to_right():
    tokens = [*BYTE_TOKENS, b"aa", b"bc", b"ab", b"aaaa", b"xyz"]
    encoded = bpe.BytePairCodec(tokens).encode(
        pa.array(["aaaaaaa", "abc", "xyz", "xyzz"])
    )
    assert [[tokens[token_id] for token_id in ids] for ids in encoded.to_pylist()] == [
        [b"aaaa", b"aa", b"a"],
        [b"a", b"bc"],
        [b"xyz"],
        [b"x", b"y", b"z", b"z"],
    ]


@pytest.mark.parametrize(
    "tokens", [BYTE_TOKENS[1:], [*BYTE_TOKENS, b"a"], [*BYTE_TOKENS, b"abc", b"ab"]]
)
def test_rejects_invalid_vocabulary(tokens):
    with pytest.raises(ValueError, match="must"):
        bpe.BytePairCodec(tokens)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(blocks, "_MEMO_BYTES", 80)
    small_codec = bpe.BytePairCodec([*BYTE_TOKENS, b"ab"])
    for text in ("ab ab", "b ab abab a bb", "ab ba abab"):
        expected = [*text.replace("ab", chr(256))]
        assert small_codec.encode(pa.array([text])).to_pylist() == [
            list(map(ord, expected))
        ]


def test_edge_case_rows_round_trip(spark, codec, tiktoken_encoding):
    encoded_df = bpe.encode(
        add_conflicting_columns(
            create_docs_df(spark, EDGE_CASE_ROWS), "token_ids", "decoded"
        ),
        codec,
    )
    expected_ids = [
        tiktoken_encoding.encode_ordinary(text or "") for _, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        bpe.decode(encoded_df, codec).select(
            "doc_id", "n_tokens", "token_ids", "decoded", "`a.b`"
        ),
        [
            (doc_id, len(ids), ids, (text or "").encode(), "clutter")
            for (doc_id, text), ids in zip(EDGE_CASE_ROWS, expected_ids)
        ],
    )
    assert bpe.encode(create_docs_df(spark, []), codec, round_trip=True).collect() == []


def test_null_or_unknown_ids_decode_to_null(spark, codec):
    id_lists = [None, [], [64, None], [-1], [50256], [64, 65]]
    decoded_df = bpe.decode(
        create_df(spark, enumerate(id_lists), "n int, token_ids array<int>"), codec
    )
    assert_rows_equal(
        decoded_df.select("n", "decoded"),
        enumerate([None, b"", None, None, None, b"ab"]),
    )


def test_round_trip_job_hashes_match_tiktoken_without_shuffle(
    spark, sample_dir, tiktoken_encoding
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = tiktoken_encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = jobs.bpe_round_trip(spark, sample_dir)
    docs = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows_equal(result_df, [build_expected_row(*row) for row in docs])
    assert "Exchange" not in get_query_plan(result_df)
