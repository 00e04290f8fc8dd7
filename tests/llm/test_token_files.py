"""Round-trip tests for Simple-8b encoding and packed token files."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    create_docs_df,
    create_numbered_docs_df,
    read_parquet_rows,
)
from tests.support import assert_rows_equal
from tillroll.llm import jobs
from tillroll.llm.library_tokenizer import LibraryTokenizer
from tillroll.llm.simple8b import BITS, BLOCK_IDS, COUNTS, PackedIds
from tillroll.llm.token_files import read_frames, read_tokens, write_tokens

RUNS = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 300)), max_size=8)
EDGE_CASE_FRAGMENTS = list("aZÉßÿ×İJΣ漢😀7'sS!,.;  \n") + [
    "̌",
    " ",
    "\x1c",
    "<|endoftext|>",
    "ENDOFTEXT|>",
]
deterministic_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module", params=[jobs.WORD_BPE_FILE, "byte_bpe_50k.json"])
def both_ways(request) -> tuple[LibraryTokenizer, Tokenizer]:
    path = jobs.resolve_tokenizer_path(request.param)
    return LibraryTokenizer(path), Tokenizer.from_file(path)


@deterministic_settings
@given(
    RUNS,
    st.sampled_from([1, 7, 15, 20, 32]),
    st.integers(0, 1500),
    st.integers(0, 1500),
)
def test_packed_ids_round_trip_in_full_and_by_range(runs, escape_bits, start, end):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [np.zeros(0, int), *(rng.integers(0, 2**bits, n) for bits, n in runs)]
    )
    packed = PackedIds.from_bytes(PackedIds.pack(ids, escape_bits).to_bytes())
    assert packed.unpack().tolist() == ids.tolist()
    assert packed.unpack(start, end).tolist() == ids[start:end].tolist()


@pytest.mark.parametrize("selector", range(16))
def test_selector_matches_id_count_and_bit_width(selector):
    count, bits = COUNTS[selector], BITS[selector]
    max_id = min(2**bits - 1, 2**31)
    word = int(
        PackedIds.pack(np.array([max_id] * count + [2**31]), escape_bits=32).words[0]
    )
    assert word == selector << 60 | sum(max_id << bits * slot for slot in range(count))


def test_escaped_id_does_not_increase_bit_width_of_adjacent_ids():
    ids = np.tile([20_000, 20_000, 20_000, 2**32 - 1], BLOCK_IDS // 4)
    packed = PackedIds.pack(ids)
    assert len(packed.words) == len(packed.escapes) == BLOCK_IDS // 4
    assert packed.unpack().tolist() == ids.tolist()
    with pytest.raises(ValueError, match="unsigned"):
        PackedIds.pack(np.array([-1]))


@deterministic_settings
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_cached_word_encoding_matches_full_text_encoding(both_ways, texts):
    tokenizer, reference_tokenizer = both_ways
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_writes_edge_case_rows_in_order_with_contiguous_offsets(
    spark, out_dir, codec, tiktoken_encoding
):
    write_tokens(
        add_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS), "part", "tie"),
        out_dir,
        codec.encode,
        50256,
    )
    tokens_df = read_tokens(spark, out_dir)
    encode = tiktoken_encoding.encode_ordinary
    expected = [
        (doc_id, [*encode(text or ""), 50256]) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(tokens_df.select("doc_id", "token_ids"), expected)
    rows = sorted(tokens_df.collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        i for i, _ in EDGE_CASE_ROWS if i
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]

    stored_ids = []
    for file in sorted(Path(out_dir, "data").glob("*.s8b")):
        with file.open("rb") as stream:
            stored_ids += [
                i for _, tokens in read_frames(stream) for i in tokens.unpack().tolist()
            ]
    assert stored_ids == [i for row in rows for i in row.token_ids]


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, out_dir, codec):
    write_tokens(create_docs_df(spark, []), out_dir, codec.encode, 0)
    assert read_tokens(spark, out_dir).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(create_numbered_docs_df(spark, ["more"]), out_dir, codec.encode, 0)


def test_read_ignores_failed_attempt_files_and_detects_corruption(
    spark, out_dir, codec
):
    write_tokens(create_numbered_docs_df(spark, ["a b c"]), out_dir, codec.encode, 0)
    (file,) = Path(out_dir, "data").glob("*.s8b")
    # Both files are intentionally corrupted.
    file.with_name("tokens-000000-lost.s8b").write_bytes(file.read_bytes()[:30])
    assert read_tokens(spark, out_dir).count() == 1
    file.write_bytes(file.read_bytes()[:-1] + b"?")
    with pytest.raises(PythonException, match="damaged"):
        read_tokens(spark, out_dir).collect()


def test_packed_token_files_job_matches_reference_tokenizer(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path(jobs.WORD_BPE_FILE)
    )
    expected, start = [], 0
    for doc_id, text in sorted(
        read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    ):
        ids = [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert_rows_equal(jobs.packed_token_files(spark, sample_dir), expected)
