"""Vectorized byte-level BPE that applies merges to a whole block of the corpus at once.

Each task deduplicates the words in a block of texts and stores their bytes in one linked list.
An inverted index maps each mergeable token pair to its positions. Merges are then applied in
rank order, each at all its positions in one step, and only the neighboring pairs are reindexed.
Words in the worker's cache are not encoded again, and no shuffle is required.
"""

import base64
import heapq
from collections.abc import Mapping, Sequence
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import arrays
from tillroll.llm.blocks import WordCache, add_computed_columns, split_into_blocks
from tillroll.llm.splitting import RegexSplitter
from tillroll.llm.words import Words

# Matches contractions; letter, digit or symbol runs with an optional leading space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Encoding has a fixed overhead per merge, so it uses larger blocks than other steps.
REPLAY_BYTES = 6 * 2**20
_SPLIT_BYTES = 2**18
_NO_TOKEN = -1


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Return the ranks of the final pair merged to form ``token``, or None if there is none.

    Bytes that end up in one token never merge with bytes outside it, so this is the only pair
    that can produce the token in any word.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, len(ranks)) for left, right in zip(parts, parts[1:])
        ]
        if min(pair_ranks) == len(ranks):
            return None
        i = pair_ranks.index(min(pair_ranks))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


def _pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class BytePairCodec:
    """BPE codec over ``tokens`` in rank order. Each match of ``pattern`` is encoded separately."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        ranks = {token: rank for rank, token in enumerate(tokens)}
        single_bytes = [bytes([byte]) for byte in range(256)]
        if len(ranks) < len(tokens) or not all(byte in ranks for byte in single_bytes):
            raise ValueError(
                "the tokens must be distinct, and include every single byte"
            )
        self._split = RegexSplitter(pattern)
        self._tokens = pa.array(tokens, pa.binary())
        self.token_lengths = pc.binary_length(self._tokens).to_numpy()
        self._byte_ids = np.array([ranks[byte] for byte in single_bytes], np.int32)
        merges = [
            (rank, *pair)
            for t, rank in ranks.items()
            if (pair := _find_last_merge(t, ranks))
        ]
        if any(
            part > rank and len(tokens[part]) > 1
            for rank, *pair in merges
            for part in pair
        ):
            raise ValueError(
                "a token must rank after the tokens that it is merged from"
            )
        merged, left, right = np.array(merges, np.int32).reshape(-1, 3).T
        self._parts = np.zeros((len(tokens), 2), np.int32)
        self._parts[merged] = np.column_stack([left, right])
        order = np.argsort(_pack_pair_keys(left, right))
        self._pairs = _pack_pair_keys(left, right)[order]
        self._pair_ranks = merged[order]
        self._encode_words = WordCache(self._replay)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        word_chunks = (
            self._split(block) for (block,) in split_into_blocks([texts], _SPLIT_BYTES)
        )
        words = Words.of(
            pa.chunked_array(word_chunks, pa.list_(pa.string())).combine_chunks()
        )
        return words.expand(self._encode_words(words.vocabulary))

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each ID list to bytes, or null if the list is null or has a null or unknown ID."""
        ids = token_ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        in_vocab = (ids >= 0) & (ids < len(self._tokens))
        data, token_offsets = arrays.from_binary(self._tokens.take(ids * in_vocab))
        is_decodable = arrays.reduce_lists(
            np.logical_and, in_vocab, offsets, empty=True
        )
        is_decodable &= token_ids.is_valid().to_numpy(zero_copy_only=False)
        return pc.if_else(
            is_decodable, arrays.to_binary(data, token_offsets[offsets]), None
        )

    def _lay_out(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return one token per byte, with sentinels around each word, and the word start offsets.

        A word that is itself in the vocabulary is initialized as that single token.
        """
        data, offsets = arrays.from_binary(words)
        starts = offsets + np.arange(1, len(offsets) + 1)
        tokens = np.insert(self._byte_ids[data], offsets, _NO_TOKEN)
        word_token_ids = (
            pc.index_in(words.cast(pa.binary()), self._tokens)
            .fill_null(_NO_TOKEN)
            .to_numpy()
        )
        matched_idx = np.flatnonzero(word_token_ids != _NO_TOKEN)
        tokens[
            arrays.concat_ranges(starts[matched_idx], np.diff(offsets)[matched_idx])
        ] = _NO_TOKEN
        tokens[starts[matched_idx]] = word_token_ids[matched_idx]
        return tokens, starts

    def _replay(self, words: pa.Array) -> pa.ListArray:
        tokens, starts = self._lay_out(words)
        all_positions = np.arange(len(tokens))
        prev_pos = all_positions - 1
        next_pos = all_positions + 1
        positions_by_rank: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs_at(positions: np.ndarray) -> None:
            pair_idx = arrays.lookup_sorted(
                self._pairs,
                _pack_pair_keys(tokens[positions], tokens[next_pos[positions]]),
            )
            ranks = self._pair_ranks[pair_idx[pair_idx >= 0]]
            order = ranks.argsort()
            positions = positions[pair_idx >= 0][order]
            ranks = ranks[order]
            run_offsets = arrays.find_run_offsets(ranks).tolist()
            for rank, start, end in zip(
                ranks[run_offsets[:-1]].tolist(), run_offsets, run_offsets[1:]
            ):
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(positions[start:end])

        index_pairs_at(all_positions[:-1])
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right = self._parts[rank]
            positions = np.concatenate(positions_by_rank.pop(rank))
            positions = positions[
                (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = _select_non_overlapping_pairs(
                    np.unique(positions), next_pos
                )
            right_positions = next_pos[positions]
            tokens[positions], tokens[right_positions] = rank, _NO_TOKEN
            next_pos[positions] = next_pos[right_positions]
            prev_pos[next_pos[positions]] = positions
            index_pairs_at(np.concatenate([prev_pos[positions], positions]))
        remaining = np.flatnonzero(tokens != _NO_TOKEN)
        return arrays.to_list_array(
            tokens[remaining], np.searchsorted(remaining, starts)
        )


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Keep every other pair, starting with the first, where repeated tokens make pairs overlap."""
    indices = np.arange(len(positions))
    overlaps = np.concatenate([[False], next_pos[positions[:-1]] == positions[1:]])
    return positions[(indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0]


@lru_cache(maxsize=4)
def load_codec(ranks_file: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """Load a codec from a local file with a base64 token and rank (contiguous from 0) per line."""
    entries = map(bytes.split, Path(ranks_file).read_bytes().strip().splitlines())
    tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"the ranks in {ranks_file} have gaps")
    return BytePairCodec([tokens[rank] for rank in range(len(tokens))], pattern)


def token_ids_field(packed: bool) -> str:
    """Return the DDL for ``token_ids``: an array, or little-endian int32 bytes if ``packed``."""
    return f"token_ids {'binary' if packed else 'array<int>'}"


def token_ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build an Arrow array of token ID lists in the format defined by ``token_ids_field``."""
    if packed:
        return arrays.to_binary(ids.astype("<u4", copy=False), offsets)
    return arrays.to_list_array(ids.astype(np.int32, copy=False), offsets)


def _encode_block(
    codec: BytePairCodec, packed: bool, round_trip: bool, texts: pa.Array
) -> list:
    token_ids = codec.encode(texts)
    ids, offsets = arrays.from_list_array(token_ids)
    columns = [np.diff(offsets), token_ids_column(ids, offsets, packed)]
    if round_trip:
        blocks = split_into_blocks([token_ids], _SPLIT_BYTES)
        columns.append(pa.concat_arrays([codec.decode(block) for (block,) in blocks]))
    return columns


def encode(
    docs: DataFrame,
    codec: BytePairCodec,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids`` (see ``token_ids_field``), without any special tokens.

    Null or empty text produces no tokens. If ``round_trip`` is set, the IDs are also decoded in
    the same pass into the binary column ``decoded``.
    """
    fields = (
        f"n_tokens long, {token_ids_field(packed)}" + ", decoded binary" * round_trip
    )
    encode_fn = partial(_encode_block, codec, packed, round_trip)
    return add_computed_columns(docs, encode_fn, fields, block_size=REPLAY_BYTES)


def _decode_block(codec: BytePairCodec, token_ids: pa.ListArray) -> list:
    return [codec.decode(token_ids)]


def decode(df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode the ``token_ids`` array into ``decoded``, which is null if any ID is null or unknown.

    The column is binary because a slice of a text's token IDs can end in the middle of a character.
    """
    inputs = [F.col("token_ids").cast("array<long>")]
    return add_computed_columns(
        df, partial(_decode_block, codec), "decoded binary", inputs, _SPLIT_BYTES
    )
