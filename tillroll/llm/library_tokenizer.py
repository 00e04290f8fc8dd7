"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillroll.llm.arrays import lengths_to_offsets, to_list_array
from tillroll.llm.blocks import WordCache, split_into_blocks
from tillroll.llm.words import Words

# Normalizer and pre-tokenizer settings of a tokenizer that lowercases text and drops whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# These settings split a Latin-1 word into its lowercased letters and its trailing punctuation.
_PUNCTUATION = "!#$%&*,.:;?"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*$"
_BYTES_PER_CALL = 2**12


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether every token, including added tokens, depends only on its own word."""
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and pre_tokenizers[:1] == [_WORD_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
        and not config["model"].get("dropout")
    )


class LibraryTokenizer:
    """Tokenizer wrapper that matches the library's full-text ids, without adding special tokens.

    When the tokenizer config guarantees identical output, texts are encoded by concatenating
    cached per-word ids, which is many times faster.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(
            json.loads(self._tokenizer.to_str())
        )
        self._word_ids = WordCache(self._encode_words)
        self._piece_ids = WordCache(self._encode_each)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._encode_each(texts)
        words = Words.split(texts)
        return words.expand(self._word_ids(words.vocabulary))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words), f"[{_PUNCTUATION}]+$", r" \0"
        )
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        pieces = Words.split(pc.if_else(is_plain, normalized, words))
        return pieces.expand(self._piece_ids(pieces.vocabulary))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts independently, batched as pretokenized input to amortize call overhead."""
        ids, lengths = [], []
        for (block,) in split_into_blocks([texts], _BYTES_PER_CALL):
            inputs = block.to_numpy(zero_copy_only=False).tolist()
            encoded = self._tokenizer.encode(
                inputs, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            lengths += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(block)
            ).tolist()
        return to_list_array(np.array(ids, np.int32), lengths_to_offsets(lengths))
