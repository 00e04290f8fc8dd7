"""Regex pre-tokenisation for byte-level BPE, compatible with tiktoken.

Which characters match as letters or digits depends on the regex engine's Unicode tables. The
``regex`` package may recognise characters that tiktoken still treats as unassigned, so a model
served with tiktoken would see different token ids than it was trained on. These characters are
masked before matching so that both engines produce the same splits.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

from tillroll.llm.arrays import find_run_offsets

_NONCHARACTER = "\uffff"
_SURROGATES = range(0xD800, 0xE000)
_LETTER_OR_DIGIT = r"[\p{L}\p{M}\p{N}]"


@cache
def _find_regex_only_code_points() -> list[int]:
    """Return the sorted letter, mark and digit code points known to ``regex`` but not tiktoken."""
    all_chars = "".join(
        chr(n) for n in range(sys.maxunicode + 1) if n not in _SURROGATES
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    # With no merges, the token ids are the raw bytes of the matched text.
    encoding = tiktoken.Encoding(
        "bytes", pat_str=_LETTER_OR_DIGIT, mergeable_ranks=ranks, special_tokens={}
    )
    matched = bytes(encoding.encode_ordinary(all_chars)).decode()
    return sorted(
        map(ord, set(regex.findall(_LETTER_OR_DIGIT, all_chars)).difference(matched))
    )


def _build_character_class(code_points: list[int]) -> str:
    unique_points = np.unique(code_points)
    run_offsets = find_run_offsets(unique_points - np.arange(len(unique_points)))
    ranges = zip(unique_points[run_offsets[:-1]], unique_points[run_offsets[1:] - 1])
    return "[" + "".join(f"{chr(first)}-{chr(last)}" for first, last in ranges) + "]"


class RegexSplitter:
    """Splits each text into the matches of ``pattern``."""

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern must have no capturing group")
        self._hidden = _build_character_class(
            [*_find_regex_only_code_points(), ord(_NONCHARACTER)]
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        needs_masking = pc.match_substring_regex(texts, self._hidden).to_pylist()
        return pa.array(
            map(self._pieces, texts.to_pylist(), needs_masking), pa.list_(pa.string())
        )

    def _pieces(self, text: str, needs_masking: bool) -> list[str]:
        if not needs_masking:
            return self._pattern.findall(text)
        masked_text = regex.sub(self._hidden, _NONCHARACTER, text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]
