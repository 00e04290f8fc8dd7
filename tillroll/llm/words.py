"""Word tokenisation and n-gram hashing for a block of texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillroll.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    to_list_array,
)

# The odd number nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def chain_hash(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next value into an order-sensitive 64-bit hash."""
    mixed = prefix_hashes.astype(np.uint64) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed += next_values.astype(np.uint64, copy=False)
    mixed *= _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Dictionary-encode one list of words per text, dropping empty strings."""
        flat = word_lists.flatten()
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        non_empty = pc.not_equal(pc.binary_length(flat), 0)
        if non_empty.false_count:
            empty_idx = np.flatnonzero(~non_empty.to_numpy(zero_copy_only=False))
            flat = flat.filter(non_empty)
            offsets = offsets - np.searchsorted(empty_idx, offsets)
        encoded = flat.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (U+0020 and U+0009 to U+000D)."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return get_parent_indices(self.offsets)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across blocks."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words.

        A non-empty text with fewer words produces a single, shorter n-gram.
        """
        counts = np.maximum(self.lengths - width + 1, self.lengths > 0)
        starts = concat_ranges(self.offsets[:-1], counts)
        widths = np.repeat(np.minimum(self.lengths, width), counts)
        word_hashes = self.vocabulary_hashes[self.codes]
        hashes = word_hashes[starts]
        for step in range(1, width):
            extended_hashes = chain_hash(
                hashes, word_hashes.take(starts + step, mode="clip")
            )
            hashes = np.where(widths > step, extended_hashes, hashes)
        return starts, hashes

    def expand(self, values_per_word: pa.ListArray) -> pa.ListArray:
        """Look up each word's list in ``values_per_word`` and concatenate the lists per text."""
        values, offsets = from_list_array(values_per_word.take(self.codes))
        return to_list_array(values, offsets[self.offsets])
