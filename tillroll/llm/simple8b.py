"""Simple-8b integer compression (Anh and Moffat, 2010): bit-pack ids into 64-bit words.

The top four bits of a word are a selector that defines the layout of the other sixty. Words never
span blocks of ``BLOCK_IDS`` ids, so packing is vectorised across blocks and any range of blocks
can be decoded independently. An id that is too large is replaced by the escape code, and its excess
over that code is stored in an overflow list, so rare large ids do not widen neighbouring slots.
"""

import struct
from dataclasses import dataclass

import numpy as np

from tillroll.arguments import check_between
from tillroll.llm.arrays import lengths_to_offsets

# Ids per word and bits per id, indexed by selector. A bit width of 0 encodes a run of zeros.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
BLOCK_IDS = 512

_COUNTS = np.array(COUNTS)
_SELECTOR_SHIFT = np.uint64(60)
# Header fields: id count, escape code, and bytes per entry in the overflow list.
_HEADER = struct.Struct("<QII")


def _find_densest_selectors(blocks: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most ids starting at each position, within its block."""
    selectors = np.full(blocks.shape, len(COUNTS) - 1, np.uint8)
    window_max = blocks
    for selector in reversed(range(len(COUNTS) - 1)):
        extra_slots = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(
            window_max[:, :-extra_slots], window_max[:, extra_slots:]
        )
        fits = window_max < 1 << BITS[selector]
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of the first id in each packed word, scanning all blocks at once."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + _COUNTS[selectors[positions]]
        positions = positions[positions % BLOCK_IDS > 0]
    return np.flatnonzero(is_start)


@dataclass(frozen=True)
class PackedIds:
    """A Simple-8b encoded sequence of ids.

    ``offsets`` holds each block's start index in ``words`` and ``escapes``, then a row of totals.
    """

    count: int
    escape_code: int
    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    @classmethod
    def pack(cls, ids: np.ndarray, escape_bits: int = 15) -> "PackedIds":
        """Pack unsigned 32-bit ids, using ``2**escape_bits - 1`` as the escape code."""
        check_between(1, 32, escape_bits=escape_bits)
        if len(ids) and not 0 <= ids.min() <= ids.max() < 2**32:
            raise ValueError("ids must be unsigned 32-bit integers")
        escape_code = 2**escape_bits - 1
        values = np.pad(ids.astype(np.uint32), (0, -len(ids) % BLOCK_IDS))
        escaped = np.flatnonzero(values >= escape_code)
        escapes = values[escaped] - escape_code
        values[escaped] = escape_code

        selectors = _find_densest_selectors(values.reshape(-1, BLOCK_IDS))
        starts = _find_word_starts(selectors)
        selectors = selectors[starts]
        words = selectors.astype("<u8") << _SELECTOR_SHIFT
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            first = starts[word_indices]
            packed = words[word_indices]
            for slot in range(COUNTS[selector] if BITS[selector] else 0):
                packed |= values[slot:][first].astype(np.uint64) << np.uint64(
                    slot * BITS[selector]
                )
            words[word_indices] = packed

        bounds = np.arange(0, len(values) + 1, BLOCK_IDS)
        offsets = np.column_stack(
            [starts.searchsorted(bounds), escaped.searchsorted(bounds)]
        )
        min_dtype = np.min_scalar_type(escapes.max(initial=0)).newbyteorder("<")
        return cls(
            len(ids),
            escape_code,
            offsets.astype("<u4"),
            words,
            escapes.astype(min_dtype),
        )

    def unpack(self, start: int = 0, end: int | None = None) -> np.ndarray:
        """Return the ids in ``[start, end)``, decoding only the blocks that contain them."""
        start, end, _ = slice(start, end).indices(self.count)
        word_start, escape_start = self.offsets[start // BLOCK_IDS]
        word_end, escape_end = self.offsets[-(-end // BLOCK_IDS)]
        words = self.words[word_start:word_end]
        selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
        starts = lengths_to_offsets(_COUNTS[selectors])
        ids = np.zeros(starts[-1], np.uint32)
        for selector in np.flatnonzero(np.bincount(selectors)):
            word_indices = np.flatnonzero(selectors == selector)
            first = starts[word_indices]
            packed = words[word_indices]
            for slot in range(COUNTS[selector] if BITS[selector] else 0):
                ids[slot:][first] = packed & np.uint64(2 ** BITS[selector] - 1)
                packed >>= np.uint64(BITS[selector])
        ids[np.flatnonzero(ids == self.escape_code)] += self.escapes[
            escape_start:escape_end
        ]
        return ids[start % BLOCK_IDS :][: max(end - start, 0)]

    def to_bytes(self) -> bytes:
        """Serialise the header, offsets, words and escapes in little-endian byte order."""
        header = _HEADER.pack(self.count, self.escape_code, self.escapes.itemsize)
        return (
            header
            + self.offsets.tobytes()
            + self.words.tobytes()
            + self.escapes.tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "PackedIds":
        """Deserialise the output of ``to_bytes``."""
        count, escape_code, itemsize = _HEADER.unpack_from(data)
        n_rows = -(-count // BLOCK_IDS) + 1
        offsets = np.frombuffer(data, "<u4", 2 * n_rows, _HEADER.size).reshape(
            n_rows, 2
        )
        words_offset = _HEADER.size + offsets.nbytes
        words = np.frombuffer(data, "<u8", offsets[-1, 0], words_offset)
        escapes = np.frombuffer(
            data, f"<u{itemsize}", offsets[-1, 1], words_offset + words.nbytes
        )
        return cls(count, escape_code, offsets, words, escapes)
