"""Helpers for ragged arrays (flat values plus offsets), used to process text in batches."""

import numpy as np
import pyarrow as pa

_PRODUCT_BATCH_SIZE = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def reduce_lists(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, empty=0
) -> np.ndarray:
    """Reduce each list with ``ufunc``. ``empty`` sets the dtype and the result for empty lists."""
    reduced = np.full(len(offsets) - 1, empty)
    is_nonempty = np.diff(offsets) > 0
    reduced[is_nonempty] = ufunc.reduceat(
        values, offsets[:-1][is_nonempty], dtype=reduced.dtype
    )
    return reduced


def lookup_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array that has no nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array holding the raw bytes of each list."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array that has no nulls."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sparse_product(left: tuple, right: tuple, shape: tuple[int, int]) -> np.ndarray:
    """Compute ``left @ right.T`` as a dense array from COO matrices (rows, columns, values)."""
    order = np.argsort(right[1])
    right_rows, right_columns, right_values = (part[order] for part in right)
    left_rows, left_columns, left_values = left
    match_starts = np.searchsorted(right_columns, left_columns)
    match_counts = np.searchsorted(right_columns, left_columns, "right") - match_starts
    product = np.zeros(shape[0] * shape[1])
    batch_offsets = find_run_offsets(np.cumsum(match_counts) // _PRODUCT_BATCH_SIZE)
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        left_idx = np.repeat(np.arange(start, end), match_counts[start:end])
        right_idx = concat_ranges(match_starts[start:end], match_counts[start:end])
        flat_idx = (
            left_rows[left_idx].astype(np.int64) * shape[1] + right_rows[right_idx]
        )
        product += np.bincount(
            flat_idx, left_values[left_idx] * right_values[right_idx], len(product)
        )
    return product.reshape(shape)
