"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM with Nystroem approximation."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import arrays
from tillroll.llm.blocks import split_into_blocks

FEATURE_BITS = 22
# The odd number nearest to 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_LETTER_BATCH_SIZE = 2**14
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class SubsequenceKernel:
    """Measures word similarity by common, possibly non-contiguous, subsequences.

    ``lengths`` lists the subsequence lengths, counting the word boundary markers. A subsequence may
    skip up to ``max_gaps`` letters, and each skip multiplies its weight by ``decay``. The gap limit
    keeps the cost linear in word length. Subsequences are feature-hashed, and the kernel is
    normalised so that every word has similarity 1 with itself.
    """

    lengths: tuple[int, ...] = (3, 4, 5)
    max_gaps: int = 2
    decay: float = 0.6

    def occurrences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield (word indices, subsequence hashes, gap count) for each gap pattern."""
        marked_text = "".join(
            f"^{word}$" for word in words.to_numpy(zero_copy_only=False)
        )
        char_hashes = (
            np.frombuffer(marked_text.encode("utf-32-le"), np.uint32) * _HASH_MULTIPLIER
        )
        char_hashes ^= char_hashes >> 15
        word_ids = arrays.get_parent_indices(
            arrays.lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        )
        for length in self.lengths:
            for offsets in combinations(range(1, length + self.max_gaps), length - 1):
                n_starts = max(len(char_hashes) - offsets[-1], 0)
                hashes = char_hashes[:n_starts] * _HASH_MULTIPLIER
                for offset in offsets:
                    hashes = (
                        hashes ^ char_hashes[offset : offset + n_starts]
                    ) * _HASH_MULTIPLIER
                within_word = word_ids[:n_starts] == word_ids[offsets[-1] :]
                features = hashes[within_word] >> (32 - FEATURE_BITS)
                yield word_ids[:n_starts][within_word], features, offsets[
                    -1
                ] + 1 - length

    def vectors(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as (word index, feature hash, value) arrays.

        The dot product of two vectors is the kernel value of their words.
        """
        keys = [
            (word_ids.astype(np.int64) << FEATURE_BITS | features) << 8 | gaps
            for word_ids, features, gaps in self.occurrences(words)
        ]
        keys = np.sort(np.concatenate(keys))
        run_offsets = arrays.find_run_offsets(keys >> 8)
        weights = (self.decay ** np.arange(self.max_gaps + 1))[keys & 255]
        values = arrays.reduce_lists(np.add, weights, run_offsets, 0.0)
        unique_keys = keys[run_offsets[:-1]] >> 8
        word_ids = unique_keys >> FEATURE_BITS
        norms = np.sqrt(np.bincount(word_ids, values**2))
        return word_ids, unique_keys & (2**FEATURE_BITS - 1), values / norms[word_ids]

    def matrix(self, words: pa.Array, other_words: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between ``words`` and ``other_words``."""
        right = self.vectors(other_words)
        row_blocks = [
            arrays.sparse_product(
                self.vectors(block), right, (len(block), len(other_words))
            )
            for (block,) in split_into_blocks([words], _LETTER_BATCH_SIZE)
        ]
        return np.vstack(row_blocks)


@dataclass(frozen=True)
class KernelMachine:
    """A word-level SVM whose margin is ``bias`` plus a weighted sum of landmark similarities.

    ``weights`` is the precomputed weighted sum of the landmark vectors, so the cost of scoring a
    word is independent of the number of landmarks.
    """

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, kernel: SubsequenceKernel, margin: float) -> "KernelMachine":
        """Create a model that returns the same margin for every word."""
        return cls(kernel, np.zeros(2**FEATURE_BITS, np.float32), margin)

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        landmarks: pa.Array,
        words: pa.Array,
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> "KernelMachine":
        """Train in the span of the landmarks (Williams and Seeger, 2001). Labels are 1 or -1."""
        eigvals, eigvecs = np.linalg.eigh(kernel.matrix(landmarks, landmarks))
        whitening = eigvecs[:, eigvals > 1e-6] / np.sqrt(eigvals[eigvals > 1e-6])
        inputs = np.column_stack(
            [kernel.matrix(words, landmarks) @ whitening, np.ones(len(words))]
        )
        coef = _fit_linear_svm(inputs, labels, costs)
        word_ids, features, values = kernel.vectors(landmarks)
        weights = np.bincount(
            features, values * (whitening @ coef[:-1])[word_ids], 2**FEATURE_BITS
        )
        return cls(kernel, weights.astype(np.float32), float(coef[-1]))

    def margins(self, words: pa.Array, min_margin: float) -> np.ndarray:
        """Return each word's margin, clipped below at ``min_margin``, which must be >= the bias.

        A cheap upper bound that ignores repeated subsequences avoids exact scoring for most words.
        """
        margins = np.full(len(words), min_margin)
        bounds = [
            self._upper_bounds(block)
            for (block,) in split_into_blocks([words], _LETTER_BATCH_SIZE)
        ]
        candidates = np.flatnonzero(np.concatenate([[], *bounds]) > min_margin)
        for block, indices in split_into_blocks(
            [words.take(candidates), candidates], _LETTER_BATCH_SIZE
        ):
            word_ids, features, values = self.kernel.vectors(block)
            margins[indices] = self.bias + np.bincount(
                word_ids, values * self.weights[features]
            )
        return np.maximum(margins, min_margin)

    def _upper_bounds(self, words: pa.Array) -> np.ndarray:
        dot_products = np.zeros(len(words))
        squared_norms = np.full(len(words), 1e-12)
        for word_ids, features, gaps in self.kernel.occurrences(words):
            value = self.kernel.decay**gaps
            dot_products += value * np.bincount(
                word_ids, self.weights.take(features), len(words)
            )
            squared_norms += value**2 * np.bincount(word_ids, minlength=len(words))
        return self.bias + dot_products / np.sqrt(squared_norms)


def _fit_linear_svm(
    inputs: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise ``|w|^2 + sum(cost * hinge^2)`` by Newton's method (Keerthi and DeCoste, 2005)."""

    def objective(coef: np.ndarray) -> float:
        return coef @ coef + costs @ np.maximum(1 - labels * (inputs @ coef), 0) ** 2

    coef = np.zeros(inputs.shape[1])
    for _ in range(_NEWTON_STEPS):
        is_support = labels * (inputs @ coef) < 1
        sqrt_costs = np.sqrt(costs[is_support])
        scaled = inputs[is_support] * sqrt_costs[:, None]
        hessian = np.eye(len(coef)) + scaled.T @ scaled
        step = (
            np.linalg.solve(hessian, scaled.T @ (sqrt_costs * labels[is_support]))
            - coef
        )
        while objective(coef + step) > objective(coef):
            step /= 2
        coef += step
        if np.abs(step).max() < 1e-3:
            break
    return coef
