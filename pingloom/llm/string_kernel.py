"""Gap-weighted subsequence kernels for short strings, and a support vector machine on their Nystrom features.

The character kernel (Lodhi et al., "Text Classification using String Kernels", 2002) sums over the three-character
subsequences that two strings share, with a weight that decays for each skipped character. Leading and trailing
spaces count as characters. The kernel is normalised, so a string's similarity to itself is 1.

The word-level variant (Cancedda et al., "Word-Sequence Kernels", 2003) compares sentences. It uses subsequences
of up to three words and is not normalised, so a phrase's contribution is not diluted in long sentences.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa

from pingloom.llm.words import to_code_points, lengths_to_offsets, split_words

DECAY_PER_GAP = 0.7
MAX_GAPS = 4
# Subsequences are hashed into 2**BUCKET_BITS buckets, so a model takes 16 MB regardless of the training data.
BUCKET_BITS = 22

# Word offsets of each subsequence pattern, relative to its first word.
WORD_PATTERNS = [(0,), (0, 1), (0, 2), (0, 3), (0, 1, 2), (0, 1, 3), (0, 2, 3)]

# Subsequence features for each batch of strings, as (row indices, bucket matrix, weight matrix).
Subsequences = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_BATCH_ENTRIES = 100_000
_SCALE = 1 << 24
_WEIGHT_BY_GAPS = (DECAY_PER_GAP ** np.arange(8)).astype(np.float32)


@dataclass(frozen=True)
class KernelMachine:
    """A kernel SVM whose weighted sum over landmarks is collapsed into one weight per subsequence, plus a bias."""

    weights: np.ndarray
    bias: float

    @classmethod
    def of_buckets(
        cls, buckets: np.ndarray, bucket_weights: np.ndarray, bias: float
    ) -> "KernelMachine":
        """Build a model from sparse bucket weights. All other buckets get zero weight."""
        weights = np.zeros(1 << BUCKET_BITS, np.float32)
        weights[buckets] = bucket_weights
        return cls(weights, bias)

    def __reduce__(self) -> tuple:
        """Pickle only the non-zero landmark buckets to keep the payload sent to executors small."""
        buckets = np.flatnonzero(self.weights)
        return self.of_buckets, (buckets, self.weights[buckets], self.bias)

    def margins(self, strings: pa.Array) -> np.ndarray:
        """Return the decision value of each non-empty string. Positive values indicate the positive class."""
        margins = np.empty(len(strings))
        for rows, buckets, values in letter_subsequences(strings):
            margins[rows] = np.einsum("ij,ij->i", self.weights.take(buckets), values)
        return margins + self.bias

    def sentence_margins(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the decision value of each word span ``hashes[start:end]``. Requires a word-level model."""
        margins = np.full(len(starts), self.bias)
        for max_offset, weight, buckets in _hash_word_subsequences(hashes):
            # Use fixed-point prefix sums so that results do not depend on earlier texts in the batch.
            prefix_sums = lengths_to_offsets(
                (self.weights.take(buckets) * _SCALE).astype(np.int64)
            )
            fits = ends - starts > max_offset
            margins[fits] += (
                weight
                * (prefix_sums[ends[fits] - max_offset] - prefix_sums[starts[fits]])
                / _SCALE
            )
        return margins


class NystromFeatureMap:
    """Nystrom features, whose inner products approximate the kernel and are exact for the landmarks."""

    def __init__(
        self,
        strings: pa.Array,
        subsequences: Callable[[pa.Array], Subsequences] | None = None,
    ):
        self._subsequences = subsequences or letter_subsequences
        batches = list(self._subsequences(strings))
        self._buckets = np.unique(
            np.concatenate([buckets.ravel() for _, buckets, _ in batches])
        )
        self._row_of_bucket = np.full(1 << BUCKET_BITS, len(self._buckets), np.int32)
        self._row_of_bucket[self._buckets] = np.arange(len(self._buckets))
        self._vectors = np.zeros((len(self._buckets) + 1, len(strings)), np.float32)
        for rows, buckets, values in batches:
            np.add.at(
                self._vectors, (self._row_of_bucket[buckets], rows[:, None]), values
            )
        eigenvalues, eigenvectors = np.linalg.eigh(self.kernel(strings))
        is_stable = eigenvalues > 1e-4
        self._whitening = eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def kernel(self, strings: pa.Array) -> np.ndarray:
        """Compute the kernel matrix between the strings and the landmarks."""
        kernel = np.zeros((len(strings), self._vectors.shape[1]))
        for rows, buckets, values in self._subsequences(strings):
            for row, feature_indices, feature_values in zip(
                rows, self._row_of_bucket[buckets], values
            ):
                kernel[row] = feature_values @ self._vectors[feature_indices]
        return kernel

    def fit(
        self, strings: pa.Array, is_positive: np.ndarray, sample_weights: np.ndarray
    ) -> KernelMachine:
        """Fit an SVM by minimising the weighted squared hinge loss with Newton steps on the support vectors."""
        signs = np.where(is_positive, 1.0, -1.0)
        signed_features = (
            np.column_stack(
                [self.kernel(strings) @ self._whitening, np.ones(len(strings))]
            )
            * signs[:, None]
        )

        def loss(weights: np.ndarray) -> float:
            return (
                weights @ weights
                + sample_weights @ np.maximum(1 - signed_features @ weights, 0) ** 2
            )

        weights = np.zeros(signed_features.shape[1])
        for _ in range(50):
            is_support = signed_features @ weights < 1
            weighted_support = (
                signed_features[is_support].T * sample_weights[is_support]
            )
            step = (
                np.linalg.solve(
                    np.eye(len(weights))
                    + weighted_support @ signed_features[is_support],
                    weighted_support.sum(axis=1),
                )
                - weights
            )
            next_weights = min(
                (weights + step / 2**halvings for halvings in range(6)), key=loss
            )
            if loss(next_weights) > loss(weights) * (1 - 1e-5):
                break
            weights = next_weights

        bucket_weights = self._vectors[:-1] @ (self._whitening @ weights[:-1]).astype(
            np.float32
        )
        return KernelMachine.of_buckets(
            self._buckets, bucket_weights, float(weights[-1])
        )


def word_subsequences(sentences: pa.Array) -> Subsequences:
    """Yield hashed word subsequence features. Each sentence must contain at least one word."""
    words = split_words(sentences)
    patterns = list(_hash_word_subsequences(words.hashes()))
    for length in np.unique(words.counts).tolist():
        rows = np.flatnonzero(words.counts == length)
        positions = [
            words.offsets[rows, None] + np.arange(length - max_offset)
            for max_offset, _, _ in patterns
        ]
        values = [
            np.full(pos.shape, weight, np.float32)
            for pos, (_, weight, _) in zip(positions, patterns)
        ]
        yield rows, np.hstack(
            [buckets[pos] for pos, (_, _, buckets) in zip(positions, patterns)]
        ), np.hstack(values)


def _hash_word_subsequences(
    hashes: np.ndarray,
) -> Iterator[tuple[int, float, np.ndarray]]:
    """Yield each pattern's maximum offset, its weight, and the bucket of the subsequence starting at each word."""
    for pattern in WORD_PATTERNS:
        count = max(len(hashes) - pattern[-1], 0)
        mixed = sum(
            hashes[offset : offset + count] * np.uint64(2 * i + 1)
            for i, offset in enumerate(pattern)
        )
        buckets = (mixed >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        yield pattern[-1], DECAY_PER_GAP ** (pattern[-1] + 1 - len(pattern)), buckets


def letter_subsequences(strings: pa.Array) -> Subsequences:
    """Yield hashed three-character subsequence features with L2-normalised weights. Strings must be non-empty."""
    code_points, offsets = to_code_points(strings)
    lengths = np.diff(offsets)
    for length in np.unique(lengths).tolist():
        positions, gaps = _enumerate_triples(length)
        same_length = np.flatnonzero(lengths == length)
        for rows in np.array_split(
            same_length, -(-len(same_length) * len(gaps) // _MAX_BATCH_ENTRIES)
        ):
            chars = code_points[offsets[rows, None] + np.arange(length)]
            hashes = np.zeros((len(rows), len(gaps)), np.uint32)
            for pos, multiplier in zip(
                positions, np.uint32([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35])
            ):
                mixed = chars * multiplier
                hashes += ((mixed ^ (mixed >> 15)) * multiplier).take(pos, axis=1)
            packed = (hashes >> (32 - BUCKET_BITS)) << 3 | gaps
            packed.sort(axis=1)
            buckets = (packed >> 3).astype(np.intp)
            values = _WEIGHT_BY_GAPS.take(packed & 7)
            yield rows, buckets, values / _compute_row_norms(buckets, values)[:, None]


def _compute_row_norms(buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Compute each row's L2 norm after summing values by bucket. Equal buckets must be adjacent within a row."""
    is_run_start = np.ones(buckets.shape, bool)
    is_run_start[:, 1:] = buckets[:, 1:] != buckets[:, :-1]
    run_ids = np.cumsum(is_run_start, axis=None).reshape(is_run_start.shape)
    totals = np.bincount(run_ids.ravel(), values.ravel())
    return np.sqrt(np.add.reduceat(totals * totals, run_ids[:, 0])).astype(np.float32)


@cache
def _enumerate_triples(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position triples with at most ``MAX_GAPS`` gaps for a string of this length, and their gap counts."""
    positions = np.array(
        [
            triple
            for triple in combinations(range(length), 3)
            if triple[2] - triple[0] - 2 <= MAX_GAPS
        ]
    ).T
    return positions, (positions[2] - positions[0] - 2).astype(np.uint32)
