"""Executor-side helpers for nearest neighbour search: quantise vectors, bound distances and select cells to probe."""

from dataclasses import dataclass
from math import ceil

import numpy as np

QUERY_BITS = 4
# Shorter vectors are zero-padded before rotation, because quantisation error decreases with code length.
MIN_CODE_BITS = 256

_KMEANS_STEPS = 8
# Relative tolerance on distance bounds, so that floating-point error cannot prune a tie.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser defined by a centroid and a random rotation into a multiple of 64 dimensions."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centroid: np.ndarray, seed: int) -> "Quantiser":
        """Create a quantiser centred on ``centroid``, with a random rotation generated from ``seed``."""
        n_bits = max(64 * ceil(len(centroid) / 64), MIN_CODE_BITS)
        gaussian = np.random.default_rng(seed).standard_normal((n_bits, len(centroid)))
        return cls(centroid, np.linalg.qr(gaussian).Q.T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each residual's packed sign bits, norm, and cosine similarity to its sign vector."""
        directions, norms = self.directions(vectors)
        alignments = np.abs(directions).sum(axis=1) / np.sqrt(directions.shape[1])
        return (
            _pack_bits(directions > 0),
            norms,
            np.where(norms > 0, np.minimum(alignments, 1), 1),
        )

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's rotated, unit-length residual and its distance from the centroid."""
        residuals = (vectors - self.centre) @ self.rotation
        norms = np.linalg.norm(residuals, axis=1)
        return residuals / np.where(norms > 0, norms, 1)[:, None], norms


@dataclass(frozen=True)
class IvfCells:
    """Centroid, radius (distance to the farthest member) and block count of each inverted file (IVF) cell.

    Vectors are assigned to the nearest centroid. Cell ``c`` has block ids ``c``, ``c + len(centres)``, and so on.
    """

    centres: np.ndarray
    reaches: np.ndarray
    blocks: np.ndarray
    rotation: np.ndarray

    def quantiser_of(self, block_id: int) -> Quantiser:
        """Return the quantiser used to encode the block's vectors."""
        return Quantiser(self.centres[block_id % len(self.centres)], self.rotation)

    def route(
        self, query: np.ndarray, max_distance: float, probe_range: range, offset: int
    ) -> np.ndarray:
        """Return the blocks in ``probe_range`` that may contain a vector within ``max_distance`` of the query.

        Blocks are ranked nearest cell first, and ``offset`` rotates their order within a cell. The distance to a
        member is at least the distance to its cell's bounding sphere, and at least the distance to the hyperplane
        midway between its centroid and the query's nearest centroid.
        """
        distances = np.linalg.norm(self.centres - query, axis=1)
        order = np.argsort(distances, kind="stable")
        centroid_gaps = np.linalg.norm(self.centres - self.centres[order[0]], axis=1)
        plane_distances = (distances**2 - distances[order[0]] ** 2) / (
            2 * np.where(centroid_gaps > 0, centroid_gaps, 1)
        )
        in_range = (
            np.maximum(plane_distances, distances - self.reaches)
            - _TOLERANCE * distances
            <= max_distance
        )

        block_ends = np.cumsum(self.blocks[order])
        ranks = np.arange(probe_range.start, min(probe_range.stop, block_ends[-1]))
        cells = order[np.searchsorted(block_ends, ranks, "right")]
        return ((ranks + offset) % self.blocks[cells] * len(order) + cells)[
            in_range[cells]
        ]


def fit_centres(sample: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
    """Fit up to ``n_clusters`` centroids, using k-means++ initialisation so that distant clusters get their own."""
    rng = np.random.default_rng(seed)
    init_indices = [0]
    sq_distances = np.full(len(sample), np.inf)
    while len(init_indices) < n_clusters:
        sq_distances = np.minimum(
            sq_distances, ((sample - sample[init_indices[-1]]) ** 2).sum(axis=1)
        )
        if not sq_distances.any():
            break
        init_indices.append(
            rng.choice(len(sample), p=sq_distances / sq_distances.sum())
        )
    centroids = sample[init_indices]
    for _ in range(_KMEANS_STEPS):
        assignments = find_nearest_centres(sample, centroids)
        centroids = np.array(
            [
                sample[assignments == cell].mean(axis=0)
                for cell in np.unique(assignments)
            ]
        )
    return centroids


def find_nearest_centres(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    origin = centroids.mean(axis=0)
    centred = centroids - origin
    half_sq_norms = (centred**2).sum(axis=1) / 2
    batches = np.array_split(vectors - origin, len(vectors) // 1024 + 1)
    return np.concatenate(
        [(batch @ centred.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def estimate_cosines(
    codes: np.ndarray, alignments: np.ndarray, query_direction: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the inner product of each encoded direction with the query direction, and its standard error."""
    n_bits = len(query_direction)
    min_value = query_direction.min()
    step = np.ptp(query_direction) / (2**QUERY_BITS - 1)
    levels = np.rint((query_direction - min_value) / (step or 1)).astype(np.uint8)
    level_sums = sum(
        np.bitwise_count(codes & _pack_bits(levels >> bit_plane & 1)).sum(
            axis=1, dtype=np.int32
        )
        << bit_plane
        for bit_plane in range(QUERY_BITS)
    )
    binary_dots = step * level_sums + min_value * np.bitwise_count(codes).sum(
        axis=1, dtype=np.int32
    )
    signed_dots = (
        2 * binary_dots - (step * levels.sum() + min_value * n_bits)
    ) / np.sqrt(n_bits)
    return (
        signed_dots / alignments,
        np.sqrt((1 - alignments**2) / (n_bits - 1) + step**2 / 12) / alignments,
    )


def select_knn_candidates(
    sq_distances: np.ndarray, error_margins: np.ndarray, k: int, max_distance: float
) -> np.ndarray:
    """Return a mask of estimates whose lower bound exceeds neither ``max_distance**2`` nor the k-th upper bound."""
    kth_upper = (
        np.partition(sq_distances + error_margins, k - 1)[k - 1]
        if len(sq_distances) >= k
        else np.inf
    )
    return np.isfinite(sq_distances) & (
        sq_distances - error_margins
        <= min(max(kth_upper, 0), max_distance**2) * (1 + _TOLERANCE)
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1).view(np.uint64)
