"""Inverted multi-index (Babenko and Lempitsky, CVPR 2012) for unit vectors.

Each half of a vector is quantized with its own codebook. Two codebooks of k centroids form a grid
of k * k cells, and finding the nearest cells takes only 2 * k distance computations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 12
BLOCK_ROWS = 1_024
MIN_ROWS_PER_CENTROID = 16
TRIAL_ROWS = 2_048


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the two vector halves, with one centroid per row."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, n_centroids: int) -> "MultiIndex":
        """Run k-means on each half of the vectors, reducing ``n_centroids`` for small samples."""
        rng, n_centroids = np.random.default_rng(0), min(
            n_centroids, -(-len(unit_vectors) // MIN_ROWS_PER_CENTROID)
        )
        halves = np.array_split(unit_vectors, 2, axis=1)
        return cls(*(_fit_kmeans(half, n_centroids, rng) for half in halves))

    def traverse(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's nearest cell, then its second nearest, and so on for all cells.

        This is a vectorized multi-sequence algorithm. With both codebooks sorted by distance, the
        next cell is the nearest among the first unvisited cells of the grid rows.
        """
        halves = np.array_split(self._folded(unit_vectors), 2, axis=1)
        row_distances, column_distances = (
            _centroid_distances(*pair)
            for pair in zip(halves, (self.first, self.second))
        )
        row_codes, column_codes = (
            np.argsort(d, axis=1, kind="stable")
            for d in (row_distances, column_distances)
        )
        row_distances = np.sort(row_distances, axis=1)
        column_distances = np.pad(
            np.sort(column_distances, axis=1), ((0, 0), (0, 1)), constant_values=np.inf
        )
        vector_indices = np.arange(len(unit_vectors))
        next_column = np.zeros(row_distances.shape, np.int32)
        frontier = row_distances + column_distances[:, :1]
        for step in range(len(self.first) * len(self.second)):
            row = frontier[:, : step + 1].argmin(axis=1)
            column = next_column[vector_indices, row]
            yield row_codes[vector_indices, row] * len(self.second) + column_codes[
                vector_indices, column
            ]
            next_column[vector_indices, row] += 1
            frontier[vector_indices, row] = (
                row_distances[vector_indices, row]
                + column_distances[vector_indices, column + 1]
            )

    def probes_for(
        self, unit_vectors: np.ndarray, min_cosine: float, target_recall: float
    ) -> int:
        """Estimate the number of cells each vector must probe to reach ``target_recall``.

        To simulate the worst case, sample vectors are rotated by the largest angle that still
        matches, along directions in which the sample varies. A pair is found when either vector
        probes the other's nearest cell.
        """
        if unit_vectors.shape[1] < 2:
            return 1
        rng = np.random.default_rng(0)
        unit_vectors = unit_vectors[:TRIAL_ROWS]
        noise = rng.permutation(unit_vectors) - rng.permutation(unit_vectors)
        noise += 1e-6 * rng.standard_normal(unit_vectors.shape)
        orthogonal = normalize_rows(
            noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
        )
        rotated = min_cosine * unit_vectors + np.sqrt(1 - min_cosine**2) * orthogonal
        nearest_cells = None
        is_found = np.zeros(len(unit_vectors), bool)
        n_probes = 0
        for cells in zip(self.traverse(unit_vectors), self.traverse(rotated)):
            nearest_cells = nearest_cells or cells
            n_probes = n_probes + 1
            is_found |= (cells[0] == nearest_cells[1]) | (cells[1] == nearest_cells[0])
            if is_found.mean() >= target_recall:
                break
        return n_probes

    def _folded(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Resize vectors to the index dimension by zero-padding and summing slices of that size."""
        index_dim = self.first.shape[1] + self.second.shape[1]
        padded = np.pad(unit_vectors, ((0, 0), (0, -unit_vectors.shape[1] % index_dim)))
        return padded.reshape(len(unit_vectors), -1, index_dim).sum(axis=1)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row's largest magnitude to about 1.

    This prevents overflow when squaring. Scaling by a power of two loses no precision.
    """
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows must be non-zero."""
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, omitting each point's constant squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(
    points: np.ndarray, n_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_centroids, replace=False)]
    blocks = np.array_split(points, -(-len(points) // BLOCK_ROWS))
    for _ in range(KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [_centroid_distances(block, centroids).argmin(axis=1) for block in blocks]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=n_centroids)[:, None]
        np.add.at(sums, assignments, points)
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
