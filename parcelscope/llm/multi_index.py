"""Inverted multi-index (Babenko and Lempitsky, 2012): a grid over two half-vector codebooks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

KMEANS_STEPS = 12
_BATCH_ROWS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Index whose cell `i * size + j` is centred on codewords `first[i]` and `second[j]`."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int, seed: int = 0) -> MultiIndex:
        """Train a k-means codebook of `size` codewords on each half of the sampled unit vectors."""
        rng = np.random.default_rng(seed)
        return cls(
            *(_kmeans(half, size, rng) for half in np.array_split(sample, 2, axis=1))
        )

    @property
    def size(self) -> int:
        """The number of codewords in each codebook."""
        return len(self.first)

    @property
    def width(self) -> int:
        """The number of vector dimensions covered by the index."""
        return self.first.shape[1] + self.second.shape[1]

    def detours(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, per half, each codeword's excess squared distance over the nearest codeword."""
        halves = zip(np.array_split(vectors, 2, axis=1), (self.first, self.second))
        distances = [_relative_distances(half, codebook) for half, codebook in halves]
        return [dist - dist.min(axis=1, keepdims=True) for dist in distances]

    def traverse(
        self, vectors: np.ndarray, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe each vector's cells, nearest first, up to an excess squared distance of `reach`.

        This is a vectorized multi-sequence algorithm. Each codeword of the first codebook keeps a
        cursor at the nearest codeword of the second not yet paired with it, and each step takes
        the nearest such pair. Returns row indices and cell ids, with the nearest cells first.
        """
        excess = self.detours(vectors)
        first_order, second_order = (
            np.argsort(dist, axis=1, kind="stable") for dist in excess
        )
        first_dist, second_dist = (np.sort(dist, axis=1) for dist in excess)
        second_dist = np.pad(second_dist, ((0, 0), (0, 1)), constant_values=np.inf)
        cursors = np.zeros(first_dist.shape, np.intp)
        rows = np.arange(len(vectors))
        probe_rows = []
        cells = []
        while len(rows):
            n_open = len(cells) + 1
            frontier = (
                first_dist[rows, :n_open]
                + second_dist[rows[:, None], cursors[rows, :n_open]]
            )
            in_range = frontier.min(axis=1) <= reach
            rows = rows[in_range]
            i = frontier.argmin(axis=1)[in_range]
            probe_rows.append(rows)
            cells.append(
                first_order[rows, i] * self.size + second_order[rows, cursors[rows, i]]
            )
            cursors[rows, i] += 1
        return np.concatenate(probe_rows), np.concatenate(cells)

    def reach_needed(
        self, left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]
    ) -> np.ndarray:
        """Return, per pair, the `reach` the row in the lower cell needs to probe the other's cell."""
        (a1, a2), (b1, b2), (a, b) = self.detours(left), self.detours(right), pairs
        a_cell = a1.argmin(axis=1)[a], a2.argmin(axis=1)[a]
        b_cell = b1.argmin(axis=1)[b], b2.argmin(axis=1)[b]
        return np.where(
            a_cell[0] * self.size + a_cell[1] < b_cell[0] * self.size + b_cell[1],
            a1[a, b_cell[0]] + a2[a, b_cell[1]],
            b1[b, a_cell[0]] + b2[b, a_cell[1]],
        )


def scale_vectors(vectors: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return non-zero vectors truncated or zero-padded to `width`, and their untruncated norms.

    Each is first scaled by a power of two, which is exact and avoids overflow or underflow when
    squaring.
    """
    flat = vectors.flatten().to_numpy()
    rows = pc.list_parent_indices(vectors).to_numpy()
    starts = np.searchsorted(rows, np.arange(len(vectors)))
    flat = np.ldexp(flat, -np.frexp(np.maximum.reduceat(np.abs(flat), starts))[1][rows])
    columns = np.arange(len(flat)) - starts[rows]
    matrix = np.zeros((len(vectors), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = flat[in_bounds]
    return matrix, np.sqrt(np.add.reduceat(flat * flat, starts))


def normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize non-zero vectors, then truncate or zero-pad them to `width`."""
    matrix, norms = scale_vectors(vectors, width)
    return matrix / norms[:, None]


def sample_neighbours_at_cosine(
    vectors: np.ndarray, cosine: float, seed: int = 0
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly this cosine similarity."""
    orthogonal = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def _relative_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    batches = np.array_split(points, -(-len(points) // _BATCH_ROWS))
    for _ in range(KMEANS_STEPS):
        labels = np.concatenate(
            [_relative_distances(x, centroids).argmin(axis=1) for x in batches]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(labels, minlength=n_clusters)
        np.add.at(sums, labels, points)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
