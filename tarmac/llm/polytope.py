"""Multiprobe cross-polytope hashing (Andoni et al., "Practical and optimal LSH", 2015).

Each vector is pseudo-randomly rotated by three rounds of sign flips and fast Hadamard transforms,
then hashed to the nearest cross-polytope vertex: the index and sign of its largest-magnitude
coordinate. A table's hash code concatenates several such hashes. In addition to its primary
bucket, a vector probes the buckets corresponding to its next largest coordinates.
"""

from dataclasses import dataclass
from math import ceil, log, sqrt

import numpy as np

ROTATION_ROUNDS = 3
MIN_WIDTH = 16
BUCKETS_PER_VECTOR = 16
CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH tables defined by ``signs``, an array of shape (tables, hashes, rounds, width)."""

    signs: np.ndarray
    probes: int

    @classmethod
    def tuned(
        cls,
        dimension: int,
        num_vectors: int,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Build tables sized for ``num_vectors`` that achieve ``recall`` at similarity ``cosine``.

        The per-table collision probability is estimated from random pairs at exactly that angle.
        """
        rng = np.random.default_rng(seed)
        width = max(1 << (dimension - 1).bit_length(), MIN_WIDTH)
        num_hashes = ceil(log(BUCKETS_PER_VECTOR * num_vectors, 2 * width))

        def build_hasher(num_tables: int) -> "CrossPolytopeHash":
            signs = rng.choice(
                np.float32([-1, 1]), (num_tables, num_hashes, ROTATION_ROUNDS, width)
            )
            return cls(signs, min(probes, width))

        anchors, noise = rng.standard_normal((2, CALIBRATION_PAIRS, width))
        anchors = normalise_vectors(anchors)
        orthogonal = normalise_vectors(
            noise - (noise * anchors).sum(axis=1, keepdims=True) * anchors
        )
        neighbours = cosine * anchors + sqrt(1 - cosine**2) * orthogonal
        trial_hasher = build_hasher(1)
        codes_a = trial_hasher.codes(anchors)[:, 0]
        codes_b = trial_hasher.codes(neighbours)[:, 0]
        num_collisions = (
            ((codes_a == codes_b[:, :1]) | (codes_b == codes_a[:, :1]))
            .any(axis=1)
            .sum()
        )
        collision_prob = (num_collisions + 1) / (CALIBRATION_PAIRS + 2)
        return build_hasher(ceil(log(1 - recall) / log(1 - collision_prob)))

    @property
    def width(self) -> int:
        """The dimension to which vectors are zero-padded."""
        return self.signs.shape[-1]

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket codes to probe for each unit vector and table, primary bucket first."""
        columns = np.ascontiguousarray(vectors.T, np.float32)
        return np.stack(
            [self._table_codes(columns, table_signs) for table_signs in self.signs],
            axis=1,
        )

    def _table_codes(self, columns: np.ndarray, table_signs: np.ndarray) -> np.ndarray:
        num_vectors = columns.shape[1]
        codes, costs = np.zeros((num_vectors, 1), np.int64), np.zeros(
            (num_vectors, 1), np.float32
        )
        for rotation in table_signs:
            vertices, gaps = self._nearest_vertices(
                _rotate_columns(columns, rotation).T
            )
            codes = (codes[:, :, None] * (2 * self.width) + vertices[:, None]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + np.square(gaps)[:, None]).reshape(
                num_vectors, -1
            )
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes, costs = (
                np.take_along_axis(v, best_indices, axis=1) for v in (codes, costs)
            )
        return codes

    def _nearest_vertices(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest vertices and their magnitude gaps to its largest coordinate."""
        axes = np.argsort(-np.abs(points), axis=1, kind="stable")[:, : self.probes]
        values = np.take_along_axis(points, axes, axis=1)
        return 2 * axes + (values < 0), np.abs(values[:, :1]) - np.abs(values)


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rotate_columns(columns: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Apply sign flips and a fast Hadamard transform to each column, once per round."""
    width, num_vectors = columns.shape
    for signs in rotation:
        columns = columns * signs[:, None]
        for level in range(width.bit_length() - 1):
            halves = columns.reshape(-1, 2, num_vectors << level)
            difference = halves[:, 0] - halves[:, 1]
            halves[:, 0] += halves[:, 1]
            halves[:, 1] = difference
    return columns
