"""Multiprobe cross-polytope locality-sensitive hashing (LSH) with fast Hadamard rotations.

See Andoni et al., "Practical and Optimal LSH for Angular Distance".
"""

import math
from dataclasses import dataclass, replace

import numpy as np

MIN_WIDTH = 64
_ROTATION_STEPS = 3
_CODE_BITS = 52
_TRIAL_PAIRS = 2000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    width, n_columns = columns.shape
    for stage in range(width.bit_length() - 1):
        halves = columns.reshape(2**stage, 2, -1)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(width, n_columns) / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multi-table LSH whose bucket IDs encode the nearest signed axis under each of ``n_hashes`` rotations."""

    width: int
    n_hashes: int
    n_probes: int
    n_tables: int
    seed: int = 0

    @classmethod
    def tuned(
        cls,
        width: int,
        n_vectors: int,
        bucket_size: int,
        threshold: float,
        recall: float,
    ) -> "CrossPolytopeHash":
        """Choose ``n_hashes`` to keep the mean bucket within ``bucket_size``, and ``n_tables`` to reach ``recall``.

        The per-table collision probability is estimated from random pairs whose cosine similarity
        equals ``threshold``.
        """
        max_hashes = _CODE_BITS // width.bit_length()
        valid_hash_counts = (
            k
            for k in range(1, max_hashes)
            if 2 * k * n_vectors <= bucket_size * (2 * width) ** k
        )
        n_hashes = next(valid_hash_counts, max_hashes)
        single_table_lsh = cls(width, n_hashes, n_probes=2 * n_hashes, n_tables=1)
        left_buckets, right_buckets = (
            single_table_lsh.buckets(vectors)
            for vectors in _random_pairs(width, threshold)
        )
        n_collisions = (
            (left_buckets[:, :, None] == right_buckets[:, None, :])
            .any(axis=(1, 2))
            .sum()
        )
        miss_probability = 1 - max(n_collisions, 1) / (_TRIAL_PAIRS + 1)
        return replace(
            single_table_lsh,
            n_tables=math.ceil(math.log(1 - recall) / math.log(miss_probability)),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's ``n_probes`` most likely buckets per table, with IDs unique across tables."""
        padded = np.zeros((self.width, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        return np.hstack(
            [
                (table_index << _CODE_BITS) + self._probes(padded, table_index)
                for table_index in range(self.n_tables)
            ]
        )

    def _probes(self, columns: np.ndarray, table_index: int) -> np.ndarray:
        """Return each vector's ``n_probes`` lowest-cost bucket codes for one table.

        The cost is the sum of squared gaps between the largest and the probed absolute coordinates.
        """
        n_vectors = columns.shape[1]
        codes = np.zeros((n_vectors, 1), np.int64)
        costs = np.zeros((n_vectors, 1))
        for hash_index in range(self.n_hashes):
            rotated = self._rotate(columns, table_index, hash_index).T
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[
                :, : self.n_probes
            ]
            projections = np.take_along_axis(rotated, axes, axis=1)
            vertices = 2 * axes + (projections < 0)
            gaps = np.abs(projections[:, :1]) - np.abs(projections)
            codes = (codes[:, :, None] * 2 * self.width + vertices[:, None, :]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(n_vectors, -1)
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            codes = np.take_along_axis(codes, best_indices, axis=1)
            costs = np.take_along_axis(costs, best_indices, axis=1)
        return codes

    def _rotate(
        self, columns: np.ndarray, table_index: int, hash_index: int
    ) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table_index, hash_index])
        for signs in rng.choice(np.float32([-1, 1]), (_ROTATION_STEPS, self.width, 1)):
            columns = hadamard_transform(columns * signs)
        return columns


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _random_pairs(width: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    base, other = map(
        unit_rows, np.random.default_rng(0).normal(size=(2, _TRIAL_PAIRS, width))
    )
    orthogonal = unit_rows(other - base * (base * other).sum(axis=1, keepdims=True))
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal
