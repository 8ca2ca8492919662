"""Cross-polytope hashing with multiprobe (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

A vector is randomly rotated, then hashed to the axis and sign of its largest coordinate: the nearest
vertex of a cross-polytope. Three rounds of sign flips and fast Hadamard transforms approximate the
rotation. A bucket id combines the vertices of several polytopes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Dimensions per polytope. Shorter vectors are zero-padded; one rotation of a longer vector spans several polytopes.
_NUM_AXES = 64
_ROTATION_ROUNDS = 3
_MAX_POLYTOPES = 9
_TRIAL_PAIRS = 1000


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with `tables` independent hash tables. In each, a vector has one home bucket and queries `probes` buckets."""

    polytopes: int
    tables: int
    probes: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, num_vectors: int, min_cosine: float, recall: float, probes: int = 6
    ) -> CrossPolytopeHash:
        """Return a hash tuned to reach `recall` for pairs at exactly `min_cosine`, and higher for closer pairs.

        The bucket count is chosen so that most probes among `num_vectors` unrelated vectors find nothing.
        Per-table recall is estimated on random pairs, which the random rotation makes representative.
        """
        if not (0 < min_cosine <= 1 and 0 < recall < 1):
            raise ValueError("min_cosine and recall must lie between 0 and 1")
        polytopes = min(
            math.ceil(math.log(16 * max(num_vectors, 1), 2 * _NUM_AXES)), _MAX_POLYTOPES
        )
        trial = cls(polytopes, 8, probes)
        base, noise = l2_normalise(
            np.random.default_rng(0).normal(size=(2, _TRIAL_PAIRS, _NUM_AXES))
        )
        orthogonal = l2_normalise(
            noise - base * (base * noise).sum(axis=1, keepdims=True)
        )
        left = trial.buckets(base)
        right = trial.buckets(
            min_cosine * base + math.sqrt(1 - min_cosine**2) * orthogonal
        )
        collisions = (
            probes_home_bucket(left, right) | probes_home_bucket(right, left)
        ).sum()
        miss_rate = 1 - (collisions + 1) / (trial.tables * _TRIAL_PAIRS + 2)
        return replace(trial, tables=math.ceil(math.log(1 - recall, miss_rate)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most likely bucket ids with shape (vectors, tables, probes), home bucket first."""
        rotated = self._rotated(vectors)
        top_axes = np.argsort(-np.abs(rotated), axis=-1)[..., : self.probes]
        values = np.take_along_axis(rotated, top_axes, axis=-1)
        vertices = 2 * top_axes + (values < 0)
        vertex_costs = (np.abs(values[..., :1]) - np.abs(values)) ** 2

        buckets = vertices[:, :, 0]
        costs = vertex_costs[:, :, 0]
        shape = (len(vectors), self.tables, -1)
        for polytope in range(1, self.polytopes):
            buckets = (
                buckets[..., None] * 2 * _NUM_AXES + vertices[:, :, polytope, None]
            ).reshape(shape)
            costs = (costs[..., None] + vertex_costs[:, :, polytope, None]).reshape(
                shape
            )
            top_probes = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            buckets = np.take_along_axis(buckets, top_probes, -1)
            costs = np.take_along_axis(costs, top_probes, -1)
        return buckets

    def _rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Return the pseudo-randomly rotated vectors with shape (vectors, tables, polytopes, axes)."""
        count, dimensions = vectors.shape
        width = max(_NUM_AXES, 1 << (dimensions - 1).bit_length())
        total_axes = self.tables * self.polytopes * _NUM_AXES
        rotated = np.zeros((width, math.ceil(total_axes / width), count), np.float32)
        rotated[:dimensions] = l2_normalise(vectors).T[:, None]
        rng = np.random.default_rng(self.seed)
        for _ in range(_ROTATION_ROUNDS):
            rotated = hadamard_transform(
                rotated * rng.choice(np.float32([-1, 1]), (*rotated.shape[:2], 1))
            )
        return rotated.T.reshape(count, -1)[:, :total_axes].reshape(
            count, self.tables, self.polytopes, _NUM_AXES
        )


def probes_home_bucket(
    query_buckets: np.ndarray, target_buckets: np.ndarray
) -> np.ndarray:
    """Check whether the query's probes, along the last axis, include the target's home bucket."""
    return (query_buckets == target_buckets[..., :1]).any(axis=-1)


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    shape, num_blocks = values.shape, 1
    while num_blocks < shape[0]:
        halves = values.reshape(num_blocks, 2, -1)
        values = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
        num_blocks *= 2
    return values.reshape(shape) / math.sqrt(shape[0])


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale to unit length along the last axis, in double precision and without overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=-1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=-1, keepdims=True)
