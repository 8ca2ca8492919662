"""Skew-aware partitioning of suffixes by prefix, into routes small enough for one task to sort.

A suffix is routed by the hash of its first word. If that prefix is hot, it is routed by its first
two words, and so on. If all of its prefixes are hot, its hash is salted with the input partition id.
This spreads a frequent word, bigram, line or passage over all routes; its partial counts are then summed.

The choice of hot prefixes affects only load balancing, never the counts.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from blotter.llm.crc import crc32

# A prefix is hot if it would fill this share of a route. Planning samples it about _SAMPLES_PER_HOT_PREFIX times.
HOT_PREFIX_SHARE = 1 / 8
_SAMPLES_PER_HOT_PREFIX = 32
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Passage:
    """A sequence of words in one language, with the length in words of the suffix starting at each position."""

    lang: str
    words: pa.Array
    lengths: np.ndarray

    def empty_prefixes(self, count: int) -> np.ndarray:
        """Return `count` initial prefix hashes, seeded with the language."""
        return np.full(count, zlib.crc32(self.lang.encode()) << 32, np.uint64)

    def extended(self, hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the prefix hashes after appending the words at `positions`."""
        return (
            (hashes ^ (hashes >> 29)) + crc32(self.words.take(positions))
        ) * np.uint64(_HASH_MULTIPLIER)

    def sightings(self, route_size: int, rng: np.random.Generator) -> pa.RecordBatch:
        """Estimate the number of `suffixes` per `prefix` by sampling. The null prefix holds the exact total."""
        interval = math.ceil(route_size * HOT_PREFIX_SHARE / _SAMPLES_PER_HOT_PREFIX)
        starts = rng.integers(
            len(self.words), size=rng.binomial(len(self.words), 1 / interval)
        )
        hashes = self.empty_prefixes(len(starts))
        samples = [pa.nulls(1, pa.int64())]
        for depth in range(self.lengths.max()):
            has_next_word = self.lengths[starts] > depth
            starts = starts[has_next_word]
            hashes = self.extended(hashes[has_next_word], starts + depth)
            samples.append(pa.array(_bit_indices(hashes)))
        prefixes = pa.concat_arrays(samples)
        return pa.record_batch(
            {
                "prefix": prefixes,
                "suffixes": [len(self.words)] + [interval] * (len(prefixes) - 1),
            }
        )


@dataclass(frozen=True)
class Routing:
    """A partitioning plan: the number of `routes` and a bitmap (`crowded`) with a bit set for each hot prefix."""

    routes: int
    crowded: np.ndarray

    def assign(
        self, passage: Passage, starts: np.ndarray, partition_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each suffix at `starts`, return its routing hash and the prefix length shared with other routes."""
        lengths = passage.lengths[starts]
        hashes = passage.empty_prefixes(len(starts))
        shared_lengths = np.zeros(len(starts), np.uint8)
        pending = np.arange(len(starts))
        while len(pending):
            hashes[pending] = passage.extended(
                hashes[pending], starts[pending] + shared_lengths[pending]
            )
            pending = pending[self._is_crowded(hashes[pending])]
            shared_lengths[pending] += 1
            pending = pending[shared_lengths[pending] < lengths[pending]]
        hashes[shared_lengths == lengths] += np.uint64(
            partition_id * _HASH_MULTIPLIER % 2**64
        )
        return hashes, shared_lengths

    def route_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map routing hashes to routes by splitting the hash space into equal ranges."""
        return ((hashes >> 32) * np.uint64(self.routes) >> 32).astype(np.int64)

    def _is_crowded(self, hashes: np.ndarray) -> np.ndarray:
        word_index, bit_offset = np.divmod(_bit_indices(hashes), 64)
        return (self.crowded[word_index % len(self.crowded)] >> bit_offset) & 1 == 1


def _bit_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 16).astype(np.int64)
