"""Count the frequent prefixes of suffixes with multikey three-way quicksort.

See Bentley and Sedgewick, "Fast algorithms for sorting and searching strings", 1997. A range of
suffix pointers is partitioned on one word into those less than, equal to and greater than a pivot.
The equal partition shares one more word, and its size is that prefix's count. Partitions too small
to hold a frequent prefix are pruned. Each step is vectorised over all ranges, so there is no recursion.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from blotter.llm.batches import sizes_to_offsets


@dataclass(frozen=True)
class Suffixes:
    """Sequences of word ids, concatenated in `tokens`, with their occurrence counts in `copies`.

    The first `shared` words of a suffix are also a prefix of suffixes sorted elsewhere. The local count
    of such a prefix is partial, so it is emitted regardless of the minimum count.
    """

    tokens: np.ndarray
    lengths: np.ndarray
    copies: np.ndarray
    shared: np.ndarray

    @cached_property
    def pointers(self) -> np.ndarray:
        """The start offset of each suffix in `tokens`."""
        return sizes_to_offsets(self.lengths)[:-1]


def find_frequent_prefixes(
    suffixes: Suffixes, group_sizes: np.ndarray, min_count: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each prefix length from 0, yield a representative suffix index and a count per frequent prefix.

    The suffixes form consecutive groups of `group_sizes`, which are counted independently.
    """
    ranges = _Ranges(np.arange(len(suffixes.lengths)), group_sizes)
    depth = 0
    rng = np.random.default_rng(0)
    while len(ranges.sizes):
        yield ranges.members[ranges.starts], ranges.sums(
            suffixes.copies[ranges.members]
        )
        weights = np.where(suffixes.shared > depth, min_count, suffixes.copies)
        keys = suffixes.tokens.take(suffixes.pointers + depth, mode="clip")
        unsorted = ranges.part(
            suffixes.lengths[ranges.members] > depth, weights[ranges.members], min_count
        )
        equal_partitions = []
        while len(unsorted.sizes):
            member_keys, member_weights = (
                keys[unsorted.members],
                weights[unsorted.members],
            )
            pivots = np.repeat(
                member_keys[unsorted.starts + rng.integers(unsorted.sizes)],
                unsorted.sizes,
            )
            less, equal, greater = (
                unsorted.part(mask, member_weights, min_count)
                for mask in (
                    member_keys < pivots,
                    member_keys == pivots,
                    member_keys > pivots,
                )
            )
            equal_partitions.append(equal)
            unsorted = _Ranges.joined([less, greater])
        ranges = _Ranges.joined([*equal_partitions, unsorted])
        depth = depth + 1


@dataclass(frozen=True)
class _Ranges:
    """Suffix indices grouped into consecutive, non-empty ranges of the given sizes."""

    members: np.ndarray
    sizes: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence[_Ranges]) -> _Ranges:
        return cls(
            np.concatenate([part.members for part in parts]),
            np.concatenate([part.sizes for part in parts]),
        )

    @cached_property
    def starts(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)[:-1]

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts, dtype=np.int64)

    def part(self, mask: np.ndarray, weights: np.ndarray, min_weight: int) -> _Ranges:
        """Filter each range by `mask`, dropping ranges whose remaining total weight is below `min_weight`."""
        meets_min_weight = self.sums(weights * mask) >= min_weight
        selected = np.flatnonzero(mask & np.repeat(meets_min_weight, self.sizes))
        starts = np.searchsorted(selected, self.starts[meets_min_weight])
        return _Ranges(self.members[selected], np.diff(starts, append=len(selected)))
