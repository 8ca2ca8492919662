"""A blocked Bloom filter built from column expressions, and an exact join that uses it as a pre-filter.

A key sets one bit in each of the eight words of one 512-bit block, so a probe is a single lookup
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

from __future__ import annotations

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import fits_broadcast, lookup_join, salted_join
from blotter.sources.scratch import materialise

BITS_PER_KEY = 12
MAX_FILTER_BYTES = 64 * 2**20

_WORD_INDICES = range(8)
_BLOCK_BYTES = 8 * len(_WORD_INDICES)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter of `size` blocks, stored sparsely as one row per non-empty block."""

    blocks: DataFrame
    size: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        bits_per_key: float = BITS_PER_KEY,
        max_bytes: int = MAX_FILTER_BYTES,
    ) -> BlockedBloomFilter:
        """Build a filter from the keys of `df`. At the `max_bytes` cap, more keys raise the false positive rate."""
        filter_bytes = min(df.count() * bits_per_key / 8, max_bytes)
        num_blocks = max(1, math.floor(filter_bytes / _BLOCK_BYTES))
        words = F.array(
            *[F.bit_or(_bit_for_word(key, word)) for word in _WORD_INDICES]
        ).alias("words")
        return cls(
            materialise(
                df.groupBy(_block_index(key, num_blocks).alias("block")).agg(words)
            ),
            num_blocks,
        )

    def possible_hits(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key passes the filter, including false positives. Does not shuffle `df`."""
        blocks = F.broadcast(self.blocks)
        bit_checks = [
            blocks["words"][word].bitwiseAND(_bit_for_word(df[key], word)) != 0
            for word in _WORD_INDICES
        ]
        in_block = blocks["block"] == _block_index(df[key], self.size)
        return df.join(blocks, reduce(operator.and_, bit_checks, in_block), "left_semi")


def bloom_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Inner join a large DataFrame to a stored lookup table that few of its rows match.

    A Bloom filter prunes `df` before the hash join, which removes the false positives. If the lookup
    table is too large to broadcast, a shuffle join with salted hot keys is used instead.
    """
    candidates = BlockedBloomFilter.build(
        lookup_df, key, max_bytes=max_filter_bytes
    ).possible_hits(df, key)
    if fits_broadcast(lookup_df):
        return lookup_join(candidates, lookup_df, [key], "inner")
    return salted_join(
        materialise(candidates), lookup_df.hint("shuffle_hash"), [key], "inner"
    )


def _block_index(key: Column | str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), num_blocks)


def _bit_for_word(key: Column | str, word_index: int) -> Column:
    """Return the key's single-bit mask for one word, selected by six bits of a second hash."""
    bit_index = (
        F.shiftright(F.xxhash64(key, F.lit(1)), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
