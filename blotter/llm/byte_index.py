"""Hamming distance search over 64-bit fingerprints, using an inverted index on (position, byte) terms.

Two fingerprints within Hamming distance k match in at least 8 - k byte positions. Candidate pairs are
generated from each term's posting list and counted. Those with at least 8 - k matches are then verified
by their exact Hamming distance.

There are only 2,048 possible terms, so each posting list of a global index would hold about 1/256 of
the corpus. The index is therefore sharded. The positions are split into k + 2 groups, of which a close
pair matches on at least two, and a shard holds the fingerprints that match on a given two. A
fingerprint's shards (six for k = 2) do not depend on the corpus size, and there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import bounded_slices, run_ids_and_positions, release_memory
from blotter.operators.joins import lookup_join
from blotter.sources.scratch import materialise

BLOCK_SIZE = 256

_FINGERPRINT_BYTES = 8
_PAIR_BATCH_SIZE = 2**19
_SHARD_KEYS = ["mask", "shard"]


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each node pair (`a`, `b`) whose fingerprints are within `max_distance` bits, exactly once.

    The input holds distinct fingerprints as (`node`, `fingerprint`). Each shard is split into blocks of
    about `block_size`, and each pair of blocks forms a tile that any task can index. Tasks emit only
    verified pairs, so large clusters of near-duplicates do not cause a shuffle of candidate pairs.
    """
    masks = shard_masks(max_distance)
    entries = assign_to_shards(fingerprints, max_distance)
    shard_sizes = entries.groupBy(*_SHARD_KEYS).count().filter("count > 1")
    block_counts = materialise(
        shard_sizes.select(
            *_SHARD_KEYS, F.ceil(F.col("count") / block_size).alias("blocks")
        )
    )
    replicated = lookup_join(entries, block_counts, _SHARD_KEYS, "inner").selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS facing",
    )
    member = F.expr(
        "struct(bigint(node) AS node, fingerprint, mask, tinyint(sign(block - facing)) AS side)"
    )
    tiles = replicated.groupBy(
        *_SHARD_KEYS, F.least("block", "facing"), F.greatest("block", "facing")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in (batch["members"] for batch in batches):
            tile_sizes = members.value_lengths().to_numpy().astype(np.int64)
            for tile_slice in bounded_slices(tile_sizes**2, _PAIR_BATCH_SIZE):
                yield _find_pairs_in_tiles(members[tile_slice], masks, max_distance)
        release_memory()

    return (
        tiles.agg(F.collect_list(member).alias("members"))
        .select("members")
        .mapInArrow(search, "a long, b long")
    )


def assign_to_shards(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and `mask` from `shard_masks`, with the masked fingerprint as `shard`."""
    masks = F.lit(shard_masks(max_distance).tolist()).cast("array<long>")
    exploded = fingerprints.select(
        "node", "fingerprint", F.explode(masks).alias("mask")
    )
    return exploded.withColumn("shard", F.col("fingerprint").bitwiseAND(F.col("mask")))


def shard_masks(max_distance: int) -> np.ndarray:
    """Return byte-aligned masks such that every close pair matches under at least one.

    Each mask leaves k + 2 bytes or more to index.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError("max_distance must be from 0 to 7")
    groups = np.array_split(np.arange(_FINGERPRINT_BYTES), max_distance + 2)
    subsets = [
        np.concatenate(pair)[: max(_FINGERPRINT_BYTES - len(groups), 0)]
        for pair in combinations(groups, 2)
    ]
    mask_bytes = np.array(
        [
            255 * np.isin(np.arange(_FINGERPRINT_BYTES), positions)
            for positions in subsets
        ],
        np.uint8,
    )
    return np.unique(mask_bytes.view("<i8"))


def count_shared_positions(
    values: np.ndarray, is_indexed: np.ndarray, tile_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Index the bytes of each tile. Return the row pairs that share a posting list, and how many lists they share."""
    rows, positions = np.nonzero(is_indexed)
    terms = (tile_ids[rows] * _FINGERPRINT_BYTES + positions) * 256 + values[
        rows, positions
    ]
    order = np.argsort(terms, kind="stable")
    terms, postings = terms[order], rows[order]
    left, gap = run_ids_and_positions(
        np.searchsorted(terms, terms, side="right") - np.arange(len(terms)) - 1
    )
    pairs, counts = np.unique(
        postings[left] * len(values) + postings[left + gap + 1], return_counts=True
    )
    return *np.divmod(pairs, len(values)), counts


def _find_pairs_in_tiles(
    tiles: pa.Array, masks: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    nodes, fingerprints, row_masks, sides = (
        column.to_numpy() for column in tiles.flatten().flatten()
    )
    in_shard_key = _as_bytes(row_masks) > 0
    tile_ids, _ = run_ids_and_positions(tiles.value_lengths().to_numpy())
    left, right, match_counts = count_shared_positions(
        _as_bytes(fingerprints), ~in_shard_key, tile_ids
    )

    has_enough_matches = (
        in_shard_key.sum(axis=1)[left] + match_counts
        >= _FINGERPRINT_BYTES - max_distance
    )
    is_candidate = has_enough_matches & (sides[left] == -sides[right])
    left = left[is_candidate]
    right = right[is_candidate]

    diff_bits = fingerprints[left] ^ fingerprints[right]
    is_close = np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance
    # A pair can appear in several shards. Emit it only from the first to avoid duplicates.
    is_first_shared_shard = (
        masks[(diff_bits[:, None] & masks == 0).argmax(axis=1)] == row_masks[left]
    )
    return pa.record_batch({"a": nodes[left], "b": nodes[right]}).filter(
        is_close & is_first_shared_shard
    )


def _as_bytes(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8").view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
