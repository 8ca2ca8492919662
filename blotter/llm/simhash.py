"""Near-duplicate detection with SimHash (Charikar, "Similarity estimation techniques", 2002).

Fingerprints are deduplicated, `byte_index` finds the pairs within a Hamming distance threshold, and
the connected components of those pairs form the near-duplicate clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import bounded_slices, release_memory
from blotter.llm.byte_index import find_close_pairs
from blotter.llm.documents import pack_documents, unpack_documents
from blotter.llm.text import extract_lowercase_words
from blotter.operators.graph import connected_components
from blotter.operators.joins import lookup_join
from blotter.operators.windows import top_n_per_key
from blotter.sources.scratch import materialise

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BYTE_POSITIONS = range(8)
_HASHES_PER_BATCH = 2**18


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. They are deduplicated
    before pairing, so exact duplicates add no pairs. Null texts and texts without words get fingerprint 0
    and are matched like any other. Duplicate input rows each produce an output row. A row with a null id
    gets a fingerprint, but has no component and adds no edges. Texts are never truncated, and other
    columns are neither read nor returned.
    """
    hashed = materialise(compute_fingerprints(docs, shingle_words))
    nodes = (
        hashed.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("rows"))
    )
    nodes = materialise(nodes)
    components = materialise(
        connected_components(find_close_pairs(nodes, max_distance))
    )

    duplicate_nodes = lookup_join(nodes, components, ["node"]).filter(
        "rows > 1 OR component IS NOT NULL"
    )
    representatives = materialise(
        duplicate_nodes.selectExpr("fingerprint", "coalesce(component, node) AS leader")
    )
    return lookup_join(hashed, representatives, ["fingerprint"]).selectExpr(
        "doc_id", "fingerprint", "IF(leader < doc_id, leader, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row of `docs` with the smallest id in each `near_duplicates` cluster, preserving all columns.

    Rows that share a `doc_id` are treated as one document: at most one is kept, the one whose text
    sorts first. Rows with a null id are always kept.
    """
    grouped = (
        near_duplicates(docs, shingle_words, max_distance).dropna().groupBy("doc_id")
    )
    id_stats = grouped.agg(
        F.expr("every(component_id = doc_id) AS stays"), F.count("*").alias("rows")
    )
    duplicates = materialise(id_stats.filter("NOT stays OR rows > 1"))
    unique = unpack_documents(
        lookup_join(
            pack_documents(docs), duplicates.select("doc_id"), ["doc_id"], "left_anti"
        )
    )
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique
    repeated_docs = lookup_join(
        pack_documents(docs), repeated_ids, ["doc_id"], "left_semi"
    )
    return unique.union(
        unpack_documents(top_n_per_key(repeated_docs, ["doc_id"], ["doc.text"]))
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and SimHash `fingerprint`.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the word shingles.
    A text with fewer than `shingle_words` words is treated as a single shingle.
    """

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ",
                *[F.get("words", start + offset) for offset in range(shingle_words)],
            )
        )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _majority_bits(batch["hashes"]),
                }
            )
        release_memory()

    tokenized = docs.select(
        F.col("doc_id").cast("long"),
        extract_lowercase_words("text", _WORD_PATTERN).alias("words"),
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    hashes = F.when(F.size("words") > 0, F.transform(starts, hash_shingle)).otherwise(
        F.array()
    )
    return tokenized.select("doc_id", hashes.alias("hashes")).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def _majority_bits(hashes: pa.Array) -> pa.Array:
    """Return the bitwise majority of each row's hashes, using byte histograms to count eight bits at once."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    sizes = hashes.value_lengths().to_numpy()
    bit_counts = np.zeros((len(sizes), len(_BYTE_POSITIONS), 8))
    for chunk in bounded_slices(sizes + 256, _HASHES_PER_BATCH):
        hash_bytes = (
            hashes[chunk]
            .flatten()
            .to_numpy()
            .astype("<i8")
            .view(np.uint8)
            .reshape(-1, len(_BYTE_POSITIONS))
        )
        num_rows = chunk.stop - chunk.start
        bin_offsets = np.repeat(np.arange(num_rows) * 256, sizes[chunk])
        for position in _BYTE_POSITIONS:
            histogram = np.bincount(
                bin_offsets + hash_bytes[:, position], minlength=num_rows * 256
            )
            bit_counts[chunk, position] = (
                histogram.reshape(num_rows, 256) @ byte_to_bits
            )
    is_set = 2 * bit_counts.reshape(len(sizes), 64) > sizes[:, None]
    return pa.array(np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel())
