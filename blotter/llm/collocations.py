"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Every word starts a suffix of a few words. Identical suffixes are combined map-side, then partitioned
into routes by their leading words (`suffix_routes`). Each route is sorted only as deeply as needed to
count its frequent prefixes (`suffix_sort`). The counts are then self-joined to score and rank the phrases.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import (
    from_flat_bytes,
    to_flat_bytes,
    release_memory,
    text_slices,
)
from blotter.llm.byte_words import (
    join_with_spaces,
    split_words,
    build_ngrams,
    count_remaining_words,
)
from blotter.llm.language import UNDETERMINED
from blotter.llm.suffix_routes import HOT_PREFIX_SHARE, Passage, Routing
from blotter.llm.suffix_sort import Suffixes, find_frequent_prefixes
from blotter.operators.joins import lookup_join
from blotter.operators.keys import with_dense_id
from blotter.session import get_shuffle_partitions
from blotter.sources.scratch import materialise

MAX_WORDS = 5
MIN_COUNT = 100
TOP_K = 2000
ROUTE_SIZE = 2**18

_WORD_SEPARATORS = b" \t"
_PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_SLICE_BYTES = 2**21
_SUFFIX_BATCH_SIZE = 2**19
# Target routes per task. Tasks take more if the task count would otherwise exceed what a shuffle can track.
_ROUTES_PER_TASK = 8
_MAX_TASKS = 2**16
# Maximum size of the hot-prefix bitmap, in 64-bit words (32 MiB).
_MAX_BITMAP_WORDS = 2**22
# Per-suffix metadata shuffled with the suffixes. Each field is stored as a packed array.
_SUFFIX_METADATA_DTYPES = {
    "lengths": np.dtype("u1"),
    "copies": np.dtype("<u4"),
    "shared": np.dtype("u1"),
}


def collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    top: int = TOP_K,
    absorb_percent: int = 100,
) -> DataFrame:
    """Return the `top` phrases per `lang` that have 2 to `max_words` words and occur at least `min_count` times.

    A phrase that occurs `a` times among `n` words is split into two parts, which occur `l` and `r` times.
    Its `score` is the minimum of floor(1000 * a * n / (l * r)) over all splits, computed exactly, with ties
    going to the first split. A phrase is dropped if a longer phrase containing it has at least
    `absorb_percent` per cent of its count. `rank` is ordered by score, then count, then the phrase's bytes.

    See `frequent_phrases` for the counting rules. Empty input produces an empty result.
    """
    counts = materialise(frequent_phrases(docs, min_count, max_words))
    scored = _find_min_score_splits(
        _drop_subsumed_phrases(counts.filter("words > 1"), absorb_percent), counts
    )
    # Number all languages in one range-partitioned sort, so that a large language is not ranked in a single task.
    numbered = with_dense_id(
        scored.orderBy("lang", F.desc("score"), F.desc("a"), "phrase"), "position"
    )
    starts = materialise(numbered.groupBy("lang").agg(F.min("position").alias("first")))
    ranked = lookup_join(numbered, starts, ["lang"], "inner").withColumn(
        "rank", F.col("position") - F.col("first") + 1
    )
    return ranked.filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def frequent_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    route_size: int = ROUTE_SIZE,
) -> DataFrame:
    """Return every `phrase` of up to `max_words` `words` whose `count` within a `lang` is at least `min_count`.

    Texts are ASCII-lowercased and split at `.,;:!?` and line breaks, which no phrase crosses. Spaces and
    tabs separate words, and overlapping occurrences all count. The empty phrase holds the total word count.

    Only `text` and `lang` are read. Texts are never truncated, a null text has no words, a null language
    becomes 'und', and duplicate rows are counted each time. `route_size` does not affect the result.
    """
    if not (
        min_count >= 1
        and 1 <= max_words <= np.iinfo(_SUFFIX_METADATA_DTYPES["lengths"]).max
    ):
        raise ValueError("min_count must be at least 1, and max_words from 1 to 255")

    def count_route(packed: pa.Table) -> pa.Table:
        counts = pa.Table.from_batches(
            _count_route_ngrams(packed.sort_by("lang"), min_count)
        )
        release_memory()
        return counts

    by_route = partition_suffixes(docs, max_words, route_size).groupBy("task", "route")
    partial_counts = by_route.applyInArrow(
        count_route, "lang string, phrase binary, words int, count long"
    )
    by_phrase = partial_counts.groupBy(
        "lang", F.col("phrase").cast("string").alias("phrase"), "words"
    )
    return by_phrase.agg(F.sum("count").alias("count")).filter(
        F.col("count") >= min_count
    )


def partition_suffixes(docs: DataFrame, max_words: int, route_size: int) -> DataFrame:
    """Pack all suffixes into rows of a single `lang` and `route`, partitioned by the `task` that sorts the route."""
    texts = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    routing = _plan_routes(texts, max_words, route_size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passage in _iter_passages(batches, max_words):
            for offset in range(0, len(passage.words), _SUFFIX_BATCH_SIZE):
                starts = np.arange(
                    offset, min(offset + _SUFFIX_BATCH_SIZE, len(passage.words))
                )
                yield _pack_suffixes_by_route(passage, starts, routing)

    metadata_schema = ", ".join(f"{name} binary" for name in _SUFFIX_METADATA_DTYPES)
    packed = texts.mapInArrow(
        pack, f"route long, lang string, suffixes binary, {metadata_schema}"
    )
    num_tasks = max(
        get_shuffle_partitions(docs.sparkSession),
        min(math.ceil(routing.routes / _ROUTES_PER_TASK), _MAX_TASKS),
    )
    return packed.withColumn(
        "task", (F.col("route") % num_tasks).cast("int")
    ).repartitionById(num_tasks, "task")


def _plan_routes(texts: DataFrame, max_words: int, route_size: int) -> Routing:
    """Count the words and detect hot prefixes by sampling suffixes, as a range partitioner samples keys."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        return (
            passage.sightings(route_size, rng)
            for passage in _iter_passages(batches, max_words)
        )

    sizes = (
        texts.mapInArrow(sample, "prefix long, suffixes long")
        .groupBy("prefix")
        .agg(F.sum("suffixes").alias("size"))
    )
    hot_sizes = materialise(
        sizes.filter(
            F.isnull("prefix") | (F.col("size") >= route_size * HOT_PREFIX_SHARE)
        )
    )
    num_prefixes, num_words = hot_sizes.agg(
        F.count("prefix"), F.sum(F.when(F.isnull("prefix"), F.col("size")))
    ).first()

    bitmap = np.zeros(min(num_prefixes + 1, _MAX_BITMAP_WORDS), np.int64)
    bits = F.expr("bit_or(shiftleft(1L, int(prefix % 64)))")
    indices, values = (
        hot_sizes.dropna()
        .groupBy(F.expr(f"prefix div 64 % {len(bitmap)}"))
        .agg(bits)
        .toArrow()
        .columns
    )
    bitmap[indices.to_numpy()] = values.to_numpy()
    num_tasks = get_shuffle_partitions(texts.sparkSession)
    return Routing(
        num_tasks * math.ceil((num_words or 1) / route_size / num_tasks), bitmap
    )


def _iter_passages(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[Passage]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for texts in text_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang)), _SLICE_BYTES
            ):
                words, offsets = split_words(
                    texts, _WORD_SEPARATORS, _PHRASE_DELIMITERS
                )
                if len(words):
                    yield Passage(
                        lang.as_py(),
                        words,
                        np.minimum(count_remaining_words(offsets), max_words).astype(
                            np.uint8
                        ),
                    )
    release_memory()


def _pack_suffixes_by_route(
    passage: Passage, starts: np.ndarray, routing: Routing
) -> pa.RecordBatch:
    """Deduplicate and count the suffixes at `starts`, then pack them into one row per route."""
    encoded = build_ngrams(
        passage.words, starts, passage.lengths[starts]
    ).dictionary_encode()
    suffix_ids = encoded.indices.to_numpy()
    distinct_starts = np.empty(len(encoded.dictionary), np.int64)
    distinct_starts[suffix_ids] = starts
    addresses, shared = routing.assign(
        passage, distinct_starts, TaskContext.get().partitionId()
    )
    metadata = {
        "lengths": passage.lengths[distinct_starts],
        "copies": np.bincount(suffix_ids),
        "shared": shared,
    }

    order = np.argsort(addresses)
    routes = routing.route_of(addresses[order])
    offsets = np.flatnonzero(np.diff(routes, prepend=-1, append=-1))
    payload = {
        "suffixes": join_with_spaces(encoded.dictionary.take(order), offsets)
    } | {
        name: from_flat_bytes(
            metadata[name][order].astype(dtype), offsets * dtype.itemsize
        )
        for name, dtype in _SUFFIX_METADATA_DTYPES.items()
    }
    key_columns = {
        "route": routes[offsets[:-1]],
        "lang": pa.repeat(passage.lang, len(offsets) - 1),
    }
    return pa.record_batch(
        key_columns | {name: column.cast("binary") for name, column in payload.items()}
    )


def _count_route_ngrams(packed: pa.Table, min_count: int) -> Iterator[pa.RecordBatch]:
    """Yield the n-gram counts for one route. `packed` must be sorted by language."""
    columns = {
        name: packed[name].combine_chunks()
        for name in ("lang", "suffixes", *_SUFFIX_METADATA_DTYPES)
    }
    words, _ = split_words(columns["suffixes"], b" ")
    metadata = {
        name: to_flat_bytes(columns[name])[0].view(dtype)
        for name, dtype in _SUFFIX_METADATA_DTYPES.items()
    }
    suffixes = Suffixes(words.dictionary_encode().indices.to_numpy(), **metadata)

    langs = pc.run_end_encode(columns["lang"])
    lang_ends = to_flat_bytes(columns["lengths"])[1][langs.run_ends.to_numpy()]
    for depth, (suffix_ids, counts) in enumerate(
        find_frequent_prefixes(suffixes, np.diff(lang_ends, prepend=0), min_count)
    ):
        yield pa.record_batch(
            {
                "lang": langs.values.take(
                    np.searchsorted(lang_ends, suffix_ids, side="right")
                ),
                "phrase": build_ngrams(
                    words, suffixes.pointers[suffix_ids], depth
                ).cast("binary"),
                "words": np.full(len(counts), depth, np.int32),
                "count": counts,
            }
        )


def _drop_subsumed_phrases(candidates: DataFrame, absorb_percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least `absorb_percent` per cent of their count.

    Counts never increase as a phrase is extended, so only phrases one word longer need to be checked.
    """
    subphrase = F.expr(
        "stack(2, substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))"
    )
    subphrases = candidates.filter("words > 2").select(
        "lang", subphrase.alias("phrase"), "count"
    )
    max_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    is_subsumed = _to_decimal("longer") * 100 >= _to_decimal("count") * absorb_percent
    return (
        candidates.join(max_counts, ["lang", "phrase"], "left")
        .filter(F.isnull("longer") | ~is_subsumed)
        .drop("longer")
    )


def _find_min_score_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    splits = materialise(
        candidates.withColumn(
            "k", F.expr("explode(sequence(1, words - 1))")
        ).selectExpr(
            "lang",
            "phrase",
            "count AS a",
            "k",
            "substring_index(phrase, ' ', k) AS l_phrase",
            "substring_index(phrase, ' ', k - words) AS r_phrase",
            "'' AS n_phrase",
        )
    )
    joined = splits
    for name in "lrn":
        lookup_df = counts.selectExpr(
            "lang", f"phrase AS {name}_phrase", f"count AS {name}"
        )
        joined = lookup_join(
            joined,
            lookup_df,
            ["lang", f"{name}_phrase"],
            "inner",
            keys_from=splits,
            part_of=counts,
        )
    score = F.call_function(
        "div",
        _to_decimal("a") * _to_decimal("n") * 1000,
        _to_decimal("l") * _to_decimal("r"),
    ).alias("score")
    min_splits = joined.groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct(score, "k", "l", "r")).alias("cut")
    )
    return min_splits.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _to_decimal(column_name: str) -> Column:
    """Cast a count column to decimal. Products of counts can overflow 64 bits but fit in 38 decimal digits."""
    return F.col(column_name).cast("decimal(19, 0)")
