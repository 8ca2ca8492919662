"""Detect benchmark contamination in training documents by phrase search over a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.documents import pack_documents, unpack_documents
from blotter.llm.positional_index import PositionalIndex, tokenize
from blotter.operators.joins import lookup_join
from blotter.sources.scratch import materialise, scratch_folder

WINDOW_WORDS = 10

_COVERED_WORD_COUNT_SQL = """
    aggregate(
        spans,
        named_struct('words', 0L, 'end', -1),
        (seen, span) -> named_struct(
            'words', seen.words + greatest(0, span.end - greatest(span.start - 1, seen.end)),
            'end', greatest(seen.end, span.end)
        )
    ).words
"""


def detect_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 2,
) -> DataFrame:
    """Report which items of `benchmark` (`item_id`, `text`) each indexed row matches, and where.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. Returns
    `doc_id`, `n_words`, the `spans` (first and last word position) of exact window matches, the number
    of words they cover as `n_hit`, and the sorted `item_ids` of those windows. `near_item_ids` lists
    the other items that have a window matching with up to `slop` inserted words.

    Null and empty texts have no words, in either input. Each document row gets one output row, even if
    its id is null or duplicated. Duplicate items count once, and an item with a null id contributes
    spans but is not listed. An empty benchmark leaves every document clean. Texts are never
    truncated, and the other columns of both tables are neither read nor returned.
    """
    windows = materialise(_build_benchmark_windows(benchmark, window_words))
    matches = index.search(windows, slop)
    item_matches = lookup_join(
        matches, windows.select("phrase_id", "item_id"), ["phrase_id"], "inner"
    )
    is_exact = F.col("gap") == 0
    doc_matches = item_matches.groupBy("doc_no").agg(
        F.collect_set(F.when(is_exact, F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.when(is_exact, F.col("item_id"))).alias("item_ids"),
        F.collect_set("item_id").alias("near_item_ids"),
    )
    doc_matches = doc_matches.withColumn(
        "near_item_ids", F.array_except("near_item_ids", "item_ids")
    )
    array_columns = {
        name: F.array_sort(F.coalesce(name, F.array()))
        for name in ("spans", "item_ids", "near_item_ids")
    }
    report = (
        index.documents().join(doc_matches, "doc_no", "left").withColumns(array_columns)
    )
    return report.select(
        "doc_id",
        "n_words",
        F.expr(_COVERED_WORD_COUNT_SQL).alias("n_hit"),
        *array_columns,
    )


def build_temp_index(docs: DataFrame) -> PositionalIndex:
    """Index `docs` for the lifetime of the application. Use `PositionalIndex.build` for a persistent index."""
    return PositionalIndex.build(docs, f"{scratch_folder(docs.sparkSession)}/postings")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of `docs` that contain an exact match of a benchmark window, preserving all columns.

    Rows that share a `doc_id`, including null, are kept or dropped together. Null and empty texts never match.
    """
    report = detect_contamination(
        build_temp_index(docs), benchmark, window_words, slop=0
    )
    contaminated = materialise(report.filter("n_hit > 0").select("doc_id"))
    return unpack_documents(
        lookup_join(
            pack_documents(docs), contaminated, ["doc_id"], "left_anti", null_safe=True
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows. Identical windows across items share a `phrase_id` and are searched once."""
    items = benchmark.select("item_id", tokenize("text").alias("words")).filter(
        "size(words) > 0"
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = items.withColumn("start", F.explode(starts)).withColumn(
        "words", F.slice("words", "start", window_words)
    )
    return windows.select(
        "item_id", F.xxhash64("words").alias("phrase_id"), "words"
    ).distinct()
