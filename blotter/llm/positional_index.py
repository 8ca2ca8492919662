"""A positional inverted index over documents, with exact phrase and proximity search.

The index is partitioned by document, as in a search engine: each task inverts its input documents
into one file sorted by term. Building it requires no shuffle, and the posting list of a frequent
word is spread across all files. A term is the 64-bit hash of a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.text import extract_lowercase_words
from blotter.operators.joins import lookup_join
from blotter.sources.scratch import materialise

# Matches runs of digits, a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Up to this many terms are pushed down to the scan, which then skips the Parquet pages of other posting lists.
_MAX_PUSHDOWN_TERMS = 100


def tokenize(text: Column | str) -> Column:
    """Split text into the lowercase words used by the index."""
    return extract_lowercase_words(text, WORD_PATTERN)


class PositionalIndex:
    """Postings (`term`, `doc_no`, `position`) stored in a folder. Positions are zero-based word offsets.

    Each input row gets a unique `doc_no`, so rows with null or duplicate ids stay separate. A row's last
    posting is a sentinel with a null term; it stores the `doc_id`, and its position is the word count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._postings = spark.read.parquet(folder)

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> PositionalIndex:
        """Index the full `text` of every row of `docs` into a new folder. Null text is treated as empty."""
        words_with_sentinel = F.array_append(
            tokenize("text"), F.lit(None).cast("string")
        )
        numbered_docs = docs.select(
            "doc_id", "text", F.monotonically_increasing_id().alias("doc_no")
        )
        postings = numbered_docs.select(
            "doc_id",
            "doc_no",
            F.posexplode(words_with_sentinel).alias("position", "word"),
        ).select(
            F.when(F.isnotnull("word"), F.xxhash64("word")).alias("term"),
            "doc_no",
            "position",
            F.when(F.isnull("word"), F.col("doc_id")).alias("doc_id"),
        )
        postings.sortWithinPartitions("term").write.parquet(folder, compression="zstd")
        return cls(docs.sparkSession, folder)

    def documents(self) -> DataFrame:
        """Return `doc_no`, `doc_id` and `n_words` for every indexed row."""
        return self._postings.filter("term IS NULL").selectExpr(
            "doc_no", "doc_id", "bigint(position) AS n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find in-order matches of each phrase (`phrase_id`, `words`) with at most `slop` intervening words in total.

        Returns `phrase_id`, `doc_no`, the `start` and `end` positions of the first and last word, and
        `gap`, the number of intervening words (0 for an exact match). Only the earliest end is kept for
        each start. Phrases that share an id must be identical, and an empty phrase matches nothing.
        """
        if slop < 0:
            raise ValueError("slop may not be negative")
        phrase_words = phrases.select(
            "phrase_id", F.size("words").alias("length"), F.posexplode("words")
        )
        terms = phrase_words.selectExpr(
            "phrase_id", "length", "pos AS offset", "xxhash64(col) AS term"
        )
        terms = materialise(terms.distinct())
        anchors = materialise(self._anchors(materialise(self._two_rarest(terms)), slop))

        # Restrict postings to candidate documents to prune the long posting lists of common words.
        candidate_docs = materialise(anchors.select("doc_no").distinct())
        postings = lookup_join(
            self._lists(terms), candidate_docs, ["doc_no"], "left_semi"
        )
        term_matches = _intersect_postings(
            lookup_join(anchors, terms, ["phrase_id"], "inner"), postings, slop
        )
        return _chain_phrase_matches(term_matches).filter(F.col("gap") <= slop)

    def _two_rarest(self, terms: DataFrame) -> DataFrame:
        """Return the `rarest` and `second` rarest term of each phrase whose terms all occur in the index.

        A single-word phrase uses the same term for both.
        """
        frequencies = materialise(self._lists(terms).groupBy("term").count())
        by_frequency = F.array_sort(
            F.collect_list(F.struct("count", "offset", "term"))
        ).alias("terms")
        ranked = (
            lookup_join(terms, frequencies, ["term"], "inner")
            .groupBy("phrase_id", "length")
            .agg(by_frequency)
        )
        return ranked.filter("size(terms) = length").selectExpr(
            "phrase_id", "terms[0] AS rarest", "terms[least(1, length - 1)] AS second"
        )

    def _anchors(self, term_pairs: DataFrame, slop: int) -> DataFrame:
        """Find occurrences of each phrase's rarest term with the second rarest at an allowed distance."""
        rarest = term_pairs.selectExpr(
            "phrase_id", "rarest.term", "rarest.offset AS anchor_offset", "second"
        )
        candidates = lookup_join(
            self._lists(rarest), rarest, ["term"], "inner"
        ).selectExpr(
            "phrase_id",
            "doc_no",
            "position AS anchor",
            "anchor_offset",
            "second.offset",
            "second.term",
        )
        matches = _intersect_postings(
            candidates, self._lists(term_pairs.select("second.term")), slop
        )
        return matches.select(
            "phrase_id", "doc_no", "anchor", "anchor_offset"
        ).distinct()

    def _lists(self, query_terms: DataFrame) -> DataFrame:
        """Return the postings for the terms in `query_terms`."""
        terms = query_terms.select("term")
        postings = self._postings.select("term", "doc_no", "position")
        pushdown_terms = [row.term for row in terms.take(_MAX_PUSHDOWN_TERMS + 1)]
        if len(pushdown_terms) <= _MAX_PUSHDOWN_TERMS:
            return postings.filter(F.col("term").isin(pushdown_terms))
        return lookup_join(postings, terms, ["term"], "left_semi")


def _intersect_postings(
    candidates: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Find positions where a `term` occurs at its expected distance from `anchor`, or up to `slop` words further.

    The join key includes the document and position, so frequent words or passages cannot cause skew.
    """
    distance = F.col("offset") - F.col("anchor_offset")
    exact_position = F.col("anchor") + distance
    positions = F.sequence(
        exact_position, exact_position + F.signum(distance).cast("int") * slop
    )
    return candidates.withColumn("position", F.explode(positions)).join(
        postings, ["doc_no", "position", "term"], "semi"
    )


def _chain_phrase_matches(term_matches: DataFrame) -> DataFrame:
    """Build a span from each occurrence of a phrase's first word by greedily matching the remaining words in order."""
    occurrences = F.array_sort(F.collect_list(F.struct("offset", "position"))).alias(
        "places"
    )
    by_anchor = term_matches.groupBy("phrase_id", "length", "doc_no", "anchor").agg(
        occurrences
    )
    match_starts = by_anchor.withColumn(
        "first", F.explode(F.expr("filter(places, place -> place.offset = 0)"))
    )
    merge_expr = "(at, place) -> IF(place.offset = at.offset + 1 AND place.position > at.position, place, at)"
    full_matches = match_starts.withColumn(
        "last", F.expr(f"aggregate(places, first, {merge_expr})")
    ).filter("last.offset = length - 1")
    spans = full_matches.groupBy(
        "phrase_id", "length", "doc_no", F.col("first.position").alias("start")
    )
    return spans.agg(F.min("last.position").alias("end")).selectExpr(
        "phrase_id", "doc_no", "start", "end", "end - start + 1 - length AS gap"
    )
