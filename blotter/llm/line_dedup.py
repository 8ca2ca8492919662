"""Line-level deduplication: remove boilerplate lines that appear in many documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.documents import pack_documents, unpack_documents
from blotter.llm.line_runs import LineRuns
from blotter.llm.text import ascii_lower, null_to_empty
from blotter.operators.joins import lookup_join
from blotter.sources.scratch import materialise, scratch_folder, create_scratch_zone

MIN_DOCUMENTS = 10

_WHITESPACE = " \t\n\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_length: int = 1,
    batches: int = 4,
) -> DataFrame:
    """Remove every occurrence of each line that appears in at least `min_documents` documents.

    Lines are compared after trimming whitespace and lower-casing A to Z. Trimmed lines shorter than
    `min_length` characters are always kept. Returns all rows and columns of `docs` with `text` rewritten,
    and adds `n_lines` (before removal) and `n_dropped`, replacing existing columns with those names.

    A null or empty text counts as one empty line and is left unchanged. Rows that share a `doc_id`, null
    included, count as one document, and each is rewritten from its own text. The lines are counted
    in `batches` parts, which bounds the size of each shuffle and does not affect the result.
    Texts and lines are never truncated for comparison.
    """
    spark = docs.sparkSession
    batched = hash_lines(docs, min_length).withColumn(
        "batch", F.pmod(F.xxhash64("doc_id"), batches)
    )
    lines = create_scratch_zone(spark).write("lines", batched, partition_by=["batch"])
    runs = LineRuns(spark, scratch_folder(spark), min_documents)
    for batch_no in range(batches):
        runs.add(lines.filter(F.col("batch") == batch_no), batch_no)
    return remove_lines(docs, lines, runs.repeated())


def hash_lines(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return `doc_id`, `text_hash`, `line_no` and a 128-bit `line_hash` for each line that meets `min_length`."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    lines = texts.select(
        "doc_id",
        "text_hash",
        F.posexplode(_split_lines("text")).alias("line_no", "line"),
    )
    stripped = F.btrim("line", F.lit(_WHITESPACE))
    return lines.filter(F.length(stripped) >= min_length).select(
        "doc_id",
        "text_hash",
        "line_no",
        F.unhex(F.md5(ascii_lower(stripped))).alias("line_hash"),
    )


def remove_lines(
    docs: DataFrame, lines: DataFrame, hashes_to_drop: DataFrame
) -> DataFrame:
    """Remove from `docs` the lines whose `line_hash` is in `hashes_to_drop`. `lines` is `hash_lines` of `docs`.

    Only line numbers are joined back to the documents, so no text is split and reassembled through a shuffle.
    """
    lines_to_drop = lookup_join(
        lines, materialise(hashes_to_drop), ["line_hash"], "left_semi"
    )
    edits = materialise(
        lines_to_drop.groupBy("doc_id", "text_hash").agg(
            F.collect_set("line_no").alias("dropped")
        )
    )

    keyed = pack_documents(docs, F.xxhash64("text").alias("text_hash"))
    joined = lookup_join(
        keyed, edits, ["doc_id", "text_hash"], null_safe=True
    ).withColumn("lines", _split_lines("doc.text"))
    remaining_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
    )
    rewritten = (
        F.col("doc")
        .withField(
            "text",
            F.when(F.isnull("dropped"), F.col("doc.text")).otherwise(
                F.array_join(remaining_lines, "\n")
            ),
        )
        .withField("n_lines", F.size("lines").cast("long"))
        .withField(
            "n_dropped", F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long")
        )
    )
    return unpack_documents(joined.withColumn("doc", rewritten))


def _split_lines(text_col: str) -> Column:
    return F.split(null_to_empty(text_col), "\n")
