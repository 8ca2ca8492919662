"""A five-stage pipeline that cleans and tokenises a raw corpus into training documents.

Each stage takes the session, the previous stage's output, and the corpus directory, which contains
the `documents`, `labels` and `benchmark` tables. All stages but the last return the same columns as
their input, including extra columns of any name. Empty input produces empty output, even when
there are no labels and no benchmark.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import decontamination, line_dedup, simhash
from blotter.llm.documents import pack_documents, unpack_documents
from blotter.llm.queries import (
    PIECE_MODEL_FILE,
    read_table,
    get_tokenizer_path,
    train_toxicity_classifier,
)
from blotter.llm.sentence_pieces import PieceModel
from blotter.session import create_session
from blotter.sources.files import CommitLog, Location
from blotter.sources.scratch import scratch_folder

_ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 4 * 2**20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a neural classifier trained on the corpus labels.

    Rows are classified by text alone, so duplicates get the same result. Null and empty texts are kept.
    A document of any length is dropped if any of its windows is toxic.
    """
    _limit_arrow_batch_size(spark)
    return train_toxicity_classifier(spark, sf_dir).drop_toxic(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents, and update `n_chars` where the text changed.

    All rows are kept, even if their text becomes empty. Null and empty texts are unchanged, and rows
    with the same ID count as one document. Texts and lines are compared without truncation.
    """
    updated_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    output_doc = F.when(F.col("n_dropped") > 0, updated_doc).otherwise(F.col("doc"))
    return unpack_documents(
        line_dedup.remove_repeated_lines(pack_documents(docs, "text")).withColumn(
            "doc", output_doc
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash cluster (three-word shingles, linked by a Hamming distance of at most two).

    Null texts and texts with no words form one cluster. At most one row per ID is kept; rows with a null ID
    are all kept. Every shingle is hashed, regardless of text length.
    """
    _limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Rows with the same ID, including null, are dropped together.
    Texts are searched without truncation.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece `piece_ids` and a `round_trips` flag for whether they decode to the original text.

    Existing columns with those names are overwritten. All rows are kept; null text yields null IDs and empty
    text an empty array. Texts are encoded without truncation, and duplicate rows are encoded separately.
    """
    _limit_arrow_batch_size(spark)
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL_FILE)).encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus, checkpointing each stage's output as Parquet for the next stage to read.

    If `work_dir` is given, checkpoints are kept there and a rerun resumes after the last completed
    stage. Use a separate `work_dir` for each corpus. Fails before any stage runs if the vocabulary is missing.
    """
    get_tokenizer_path(PIECE_MODEL_FILE)
    root = Location(spark, work_dir or scratch_folder(spark))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        commit_log = CommitLog(root / name)
        if not commit_log.latest():
            attempt_dir = f"{name}/{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet((root / attempt_dir).path)
            commit_log.add({"folder": attempt_dir})
        docs = spark.read.parquet((root / commit_log.latest()["folder"]).path)
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at a few megabytes, unless the session already sets a limit.

    Each batch is copied several times off-heap, where executor memory is limited. The setting is only
    read when a stage's output is written, so it is left set on the session. It does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_SETTING, _MAX_ARROW_BATCH_BYTES)


def main() -> None:
    parser = ArgumentParser(
        description="Clean and encode a corpus, carrying on from any earlier run."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("work_dir", help="where the result of each stage is kept")
    args = parser.parse_args()
    encoded_df = run(create_session(), args.corpus, args.work_dir)
    encoded_df.agg(
        F.count("*").alias("documents"),
        F.sum(F.array_size("piece_ids")).alias("pieces"),
    ).show()


if __name__ == "__main__":
    main()
