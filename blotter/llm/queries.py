"""Queries that apply the corpus operators, with production settings, to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (
    collocations,
    decontamination,
    embedding_dedup,
    importance,
    language,
    line_dedup,
    personal_data,
    quality,
    recognisers,
    simhash,
    toxicity,
    url_filter,
)
from blotter.llm.byte_pairs import BytePairVocabulary
from blotter.llm.sentence_pieces import PieceModel
from blotter.llm.text import null_to_empty
from blotter.llm.token_shards import TokenShards
from blotter.llm.training import fold
from blotter.sources.scratch import scratch_folder

BYTE_PAIR_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Each rule is (host, path prefix, verdict).
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder or not os.path.isfile(path := os.path.join(folder, name)):
        raise FileNotFoundError(
            f"no vocabulary {name}; set TOKENIZER_DIR to the folder that holds it"
        )
    return path


def read_training_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read `label_col` from the `labels` table as `label`, excluding the 20% holdout set."""
    return (
        read_table(spark, folder, "labels")
        .filter(~_is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def train_toxicity_classifier(
    spark: SparkSession, folder: str
) -> toxicity.ToxicityClassifier:
    """Train the toxicity classifier on the labelled documents in `folder`."""
    labels = read_training_labels(spark, folder, "toxic")
    return toxicity.fit_classifier(read_table(spark, folder, "documents"), labels)


def create_site_rules(spark: SparkSession) -> DataFrame:
    """Return `SITE_RULES` as a DataFrame."""
    rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in SITE_RULES])
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules))
        .toDF("host", "path", "verdict")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(4) == 2
    predictions = language.fit_identifier(docs.filter(~held_out)).transform(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "lang_family",
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as shuffled shards of token sequences, and read every sequence back."""
    docs = read_table(spark, folder, "documents")
    vocabulary = BytePairVocabulary.load(get_tokenizer_path(BYTE_PAIR_FILE))
    return TokenShards.write(
        docs, scratch_folder(spark), vocabulary, key="epoch 1"
    ).table()


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    index = decontamination.build_temp_index(read_table(spark, folder, "documents"))
    item_list = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return decontamination.detect_contamination(
        index, read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def url_verdicts(
    spark: SparkSession, folder: str, blocked_urls: DataFrame | None = None
) -> DataFrame:
    """Classify each page using the site rules and a URL blocklist, by default the folder's `blocked_urls` table."""
    blocked_urls = blocked_urls or read_table(spark, folder, "blocked_urls")
    return url_filter.classify_urls(
        read_table(spark, folder, "pages"), create_site_rules(spark), blocked_urls
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_table(spark, folder, "documents")
    classifier = quality.fit_classifier(
        docs, read_training_labels(spark, folder, "quality")
    )
    return _select_predictions(classifier.transform(docs, "score"), quality.THRESHOLD)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and a hash of each remaining text."""
    deduplicated = line_dedup.remove_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = PieceModel.load(get_tokenizer_path(PIECE_MODEL_FILE)).encode(
        read_table(spark, folder, "documents")
    )
    return encoded.select(
        "doc_id",
        "piece_ids",
        F.array_size("piece_ids").alias("n_pieces"),
        "round_trips",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate vectors within each label and flag one representative per group to keep."""
    groups = embedding_dedup.find_near_duplicates(
        read_table(spark, folder, "embeddings")
    )
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    scored = train_toxicity_classifier(spark, folder).transform(
        read_table(spark, folder, "documents"), "score"
    )
    return _select_predictions(scored, toxicity.THRESHOLD)


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's lexical similarity to the benchmark and rank those in the 10% Gumbel top-k sample."""
    docs = read_table(spark, folder, "documents")
    model = importance.ImportanceModel.fit(docs, read_table(spark, folder, "benchmark"))
    return importance.gumbel_top_k(model.transform(docs)).drop("n_words")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, a hash of those spans, and all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [recogniser.kind for recogniser in recognisers.BASE_RECOGNISERS]
    return personal_data.find_personal_data(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _is_held_out() -> Column:
    return fold(5) == 0


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
