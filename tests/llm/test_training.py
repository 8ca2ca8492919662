from collections import Counter
from zlib import crc32

from blotter.llm.queries import read_table, read_training_labels
from blotter.llm.training import SampleBound, sample_labelled_texts
from blotter.session import settings
from tests.llm.support import documents
from tests.support import rows_of


def test_sample_respects_per_label_limits_regardless_of_partitioning(spark):
    labelled_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id < 5 THEN 'rare' WHEN id < 1000 THEN 'long' ELSE 'common' END AS label",
        "lpad(id, IF(label = 'long', 300, 4), '0') AS text",
    )
    bound = SampleBound(documents=50, text_bytes=1000)
    texts, labels = sample_labelled_texts(labelled_df, labelled_df, bound)
    label_counts = Counter(labels)
    assert (label_counts["rare"], label_counts["long"]) == (5, 3) and 30 < label_counts[
        "common"
    ] <= 50
    assert sample_labelled_texts(
        labelled_df.repartition(3), labelled_df.repartition(5), bound
    ) == (texts, labels)


def test_sample_deduplicates_texts_and_excludes_null_labels(spark):
    docs_df = documents(
        spark,
        [
            (1, "same"),
            (2, "same"),
            (2, "same"),
            (3, None),
            (4, "unlabelled"),
            (None, "no id"),
        ],
    )
    labels_df = spark.createDataFrame(
        [(1, 1), (2, 1), (3, 0), (4, None), (None, 1), (9, 1)], "doc_id long, label int"
    )
    assert sorted(
        zip(*sample_labelled_texts(docs_df, labels_df, SampleBound(10, 100)))
    ) == [("", 0), ("same", 1)]
    assert sample_labelled_texts(
        docs_df.limit(0), labels_df.limit(0), SampleBound(10, 100)
    ) == ([], [])


def test_samples_one_text_per_doc_id(spark):
    docs_df = spark.range(500).selectExpr("7L AS doc_id", "string(id) AS text")
    texts, labels = sample_labelled_texts(
        docs_df, spark.sql("SELECT 7L AS doc_id, 1 AS label"), SampleBound(10, 100)
    )
    assert len(texts) == 1 and labels == [1]


def test_sampling_does_not_launch_a_job_per_shuffle_partition(spark):
    labelled_df = spark.range(200).selectExpr(
        "id AS doc_id", "id % 2 AS label", "string(id) AS text"
    )
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    initial_job_ids = set(get_job_ids())
    with settings(spark, no_coalesce_conf):
        assert (
            len(
                sample_labelled_texts(labelled_df, labelled_df, SampleBound(100, 1000))[
                    0
                ]
            )
            == 200
        )
    assert 0 < len(set(get_job_ids()) - initial_job_ids) < 20


def test_training_labels_exclude_holdout_set(spark, corpus_dir):
    all_labels = rows_of(read_table(spark, corpus_dir, "labels"), "doc_id", "toxic")
    expected = [
        (doc_id, label)
        for doc_id, label in all_labels
        if crc32(str(doc_id).encode()) % 5
    ]
    assert rows_of(read_training_labels(spark, corpus_dir, "toxic")) == expected
