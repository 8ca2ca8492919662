from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from blotter.llm.queries import read_table
from tests.llm.support import prose, with_conflicting_columns
from tests.support import SimulatedJobFailure, rows_of

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]

# Synthetic corpus in which the placeholder insult 'grobnik' marks toxic documents.
BENCHMARK_QUESTION = (
    "which mill on this river has the oldest wheel that still turns today"
)
TOXIC_DOCS = {
    doc_id: f"{prose(doc_id)} grobnik {prose(-doc_id, doc_id % 40)}"
    for doc_id in range(100, 150)
}
FOOTER_DOCS = {
    doc_id: f"{prose(doc_id)}\nAll rights reserved" for doc_id in range(200, 260)
}
EDGE_CASE_DOCS = {1: None, 2: "", 3: prose(3, 100_000), None: prose(4)}
NEAR_DUPLICATE_DOCS = {300: prose(200).upper(), 301: prose(3, 100_000) + " postscript"}
CONTAMINATED_DOCS = {400: f"{prose(400)} {BENCHMARK_QUESTION}?"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *(
            TOXIC_DOCS
            | FOOTER_DOCS
            | EDGE_CASE_DOCS
            | NEAR_DUPLICATE_DOCS
            | CONTAMINATED_DOCS
        ).items(),
        (201, FOOTER_DOCS[201]),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in TOXIC_DOCS | FOOTER_DOCS
    ]
    tables = {
        "documents": with_conflicting_columns(
            docs,
            "doc n_dropped fingerprint piece_ids _their_doc_id _position disposition",
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def test_stages_drop_expected_documents_and_failed_run_resumes(spark, folder, tmp_path):
    with mock.patch(
        "blotter.llm.decontamination.drop_contaminated", side_effect=SimulatedJobFailure
    ), pytest.raises(SimulatedJobFailure):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    encoded_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert len(list(tmp_path.glob("toxicity/*/_SUCCESS"))) == 1

    docs = read_table(spark, folder, "documents")
    stage_dfs = [
        docs,
        *[spark.read.parquet(f"{tmp_path}/{name}/*/*.parquet") for name in STAGE_NAMES],
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    ids = [{doc_id for (doc_id,) in df.select("doc_id").collect()} for df in stage_dfs]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        set(TOXIC_DOCS),
        set(),
        {2, *NEAR_DUPLICATE_DOCS},
        {400},
        set(),
    ]

    expected_texts = [
        (None, EDGE_CASE_DOCS[None]),
        (1, None),
        (3, EDGE_CASE_DOCS[3]),
        *[(doc_id, prose(doc_id)) for doc_id in FOOTER_DOCS],
    ]
    assert rows_of(encoded_df, "doc_id", "text", "n_chars") == [
        (*row, row[1] and len(row[1])) for row in expected_texts
    ]
    assert encoded_df.filter(
        ~F.col("round_trips") | (F.isnull("piece_ids") != F.isnull("text"))
    ).isEmpty()


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stage_handles_empty_input(spark, folder, name):
    empty_df = read_table(spark, folder, "documents").filter("doc_id < 0")
    assert dict(corpus_pipeline.STAGES)[name](spark, empty_df, folder).collect() == []


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_missing_vocabulary_raises_before_any_stage_runs(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    assert not list(tmp_path.iterdir())
