import random
import re
from collections import Counter
from hashlib import md5, sha256

import pyarrow.parquet as pq
import pytest

from blotter.llm import plain_sql, queries
from blotter.llm.line_dedup import hash_lines, remove_repeated_lines
from blotter.llm.line_runs import LineRuns
from blotter.session import settings
from tests.llm.support import documents, make_documents, with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, assert_same_rows, get_query_plan, rows_of


def reference_line_dedup(docs):
    lines_by_doc = {doc_id: text.encode().split(b"\n") for doc_id, text in docs}
    doc_frequency = Counter(
        key
        for lines in lines_by_doc.values()
        for key in {line.strip().lower() for line in lines}
        if key
    )
    for doc_id, lines in lines_by_doc.items():
        retained_lines = [
            line for line in lines if doc_frequency[line.strip().lower()] < 10
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), sha256(
            b"\n".join(retained_lines)
        ).hexdigest()


def test_query_matches_sql_and_python_references(spark, corpus_dir, corpus_database):
    expected = corpus_database.sql(plain_sql.REPEATED_LINES).to_arrow_table()
    assert any(expected["n_dropped"].to_pylist())
    result_df = queries.repeated_lines(spark, corpus_dir)
    assert_same_rows(result_df, expected)
    assert rows_of(result_df) == sorted(
        reference_line_dedup(
            corpus_database.sql("SELECT doc_id, text FROM documents").fetchall()
        )
    )


@pytest.mark.parametrize(("batches", "session"), [(1, {}), (4, NO_BROADCAST_CONF)])
def test_removes_line_from_all_documents_at_frequency_threshold(
    spark, batches, session
):
    texts = [
        "Menu\nfirst\n\n MENU\r",
        "\x0bmenu\t\n\ntwice\ntwice\nÉ",
        "menu",
        "twice\n\né\n\u00a0menu",
        "é\n",
    ]
    with settings(spark, session):
        assert rows_of(
            remove_repeated_lines(
                make_documents(spark, texts), min_documents=3, batches=batches
            )
        ) == [
            (0, "first\n", 4, 2),
            (1, "\ntwice\ntwice\nÉ", 5, 1),
            (2, "", 1, 1),
            (3, texts[3], 4, 0),
            (4, texts[4], 2, 0),
        ]


def test_handles_nulls_duplicates_conflicting_columns_and_long_text(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    long_text = "\nad\n".join(unique_lines)
    rows = [
        (1, None),
        (2, ""),
        (3, "own\nad"),
        (3, "own\nad"),
        (3, "ad\nown"),
        (None, "ad\nx"),
        (4, long_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "lines doc dropped text_hash batch n_lines"
    )
    result_df = remove_repeated_lines(docs_df, min_documents=2, batches=2)
    assert result_df.columns == [*docs_df.columns, "n_dropped"]
    assert rows_of(result_df, "doc_id", "text", "n_lines", "n_dropped", "dropped") == [
        (None, "x", 2, 1, "extra"),
        (1, None, 1, 0, "extra"),
        (2, "", 1, 0, "extra"),
        *[(3, "own", 2, 1, "extra")] * 3,
        (4, "\n".join(unique_lines), 199_999, 99_999, "extra"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents(spark, [])).count() == 0


def test_runs_are_sorted_compacted_and_persist_across_restarts(spark, tmp_path):
    rng, doc_frequency = random.Random(1), Counter()
    assert LineRuns(spark, str(tmp_path), 6).repeated().isEmpty()
    for batch_no in range(5):
        batch_docs = [
            [str(int(rng.expovariate(0.04))) for _ in range(20)] for _ in range(8)
        ]
        doc_frequency.update(
            line for doc_lines in batch_docs for line in set(doc_lines)
        )
        lines_df = hash_lines(
            documents(spark, enumerate(map("\n".join, batch_docs), 8 * batch_no))
        )
        for _ in range(2):
            LineRuns(spark, str(tmp_path), 6, fan_in=2, buckets=2).add(
                lines_df, batch_no
            )

    runs = LineRuns(spark, str(tmp_path), 6)
    assert list(map(len, runs.levels)) == [1, 0, 1]
    assert rows_of(runs.repeated()) == sorted(
        (md5(line.encode()).digest(),)
        for line in doc_frequency
        if doc_frequency[line] >= 6
    )
    for file in tmp_path.glob("run-*/*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(set(hashes))

    below_threshold_df = runs.unsettled(lines_df)
    assert (
        len(re.findall("SortMergeJoin .* LeftAnti", get_query_plan(below_threshold_df)))
        == 2
    )
    assert "Exchange" not in get_query_plan(below_threshold_df).split("Generate")[-1]
    assert (
        0 < below_threshold_df.count() < lines_df.select("line_hash").distinct().count()
    )
    with pytest.raises(ValueError, match="count up to 6"):
        LineRuns(spark, str(tmp_path), 7)
