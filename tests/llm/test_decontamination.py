import random
from collections import defaultdict
from hashlib import sha256

import pytest

from blotter.llm import plain_sql, queries
from blotter.llm.decontamination import (
    detect_contamination,
    drop_contaminated,
    build_temp_index,
)
from blotter.llm.positional_index import PositionalIndex
from blotter.session import settings
from tests.llm.support import (
    documents,
    make_documents,
    reference_tokenize,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, assert_same_rows, rows_of

TWELVE_WORDS = "one two three four five six seven eight nine ten eleven twelve"


def items(spark, *rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def reference_phrase_matches(tokenized_docs, phrases, slop):
    for doc_id, words in enumerate(tokenized_docs):
        for phrase_id, phrase in enumerate(phrases):
            for start in (
                pos for pos, word in enumerate(words) if [word] == phrase[:1]
            ):
                search_window = words[: start + len(phrase) + slop]
                end = start
                try:
                    for word in phrase[1:]:
                        end = search_window.index(word, end + 1)
                except ValueError:
                    continue
                yield doc_id, phrase_id, start, end, end - start + 1 - len(phrase)


def reference_overlap(docs, benchmark):
    items_by_ngram = defaultdict(set)
    for item_id, words in (
        (item_id, reference_tokenize(text)) for item_id, text in benchmark
    ):
        for start in range(max(len(words) - 9, 1) if words else 0):
            items_by_ngram[tuple(words[start : start + 10])].add(str(item_id))
    ngram_sizes = set(map(len, items_by_ngram))
    for doc_id, words in (
        (doc_id, tuple(reference_tokenize(text))) for doc_id, text in docs
    ):
        spans = [
            (pos, pos + size)
            for size in ngram_sizes
            for pos in range(len(words) - size + 1)
        ]
        spans = [
            (start, stop)
            for start, stop in spans
            if words[start:stop] in items_by_ngram
        ]
        matched_items = sorted(
            {
                item
                for start, stop in spans
                for item in items_by_ngram[words[start:stop]]
            }
        )
        matched_positions = {pos for span in spans for pos in range(*span)}
        yield doc_id, len(words), len(matched_positions), len(matched_items), sha256(
            ",".join(matched_items).encode()
        ).hexdigest(), bool(matched_positions)


def test_query_matches_sql_and_python_references(spark, corpus_dir, corpus_database):
    expected = corpus_database.sql(plain_sql.BENCHMARK_OVERLAP).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    actual = (
        queries.benchmark_overlap(spark, corpus_dir)
        .select(expected.column_names)
        .toArrow()
    )
    assert_same_rows(actual, expected)
    input_queries = (
        "SELECT doc_id, text FROM documents",
        "SELECT item_id, text FROM benchmark",
    )
    reference_rows = reference_overlap(
        *[corpus_database.sql(query).fetchall() for query in input_queries]
    )
    assert sorted(zip(*actual.to_pydict().values())) == sorted(reference_rows)


@pytest.mark.parametrize(
    ("slop", "session"), [(0, {}), (1, NO_BROADCAST_CONF), (3, {})]
)
def test_index_search_matches_full_scan(spark, tmp_path, slop, session):
    rng = random.Random(slop)
    tokenized_docs = [
        rng.choices("abcd", [8, 4, 2, 1], k=rng.randrange(60)) for _ in range(25)
    ]
    phrases = [rng.choices("abcd", k=rng.randrange(1, 7)) for _ in range(40)] + [
        [],
        ["a", "unseen"],
    ]
    PositionalIndex.build(
        make_documents(spark, map(" ".join, tokenized_docs)), str(tmp_path / "index")
    )

    index = PositionalIndex(spark, str(tmp_path / "index"))
    with settings(spark, session):
        actual = index.search(
            spark.createDataFrame(
                enumerate(phrases), "phrase_id int, words array<string>"
            ),
            slop,
        )
        actual = rows_of(
            actual.join(index.documents(), "doc_no"),
            "doc_id",
            "phrase_id",
            "start",
            "end",
            "gap",
        )
    assert actual == sorted(reference_phrase_matches(tokenized_docs, phrases, slop))


def test_overlapping_matches_count_words_once_and_report_item_ids(spark):
    docs = make_documents(
        spark,
        [
            f"So: {TWELVE_WORDS.upper().replace(' ', ', ')}! Été chaud",
            "one two three four five six seven eight nine",
            "one two three four five AND six seven eight nine ten",
            "ÉTÉ chaud, été chaud",
        ],
    )
    benchmark = items(spark, (10, TWELVE_WORDS), (9, "two three"), (3, "Été_Chaud"))
    assert rows_of(detect_contamination(build_temp_index(docs), benchmark)) == [
        (0, 15, 14, [(1, 10), (2, 3), (2, 11), (3, 12), (13, 14)], [3, 9, 10], []),
        (1, 9, 2, [(1, 2)], [9], []),
        (2, 11, 2, [(1, 2)], [9], [10]),
        (3, 4, 0, [], [], []),
    ]


def test_handles_nulls_duplicates_and_long_text(spark):
    long_text = "one " * 200_000 + TWELVE_WORDS
    docs = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "a b"),
            (3, "a b"),
            (3, "b a"),
            (None, "x y"),
            (4, long_text),
        ],
    )
    benchmark = items(
        spark,
        (1, None),
        (2, "?!"),
        (3, "a b"),
        (3, "a b"),
        (None, "y"),
        (4, TWELVE_WORDS),
    )
    docs, benchmark = (
        with_conflicting_columns(df, "term position doc_no words start n_hit")
        for df in (docs, benchmark)
    )
    assert rows_of(
        detect_contamination(build_temp_index(docs), benchmark),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
    ) == [
        (None, 2, 1, []),
        (1, 0, 0, []),
        (2, 0, 0, []),
        (3, 2, 0, []),
        (3, 2, 2, [3]),
        (3, 2, 2, [3]),
        (4, 200_012, 12, [4]),
    ]
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert rows_of(clean_df, "doc_id", "text") == [(1, None), (2, "")]


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(make_documents(spark, []), items(spark, (1, "a"))).count()
        == 0
    )
    assert drop_contaminated(make_documents(spark, ["a"]), items(spark)).count() == 1
