"""Test that each streaming job matches the batch result after a mid-batch failure and restart."""

import os
import time
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from blotter.plans.build import derive_tables
from blotter.sources.raw import RAW_COLUMNS, read_raw
from blotter.streaming.arrivals import passed_over
from blotter.streaming.inbox import IngestOptions
from blotter.streaming.outcomes import (
    CASE_EVENTS_TABLE,
    OUTCOME_PAIRS_TABLE,
    latest_outcomes,
    count_outcome_delays,
    start_latest_outcomes,
    start_outcome_matching,
)
from blotter.streaming.searches import (
    LOCATED_SEARCHES_TABLE,
    daily_searches,
    start_search_geotag,
)
from blotter.streaming.street import (
    STREET_COUNTS_TABLE,
    count_crimes,
    start_street_counts,
)
from tests.support import assert_same_rows, rows_of, stop_before_publishing

ONE_FILE_PER_BATCH = IngestOptions(files_per_batch=1)


def write_inbox_file(inbox: Path, rows: pa.Table) -> str:
    """Write a Parquet file with an mtime one year before the previous file's, to simulate an older archive."""
    inbox.mkdir(exist_ok=True)
    file_index = len(list(inbox.iterdir()))
    pq.write_table(rows, inbox / f"{file_index}.parquet")
    os.utime(inbox / f"{file_index}.parquet", (0, (55 - file_index) * 365 * 86400))
    return str(inbox)


def write_inbox_halves(inbox: Path, raw_dir: str, table_name: str) -> str:
    rows = pq.read_table(f"{raw_dir}/{table_name}.parquet")
    write_inbox_file(inbox, rows[len(rows) // 2 :])
    return write_inbox_file(inbox, rows[: len(rows) // 2])


def staged(table_name: str, columns: str, *rows: tuple) -> pa.Table:
    schema = pa.schema(dict.fromkeys(RAW_COLUMNS[table_name], pa.string()))
    return pa.Table.from_pylist(
        [{"longitude": "1"} | dict(zip(columns.split(), row)) for row in rows], schema
    )


def make_outcomes(*rows: tuple) -> pa.Table:
    return staged("crime_outcomes", "crime_id outcome_month outcome_type", *rows)


def crimes(*rows: tuple) -> pa.Table:
    return staged("street_crimes", "crime_id crime_month crime_type", *rows)


def test_street_counts(spark, zone, tiny_dir, tmp_path):
    inbox = write_inbox_halves(tmp_path / "inbox", tiny_dir, "street_crimes")
    with stop_before_publishing(STREET_COUNTS_TABLE, after=1):
        start_street_counts(inbox, zone, ONE_FILE_PER_BATCH).awaitTermination()
    start_street_counts(inbox, zone, ONE_FILE_PER_BATCH).awaitTermination()
    assert rows_of(zone.read(STREET_COUNTS_TABLE)) == rows_of(
        count_crimes(read_raw(spark, tiny_dir, "street_crimes"))
    )


def test_batch_written_but_not_checkpointed_is_not_double_counted(zone, tmp_path):
    inbox = write_inbox_file(tmp_path / "inbox", crimes(("a", "2015-01", "Drugs")))
    start_street_counts(inbox, zone).awaitTermination()
    for commit_file in Path(
        zone.root.path, STREET_COUNTS_TABLE, "_checkpoint", "commits"
    ).iterdir():
        commit_file.unlink()

    write_inbox_file(tmp_path / "inbox", crimes(("b", "2015-01", "DRUGS ")))
    for _ in range(2):
        start_street_counts(inbox, zone).awaitTermination()
    assert rows_of(zone.read(STREET_COUNTS_TABLE), "crime_type", "crimes") == [
        ("drugs", 2)
    ]


def test_nonstandard_paths_are_read_and_corrupt_file_is_logged_and_retried(
    zone, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    scratch = tmp_path / "scratch"
    monkeypatch.setattr("blotter.sources.scratch._shared_root", lambda _: str(scratch))
    write_inbox_file(inbox, crimes(("a", "2015-01", "Drugs")))
    write_inbox_file(
        inbox / "_late", crimes(("b", "2015-01", "Drugs")).drop_columns("place")
    )
    (inbox / "_SUCCESS").touch()
    (inbox / "10:30.parquet").write_text("made up, and no Parquet")
    for expected_count in (2, 3):
        start_street_counts(str(inbox), zone).awaitTermination()
        assert rows_of(zone.read(STREET_COUNTS_TABLE), "crimes") == [(expected_count,)]
        pq.write_table(crimes(("c", "2015-01", "Drugs")), inbox / "10:30.parquet")
    assert rows_of(
        passed_over(zone, STREET_COUNTS_TABLE).selectExpr(
            "source_file", "status", "isnotnull(problem)"
        )
    ) == [
        ("10:30.parquet", "read", False),
        ("10:30.parquet", "unreadable", True),
        ("_SUCCESS", "ignored", False),
        ("_late/0.parquet", "read", False),
    ]
    assert not list(scratch.iterdir())


def test_truncated_file_does_not_block_stream_and_is_counted_once_when_complete(
    zone, tmp_path
):
    inbox = tmp_path / "inbox"
    write_inbox_file(inbox, crimes(("a", "2015-01", "Drugs")))
    write_inbox_file(
        inbox / "year=2015 [a,b] {c} 100%*", crimes(("b", "2015-01", "Drugs"))
    )
    # Truncate the file to simulate an interrupted download.
    valid_bytes = (inbox / "0.parquet").read_bytes()
    (inbox / "cut.parquet").write_bytes(valid_bytes[:-20])
    with stop_before_publishing(STREET_COUNTS_TABLE):
        start_street_counts(str(inbox), zone).awaitTermination()
    start_street_counts(str(inbox), zone).awaitTermination()
    assert rows_of(zone.read(STREET_COUNTS_TABLE), "crimes") == [(2,)]

    (inbox / "cut.parquet").write_bytes(valid_bytes)
    for _ in range(2):
        start_street_counts(str(inbox), zone).awaitTermination()
        assert rows_of(zone.read(STREET_COUNTS_TABLE), "crimes") == [(3,)]
    file_log = passed_over(zone, STREET_COUNTS_TABLE)
    assert rows_of(file_log, "source_file", "status") == [
        ("cut.parquet", "read"),
        ("cut.parquet", "unreadable"),
    ]


def test_file_with_corrupt_last_page_yields_no_rows_until_repaired(zone, tmp_path):
    inbox = tmp_path / "inbox"
    write_inbox_file(inbox, crimes(("a", "2015-01", "Drugs")))
    corrupt_file = inbox / "torn.parquet"
    pq.write_table(
        crimes(*[(crime_id, "2015-01", "Drugs") for crime_id in "bcde"]),
        corrupt_file,
        row_group_size=2,
    )
    valid_bytes = corrupt_file.read_bytes()
    column_index = list(RAW_COLUMNS["street_crimes"]).index("crime_type")
    page_offset = (
        pq.read_metadata(corrupt_file)
        .row_group(1)
        .column(column_index)
        .data_page_offset
    )
    # Corrupt one data page, leaving the footer and the first row group intact.
    corrupt_file.write_bytes(
        valid_bytes[:page_offset] + b"\xff" * 8 + valid_bytes[page_offset + 8 :]
    )
    for expected_count in (1, 5, 5):
        start_street_counts(str(inbox), zone).awaitTermination()
        assert rows_of(zone.read(STREET_COUNTS_TABLE), "crimes") == [(expected_count,)]
        corrupt_file.write_bytes(valid_bytes)
    file_log = passed_over(zone, STREET_COUNTS_TABLE)
    assert rows_of(file_log, "source_file", "status") == [
        ("torn.parquet", "read"),
        ("torn.parquet", "unreadable"),
    ]


def test_typed_columns_are_cast_to_string_and_file_with_nested_column_is_rejected(
    zone, tmp_path
):
    crime = crimes(("a", "2015-01", "Drugs")).drop_columns("longitude")
    for longitude in (1.5, {"degrees": 1}):
        inbox = write_inbox_file(
            tmp_path / "inbox", crime.append_column("longitude", pa.array([longitude]))
        )
    start_street_counts(inbox, zone).awaitTermination()
    assert rows_of(zone.read(STREET_COUNTS_TABLE), "crimes") == [(1,)]
    file_log = passed_over(zone, STREET_COUNTS_TABLE)
    assert rows_of(file_log, "source_file", "status") == [
        ("0.parquet", "read"),
        ("1.parquet", "unreadable"),
    ]


def test_running_stream_detects_single_nonstandard_path_and_writes_nothing_while_idle(
    zone, tmp_path
):
    def wait_for_batches(count):
        target_count = len(query.recentProgress) + count
        deadline = time.monotonic() + 120
        while len(query.recentProgress) < target_count:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.1)

    inbox = write_inbox_file(tmp_path / "inbox", crimes(("a", "2015-01", "Drugs")))
    query = start_street_counts(inbox, zone, IngestOptions(interval="100 milliseconds"))
    try:
        wait_for_batches(2)
        Path(
            write_inbox_file(tmp_path / "download", crimes(("b", "2015-01", "Drugs")))
        ).rename(Path(inbox, "_late"))
        wait_for_batches(3)
    finally:
        query.stop()
    assert rows_of(zone.read(STREET_COUNTS_TABLE), "crimes") == [(2,)]
    assert zone.root.count(f"{STREET_COUNTS_TABLE}/version=*") == 2


@pytest.mark.parametrize("large_indexes", [False, True])
def test_search_geotag(spark, zone, tiny_dir, tmp_path, expected_tiny, large_indexes):
    inbox = write_inbox_halves(tmp_path / "inbox", tiny_dir, "stop_searches")
    indexes = derive_tables(spark, tiny_dir, "force_index", "lsoa_index")
    indexes = [replace(index, is_small=not large_indexes) for index in indexes]
    with stop_before_publishing("daily_searches", after=1):
        start_search_geotag(
            inbox, zone, *indexes, ONE_FILE_PER_BATCH
        ).awaitTermination()
    start_search_geotag(inbox, zone, *indexes, ONE_FILE_PER_BATCH).awaitTermination()

    assert_same_rows(
        zone.read(LOCATED_SEARCHES_TABLE), expected_tiny.table("located_searches")
    )
    daily_keys = (
        zone.read(LOCATED_SEARCHES_TABLE)
        .selectExpr("date(searched_at)", "force_code", "lsoa_code")
        .dropna()
    )
    assert rows_of(daily_searches(zone).read().drop("first_at", "last_at")) == rows_of(
        daily_keys.groupBy(*daily_keys).count()
    )


def test_late_arriving_outcome_does_not_overwrite_newer_outcome(zone, tmp_path):
    inbox = write_inbox_file(
        tmp_path / "inbox",
        make_outcomes(("a", "2016-05", "Charged"), ("b", "2016-01", "Cautioned")),
    )
    start_latest_outcomes(inbox, zone).awaitTermination()

    late_outcomes = make_outcomes(
        ("a", "2015-01", "Zero"),
        ("a", "2016-05", None),
        ("b", "2016-02", None),
        ("c", "2016-13", "x"),
    )
    write_inbox_file(tmp_path / "inbox", late_outcomes)
    with stop_before_publishing("latest_outcomes"):
        start_latest_outcomes(inbox, zone).awaitTermination()
    start_latest_outcomes(inbox, zone).awaitTermination()

    expected = [("a", "2016-05", "Charged", 3), ("b", "2016-02", None, 2)]
    assert rows_of(latest_outcomes(zone).read()) == expected
    assert (
        rows_of(latest_outcomes(zone).compact())
        == rows_of(zone.read("latest_outcomes"))
        == expected
    )


def test_max_pending_upserts_triggers_compaction(spark, zone):
    table = replace(latest_outcomes(zone), max_pending=2)
    for batch_id in range(3):
        row_sql = f"VALUES ('a', '2016-0{3 - batch_id}', 'x', 1L) AS (crime_id, latest_month, outcome_type, outcome_rows)"
        table.upsert(spark.sql(row_sql), batch_id)
    assert rows_of(zone.read(table.name)) == [("a", "2016-03", "x", 3)]


def test_crimes_and_outcomes_match_exactly_once_regardless_of_arrival_order(
    zone, tmp_path
):
    early_crimes = crimes(("a", "2015-12", "Drugs"), ("c", "2016-01", "Burglary"))
    early_outcomes = make_outcomes(
        ("a", "2015-12"), ("a", "2015-11"), ("b", "2018-01"), (None, "2016-01")
    )
    inboxes = write_inbox_file(tmp_path / "crimes", early_crimes), write_inbox_file(
        tmp_path / "outcomes", early_outcomes
    )
    start_outcome_matching(*inboxes, zone).awaitTermination()

    late_crimes = crimes(
        ("a", "2015-12", "DRUGS "),
        ("b", "2012-01", "Robbery"),
        (None, "2016-01", "Drugs"),
    )
    late_outcomes = make_outcomes(
        ("a", "2015-12"), ("a", "2016-02"), ("a", "2016-02"), ("c", "2016-01")
    )
    write_inbox_file(tmp_path / "crimes", late_crimes)
    write_inbox_file(tmp_path / "outcomes", late_outcomes)
    with stop_before_publishing(OUTCOME_PAIRS_TABLE):
        start_outcome_matching(*inboxes, zone).awaitTermination()
    start_outcome_matching(*inboxes, zone).awaitTermination()
    assert rows_of(count_outcome_delays(zone)) == [
        ("drugs", 0, 1),
        ("drugs", 2, 1),
        ("robbery", 72, 1),
    ]


def test_event_history_is_deduplicated_and_compacted(zone, tmp_path):
    crime_inbox = write_inbox_file(
        tmp_path / "crimes", crimes(("a", "2015-01", "Drugs"))
    )
    for i in range(18):
        outcome_inbox = write_inbox_file(
            tmp_path / "outcomes", make_outcomes(("a", f"2015-0{i % 3 + 1}"))
        )
    start_outcome_matching(
        crime_inbox, outcome_inbox, zone, ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert (
        zone.read(CASE_EVENTS_TABLE).count() == 4
        and len(zone.manifest(CASE_EVENTS_TABLE).folders) == 2
    )
    assert rows_of(count_outcome_delays(zone)) == [
        ("drugs", 0, 1),
        ("drugs", 1, 1),
        ("drugs", 2, 1),
    ]
