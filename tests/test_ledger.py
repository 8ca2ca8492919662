"""Test the pipeline from file arrival to classified incidents. All records, valid and malformed, are synthetic."""

from itertools import groupby

import pytest

from blotter.cli import main
from blotter.plans.build import derive_tables
from blotter.sources.feeds import OUTCOMES, SEARCH, STREET
from blotter.sources.raw import read_raw
from blotter.streaming.arrivals import get_quarantine_table
from blotter.streaming.ledger import (
    INCIDENTS_TABLE,
    LEDGER_TABLE,
    build_ledger_report,
    start_delivery_ledger,
)
from tests.county import write_county
from tests.support import write_feed_file, rows_of, stop_before_publishing

BORDER_SEARCH_LINE = "Person,2018-03-01T10:00:00,,,50.5,2,male,,,,,Firearms,,,"


def make_crime_line(crime_id, crime_type="Drugs"):
    return f"{crime_id},2018-07,,,0.5,50.5,,E1,Ayton,{crime_type},,"


def test_ledger_tracks_and_supersedes_out_of_order_files_across_restart(
    spark, zone, tmp_path, monkeypatch
):
    monkeypatch.setattr("blotter.streaming.ledger.SEGMENT_LINES", 1)
    raw_dir = write_county(tmp_path / "raw")
    lookups = derive_tables(spark, raw_dir, "force_index", "lsoa_index", "crosswalks")
    write_feed_file(
        tmp_path,
        "a2/2018-06-street.csv",
        STREET.header,
        make_crime_line("stays"),
        make_crime_line("not studied", "Burglary"),
    )
    write_feed_file(
        tmp_path,
        "a2/2018-07-street.csv",
        STREET.header,
        make_crime_line("withdrawn"),
        "cut,off",
    )
    write_feed_file(tmp_path, "a2/10:30-search.csv", SEARCH.header, BORDER_SEARCH_LINE)
    input_dir = write_feed_file(tmp_path, "a2/notes.txt", "hello")
    start_delivery_ledger(input_dir, zone, *lookups).awaitTermination()
    initial_files = set(zone.read(INCIDENTS_TABLE).inputFiles())

    write_feed_file(
        tmp_path, "a1/2018-06-street.csv", STREET.header, make_crime_line("too old")
    )
    write_feed_file(
        tmp_path, "a3/2018-06-street.csv", STREET.header, "replaces,nothing"
    )
    write_feed_file(
        tmp_path,
        "a3/2018-07-street.csv",
        STREET.header,
        make_crime_line("twice"),
        make_crime_line("twice"),
    )
    write_feed_file(
        tmp_path,
        "a3/_late/2018-07-street.csv",
        STREET.header,
        make_crime_line("unmapped", "Robbery"),
    )
    write_feed_file(tmp_path, "a3/void-search.csv")
    write_feed_file(
        tmp_path,
        "a3/2018-06-west-street.csv",
        STREET.header,
        make_crime_line("short-lived"),
    )
    with stop_before_publishing(INCIDENTS_TABLE):
        start_delivery_ledger(input_dir, zone, *lookups).awaitTermination()
    write_feed_file(
        tmp_path, "a3/_outcomes.csv", OUTCOMES.header, "twice,2018-09,,,,,,,,Charged"
    )
    write_feed_file(
        tmp_path,
        "a4/2018-06-west-street.csv",
        STREET.header,
        make_crime_line("restated"),
    )
    assert main(["stream-deliveries", input_dir, raw_dir, zone.root.path]) == 0

    assert rows_of(build_ledger_report(zone)) == [
        ("a1/2018-06-street.csv", "superseded", 0, 0, 0),
        ("a2/10:30-search.csv", "current", 0, 1, 2),
        ("a2/2018-06-street.csv", "current", 0, 2, 1),
        ("a2/2018-07-street.csv", "superseded", 1, 0, 0),
        ("a2/notes.txt", "ignored", 0, 0, 0),
        ("a3/2018-06-street.csv", "empty", 1, 0, 0),
        ("a3/2018-06-west-street.csv", "superseded", 0, 0, 0),
        ("a3/2018-07-street.csv", "current", 0, 2, 2),
        ("a3/_late/2018-07-street.csv", "current", 0, 1, 0),
        ("a3/_outcomes.csv", "current", 0, 1, 0),
        ("a3/void-search.csv", "empty", 0, 0, 0),
        ("a4/2018-06-west-street.csv", "current", 0, 1, 1),
    ]
    assert rows_of(
        get_quarantine_table(zone, LEDGER_TABLE).read(), "line", "copies"
    ) == [("cut,off", 1), ("replaces,nothing", 1)]
    assert rows_of(zone.side_output(INCIDENTS_TABLE), "rejected_crime_label") == [
        ("robbery",)
    ]
    rewritten_files = initial_files - set(zone.read(INCIDENTS_TABLE).inputFiles())
    assert (
        rewritten_files
        == {file for file in initial_files if "file_month=201807" in file}
        != set()
    )
    assert (
        main(["ledger", zone.root.path])
        == main(["passed-over", zone.root.path, LEDGER_TABLE])
        == 0
    )


@pytest.fixture
def sample_delivery(spark, tiny_dir, tmp_path):
    for path, rows in groupby(
        rows_of(read_raw(spark, tiny_dir, "feed_lines")), key=lambda row: row[0]
    ):
        input_dir = write_feed_file(
            tmp_path,
            path,
            *[line.decode("latin-1") for _, _, line in rows],
            encoding="latin-1",
        )
    return input_dir
