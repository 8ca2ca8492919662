"""Test CSV ingestion. All records, valid and malformed, are synthetic."""

import re

import pytest

from blotter.cleansing.incidents import clean_street
from blotter.cli import main
from blotter.geo.queries import lsoa_boundaries
from blotter.operators.dispositions import get_kept_rows
from blotter.session import settings
from blotter.sources.exports import import_table
from blotter.sources.feeds import OUTCOMES, SEARCH, STREET, audit_files
from blotter.sources.importer import (
    CsvDialect,
    import_feed,
    import_new_files,
    get_loaded_files,
    read_quarantine,
    read_feed,
)
from blotter.sources.raw import SchemaError, get_raw_schema, read_raw
from blotter.sources.trees import FileTree
from blotter.streaming import arrivals
from tests.support import (
    write_feed_file,
    get_query_plan,
    rows_of,
    stop_before_publishing,
)


def make_street_line(crime_id="c1", place="Mill Lane", outcome="Arrest", context=""):
    return f"{crime_id},2018-07,Force,Force,-1.5,52.5,{place},L1,Town 001A,Drugs,{outcome},{context}"


def test_every_line_is_skipped_loaded_or_quarantined(zone, tmp_path):
    input_dir = write_feed_file(
        tmp_path,
        "a b/x=1/100%+/[07]-STREET.CSV",
        STREET.header,
        make_street_line(place="Café – Cooper’s Way"),
        make_street_line(outcome="é" * 60, context="one,two\nthree"),
        "",
        "   ",
        STREET.header,
        make_street_line(place="é" * 101),
    )
    write_feed_file(
        tmp_path, "ignored-street.csv.bak", STREET.header, make_street_line()
    )

    assert rows_of(
        import_feed(input_dir, zone, STREET), "place", "last_outcome", "context_note"
    ) == [
        ("Café – Cooper’s Way", "Arrest", None),
        ("Location", "Last outcome category", "Context"),
        ("Mill Lane", "é" * 50, "one,two\nthree"),
    ]
    assert rows_of(read_quarantine(zone, STREET), "reason") == [
        ("1 fields instead of 12",),
        ("place is over 100 characters",),
    ]
    assert rows_of(get_loaded_files(zone, STREET)) == [
        ("a b/x=1/100%+/[07]-STREET.CSV", True)
    ]


@pytest.mark.parametrize("resumable", [False, True])
def test_files_with_special_names_are_loaded_once_with_original_paths(
    zone, tmp_path, resumable
):
    prefixes = [
        "plain-",
        "a/_late/x-",
        "_z-",
        ".w-",
        "10:30-",
        "_x=1/",
        "a:b/c %20-",
        "_metadata/",
    ]
    for feed in (STREET, SEARCH, OUTCOMES):
        for prefix in prefixes:
            input_dir = write_feed_file(
                tmp_path / "_in 1",
                prefix + feed.suffix,
                feed.header,
                "," * (len(feed.fields) - 1),
                "cut",
            )
    for max_files in (3, None, None) if resumable else ():
        import_new_files(input_dir, zone, max_files=max_files)
    for feed in (STREET, SEARCH, OUTCOMES):
        staged_df = (
            zone.read(feed.table)
            if resumable
            else import_feed(input_dir, zone, feed, CsvDialect(quoted=feed is STREET))
        )
        expected = sorted((prefix + feed.suffix,) for prefix in prefixes)
        assert (
            rows_of(staged_df, "source_file")
            == rows_of(read_quarantine(zone, feed), "source_file")
            == expected
        )


@pytest.mark.parametrize("line_end", ["\r\n", None])
@pytest.mark.parametrize(
    ("name", "block_bytes"),
    [("_a.csv", 1), ("_a.csv", 50), ("a.csv", 7), ("a.csv", 5000)],
)
def test_line_splitting_is_independent_of_block_size(
    spark, tmp_path, monkeypatch, line_end, name, block_bytes
):
    content = (
        b"\r\nfirst\r\n\r\na\nb\rc\r\r\n"
        + b"x" * 4095
        + b"\r\n\xe9\x85\x00\xc3\xa9 unfinished"
    )
    (tmp_path / name).write_bytes(content)
    monkeypatch.setattr("blotter.sources.odd_files.BLOCK_BYTES", block_bytes)
    expected = content.split(b"\r\n") if line_end else content.splitlines()
    lines_df = FileTree(spark, str(tmp_path), ".csv").lines(line_end)
    assert rows_of(lines_df) == sorted(
        (name, i == 0, line) for i, line in enumerate(expected)
    )


def test_files_with_regular_names_are_parsed_without_python_udfs_or_shuffle(
    spark, zone, tmp_path
):
    input_dir = write_feed_file(
        tmp_path,
        "2018-08/street.csv",
        STREET.header,
        make_street_line(),
        encoding="utf-8-sig",
    )
    assert not re.search(
        "Python|Arrow|Exchange", get_query_plan(read_feed(spark, input_dir, STREET))
    )
    import_feed(input_dir, zone, STREET)
    assert rows_of(get_loaded_files(zone, STREET)) == [("2018-08/street.csv", True)]


@pytest.mark.parametrize("block_bytes", [4000, 10**6])
def test_only_first_line_is_header_regardless_of_file_splits(
    spark, zone, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr("blotter.sources.odd_files.BLOCK_BYTES", block_bytes)
    lines = [make_street_line(crime_id=str(i)) for i in range(300)]
    input_dir = write_feed_file(tmp_path, "blank-header-street.csv", "", *lines)
    write_feed_file(tmp_path, "no-header-street.csv", *lines)
    small_splits_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_splits_conf):
        staged_df = import_feed(input_dir, zone, STREET)
    file_counts_df = staged_df.groupBy("source_file").count()
    assert rows_of(file_counts_df) == [
        ("blank-header-street.csv", 300),
        ("no-header-street.csv", 299),
    ]


def test_quoted_dialect_parses_quotes_and_confines_unmatched_quote_to_its_line(
    spark, tmp_path
):
    places = [
        '"Mill Lane, North"',
        '"The ""Anchor"", Quay"',
        '""',
        '"unclosed',
        '5" Lane',
        "one,too many",
    ]
    input_dir = write_feed_file(
        tmp_path,
        "street.csv",
        STREET.header,
        *[make_street_line(place=place) for place in places],
    )
    staged_df = get_kept_rows(
        read_feed(spark, input_dir, STREET, CsvDialect(quoted=True))
    )
    parsed_places = [row.place for row in staged_df.collect()]
    assert parsed_places == [
        "Mill Lane, North",
        'The "Anchor", Quay',
        None,
        '"unclosed',
        '5" Lane',
    ]


def test_cleaning_repairs_column_shift_from_unquoted_load(spark, tmp_path):
    lines = [
        make_street_line(place='"Mill Lane, North"', outcome=outcome, context="note")
        for outcome in ("Arrest", "")
    ]
    input_dir = write_feed_file(tmp_path, "street.csv", STREET.header, *lines)
    unquoted_df = clean_street(get_kept_rows(read_feed(spark, input_dir, STREET)))
    quoted_df = clean_street(
        get_kept_rows(read_feed(spark, input_dir, STREET, CsvDialect(quoted=True)))
    )
    assert rows_of(unquoted_df) == rows_of(quoted_df)
    assert rows_of(unquoted_df, "lsoa_code", "last_outcome") == [
        ("L1", None),
        ("L1", "Arrest"),
    ]


def test_custom_encoding_and_line_endings(spark, tmp_path):
    line = make_street_line(place="Tŷ Coch")
    input_dir = write_feed_file(
        tmp_path, "street.csv", STREET.header, line, encoding="utf-8", line_end="\n"
    )
    assert rows_of(
        get_kept_rows(
            read_feed(spark, input_dir, STREET, CsvDialect("utf-8", line_end=None))
        ),
        "place",
    ) == [("Tŷ Coch",)]


def test_strict_load_fails_atomically_on_malformed_line(zone, tmp_path):
    input_dir = write_feed_file(
        tmp_path, "street.csv", STREET.header, make_street_line(), "cut,off"
    )
    with pytest.raises(Exception, match="street.csv: 2 fields instead of 12"):
        import_feed(input_dir, zone, STREET, CsvDialect(strict=True))
    assert zone.manifest(STREET.table) is None


def test_interrupted_import_resumes_idempotently(spark, zone, tmp_path):
    for archive in ("2018-08", "2018-09 {new}", "2018-10"):
        input_dir = write_feed_file(
            tmp_path,
            f"{archive}/07-street.csv",
            STREET.header,
            make_street_line(),
            make_street_line(),
            "short",
        )
    write_feed_file(tmp_path, "2018-08/07-outcomes.csv", OUTCOMES.header)

    with stop_before_publishing(STREET.table, after=1):
        import_new_files(input_dir, zone, files_per_load=1)
    assert zone.read(STREET.table).count() == 2

    expected = [
        ("2018-08/07-outcomes.csv", "outcomes", 0, 0),
        ("2018-08/07-street.csv", "street", 2, 1),
        ("2018-09 {new}/07-street.csv", "street", 2, 1),
        ("2018-10/07-street.csv", "street", 2, 1),
    ]
    assert rows_of(import_new_files(input_dir, zone)) == expected
    final_manifest = zone.manifest(STREET.table)
    assert rows_of(import_new_files(input_dir, zone)) == expected
    assert zone.manifest(STREET.table) == final_manifest
    assert read_raw(spark, zone.root.path, SEARCH.table).count() == 0


def test_overlapping_archives_are_merged_into_a_new_raw_zone(
    spark, zone, tmp_path, capsys
):
    write_feed_file(
        tmp_path,
        "2018-08/2018-07-x-street.csv",
        STREET.header,
        make_street_line("first"),
        make_street_line("withdrawn"),
    )
    input_dir = write_feed_file(
        tmp_path,
        "2018-09/2018-07-x-street.csv",
        STREET.header,
        make_street_line("restated"),
        "cut,off",
    )

    assert main(["merge-feeds", input_dir, zone.root.path]) == 0
    assert rows_of(read_raw(spark, zone.root.path, STREET.table), "crime_id") == [
        ("restated",)
    ]
    assert ("cut,off",) in rows_of(
        zone.side_output(f"{STREET.table}_delivery"), "rejected_line"
    )

    append_zone_dir = str(tmp_path / "appended")
    assert main(["import-feeds", input_dir, append_zone_dir]) == 0
    assert main(["merge-feeds", input_dir, append_zone_dir]) == 1
    assert "cannot be merged into" in capsys.readouterr().err


def test_stream_ingests_delivery_directory_incrementally(zone, tmp_path):
    for month, expected_count in (("07", 2), ("08", 4)):
        lines = [
            make_street_line(),
            make_street_line(place='"Mill Lane, North"'),
            "cut,off",
        ]
        input_dir = write_feed_file(
            tmp_path, f"2018-{month}/street.csv", STREET.header, *lines
        )
        write_feed_file(
            tmp_path, f"2018-{month}/outcomes.csv", OUTCOMES.header, make_street_line()
        )
        assert main(["stream-counts", input_dir, zone.root.path, "--csv"]) == 0
        assert rows_of(zone.read("street_counts"), "crime_type", "crimes") == [
            ("drugs", expected_count)
        ]
    assert rows_of(arrivals.get_quarantine_table(zone, "street_counts").read()) == [
        (f"2018-{month}/street.csv", "cut,off", "2 fields instead of 12", 1)
        for month in ("07", "08")
    ]


def test_stream_reads_special_file_names_and_reports_waiting_files(zone, tmp_path):
    for name in (
        "a-street.csv",
        "_late/b-street.csv",
        "10:30-street.csv",
        ".part/c-street.csv",
    ):
        input_dir = write_feed_file(tmp_path, name, STREET.header, make_street_line())
    for extra_args, expected_count in (([], 3), (["--waiting", ""], 4)):
        assert (
            main(["stream-counts", input_dir, zone.root.path, "--csv", *extra_args])
            == 0
        )
        assert rows_of(zone.read("street_counts"), "crimes") == [(expected_count,)]
    assert rows_of(
        arrivals.passed_over(zone, "street_counts"), "batch_no", "source_file", "status"
    ) == [
        (0, ".part/c-street.csv", "waiting"),
        (0, "10:30-street.csv", "read"),
        (0, "_late/b-street.csv", "read"),
        (1, ".part/c-street.csv", "read"),
    ]


def test_two_csv_streams_share_a_quarantine_table(zone, tmp_path):
    write_feed_file(tmp_path, "street.csv", STREET.header, make_street_line(), "cut")
    input_dir = write_feed_file(
        tmp_path,
        "outcomes.csv",
        OUTCOMES.header,
        "c1,2018-09,,,,,,,,Charged",
        "off",
        "off",
    )
    assert main(["stream-pairs", input_dir, input_dir, zone.root.path, "--csv"]) == 0
    assert rows_of(zone.read("outcome_pairs"), "crime_id", "months_to_outcome") == [
        ("c1", 2)
    ]
    assert rows_of(
        arrivals.get_quarantine_table(zone, "outcome_pairs").read(), "line", "copies"
    ) == [("cut", 1), ("off", 2)]


def test_audit_reports_malformed_and_unrecognised_files(spark):
    lines = [
        ("a/STREET.csv", 2, b"\xe9,\xe2,,,,,,,,,,"),
        ("a/STREET.csv", 3, b"\xc3\xa9" + b"," * 12),
        ("a/STREET.csv", 4, b""),
        ("b/outcomes.csv", 1, OUTCOMES.header.encode()),
        ("notes.txt", 2, b"hello"),
    ]
    assert rows_of(
        audit_files(spark.createDataFrame(lines, get_raw_schema("feed_lines")))
    ) == [
        ("a/STREET.csv", "street", False, 2, 0, 1, 2),
        ("b/outcomes.csv", "outcomes", True, 0, 0, 0, 0),
        ("notes.txt", None, None, 1, None, None, 0),
    ]


def test_table_exports_are_matched_by_column_name(zone, tmp_path):
    header = "SHEET_YEAR,area_name,area_code,note,mid_year_population,area_sq_km,people_per_sq_km"
    input_dir = write_feed_file(
        tmp_path, "population.csv", header, '2012,"Town, East",L1,x,1500,..,'
    )
    assert rows_of(import_table(input_dir, zone, "population_sheets")) == [
        ("L1", "Town, East", 1500.0, None, None, 2012)
    ]
    with pytest.raises(SchemaError, match="map_name"):
        import_table(input_dir, zone, "crosswalks")


def test_imported_shapes_are_repaired_before_computing_metrics(spark, zone, tmp_path):
    shapes = {
        "bow tie": "POLYGON ((0 0,2 2,2 0,0 2))",
        "cut off": "POLYGON ((0 0,1",
        "its halves": "MULTIPOLYGON (((0 0,1 1,0 2)),((2 0,2 2,1 1)))",
    }
    lines = [f'{code},Town,"{wkt}"' for code, wkt in shapes.items()]
    input_dir = write_feed_file(tmp_path, "shapes.csv", "lsoa11cd,lsoa11nm,wkt", *lines)
    assert main(["import-table", input_dir, zone.root.path, "lsoa_shapes"]) == 0

    stored_shapes = dict(zone.read("lsoa_shapes").select("lsoa11cd", "wkt").collect())
    assert [code for code in shapes if stored_shapes[code] != shapes[code]] == [
        "bow tie"
    ]
    bow_tie_metrics, halves_metrics = rows_of(
        lsoa_boundaries(spark, zone.root.path), "polygons", "area_sq_km"
    )
    assert bow_tie_metrics == halves_metrics == (2, pytest.approx(2 * 12308, rel=1e-3))
