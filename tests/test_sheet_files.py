"""Test ingestion of exported spreadsheets. All files here, valid and malformed, are synthetic."""

from codecs import BOM_UTF8

from blotter.sources.raw import read_raw
from blotter.sources.sheet_files import (
    import_sheets,
    explode_cells_with_headers,
    parse_sheets,
    read_rejected_sheets,
)
from tests.support import write_sheet_files, reference_csv_records, rows_of


def test_import_preserves_row_positions_and_normalises_headers(zone, tmp_path):
    csv_text = 'Year,"Area\r\nname",,Year,F3,Year,Year1\r\n\n2015,"Avon,\n""North""",5" é\\,"",a\rb\r\n,'
    sheets_dir = write_sheet_files(
        tmp_path,
        {"7/deaths": BOM_UTF8 + csv_text.encode(), "8/_notes": b"Cooper\x92s\n1,2\n"},
    )
    for _ in range(2):
        sheet_rows = import_sheets(sheets_dir, zone)
    assert rows_of(sheet_rows) == [
        (7, "deaths", 0, ["Year", "Area_name", "F3", "Year1", "F31", "Year2", "Year1"]),
        (7, "deaths", 1, [None]),
        (7, "deaths", 2, ["2015", 'Avon,\n"North"', '5" é\\', None, "a\rb"]),
        (7, "deaths", 3, [None, None]),
        (8, "_notes", 0, ["Cooper’s"]),
        (8, "_notes", 1, ["1", "2"]),
    ]
    assert rows_of(explode_cells_with_headers(sheet_rows))[-2:] == [
        (8, "_notes", 1, 1, "Cooper’s", "1"),
        (8, "_notes", 1, 2, None, "2"),
    ]


def test_malformed_files_are_rejected_entirely(zone, tmp_path):
    malformed = {
        "a": b"",
        "b": BOM_UTF8,
        "c": BOM_UTF8 + b"x\n\xe9",
        "d": b'x\n1,"y""\n',
        "e": b'x\n"y" ,1\n2\n',
    }
    sheets_dir = write_sheet_files(
        tmp_path,
        {f"1/{sheet}": data for sheet, data in malformed.items()} | {"notes/f": b"x"},
    )
    assert import_sheets(sheets_dir, zone).isEmpty()
    assert rows_of(read_rejected_sheets(zone)) == [
        (None, "f", "not in the folder of a release"),
        (1, "a", "no record"),
        (1, "b", "no record"),
        (1, "c", "invalid UTF-8"),
        (1, "d", "unclosed quote"),
        (1, "e", "text after a closing quote"),
    ]


def test_parsed_sample_files_match_stdlib_csv_reader(spark, rough_dir):
    files = read_raw(spark, rough_dir, "sheet_files")
    expected = [
        (release_id, sheet, row_no, [cell or None for cell in record or [""]])
        for release_id, sheet, content in rows_of(files)
        for row_no, record in enumerate(reference_csv_records(content))
        if row_no
    ]
    assert (
        rows_of(
            parse_sheets(files).filter("row_no > 0"),
            "release_id",
            "sheet",
            "row_no",
            "cells",
        )
        == expected
    )
