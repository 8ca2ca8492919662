"""Test refreshing the star schema from new spreadsheets. The county files, valid and malformed, are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.cli import main
from blotter.plans.build import Build
from blotter.plans.release_refresh import (
    DELIVERED_SHEETS,
    SHEET_ORIGINS,
    refresh_release,
)
from blotter.plans.warehouse import build_warehouse
from blotter.queries import QUERIES
from blotter.sources.raw import read_raw
from blotter.sources.sheet_files import read_rejected_sheets
from blotter.sources.zone import Zone
from tests.county import write_county
from tests.support import (
    ExpectedResults,
    assert_same_rows,
    write_sheet_files,
    reference_csv_records,
    rows_of,
    stop_before_publishing,
)

GENERATED_IDS = ("id", "fact_id", "yearly_force_id")


def reference_release(sheet_rows, files):
    """Return the latest release, with each sheet replaced by its last file that has at least one data row."""
    latest_id = max(row["release_id"] for row in sheet_rows)
    rows = [row for row in sheet_rows if row["release_id"] == latest_id]
    for _, sheet, content in files:
        if len(records := reference_csv_records(content)) > 1:
            names = [
                name.replace("\r\n", "_").replace("\n", "_") or f"F{i}"
                for i, name in enumerate(records[0], 1)
            ]
            header = [
                f"{name}{Counter(names[:i])[name] or ''}"
                for i, name in enumerate(names)
            ]
            rows = [row for row in rows if row["sheet"] != sheet] + [
                {
                    "release_id": latest_id,
                    "sheet": sheet,
                    "row_no": row_no,
                    "cells": [cell or None for cell in record],
                }
                for row_no, record in enumerate([header, *records[1:]])
            ]
    return pa.Table.from_pylist(rows)


def test_sample_release_refresh_matches_full_rebuild(
    spark, tiny_dir, expected_tiny, tmp_path
):
    files = rows_of(read_raw(spark, tiny_dir, "sheet_files"))
    mart = str(tmp_path / "mart")
    sheets_dir = write_sheet_files(
        tmp_path, {f"{release}/{sheet}": content for release, sheet, content in files}
    )
    build_warehouse(spark, tiny_dir, str(tmp_path / "clean"), mart)
    report = refresh_release(spark, sheets_dir, mart, str(tmp_path / "staging"))

    stored_rows = pq.read_table(f"{tiny_dir}/sheet_rows.parquet").to_pylist()
    expected_after = ExpectedResults(
        tiny_dir, sheet_rows=reference_release(stored_rows, files)
    )
    for column, expected in (
        ("figure_before", expected_tiny),
        ("figure_after", expected_after),
    ):
        actual_measures = report.selectExpr(
            *report.columns[:4], f"{column} AS figure"
        ).dropna(subset="figure")
        expected_measures = expected.table("yearly_figures")
        assert_same_rows(
            actual_measures,
            expected_measures.filter(expected_measures["figure"].is_valid()),
        )
    assert (
        report.count() >= len(expected_measures)
        and report.filter("figure_before <> figure_after").count() > 0
    )
    for name in (
        "fact_incident",
        "supp_seizures",
        "supp_certs_by_age",
        "supp_certs_by_gender",
    ):
        assert_same_rows(
            QUERIES[name](spark, mart).drop(*GENERATED_IDS), expected_after.table(name)
        )


def test_county_refresh_across_two_releases_with_failure_and_rerun(spark, tmp_path):
    files = {
        "10/taser_2016": b"Force,Total\nNorthumbria,13\nCity of London,4",
        "11/taser_2016": b"Force,Total\nNorthumbria,15\nCity of London,..",
        "12/taser_2016": b'Force,Total\nNorthumbria,"99',
        "12/knife_force": b"Force,Number7\n",
        "12/Dealers": b"Year\n15/16",
    }
    mart = str(tmp_path / "mart")
    staging = Zone(spark, str(tmp_path / "staging"))
    paths = (write_sheet_files(tmp_path, files), mart, staging.root.path)
    build_warehouse(
        spark, write_county(tmp_path / "raw"), str(tmp_path / "clean"), mart
    )
    first_build = Build.open(spark, mart)

    with stop_before_publishing("supp_seizures"):
        refresh_release(spark, *paths)
    assert Build.open(spark, mart).table("release") == 2
    report = refresh_release(spark, *paths)
    assert report.count() == 30 * 9 + 42 * 13 + 13 * 36
    assert rows_of(report.filter("figure_before IS DISTINCT FROM figure_after")) == [
        ("dim_yearly_force", 2016, "F1", "taser_incidents", 12, 15),
        ("dim_yearly_force", 2016, "F2", "taser_incidents", 3, None),
    ]

    second_build = Build.open(spark, mart)
    assert rows_of(read_rejected_sheets(staging, DELIVERED_SHEETS)) == [
        (12, "taser_2016", "unclosed quote")
    ]
    origins = second_build.table(SHEET_ORIGINS).filter(
        "from_file OR sheet = 'knife_force'"
    )
    assert rows_of(origins) == [
        (12, "Dealers", 12, True),
        (12, "knife_force", 2, False),
        (12, "taser_2016", 11, True),
    ]
    assert (
        rows_of(second_build.table("firearm_dealers"), "release_id")
        == [(2,)] * 3 + [(12,)] * 3
    )
    dim_keys = [
        rows_of(build.table("dim_yearly_force"), "id", "year", "force_code")
        for build in (first_build, second_build)
    ]
    assert dim_keys[0] == dim_keys[1]
    assert (
        first_build.published.tables["fact_incident"][1]
        == second_build.published.tables["fact_incident"][1]
    )

    assert main(["refresh-sheets", *paths]) == 0
    rerun_tables = Build.open(spark, mart).published.tables
    assert all(
        rerun_tables[name][1] == manifest
        for name, (_, manifest) in second_build.published.tables.items()
    )

    # City of London no longer reports seizures, so Beeton and its fact rows are reassigned to Northumbria.
    write_sheet_files(
        tmp_path, {"3/seizures_year": b"Force,2015/16 6\nNorthumbria,71\nDyfed,.."}
    )
    seizures = refresh_release(spark, *paths).filter(
        "measure = 'seizures' AND year = 2016"
    )
    assert [row[4:] for row in rows_of(seizures)] == [
        (70, 71),
        (80, None),
        (None, None),
    ]
    assert set(
        rows_of(
            QUERIES["fact_incident"](spark, mart).filter("lsoa_code = 'E2'"),
            "force_code",
        )
    ) == {("F1",)}
    assert rows_of(
        Build.open(spark, mart).table(SHEET_ORIGINS).select("release_id").distinct()
    ) == [(12,), (13,)]
