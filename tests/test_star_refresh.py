"""Test that builds and incremental refreshes avoid redundant work. The delivered CSV rows are synthetic."""

import re
from collections import Counter
from unittest import mock

from blotter.plans.build import Build
from blotter.plans.star_refresh import refresh_warehouse
from blotter.plans.warehouse import build_warehouse
from blotter.queries import QUERIES
from blotter.session import settings
from blotter.sources import sheets
from blotter.sources.deliveries import store_staging
from blotter.sources.feeds import SEARCH, STREET
from blotter.sources.raw import get_raw_schema
from tests.county import DINAS_LSOA_CODE, write_county
from tests.support import NO_BROADCAST_CONF, write_feed_file, get_query_plan, rows_of


def test_refresh_rebuilds_only_affected_facts(spark, tmp_path, monkeypatch):
    mart = str(tmp_path / "mart")
    build_warehouse(
        spark, write_county(tmp_path / "raw"), str(tmp_path / "clean"), mart
    )
    monkeypatch.setattr(
        "blotter.geo.cells.cell_rows",
        mock.Mock(side_effect=AssertionError("boundaries cut again")),
    )

    def deliver_and_refresh(archive, file_prefix, *crime_lines):
        write_feed_file(
            tmp_path / archive, f"{archive}/{file_prefix}-search.csv", SEARCH.header
        )
        delivery_dir = write_feed_file(
            tmp_path / archive,
            f"{archive}/{file_prefix}-street.csv",
            STREET.header,
            *crime_lines,
        )
        report = refresh_warehouse(spark, delivery_dir, mart, str(tmp_path / "staging"))
        return rows_of(report.filter("rows_added + rows_removed > 0"))

    old_facts = set(rows_of(Build.open(spark, mart).table("fact_incident")))
    assert deliver_and_refresh(
        "a2", "late", "i,2016-09,,,0.5,50.5,,E1,Ayton,Drugs,,"
    ) == [("fact_incident", 9, 10, 1, 0)]
    assert old_facts < set(rows_of(Build.open(spark, mart).table("fact_incident")))

    # Beeton is reassigned to Northumbria, and Ceeton is added along with its 2016 stop-and-search record.
    new_crimes = [
        "d,2018-01,,,1.75,50.5,,E2,Beeton,Drugs,,",
        "h,2018-02,,,0.25,51.25,,E3,Ceeton,Drugs,,",
    ]
    with settings(spark, NO_BROADCAST_CONF):
        assert deliver_and_refresh("a3", "new", *new_crimes) == [
            ("dim_geo", 3, 4, 2, 1),
            ("dim_yearly_force", 30, 20, 0, 10),
            ("fact_incident", 10, 11, 7, 6),
            ("supp_certs_by_age", 22, 11, 0, 11),
            ("supp_certs_by_gender", 12, 6, 0, 6),
        ]
    assert Counter(
        rows_of(
            QUERIES["fact_incident"](spark, mart),
            "year",
            "month",
            "lsoa_code",
            "force_code",
        )
    ) == {
        (None, None, DINAS_LSOA_CODE, None): 1,
        (2016, 7, "E1", "F1"): 2,
        (2016, 7, "E2", "F1"): 3,
        (2016, 8, "E2", "F1"): 1,
        (2016, 8, "E3", "F1"): 1,
        (2016, 9, "E1", "F1"): 1,
        (2018, 1, "E2", "F1"): 1,
        (2018, 2, "E3", "F1"): 1,
    }


def test_filter_sheets_uses_partition_pruning(spark, monkeypatch):
    monkeypatch.setattr(sheets, "_CHEAP_TO_READ_AGAIN", 0)
    rows = [
        (1, name, 0, [name]) for name in ("", "Dealers", "a/b=%", "dealers", "x" * 500)
    ]
    partitioned_df = sheets.divided_by_sheet(
        spark.createDataFrame(rows, get_raw_schema("sheet_rows"))
    )
    filtered_df = sheets.filter_sheets(partitioned_df, "", "a/b=%", "dealers")
    assert rows_of(filtered_df.selectExpr("sheet", "cells[0]")) == [
        (name, name) for name in ("", "a/b=%", "dealers")
    ]
    assert re.search(
        r"PartitionFilters: \[sheet_hash#\d+L IN", get_query_plan(filtered_df)
    )


def test_staging_skips_shuffle_when_months_have_enough_rows_per_file(spark, zone):
    df = spark.range(0, 24_000, 1, 2).selectExpr(
        "format_string('a/2015-%02d.csv', id % 2 + 1) AS source_file"
    )
    with mock.patch.object(zone, "write", wraps=zone.write) as write_spy:
        staged_df = store_staging(zone, STREET.table, df)
    assert "Exchange" not in get_query_plan(write_spy.call_args.args[1])
    assert rows_of(staged_df.groupBy("file_month").count()) == [
        (201501, 12_000),
        (201502, 12_000),
    ]
