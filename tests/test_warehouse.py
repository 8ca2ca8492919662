"""Tests for the batch entry points: failure recovery, idempotency and validation."""

import re
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.analysis import counts
from blotter.analysis.dashboard import MapView, query_map_views
from blotter.cli import main
from blotter.operators.integrity import IntegrityError
from blotter.plans.build import Build, derive_tables, materialize_table
from blotter.plans.catalog import CATALOG
from blotter.plans.retention import find_unused_versions
from blotter.plans.warehouse import build_clean_zone, build_warehouse
from blotter.queries import QUERIES
from blotter.session import settings
from blotter.sources.raw import SchemaError, read_raw
from blotter.sources.zone import Zone
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    get_query_plan,
    rows_of,
    stop_before_publishing,
    with_read_counter,
)


@pytest.fixture(scope="module")
def resumed(spark, tiny_dir, tmp_path_factory):
    """Interrupt a build before the fact table is published, resume it, and return the paths and build report."""
    base_dir = tmp_path_factory.mktemp("resumed")
    paths = (tiny_dir, str(base_dir / "clean"), str(base_dir / "mart"))
    with stop_before_publishing("fact_incident"):
        build_warehouse(spark, *paths)
    return paths, build_warehouse(spark, *paths)


def test_resumed_build_skips_published_tables(resumed, expected_tiny):
    (_, clean_dir, mart_dir), report_df = resumed
    assert_same_rows(report_df, expected_tiny.table("warehouse_build"))
    tables = [
        table
        for zone_dir in (clean_dir, mart_dir)
        for table in Path(zone_dir).glob("[!_]*")
    ]
    assert [
        table.name for table in tables if len(list(table.glob("version=*"))) != 1
    ] == ["fact_incident"]
    assert list(Path(mart_dir).glob("fact_incident/version=*/year=2016/*.parquet"))


def test_build_fails_on_existing_mart_without_replace(resumed, capsys):
    assert main(["build-warehouse", *resumed[0]]) == 1
    assert "already built" in capsys.readouterr().err


def test_sql_command_queries_mart(resumed, tmp_path, expected_tiny):
    statement = (
        "SELECT count(*) AS facts FROM fact_incident JOIN dim_geo ON geo_id = id"
    )
    assert (
        main(
            [
                "sql",
                resumed[0][2],
                statement,
                "--output",
                str(tmp_path / "out"),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    (file,) = (tmp_path / "out").glob("*.csv")
    non_null_lsoa_codes = expected_tiny.table("fact_incident")["lsoa_code"].drop_null()
    assert file.read_text().split() == ["facts", str(len(non_null_lsoa_codes))]


def test_extract_is_partitioned_by_region_and_overwritten_on_rerun(
    spark, resumed, zone, expected_tiny, capsys
):
    for _ in range(2):
        capsys.readouterr()
        assert main(["extract", resumed[0][2], zone.root.path]) == 0
    expected = expected_tiny.table("dashboard_extract")
    assert_same_rows(zone.read("dashboard_extract").drop("region"), expected)

    (version,) = zone.manifest("dashboard_extract").folders
    region, row_count, partition_dir = (
        capsys.readouterr().out.splitlines()[0].split("\t")
    )
    assert partition_dir.endswith(f"{version}/region={region}")
    assert rows_of(
        spark.read.parquet(partition_dir).groupBy("region_code").count()
    ) == [(region, int(row_count))]


def test_map_command_returns_filtered_map_view(spark, resumed, tmp_path, expected_tiny):
    region = (
        expected_tiny.table("dashboard_map_views")["region_code"].drop_null()[0].as_py()
    )
    view_args = [
        "--level",
        "lsoa",
        "--region",
        region,
        "--class",
        "Drugs",
        "--threshold",
        "1",
    ]
    assert (
        main(["map", resumed[0][2], *view_args, "--output", str(tmp_path / "out")]) == 0
    )
    expected = expected_tiny.query(f"""
        SELECT * REPLACE (1::DOUBLE AS threshold, incidents > 1 AS shown) FROM dashboard_map_views
        WHERE level = 'lsoa' AND year IS NULL AND region_code = '{region}' AND crime_class = 'Drugs'
    """)
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected)


def test_map_view_year_filter_prunes_partitions(
    spark, resumed, expected_tiny, monkeypatch
):
    monkeypatch.setattr(
        counts, "materialise", spy := mock.Mock(side_effect=counts.materialise)
    )
    areas_df = query_map_views(
        Build.open(spark, resumed[0][2]), MapView("force", year=2016)
    )
    assert re.search(
        r"PartitionFilters: .*\(year#\d+ = 2016\)", get_query_plan(*spy.call_args.args)
    )
    matches_view = (pc.field("level") == "force") & (pc.field("year") == 2016)
    is_rollup = pc.field("region_code").is_null() & pc.field("crime_class").is_null()
    assert_same_rows(
        areas_df,
        expected_tiny.table("dashboard_map_views").filter(matches_view & is_rollup),
    )


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_fact_build_scans_each_feed_once(spark, tiny_dir, monkeypatch, session):
    feeds = {
        name: read_raw(spark, tiny_dir, name)
        for name in ("street_crimes", "stop_searches")
    }
    instrumented = {name: with_read_counter(df) for name, df in feeds.items()}

    def read_and_count(spark, raw_dir, name):
        return (
            instrumented[name][0] if name in feeds else read_raw(spark, raw_dir, name)
        )

    monkeypatch.setattr("blotter.plans.build.read_raw", read_and_count)
    with settings(spark, session):
        QUERIES["fact_incident"](spark, tiny_dir).count()
    assert {name: acc.value for name, (_, acc) in instrumented.items()} == {
        name: feeds[name].count() for name in feeds
    }


def test_readers_see_old_mart_until_rebuild_completes(spark, resumed):
    paths, _ = resumed
    zones = [Zone(spark, root) for root in paths[1:]]
    old_dim_date_dir = f"{zones[1].root.qualified()}/dim_date/{zones[1].manifest('dim_date').folders[0]}"
    new_as_of = date(2019, 1, 15)
    with stop_before_publishing("supp_seizures"):
        build_warehouse(spark, *paths, as_of=new_as_of, replace=True)
    assert QUERIES["dim_date"](spark, paths[2]).count() == 166
    assert old_dim_date_dir not in find_unused_versions(zones)

    report_df = build_warehouse(spark, *paths, as_of=new_as_of)
    assert QUERIES["dim_date"](spark, paths[2]).count() == 169
    assert [
        folder for folder in find_unused_versions(zones) if "/dim_date/" in folder
    ] == [old_dim_date_dir]
    assert report_df.filter("orphan_rows > 0 OR distinct_ids <> row_count").count() == 0


def test_clean_build_is_idempotent_and_excludes_ethnicity(
    spark, tiny_dir, tmp_path, expected_tiny
):
    for _ in range(2):
        assert_same_rows(
            build_clean_zone(spark, tiny_dir, str(tmp_path)),
            expected_tiny.table("clean_zone_build"),
        )
    stored_columns = {
        name
        for file in tmp_path.rglob("*.parquet")
        for name in pq.read_schema(file).names
    }
    assert not [name for name in stored_columns if "ethnicity" in name]
    assert Zone(spark, str(tmp_path)).side_output("located_searches").count() > 0


def test_invalid_raw_tables_fail_before_any_write(spark, tiny_dir, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for file in Path(tiny_dir).glob("[!w]*.parquet"):
        shutil.copyfile(file, raw_dir / file.name)
    pq.write_table(
        pq.read_table(raw_dir / "area_lookup.parquet").drop_columns("rgn11nm"),
        raw_dir / "area_lookup.parquet",
    )

    with pytest.raises(
        SchemaError,
        match="area_lookup.rgn11nm is missing.*wales_deprivation is missing",
    ):
        build_clean_zone(spark, str(raw_dir), str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()
    with pytest.raises(ValueError, match="folder of their own"):
        build_clean_zone(spark, str(raw_dir), f"{raw_dir}/")


def test_key_violation_blocks_publishing(spark, tiny_dir, monkeypatch):
    date_spec = CATALOG["dim_date"]
    duplicate_key_spec = replace(
        date_spec,
        make=lambda *inputs: date_spec.make(*inputs).withColumn("month", F.lit(1)),
    )
    monkeypatch.setitem(CATALOG, "dim_date", duplicate_key_spec)
    build = Build.open(spark, tiny_dir)
    with pytest.raises(IntegrityError, match="dim_date repeats its key"):
        build.table("dim_date")
    assert build.zones[date_spec.zone].manifest("dim_date") is None

    orphan_rows_spec = replace(date_spec, foreign_keys={"year": "dim_crime_outcome"})
    monkeypatch.setitem(CATALOG, "dim_date", orphan_rows_spec)
    with pytest.raises(IntegrityError, match="without a parent"):
        materialize_table(spark, tiny_dir, "dim_date")


def test_classify_incidents_plan_excludes_expensive_operators_and_ethnicity(
    spark, tiny_dir
):
    plan = get_query_plan(*derive_tables(spark, tiny_dir, "classify_incidents"))
    for operator in (
        "Python",
        "Arrow",
        "CartesianProduct",
        "NestedLoop",
        "SortMergeJoin",
        "SinglePartition",
    ):
        assert operator not in plan
    assert "ethnicity" not in plan


def test_cli_lists_and_runs_queries(spark, tiny_dir, tmp_path, expected_tiny, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    assert (
        main(
            [
                "query",
                tiny_dir,
                "search_time_profile",
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")),
        expected_tiny.table("search_time_profile"),
    )
    assert main(["query", str(tmp_path / "nowhere"), "clean_street"]) == 1
    assert "no raw table street_crimes" in capsys.readouterr().err
