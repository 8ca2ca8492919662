"""Tests for merging restated files into staging and refreshing the downstream incidents table."""

from pathlib import Path

import pytest

from blotter.plans.build import derive_tables
from blotter.plans.queries import incident_delivery_refresh
from blotter.plans.refresh import INCIDENTS, StreetIncidents
from blotter.sources.deliveries import DeliveryMerge, store_staging
from blotter.sources.feeds import STREET
from tests.support import make_raw_rows, rows_of, stop_before_publishing


def crimes(spark, *rows):
    """Create staging rows from (source file, crime ID, month) tuples, all at the same point on the sample map."""
    defaults = {
        "longitude": "-4.625347",
        "latitude": "50.692534",
        "crime_type": "Drugs",
    }
    columns = ("source_file", "crime_id", "crime_month")
    return make_raw_rows(
        spark, STREET.table, *[defaults | dict(zip(columns, row)) for row in rows]
    )


@pytest.fixture(scope="module")
def history(spark):
    return crimes(
        spark,
        ("a1/2015-08-x.csv", "overlap", "2015-08"),
        ("a2/2015-08-x.csv", "revised", "2015-08"),
        ("a2/2016-01-x.csv", "untouched", "2016-01"),
        ("a2/2018-07-x.csv", "replaced", "2018-07"),
        ("a2/2018-07-x.csv", "late and replaced", "2017-03"),
        ("a2/2018-07-x.csv", "undated and replaced", None),
        ("a3/odd name.csv", "tied", "2018-07"),
    )


@pytest.fixture(scope="module")
def delivery(spark):
    return crimes(
        spark,
        ("a1/b1/2016-01-x.csv", "too old", "2016-01"),
        ("a3/b1/2018-07-x.csv", "twice", "2018-07"),
        ("a3/b2/2018-07-x.csv", "twice", "2018-07"),
        ("a3/b1/odd name.csv", "late", "2014-02"),
    )


def test_finding_deleted_rows_prunes_unaffected_partitions(zone, history, delivery):
    store_staging(zone, STREET.table, history)
    merge = DeliveryMerge.plan(
        zone, STREET.table, delivery.filter("crime_id <> 'too old'")
    )
    (unaffected_file,) = Path(zone.root.path, STREET.table).glob(
        "*/file_month=201601/*.parquet"
    )
    # Corrupt the file so that any attempt to read it fails.
    unaffected_file.write_text("no Parquet")
    deleted_ids = [
        "late and replaced",
        "overlap",
        "replaced",
        "tied",
        "undated and replaced",
    ]
    assert rows_of(merge.departures(), "crime_id") == [
        (crime_id,) for crime_id in deleted_ids
    ]


def test_merge_keeps_latest_archive_per_file(zone, history, delivery):
    store_staging(zone, STREET.table, history)
    merge = DeliveryMerge.plan(zone, STREET.table, delivery)
    with stop_before_publishing(STREET.table):
        merge.apply()
    assert zone.read(STREET.table).count() == history.count()

    merge.apply()
    merged_df = zone.read(STREET.table)
    assert rows_of(merged_df, "crime_id") == [
        ("late",),
        ("revised",),
        ("twice",),
        ("twice",),
        ("untouched",),
    ]
    assert rows_of(merge.report()) == [
        ("2015-08-x.csv", "a2", 1, 1, 1),
        ("2016-01-x.csv", "a2", 1, 1, 1),
        ("2018-07-x.csv", "a3", 2, 1, 3),
        ("odd name.csv", "a3", 1, 1, 1),
    ]
    DeliveryMerge.plan(zone, STREET.table, delivery).apply()
    assert rows_of(zone.read(STREET.table)) == rows_of(merged_df)


def test_refresh_rewrites_only_affected_months_and_is_idempotent(
    spark, zone, tiny_dir, history, delivery
):
    incidents = StreetIncidents(
        zone, *derive_tables(spark, tiny_dir, "force_index", "crosswalks")
    )
    incidents.initialise(history)
    initial_files = set(zone.read(INCIDENTS).inputFiles())
    expected = [(2014, 2), (2015, 8), (2016, 1), (2018, 7), (2018, 7)]

    with stop_before_publishing(STREET.table):
        incidents.refresh(delivery)
    # The next run completes the interrupted refresh, even if it loads a different delivery.
    for next_delivery in (delivery.limit(0), delivery):
        incidents.refresh(next_delivery)
        assert rows_of(zone.read(INCIDENTS), "year", "month") == expected
    assert initial_files & set(zone.read(INCIDENTS).inputFiles()) == {
        file for file in initial_files if "year=2016" in file
    }


def test_staging_writes_one_file_per_month_for_interleaved_input(spark, zone):
    interleaved_df = spark.range(0, 2400, 1, 8).selectExpr(
        "format_string('a/2015-%02d.csv', id % 12 + 1) AS source_file"
    )
    assert len(store_staging(zone, STREET.table, interleaved_df).inputFiles()) == 12
