"""Tests for the analysis views' parameters and edge cases, using small datasets."""

import pytest
from pyspark.sql import functions as F

from blotter.analysis.context import (
    correlate_deprivation_with_crime,
    correlate_licensing_with_offences,
)
from blotter.analysis.maps import find_hotspots, incident_counts
from blotter.analysis.trends import compute_monthly_trend
from blotter.cleansing.hierarchy import area_hierarchy, force_votes, listed_lsoas
from blotter.star.dimensions import SHARED_RANKS
from tests.support import make_raw_rows, rows_of


@pytest.fixture(scope="module")
def placed(spark):
    """Incident counts by LSOA for one force that spans two regions."""
    rows = [
        (2016, "north", "F", "a", "Drugs", True, 5),
        (2016, "north", "F", "a", "Drugs", False, 4),
        (2016, "north", "F", "b", "Drugs", False, 9),
        (2016, "south", "F", "c", "Drugs", False, 8),
        (2016, "south", "F", "d", "Drugs", None, 2),
        (2016, "south", "F", "d", None, True, 50),
        (2017, "south", "F", "c", "Drugs", True, 3),
        (2017, "south", "F", "d", "Drugs", True, 3),
    ]
    area_schema = "region_code string, force_code string, lsoa_code string"
    return spark.createDataFrame(
        rows,
        f"year int, {area_schema}, crime_class string, outcome_flag boolean, incidents long",
    )


def test_area_counts_apply_filters(placed):
    counts = incident_counts(
        placed, levels=["force"], years=[2016], crime_classes=["Drugs"]
    )
    assert rows_of(counts) == [
        ("force", "F", "north", 2016, "Drugs", 18, 5),
        ("force", "F", "south", 2016, "Drugs", 10, 0),
    ]

    south_totals = (
        incident_counts(placed, regions=["south"]).groupBy("level").sum("incidents")
    )
    assert rows_of(south_totals) == [("force", 66), ("lsoa", 66), ("region", 66)]


def test_hotspots_rank_ties_equally_and_strictly_exceed_threshold(placed):
    columns = ("year", "lsoa_code", "threshold", "hotspot_rank")
    assert rows_of(find_hotspots(placed), *columns) == [
        (2016, "a", 7.0, 1),
        (2016, "b", 7.0, 1),
        (2016, "c", 7.0, 3),
    ]
    assert rows_of(find_hotspots(placed, threshold=8), *columns) == [
        (2016, "a", 8.0, 1),
        (2016, "b", 8.0, 1),
    ]


def test_correlations_skip_null_ranks_and_count_lsoas_without_crime(spark):
    lsoas = [
        (1, "England", 1),
        (2, "England", 2),
        (3, "England", 900),
        (4, "England", None),
        (5, "Wales", 1),
    ]
    geo = spark.createDataFrame(
        lsoas, "id long, rank_domain string, multiple_rank long"
    ).withColumns(dict.fromkeys(SHARED_RANKS[1:], F.lit(None).cast("long")))
    counts = spark.sql(
        "VALUES (1L, 7L, 30L), (2L, 7L, 2L), (4L, 7L, 99L) AS (geo_id, crime_outcome_id, incidents)"
    )
    result = correlate_deprivation_with_crime(
        counts, geo, spark.sql("SELECT 7L AS id, 'Drugs' AS crime_class")
    ).drop("pearson")

    correlations = {row[:3]: row[3:] for row in result.collect()}
    assert len(correlations) == 2 * 8 * 5
    assert correlations["England", "multiple", "Drugs"] == (3, pytest.approx(-1))
    assert correlations["England", "multiple", "Weapons"] == (3, None)
    assert correlations["England", "income", "Drugs"] == (0, None)
    assert correlations["Wales", "multiple", "Drugs"] == (1, None)


def test_regression_requires_two_distinct_licence_counts(spark):
    rows = [
        (2009, 5, 1.0),
        (2009, 5, 2.0),
        (2010, 1, 4.0),
        (2010, 3, 4.0),
        (2011, 7, None),
    ]
    forces = spark.createDataFrame(
        rows, "year int, licensed_firearms long, firearm_offences double"
    )
    overall, *yearly = rows_of(
        correlate_licensing_with_offences(forces, range(2009, 2012))
    )
    assert yearly == [
        (2009, 2, None, None, None),
        (2010, 2, None, 0.0, 4.0),
        (2011, 0, None, None, None),
    ]
    assert overall[:2] == (None, 4) and overall[2] < 0


def test_trend_series_share_date_range_and_ignore_out_of_range_months(spark):
    rows = [
        ("A", "Drugs", 2015, 12),
        ("A", "Drugs", 2015, 12),
        ("B", "Drugs", 2016, 12),
        ("C", "Drugs", 9999, 1),
    ]
    incidents = spark.createDataFrame(
        rows, "force_code string, crime_class string, year int, month int"
    )
    trend = rows_of(
        compute_monthly_trend(incidents, range(2005 * 12, 2019 * 12)).drop(
            "crime_class"
        )
    )
    assert len(trend) == 2 * 13
    assert trend[10:13] == [
        ("A", 2016, 10, 0, None, None),
        ("A", 2016, 11, 0, 2, None),
        ("A", 2016, 12, 0, 0, -2),
    ]


def test_hierarchy_records_lsoa_rejection_reasons(spark):
    output_areas = [
        ("1", "tied", "Town A", "North"),
        ("2", "tied", "Ignored", "Scotland"),
        ("3", "namesake", "TOWN A ", "North"),
        ("4", "quiet", "Town B", "North"),
        ("5", "scottish", "Town C", "Scotland"),
    ]
    columns = ("oa11cd", "lsoa11cd", "lsoa11nm", "rgn11nm")
    lookup = make_raw_rows(
        spark, "area_lookup", *[dict(zip(columns, row)) for row in output_areas]
    )
    lsoas = listed_lsoas(
        lookup, spark.sql("VALUES ('NORTH '), ('Scotland'), (NULL) AS (region)")
    )
    crimes = [
        ("town a", "F2"),
        ("Town A", "F1"),
        ("Town A", "F0"),
        ("Town A", "F0"),
        ("Town B", "F0"),
    ]
    street = spark.createDataFrame(
        [(*crime, "name") for crime in crimes],
        ["lsoa_name", "force_code", "force_name"],
    )

    hierarchy = area_hierarchy(
        lsoas, spark.sql("VALUES ('F1'), ('F2') AS (force_code)"), force_votes(street)
    )
    assert rows_of(hierarchy, "lsoa_code", "force_code", "disposition") == [
        ("namesake", None, "repeated_name"),
        ("quiet", None, "no_crime"),
        ("scottish", None, "region_not_covered"),
        ("tied", "F1", "kept"),
    ]
