"""Tests for the edge cases each cleansing rule handles. All test data is synthetic."""

from datetime import date

from blotter.cleansing.drugs import drug_deaths, drug_seizures
from blotter.cleansing.firearms import (
    firearm_by_force,
    firearm_by_injury,
    firearm_by_location,
)
from blotter.cleansing.incidents import clean_outcomes, clean_street
from blotter.cleansing.knives import knife_by_offence
from blotter.cleansing.licensing import firearm_certificates, shotgun_certificates
from blotter.cleansing.tasers import taser_use
from blotter.operators.dispositions import get_kept_rows, get_rejected_rows
from blotter.operators.reshape import union_by_name
from blotter.quality.staging import deduplicate_crimes
from blotter.sources.sheets import read_sheet
from blotter.star.dimensions import dim_date, dim_search_details, search_variants
from tests.support import make_raw_rows, rows_of, make_sheet

YEAR_2017 = "Apr '16 to Mar '17"


def forces(spark, *names):
    return spark.createDataFrame(
        [(name[:2].upper(), name) for name in names],
        "force_code string, force_name string",
    )


def test_street_rows_are_filtered_by_repaired_crime_type(spark):
    shifted_fields = {
        "longitude": "1",
        "lsoa_code": ' North"',
        "lsoa_name": "L1",
        "crime_type": "Town 001A",
    }
    street = make_raw_rows(
        spark,
        "street_crimes",
        shifted_fields | {"crime_id": "excluded", "last_outcome": "BURGLARY "},
        shifted_fields
        | {"crime_id": "kept", "last_outcome": "Drugs", "context_note": "Arrest,a,b"},
        {"crime_id": "no type", "longitude": "1"},
        {
            "crime_id": "no longitude",
            "longitude": "n/a",
            "latitude": "2",
            "crime_type": "Drugs",
        },
    )
    assert rows_of(clean_street(street)) == [
        ("kept", None, None, None, 1.0, None, "L1", "Town 001A", "Drugs", "Arrest")
    ]


def test_duplicate_crime_ids_do_not_fan_out_outcomes(spark):
    street = spark.createDataFrame([("a",), ("a",), (None,)], "crime_id string")
    shifted_fields = {"crime_id": "a", "lsoa_code": 'x"', "lsoa_name": "L1"}
    rows = [
        shifted_fields | {"outcome_type": "Town,Fined, then freed"},
        shifted_fields | {"outcome_type": "Town"},
        {"crime_id": None},
        {"crime_id": "A"},
    ]
    cleaned_df = clean_outcomes(make_raw_rows(spark, "crime_outcomes", *rows), street)
    assert rows_of(cleaned_df, "lsoa_name", "outcome_type") == [
        ("Town", None),
        ("Town", "Fined, then freed"),
    ]


def test_deduplication_requires_crime_id_and_matching_column_values(spark):
    rows = [
        *[{"crime_id": "a", "source_file": "old"}] * 2,
        *[{"crime_id": "a", "source_file": "young"}] * 3,
        *[{"source_file": "old"}] * 2,
        # These two rows have the same hash but are not duplicates.
        {"crime_id": "b", "place": "x", "source_file": "old"},
        {"crime_id": "b", "lsoa_code": "x", "source_file": "old"},
    ]
    result = deduplicate_crimes(make_raw_rows(spark, "street_crimes", *rows))
    expected_kept = [
        (None, "old"),
        (None, "old"),
        ("a", "young"),
        ("b", "old"),
        ("b", "old"),
    ]
    assert rows_of(get_kept_rows(result), "crime_id", "source_file") == expected_kept
    assert rows_of(get_rejected_rows(result), "source_file", "rejected_copies") == [
        ("old", 2),
        ("young", 2),
    ]
    assert get_rejected_rows(deduplicate_crimes(get_kept_rows(result))).count() == 0


def test_headers_are_resolved_per_release(spark):
    releases = [
        make_sheet(
            spark,
            "s",
            ["Area", "A", "B", "A"],
            ["x", "1", "2", "3"],
            ["short"],
            [],
            release=1,
        ),
        make_sheet(
            spark, "s", ["Area", None, "B ", "A"], ["y", "1", "2", "3"], release=2
        ),
        make_sheet(spark, "s", ["lost header"], ["z", "1"], release=3).filter(
            "row_no > 0"
        ),
        make_sheet(spark, "another", ["Area", "A"], ["w", "1"]),
    ]
    assert rows_of(read_sheet(union_by_name(releases), "s", ["A", "B"])) == [
        (1, 1, "x", [1.0, 2.0]),
        (1, 2, "short", [None, None]),
        (1, 3, None, [None, None]),
        (2, 1, "y", [3.0, None]),
        (3, 1, "z", [None, None]),
    ]


def test_region_totals_are_excluded_from_force_rows(spark):
    rows = [
        ["West Midlands ", "90"],
        ["West Midlands", "40"],
        ["WALES", "7"],
        ["North Wales", "2.5"],
        [None, "1"],
    ]
    offences = firearm_by_force(
        make_sheet(spark, "firearm_force", ["Area", YEAR_2017], *rows)
    )
    assert rows_of(offences, "year", "area", "offences") == [
        (2017, "North Wales", 2.5),
        (2017, "West Midlands", 40.0),
    ]


def test_air_weapons_are_excluded_by_row_position_and_fractions_sum_exactly(spark):
    rows = [["No injury", "0.1"]] * 11 + [["Slight injury", "500"]]
    injuries = firearm_by_injury(
        make_sheet(spark, "firearm_injury", ["Injuries", YEAR_2017], *rows).filter(
            "row_no <> 4"
        )
    )
    assert rows_of(injuries, "year", "lesser", "no_injury") == [(2017, None, 1)]


def test_sum_is_null_when_any_term_is_null(spark):
    location_sheet = make_sheet(
        spark,
        "firearm_location",
        ["Place", YEAR_2017],
        ["Bank", "5"],
        ["Building society", ".."],
    )
    assert rows_of(firearm_by_location(location_sheet), "year", "bank") == [
        (2017, None)
    ]


def test_rolling_year_filter_keeps_null_labels(spark):
    rows = [["YEAR ENDING March 2017", "1"], ["2008/09", "2"], [None, "3"]]
    offences = knife_by_offence(
        make_sheet(spark, "knife_offence", ["Period", "Rape"], *rows)
    )
    assert rows_of(offences, "year", "rape") == [(None, 3), (2009, 2)]


def test_year_is_forward_filled_before_rows_are_filtered(spark):
    deaths = make_sheet(
        spark,
        "deaths",
        ["Registration Year", "Area code", "Area name", "Deaths", "Deaths1"],
        [None, "R1", "Before any year", "1", "1"],
        ["2015.0", "E92000001", "England", "100", "60"],
        [None, None, None, None, None],
        ["..", " R1 ", "North", "10", "6"],
        ["99999999999", "R1", "North", "1", "1"],
    )
    assert rows_of(drug_deaths(deaths)) == [(1, 4, 2015, "R1", "North", 6.0, 4.0)]


def test_force_names_are_normalised(spark):
    labels = [
        "Avon & Somerset 2",
        "DYFED-POWYS",
        "London, City of",
        "London Region",
        "Wales",
    ]
    seizures = make_sheet(
        spark,
        "seizures_year",
        ["Force", "2016/17 7"],
        *[[label, "5"] for label in labels]
    )
    cleaned_df = drug_seizures(
        seizures,
        forces(spark, "Avon and Somerset", "Dyfed-Powys", "City of London", "Wales"),
    )
    assert cleaned_df.count() == 3 * 11
    assert rows_of(cleaned_df.dropna(), "year", "force_code") == [
        (2017, "AV"),
        (2017, "CI"),
        (2017, "DY"),
    ]


def test_taser_sheets_with_different_layouts_are_combined(spark):
    sheets = [
        make_sheet(
            spark,
            "taser_2009_13",
            ["Force", "Jan13 - Jun13", "Jul13-Dec13"],
            ["The Metropolitan Force", "1", "2"],
        ),
        make_sheet(
            spark,
            "taser_2014",
            ["Force", "Total", "Total8"],
            ["Avon & Somerset", "0", "7"],
            ["Metropolitan", "0"],
        ),
        make_sheet(
            spark,
            "taser_2015",
            ["Force", "Total"],
            ["The Metropolitan Force", "9"],
            [" avon and somerset", "8"],
        ),
    ]
    tasers = taser_use(
        union_by_name(sheets), forces(spark, "Avon and Somerset", "Metropolitan Police")
    )
    assert rows_of(tasers, "year", "force_code", "taser_incidents") == [
        (2013, "ME", 3.0),
        (2014, "AV", 7.0),
        (2014, "ME", None),
        (2015, "AV", 8.0),
    ]


def test_search_dimension_has_single_unknown_member(spark):
    rows = [
        (None, None, None, None),
        ("Foot ", "m", None, None),
        ("FOOT", "M", None, None),
    ]
    searches = spark.createDataFrame(
        rows, "search_type string, gender string, age_range string, legislation string"
    )
    members = dim_search_details(search_variants(searches))
    assert rows_of(members, "search_type", "gender", "searches") == [
        (None, None, 1),
        ("Foot", "m", 2),
    ]


def test_date_dimension_includes_months_starting_before_end_date(spark):
    assert [dim_date(spark, date(2018, 10, day)).count() for day in (1, 2, 18)] == [
        165,
        166,
        166,
    ]


def test_only_shotgun_sheet_accepts_header_variants(spark):
    rows = [
        "Police force area",
        "Firearms covered (revised)",
        "Shotguns covered (revised)",
    ], ["Kent", "1", "2"]
    assert rows_of(
        firearm_certificates(make_sheet(spark, "firearm_certs", *rows)), "weapons"
    ) == [(None,)]
    assert rows_of(
        shotgun_certificates(make_sheet(spark, "shotgun_certs", *rows)), "weapons"
    ) == [(2,)]
