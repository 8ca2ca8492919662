"""End-to-end tests against hand-computed results for the synthetic dataset in `county`."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pytest import approx

from blotter.cleansing.classify import VIOLENCE
from blotter.operators.integrity import IntegrityError
from blotter.plans.build import Build
from blotter.plans.catalog import CATALOG, MART_TABLES, COUNT_TABLES
from blotter.plans.star_refresh import refresh_warehouse
from blotter.plans.warehouse import build_warehouse
from blotter.queries import QUERIES
from blotter.sources.feeds import SEARCH, STREET, get_rejected_lines
from blotter.sources.zone import Zone
from blotter.star.fact import DIMENSION_JOINS
from tests.county import DINAS_LSOA_CODE, write_county
from tests.support import write_feed_file, rows_of, stop_before_publishing

ALL_ROWS = "true"
CITY_OF_LONDON = "London, City of"

# Query name -> (filter condition, columns to select (all if empty), *expected rows).
SHEET_CASES = {
    "firearm_certificates": (
        ALL_ROWS,
        "",
        (
            2,
            1,
            2016,
            "North East",
            "Northumbria",
            10,
            1,
            20,
            2,
            30,
            3,
            4,
            100,
            200,
            1.5,
        ),
        (2, 2, 2016, "London", CITY_OF_LONDON, 5, None, 6, 0, 0, 0, 1, 7, 8, None),
    ),
    "shotgun_certificates": (
        "row_no = 1",
        "",
        (2, 1, 2016, "North East", "Northumbria", 1, 1, 1, 1, 1, 50, 60, 2.5),
    ),
    "firearm_dealers": (
        "row_no <> 2",
        "",
        (2, 1, 2016, "North East", "Northumbria", 4, 3, 2, 1, 8, 9),
        (2, 3, 2017, "Wales", "Dyfed-Powys", None, None, None, None, None, 5),
    ),
    "certificate_holders": (
        "row_no = 1",
        "",
        (2, 1, 2016, "London", "london, city of", *range(1, 18)),
    ),
    "holders_by_gender": (
        "row_no = 2",
        "",
        (2, 2, None, "North East", "Northumbria", 99, *[None] * 5),
    ),
    "holders_by_age": (
        "row_no = 1",
        "",
        (2, 1, 2016, "London", "london, city of", *range(7, 18)),
    ),
    "firearm_by_offence": (
        ALL_ROWS,
        "year homicide attempted_murder robbery",
        (2006, 3, 7, None),
        (2016, 2, 9, None),
    ),
    "knife_by_quarter": (
        ALL_ROWS,
        "year quarter minor fine",
        (2016, 1, 3, 1),
        (2016, 4, 4, None),
        (2017, 2, 5, 5),
    ),
    "knife_by_force": (
        ALL_ROWS,
        "row_no year area offences",
        (1, 2016, "Northumberland", 30),
        (2, 2016, "northumberland", 30),
        (2, 2017, "northumberland", 35),
    ),
    "seizures_by_drug": (
        "seizures IS NOT NULL OR drug LIKE 'Meph%'",
        "year force_code drug seizures",
        (2017, "F3", "Cannabis", 11),
        (2017, "F3", "Mephedrone noninjection", None),
        (2017, "F3", "Unknown", 1),
    ),
    "drug_admissions": (
        "year = 2016",
        "region_code gender mental_admissions poison_admissions",
        ("R1", "Female", None, 40),
        ("R1", "Female", 4, 40),
        ("R1", "Male", 3, 30),
        ("R1", "Male", 5, 30),
    ),
    "drug_admissions_wide": (
        "year > 2014",
        "",
        (2, 2015, "R1", None, None, None, None),
        (2, 2016, "R1", 8, 4, 60, 80),
        (2, 2017, "R1", 2, 4, 20, 40),
    ),
    "drug_survey": (
        "users_pct IS NOT NULL",
        "row_no year region_code drug users_pct",
        (2, 2016, "R1", "Any drug", 10),
        (3, 2016, "R1", "Any drug", 15),
        (5, 2016, "R1", "Cannabis", 5),
    ),
    "drug_survey_wide": ("year = 2016", "", (2, 2016, "R1", 12.5, 5, *[None] * 5)),
    "deprivation_ranks_england": (
        "lsoa_code = 'E1'",
        "multiple_rank crime_rank",
        (7.9, 3),
        (9, 2),
    ),
    "deprivation_ranks_wales": (
        ALL_ROWS,
        "",
        (DINAS_LSOA_CODE, 5, None, None, None, None, 8, 6, 9, None),
    ),
    "lsoa_population": (
        "lsoa_code IS NULL OR lsoa_code = 'E1'",
        "year lsoa_code population",
        (2011, "E1", 31.5),
        (2016, None, None),
        (2016, "E1", 1000),
        (2016, "E1", 1200),
    ),
}
STAR_CASES = {
    "classify_incidents": (
        ALL_ROWS,
        "",
        ("search", 2016, 7, "F1", "E2", "Drugs", False),
        ("search", 2016, 7, "F2", "E2", "Drugs", False),
        ("search", 2016, 8, "F1", "E3", "Weapons", True),
        ("street", None, None, "F3", DINAS_LSOA_CODE, "Drugs", True),
        *[("street", 2016, 7, "F1", "E1", "Drugs", True)] * 2,
        ("street", 2016, 7, "F1", "E2", "Weapons", False),
        ("street", 2016, 8, "F2", "E2", VIOLENCE, True),
        ("street", 2018, 1, "F2", "E2", "Drugs", False),
    ),
    # Beeton maps to the City, which has most of its crimes. Ceeton has a population but no crimes, so no dim_geo row.
    "fact_incident": (
        ALL_ROWS,
        "search_type year month lsoa_code crime_class force_code region_code national_year population",
        (None, None, None, DINAS_LSOA_CODE, "Drugs", None, None, None, None),
        *[(None, 2016, 7, "E1", "Drugs", "F1", "R1", 2016, 1200)] * 2,
        (None, 2016, 7, "E2", "Weapons", "F2", "R2", 2016, 0),
        (None, 2016, 8, "E2", VIOLENCE, "F2", "R2", 2016, 0),
        (None, 2018, 1, "E2", "Drugs", "F2", "R2", None, None),
        ("Person", 2016, 8, None, "Weapons", None, None, 2016, 500),
        *[("Vehicle", 2016, 7, "E2", "Drugs", "F2", "R2", 2016, 0)] * 2,
    ),
    "dim_geo": (
        ALL_ROWS,
        "lsoa_code force_code region_name lsoa_sq_km rank_domain multiple_rank crime_rank housing_services_rank",
        ("E1", "F1", "North East", approx(7892, rel=1e-3), "England", 7, 2, None),
        ("E2", "F2", "London", approx(7892, rel=1e-3), "England", 1, None, None),
        (DINAS_LSOA_CODE, "F3", "Wales", approx(7386, rel=1e-3), "Wales", 5, 8, 6),
    ),
    "dim_population": (
        ALL_ROWS,
        "year lsoa_code lsoa_name population",
        (2011, "E1", "Ayton", 31.5),
        (2016, "E1", "Ayton", 1200),
        (2016, "E2", "Beeton", 0),
        (2016, "E3", "Ceeton", 500),
    ),
    "dim_yearly_force": (
        "year = 2016",
        "",
        (2016, "F1", "Northumbria", 70, 12, 30, None, 32, 10, 150, 260, 9),
        (2016, "F2", "City of London", 80, 3, None, 2.5, 15, None, 10, 12, 2),
        (2016, "F3", "Dyfed-Powys", *[None] * 9),
    ),
    "dim_yearly_region": (
        "year = 2016 AND region_code <> 'R3'",
        "",
        (2016, "R1", "North East", 12.5, 5, *[None] * 5, 20, 10, 8, 4, 60, 80),
        (2016, "R2", "London", *[None] * 13),
    ),
    "dim_yearly_national": (
        "year IN (2006, 2016, 2017, 2018)",
        "year gun_offence_homicide knife_case_minor knife_case_fine",
        (2006, 3, None, None),
        (2016, 2, 7, 1),
        (2017, None, None, None),
    ),
    "supp_seizures": (
        "seizures IS NOT NULL",
        "",
        (2017, "F3", "Dyfed-Powys", "Cannabis", 11, True),
        (2017, "F3", "Dyfed-Powys", "Unknown", 1, True),
    ),
    "supp_certs_by_age": (
        "age_range IN ('0-13', '65+') AND linked",
        "",
        (2016, "F2", CITY_OF_LONDON, "Firearm", "65+", 11, True),
        (2016, "F2", CITY_OF_LONDON, "Shotgun", "0-13", 12, True),
        (2016, "F2", CITY_OF_LONDON, "Shotgun", "65+", 17, True),
    ),
    "supp_certs_by_gender": (
        "certificates IN (1, 5, 6, 99)",
        "",
        (None, "F1", "Northumbria", "Firearm", "Female", 99, False),
        (2016, "F2", CITY_OF_LONDON, "Firearm", "Female", 1, True),
        (2016, "F2", CITY_OF_LONDON, "Shotgun", "Male", 5, True),
        (2016, "F2", CITY_OF_LONDON, "Shotgun", "Unknown", 6, True),
    ),
}
REPORT_CASES = {
    "area_profile": (
        "level = 'force' AND area_code <> 'F3'",
        "area_code year incidents population per_1000_people per_sq_km",
        ("F1", 2016, 2, 1200, approx(2 / 1.2), approx(2 / 7892, rel=1e-3)),
        ("F1", 2018, 0, None, None, 0),
        ("F2", 2016, 4, 0, None, approx(4 / 7892, rel=1e-3)),
        ("F2", 2018, 1, None, None, approx(1 / 7892, rel=1e-3)),
    ),
    "dashboard_map_views": (
        "level = 'region' AND region_code IS NULL AND crime_class IS NULL",
        "year area_code incidents population threshold shown",
        (None, "R1", 2, None, approx(8 / 3), False),
        (None, "R2", 5, None, approx(8 / 3), True),
        (None, "R3", 1, None, approx(8 / 3), False),
        (2016, "R1", 2, 1200, 3, False),
        (2016, "R2", 4, 0, 3, True),
        (2018, "R2", 1, None, 1, False),
    ),
    "drug_harm": (
        "year = 2016",
        "",
        (2016, "R1", "North East", 70, 150, 30, 152, 0.2, approx(152 / 150)),
    ),
    "taser_vs_weapons": (
        "year = 2016",
        "",
        (2016, "F1", "Northumbria", 12, 0, 0, None),
        (2016, "F2", "City of London", 3, 1, 1, 1500),
        (2016, "F3", "Dyfed-Powys", None, 0, 0, None),
    ),
    "lsoa_force_overlay": (
        ALL_ROWS,
        "",
        ("E1", "F1", 1, "F1"),
        ("E2", "F1", 0.5, "F2"),
        ("E2", "F2", 0.5, "F2"),
        ("E3", "F1", 1, None),
        (DINAS_LSOA_CODE, "F3", 1, "F3"),
    ),
    "check_force_coverage": (
        "year = 2016",
        "table_name release_id forces_found forces_missing missing_codes",
        ("certificate_holders", 2, 1, 2, "F1,F3"),
        ("drug_seizures", 1, 1, 2, "F2,F3"),
        ("drug_seizures", 2, 3, 0, ""),
        ("firearm_by_force", 2, 1, 2, "F1,F3"),
        ("firearm_certificates", 2, 2, 1, "F3"),
        ("firearm_dealers", 2, 2, 1, "F3"),
        ("knife_by_force", 2, 1, 2, "F2,F3"),
        ("shotgun_certificates", 2, 2, 1, "F3"),
        ("taser_use", 2, 2, 1, "F3"),
    ),
    "force_label_matches": (
        "sheet = 'seizures_year' OR label = 'o'",
        "",
        ("seizures_year", "dyfed", 1, 1, "contained", "F3"),
        ("seizures_year", "london, city of", 1, 0, "unknown", None),
        ("seizures_year", "northumbria", 2, 1, "exact", "F1"),
        ("taser_2016", "o", 1, 3, "ambiguous", None),
    ),
    "check_orphan_codes": (
        ALL_ROWS,
        "",
        ("boundaries", "X9", 1),
        ("deprivation", "X9", 1),
        ("lookup", "X9", 1),
        ("population", DINAS_LSOA_CODE, 1),
        ("population", "X9", 1),
    ),
    "check_primary_keys": (
        ALL_ROWS,
        "",
        ("england_deprivation", "E1", None, "repeated", 2),
        ("population_sheets", None, 2016, "null", 1),
        ("population_sheets", "E1", 2016, "repeated", 2),
        ("street_crimes", None, None, "null", 1),
        ("street_crimes", "a", None, "repeated", 2),
        ("wales_deprivation", None, None, "null", 1),
    ),
    "check_foreign_keys": (
        ALL_ROWS,
        "",
        ("fact_incident", "dim_crime_outcome", 9, 0, 5, 0),
        ("fact_incident", "dim_date", 9, 1, 3, 0),
        ("fact_incident", "dim_geo", 9, 1, 3, 0),
        ("fact_incident", "dim_population", 9, 2, 3, 0),
        ("fact_incident", "dim_search_details", 9, 0, 3, 0),
        ("fact_incident", "dim_yearly_force", 9, 2, 3, 0),
        ("fact_incident", "dim_yearly_national", 9, 2, 1, 0),
        ("fact_incident", "dim_yearly_region", 9, 2, 3, 0),
        ("supp_certs_by_age", "dim_yearly_force", 22, 11, 1, 0),
        ("supp_certs_by_gender", "dim_yearly_force", 12, 6, 1, 0),
        ("supp_seizures", "dim_yearly_force", 20, 0, 1, 0),
    ),
    "check_geotag_agreement": (
        ALL_ROWS,
        "",
        ("City", 2, 2, 0, 0, 0),
        ("North", 5, 3, 1, 0, 1),
        ("West", 1, 1, 0, 0, 0),
    ),
    "incident_reconciliation": (
        ALL_ROWS,
        "",
        ("search", 3, 0, 1, 1, 0, 0, 3),
        ("street", 9, 1, 1, 0, 1, 0, 6),
    ),
    "unmapped_labels": (
        ALL_ROWS,
        "",
        ("street", "crime", "robbery", 1),
        ("street", "outcome", "let off", 1),
    ),
    "set_aside_summary": (
        ALL_ROWS,
        "",
        ("area_hierarchy", "no_crime", 1),
        ("area_hierarchy", "region_not_covered", 1),
        ("classify_incidents", "unmapped_crime", 1),
        ("located_searches", "no_point", 1),
        ("located_street", "no_force", 1),
    ),
}
HAND_COMPUTED_CASES = SHEET_CASES | STAR_CASES | REPORT_CASES


@pytest.fixture(scope="module")
def county_mart(spark, tmp_path_factory):
    return build_county_mart(spark, tmp_path_factory.mktemp("county"))


def build_county_mart(spark, base_dir: Path) -> str:
    build_warehouse(
        spark,
        write_county(base_dir / "raw"),
        str(base_dir / "clean"),
        str(base_dir / "mart"),
    )
    return str(base_dir / "mart")


def drop_generated_ids(df):
    return df.drop("id", "fact_id", "yearly_force_id")


@pytest.mark.parametrize("name", HAND_COMPUTED_CASES)
def test_query_returns_expected_rows(spark, county_mart, name):
    condition, columns, *expected = HAND_COMPUTED_CASES[name]
    assert (
        rows_of(
            drop_generated_ids(QUERIES[name](spark, county_mart)).filter(condition),
            *columns.split(),
        )
        == expected
    )


@contextmanager
def without_values(files):
    """Temporarily corrupt the data pages of Parquet files. Footers stay intact, so rows can still be counted."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def assert_incremental_load_reads_only_affected_year(
    spark, tmp_path, mart, monkeypatch
):
    """Load an April 2018 crime and search in Ayton, which change no dimension, and check other years are not read."""
    write_feed_file(
        tmp_path / "april",
        "a3/2018-04-street.csv",
        STREET.header,
        "i,2018-04,,,0.5,50.5,,E1,Ayton,Drugs,,",
    )
    search_line = "Person,2018-04-01T10:00:00,,,50.5,0.5,male,,,,,Firearms,,,"
    paths = (
        write_feed_file(
            tmp_path / "april", "a3/2018-04-search.csv", SEARCH.header, search_line
        ),
        mart,
        f"{tmp_path}/staging",
    )

    # Changing the dimensions' surrogate keys would orphan only the fact rows of other years.
    with monkeypatch.context() as patch, pytest.raises(
        IntegrityError, match="fact_incident .* without a parent"
    ):
        patch.setattr(
            "blotter.plans.star_update.keep_ids",
            lambda members, *_: members.withColumn("id", -members.id),
        )
        refresh_warehouse(spark, *paths)

    tables = "street_crimes stop_searches clean_street located_street clean_searches located_searches fact_incident"
    files = [
        file
        for name in tables.split()
        for file in tmp_path.glob(f"*/{name}/**/*.parquet")
    ]
    with without_values([file for file in files if "year=2018" not in file.parts]):
        report = rows_of(
            refresh_warehouse(spark, *paths).filter("rows_added + rows_removed > 0")
        )
    assert report == [("fact_incident", 11, 13, 2, 0)]

    build = Build.open(spark, mart)
    assert build.table("fact_incident").select("fact_id").distinct().count() == 13
    for name in COUNT_TABLES:
        assert rows_of(build.table(name)) == rows_of(
            CATALOG[name].make(*build.tables(*CATALOG[name].inputs))
        )


def test_refresh_reassigns_one_lsoa_and_adds_another(spark, tmp_path, monkeypatch):
    """The restated file moves Beeton's 2018 crime from the City to Northumbria and adds Ceeton's first crime."""
    street_lines = [
        "d,2018-01,,,1.75,50.5,,E2,Beeton,Drugs,,",
        "h,2018-02,,,0.25,51.25,,E3,Ceeton,Drugs,,",
        "cut,off",
    ]
    search_lines = ["Person,2018-03-01T10:00:00,,,50.5,0.5,male,,,,,Firearms,,,"]
    (tmp_path / "delivery/a2").mkdir(parents=True)
    for feed, lines in ((STREET, street_lines), (SEARCH, search_lines)):
        (tmp_path / f"delivery/a2/new-{feed.suffix}").write_bytes(
            "\r\n".join([feed.header, *lines]).encode()
        )
    mart = build_county_mart(spark, tmp_path)
    paths = (str(tmp_path / "delivery"), mart, str(tmp_path / "staging"))
    before = Build.open(spark, mart)

    with stop_before_publishing("supp_seizures"):
        refresh_warehouse(spark, *paths)
    assert Build.open(spark, mart).table("fact_incident").count() == 9
    assert rows_of(refresh_warehouse(spark, *paths)) == [
        ("dim_crime_outcome", 12, 12, 0, 0),
        ("dim_date", 166, 166, 0, 0),
        ("dim_geo", 3, 4, 2, 1),
        ("dim_population", 4, 4, 0, 0),
        ("dim_search_details", 3, 3, 1, 1),
        ("dim_yearly_force", 30, 20, 0, 10),
        ("dim_yearly_national", 13, 13, 0, 0),
        ("dim_yearly_region", 42, 42, 0, 0),
        ("fact_incident", 9, 11, 8, 6),
        ("supp_certs_by_age", 22, 11, 0, 11),
        ("supp_certs_by_gender", 12, 6, 0, 6),
        ("supp_seizures", 20, 20, 0, 0),
    ]

    after = Build.open(spark, mart)
    staging = Zone(spark, paths[2])
    assert rows_of(
        get_rejected_lines(staging.read_all("street_crimes_delivery")), "line"
    ) == [("cut,off",)]
    for name in DIMENSION_JOINS:
        key_exprs = [f"lower({column})" for column in CATALOG[name].natural_key]
        old, new = (
            build.table(name).selectExpr(f"array({', '.join(key_exprs)}) AS key", "id")
            for build in (before, after)
        )
        assert (
            old.join(new.toDF("key", "new_id"), "key").filter("id <> new_id").isEmpty()
        )
    (unchanged_file,) = set(before.table("fact_incident").inputFiles()) & set(
        after.table("fact_incident").inputFiles()
    )
    assert "year=__HIVE_DEFAULT_PARTITION__" in unchanged_file
    for name in (
        "clean_street",
        "located_street",
        "clean_searches",
        "located_searches",
    ):
        old, new = (
            set(build.with_side_output(name).inputFiles()) for build in (before, after)
        )
        assert (
            old & new and new - old and all("year=2018" in file for file in old ^ new)
        )

    for feed in (STREET, SEARCH):
        after.table(feed.table).write.parquet(
            str(tmp_path / f"raw/{feed.table}.parquet"), mode="overwrite"
        )
    rebuilt, refreshed = (
        QUERIES["fact_incident"](spark, data_dir)
        for data_dir in (str(tmp_path / "raw"), mart)
    )
    assert rows_of(drop_generated_ids(refreshed)) == rows_of(
        drop_generated_ids(rebuilt)
    )

    assert (
        refresh_warehouse(spark, *paths)
        .filter("rows_added + rows_removed > 0")
        .isEmpty()
    )
    after_rerun = Build.open(spark, mart)
    assert all(
        after_rerun.published.tables[name][1] == after.published.tables[name][1]
        for name in MART_TABLES
    )
    assert_incremental_load_reads_only_affected_year(spark, tmp_path, mart, monkeypatch)
