"""Test that queries expressible in plain SQL return the same rows as their reference SQL."""

import pytest

from blotter.plain_sql import PlainSql
from blotter.plans.warehouse import build_warehouse
from blotter.queries import QUERIES
from blotter.session import settings
from tests.support import NO_BROADCAST_CONF, assert_same_rows

QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if name in PlainSql().names and not name.endswith("_build")
]
GENERATED_IDS = ("id", "fact_id", "yearly_force_id")


@pytest.fixture(scope="module")
def mart_dir(spark, rough_dir, expected_rough, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    report = build_warehouse(
        spark, rough_dir, str(warehouse_dir / "clean"), str(warehouse_dir / "mart")
    )
    assert_same_rows(report, expected_rough.table("warehouse_build"))
    return str(warehouse_dir / "mart")


def test_query_on_raw_tables_matches_reference(spark, rough_dir, expected_rough):
    assert_same_rows(
        QUERIES["taser_vs_weapons"](spark, rough_dir),
        expected_rough.table("taser_vs_weapons"),
    )


@pytest.mark.parametrize(
    "name",
    ["incident_counts", "clean_outcomes", "duplicate_street_rows", "knife_by_force"],
)
def test_query_matches_reference_with_broadcast_disabled(
    spark, tiny_dir, expected_tiny, name
):
    with settings(spark, NO_BROADCAST_CONF):
        assert_same_rows(QUERIES[name](spark, tiny_dir), expected_tiny.table(name))


@pytest.mark.parametrize(
    "name", ["clean_searches", "search_time_profile", "lsoa_boundaries", "drug_deaths"]
)
def test_query_matches_reference_in_other_time_zone_without_ansi_mode(
    spark, rough_dir, expected_rough, name
):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.ansi.enabled": "false",
        },
    ):
        assert_same_rows(QUERIES[name](spark, rough_dir), expected_rough.table(name))


def test_rejected_row_counts_match_reconciliation_unlocated_counts(
    spark, mart_dir, expected_rough
):
    summary = QUERIES["set_aside_summary"](spark, mart_dir)
    rejected_counts = dict(summary.groupBy("table_name").sum("row_count").collect())
    reconciliation = {
        row["source"]: row
        for row in expected_rough.table("incident_reconciliation").to_pylist()
    }
    (lsoa_count,) = expected_rough.query(
        "SELECT count(DISTINCT lsoa11cd) FROM area_lookup"
    )[0].to_pylist()

    assert rejected_counts["located_street"] == reconciliation["street"]["unlocated"]
    assert rejected_counts["area_hierarchy"] == lsoa_count - len(
        expected_rough.table("area_hierarchy")
    )
    assert rejected_counts["located_searches"] == reconciliation["search"]["unlocated"]
