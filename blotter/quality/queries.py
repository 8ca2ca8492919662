"""Named queries for the data quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.reshape import union_by_name
from blotter.plans.build import Build, derive_tables
from blotter.plans.catalog import CATALOG
from blotter.quality import coverage, keys, losses, staging
from blotter.session import run_concurrently
from blotter.sources.feeds import FEEDS
from blotter.sources.scratch import create_scratch_zone


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys in the raw tables."""
    tables = [
        "street_crimes",
        "lsoa_shapes",
        "england_deprivation",
        "wales_deprivation",
        "population_sheets",
    ]
    return keys.find_raw_key_violations(*derive_tables(spark, data_dir, *tables))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null keys and orphan rows for each foreign key in the stored star schema."""
    child_tables = [name for name, table in CATALOG.items() if table.foreign_keys]
    build = Build.open(spark, data_dir, store=child_tables)
    tables = build.named_tables(*child_tables)
    output_zone = create_scratch_zone(spark)

    def build_report(name: str) -> DataFrame:
        references = CATALOG[name].foreign_keys
        return keys.foreign_key_report(
            name, tables[name], references, build.parents(name), output_zone
        )

    return union_by_name(run_concurrently(spark, build_report, child_tables))


def check_orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report LSOA codes referenced by crimes but missing from the boundary, lookup, population or deprivation tables."""
    get_table = Build.open(spark, data_dir).table
    parents = {
        "boundaries": get_table("lsoa_boundaries"),
        "lookup": get_table("area_lookup").withColumnRenamed("lsoa11cd", "lsoa_code"),
        "population": get_table("lsoa_population"),
        "deprivation": union_by_name(
            [
                get_table("deprivation_ranks_england"),
                get_table("deprivation_ranks_wales"),
            ]
        ),
    }
    return keys.find_orphan_codes(get_table("clean_street"), parents)


def check_force_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forces missing from each force-level table by year."""
    build = Build.open(spark, data_dir)
    return coverage.force_coverage(
        build.named_tables(*coverage.FORCE_COLUMNS), build.table("forces")
    )


def force_label_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well each label in the force-level sheets matches an official force name."""
    return coverage.force_label_matches(
        *derive_tables(spark, data_dir, "sheet_rows", "forces")
    )


def check_geotag_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each force's crimes fall within their declared LSOA."""
    return losses.geotag_agreement(
        *derive_tables(spark, data_dir, "clean_street", "lsoa_index")
    )


def incident_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile crime and search row counts between staging and the fact table."""
    build = Build.open(spark, data_dir)
    force_index, lsoa_index, crosswalks = build.tables(
        "force_index", "lsoa_index", "crosswalks"
    )
    street = losses.reconcile(
        "street",
        *build.tables("street_crimes", "clean_street"),
        [force_index],
        crosswalks,
    )
    search = losses.reconcile(
        "search",
        *build.tables("stop_searches", "clean_searches"),
        [force_index, lsoa_index],
        crosswalks,
    )
    return union_by_name([street, search])


def set_aside_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected at each step of the warehouse build, by reason."""
    build = Build.open(spark, data_dir, store=losses.LOSSY_TABLES)
    side_outputs = run_concurrently(spark, build.side_output, losses.LOSSY_TABLES)
    return losses.count_rejected_rows(dict(zip(losses.LOSSY_TABLES, side_outputs)))


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crime and outcome labels missing from the crosswalks. Their incidents are excluded from the fact table."""
    street, searches, crosswalks = derive_tables(
        spark, data_dir, "clean_street", "clean_searches", "crosswalks"
    )
    return losses.unmapped_labels({"street": street, "search": searches}, crosswalks)


def duplicate_street_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the staged street crimes, and report duplicate counts by month and force."""
    zone = create_scratch_zone(spark)
    zone.write(
        "distinct_street",
        staging.deduplicate_crimes(*derive_tables(spark, data_dir, "street_crimes")),
    )
    return staging.count_duplicates(zone.read_all("distinct_street"))


def check_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged rows with cast failures, and count the occurrences of each invalid value."""
    invalid_df = staging.find_cast_failures(_load_staged_feeds(spark, data_dir))
    return staging.count_cast_failures(
        create_scratch_zone(spark).write("untypable_rows", invalid_df)
    )


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the three staged feeds."""
    return staging.profile_columns(_load_staged_feeds(spark, data_dir))


def _load_staged_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return Build.open(spark, data_dir).named_tables(*[feed.table for feed in FEEDS])
