"""One query per star schema table. Each writes the table, validates its keys and returns the stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.build import Build, derive_tables, materialize_table
from blotter.star.dimensions import with_usage_count
from blotter.star.fact import DIMENSION_JOINS, denormalize_facts


def dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LSOA with its force, region, areas and eight deprivation ranks."""
    return materialize_table(spark, data_dir, "dim_geo")


def dim_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one population figure per year and LSOA."""
    return materialize_table(spark, data_dir, "dim_population")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly date dimension with the count of cleansed street crime records per month."""
    return with_usage_count(
        *derive_tables(spark, data_dir, "dim_date", "clean_street"),
        ["year", "month"],
        "crimes",
    )


def dim_yearly_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seizures, taser use, weapon offences and licensing per year and force."""
    return materialize_table(spark, data_dir, "dim_yearly_force")


def dim_yearly_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drug use, deaths and hospital admissions per year and region."""
    return materialize_table(spark, data_dir, "dim_yearly_region")


def dim_yearly_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national firearm and knife measures per year."""
    return materialize_table(spark, data_dir, "dim_yearly_national")


def dim_search_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observed combinations of search details with their search counts."""
    return materialize_table(spark, data_dir, "dim_search_details")


def dim_crime_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each combination of crime class and outcome flag with its incident count."""
    dimension, incidents = derive_tables(
        spark, data_dir, "dim_crime_outcome", "classify_incidents"
    )
    return with_usage_count(
        dimension, incidents, ["crime_class", "outcome_flag"], "incidents"
    )


def supp_seizures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seizures by drug, linked to the yearly force dimension."""
    return materialize_table(spark, data_dir, "supp_seizures")


def supp_certs_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return certificate holders by weapon and age band, linked to the yearly force dimension."""
    return materialize_table(spark, data_dir, "supp_certs_by_age")


def supp_certs_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return certificate holders by weapon and gender, linked to the yearly force dimension."""
    return materialize_table(spark, data_dir, "supp_certs_by_gender")


def fact_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored facts with their eight foreign keys resolved to dimension attributes."""
    build = Build.open(spark, data_dir, store=["fact_incident"])
    return denormalize_facts(
        build.table("fact_incident"), build.named_tables(*DIMENSION_JOINS)
    )
