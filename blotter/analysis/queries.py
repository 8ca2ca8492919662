"""Analysis query entry points. Each reads its tables from a built mart or derives them from a raw data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.analysis import (
    context,
    dashboard,
    estimates,
    extract,
    maps,
    models,
    trends,
)
from blotter.analysis.counts import load_fact_counts, load_located_counts
from blotter.cleansing.classify import classify_street
from blotter.operators.dispositions import get_kept_rows
from blotter.plans.build import Build, derive_tables
from blotter.sources.scratch import create_scratch_zone
from blotter.star.dimensions import calendar_months
from blotter.star.fact import DIMENSION_JOINS
from blotter.star.yearly import force_years


def force_year_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count street crimes by force, year and crime class."""
    return trends.count_by_force_year_class(
        *derive_tables(spark, data_dir, "located_street", "crosswalks")
    )


def incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per region, force and LSOA by year and crime class, for the main dashboard map."""
    return maps.incident_counts(load_located_counts(Build.open(spark, data_dir)))


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the LSOAs with incident counts above the mean, per year and crime class."""
    return maps.find_hotspots(load_located_counts(Build.open(spark, data_dir)))


def area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's yearly incident count, population, size and rates, for the dashboard tooltips."""
    build = Build.open(spark, data_dir)
    return maps.area_profile(
        load_fact_counts(build, "dim_geo"), *build.tables("dim_geo", "dim_population")
    )


def dashboard_map_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return area counts and rates for every level, year, region and class combination, flagging areas above the mean."""
    return dashboard.query_map_views(Build.open(spark, data_dir))


def drug_harm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare drug seizures with deaths and hospital admissions per drug user, by region and year."""
    return context.drug_harm(
        *derive_tables(
            spark,
            data_dir,
            "dim_yearly_region",
            "dim_yearly_force",
            "dim_geo",
            "dim_population",
        )
    )


def deprivation_vs_crime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each deprivation rank with each crime class, separately for England and Wales."""
    build = Build.open(spark, data_dir)
    counts = load_fact_counts(build, "dim_geo", "dim_crime_outcome")
    return context.correlate_deprivation_with_crime(
        counts, *build.tables("dim_geo", "dim_crime_outcome")
    )


def taser_vs_weapons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare taser use with weapon and violent incident counts, by force and year."""
    build = Build.open(spark, data_dir)
    counts = load_fact_counts(build, "dim_geo", "dim_yearly_force", "dim_crime_outcome")
    return context.taser_vs_weapons(
        counts, *build.tables("dim_yearly_force", "dim_crime_outcome")
    )


def licensed_vs_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate licensed firearms with firearm offences across forces, per year and overall."""
    yearly_force, as_of = derive_tables(spark, data_dir, "dim_yearly_force", "as_of")
    return context.correlate_licensing_with_offences(yearly_force, force_years(as_of))


def search_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches by season, day of the week and hour."""
    return trends.search_time_profile(*derive_tables(spark, data_dir, "clean_searches"))


def monthly_crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly street incidents per force and class, with a rolling 12-month total and year-on-year change."""
    street, crosswalks, as_of = derive_tables(
        spark, data_dir, "located_street", "crosswalks", "as_of"
    )
    return trends.compute_monthly_trend(
        get_kept_rows(classify_street(street, crosswalks)), calendar_months(as_of)
    )


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise the star schema into one wide table and write it partitioned by region."""
    build = Build.open(spark, data_dir)
    return extract.publish_extract(
        build.table("fact_incident"),
        build.named_tables(*DIMENSION_JOINS),
        create_scratch_zone(spark),
    )


def approx_distinct_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct crimes and map points by reporting force and year, with totals."""
    return estimates.estimate_distinct_crimes(
        *derive_tables(spark, data_dir, "clean_street")
    )


def approx_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of crimes per LSOA for each year."""
    return estimates.estimate_area_quantiles(
        *derive_tables(spark, data_dir, "clean_street")
    )


def approx_busiest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which map points account for a disproportionate share of all crimes."""
    return estimates.estimate_frequent_points(
        *derive_tables(spark, data_dir, "clean_street")
    )


def crime_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each English LSOA's observed crime level and the level predicted from its deprivation ranks."""
    return models.predict_crime_levels(
        *derive_tables(spark, data_dir, "clean_street", "deprivation_ranks_england")
    )


def search_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of action for searches from 2018 onwards, training on earlier years."""
    return models.predict_search_outcomes(
        *derive_tables(spark, data_dir, "clean_searches", "crosswalks")
    )


def area_crime_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster LSOAs by their mix of crime classes."""
    return models.cluster_by_crime_mix(
        *derive_tables(spark, data_dir, "clean_street", "crosswalks")
    )
