"""Denormalised extract for dashboard tools."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.zone import Zone
from blotter.star.fact import join_dimensions

EXTRACT_TABLE = "dashboard_extract"

_DIMENSION_COLUMNS = {
    "dim_date": ["month", "season"],
    "dim_geo": [
        "region_code",
        "force_name",
        "lsoa_code",
        "rank_domain",
        "multiple_rank",
    ],
    "dim_crime_outcome": ["crime_class", "outcome_flag"],
    "dim_search_details": ["gender", "age_range"],
    "dim_yearly_force": ["seizures", "taser_incidents"],
    "dim_yearly_region": ["any_drug_pct"],
    "dim_yearly_national": ["gun_offence_homicide"],
    "dim_population": ["population"],
}


def flatten(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalise the star schema into one row per fact with non-null geography and date keys.

    Yearly measures are repeated on every row for their year and area, so they must not be summed.
    """
    joined = join_dimensions(
        facts.dropna(subset=["geo_id", "date_id"]), dimensions, _DIMENSION_COLUMNS
    )
    return joined.select(
        "source",
        "year",
        *[column for columns in _DIMENSION_COLUMNS.values() for column in columns],
    )


def publish_extract(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], zone: Zone
) -> DataFrame:
    """Overwrite the extract in `zone`, partitioned by region, and return the stored table.

    The data files retain `region_code`, so each partition directory can be shared on its own.
    """
    extract = flatten(facts, dimensions).withColumn("region", F.col("region_code"))
    return zone.write(EXTRACT_TABLE, extract, partition_by=["region"]).drop("region")


def list_region_partitions(zone: Zone) -> DataFrame:
    """List each region's current partition directory and row count. Unlisted directories are from earlier runs."""
    partition_dir = F.regexp_replace(F.input_file_name(), "/[^/]+$", "").alias("folder")
    row_locations = zone.read(EXTRACT_TABLE).select("region_code", partition_dir)
    return (
        row_locations.groupBy("region_code", "folder")
        .agg(F.count("*").alias("rows"))
        .orderBy("region_code")
    )
