"""Entry points wrapped as one-off queries. Each builds in scratch storage and returns its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.build import derive_tables
from blotter.plans.refresh import StreetIncidents
from blotter.plans.warehouse import build_clean_zone, build_warehouse
from blotter.sources.feeds import STREET, parse_numbered_lines
from blotter.sources.scratch import scratch_folder, create_scratch_zone


def clean_zone_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the full clean zone and return the row count of each table."""
    return build_clean_zone(spark, raw_dir, scratch_folder(spark))


def warehouse_build(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and validate the full star schema, and report row, id and orphan counts for each table."""
    scratch_dir = scratch_folder(spark)
    return build_warehouse(
        spark, raw_dir, f"{scratch_dir}/clean", f"{scratch_dir}/mart"
    )


def incident_delivery_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the street incidents, apply the pending delivery, and compare monthly counts before and after."""
    staged_df, feed_lines, force_index, crosswalks = derive_tables(
        spark, data_dir, "street_crimes", "feed_lines", "force_index", "crosswalks"
    )
    incidents = StreetIncidents(create_scratch_zone(spark), force_index, crosswalks)
    incidents.initialise(staged_df)
    return incidents.refresh(parse_numbered_lines(feed_lines, STREET))
