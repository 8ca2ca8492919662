"""Queries on incoming deliveries and spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.plans.build import derive_tables
from blotter.sources.deliveries import DeliveryMerge, store_staging
from blotter.sources.feeds import STREET, audit_files, parse_numbered_lines
from blotter.sources.scratch import create_scratch_zone
from blotter.sources.sheets import extract_period_cells


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every file in the pending delivery against its feed's schema."""
    return audit_files(*derive_tables(spark, data_dir, "feed_lines"))


def merge_street_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the pending delivery into a scratch copy of the street staging table and report on each file name."""
    staging_df, feed_lines = derive_tables(spark, data_dir, STREET.table, "feed_lines")
    zone = create_scratch_zone(spark)
    store_staging(zone, STREET.table, staging_df)
    merge = DeliveryMerge.plan(
        zone, STREET.table, parse_numbered_lines(feed_lines, STREET)
    )
    merge.apply()
    return merge.report()


def sheet_period_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the values under period headers from all sheets and releases into one long-format table."""
    return extract_period_cells(*derive_tables(spark, data_dir, "sheet_rows"))
