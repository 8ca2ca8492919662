"""Primary key and referential integrity checks for the raw tables and the stored star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleansing.census import extract_welsh_lsoa_code
from blotter.functions.numbers import total
from blotter.operators.integrity import (
    compute_key_usage,
    find_key_violations,
    find_orphan_rows,
)
from blotter.operators.reshape import blank_row, cross_join_axes, union_by_name
from blotter.sources.scratch import materialise
from blotter.sources.zone import Zone


def find_raw_key_violations(
    street_crimes: DataFrame,
    lsoa_shapes: DataFrame,
    england: DataFrame,
    wales: DataFrame,
    population: DataFrame,
) -> DataFrame:
    """Find null and duplicate keys in five raw tables, which could cause join fan-out if left unhandled."""
    keys_by_table = {
        "population_sheets": population.selectExpr(
            "area_code AS key_code", "sheet_year AS key_year"
        ),
        "street_crimes": street_crimes.selectExpr("crime_id AS key_code"),
        "lsoa_shapes": lsoa_shapes.selectExpr("lsoa11cd AS key_code"),
        "england_deprivation": england.selectExpr("lsoa_code AS key_code"),
        "wales_deprivation": wales.select(extract_welsh_lsoa_code().alias("key_code")),
    }
    return union_by_name(
        find_key_violations(df, df.columns).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, df in keys_by_table.items()
    )


def find_orphan_codes(street: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Find the `lsoa_code` values that crimes reference but each parent table lacks, with their crime counts."""
    crime_counts = street.groupBy("lsoa_code").agg(F.count("*").alias("crimes"))
    parent_codes = [
        df.select("lsoa_code", F.lit(name).alias("parent"))
        for name, df in parents.items()
    ]
    missing_parents = [
        F.when(~F.bool_or(F.col("parent").eqNullSafe(name)), name) for name in parents
    ]
    grouped_by_code = union_by_name([crime_counts, *parent_codes]).groupBy("lsoa_code")
    return (
        grouped_by_code.agg(
            F.array(*missing_parents).alias("lacking"), F.sum("crimes").alias("crimes")
        )
        .select(F.explode("lacking").alias("parent"), "lsoa_code", "crimes")
        .dropna()
    )


def foreign_key_report(
    name: str,
    child: DataFrame,
    references: Mapping[str, str],
    parents: Mapping[str, DataFrame],
    output_zone: Zone,
) -> DataFrame:
    """Count the rows, null keys, distinct referenced keys and orphans for each foreign key of a stored table.

    `references` and `parents` map each key column to its dimension's name and DataFrame, respectively.
    Orphan rows are written to `output_zone` as `<name>_orphans`.
    """
    key_usage = materialise(compute_key_usage(child, parents))
    output_zone.write(f"{name}_orphans", find_orphan_rows(child, key_usage))

    all_foreign_keys = cross_join_axes(
        blank_row(child.sparkSession), key_column=references
    )
    parent_name = F.create_map(
        *[F.lit(value) for pair in references.items() for value in pair]
    )[F.col("key_column")]
    row_count = F.col("rows")
    return (
        union_by_name([key_usage, all_foreign_keys])
        .groupBy(F.lit(name).alias("child"), parent_name.alias("parent"))
        .agg(
            total(row_count).alias("child_rows"),
            total(F.when(F.isnull("key"), row_count)).alias("null_keys"),
            F.count("key").alias("parents_used"),
            total(F.when(F.col("is_orphan"), row_count)).alias("orphans"),
        )
    )
