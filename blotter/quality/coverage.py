"""Completeness and name-matching checks for the force-level statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleansing.forces import (
    ALL_ALIASES,
    BY_CODE,
    force_name_join_keys,
    build_force_name_lookup,
)
from blotter.operators.joins import lookup_join, explode_substrings
from blotter.operators.reshape import union_by_name
from blotter.sources.sheets import get_data_rows

# The column that identifies the force in each force-level table.
FORCE_COLUMNS = {
    "taser_use": "force_code",
    "drug_seizures": "force_code",
    "firearm_certificates": "force_name",
    "shotgun_certificates": "force_name",
    "firearm_dealers": "force_name",
    "certificate_holders": "force_name",
    "firearm_by_force": "area",
    "knife_by_force": "area",
}
# The sheets whose rows are labelled by force.
FORCE_SHEETS = (
    "firearm_force",
    "knife_force",
    "seizures_year",
    "seizures_drug",
    "taser_2009_13",
    "taser_2014",
    "taser_2015",
    "taser_2016",
)


def force_coverage(tables: Mapping[str, DataFrame], forces: DataFrame) -> DataFrame:
    """Count the forces present and list the missing force codes per table, release and year."""

    def select_force_keys(name: str) -> DataFrame:
        column = FORCE_COLUMNS[name]
        join_keys = force_name_join_keys(
            column, BY_CODE if column == "force_code" else "name"
        )
        return tables[name].select(
            F.lit(name).alias("table_name"), "release_id", "year", *join_keys
        )

    name_lookup = build_force_name_lookup(forces, {"name": ALL_ALIASES})
    # Both collected arrays are bounded: each holds at most one entry per force.
    all_codes = forces.agg(F.sort_array(F.collect_list("force_code"))).scalar()
    found_codes = (
        lookup_join(
            union_by_name(map(select_force_keys, tables)).dropna(subset="year"),
            name_lookup,
            ["naming", "spelling"],
        )
        .groupBy("table_name", "release_id", "year")
        .agg(F.collect_set("force_code").alias("found"))
    )
    return found_codes.withColumn(
        "missing", F.array_except(all_codes, "found")
    ).selectExpr(
        "table_name",
        "release_id",
        "year",
        "CAST(size(found) AS BIGINT) AS forces_found",
        "CAST(size(missing) AS BIGINT) AS forces_missing",
        "array_join(missing, ',') AS missing_codes",
    )


def force_label_matches(sheet_rows: DataFrame, forces: DataFrame) -> DataFrame:
    """Match every label in the force-level sheets against the official force names.

    Each label is classified as 'exact', 'contained' (a substring of one name), 'ambiguous' (of several) or 'unknown'.
    """
    normalised_label = F.lower(
        F.trim(
            F.replace(F.regexp_replace("label", "[0-9]", ""), F.lit("&"), F.lit("and"))
        )
    )
    labels = (
        get_data_rows(sheet_rows.filter(F.col("sheet").isin(*FORCE_SHEETS)))
        .groupBy("sheet", normalised_label.alias("label"))
        .agg(F.count("*").alias("row_count"))
        .filter("label <> ''")
    )
    matches = (
        labels.join(explode_substrings(forces, "force_name", "label"), "label", "left")
        .groupBy("sheet", "label", "row_count")
        .agg(
            F.count("force_code").alias("candidates"),
            F.min(
                F.when(F.lower("force_name") == F.col("label"), F.col("force_code"))
            ).alias("equal"),
            F.min("force_code").alias("candidate"),
        )
    )
    candidate_count = F.col("candidates")
    match_type = (
        F.when(F.isnotnull("equal"), "exact")
        .when(candidate_count == 1, "contained")
        .when(candidate_count > 1, "ambiguous")
        .otherwise("unknown")
    )
    force_code = F.coalesce("equal", F.when(candidate_count == 1, F.col("candidate")))
    return matches.withColumns({"verdict": match_type, "force_code": force_code}).drop(
        "equal", "candidate"
    )
