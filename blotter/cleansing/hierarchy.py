"""The hierarchy of LSOA, police force and region.

No source maps LSOAs to forces, so the mapping is inferred from the locations of each LSOA's crimes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.text import is_one_of, match_key
from blotter.operators.changes import count_by_keys
from blotter.operators.dispositions import disposition
from blotter.operators.joins import lookup_join, salted_join
from blotter.operators.windows import top_n_per_key


def policed_regions(area_lookup: DataFrame) -> DataFrame:
    """Return the distinct region codes and names for England and Wales."""
    regions_df = area_lookup.filter(
        F.isnotnull("rgn11cd") & ~is_one_of("rgn11nm", ["Scotland"])
    )
    return regions_df.selectExpr(
        "rgn11cd AS region_code", "rgn11nm AS region_name"
    ).distinct()


def listed_lsoas(area_lookup: DataFrame, dealers: DataFrame) -> DataFrame:
    """Deduplicate the area lookup to one row per LSOA and flag its eligibility for the hierarchy.

    An LSOA's region must be `covered` by the statistics. Crimes are joined on LSOA name, so when
    several codes share a name, only the first by output area code gets a `name_key`.
    """
    lsoas_df = top_n_per_key(area_lookup, ["lsoa11cd"], ["oa11cd"]).withColumns(
        {"name_key": match_key("lsoa11nm"), "region_key": match_key("rgn11nm")}
    )
    first_per_name_df = lsoas_df.groupBy("name_key").agg(
        F.min("oa11cd").alias("first_of_name")
    )
    regions_df = dealers.select(match_key("region").alias("region_key")).distinct()
    coverage_df = regions_df.selectExpr(
        "region_key", "region_key <> 'scotland' AS covered"
    )
    return lookup_join(
        salted_join(lsoas_df, first_per_name_df, ["name_key"]),
        coverage_df,
        ["region_key"],
    ).selectExpr(
        "lsoa11cd AS lsoa_code",
        "lsoa11nm AS lsoa_name",
        "rgn11cd AS region_code",
        "rgn11nm AS region_name",
        "IF(oa11cd = first_of_name, name_key, NULL) AS name_key",
        "covered IS TRUE AS covered",
    )


def reporting_forces(seizures: DataFrame) -> DataFrame:
    """Return the distinct codes of the forces covered by the statistics."""
    return seizures.select("force_code").distinct()


def force_votes(street: DataFrame) -> DataFrame:
    """Count geotagged crimes per LSOA name and force."""
    return count_by_keys(
        street, match_key("lsoa_name").alias("name_key"), "force_code", "force_name"
    )


def area_hierarchy(lsoas: DataFrame, forces: DataFrame, votes: DataFrame) -> DataFrame:
    """Assign each LSOA in `listed_lsoas` to the force in `reporting_forces` with the highest `force_votes` count.

    Ties are broken by the lowest force code. LSOAs that cannot be assigned are tagged with a rejection reason.
    """
    crime_counts_df = lookup_join(votes, forces, ["force_code"], "inner")
    top_force_df = top_n_per_key(
        crime_counts_df, ["name_key"], [F.desc("count"), "force_code"]
    )
    return salted_join(lsoas, top_force_df, ["name_key"]).select(
        "lsoa_code",
        "lsoa_name",
        "force_code",
        "force_name",
        "region_code",
        "region_name",
        disposition(
            repeated_name=F.isnull("name_key"),
            region_not_covered=~F.col("covered"),
            no_crime=F.isnull("force_code"),
        ),
    )


def compute_force_region_overlap(lsoas: DataFrame) -> DataFrame:
    """Compute LSOA counts and shares per force and region, and flag each force's main region."""
    overlap_df = (
        lsoas.dropna(subset="region_code")
        .groupBy("force_code", "region_code")
        .agg(F.count("*").alias("lsoas"))
    )
    force_window = Window.partitionBy("force_code")
    region_window = Window.partitionBy("region_code")
    return overlap_df.withColumns(
        {
            "force_share": F.col("lsoas") / F.sum("lsoas").over(force_window),
            "region_share": F.col("lsoas") / F.sum("lsoas").over(region_window),
            "is_main": F.row_number().over(
                force_window.orderBy(F.desc("lsoas"), "region_code")
            )
            == 1,
        }
    )
