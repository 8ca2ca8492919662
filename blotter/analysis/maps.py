"""Aggregations for the dashboard map.

The input `counts` holds facts pre-aggregated by year and the geography and crime outcome foreign keys.
Joining dimensions after aggregation keeps the joins small and avoids inflating measures through fan-out.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import total
from blotter.operators.joins import lookup_join
from blotter.operators.reshape import cross_join_axes
from blotter.sources.scratch import materialise
from blotter.star.fact import join_dimension

GEO_LEVELS = ("region", "force", "lsoa")


def enrich_located_counts(
    counts: DataFrame, geo: DataFrame, crime_outcome: DataFrame
) -> DataFrame:
    """Drop counts with a null `geo_id` and add the area codes, crime class and outcome flag."""
    located_counts = join_dimension(
        counts.dropna(subset="geo_id"),
        "dim_geo",
        geo,
        *[f"{level}_code" for level in GEO_LEVELS],
    )
    return join_dimension(
        located_counts,
        "dim_crime_outcome",
        crime_outcome,
        "crime_class",
        "outcome_flag",
    )


def incident_counts(
    located_counts: DataFrame,
    levels: Sequence[str] = GEO_LEVELS,
    years: Collection[int] | None = None,
    regions: Collection[str] | None = None,
    crime_classes: Collection[str] | None = None,
) -> DataFrame:
    """Count total and actioned incidents by area, year and crime class after applying the map filters.

    A force has one row per region it overlaps, so regional totals reconcile across all levels.
    """
    for column, filter_values in (
        ("year", years),
        ("region_code", regions),
        ("crime_class", crime_classes),
    ):
        if filter_values is not None:
            located_counts = located_counts.filter(
                F.col(column).isin(list(filter_values))
            )
    return (
        located_counts.select("*", explode_geo_levels(levels))
        .groupBy("level", "area_code", "region_code", "year", "crime_class")
        .agg(
            F.sum("incidents").alias("incidents"),
            total(F.when(F.col("outcome_flag"), F.col("incidents"))).alias("actioned"),
        )
    )


def find_hotspots(
    located_counts: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Rank the LSOAs whose incident count exceeds `threshold` (default: the mean), per year and crime class.

    Ranks are computed from a histogram of the counts. N incidents yield fewer than sqrt(2N) distinct
    counts, so window partitions stay small regardless of the number of LSOAs.
    """
    group_keys = ["year", "crime_class"]
    lsoa_counts = (
        located_counts.dropna(subset=group_keys)
        .groupBy(*group_keys, "lsoa_code")
        .agg(F.sum("incidents").alias("incidents"))
    )
    lsoa_counts = materialise(lsoa_counts)
    histogram = lsoa_counts.groupBy(*group_keys, "incidents").agg(
        F.count("*").alias("lsoas")
    )

    window = Window.partitionBy(*group_keys)
    mean = F.sum(F.expr("incidents * lsoas")).over(window) / F.sum("lsoas").over(window)
    cumulative_lsoas = F.sum("lsoas").over(window.orderBy(F.desc("incidents")))
    ranks = histogram.select(
        *group_keys,
        "incidents",
        (mean if threshold is None else F.lit(float(threshold))).alias("threshold"),
        (cumulative_lsoas - F.col("lsoas") + 1).alias("hotspot_rank"),
    )
    hotspots = lookup_join(
        lsoa_counts,
        materialise(ranks.filter("incidents > threshold")),
        [*group_keys, "incidents"],
        "inner",
    )
    return hotspots.select(
        *group_keys, "lsoa_code", "incidents", "threshold", "hotspot_rank"
    )


def area_profile(counts: DataFrame, geo: DataFrame, population: DataFrame) -> DataFrame:
    """Compute each area's incident count, population, size and rates for every year in `counts`.

    Denominators are summed over all LSOAs in an area, including those without incidents.
    """
    # Safe to collect: years have four digits, which bounds the result size.
    years = [row.year for row in counts.select("year").dropna().distinct().collect()]
    incidents = counts.groupBy(F.col("geo_id").alias("id"), "year").agg(
        F.sum("incidents").alias("incidents")
    )
    lsoa_years = (
        cross_join_axes(geo, year=years)
        .join(incidents, ["id", "year"], "left")
        .join(
            population.select("lsoa_code", "year", "population"),
            ["lsoa_code", "year"],
            "left",
        )
    )
    areas = (
        lsoa_years.select("*", explode_geo_levels(GEO_LEVELS))
        .dropna(subset="area_code")
        .groupBy("level", "area_code", F.col("year").cast("int").alias("year"))
        .agg(
            total("incidents").alias("incidents"),
            F.sum("population").alias("population"),
            F.sum("lsoa_sq_km").alias("area_sq_km"),
        )
    )
    return areas.withColumns(
        {
            "per_1000_people": F.try_divide(F.col("incidents") * 1000, "population"),
            "per_sq_km": F.try_divide("incidents", "area_sq_km"),
        }
    )


def explode_geo_levels(levels: Sequence[str]) -> Column:
    """Return a generator expression that emits one (`level`, `area_code`) row per geographic level."""
    stack_args = [
        arg for level in levels for arg in (F.lit(level), F.col(f"{level}_code"))
    ]
    return F.stack(F.lit(len(levels)), *stack_args).alias("level", "area_code")
