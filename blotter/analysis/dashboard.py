"""Dashboard map queries, parameterised by level, year, region, crime class and threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.analysis.counts import load_located_counts
from blotter.analysis.maps import GEO_LEVELS, explode_geo_levels
from blotter.operators.joins import lookup_join, null_safe_join
from blotter.plans.build import Build
from blotter.sources.scratch import materialise

_VIEW_KEYS = ["level", "year", "region_code", "crime_class"]


@dataclass(frozen=True)
class MapView:
    """A geographic level and filter selection for the map. A filter set to None includes all values."""

    level: str
    year: int | None = None
    region_code: str | None = None
    crime_class: str | None = None


def query_map_views(
    build: Build, view: MapView | None = None, threshold: float | None = None
) -> DataFrame:
    """Query one map view, or all views if `view` is None.

    An existing mart is read without being rebuilt, and a single-year view scans only that year's facts.
    """
    located_counts = load_located_counts(build, view.year if view else None)
    return aggregate_areas_by_view(
        located_counts, *build.tables("dim_geo", "dim_population"), view, threshold
    )


def aggregate_areas_by_view(
    located_counts: DataFrame,
    geo: DataFrame,
    population: DataFrame,
    view: MapView | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Compute counts and rates for areas with incidents in each view, flagging those above the threshold as `shown`.

    The threshold defaults to the view's mean count. Population is summed over all the area's LSOAs in the
    selected region, including those without incidents; it is null for views that span all years.
    """
    area_counts = (
        _expand_to_views(located_counts, _VIEW_KEYS[1:], view)
        .groupBy(*_VIEW_KEYS, "area_code")
        .agg(F.sum("incidents").alias("incidents"))
    )
    join_keys = ["level", "year", "region_code", "area_code"]
    lsoa_years = geo.join(
        population.select("lsoa_code", "year", "population"), "lsoa_code"
    )
    grouped_population = (
        _expand_to_views(lsoa_years, ["year", "region_code"], view)
        .dropna(subset="year")
        .groupBy(*join_keys)
    )
    areas = null_safe_join(
        area_counts,
        grouped_population.agg(F.sum("population").alias("population")),
        join_keys,
        "left",
    )
    areas = areas.withColumn(
        "per_1000_people", F.try_divide(F.col("incidents") * 1000, "population")
    )

    if threshold is None:
        areas = materialise(areas)
        means = materialise(
            areas.groupBy(*_VIEW_KEYS).agg(F.avg("incidents").alias("threshold"))
        )
        areas = lookup_join(areas, means, _VIEW_KEYS, "inner", null_safe=True)
    else:
        areas = areas.withColumn("threshold", F.lit(float(threshold)))
    return areas.withColumn("shown", F.col("incidents") > F.col("threshold"))


def _expand_to_views(
    df: DataFrame, filter_columns: Sequence[str], view: MapView | None
) -> DataFrame:
    """Emit each row once per matching view, using null in a filter column to represent all values."""
    df = df.select(
        "*", explode_geo_levels([view.level] if view else GEO_LEVELS)
    ).dropna(subset="area_code")
    for column in filter_columns:
        typed_null = F.lit(None).cast(df.schema[column].dataType)
        if view is None:
            df = df.withColumn(
                column, F.explode(F.array_distinct(F.array(typed_null, column)))
            )
        elif (filter_value := getattr(view, column)) is None:
            df = df.withColumn(column, typed_null)
        else:
            df = df.filter(F.col(column) == filter_value)
    return df
