"""Pre-aggregated fact counts used as the input to most views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.analysis.maps import enrich_located_counts
from blotter.plans.build import Build
from blotter.sources.scratch import materialise
from blotter.star.fact import DIMENSION_JOINS, count_facts, add_dimension_keys


def load_fact_counts(
    build: Build, *dimensions: str, year: int | None = None
) -> DataFrame:
    """Return `incidents` counts grouped by year and the foreign keys to `dimensions`.

    If `year` is given, files for other years are pruned. If the fact table is not published, incidents
    are aggregated before the dimension key lookups.
    """
    year_filter = F.lit(True) if year is None else F.col("year") == year
    if build.is_published("fact_incident"):
        return materialise(
            count_facts(build.table("fact_incident").filter(year_filter), dimensions)
        )
    counts, *_ = build.tables("incident_tally", *dimensions)
    keyed_counts = add_dimension_keys(
        counts.filter(year_filter), build.named_tables(*dimensions)
    )
    return keyed_counts.select(
        "year", *[DIMENSION_JOINS[name].key for name in dimensions], "incidents"
    )


def load_located_counts(build: Build, year: int | None = None) -> DataFrame:
    """Return counts of located incidents, enriched with the columns used by map views and filters."""
    counts = load_fact_counts(build, "dim_geo", "dim_crime_outcome", year=year)
    return enrich_located_counts(counts, *build.tables("dim_geo", "dim_crime_outcome"))
