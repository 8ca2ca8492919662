"""Incident dimensions: geography, population, date, crime outcome and search details."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cleansing.census import ENGLISH_RANKS
from blotter.cleansing.classify import CRIME_CLASSES, SEARCH_DETAIL_COLUMNS
from blotter.functions.periods import from_month_number, season
from blotter.functions.text import match_key
from blotter.operators.changes import count_by_keys
from blotter.operators.joins import lookup_join, null_safe_join
from blotter.operators.keys import with_id
from blotter.operators.reshape import blank_row, cross_join_axes, union_by_name

SHARED_RANKS = ENGLISH_RANKS[:8]
FIRST_YEAR = 2005


def calendar_months(as_of: date) -> range:
    """Return the calendar's `month_number` range, ending with the last month that starts before `as_of`."""
    last_day = as_of - timedelta(days=1)
    return range(FIRST_YEAR * 12, last_day.year * 12 + last_day.month)


def calendar_years(as_of: date) -> range:
    """Return the years that have at least one month in the calendar."""
    return range(FIRST_YEAR, (as_of - timedelta(days=1)).year + 1)


def dim_date(spark: SparkSession, as_of: date) -> DataFrame:
    """Build the monthly date dimension. Using `as_of` instead of the current date keeps builds reproducible."""
    months = calendar_months(as_of)
    year, month = from_month_number("id")
    calendar = spark.range(months.start, months.stop, numPartitions=1).select(
        year.alias("year"), month.alias("month")
    )
    quarter = F.ceil(F.col("month") / 3).cast("int")
    return with_id(
        calendar.withColumns({"quarter": quarter, "season": season("month")})
    )


def shared_ranks(england: DataFrame, wales: DataFrame) -> DataFrame:
    """Return one row per LSOA with the eight deprivation ranks both countries share, taking the minimum of duplicates.

    England and Wales rank their LSOAs separately, so ranks are only comparable within a `rank_domain`.
    """
    welsh_ranks = wales.withColumnRenamed("housing_rank", "housing_services_rank")
    ranks = union_by_name(
        [
            england.withColumn("english", F.lit(True)),
            welsh_ranks.withColumn("english", F.lit(False)),
        ]
    )
    rank_aggs = [
        F.expr(
            f"try_cast(IF(any(english), min({rank}) FILTER (WHERE english), min({rank})) AS BIGINT) AS {rank}"
        )
        for rank in SHARED_RANKS
    ]
    return ranks.groupBy("lsoa_code").agg(
        F.expr("IF(any(english), 'England', 'Wales') AS rank_domain"), *rank_aggs
    )


def dim_geo(
    hierarchy: DataFrame,
    lsoa_boundaries: DataFrame,
    force_boundaries: DataFrame,
    ranks: DataFrame,
) -> DataFrame:
    """Build the geography dimension from the LSOAs in `hierarchy` that have a boundary and deprivation ranks."""
    lsoa_areas = lsoa_boundaries.selectExpr("lsoa_code", "area_sq_km AS lsoa_sq_km")
    force_areas = force_boundaries.selectExpr("force_code", "area_sq_km AS force_sq_km")
    with_force_area = lookup_join(
        hierarchy, force_areas, ["force_code"], part_of=force_boundaries
    )
    enriched = with_force_area.join(lsoa_areas, "lsoa_code").join(ranks, "lsoa_code")
    return with_id(
        enriched.select(
            *hierarchy.columns,
            "lsoa_sq_km",
            "force_sq_km",
            "rank_domain",
            *SHARED_RANKS,
        )
    )


def dim_population(population: DataFrame) -> DataFrame:
    """Deduplicate to one row per year and LSOA, keeping the maximum population where figures were revised."""
    grouped = population.dropna(subset="lsoa_code").groupBy("year", "lsoa_code")
    return with_id(
        grouped.agg(
            F.min("lsoa_name").alias("lsoa_name"),
            F.max("population").alias("population"),
        )
    )


def search_detail_keys() -> dict[str, Column]:
    """Map each search detail's join key name to its normalised expression."""
    return {f"{detail}_key": match_key(detail) for detail in SEARCH_DETAIL_COLUMNS}


def search_variants(searches: DataFrame) -> DataFrame:
    """Return the `count` of searches per combination of raw, unnormalised details."""
    return count_by_keys(searches, *SEARCH_DETAIL_COLUMNS)


def dim_search_details(variants: DataFrame) -> DataFrame:
    """Deduplicate `search_variants` by normalised details, totalling the `searches` for each combination.

    Street crimes have no search details, so the all-null member is included even if no search matches it.
    """
    unknown_member = blank_row(variants.sparkSession).selectExpr("0L AS count")
    members = (
        union_by_name([variants, unknown_member])
        .groupBy(*search_detail_keys().values())
        .agg(
            *[F.max(F.rtrim(detail)).alias(detail) for detail in SEARCH_DETAIL_COLUMNS],
            F.sum("count").alias("searches"),
        )
    )
    return with_id(members.select(*SEARCH_DETAIL_COLUMNS, "searches"))


def dim_crime_outcome(spark: SparkSession) -> DataFrame:
    """Cross join every crime class, including null, with both outcome flags (action taken or not)."""
    return with_id(
        cross_join_axes(
            blank_row(spark),
            crime_class=[*CRIME_CLASSES, None],
            outcome_flag=[False, True],
        )
    )


def with_usage_count(
    dimension: DataFrame, rows: DataFrame, join_keys: list[str], count_column: str
) -> DataFrame:
    """Add the number of `rows` that match each dimension member, defaulting to 0."""
    usage_counts = rows.groupBy(*join_keys).agg(F.count("*").alias(count_column))
    return null_safe_join(dimension, usage_counts, join_keys, "left").fillna(
        0, count_column
    )
