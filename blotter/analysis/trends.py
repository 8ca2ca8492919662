"""Time-based incident aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.cleansing.classify import DRUGS, WEAPONS, with_crime_class
from blotter.functions.numbers import total
from blotter.functions.periods import (
    extract_day_parts,
    from_month_number,
    month_number,
    season,
)
from blotter.functions.text import is_one_of
from blotter.operators.columns import with_pushdown_barrier
from blotter.sources.scratch import materialise


def count_by_force_year_class(
    located_street: DataFrame, crosswalks: DataFrame
) -> DataFrame:
    """Count street crimes by force, year and crime class, regardless of outcome."""
    group_keys = ["force_code", "force_name", "year"]
    type_counts = located_street.groupBy(*group_keys, "crime_type").count()
    return (
        with_crime_class(type_counts, crosswalks)
        .groupBy(*group_keys, "crime_class")
        .agg(F.sum("count").alias("incidents"))
    )


def compute_monthly_trend(incidents: DataFrame, month_range: range) -> DataFrame:
    """Build a gap-filled monthly series per force and class, with a rolling 12-month total and year-on-year change.

    All series span the same months. Only month numbers in `month_range` are included, which bounds
    the window partition size.
    """
    series_keys = ["force_code", "crime_class"]
    monthly_groups = incidents.dropna(subset="crime_class").groupBy(
        *series_keys, month_number("year", "month").alias("number")
    )
    counts = materialise(
        monthly_groups.count().filter(
            F.col("number").between(month_range.start, month_range.stop - 1)
        )
    )
    first_month, last_month = (
        F.lit(bound).cast("int")
        for bound in counts.agg(F.min("number"), F.max("number")).first()
    )

    month_spine = (
        counts.select(*series_keys)
        .distinct()
        .withColumn("number", F.explode(F.sequence(first_month, last_month)))
    )
    filled = month_spine.join(counts, [*series_keys, "number"], "left").fillna(
        0, "count"
    )
    window = Window.partitionBy(*series_keys).orderBy("number")
    rolling_total = F.when(
        F.col("number") >= first_month + 11,
        F.sum("count").over(window.rowsBetween(-11, 0)),
    )
    year, month = from_month_number("number")
    return filled.select(
        *series_keys,
        year.alias("year"),
        month.alias("month"),
        F.col("count").alias("incidents"),
        rolling_total.alias("rolling_12_months"),
        (F.col("count") - F.lag("count", 12).over(window)).alias("change_on_year"),
    )


def search_time_profile(searches: DataFrame) -> DataFrame:
    """Count total, drug and weapon searches by season, day of the week and local hour."""
    time_keys = ["season", "day_name", "is_weekday", "hour"]
    timestamped = with_pushdown_barrier(searches, "searched_at").dropna(
        subset="searched_at"
    )
    with_time_parts = timestamped.withColumns(
        {**extract_day_parts("searched_at"), "season": season(F.month("searched_at"))}
    )
    object_counts = with_time_parts.groupBy(*time_keys, "object_of_search").count()
    return object_counts.groupBy(*time_keys).agg(
        F.sum("count").alias("searches"),
        total(F.when(is_one_of("object_of_search", [DRUGS]), F.col("count"))).alias(
            "drug_searches"
        ),
        total(F.when(is_one_of("object_of_search", [WEAPONS]), F.col("count"))).alias(
            "weapon_searches"
        ),
    )
