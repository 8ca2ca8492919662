"""Sketch-based approximations of aggregates that would otherwise shuffle every crime record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    fingerprint,
    merge_group_key,
)
from blotter.operators.columns import with_pushdown_barrier
from blotter.operators.reshape import blank_row, combine_measures

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A frequent-items sketch that tracks k items has a count error below 3.5 / k of the total row count.
_SKETCH_CAPACITY_FACTOR = 20


def estimate_distinct_crimes(street: DataFrame) -> DataFrame:
    """Estimate distinct crime IDs and map points per reporting force and year, with subtotals and a grand total.

    Totals are computed by merging the per-group sketches, which takes one scan and avoids double counting.
    """
    hashed = street.withColumns(
        {
            "crimes": fingerprint("crime_id"),
            "points": fingerprint("longitude", "latitude"),
        }
    )
    sketches = hashed.groupBy("area", "year").agg(
        F.count("*").alias("rows"),
        *[distinct_sketch(name).alias(name) for name in ("crimes", "points")],
    )
    totals = (
        sketches.dropna(subset=["area", "year"])
        .cube("area", "year")
        .agg(
            F.sum("rows").alias("row_count"),
            distinct_estimate("crimes").alias("approx_crimes"),
            distinct_estimate("points").alias("approx_points"),
        )
    )
    # Ensure the grand total row exists, since cube() returns no rows for empty input.
    return combine_measures(
        [totals, blank_row(street.sparkSession)], ["area", "year"]
    ).fillna(0, totals.columns[2:])


def estimate_area_quantiles(street: DataFrame) -> DataFrame:
    """Estimate the yearly median and upper percentiles of crimes per LSOA, for use as hotspot thresholds."""
    counts = street.groupBy("year", "lsoa_code").count().dropna()
    quantiles = F.percentile_approx("count", list(_QUANTILES.values()))
    return counts.groupBy("year").agg(
        F.count("*").alias("lsoas"),
        F.max("count").alias("max_crimes"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def estimate_frequent_points(street: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find map points with at least `min_share` of all located crimes. No point below half that share is returned.

    A single pass builds a frequent-items sketch per partition, and only the sketches are shuffled. The
    count error, as a fraction of the total, is below `min_share` / 5 regardless of row order.
    """
    max_items_tracked = round(_SKETCH_CAPACITY_FACTOR / min_share)
    # Adding zero normalises -0.0 to 0.0. Doubles round-trip through strings without losing precision.
    point = F.concat_ws(" ", F.col("longitude") + 0.0, F.col("latitude") + 0.0)
    coordinates = with_pushdown_barrier(
        street.select("longitude", "latitude"), "longitude", "latitude"
    ).dropna()
    points = coordinates.select(point.alias("point"), merge_group_key().alias("group"))
    sketches = points.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(point, {max_items_tracked})").alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant: a global aggregation would also run on empty partitions, where Spark cannot combine sketches.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total_crimes"),
    )
    top_points = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {round(2 / min_share)}))", "total_crimes"
    )
    return top_points.filter(
        F.col("count") >= F.col("total_crimes") * min_share * 0.75
    ).selectExpr(
        "CAST(substring_index(item, ' ', 1) AS DOUBLE) AS longitude",
        "CAST(substring_index(item, ' ', -1) AS DOUBLE) AS latitude",
        "count AS approx_crimes",
        "total_crimes",
    )
