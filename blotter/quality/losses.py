"""Reports on incidents that are dropped, duplicated or mislocated between staging and the fact table.

Coordinates are snapped to a limited set of map points, so these reports pre-aggregate by point
and run the spatial lookup once per point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleansing.classify import (
    LABEL_COLUMNS,
    build_crime_map,
    label_keys,
    build_outcome_map,
)
from blotter.functions.numbers import total
from blotter.geo.grid import POINT, BoundaryIndex
from blotter.operators.dispositions import DISPOSITION
from blotter.operators.joins import lookup_join
from blotter.operators.reshape import union_by_name

# Tables that have a side output of rejected rows.
LOSSY_TABLES = (
    "force_boundaries",
    "lsoa_boundaries",
    "located_street",
    "located_searches",
    "area_hierarchy",
    "classify_incidents",
)


def reconcile(
    source: str,
    staged_df: DataFrame,
    clean_df: DataFrame,
    layers: Sequence[BoundaryIndex],
    crosswalks: DataFrame,
) -> DataFrame:
    """Return one row that reconciles a source's staged row count with its fact row count.

    staged_rows - cleaned_out - unlocated + extra_matches - unmapped + extra_mappings = fact_rows
    """
    df = clean_df.withColumns(label_keys(source))
    for name, mapping_df in _get_label_mappings(crosswalks).items():
        label_column = f"{name}_label"
        df = lookup_join(
            df,
            mapping_df.groupBy(label_column).agg(F.count("*").alias(f"{name}_targets")),
            [label_column],
        )
    mapping_count = F.col("crime_targets") * F.col("outcome_targets")
    point_counts = df.groupBy(*POINT).agg(
        F.count("*").alias("rows"),
        F.count(mapping_count).alias("mapped"),
        total(mapping_count).alias("mappings"),
    )

    match_counts = point_counts.withColumn("matches", F.lit(1))
    for layer in layers:
        grouped_by_point = layer.probe(match_counts, "left").groupBy(
            *point_counts.columns
        )
        match_counts = grouped_by_point.agg(
            (F.max("matches") * F.count(layer.code)).alias("matches")
        )

    totals = union_by_name(
        [match_counts, staged_df.agg(F.count("*").alias("staged"))]
    ).agg(
        total("staged").alias("staged"),
        total("rows").alias("clean"),
        total(F.when(F.col("matches") > 0, F.col("rows"))).alias("with_a_match"),
        total(F.expr("rows * matches")).alias("located"),
        total(F.expr("mapped * matches")).alias("with_a_mapping"),
        total(F.expr("mappings * matches")).alias("classified"),
    )
    return totals.selectExpr(
        f"'{source}' AS source",
        "staged AS staged_rows",
        "staged - clean AS cleaned_out",
        "clean - with_a_match AS unlocated",
        "located - with_a_match AS extra_matches",
        "located - with_a_mapping AS unmapped",
        "classified - with_a_mapping AS extra_mappings",
        "classified AS fact_rows",
    )


def count_rejected_rows(side_outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table's side output by rejection reason."""
    reasons = union_by_name(
        df.selectExpr(f"'{name}' AS table_name", f"{DISPOSITION} AS reason")
        for name, df in side_outputs.items()
    )
    return reasons.groupBy("table_name", "reason").agg(F.count("*").alias("row_count"))


def unmapped_labels(
    incidents: Mapping[str, DataFrame], crosswalks: DataFrame
) -> DataFrame:
    """Find labels in each source's clean rows that are missing from the crosswalks, and count the affected rows."""

    def count_labels(source: str) -> DataFrame:
        pair_counts = (
            incidents[source]
            .groupBy(*LABEL_COLUMNS[source].values())
            .count()
            .withColumns(label_keys(source))
        )
        unpivot_expr = "stack(2, 'crime', crime_label, 'outcome', outcome_label) AS (map_name, label)"
        return pair_counts.selectExpr(f"'{source}' AS source", unpivot_expr, "count")

    mapped_labels = union_by_name(
        df.selectExpr(f"'{name}' AS map_name", f"{name}_label AS label")
        for name, df in _get_label_mappings(crosswalks).items()
    )
    unmapped_labels = union_by_name(map(count_labels, incidents)).join(
        mapped_labels, ["map_name", "label"], "left_anti"
    )
    return unmapped_labels.groupBy("source", "map_name", "label").agg(
        F.sum("count").alias("incidents")
    )


def geotag_agreement(street: DataFrame, lsoa_index: BoundaryIndex) -> DataFrame:
    """Count, per reporting force, how often a crime's coordinates fall within the LSOA declared in the feed."""
    geotag_counts = street.groupBy(
        "area", F.col("lsoa_code").alias("stated"), *POINT
    ).count()
    match_status = (
        F.when(F.count("lsoa_code") == 0, "unmatched")
        .when(F.isnull("stated"), "undeclared")
        .when(F.bool_or(F.col("lsoa_code") == F.col("stated")), "agree")
        .otherwise("disagree")
    )
    classified_df = (
        lsoa_index.probe(geotag_counts, "left")
        .groupBy(*geotag_counts.columns)
        .agg(match_status.alias("verdict"))
    )
    return classified_df.groupBy("area").agg(
        F.sum("count").alias("crimes"),
        *[
            total(F.when(F.col("verdict") == status, F.col("count"))).alias(status)
            for status in ("agree", "disagree", "undeclared", "unmatched")
        ],
    )


def _get_label_mappings(crosswalks: DataFrame) -> dict[str, DataFrame]:
    return {
        "crime": build_crime_map(crosswalks),
        "outcome": build_outcome_map(crosswalks),
    }
