"""Validation, profiling and deduplication of the staged feeds before cleansing."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.numbers import to_flag, to_number, total
from blotter.functions.periods import is_month, to_minute
from blotter.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    fingerprint,
    merge_group_key,
)
from blotter.operators.dispositions import DISPOSITION, KEPT
from blotter.operators.joins import split_by_bloom_filter
from blotter.operators.reshape import blank_row, union_by_name
from blotter.sources.scratch import materialise


def _make_coordinate_validator(max_degrees: int) -> Callable[[str], Column]:
    def validate(column: str) -> Column:
        degrees = to_number(column)
        return (
            F.when(F.abs(degrees) <= max_degrees, None)
            .when(degrees.isNull(), "unreadable")
            .otherwise("out_of_range")
        )

    return validate


def _validate_month(column: str) -> Column:
    return F.when(~is_month(column), "unreadable")


# Validators for the typed columns. Given a non-null value, each returns the failure reason, or null if it is valid.
_COLUMN_VALIDATORS = {
    "longitude": _make_coordinate_validator(180),
    "latitude": _make_coordinate_validator(90),
    "crime_month": _validate_month,
    "outcome_month": _validate_month,
    "search_time": lambda column: F.when(to_minute(column).isNull(), "unreadable"),
    "in_operation": lambda column: F.when(to_flag(column).isNull(), "unreadable"),
}
_ETHNICITY_COLUMNS = ("self_ethnicity", "officer_ethnicity")


def find_cast_failures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the source file, `failures` and JSON representation of each staged row with a cast failure."""

    def find_invalid_rows(name: str, df: DataFrame) -> DataFrame:
        checks = []
        for column in filter(_COLUMN_VALIDATORS.get, df.columns):
            reason = _COLUMN_VALIDATORS[column](column)
            failure = F.struct(
                F.lit(column).alias("column_name"),
                F.col(column).alias("raw_value"),
                reason.alias("problem"),
            )
            checks.append(F.when(F.isnotnull(column) & reason.isNotNull(), failure))
        return df.filter(F.coalesce(*checks).isNotNull()).select(
            F.lit(name).alias("table_name"),
            "source_file",
            F.array_compact(F.array(*checks)).alias("failures"),
            F.to_json(
                F.struct(*df.drop("source_file", *_ETHNICITY_COLUMNS).columns)
            ).alias("staged_row"),
        )

    return union_by_name(find_invalid_rows(name, df) for name, df in tables.items())


def count_cast_failures(invalid_df: DataFrame) -> DataFrame:
    """Count the occurrences of each invalid value in the output of `find_cast_failures`."""
    failures = invalid_df.select("table_name", F.inline("failures"))
    return failures.groupBy(*failures.columns).agg(F.count("*").alias("row_count"))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, stray quotes, lengths and approximate distinct counts of each string column, in one scan per table."""

    def build_projections(column: str) -> list[Column]:
        return [
            F.expr(f"length({column}) AS {column}_length"),
            F.expr(f"""contains({column}, '"') AS {column}_quoted"""),
            fingerprint(column).alias(f"{column}_print"),
        ]

    def build_aggregates(column: str) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.expr("count(_group) AS row_count"),
            F.expr(f"count({column}_length) AS filled"),
            F.expr(f"count_if({column}_quoted) AS with_quotes"),
            F.expr(f"min({column}_length) AS min_length"),
            F.expr(f"max({column}_length) AS max_length"),
            distinct_sketch(f"{column}_print").alias("sketch"),
        )

    def compute_partial_profile(name: str, df: DataFrame) -> DataFrame:
        projected = df.select(
            merge_group_key().alias("_group"),
            *chain.from_iterable(map(build_projections, df.columns)),
        )
        # Add a blank row so that empty tables still get a profile. It does not affect the metrics.
        padded = union_by_name([projected, blank_row(df.sparkSession)])
        aggregated = padded.groupBy("_group").agg(
            F.array(*map(build_aggregates, df.columns)).alias("columns")
        )
        return aggregated.select(
            F.lit(name).alias("table_name"), F.inline_outer("columns")
        )

    return (
        union_by_name(compute_partial_profile(name, df) for name, df in tables.items())
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.expr("sum(row_count - filled) AS null_count"),
            F.sum("with_quotes").alias("with_quotes"),
            F.min("min_length").alias("min_length"),
            F.max("max_length").alias("max_length"),
            distinct_estimate("sketch").alias("approx_distinct"),
        )
    )


def deduplicate_crimes(staged_df: DataFrame) -> DataFrame:
    """Deduplicate rows that have a crime id, comparing all columns except `source_file`.

    The row with the greatest `source_file` is kept. The rest are rejected as one row per file, with their count
    in `rejected_copies` and the kept row's file in `rejected_for`. Rows without an id are all kept, as they may
    be distinct crimes.

    Candidate duplicates are first found using an 8-byte hash of id and month, which reads only those two columns.
    Only the candidates are then shuffled and compared in full. A false positive costs time but never drops a row.
    """
    dedup_columns = [column for column in staged_df.columns if column != "source_file"]
    hashed_df = staged_df.withColumn(
        "_print", F.when(F.isnotnull("crime_id"), F.xxhash64("crime_id", "crime_month"))
    )
    duplicate_hashes = materialise(
        hashed_df.groupBy("_print").count().filter("count > 1")
    )
    candidates_df, unique_df = (
        part.drop("_print")
        for part in split_by_bloom_filter(hashed_df, duplicate_hashes, "_print")
    )

    # Pre-aggregate so that each window partition has one row per file, regardless of the number of duplicates.
    counts_per_file = candidates_df.groupBy(*staged_df.columns).count()
    ranked_df = counts_per_file.withColumn(
        "winner", F.max("source_file").over(Window.partitionBy(*dedup_columns))
    )
    is_kept_file = F.equal_null("source_file", "winner")
    duplicate_count = F.col("count") - is_kept_file.cast("int")
    dispositions = F.array_compact(
        F.array(F.when(is_kept_file, KEPT), F.when(duplicate_count > 0, "copy"))
    )
    is_duplicate = F.col(DISPOSITION) != KEPT
    tagged_df = ranked_df.withColumn(DISPOSITION, F.explode(dispositions)).select(
        *staged_df.columns,
        DISPOSITION,
        F.when(is_duplicate, duplicate_count).alias("rejected_copies"),
        F.when(is_duplicate, F.col("winner")).alias("rejected_for"),
    )
    return union_by_name([unique_df.withColumn(DISPOSITION, F.lit(KEPT)), tagged_df])


def count_duplicates(tagged_df: DataFrame) -> DataFrame:
    """Count the kept rows, removed rows and cross-file duplicates from `deduplicate_crimes` per reported month and force."""
    is_kept = F.col(DISPOSITION) == KEPT
    removed_count = F.col("rejected_copies")
    return tagged_df.groupBy("crime_month", "falls_within").agg(
        (F.count_if(is_kept) + total(removed_count)).alias("staged_rows"),
        F.count_if(is_kept).alias("kept_rows"),
        total(removed_count).alias("removed_rows"),
        total(
            F.when(F.col("source_file") != F.col("rejected_for"), removed_count)
        ).alias("removed_from_other_files"),
    )
