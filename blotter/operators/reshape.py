"""Reshaping between wide (spreadsheet-style) and long (tidy) formats."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import literal_match_key, match_key


def unpivot(
    df: DataFrame,
    array_column: str,
    labels: Iterable[object],
    label_column: str,
    value_column: str,
    keep_nulls: bool = True,
) -> DataFrame:
    """Explode `array_column` into one row per element, paired with the label at the same position."""
    exploded = df.select(
        "*", F.posexplode_outer(array_column).alias("_index", value_column)
    )
    if not keep_nulls:
        exploded = exploded.filter(F.isnotnull(value_column))
    return exploded.withColumn(
        label_column, F.get(F.array(*map(F.lit, labels)), "_index")
    ).drop(array_column, "_index")


def pivot(
    df: DataFrame,
    keys: Sequence[str],
    pivot_column: str,
    measures: Mapping[str, Mapping[str, str]],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    """Pivot to one row per key and one column per listed label, computing all measures in a single aggregation.

    `measures` maps each value column to {output column: label}. Labels match `pivot_column` ignoring case
    and trailing spaces. Unlisted labels are ignored, and a column with no matching values is null.
    """
    label_key = F.col("_label")
    agg_exprs = [
        agg_func(
            F.when(label_key == literal_match_key(label), F.col(value_column))
        ).alias(name)
        for value_column, columns in measures.items()
        for name, label in columns.items()
    ]
    return (
        df.withColumn("_label", match_key(pivot_column)).groupBy(*keys).agg(*agg_exprs)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def blank_row(spark: SparkSession) -> DataFrame:
    """Return one row with no columns, to seed `cross_join_axes` or add an all-null row in a union."""
    return spark.range(1, numPartitions=1).drop("id")


def cross_join_axes(df: DataFrame, **axes: Iterable[object]) -> DataFrame:
    """Cross join `df` with the values of each axis, so that combinations without data still get a row."""
    for name, values in axes.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def combine_measures(sources: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Combine the measures of several sources into one row per key, with one shuffle and no joins.

    If a source has duplicate keys, each measure takes its minimum value.
    """
    unioned = union_by_name(sources)
    min_exprs = [
        F.expr(f"min({name}) AS {name}") for name in unioned.columns if name not in keys
    ]
    return unioned.groupBy(*keys).agg(*min_exprs)
