"""Surrogate key generation without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import lookup_join
from blotter.operators.windows import running_total
from blotter.sources.scratch import materialise


def with_id(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Prepend a unique positive id column. The ids have gaps and are stable only once materialised."""
    return df.select((F.monotonically_increasing_id() + 1).alias(id_column), "*")


def with_dense_id(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Prepend a column of consecutive ids from 1 to N, without shuffling the rows.

    Each partition numbers its own rows and is then offset by the row counts of the preceding partitions.
    The local ids are materialised first, so a recomputed task cannot be inconsistent with the counts.
    """
    numbered = materialise(
        with_id(df, "_sparse").withColumn("_part", F.spark_partition_id())
    )
    partition_stats = numbered.groupBy("_part").agg(
        F.count("*").alias("size"), F.max("_sparse").alias("highest")
    )
    offsets = running_total(partition_stats, "size", [], "_part", "so_far").selectExpr(
        "_part", "so_far - highest AS _shift"
    )
    joined = lookup_join(numbered, materialise(offsets), ["_part"], "inner")
    return joined.select(
        (F.col("_sparse") + F.col("_shift")).alias(id_column), *df.columns
    )
