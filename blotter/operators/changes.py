"""Change sets for keyless tables: rows with a count delta in `gained`, positive for inserts and negative for deletes.

A row-wise transformation that preserves this column maps changes to its input into changes to its
output. A materialised result can therefore be updated incrementally, without reprocessing unchanged
rows. A stored `count_by_keys` result can likewise be updated by adding the counts of the changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import split_by_bloom_filter
from blotter.session import get_shuffle_partitions

COUNT_DELTA = "gained"

_COPIES_PER_CHUNK = 2**14


def compute_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes that turn `old` into `new`. Comparison is null-safe, and duplicates match one to one."""
    return consolidate_changes(
        old.withColumn(COUNT_DELTA, F.lit(-1)).unionByName(
            new.withColumn(COUNT_DELTA, F.lit(1))
        )
    )


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum the deltas for each distinct row and drop rows whose net delta is zero."""
    data_columns = changes.drop(COUNT_DELTA).columns
    return (
        changes.groupBy(*data_columns)
        .agg(F.sum(COUNT_DELTA).alias(COUNT_DELTA))
        .filter(F.col(COUNT_DELTA) != 0)
    )


def apply_changes(
    df: DataFrame, changes: DataFrame, cluster_by: Column | None = None
) -> DataFrame:
    """Apply `changes` to `df`. Existing rows are shuffled only if they are candidates for deletion.

    The job fails if more copies of a row are deleted than exist, since the changes must belong to another table.
    Shuffled and inserted rows are clustered by `cluster_by`, so a table partitioned by it gets few new files.
    """
    row_hash = F.xxhash64(*df.columns).alias("_row")
    deletes = changes.filter(F.col(COUNT_DELTA) < 0).select(row_hash)
    candidates, unchanged = (
        part.drop("_row")
        for part in split_by_bloom_filter(df.select("*", row_hash), deletes, "_row")
    )
    changed = _replicate_rows(
        consolidate_changes(
            candidates.withColumn(COUNT_DELTA, F.lit(1)).unionByName(changes)
        )
    )
    if cluster_by is not None:
        changed = (
            changed.withColumn("_together", cluster_by)
            .hint("rebalance", "_together")
            .drop("_together")
        )
    return unchanged.unionByName(changed)


def count_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row `count` for each combination of `keys`, or the net change in count for a change set."""
    return df.groupBy(*keys).agg(
        (F.sum(COUNT_DELTA) if COUNT_DELTA in df.columns else F.count("*")).alias(
            "count"
        )
    )


def merge_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two `count_by_keys` results, dropping keys whose total is zero."""
    return consolidate_changes(
        left.unionByName(right).withColumnRenamed("count", COUNT_DELTA)
    ).withColumnRenamed(COUNT_DELTA, "count")


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row `gained` times. Large counts are split into chunks and expanded across tasks."""
    missing_row_error = F.raise_error(
        F.lit("a row that is to be removed is not in the table")
    )
    count = F.when(F.col(COUNT_DELTA) > 0, F.col(COUNT_DELTA)).otherwise(
        missing_row_error
    )
    chunks = df.withColumn(
        COUNT_DELTA, F.explode(F.sequence(count, F.lit(1), F.lit(-_COPIES_PER_CHUNK)))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *chunks.columns
    )
    copy_index = F.explode(
        F.sequence(F.lit(1), F.least(COUNT_DELTA, F.lit(_COPIES_PER_CHUNK)))
    )
    return repartitioned.withColumn(COUNT_DELTA, copy_index).drop(COUNT_DELTA)
