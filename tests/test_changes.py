"""Tests for incrementally updating a table with no primary key from row inserts and deletes."""

import random

import pytest
from pyspark.sql import functions as F

from blotter.cleansing.incidents import (
    clean_searches,
    clean_street,
    located_searches,
    located_street,
)
from blotter.operators.changes import (
    COUNT_DELTA,
    merge_counts,
    apply_changes,
    compute_changes,
    consolidate_changes,
    count_by_keys,
)
from blotter.plans.build import derive_tables
from blotter.session import settings
from blotter.sources.scratch import materialise
from tests.support import rows_of

SCHEMA = "label string, size double"


def test_compute_changes_counts_duplicates_and_is_null_safe(spark):
    old_df = spark.createDataFrame(
        [("a", 1.0)] * 3 + [(None, None), ("b", None)], SCHEMA
    )
    new_df = spark.createDataFrame(
        [("a", 1.0), (None, None), ("c", 2.0), ("c", 2.0)], SCHEMA
    )
    assert rows_of(compute_changes(old_df, new_df)) == [
        ("a", 1.0, -2),
        ("b", None, -1),
        ("c", 2.0, 2),
    ]


@pytest.mark.parametrize("broadcast_limit", ["1", "1000000"])
@pytest.mark.parametrize("sizes", [(300, 300), (0, 20), (20, 0), (0, 0)])
def test_applying_computed_changes_reproduces_new_table(spark, sizes, broadcast_limit):
    choice = random.Random(3).choice
    old_df, new_df = (
        spark.createDataFrame(
            [
                (choice([None, *"abcdefgh"]), choice([None, 0.0, 0.5, 7.0]))
                for _ in range(size)
            ],
            SCHEMA,
        )
        for size in sizes
    )
    with settings(spark, {"spark.blotter.broadcastLimit": broadcast_limit}):
        assert rows_of(
            apply_changes(old_df, compute_changes(old_df, new_df))
        ) == rows_of(new_df)


def test_merge_counts_applies_deltas_and_drops_zero_counts(spark):
    old_df = spark.createDataFrame(
        [("a", 1.0), ("a", 2.0), (None, 1.0), ("gone", 1.0)], SCHEMA
    )
    new_df = spark.createDataFrame(
        [("a", 1.0), ("a", 3.0), (None, 1.0), (None, 1.0), ("new", None)], SCHEMA
    )
    merged_counts = merge_counts(
        count_by_keys(old_df, "label"),
        count_by_keys(compute_changes(old_df, new_df), "label"),
    )
    assert rows_of(merged_counts) == [(None, 2), ("a", 2), ("new", 1)]


def test_deleting_missing_row_raises(spark):
    df = spark.createDataFrame([("a", 1.0)], SCHEMA)
    with pytest.raises(Exception, match="is not in the table"):
        apply_changes(df, df.withColumn(COUNT_DELTA, F.lit(-2))).collect()


def test_replication_of_skewed_row_is_distributed_across_tasks(spark):
    df = spark.createDataFrame([("a", 1.0)], SCHEMA)
    updated_df = apply_changes(df, df.withColumn(COUNT_DELTA, F.lit(1_000_000)))
    partition_sizes = [
        row["count"]
        for row in updated_df.select(F.spark_partition_id())
        .groupBy(1)
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1_000_001 and max(partition_sizes) < 300_000


@pytest.mark.parametrize(
    "inputs, clean, locate",
    [
        ("street_crimes force_index", clean_street, located_street),
        ("stop_searches force_index lsoa_index", clean_searches, located_searches),
    ],
)
def test_incremental_spatial_join_matches_full_recompute(
    spark, tiny_dir, inputs, clean, locate
):
    staged_df, *indexes = derive_tables(spark, tiny_dir, *inputs.split())
    old_df, new_df = (materialise(staged_df.sample(True, 1.0, seed)) for seed in (1, 2))
    changes = locate(
        clean(compute_changes(old_df, new_df), [COUNT_DELTA]),
        *indexes,
        carry=[COUNT_DELTA],
    )
    updated_df = apply_changes(
        materialise(locate(clean(old_df), *indexes)),
        materialise(consolidate_changes(changes)),
    )
    assert rows_of(updated_df) == rows_of(locate(clean(new_df), *indexes))
