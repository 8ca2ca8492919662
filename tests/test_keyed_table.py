"""Test that small-batch lookups and upserts stay cheap on a large keyed table."""

import hashlib

import pytest
from pyspark.sql import functions as F

from blotter.streaming.arrivals import KeyedTable
from tests.support import rows_of


def added_up(rows):
    return rows.groupBy("key").agg(F.sum("count").alias("count"))


def make_keyed_rows(spark, *bounds):
    return spark.range(*bounds).selectExpr(
        "sha2(string(id), 256) AS key", "1L AS count"
    )


def key_of(number):
    return hashlib.sha256(str(number).encode()).hexdigest()


def test_small_key_lookup_scans_few_pages_after_compaction(spark, zone, monkeypatch):
    monkeypatch.setattr("blotter.sources.zone.MERGED_AT_ONCE", 2)
    table = KeyedTable(zone, "counts", added_up, search_key="key")
    for batch_id, bounds in enumerate([(0, 250_000), (250_000, 500_000), (7, 8)]):
        table.upsert(make_keyed_rows(spark, *bounds), batch_id)
    assert len(zone.manifest("counts").folders) == 2

    matched_df = table.search(make_keyed_rows(spark, 7, 9))
    assert sorted(row.key for row in matched_df.collect()) == sorted(
        map(key_of, (7, 7, 8))
    )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 50_000


@pytest.mark.parametrize("n_wanted", [0, 497, 600])
def test_lookup_handles_any_key_count_and_special_characters(spark, zone, n_wanted):
    edge_case_keys = [("",), ("it's \\ é",), ("trailing ",)]
    edge_case_df = spark.createDataFrame(
        [*edge_case_keys, (None,)], "key string"
    ).selectExpr("key", "1L AS count")
    table = KeyedTable(zone, "counts", added_up, search_key="key")
    table.upsert(make_keyed_rows(spark, 1000).union(edge_case_df), 0)
    expected = edge_case_keys + [(key_of(i),) for i in range(n_wanted)]
    assert sorted(
        rows_of(
            table.search(make_keyed_rows(spark, n_wanted).union(edge_case_df)), "key"
        )
    ) == sorted(expected)
    assert table.search(edge_case_df.filter("key IS NULL")).isEmpty()


def test_large_table_is_compacted_only_after_change_threshold(spark, zone):
    table = KeyedTable(zone, "counts", added_up, max_pending=2, cheap_bytes=0)
    folder_counts = []
    for batch_id, batch_size in enumerate([4000, 1, 1, 2000, 1]):
        table.upsert(make_keyed_rows(spark, batch_size), batch_id)
        folder_counts.append(len(zone.manifest("counts").folders))
    assert folder_counts == [1, 2, 3, 4, 1]
    histogram_df = zone.read("counts").groupBy(F.col("count").alias("times")).count()
    assert rows_of(histogram_df) == [(1, 2000), (2, 1999), (5, 1)]
