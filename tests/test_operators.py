"""Test the generic operators against equivalent plain Spark or Python implementations."""

import os
import random
from collections import Counter
from dataclasses import astuple
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from blotter.operators.graph import connected_components, propagate_labels
from blotter.operators.integrity import (
    NATURAL_KEY,
    IntegrityError,
    check_keys,
    compute_key_usage,
    find_orphan_rows,
    require_keys,
)
from blotter.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    coalesce_if_small,
    lookup_join,
    salted_join,
    split_by_bloom_filter,
    explode_substrings,
)
from blotter.operators.keys import with_dense_id
from blotter.operators.reshape import combine_measures, pivot, unpivot
from blotter.operators.weights import get_input_bytes, is_empty, estimate_memory_bytes
from blotter.operators.windows import forward_fill, running_total, compute_rank_bounds
from blotter.session import settings
from blotter.sources.scratch import materialise
from tests.support import (
    NO_BROADCAST_CONF,
    jobs_run,
    get_query_plan,
    rows_of,
    with_read_counter,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: half the rows have key 0, a quarter have a null key, and many are duplicates."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN int(id % 50) END AS key"
    )
    return spark.range(4000, numPartitions=16).selectExpr(key_expr, "id % 3 AS size")


@pytest.fixture(scope="module")
def names(spark):
    rows = [
        (0, "zero", 1),
        (0, "nought", 2),
        (1, "one", 0),
        (None, "none", 0),
        (77, "unused", 0),
    ]
    return materialise(spark.createDataFrame(rows, "key long, name string, least int"))


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(
    spark, skewed, names, how, null_safe
):
    key_condition = (
        skewed.key.eqNullSafe(names.key) if null_safe else skewed.key == names.key
    )
    size_condition = F.expr("size >= least")
    expected = rows_of(
        skewed.join(names, key_condition & size_condition, how).drop(names.key)
    )

    assert (
        rows_of(lookup_join(skewed, names, ["key"], how, size_condition, null_safe))
        == expected
    )
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            rows_of(lookup_join(skewed, names, ["key"], how, size_condition, null_safe))
            == expected
        )


def test_hot_key_stays_distributed_across_chained_joins(spark, skewed, names):
    with settings(spark, NO_BROADCAST_CONF):
        joined = skewed
        for _ in range(3):
            joined = lookup_join(
                joined, names.filter("name <> 'nought'").select("key"), ["key"]
            )
        assert "SortMergeJoin" in get_query_plan(
            joined
        ) and "hashpartitioning" not in get_query_plan(joined)
        partition_counts = (
            joined.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .count()
            .collect()
        )
    assert max(row["count"] for row in partition_counts) < 4000 / 5


@pytest.mark.parametrize("payload", ["id", "0L"])
def test_salted_join_splits_hot_key_from_single_small_file(spark, names, payload):
    df = spark.range(40000, numPartitions=1).selectExpr(
        "IF(id < 36000, 1, id) AS key", f"{payload} AS payload"
    )
    joined = salted_join(materialise(df), names, ["key"])
    partition_counts = (
        joined.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 40000
    assert max(row["count"] for row in partition_counts) < 2 * 40000 / 8


def test_salted_join_matches_negative_and_positive_zero(spark):
    points = spark.range(100, numPartitions=4).selectExpr(
        "IF(id < 90, -0D, 0D) AS longitude"
    )
    meridian = spark.range(1).selectExpr("double(id) AS longitude")
    with settings(spark, NO_BROADCAST_CONF):
        assert lookup_join(points, meridian, ["longitude"], "inner").count() == 100


def test_salted_join_is_correct_after_shuffle_output_loss(spark, skewed, names):
    sc = spark.sparkContext
    # Simulate shuffle output, whose row order changes on every recomputation.
    reordered = skewed.rdd.mapPartitions(
        lambda rows: sorted(rows, key=lambda _: os.urandom(4))
    ).toDF(skewed.schema)
    with settings(spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_rdd = lookup_join(reordered, names, ["key"]).rdd
        first_half = sc.runJob(joined_rdd, list, range(4))
        spark_env = sc._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        second_half = sc.runJob(joined_rdd, list, range(4, 8))
    assert Counter(map(tuple, first_half + second_half)) == Counter(
        rows_of(skewed.join(names, "key", "left"))
    )


def test_broadcast_check_uses_uncompressed_size(spark):
    compressible = materialise(
        spark.range(2000, numPartitions=1).select(
            F.repeat(F.lit("x"), 1000).alias("text")
        )
    )
    with settings(spark, {BROADCAST_LIMIT_SETTING: "20000"}):
        assert not fits_broadcast(compressible)
        assert fits_broadcast(compressible.limit(10))


def test_small_file_with_many_rows_is_not_broadcast_at_default_limit(spark):
    headers = materialise(
        spark.range(9_000_000).selectExpr(
            "id div 90 AS release_id", "'Police force area' AS header"
        )
    )
    assert get_input_bytes(headers) < 3 * 2**20
    assert not fits_broadcast(headers)


def test_size_estimate_includes_nested_values_and_updates_after_overwrite(
    spark, tmp_path
):
    for length in (10, 100_000):
        nested = spark.sql(
            f"SELECT array(named_struct('inner', map('key', repeat('x', {length})))) AS `odd name`"
        )
        nested.write.mode("overwrite").parquet(str(tmp_path / "table"))
        assert (
            length
            < estimate_memory_bytes(spark.read.parquet(str(tmp_path / "table")))
            < length + 100
        )


def test_size_estimate_is_recorded_on_write_and_matches_scan(spark, skewed):
    exprs = [
        "id AS key",
        "string(nullif(id, 3))",
        "array_repeat(struct(id, 1D), int(id))",
        "map('a', array('bc'))",
    ]
    df = materialise(
        spark.range(50).selectExpr(*exprs).toDF("key", "text", "points", "odd `name")
    )
    empty_dfs = [
        materialise(df.filter(condition)) for condition in ("key < 0", "false")
    ]
    with jobs_run(spark) as jobs:
        estimated_bytes = estimate_memory_bytes(df)
        assert all(map(is_empty, empty_dfs)) and not is_empty(df)
        assert "BroadcastHashJoin" in get_query_plan(lookup_join(skewed, df, ["key"]))
    assert not jobs
    assert estimated_bytes == estimate_memory_bytes(df.filter("key >= 0")) > 1225 * 24


def test_size_estimate_falls_back_to_scan_when_observed_metrics_are_missing(
    spark, monkeypatch
):
    def fake_observe(df, observation, *metrics):
        original_observe(df.limit(0), observation, *metrics)
        return df

    original_observe = type(spark.range(0)).observe
    monkeypatch.setattr(type(spark.range(0)), "observe", fake_observe)
    monkeypatch.setattr("blotter.operators.weights._OBSERVATION_SECONDS", 0)
    assert estimate_memory_bytes(materialise(spark.range(10))) == 160


@pytest.mark.parametrize(
    ("limit", "false_matches"), [("0", 2900), ("1000", 300), ("1000000", 5)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, limit, false_matches):
    df = spark.range(-1, 3000).selectExpr("string(nullif(id, -1)) AS key")
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        candidates, unmatched = map(
            rows_of,
            split_by_bloom_filter(
                df, df.filter("key IS NULL OR int(key) < 100"), "key"
            ),
        )
    assert {(str(i),) for i in range(100)} <= set(candidates)
    assert len(candidates) <= 100 + false_matches
    assert (None,) in unmatched and len(set(candidates + unmatched)) == len(
        candidates + unmatched
    ) == 3001


def test_explode_substrings_deduplicates_per_name(spark):
    substrings = explode_substrings(
        spark.createDataFrame([("Aba",), ("",), (None,)], "name string"), "name", "part"
    )
    assert rows_of(substrings) == [("", "")] + [
        ("Aba", part) for part in ("", "a", "ab", "aba", "b", "ba")
    ]


@pytest.mark.parametrize("block_size", [1, 4, 1000])
def test_forward_fill_and_running_total_are_independent_of_block_size(
    spark, block_size
):
    rng = random.Random(block_size)
    rows = []
    expected_filled = []
    expected_totals = []
    for key in (None, "a"):
        positions = sorted(rng.sample(range(-20, 90), 40))
        values = [
            rng.randrange(100) if index > 2 and rng.random() < 0.2 else None
            for index in range(40)
        ]
        rows += [(key, position, value) for position, value in zip(positions, values)]
        filled_values = accumulate(
            values, lambda previous, value: previous if value is None else value
        )
        expected_filled += [
            (key, position, value) for position, value in zip(positions, filled_values)
        ]
        expected_totals += [
            (key, position, value)
            for position, value in zip(
                positions, accumulate(value or 0 for value in values)
            )
        ]
    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, position long, value long"
    )

    assert (
        rows_of(forward_fill(df, "value", ["key"], "position", block_size))
        == expected_filled
    )
    totals = running_total(
        df.fillna(0), "value", ["key"], "position", "total", block_size
    )
    assert rows_of(totals, "key", "position", "total") == expected_totals


def test_rank_bounds_with_ties(spark):
    df = spark.createDataFrame(
        [(value,) for value in (70000, 5, 5, 9, 70000, 5)], "value long"
    )
    bounds = compute_rank_bounds(df, [], "value")
    assert rows_of(bounds, "value", "first_position", "last_position") == [
        (5, 1, 3),
        (9, 4, 4),
        (70000, 5, 6),
    ]


def test_unpivot_and_pivot_round_trip(spark):
    wide_df = spark.createDataFrame(
        [("a", [1, None]), ("b", [None, None])], "key string, cells array<int>"
    )
    long_df = unpivot(wide_df, "cells", ["One ", "Two"], "header", "cell")
    pivoted_df = pivot(
        long_df,
        ["key"],
        "header",
        {"cell": {"one": "ONE", "two": "two", "three": "absent"}},
        F.sum,
    )

    assert rows_of(pivoted_df) == [("a", 1, None, None), ("b", None, None, None)]
    assert (
        unpivot(
            wide_df, "cells", ["One", "Two"], "header", "cell", keep_nulls=False
        ).count()
        == 1
    )


def test_combine_measures_does_not_fan_out_on_duplicate_keys(spark):
    left_df = spark.createDataFrame([(1, 9), (1, 4), (1, None)], "year int, x int")
    right_df = spark.createDataFrame([(1, 7), (1, 8), (2, None)], "year int, y int")
    assert rows_of(combine_measures([left_df, right_df], ["year"])) == [
        (1, 4, 7),
        (2, None, None),
    ]


def test_dense_ids_handle_duplicate_rows_and_empty_partitions(spark):
    df = (
        spark.range(900, numPartitions=9)
        .filter("id < 250 OR id > 600")
        .select(F.lit(None).cast("int").alias("same"))
    )
    assert rows_of(with_dense_id(df), "id") == [(i,) for i in range(1, 550)]


def test_key_checks(spark):
    ids = spark.createDataFrame(
        [(value,) for value in (0, 63, 63, 64, -1, -64, 2**40, None)], "id long"
    )
    assert astuple(check_keys(ids, "id")["id"])[:3] == (8, 6, 2)
    with pytest.raises(IntegrityError, match="8 rows but 6"):
        require_keys(ids, "things", "id")
    with pytest.raises(IntegrityError, match="63"):
        require_keys(ids, "things", natural_key=["id"])
    require_keys(ids.distinct(), "things", natural_key=["id"])


def test_foreign_key_check_finds_orphans_and_allows_nulls(spark):
    child = spark.createDataFrame(
        [(0, 1), (None, 1), (5, 6), (1, 6)], "a_id long, b_id long"
    )
    parents = {"a_id": spark.range(2), "b_id": spark.range(2)}

    assert rows_of(
        find_orphan_rows(child, materialise(compute_key_usage(child, parents)))
    ) == [(1, 6), (5, 6)]
    with pytest.raises(IntegrityError, match="without a parent"):
        require_keys(child, "child", parents=parents)
    require_keys(child.filter("b_id = 1"), "child", parents=parents)


def test_key_checks_are_exact_and_use_single_scan(spark):
    rng = random.Random(0)
    edge_values = [None, -(2**63), -65, -1, 63, 2**63 - 1]
    rows = [
        tuple(
            rng.choice([*edge_values, *range(upper)]) for upper in (300, 9, 9, 200, 0)
        )
        for _ in range(500)
    ]
    df, rows_read = with_read_counter(
        spark.createDataFrame(rows, "id long, value long, word long, a long, b long")
    )
    parent_ids = {"a": set(range(0, 200, 3)), "b": set(edge_values[1:])}
    parents = {
        name: spark.createDataFrame(zip([*ids, *ids]), "id long")
        for name, ids in parent_ids.items()
    }
    checks = check_keys(df, "id", ["value", "word"], parents)

    ids, _, _, a_keys, _ = ({*column} - {None} for column in zip(*rows))
    assert rows_read.value == 500
    assert {name: check.faults for name, check in checks.items()} == {
        "id": 500 - len(ids),
        NATURAL_KEY: 500 - len({row[1:3] for row in rows}),
        "a": len(a_keys - parent_ids["a"]),
        "b": 0,
    }
    assert int(checks["a"].example) in a_keys - parent_ids["a"]
    with pytest.raises(
        IntegrityError,
        match="repeats its key.*distinct values of id.*values of a without a parent",
    ):
        require_keys(df, "things", "id", ["value", "word"], parents)
    require_keys(df.limit(0), "things", "id", ["value"], parents)


def test_connected_components_of_long_chain_star_and_pair(spark):
    expected_groups = [set(range(300)), set(range(1000, 1050)), {2000, 2001}]
    chain = [(node, node + 1) for node in range(299)]
    edges = chain + [(1000, leaf) for leaf in range(1001, 1050)] + [(2001, 2000)] * 2
    components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    actual = components.groupBy("component").agg(F.collect_list("node")).collect()
    assert {component: set(nodes) for component, nodes in actual} == {
        min(group): group for group in expected_groups
    }


def test_connected_components_when_graph_becomes_small_after_several_iterations(spark):
    edges = (
        spark.range(150_000).filter("id % 10 > 0").selectExpr("id AS a", "id - 1 AS b")
    )
    components = connected_components(edges)
    assert (
        components.count()
        == components.filter("component = node - node % 10").count()
        == 150_000
    )


def test_coalesce_if_small_avoids_shuffle_only_for_small_tables(spark):
    for row_count, is_shuffled in ((1000, False), (1_000_000, True)):
        assert (
            "Exchange"
            in get_query_plan(
                coalesce_if_small(materialise(spark.range(row_count))).distinct()
            )
        ) == is_shuffled


def to_node_links(edges):
    return edges.selectExpr("explode(array(a, b)) AS node", "struct(a, b) AS link")


def test_propagate_labels_crosses_high_degree_link_in_one_hop(spark):
    node_links = spark.range(50_000).selectExpr("id AS node", "0 AS link")
    sources = spark.createDataFrame([(7, "z"), (8, "m")], "node long, label string")
    assert rows_of(
        propagate_labels(node_links, sources).groupBy("label", "hops").count()
    ) == [("m", 1, 49_998)]


def test_propagate_labels_prefers_fewest_hops_then_smallest_label(spark):
    edges = spark.createDataFrame(
        [(node, node + 1) for node in range(6)] + [(4, 9), (5, 9), (20, 21)],
        "a int, b int",
    )
    sources = spark.createDataFrame(
        [(0, "z"), (6, "m"), (30, "a")], "node int, label string"
    )
    assert rows_of(propagate_labels(to_node_links(edges), sources)) == [
        (1, "z", 1),
        (2, "z", 2),
        (3, "m", 3),
        (4, "m", 2),
        (5, "m", 1),
        (9, "m", 2),
    ]


def test_propagate_labels_on_long_ladder_graph(spark):
    rungs = [(node, node + 1) for node in range(0, 80, 2)]
    edges = spark.createDataFrame(
        rungs + [(node, node + 2) for node in range(78)], "a int, b int"
    )
    sources = {0: "y", 78: "x"}

    def find_nearest_source(node):
        return min(
            (abs(node // 2 - source // 2) + node % 2, label)
            for source, label in sources.items()
        )

    labels = propagate_labels(
        to_node_links(edges),
        spark.createDataFrame(sources.items(), "node int, label string"),
    )
    assert rows_of(labels, "node", "hops", "label") == [
        (n, *find_nearest_source(n)) for n in range(80) if n not in sources
    ]
