"""Compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from blotter.analysis.estimates import (
    estimate_frequent_points,
    estimate_distinct_crimes,
)
from blotter.analysis.queries import (
    approx_area_quantiles,
    approx_busiest_points,
    approx_distinct_crimes,
)
from blotter.cleansing.incidents import clean_street
from blotter.quality.queries import staging_profile
from blotter.session import settings
from tests.support import assert_same_rows, make_raw_rows, rows_of


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_distinct_crimes(spark, rough_dir, expected_rough):
    estimated = {
        row[:2]: row[2:] for row in approx_distinct_crimes(spark, rough_dir).collect()
    }
    assert estimated == {
        (row["area"], row["year"]): (
            row["row_count"],
            approx_count(row["crimes"]),
            approx_count(row["points"]),
        )
        for row in expected_rough.table("exact_distinct_crimes").to_pylist()
    }


def test_distinct_crimes_returns_grand_total_for_empty_input(spark):
    assert rows_of(
        estimate_distinct_crimes(clean_street(make_raw_rows(spark, "street_crimes")))
    ) == [(None, None, 0, 0, 0)]


def test_staging_profile(spark, rough_dir, expected_rough):
    sort_keys = [("table_name", "ascending"), ("column_name", "ascending")]
    estimated = staging_profile(spark, rough_dir).toArrow().sort_by(sort_keys)
    exact = expected_rough.table("exact_staging_profile").sort_by(sort_keys)
    assert_same_rows(
        estimated.drop_columns("approx_distinct"), exact.drop_columns("distinct_values")
    )
    assert estimated["approx_distinct"].to_pylist() == [
        approx_count(count) for count in exact["distinct_values"].to_pylist()
    ]


def test_area_quantiles(spark, rough_dir, expected_rough):
    expected_rough.table("clean_street")
    per_lsoa_sql = "SELECT year, count(*) AS crimes FROM clean_street WHERE lsoa_code IS NOT NULL GROUP BY year, lsoa_code"
    per_year_sql = f"SELECT year, list(crimes ORDER BY crimes) FROM ({per_lsoa_sql}) WHERE year IS NOT NULL GROUP BY year"
    exact = expected_rough.query(per_year_sql)
    counts_by_year = dict(zip(*exact.to_pydict().values()))

    estimated = approx_area_quantiles(spark, rough_dir).collect()
    assert {row.year for row in estimated} == set(counts_by_year)
    for row in estimated:
        counts = counts_by_year[row.year]
        assert (row.lsoas, row.max_crimes) == (len(counts), counts[-1])
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in counts
            assert (
                bisect_left(counts, value)
                <= quantile * len(counts)
                <= bisect_right(counts, value) + 1
            )


def test_frequent_points_on_sample_data(spark, rough_dir, expected_rough):
    exact_counts = (
        expected_rough.table("clean_street")
        .to_pandas()
        .groupby(["longitude", "latitude"])
        .size()
    )
    estimated = {
        row[:2]: row[2:] for row in approx_busiest_points(spark, rough_dir).collect()
    }
    shares = exact_counts / exact_counts.sum()
    assert (
        set(exact_counts[shares >= 0.002].index)
        <= set(estimated)
        <= set(exact_counts[shares >= 0.001].index)
    )
    assert estimated == {
        point: (
            pytest.approx(exact_counts[point], abs=0.001 * exact_counts.sum()),
            exact_counts.sum(),
        )
        for point in estimated
    }


def test_frequent_points_when_cardinality_exceeds_sketch_capacity(spark):
    longitude_expr = """
        CASE WHEN id < 500 THEN -0D WHEN id < 1000 THEN 0D
             WHEN id % 500 = 0 THEN 1D WHEN id % 1100 = 1 THEN 2D ELSE id END
    """
    street_df = spark.range(500_000, numPartitions=3).selectExpr(
        f"{longitude_expr} AS longitude", "0.1D AS latitude"
    )
    estimated = {
        row.longitude: row.approx_crimes
        for row in estimate_frequent_points(street_df).collect()
    }
    assert estimated == {
        0.0: pytest.approx(1000, abs=500),
        1.0: pytest.approx(998, abs=500),
    }


def test_frequent_points_handles_empty_partitions_and_null_coordinates(spark):
    street_df = spark.range(3, numPartitions=5).selectExpr(
        "1D AS longitude", "IF(id < 2, 2D, NULL) AS latitude"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert rows_of(estimate_frequent_points(street_df)) == [(1.0, 2.0, 2, 2)]
        assert (
            rows_of(estimate_frequent_points(street_df.where("latitude IS NULL"))) == []
        )
