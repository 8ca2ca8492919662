"""Mergeable HyperLogLog sketches for approximate distinct counts without shuffling every distinct value."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of about 0.8%.
_HLL_PRECISION = 14
_NUM_MERGE_GROUPS = 256


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of the columns, or null if any of them is null."""
    return F.when(
        reduce(operator.and_, map(F.isnotnull, columns)), F.xxhash64(*columns)
    )


def distinct_sketch(fingerprint_col: str) -> Column:
    """Aggregate: build a HyperLogLog sketch from a fingerprint column.

    Compute the column in an earlier select. Inside this aggregate, Spark would evaluate the hash without codegen.
    """
    return F.hll_sketch_agg(fingerprint_col, _HLL_PRECISION)


def distinct_estimate(sketches: Column | str) -> Column:
    """Aggregate: merge sketches and estimate the distinct count of their union."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def merge_group_key() -> Column:
    """Return a grouping key for merging a whole table's sketches in a two-stage aggregation.

    Without it, the single task of a global aggregation would receive a sketch from every input partition.
    """
    return F.spark_partition_id() % _NUM_MERGE_GROUPS
