"""Skew-safe window operations that avoid processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.joins import null_safe_join

BLOCK_SIZE = 8192


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int = 1,
) -> DataFrame:
    """Return the first `n` rows for each key. Spark applies the limit in each partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(F.col("_position") <= n)
        .drop("_position")
    )


def forward_fill(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    order_by: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Fill each null in `column` with the last preceding non-null value for the same key.

    `order_by` must be an integer column that is unique within each key. Leading nulls stay null.
    """
    last_in_block = F.max_by(column, F.when(F.isnotnull(column), F.col(order_by)))
    blocks, window = _with_carry(
        df, keys, order_by, block_size, last_in_block, lambda name: F.last(name, True)
    )
    filled = F.coalesce(F.last(column, True).over(window), "_carry")
    return blocks.withColumn(column, filled).drop("_block", "_carry")


def forward_fill_heading(
    df: DataFrame,
    label_column: str,
    is_heading: Column,
    output_column: str,
    keys: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Add the label of the nearest heading row at or before each row."""
    return forward_fill(
        df.withColumn(output_column, F.when(is_heading, F.col(label_column))),
        output_column,
        keys,
        order_by,
    )


def running_total(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    order_by: str,
    output_column: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Add the cumulative sum of `column` for each key, including the current row.

    `order_by` must be an integer column that is unique within each key.
    """
    blocks, window = _with_carry(df, keys, order_by, block_size, F.sum(column), F.sum)
    cumulative_sum = F.sum(column).over(window) + F.coalesce("_carry", F.lit(0))
    return blocks.withColumn(output_column, cumulative_sum).drop("_block", "_carry")


def compute_rank_bounds(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the 1-based `first_position` and `last_position` of each distinct integer in `value_column` per key.

    Any kind of rank can be derived from these bounds. Only the distinct values are sorted, not the rows.
    """
    value_counts = df.groupBy(*keys, value_column).agg(F.count("*").alias("_ties"))
    cumulative = running_total(
        value_counts, "_ties", keys, value_column, "last_position"
    )
    return cumulative.withColumn(
        "first_position", F.col("last_position") - F.col("_ties") + 1
    ).drop("_ties")


def _with_carry(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block_size: int,
    block_agg: Column,
    combine: Callable[[str], Column],
):
    """Split each key's rows into blocks and add `_carry`, the combined aggregate of all preceding blocks.

    Also returns the window from the start of the block to the current row.
    """
    blocks = df.withColumn("_block", F.expr(f"`{order_by}` div {block_size}"))
    block_keys = [*keys, "_block"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = blocks.groupBy(*block_keys).agg(block_agg.alias("_summary"))
    carries = summaries.select(
        *block_keys, combine("_summary").over(preceding_window).alias("_carry")
    )
    window = (
        Window.partitionBy(*block_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return null_safe_join(blocks, carries, block_keys), window
