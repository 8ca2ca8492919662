"""Joins of a large DataFrame to a lookup table that handle any lookup size and skewed join keys."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import quote_identifier
from blotter.operators.weights import WORD_BYTES, estimate_memory_bytes
from blotter.session import get_shuffle_partitions

# Maximum in-memory size, in bytes, of a lookup table that may be broadcast.
BROADCAST_LIMIT_SETTING = "spark.blotter.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = 128 * 2**20
# A hash table takes several times the size of its rows, so the default is capped at this fraction of the heap.
_BROADCAST_HEAP_FRACTION = 1 / 16

# Up to this in-memory size, aggregating in a single task is faster than shuffling.
_SINGLE_PARTITION_MEMORY_BYTES = 4 * 2**20


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
    part_of: DataFrame | None = None,
) -> DataFrame:
    """Join `lookup` to `df` on the join keys `on`, which must exist in both.

    The lookup is broadcast if it is small enough, so `df` is not shuffled. Otherwise both sides are
    shuffled and hot keys are salted across several tasks. `how` is inner, left, left_semi or
    left_anti; `where` is an additional join condition; with `null_safe`, null keys match each other.
    If `df` is expensive to compute, as late in a chain of joins, pass `keys_from` to detect hot keys there.
    If `lookup` is a subset of a broadcastable table, pass that as `part_of` to reuse its size estimate.
    """
    if not (part_of and fits_broadcast(part_of) or fits_broadcast(lookup)):
        return salted_join(df, lookup, on, how, where, null_safe, keys_from)
    return _join(df, F.broadcast(lookup), on, how, where, null_safe)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    where: Column | None = None,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting every key of `df` that has more rows than the average shuffle partition.

    A hot key is assigned consecutive partitions, and its `lookup` rows are replicated to each. Every input
    partition distributes its rows across them round-robin, which spreads even identical rows from one partition.
    Rows are sorted by hash first, so the assignment is deterministic when a task is retried.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    splits_by_hash = _find_hot_keys(keys_from or df, on, num_partitions)
    if not splits_by_hash:
        return _join(df, lookup, on, how, where, null_safe)

    values = ", ".join(
        f"({key_hash}L, {splits})" for key_hash, splits in splits_by_hash.items()
    )
    hot_keys = F.broadcast(
        df.sparkSession.sql(f"VALUES {values} AS hot (_hash, _splits)")
    )
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in on]
    )
    splits = F.coalesce("_splits", F.lit(1))

    def repartition_with_salt(side: DataFrame, salt: Column, column: str) -> DataFrame:
        salted = (
            side.withColumn("_hash", key_hash)
            .join(hot_keys, "_hash", "left")
            .withColumn("_salt", salt)
        )
        partition_id = (
            (F.pmod("_hash", num_partitions) + F.col("_salt")) % num_partitions
        ).cast("int")
        return (
            salted.withColumn(column, partition_id)
            .drop("_hash", "_splits", "_salt")
            .repartitionById(num_partitions, column)
        )

    # Assign the round-robin index directly after the sort, or Spark would drop the sort as redundant for a join.
    round_robin_index = F.monotonically_increasing_id() + F.spark_partition_id()
    indexed = df.sortWithinPartitions(_row_hash(df)).withColumn(
        "_turn", round_robin_index
    )
    salted_df = repartition_with_salt(indexed, F.col("_turn") % splits, "_task").drop(
        "_turn"
    )
    replicated_lookup = repartition_with_salt(
        lookup, F.explode(F.sequence(F.lit(0), splits - 1)), "_their_task"
    )
    same_partition = F.col("_task") == F.col("_their_task")
    condition = same_partition if where is None else same_partition & where
    return _join(salted_df, replicated_lookup, on, how, condition, null_safe).drop(
        "_task", "_their_task"
    )


def split_by_bloom_filter(
    df: DataFrame, other: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose key may be in `other` and rows whose key definitely is not.

    The keys of `other` are hashed into a bitmap that stays within the broadcast limit regardless of their
    number. False positives in the first result increase as the bitmap fills up. Null keys never match.
    """
    num_words = max(1, _get_broadcast_limit(df) // (4 * WORD_BYTES))
    word_index = F.when(
        F.isnotnull(key), F.pmod(F.shiftright(F.xxhash64(key), 6), num_words)
    )
    bit_mask = F.expr(f"shiftleft(1L, CAST(xxhash64({key}) & 63 AS INT))")
    bitmap = F.broadcast(
        other.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe equi-join, letting Spark choose the join strategy."""
    return _join(left, right, on, how, None, True)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is within the broadcast limit."""
    return estimate_memory_bytes(df) <= _get_broadcast_limit(df)


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a stored table to one partition if it is only a few megabytes, so grouping it needs no shuffle."""
    return (
        df.coalesce(1)
        if estimate_memory_bytes(df)
        <= min(_SINGLE_PARTITION_MEMORY_BYTES, _get_broadcast_limit(df))
        else df
    )


def explode_substrings(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Explode each row into one row per distinct lowercase substring of `column`, including the empty string.

    This turns a substring match into an equi-join, which avoids a nested loop join.
    """
    text = F.lower(column)
    end = F.length(text) + 1

    def get_substrings_from(start: Column) -> Column:
        return F.transform(
            F.sequence(start, end), lambda stop: text.substr(start, stop - start)
        )

    substrings = F.flatten(F.transform(F.sequence(F.lit(1), end), get_substrings_from))
    return df.withColumn(output_column, F.explode(F.array_distinct(substrings)))


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    where: Column | None,
    null_safe: bool,
) -> DataFrame:
    aliases = {name: f"_their_{name}" for name in on}
    conditions = [
        F.equal_null(key, alias) if null_safe else F.col(key) == F.col(alias)
        for key, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    ).drop(*aliases.values())


def _find_hot_keys(
    df: DataFrame, on: Sequence[str], num_partitions: int
) -> dict[int, int]:
    """Map each hot key's hash to its number of salt buckets. There are always fewer hot keys than partitions."""
    key_counts = df.select(F.xxhash64(*on).alias("key")).rollup("key").count()
    top_counts = dict(
        key_counts.orderBy(F.desc("count")).limit(num_partitions + 1).collect()
    )
    avg_size = top_counts.pop(None, 0) / num_partitions
    return {
        key: min(math.ceil(4 * size / avg_size), num_partitions)
        for key, size in top_counts.items()
        if size > avg_size
    }


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns. Spark cannot hash maps, so columns containing them are cast to strings first."""
    values = [
        (
            f"string({quote_identifier(name)})"
            if "map<" in dtype
            else quote_identifier(name)
        )
        for name, dtype in df.dtypes
    ]
    return F.expr(f"xxhash64({', '.join(values)})")


def _get_broadcast_limit(df: DataFrame) -> int:
    spark = df.sparkSession
    if limit := spark.conf.get(BROADCAST_LIMIT_SETTING, None):
        return int(limit)
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_LIMIT, int(max_heap_bytes * _BROADCAST_HEAP_FRACTION))
