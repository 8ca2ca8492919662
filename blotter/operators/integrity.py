"""Uniqueness and referential integrity checks, run as queries because Parquet enforces no constraints."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import total
from blotter.operators.joins import lookup_join
from blotter.operators.reshape import union_by_name
from blotter.operators.weights import coalesce_if_small_input

NATURAL_KEY = "natural key"


class IntegrityError(ValueError):
    """Raised when a table violates a key constraint."""


@dataclass(frozen=True)
class KeyCheck:
    """How a table keeps one key. `faults` are the rows without a value of their own, or the values without a parent."""

    row_count: int = 0
    distinct_values: int = 0
    faults: int = 0
    example: str | None = None


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return primary key values that are duplicated or contain a null, with `problem` and `row_count`."""
    has_null = reduce(operator.or_, map(F.isnull, keys))
    violations = (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(has_null | (F.col("row_count") > 1))
    )
    return violations.select(
        *keys,
        F.when(has_null, "null").otherwise("repeated").alias("problem"),
        "row_count",
    )


def check_keys(
    df: DataFrame,
    id_column: str | None = None,
    natural_key: Sequence[str] = (),
    parents: Mapping[str, DataFrame] | None = None,
) -> dict[str, KeyCheck]:
    """Check all key constraints exactly, in one scan and aggregation. Results are keyed by column or `NATURAL_KEY`.

    Ids must be unique and non-null. The natural key may contain nulls, which compare equal. A column
    named in `parents` must be null or an `id` of that table. Integers are packed into 64-bit bitmaps before
    the shuffle and compared with the parents' ids in the aggregation, which avoids joins and hot keys.
    """
    parents = parents or {}
    names = [
        *([NATURAL_KEY] if natural_key else []),
        *([id_column] if id_column else []),
        *parents,
    ]
    if not names:
        return {}
    values = F.array(
        *[
            (F.lit(0) if name == NATURAL_KEY else F.col(name)).cast("long")
            for name in names
        ]
    )
    natural_key_struct = (
        F.struct(*natural_key) if natural_key else F.lit(None).cast("int")
    )
    exploded = df.select(
        natural_key_struct.alias("members"),
        F.posexplode(values).alias("key_no", "value"),
    )
    key_dfs = [
        exploded.selectExpr(
            "key_no",
            "value",
            "IF(key_no = 0, members, NULL) AS members",
            "true AS is_own",
        )
    ] + [
        parent.selectExpr(
            f"{names.index(column)} AS key_no", "bigint(id) AS value", "false AS is_own"
        )
        for column, parent in parents.items()
    ]

    bitmap_sql = "coalesce(bit_or(shiftleft(1L, int(value & 63))) FILTER (WHERE {}), 0)"
    buckets = coalesce_if_small_input(union_by_name(key_dfs)).groupBy(
        "key_no", F.shiftright("value", 6).alias("word"), "members"
    )
    bucket_stats = buckets.agg(
        F.count_if("is_own").alias("rows"),
        F.expr(f"bit_count({bitmap_sql.format('is_own')}) AS distinct_values"),
        F.expr(
            f"{bitmap_sql.format('is_own')} & ~{bitmap_sql.format('NOT is_own')} AS orphans"
        ),
    )
    is_foreign_key = f"key_no >= {len(names) - len(parents)}"
    violations = f"IF({is_foreign_key}, bit_count(orphans), rows - distinct_values)"
    first_orphan = (
        "word * 64 + filter(sequence(0, 63), bit -> getbit(orphans, bit) = 1)[0]"
    )
    example = F.expr(
        f"min(IF({is_foreign_key}, string({first_orphan}), string(members))) FILTER (WHERE {violations} > 0)"
    )
    key_stats = bucket_stats.groupBy("key_no").agg(
        total("rows"), total("distinct_values"), total(F.expr(violations)), example
    )
    return dict.fromkeys(names, KeyCheck()) | {
        names[key_no]: KeyCheck(*stats) for key_no, *stats in key_stats.collect()
    }


def require_keys(
    df: DataFrame,
    table_name: str,
    id_column: str | None = None,
    natural_key: Sequence[str] = (),
    parents: Mapping[str, DataFrame] | None = None,
) -> dict[str, KeyCheck]:
    """Return the result of `check_keys`, or raise a single `IntegrityError` listing every violated key."""

    def format_violation(name: str, check: KeyCheck) -> str:
        if name == id_column:
            return f"{table_name} has {check.row_count} rows but {check.distinct_values} distinct values of {name}"
        if name == NATURAL_KEY:
            return f"{table_name} repeats its key ({', '.join(natural_key)}), for example {check.example}"
        return f"{table_name} has {check.faults} values of {name} without a parent, for example {check.example}"

    checks = check_keys(df, id_column, natural_key, parents)
    if errors := [
        format_violation(name, check) for name, check in checks.items() if check.faults
    ]:
        raise IntegrityError("; ".join(errors))
    return checks


def compute_key_usage(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (`rows`) and an `is_orphan` flag for each `key` of each `key_column` in `parents`.

    All foreign keys are counted in one scan, and only their distinct values are joined to the parents' ids.
    """
    grouped = child.unpivot([], list(parents), "key_column", "key").groupBy(
        "key_column", "key"
    )
    parent_ids = union_by_name(
        parent.selectExpr(f"'{column}' AS key_column", "id AS key", "true AS known")
        for column, parent in parents.items()
    )
    joined = grouped.agg(F.count("*").alias("rows")).join(
        parent_ids.distinct(), ["key_column", "key"], "left"
    )
    return joined.selectExpr(
        "key_column", "key", "rows", "key IS NOT NULL AND known IS NULL AS is_orphan"
    )


def find_orphan_rows(child: DataFrame, usage: DataFrame) -> DataFrame:
    """Return rows with an orphaned key in a stored `compute_key_usage` result. Scans `child` only if there are any."""
    orphans = usage.filter("is_orphan")
    flagged, is_orphan = child, F.lit(False)
    for (column,) in orphans.select("key_column").distinct().collect():
        keys = orphans.filter(F.col("key_column") == column).selectExpr(
            f"key AS {column}", f"true AS _bad_{column}"
        )
        flagged = lookup_join(flagged, keys, [column])
        is_orphan = is_orphan | F.col(f"_bad_{column}")
    return flagged.filter(is_orphan).select(*child.columns)
