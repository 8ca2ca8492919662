"""Projections that need more than a `select`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import split_once


def repair_shifted_columns(
    df: DataFrame, is_shifted: Column, columns: Sequence[str]
) -> DataFrame:
    """Realign values shifted by an extra comma in the rows matching `is_shifted`.

    `columns` runs from the first shifted column to the last column of the file. In a shifted row each
    value is one column too far right, and the last column holds two values joined by a comma.
    """
    realigned = [*map(F.col, columns[1:-1]), *split_once(columns[-1], ",")]
    return df.withColumns(
        {
            name: F.when(is_shifted, value).otherwise(F.col(name))
            for name, value in zip(columns, realigned, strict=True)
        }
    )


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown so that the expensive `columns` are not recomputed for every filter on them.

    Spark inlines a column's expression into every filter that it pushes below the projection, including
    the null checks that it infers from joins. These filters cannot be pushed below the generator used here.
    """
    aliases = {name: f"_settled_{name}" for name in columns}
    generated = df.select(
        "*", F.inline(F.array(F.struct(*columns))).alias(*aliases.values())
    )
    return generated.select(*[aliases.get(name, name) for name in df.columns]).toDF(
        *df.columns
    )
