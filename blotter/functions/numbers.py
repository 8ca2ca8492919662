"""Lenient numeric parsing and aggregates. Non-numeric values become null instead of failing the job."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import as_column, is_one_of

# Spark's cast also accepts 'NaN', '1e3' and '5d', which are never valid numbers in these sources.
_DECIMAL_PATTERN = r"\A *+[+-]?+[0-9]{1,15}+(?:\.[0-9]++)?+ *+\z"


def is_number(text: Column | str) -> Column:
    """Check whether the text is a plain decimal, allowing leading and trailing spaces."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def to_number(text: Column | str) -> Column:
    """Parse a plain decimal string as a double, returning null for anything else."""
    return F.when(is_number(text), as_column(text).try_cast("double"))


def to_count(number: Column | str) -> Column:
    """Cast a number to long, truncating toward zero."""
    return as_column(number).try_cast("long")


def to_flag(text: Column | str) -> Column:
    """Parse 'true' or '1' as true and 'false' or '0' as false, returning null for anything else."""
    return F.when(is_one_of(text, ["true", "1"]), True).when(
        is_one_of(text, ["false", "0"]), False
    )


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = as_column(number)
    return F.when(F.abs(number) <= sys.float_info.max, number)


def exact_sum(number: Column) -> Column:
    """Aggregate: sum as decimals, so order-dependent rounding cannot change a total that is later truncated."""
    return F.sum(number.cast("decimal(38, 12)"))


def total(count: Column | str) -> Column:
    """Aggregate: sum counts, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(count), F.lit(0))


def has_multiple_values(number: Column | str) -> Column:
    """Aggregate: check whether the group has at least two distinct values. Unlike a variance check, this is exact."""
    return F.min(number) < F.max(number)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate: compute Pearson's r for non-null pairs, returning null if either column is constant."""
    stddev_product = F.stddev_pop(x) * F.stddev_pop(y)
    return F.when(
        has_multiple_values(x) & has_multiple_values(y),
        F.try_divide(F.covar_pop(x, y), stddev_product),
    )
