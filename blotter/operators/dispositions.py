"""Tracking of rejected rows that a step would otherwise drop silently.

Such a step returns every row with a `disposition`: 'kept', or a short rejection reason. When stored in
a zone, the table and its side output are written in one pass and published together. Columns
prefixed with `rejected_` appear only in the side output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DISPOSITION = "disposition"
KEPT = "kept"
_SIDE_OUTPUT_PREFIX = "rejected_"


def disposition(**reasons: Column) -> Column:
    """Return the name of the first matching rejection reason, or 'kept' if none matches."""
    result = F.lit(KEPT)
    for reason, condition in reversed(reasons.items()):
        result = F.when(condition, reason).otherwise(result)
    return result.alias(DISPOSITION)


def get_kept_rows(df: DataFrame) -> DataFrame:
    """Return the step's main output. A DataFrame without a disposition column is returned unchanged."""
    if DISPOSITION not in df.columns:
        return df
    side_output_columns = [
        name for name in df.columns if name.startswith(_SIDE_OUTPUT_PREFIX)
    ]
    return df.filter(F.col(DISPOSITION) == KEPT).drop(DISPOSITION, *side_output_columns)


def get_rejected_rows(df: DataFrame) -> DataFrame:
    """Return the step's side output, with the rejection reason for each row."""
    return df.filter(F.col(DISPOSITION) != KEPT)
