"""Pack document columns into a struct so that they pass through joins without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack_documents(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Pack each row into a `doc` struct, alongside `doc_id` and any `extra_columns`."""
    return docs.select("doc_id", *extra_columns, F.struct("*").alias("doc"))


def unpack_documents(df: DataFrame) -> DataFrame:
    """Expand the `doc` struct back into the original columns."""
    return df.select("doc.*")
