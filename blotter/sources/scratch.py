"""Scratch storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.weights import with_known_size, write_and_measure
from blotter.sources.files import Location
from blotter.sources.zone import Zone

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def scratch_folder(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application, or the `scratch_scope`, ends."""
    if scope := _scope.get():
        return scope.new_folder("step").path
    return Location(spark, _shared_root(spark)).new_temporary_folder("blotter").path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch tables on exit, so that they do not accumulate in a long-running stream."""
    with Location(spark, _shared_root(spark)).folder_for_a_while("blotter") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def create_scratch_zone(spark: SparkSession) -> Zone:
    """Create an empty zone in a new scratch folder."""
    return Zone(spark, scratch_folder(spark))


def materialise(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to scratch Parquet and read them back, truncating their lineage and recording their size."""
    spark = rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    size = write_and_measure(
        rows,
        lambda observed_df: observed_df.write.parquet(path, compression=compression),
    )
    return with_known_size(spark.read.schema(rows.schema).parquet(path), size)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
    return sc.getCheckpointDir()
