"""Document frequency of each line, maintained incrementally in LSM-style levels of sorted runs.

A run is a Spark table of line hashes, bucketed and sorted by hash. All runs use the same bucketing, so
a batch is merge-joined to them without shuffling the history.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import get_shuffle_partitions
from blotter.sources.files import CommitLog, Location

_RUN_SCHEMA = "line_hash binary, documents bigint"


class LineRuns:
    """Sorted runs stored in a new or existing folder. Supports only one writer at a time.

    A line counts as repeated once it appears in `min_documents` documents. When a level holds `fan_in` runs,
    they are compacted into one run on the next level, so a hash is rewritten only a logarithmic number of
    times. `buckets` is fixed by the first batch; it defaults to the session's shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_documents: int,
        fan_in: int = 3,
        buckets: int | None = None,
    ):
        if min_documents < 1 or fan_in < 2:
            raise ValueError("min_documents must be at least 1 and fan_in at least 2")
        self._spark = spark
        self._root = Location(spark, folder)
        self._min_documents = min_documents
        self._fan_in = fan_in
        self._journal = CommitLog(self._root / "_manifests")
        state = self._journal.latest() or {}
        if state.get("min_documents", min_documents) != min_documents:
            raise ValueError(
                f"the runs in {folder} count up to {state['min_documents']} documents"
            )
        self._buckets: int = (
            state.get("buckets") or buckets or get_shuffle_partitions(spark)
        )
        self._last_batch: int = state.get("last_batch", -1)
        self.levels: list[list[str]] = state.get("levels", [[]])

    def add(self, lines: DataFrame, batch_no: int) -> None:
        """Count a batch of `lines` (`doc_id`, `line_hash`), whose documents must not appear in an earlier batch.

        Batch numbers increase from 0. A batch that is already committed is skipped, so rerunning an
        interrupted job is idempotent.
        """
        if batch_no <= self._last_batch:
            return
        levels = [list(level) for level in self.levels]
        levels[0].append(self._write(self.unsettled(lines)))
        for level_no, level in enumerate(levels):
            if len(level) >= self._fan_in:
                if level_no + 1 == len(levels):
                    levels.append([])
                levels[level_no + 1].append(
                    self._write(
                        self._merged(level).repartition(self._buckets, "line_hash")
                    )
                )
                level.clear()
        settings = {"min_documents": self._min_documents, "buckets": self._buckets}
        self._journal.add({**settings, "last_batch": batch_no, "levels": levels})
        self.levels, self._last_batch = levels, batch_no

    def unsettled(self, lines: DataFrame) -> DataFrame:
        """Count `documents` per `line_hash` in `lines`, excluding hashes that already meet the threshold in a run."""
        grouped = lines.select("line_hash", "doc_id").distinct().groupBy("line_hash")
        counts = grouped.agg(F.count("*").alias("documents")).repartition(
            self._buckets, "line_hash"
        )
        for run in self._runs():
            already_repeated = self._read(run).filter(
                F.col("documents") >= self._min_documents
            )
            counts = counts.join(
                already_repeated.hint("merge"), "line_hash", "left_anti"
            )
        return counts

    def repeated(self) -> DataFrame:
        """Return the `line_hash` of every line that reaches `min_documents` across all batches so far."""
        if not self._runs():
            return self._spark.createDataFrame([], "line_hash binary")
        return (
            self._merged(self._runs())
            .filter(F.col("documents") >= self._min_documents)
            .select("line_hash")
        )

    def _runs(self) -> list[str]:
        return [run for level in reversed(self.levels) for run in level]

    def _merged(self, runs: list[str]) -> DataFrame:
        """Sum counts across runs, read as plain files because Spark 4.1 loses counts grouping a union of bucketed scans."""
        rows = self._spark.read.schema(_RUN_SCHEMA).parquet(
            *[(self._root / run).path for run in runs]
        )
        return rows.groupBy("line_hash").agg(F.sum("documents").alias("documents"))

    def _write(self, counts: DataFrame) -> str:
        run = f"run-{uuid.uuid4().hex}"
        with self._as_table(run) as table:
            counts.write.insertInto(table)
        return run

    def _read(self, run: str) -> DataFrame:
        with self._as_table(run) as table:
            return self._spark.table(table)

    @contextmanager
    def _as_table(self, run: str) -> Iterator[str]:
        """Temporarily register a run as a table, since Spark reads bucketing metadata only from its catalog.

        The table is external, so dropping it keeps the files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        location = (
            (self._root / run).qualified().replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet CLUSTERED BY (line_hash) SORTED BY (line_hash) "
            f"INTO {self._buckets} BUCKETS LOCATION '{location}'"
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")
