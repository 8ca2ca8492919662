"""File discovery and reading for a streaming input directory.

Spark's file source handles most files, but silently skips some special names and would fail on a
colon. The directory tree is therefore also listed on the executors, and every skipped file is either
loaded by a fallback reader or logged. Files are identified by path; modification times are ignored.

A single corrupt Parquet file would fail its batch on every restart. The source therefore emits only
metadata for Parquet files, and each batch excludes those that cannot be fully read before loading the rest.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources import odd_files
from blotter.sources.feeds import Feed
from blotter.sources.importer import CsvDialect
from blotter.sources.listing import list_files
from blotter.sources.raw import get_raw_schema
from blotter.sources.trees import FileTree, is_scanned_whole

# Matches hidden paths and the temporary paths that Spark and Hadoop use for in-progress writes.
IN_PROGRESS_PATH_PATTERN = r"(^|/)(\.|_temporary/)|\._COPYING_(/|\z)"

# Statuses for files skipped by Spark's file source.
READ = "read"
WAITING = "waiting"
IGNORED = "ignored"
EMPTY = "empty"
UNREADABLE = "unreadable"

# By default Spark ignores files over a week older than the newest one, which is common in extracted archives.
_UNLIMITED_FILE_AGE = "365000d"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)
# Matches marker and metadata files from Parquet writers, such as _SUCCESS, _metadata and file sink logs.
_MARKER_FILE_PATTERN = r"(^|/)(_[^/.]*\z|_spark_metadata/)"
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class IngestOptions:
    """Input and trigger options for a streaming job.

    Without an `interval`, the job processes the available files and stops. Input is Parquet with the
    staging table's schema or, if `dialect` is set, the feed's raw CSV. Malformed CSV lines go to the
    job's quarantine table unless the dialect is strict. Files are deferred while their path relative
    to the inbox matches the `waiting` regex, so a download can finish in place and then be renamed.
    Spark's file source remembers regular paths it has seen, so such a file is ingested only once renamed.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    dialect: CsvDialect | None = None
    waiting: str | None = IN_PROGRESS_PATH_PATTERN


class Inbox:
    """An input directory for one or more feeds. Records are CSV lines, or Parquet rows from a single feed."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feeds: Sequence[Feed],
        options: IngestOptions,
    ):
        self.name = "+".join(feed.name for feed in feeds)
        self._tree = FileTree(spark, folder, *[feed.suffix for feed in feeds])
        self._feed, self._intake = feeds[0], options

    def stream(self) -> DataFrame:
        """Return the file source stream, with one row per CSV line or per Parquet file."""
        tree, dialect = self._tree, self._intake.dialect
        reader = tree.spark.readStream.options(
            maxFilesPerTrigger=self._intake.files_per_batch,
            maxFileAge=_UNLIMITED_FILE_AGE,
            recursiveFileLookup=True,
        )
        path = tree.scanned_path()
        scan_options = tree.scan_options if dialect else {}
        files = reader.load(
            tree.root.path, "binaryFile", _BINARY_FILE_SCHEMA, **scan_options
        ).filter(~self._waits(path))
        if dialect:
            return tree.scanned_lines(files, dialect.line_end)
        regular_files = files.filter(~odd_files.is_special_path(path))
        return regular_files.select(
            path.alias("source_file"), F.col("length").alias("size"), "path"
        )

    def in_doubt(self, batch_files: DataFrame) -> DataFrame:
        """Return the batch's Parquet files that yield no rows or only some, with the same schema as `passed_over`.

        A plain count comes from the file footer, whereas a count that decodes values stops at the corruption.
        """
        df = self._scan(batch_files, skip_damaged=True)
        uri = F.col("_metadata.file_path").alias("uri")
        decoded_df = df.filter(
            F.octet_length(F.coalesce(*self._feed.columns, F.lit(""))) >= 0
        )
        matching_counts = (
            df.groupBy(uri).count().intersect(decoded_df.groupBy(uri).count())
        )
        valid_files = matching_counts.select(
            self._tree.scanned_path("uri").alias("source_file")
        )
        suspect_files = batch_files.join(
            F.broadcast(valid_files), "source_file", "left_anti"
        )
        return suspect_files.select("source_file", "size", F.lit(READ).alias("status"))

    def passed_over(self, unreadable_files: DataFrame) -> DataFrame:
        """List the existing files (`source_file`, `size`) that `stream` skips, and assign each a `status`.

        Includes `unreadable_files`, which the stream may already have emitted, so that they can be retried.
        """
        path = F.col("source_file")
        size = F.col("size")
        is_csv = self._intake.dialect is not None
        status = (
            F.when(self._waits(path), WAITING)
            .when(
                (
                    ~self._tree.has_suffix(path)
                    if is_csv
                    else path.rlike(_MARKER_FILE_PATTERN)
                ),
                IGNORED,
            )
            .when(size == 0, EMPTY)
            .when(
                (
                    ~is_scanned_whole(path, size)
                    if is_csv
                    else odd_files.is_special_path(path)
                ),
                READ,
            )
            .when(F.col("was_refused"), READ)
        )
        retry_flags = unreadable_files.selectExpr("source_file", "true AS was_refused")
        files = list_files(self._tree.spark, self._tree.root).join(
            retry_flags, "source_file", "left"
        )
        return files.select("source_file", "size", status.alias("status")).dropna(
            subset="status"
        )

    def tried(self, files: DataFrame) -> DataFrame:
        """Validate the files with status 'read', marking failures 'unreadable' with the error in `problem`."""
        open_file = odd_files.make_file_opener(self._tree.root)
        columns = self._feed.columns
        is_csv = self._intake.dialect is not None

        def get_read_error(path: str) -> str | None:
            try:
                with open_file(path) as file:
                    if not is_csv:
                        deque(_read_parquet_as_strings(file, columns), maxlen=0)
            except (OSError, pa.ArrowException) as error:
                return str(error)
            return None

        def get_read_errors(paths: pa.Array) -> pa.Array:
            return pa.array(
                [path and get_read_error(path) for path in paths.to_pylist()],
                pa.string(),
            )

        read_error = F.arrow_udf(get_read_errors, "string")(
            F.when(F.col("status") == READ, F.col("source_file"))
        )
        status = F.when(F.isnull("problem"), F.col("status")).otherwise(UNREADABLE)
        return files.withColumn("problem", read_error).withColumn("status", status)

    def records(self, batch_df: DataFrame, log_df: DataFrame) -> DataFrame:
        """Return a batch's records, combining the output of `stream` with the fallback files validated by `tried`."""
        if not self._intake.dialect:
            valid_files = batch_df.join(
                log_df.filter(F.col("status").isin(READ, UNREADABLE)),
                "source_file",
                "left_anti",
            )
            batch_df = self._scan(valid_files, skip_damaged=False).select(
                self._feed.columns
            )
        fallback_files = log_df.filter(F.col("status") == READ)
        return (
            batch_df
            if fallback_files.isEmpty()
            else batch_df.unionByName(self._read(fallback_files))
        )

    def _scan(self, files: DataFrame, skip_damaged: bool) -> DataFrame:
        """Read Parquet files from one batch. At most `files_per_batch` paths are collected to the driver."""
        paths = [
            _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", path)
            for (path,) in files.select("path").collect()
        ]
        reader = self._tree.spark.read.options(
            recursiveFileLookup=True, ignoreCorruptFiles=skip_damaged
        )
        return reader.schema(get_raw_schema(self._feed.table)).parquet(*paths)

    def _read(self, files: DataFrame) -> DataFrame:
        """Read records from skipped files using the fallback reader."""
        if self._intake.dialect:
            return odd_files.read_lines(
                self._tree.root, files, self._intake.dialect.line_end
            )
        open_file = odd_files.make_file_opener(self._tree.root)
        columns = self._feed.columns

        def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for path in (
                path for batch in batches for path in batch["source_file"].to_pylist()
            ):
                with open_file(path) as file:
                    yield from _read_parquet_as_strings(file, columns)

        return odd_files.repartition_evenly(files.select("source_file")).mapInArrow(
            read_rows, get_raw_schema(self._feed.table)
        )

    def _waits(self, path: Column) -> Column:
        return (
            path.rlike(self._intake.waiting) if self._intake.waiting else F.lit(False)
        )


def _read_parquet_as_strings(
    file: pa.NativeFile, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Read Parquet columns as strings. Names are matched case-insensitively, and missing columns are null."""
    for batch in pq.ParquetFile(file).iter_batches():
        arrays_by_name, null_array = dict(
            zip(map(str.lower, batch.column_names), batch.columns)
        ), pa.nulls(len(batch))
        yield pa.record_batch(
            {
                name: arrays_by_name.get(name, null_array).cast("string")
                for name in columns
            }
        )
