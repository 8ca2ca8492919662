"""Load folder trees of feed files into staging tables.

Each load is a single pass over the files and one atomic append. Along with the accepted rows, it
stores the rejected lines (the quarantine) and every file's header line. The headers track which files
have been loaded, so that state stays consistent with the data even if a run is interrupted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.dispositions import DISPOSITION, KEPT
from blotter.operators.reshape import union_by_name
from blotter.session import run_concurrently
from blotter.sources.feeds import (
    FEEDS,
    HEADER,
    QUARANTINED,
    Feed,
    parse_lines,
    get_rejected_lines,
)
from blotter.sources.trees import FileTree
from blotter.sources.zone import Zone

FILES_PER_LOAD = 5000


@dataclass(frozen=True)
class CsvDialect:
    """Options for reading feed files.

    A `line_end` of None accepts CRLF, LF and CR. With `strict`, a malformed line fails the whole
    load instead of being quarantined.
    """

    encoding: str = "cp1252"
    line_end: str | None = "\r\n"
    quoted: bool = False
    strict: bool = False


def read_feed(
    spark: SparkSession, folder: str, feed: Feed, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Recursively read the feed's files under `folder` and return the parsed lines with their dispositions."""
    return parse_feed(
        FileTree(spark, folder, feed.suffix).lines(dialect.line_end), feed, dialect
    )


def parse_feed(lines: DataFrame, feed: Feed, dialect: CsvDialect) -> DataFrame:
    """Apply `parse_lines` to a batch or streaming DataFrame using the given dialect."""
    parsed_df = parse_lines(lines, feed, dialect.quoted, dialect.encoding)
    if not dialect.strict:
        return parsed_df
    error = F.raise_error(F.concat_ws(": ", "source_file", "rejected_because"))
    return parsed_df.withColumn(
        "rejected_because",
        F.when(F.isnotnull("rejected_because"), error).cast("string"),
    )


def import_feed(
    folder: str, staging: Zone, feed: Feed, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Append the output of `read_feed` to the feed's staging table and return that table.

    This does not skip previously loaded files; use `import_new_files` for incremental loads.
    """
    staging.write(
        feed.table, read_feed(staging.spark, folder, feed, dialect), mode="append"
    )
    return staging.read(feed.table)


def import_new_files(
    folder: str,
    staging: Zone,
    dialect: CsvDialect = CsvDialect(),
    max_files: int | None = None,
    files_per_load: int = FILES_PER_LOAD,
) -> DataFrame:
    """Incrementally load new files for all three feeds and return the result of `build_load_report`.

    Files are identified by their path relative to `folder`. An interruption loses at most the load in
    progress. `max_files` limits the number of files per feed, leaving the rest for the next run.
    """
    tree = FileTree(staging.spark, folder, *[feed.suffix for feed in FEEDS])
    files = tree.files.filter("size > 0")

    def load_pending_files(feed: Feed) -> None:
        pending = islice(_iter_pending_files(files, staging, feed), max_files)
        while (paths := list(islice(pending, files_per_load))) or not staging.manifest(
            feed.table
        ):
            staging.write(
                feed.table,
                parse_feed(tree.lines(dialect.line_end, paths), feed, dialect),
                mode="append",
            )

    run_concurrently(staging.spark, load_pending_files, FEEDS)
    return build_load_report(staging)


def read_quarantine(staging: Zone, feed: Feed) -> DataFrame:
    """Return the quarantined lines with their source file and rejection reason."""
    return get_rejected_lines(staging.side_output(feed.table))


def get_loaded_files(staging: Zone, feed: Feed) -> DataFrame:
    """Return one row per file load, indicating whether the file had the expected header."""
    headers = staging.side_output(feed.table).filter(F.col(DISPOSITION) == HEADER)
    return headers.select(
        "source_file", (F.col("rejected_line") == feed.header).alias("header_ok")
    )


def build_load_report(staging: Zone, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Count the staged rows and quarantined lines for each loaded file."""
    lines = union_by_name(
        staging.read_all(feed.table).select(
            "source_file", F.lit(feed.name).alias("feed"), DISPOSITION
        )
        for feed in feeds
    )
    return lines.groupBy("source_file", "feed").agg(
        F.count_if(F.col(DISPOSITION) == KEPT).alias("loaded_rows"),
        F.count_if(F.col(DISPOSITION) == QUARANTINED).alias("rejected_lines"),
    )


def _iter_pending_files(files: DataFrame, staging: Zone, feed: Feed) -> Iterator[str]:
    """Iterate over the feed's file paths that are not yet loaded, fetching one partition at a time."""
    feed_files = files.filter(feed.owns("source_file")).select("source_file")
    if staging.manifest(feed.table):
        feed_files = feed_files.join(
            get_loaded_files(staging, feed), "source_file", "left_anti"
        )
    return (path for (path,) in feed_files.orderBy("source_file").toLocalIterator())
