"""Read the files in a directory tree, whole or line by line, keyed by relative path.

A text scan has no line numbers, and the CSV reader's header option also drops blank lines. Each file
is therefore read whole and split by a column expression, which identifies the header line without a
Python UDF or a shuffle. Only files with special paths, or too large for one task, fall back to `odd_files`.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources import odd_files
from blotter.sources.files import Location
from blotter.sources.listing import list_files

# Files of up to this many blocks (32 MiB in total) are read whole.
_WHOLE_FILE_MAX_BLOCKS = 4


class FileTree:
    """Recursive reader for the files in a directory whose names end in one of `suffixes` (case-insensitive)."""

    def __init__(self, spark: SparkSession, folder: str, *suffixes: str):
        self.spark = spark
        self.root = Location(spark, folder)
        self._suffixes = suffixes

    @cached_property
    def files(self) -> DataFrame:
        """The file listing (`source_file`, `size`), cached on first access."""
        return list_files(self.spark, self.root).filter(
            self.has_suffix(F.col("source_file"))
        )

    @property
    def scan_options(self) -> dict[str, str]:
        """The Spark reader options for discovering matching files with regular paths."""
        suffix_globs = [
            "".join(f"[{char}{char.upper()}]" for char in suffix)
            for suffix in self._suffixes
        ]
        return {
            "recursiveFileLookup": "true",
            "pathGlobFilter": f"*{{{','.join(suffix_globs)}}}",
        }

    def has_suffix(self, path: Column) -> Column:
        return F.lower(path).rlike(rf"({'|'.join(map(re.escape, self._suffixes))})\z")

    def scanned_path(self, uri: str = "_metadata.file_path") -> Column:
        """Return a scanned file's path relative to the root. Spark applies filters on it before opening the file."""
        encoded_path = F.regexp_replace(
            uri, rf"^[^/]*(//[^/]*)?(/[^/]+){{{self.root.depth()}}}/", ""
        )
        return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))

    def is_plainly_named(self) -> Column:
        """Check that a scanned path is not special. Spark evaluates this per row, so a cheap pre-check runs first."""
        uri = F.col("_metadata.file_path")
        has_colon = F.locate(":", uri, len(self.root.qualified())) > 0
        may_be_special = (
            has_colon | uri.contains("/_") | uri.contains("/.") | uri.contains("._")
        )
        return ~(may_be_special & odd_files.is_special_path(self.scanned_path()))

    def contents(self) -> DataFrame:
        """Return the `source_file` and full `content` of each file, including empty files."""
        fallback_files = self.files.filter(
            odd_files.is_special_path(F.col("source_file")) | (F.col("size") == 0)
        )
        df = self._whole(self._scan, self.is_plainly_named())
        return (
            df
            if fallback_files.isEmpty()
            else df.unionByName(odd_files.read_whole_files(self.root, fallback_files))
        )

    def lines(
        self, line_end: str | None, paths: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the lines (`source_file`, `is_header`, `line_bytes`) of all files, or only those in `paths`.

        If `line_end` is None, CRLF, LF and CR are all accepted.
        """
        path_filter = _is_in_paths(paths)
        size = F.col("size")
        fallback_files = self.files.filter(
            path_filter & (size > 0) & ~is_scanned_whole(F.col("source_file"), size)
        )
        df = self.scanned_lines(self._scan, line_end).filter(path_filter)
        return (
            df
            if fallback_files.isEmpty()
            else df.unionByName(
                odd_files.read_lines(self.root, fallback_files, line_end)
            )
        )

    def scanned_lines(self, scan: DataFrame, line_end: str | None) -> DataFrame:
        """Split a `binaryFile` scan or stream into lines, keeping only files that satisfy `is_scanned_whole`."""
        files = self._whole(
            scan, is_scanned_whole(self.scanned_path(), F.col("_metadata.file_size"))
        )
        has_bom = F.substring("content", 1, 3) == F.lit(codecs.BOM_UTF8)
        # Latin-1 maps every byte to a distinct character, so the lines round-trip losslessly.
        text = F.decode(
            F.when(has_bom, F.substr("content", F.lit(4))).otherwise(F.col("content")),
            "ISO-8859-1",
        )
        exploded_lines = F.posexplode(
            F.split(text, odd_files.line_end_pattern(line_end))
        ).alias("line_no", "line")
        return files.select("source_file", exploded_lines).selectExpr(
            "source_file",
            "line_no = 0 AS is_header",
            "IF(octet_length(line) = length(line), binary(line), encode(line, 'ISO-8859-1')) AS line_bytes",
        )

    @cached_property
    def _scan(self) -> DataFrame:
        return self.spark.read.format("binaryFile").load(
            self.root.path, **self.scan_options
        )

    def _whole(self, scan: DataFrame, predicate: Column) -> DataFrame:
        return scan.filter(predicate).select(
            self.scanned_path().alias("source_file"), "content"
        )


def is_scanned_whole(path: Column, size: Column) -> Column:
    """Check whether a text file is read as a single row by Spark's native scan."""
    return ~odd_files.is_special_path(path) & size.between(
        1, _WHOLE_FILE_MAX_BLOCKS * odd_files.BLOCK_BYTES
    )


def _is_in_paths(paths: Sequence[str] | None) -> Column:
    """Build the path filter as one SQL expression, because `isin` would make a JVM call per path."""
    if not paths:
        return F.lit(paths is None)
    hex_literals = ", ".join(f"X'{path.encode().hex()}'" for path in paths)
    return F.expr(f"binary(source_file) IN ({hex_literals})")
