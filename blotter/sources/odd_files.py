"""Read files that Spark's own scan skips or cannot open.

Spark skips names that start with '_' or '.', and Hadoop's local file system fails on a colon. Tasks
read such files through PyArrow instead. Input files are passed as rows from `listing.list_files`.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame

from blotter.session import get_shuffle_partitions
from blotter.sources.files import Location
from blotter.sources.listing import arrow_uri

BLOCK_BYTES = 2**23

_SPECIAL_PATH_PATTERN = r"(^|/)[_.]|\._COPYING_(/|\z)|:"
_PROBE_BYTES = 2**12


def is_special_path(path: Column) -> Column:
    """Check whether a path, relative to the input folder, must be read through this module."""
    return path.rlike(_SPECIAL_PATH_PATTERN)


def line_end_pattern(line_end: str | None) -> str:
    """Return a regex matching the given line ending, or any line ending if none is given."""
    return re.escape(line_end) if line_end else r"\r\n|\r|\n"


def read_whole_files(root: Location, files: DataFrame) -> DataFrame:
    """Return the `source_file` and binary `content` of each file."""
    open_file = make_file_opener(root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with (
                open_file(row["source_file"]) if row["size"] else pa.BufferReader(b"")
            ) as file:
                yield pa.record_batch(
                    {"source_file": [row["source_file"]], "content": [file.read()]}
                )

    return repartition_evenly(files.select("source_file", "size")).mapInArrow(
        read_partition, "source_file string, content binary"
    )


def read_lines(root: Location, files: DataFrame, line_end: str | None) -> DataFrame:
    """Read files as lines (`source_file`, `is_header`, `line_bytes`), splitting large files into blocks."""
    open_file = make_file_opener(root)
    block_bytes = BLOCK_BYTES
    separator = re.compile(line_end_pattern(line_end).encode())

    def find_line_start(file: pa.NativeFile, offset: int) -> int:
        """Align a block offset to just after the next line ending. Offset 0 is left unchanged."""
        probe_bytes = _PROBE_BYTES
        while 0 < offset < file.size():
            buffer = file.read_at(probe_bytes, offset)
            if (match := separator.search(buffer)) and match.end() < probe_bytes:
                return offset + match.end()
            if len(buffer) < probe_bytes:
                break
            probe_bytes *= 2
        return file.size() if offset else 0

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "source_file": pa.string(),
                "is_header": pa.bool_(),
                "line_bytes": pa.binary(),
            }
        )
        for block in (row for batch in batches for row in batch.to_pylist()):
            with open_file(block["source_file"]) as file:
                start, stop = find_line_start(file, block["offset"]), find_line_start(
                    file, block["offset"] + block_bytes
                )
                *lines, remainder = separator.split(file.read_at(stop - start, start))
            lines += [remainder] if remainder else []
            is_header = [start == index == 0 for index in range(len(lines))]
            yield pa.record_batch(
                [[block["source_file"]] * len(lines), is_header, lines], schema
            )

    blocks = files.selectExpr(
        "source_file", f"explode(sequence(0, size - 1, {block_bytes})) AS offset"
    )
    return repartition_evenly(blocks).mapInArrow(
        read_partition, "source_file string, is_header boolean, line_bytes binary"
    )


def make_file_opener(root: Location) -> Callable[[str], pa.NativeFile]:
    """Return a function that tasks can call to open a file by its path relative to `root`."""
    uri = arrow_uri(root)

    def open_file(path: str) -> pa.NativeFile:
        fs, root_path = FileSystem.from_uri(uri)
        return fs.open_input_file(f"{root_path}/{path}")

    return open_file


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition rows evenly across tasks. Each row is small but triggers heavy I/O that Spark cannot estimate."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))
