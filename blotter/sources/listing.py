"""Distributed file listing, which avoids one driver call per file on very large folder trees.

Spark's own listing skips names that start with '_' or '.', and its scans skip empty files. Tasks
therefore list through PyArrow, which supports local and mounted disks, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.reshape import blank_row, union_by_name
from blotter.session import get_shuffle_partitions
from blotter.sources.files import Location
from blotter.sources.scratch import materialise

FOLDERS_PER_TASK = 256

_LISTING_SCHEMA = "source_file string, size long"
# Hadoop writes a checksum sidecar next to each local file and excludes it from listings.
_CHECKSUM_FILE_PATTERN = r"(^|/)\.[^/]*\.crc\z"


def list_files(
    spark: SparkSession, root: Location, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """Snapshot the relative path (`source_file`) and `size` of every file under `root`, including hidden files.

    Each task lists its assigned folders plus up to `folders_per_task` of those it discovers. The rest are
    redistributed in the next pass, so a small tree uses one task and a large one the whole cluster.
    If PyArrow cannot access the file system, the driver walks the tree instead.
    """
    if not root.exists():
        raise FileNotFoundError(f"there is no folder {root.path}")
    uri = arrow_uri(root)
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return materialise(spark.createDataFrame(root.walk(), _LISTING_SCHEMA))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root_path = FileSystem.from_uri(uri)
        schema = pa.schema({"source_file": pa.string(), "size": pa.int64()})
        queue = deque(
            folder for batch in batches for folder in batch["source_file"].to_pylist()
        )
        budget = len(queue) + folders_per_task
        while queue and budget:
            folder, budget = queue.popleft(), budget - 1
            entries = fs.get_file_info(
                FileSelector(f"{root_path}/{folder}", allow_not_found=True)
            )
            queue += [
                f"{folder}{entry.base_name}/"
                for entry in entries
                if entry.type == FileType.Directory
            ]
            files = [entry for entry in entries if entry.is_file]
            yield pa.record_batch(
                [
                    [folder + file.base_name for file in files],
                    [file.size for file in files],
                ],
                schema,
            )
        yield pa.record_batch([list(queue), [None] * len(queue)], schema)

    listings = []
    folders = blank_row(spark).select(F.lit("").alias("source_file"))
    pending_count = 1
    while pending_count:
        listings.append(materialise(folders.mapInArrow(walk, _LISTING_SCHEMA)))
        folders = listings[-1].filter("size IS NULL")
        if pending_count := folders.count():
            folders = folders.repartition(
                min(pending_count, get_shuffle_partitions(spark)), "source_file"
            )
    return union_by_name(listings).filter(
        F.isnotnull("size") & ~F.col("source_file").rlike(_CHECKSUM_FILE_PATTERN)
    )


def arrow_uri(root: Location) -> str:
    """Return a PyArrow-compatible URI that tasks can use to access the folder."""
    return quote(re.sub("^s3[an]:", "s3:", root.qualified()), safe=":/@")
