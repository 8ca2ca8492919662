"""A zone is a directory of Parquet tables that are replaced atomically.

Spark's overwrite mode deletes before it writes, so a job that fails in between loses the table.
Here every write goes to a new directory and is then committed by a small manifest that lists the
directories making up the table:

    <zone>/<table>/version=<stamp>/[year=2016/...]part-*.parquet
    <zone>/<table>/_manifests/00000001.json

Readers see either the old snapshot or the new one, never a mixture. Appends compact the small
versions that have accumulated. This module never deletes data; `blotter.plans.retention` lists the
directories that are no longer needed.
"""

from __future__ import annotations

import uuid
from bisect import bisect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from blotter.operators.dispositions import (
    DISPOSITION,
    KEPT,
    get_kept_rows,
    get_rejected_rows,
)
from blotter.operators.weights import with_known_size, write_and_measure
from blotter.sources.files import CommitLog, Location

# Size-tiered compaction: a size class is compacted once it has this many versions. Versions above the
# largest class are skipped, so a row is rewritten only a few times and bulk loads are never rewritten.
MERGED_AT_ONCE = 16
SIZE_CLASSES = (32 * 2**20, 512 * 2**20)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableManifest:
    """Metadata for one snapshot of a table.

    `mark` is the writer's progress marker, and `weight` is the in-memory size of the kept rows.
    `derived` maps the hidden partition columns in `partition_by` to SQL expressions. `sizes` caches
    the on-disk bytes of each version measured during an append. New versions are sorted by `sort_by`.
    """

    schema: dict[str, Any]
    partition_by: list[str]
    folders: list[str]
    mark: str | int | None = None
    weight: int | None = None
    derived: dict[str, str] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    sort_by: str | None = None


class Zone:
    """The tables under one root directory. Each table supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def table_names(self) -> list[str]:
        """List the tables that have been published."""
        names = [folder.split("/")[0] for folder in self.root.glob("*/_manifests")]
        return [name for name in names if self.manifest(name)]

    def manifest(self, name: str) -> TableManifest | None:
        """Return the table's current manifest, or None if it was never published."""
        return _read_latest_manifest(self._journal(name))

    def read(self, name: str, manifest: TableManifest | None = None) -> DataFrame:
        """Read the current snapshot, or the one described by `manifest`. Later writes do not affect the result."""
        manifest = self._require(name, manifest or self.manifest(name))
        return with_known_size(
            get_kept_rows(self._scan(name, manifest)), manifest.weight
        )

    def read_last_write(self, name: str) -> DataFrame:
        """Read only the rows written by the latest append or partition rewrite."""
        manifest = self._require(name, self.manifest(name))
        return self.read(
            name, replace(manifest, folders=manifest.folders[-1:], weight=None)
        )

    def side_output(self, name: str) -> DataFrame:
        """Read the rows that were rejected when the table was written."""
        return get_rejected_rows(self.read_all(name))

    def read_all(
        self,
        name: str,
        manifest: TableManifest | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table including its side output. `where` may also filter on derived partition columns."""
        return self._scan(
            name, self._require(name, manifest or self.manifest(name)), where
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        mode: Literal["replace", "append", "create"] = "replace",
        partition_by: Sequence[str] = (),
        mark: str | int | None = None,
        audit: Callable[[DataFrame], None] | None = None,
        derived: Mapping[str, str] | None = None,
        sort_by: str | None = None,
    ) -> DataFrame:
        """Write `rows` and return a DataFrame backed by the written files.

        Mode 'create' fails if the table exists. `audit` runs on the written rows before they are
        published; if it raises, the table is unchanged. `derived` defines partition columns as SQL
        expressions over the table's columns. These are hidden from readers.
        """
        if mode not in ("replace", "append", "create"):
            raise ValueError(f"unknown write mode {mode!r}")
        commit_log = self._journal(name)
        current = _read_latest_manifest(commit_log)
        if DISPOSITION in rows.columns:
            partition_by = [DISPOSITION, *partition_by]
        schema = rows.schema.jsonValue()
        layout = TableManifest(
            schema,
            list(partition_by),
            [],
            mark,
            derived=dict(derived or {}),
            sort_by=sort_by,
        )
        if current and mode == "create":
            raise FileExistsError(f"table {name} already exists in {self.root.path}")
        if (
            current
            and mode == "append"
            and _describe_layout(current) != _describe_layout(layout)
        ):
            raise ValueError(
                f"cannot append {_describe_layout(layout)} to table {name}, which is {_describe_layout(current)}"
            )

        new_manifest = self._save(name, rows, layout)
        written_rows = self.read(name, new_manifest)
        if audit:
            audit(written_rows)
        if current and mode == "append":
            new_manifest = _merge_manifests(
                self._compacted(name, current), new_manifest
            )
        commit_log.add(asdict(new_manifest))
        return written_rows

    def rewrite_partitions(
        self,
        name: str,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        mark: str | int | None = None,
        even_files: bool = True,
    ) -> None:
        """Atomically rewrite the partitions that `affected_rows` fall in by applying `transform` to their rows.

        The table must be partitioned by integer columns, and a partition includes its side output. A
        rewritten partition is emptied if `transform` returns no rows for it, and rows returned for other
        partitions are appended to them. Files in unaffected partitions are never listed. `even_files=False`
        skips the rebalance shuffle, which suits a `transform` that leaves most rows in the tasks that read them.
        """
        commit_log = self._journal(name)
        current = self._require(name, _read_latest_manifest(commit_log))
        keys = [column for column in current.partition_by if column != DISPOSITION]
        if not keys:
            raise ValueError(
                f"table {name} in {self.root.path} is not divided; write it again as a whole"
            )
        affected_paths = {
            _build_partition_path(keys, values)
            for values in affected_rows.select(*keys).distinct().collect()
        }
        if not affected_paths:
            return
        partition_globs = [f"{column}=*" for column in current.partition_by]
        stale_dirs, retained_dirs = [], []
        for folder in current.folders:
            for path in (
                [folder]
                if "/" in folder
                else (self.root / name).glob("/".join([folder, *partition_globs]))
            ):
                (
                    stale_dirs
                    if "/".join(path.split("/")[-len(keys) :]) in affected_paths
                    else retained_dirs
                ).append(path)

        updated_rows = transform(self._scan(name, replace(current, folders=stale_dirs)))
        new_manifest = self._save(
            name,
            updated_rows,
            current if mark is None else replace(current, mark=mark),
            even_files,
        )
        commit_log.add(
            asdict(
                _merge_manifests(
                    replace(current, folders=retained_dirs, weight=None), new_manifest
                )
            )
        )

    def restore(self, name: str, manifest: TableManifest) -> None:
        """Roll the table back to an earlier manifest."""
        if self.manifest(name) != manifest:
            self._journal(name).add(asdict(manifest))

    def _journal(self, name: str) -> CommitLog:
        return CommitLog(self.root / f"{name}/_manifests")

    def _require(self, name: str, manifest: TableManifest | None) -> TableManifest:
        if manifest is None:
            raise FileNotFoundError(f"no table {name} in {self.root.path}")
        return manifest

    def _compacted(self, name: str, manifest: TableManifest) -> TableManifest:
        """Compact each size class that has reached the version threshold, and return the updated manifest."""
        for size_class in range(len(SIZE_CLASSES)):
            versions = dict.fromkeys(map(version_of, manifest.folders))
            if len(versions) < MERGED_AT_ONCE:
                break
            sizes = {
                v: manifest.sizes.get(v) or (self.root / name / v).stored_bytes()
                for v in versions
            }
            candidates = {
                version
                for version, size in sizes.items()
                if bisect(SIZE_CLASSES, size) == size_class
            }
            manifest = replace(manifest, sizes=sizes)
            if len(candidates) >= MERGED_AT_ONCE:
                dirs_to_compact = [
                    folder
                    for folder in manifest.folders
                    if version_of(folder) in candidates
                ]
                retained_dirs = [
                    folder
                    for folder in manifest.folders
                    if version_of(folder) not in candidates
                ]
                rows = self._scan(name, replace(manifest, folders=dirs_to_compact))
                manifest = replace(
                    manifest,
                    folders=retained_dirs
                    + self._save(name, rows, manifest, even_files=True).folders,
                )
        return manifest

    def _save(
        self,
        name: str,
        rows: DataFrame,
        layout: TableManifest,
        even_files: bool = False,
    ) -> TableManifest:
        """Write a new version and return a manifest containing only that version."""
        folder = _new_version()
        partition_by = layout.partition_by
        if layout.derived:
            rows = rows.withColumns(
                {column: F.expr(sql) for column, sql in layout.derived.items()}
            )
        if layout.sort_by:
            rows = rows.orderBy(*partition_by, layout.sort_by)
        elif even_files:
            rows = rows.hint("rebalance", *partition_by)
        memory_bytes = write_and_measure(
            rows,
            lambda observed: observed.write.partitionBy(*partition_by).parquet(
                f"{self.root.path}/{name}/{folder}"
            ),
            only=F.col(DISPOSITION) == KEPT if DISPOSITION in partition_by else None,
        )
        return replace(layout, folders=[folder], weight=memory_bytes)

    def _scan(
        self, name: str, manifest: TableManifest, where: Column | None = None
    ) -> DataFrame:
        table_path = f"{self.root.path}/{name}"
        schema = StructType.fromJson(manifest.schema)
        columns = [f"`{column}`" for column in schema.names]
        for hidden_column in ("version", *manifest.derived):
            schema.add(hidden_column, "string")
        reader = self.spark.read.schema(schema).option("basePath", table_path)
        rows = reader.parquet(
            *[f"{table_path}/{folder}" for folder in manifest.folders]
        )
        return (rows if where is None else rows.filter(where)).selectExpr(*columns)


def version_of(folder: str) -> str:
    """Extract the version directory from a version or partition path in a manifest."""
    return folder.split("/")[0]


def _merge_manifests(base: TableManifest, new: TableManifest) -> TableManifest:
    memory_bytes = (
        None if None in (base.weight, new.weight) else base.weight + new.weight
    )
    return replace(
        new, folders=base.folders + new.folders, weight=memory_bytes, sizes=base.sizes
    )


def _read_latest_manifest(commit_log: CommitLog) -> TableManifest | None:
    entry = commit_log.latest()
    return TableManifest(**entry) if entry else None


def _new_version() -> str:
    return f"version={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _describe_layout(manifest: TableManifest) -> str:
    return f"{StructType.fromJson(manifest.schema).simpleString()} divided by {manifest.partition_by}"


def _build_partition_path(columns: Sequence[str], values: Sequence[int | None]) -> str:
    return "/".join(
        f"{column}={_NULL_PARTITION if value is None else int(value)}"
        for column, value in zip(columns, values, strict=True)
    )
