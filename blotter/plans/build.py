"""Build catalog tables on demand, each at most once."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from datetime import date
from functools import partial
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.dispositions import get_kept_rows, get_rejected_rows
from blotter.operators.integrity import KeyCheck, require_keys
from blotter.operators.joins import coalesce_if_small
from blotter.plans.catalog import (
    CATALOG,
    CLEAN,
    LATEST,
    MART,
    get_upstream_tables,
    get_tables_to_materialize,
)
from blotter.plans.runs import PublishedBuild, RunLog
from blotter.session import run_concurrently
from blotter.sources.raw import RAW_COLUMNS, read_raw
from blotter.sources.scratch import materialise, create_scratch_zone
from blotter.sources.sheets import filter_release
from blotter.sources.zone import Zone

# Default end date of the date dimension.
DEFAULT_AS_OF = date(2018, 10, 18)


class Build:
    """Builds the warehouse tables from one raw directory.

    Requesting a table first builds its inputs concurrently. Tables listed in `store` are written to
    their zone, validated, and read back for downstream tables; the others stay lazy. A table already
    written by this `run_id` is read instead of rebuilt, which lets an interrupted build resume.
    A `one_off` build is never refreshed, so it skips partitioning the clean tables by year.
    `checks` holds the key check results for the written files of each table validated by this build.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        zones: Mapping[str, Zone],
        store: Collection[str] = (),
        as_of: date = DEFAULT_AS_OF,
        run_id: str | None = None,
        published: PublishedBuild | None = None,
        one_off: bool = False,
    ):
        self.spark = spark
        self.raw_dir = raw_dir
        self.zones = zones
        self._store = set(store)
        self._run_id = run_id or uuid.uuid4().hex
        self.published = published
        self._one_off = one_off
        self.checks: dict[str, dict[str, KeyCheck]] = {}
        self._made: dict[str, Any] = {"spark": spark, "as_of": as_of}
        self._failures: dict[str, Exception] = {}
        self._locks: dict[str, Lock] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, store: Collection[str] = ()
    ) -> Build:
        """Create a build for a one-off query that writes only to scratch storage.

        `data_dir` is a raw directory, or a built clean zone or mart. In the latter case, tables from
        its last completed run are reused, and only the rest are derived from the raw directory.
        """
        zones = dict.fromkeys((CLEAN, MART), create_scratch_zone(spark))
        published = RunLog(Zone(spark, data_dir)).published()
        if published is None:
            return cls(spark, data_dir, zones, store, one_off=True)
        return cls(
            spark,
            published.raw_dir,
            zones,
            store,
            published.as_of,
            published=published,
            one_off=True,
        )

    def table(self, name: str) -> Any:
        """Return a raw table or catalog entry, building it on first access."""
        if name in self._made:
            return self._made[name]
        with self._locks.setdefault(name, Lock()):
            if name in self._failures:
                raise self._failures[name]
            if name not in self._made:
                try:
                    self._made[name] = self._make(name)
                except Exception as exc:
                    self._failures[name] = exc
                    raise
        return self._made[name]

    def tables(self, *names: str) -> list[Any]:
        """Build the given tables concurrently and return them in order."""
        self._store |= get_tables_to_materialize(*names)
        run_concurrently(
            self.spark, self.table, [name for name in names if name not in self._made]
        )
        return [self._made[name] for name in names]

    def named_tables(self, *names: str) -> dict[str, Any]:
        """Return the result of `tables`, keyed by table name."""
        return dict(zip(names, self.tables(*names)))

    def parents(self, name: str) -> dict[str, DataFrame]:
        """Map each foreign key of a table to the dimension it references."""
        foreign_keys = CATALOG[name].foreign_keys
        return dict(zip(foreign_keys, self.tables(*foreign_keys.values())))

    def side_output(self, name: str) -> DataFrame:
        """Return the rejected rows of a stored table."""
        return get_rejected_rows(self.with_side_output(name))

    def with_side_output(self, name: str) -> DataFrame:
        """Return a stored table, including its rejected rows."""
        if self.is_published(name):
            return self.published.read_all(name)
        self.table(name)
        return self._home(name).read_all(name)

    def is_published(self, name: str) -> bool:
        """Return whether the table is reused from the published build."""
        return self.published is not None and name in self.published.tables

    def _make(self, name: str) -> Any:
        if name.startswith(LATEST):
            return self._latest_release_of(name.removeprefix(LATEST))
        if name in RAW_COLUMNS and self.is_published(name):
            return self.published.read_all(name).select(*RAW_COLUMNS[name])
        if name in RAW_COLUMNS:
            return read_raw(self.spark, self.raw_dir, name)
        if self.is_published(name):
            return self.published.read(name)

        table = CATALOG[name]
        if table.zone is None:
            helper = table.make(*self.tables(*table.inputs))
            return materialise(helper) if table.always_stored else helper
        if not (table.always_stored or name in self._store):
            return get_kept_rows(table.make(*self.tables(*table.inputs)))

        zone = self._home(name)
        manifest = zone.manifest(name)
        if manifest and manifest.mark == self._run_id:
            return zone.read(name, manifest)
        return self._write(name, self.tables(*map(self._source, table.inputs)))

    def _source(self, name: str) -> str:
        """Resolve an input's source table. Only a full build cleans enough sheets to benefit from partitioning them."""
        is_full_build = not self._one_off and self.published is None
        return "divided_sheets" if name == "sheet_rows" and is_full_build else name

    def _write(self, name: str, inputs: list) -> DataFrame:
        return self._publish(name, CATALOG[name].make(*inputs))

    def _home(self, name: str) -> Zone:
        return self.zones[CATALOG[name].zone]

    def _publish(self, name: str, df: DataFrame) -> DataFrame:
        table = CATALOG[name]
        should_partition = table.zone == MART or not self._one_off
        partition_options = (
            {"partition_by": table.partition_by, "derived": table.derived}
            if should_partition
            else {}
        )
        return self._home(name).write(
            name,
            df,
            mark=self._run_id,
            audit=partial(self._audit, name),
            **partition_options,
        )

    def _latest_release_of(self, name: str) -> DataFrame:
        """Return a table's latest release: filter the table if it is stored, otherwise clean only that release."""
        if name == "sheet_rows":
            return coalesce_if_small(
                materialise(filter_release(*self.tables(name, "release")))
            )
        if name in self._store or self.is_published(name):
            return filter_release(*self.tables(name, "release"))
        return self._tidy_latest_release(name)

    def _tidy_latest_release(self, name: str) -> DataFrame:
        table = CATALOG[name]
        inputs = [
            LATEST + source if "sheet_rows" in get_upstream_tables(source) else source
            for source in table.inputs
        ]
        return table.make(*self.tables(*inputs))

    def _audit(self, name: str, df: DataFrame) -> None:
        table = CATALOG[name]
        self.checks[name] = require_keys(
            df, name, table.id_column, table.natural_key, self.parents(name)
        )


def derive_tables(spark: SparkSession, data_dir: str, *names: str) -> list[Any]:
    """Return the given tables for a one-off query, keeping them lazy where possible."""
    return Build.open(spark, data_dir).tables(*names)


def materialize_table(
    spark: SparkSession, data_dir: str, name: str, *extra_tables: str
) -> DataFrame:
    """Write a table, its side output and any `extra_tables`, then read the table back."""
    return Build.open(spark, data_dir, store=[name, *extra_tables]).tables(
        name, *extra_tables
    )[0]
