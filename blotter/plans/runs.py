"""Persistent log of a zone's build runs."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from blotter.sources.files import CommitLog
from blotter.sources.zone import TableManifest, Zone


@dataclass(frozen=True)
class PublishedBuild:
    """A snapshot of the tables published by one completed run.

    Surrogate keys change between runs. Reading from the snapshot keeps facts and dimensions
    consistent, even while the next run is replacing them one by one.
    """

    raw_dir: str
    as_of: date
    tables: Mapping[str, tuple[Zone, TableManifest]]

    def read(self, name: str) -> DataFrame:
        """Read a table, excluding its side output."""
        zone, manifest = self.tables[name]
        return zone.read(name, manifest)

    def read_all(self, name: str) -> DataFrame:
        """Read a table, including its side output."""
        zone, manifest = self.tables[name]
        return zone.read_all(name, manifest)


class RunLog:
    """Tracks a zone's in-progress run and the build published by its last completed run."""

    def __init__(self, zone: Zone):
        self._spark = zone.spark
        self._journal = CommitLog(zone.root / "_runs")
        self._state = self._journal.latest() or {"running": None, "published": None}

    def unfinished(self, inputs: Mapping[str, Any]) -> str | None:
        """Return the id of the interrupted run, if there is one with the same inputs."""
        running = self._state["running"]
        return running["run_id"] if running and running["inputs"] == inputs else None

    def start(self, inputs: Mapping[str, Any]) -> str:
        """Record a new run and return its id."""
        run_id = uuid.uuid4().hex
        self._record(running={"run_id": run_id, "inputs": inputs})
        return run_id

    def finish(self, build: PublishedBuild) -> None:
        """Mark the run as complete and publish its tables atomically."""
        tables = {
            name: {"zone": zone.root.qualified(), "manifest": asdict(manifest)}
            for name, (zone, manifest) in build.tables.items()
        }
        self._record(
            running=None,
            published={
                "raw_dir": build.raw_dir,
                "as_of": str(build.as_of),
                "tables": tables,
            },
        )

    def published(self) -> PublishedBuild | None:
        """Return the build published by the last completed run, or None if no run has completed."""
        record = self._state["published"]
        if record is None:
            return None
        tables = {
            name: (Zone(self._spark, table["zone"]), TableManifest(**table["manifest"]))
            for name, table in record["tables"].items()
        }
        return PublishedBuild(
            record["raw_dir"], date.fromisoformat(record["as_of"]), tables
        )

    def _record(self, **changes: Any) -> None:
        self._state = {**self._state, **changes}
        self._journal.add(self._state)
