"""Find table versions that are no longer referenced. Deleting them is left to the operator."""

from __future__ import annotations

from collections.abc import Sequence

from blotter.plans.runs import RunLog
from blotter.sources.zone import Zone, version_of


def find_unused_versions(zones: Sequence[Zone]) -> list[str]:
    """Return the version directories not referenced by any current table or published build in these zones.

    A mart references tables in its clean zone, so pass both. Call this only while no job is writing,
    because a version that is still being written is not referenced yet.
    """
    tables = [
        (name, zone, zone.manifest(name))
        for zone in zones
        for name in zone.table_names()
    ]
    for zone in zones:
        if published := RunLog(zone).published():
            tables += [
                (name, *zone_and_manifest)
                for name, zone_and_manifest in published.tables.items()
            ]
    referenced_versions = {
        f"{zone.root.qualified()}/{name}/{version_of(folder)}"
        for name, zone, manifest in tables
        for folder in manifest.folders
    }
    stored_versions = {
        f"{zone.root.qualified()}/{version}"
        for zone in zones
        for version in zone.root.glob("*/version=*")
    }
    return sorted(stored_versions - referenced_versions)
