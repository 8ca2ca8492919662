"""Incrementally refresh classified street incidents without rebuilding their history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from blotter.cleansing.classify import classify_street
from blotter.cleansing.incidents import clean_street, located_street
from blotter.geo.grid import BoundaryIndex
from blotter.operators.dispositions import get_kept_rows
from blotter.session import run_concurrently
from blotter.sources.deliveries import DeliveryMerge, store_staging
from blotter.sources.feeds import STREET
from blotter.sources.files import CommitLog
from blotter.sources.scratch import materialise
from blotter.sources.zone import Zone

INCIDENTS = "street_incidents"
_MONTH_COLUMNS = ["year", "month"]
_IN_PROGRESS = {"state": "under way"}
_FINISHED = {"state": "finished"}


@dataclass(frozen=True)
class StreetIncidents:
    """A zone holding the street staging table and the classified incidents derived from it.

    Each incident records its source file, so the incidents of a restated file can be found and
    replaced in any month partition without cleaning or locating other rows again.
    """

    zone: Zone
    forces: BoundaryIndex
    crosswalks: DataFrame

    def exists(self) -> bool:
        """Return whether both tables have been written."""
        return all(self.zone.manifest(table) for table in (STREET.table, INCIDENTS))

    def initialise(self, street_crimes: DataFrame) -> None:
        """Run the initial load of both tables from the staged history."""
        incidents_df = self._classify(street_crimes).hint("rebalance", *_MONTH_COLUMNS)
        writes = [
            lambda: store_staging(self.zone, STREET.table, street_crimes),
            lambda: self.zone.write(
                INCIDENTS, incidents_df, partition_by=_MONTH_COLUMNS
            ),
        ]
        run_concurrently(self.zone.spark, lambda write: write(), writes)

    def refresh(self, delivery_df: DataFrame) -> DataFrame:
        """Merge delivered staging rows and return incident counts per month and force, before and after.

        If the previous refresh was interrupted between its two table writes, it is completed first.
        """
        commit_log = CommitLog(self.zone.root / "_refreshes")
        if commit_log.latest() == _IN_PROGRESS:
            self._apply(DeliveryMerge.again(self.zone, STREET.table), commit_log)
        before_df = self._apply(
            DeliveryMerge.plan(self.zone, STREET.table, delivery_df), commit_log
        )

        combined_df = before_df.selectExpr(
            "*", "1L AS before", "0L AS after"
        ).unionByName(
            self.zone.read(INCIDENTS).selectExpr("*", "0L AS before", "1L AS after")
        )
        group_keys = [*_MONTH_COLUMNS, "force_code"]
        return (
            combined_df.groupBy(*group_keys)
            .sum("before", "after")
            .toDF(*group_keys, "incidents_before", "incidents_after")
        )

    def _apply(self, merge: DeliveryMerge, commit_log: CommitLog) -> DataFrame:
        """Update both tables and return the incidents from before the update.

        Staging is updated last. Until then the same delivery yields the same merge plan, so this is safe to retry.
        """
        before_df = self.zone.read(INCIDENTS)
        incoming_df = materialise(self._classify(merge.arrivals()))
        affected_df = merge.superseded(before_df).unionByName(incoming_df)
        commit_log.add(_IN_PROGRESS)
        self.zone.rewrite_partitions(
            INCIDENTS,
            affected_df,
            lambda df: merge.survivors(df).unionByName(incoming_df),
        )
        merge.apply()
        commit_log.add(_FINISHED)
        return before_df

    def _classify(self, staged_df: DataFrame) -> DataFrame:
        lineage_columns = ["source_file"]
        located_df = get_kept_rows(
            located_street(
                clean_street(staged_df, lineage_columns), self.forces, lineage_columns
            )
        )
        return get_kept_rows(
            classify_street(located_df, self.crosswalks, lineage_columns)
        )
