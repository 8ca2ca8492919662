"""Merge a delivery into a staging table.

Each archive restates some monthly files from the previous one. Appending it would duplicate those
months, so only the latest archive's version of each file is kept. A row's archive is the first
segment of its `source_file`, and its file name is the last.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import lookup_join
from blotter.operators.reshape import union_by_name
from blotter.sources.scratch import materialise
from blotter.sources.zone import Zone

FILE_MONTH = "file_month"

_MIN_ROWS_PER_FILE = 5000


def store_staging(zone: Zone, table: str, df: DataFrame) -> DataFrame:
    """Write a staging table partitioned by file month, so that a merge rewrites few partitions.

    Rows are rebalanced only if writing them without a shuffle would produce small files.
    """
    with_month = df.select("*", file_month("source_file"))
    task_counts = (
        df.select(F.spark_partition_id().alias("task"), "source_file")
        .groupBy("task", "source_file")
        .count()
    )
    output_counts = task_counts.groupBy("task", file_month("source_file")).agg(
        F.sum("count").alias("rows")
    )
    if (output_counts.agg(F.avg("rows")).first()[0] or 0) < _MIN_ROWS_PER_FILE:
        with_month = with_month.hint("rebalance", FILE_MONTH)
    return zone.write(table, with_month, partition_by=[FILE_MONTH])


@dataclass(frozen=True)
class DeliveryMerge:
    """A plan for upserting a delivery into a staging table, keyed by file name.

    For each `file_name`, `winners` holds the `archive` to keep, whether that is the `delivered`
    version, and the number of rows dropped from other versions.
    """

    zone: Zone
    table: str
    delivery: DataFrame
    winners: DataFrame

    @classmethod
    def plan(
        cls, zone: Zone, table: str, delivery: DataFrame, is_deduplicated: bool = False
    ) -> DeliveryMerge:
        """Plan the merge from per-file row counts. Archive ties go to the delivery, so reruns are idempotent.

        The table must have been written by `store_staging`, or not exist yet. The delivery is saved
        alongside it as `<table>_delivery`, including any side output.

        Set `is_deduplicated` if an earlier merge left one archive per file. Only the delivery's months
        are then read, and `winners`, `survivors` and `report` cover only those months.
        """
        manifest = zone.manifest(table)
        if manifest and manifest.partition_by != [FILE_MONTH]:
            raise FileExistsError(
                f"{table} in {zone.root.path} is loaded by appending and cannot be merged into"
            )
        delivery = zone.write(f"{table}_delivery", delivery)
        existing = (
            zone.read(table, manifest)
            if manifest
            else store_staging(zone, table, delivery.limit(0))
        )
        if is_deduplicated:
            existing = _filter_by_months(
                existing, delivery.select(file_month("source_file"))
            )

        file_counts = union_by_name(
            df.groupBy("source_file").count().withColumn("delivered", F.lit(delivered))
            for df, delivered in ((existing, False), (delivery, True))
        )
        versions = (
            with_source_metadata(file_counts)
            .groupBy("file_name", "archive", "delivered")
            .agg(F.sum("count").alias("rows"))
        )
        latest = F.max(F.struct("archive", "delivered", "rows"))
        latest_versions = versions.groupBy("file_name").agg(
            latest["archive"].alias("archive"),
            latest["delivered"].alias("delivered"),
            (F.sum("rows") - latest["rows"]).alias("dropped_rows"),
        )
        return cls(zone, table, delivery, materialise(latest_versions))

    @classmethod
    def again(cls, zone: Zone, table: str) -> DeliveryMerge:
        """Rerun `plan` for the most recently planned delivery."""
        return cls.plan(zone, table, zone.read_all(f"{table}_delivery"))

    def arrivals(self) -> DataFrame:
        """Return the delivered rows that the merge inserts."""
        return self._match(self.delivery, "delivered", "left_semi")

    def survivors(self, df: DataFrame) -> DataFrame:
        """Filter existing rows, or derived rows that still have `source_file`, to those the merge retains."""
        return self._match(df, "NOT delivered", "left_semi")

    def superseded(self, df: DataFrame) -> DataFrame:
        """Return the rows that `survivors` excludes."""
        return self._match(df, "NOT delivered", "left_anti")

    def departures(self) -> DataFrame:
        """Return the existing rows that `apply` will delete, reading only the affected months."""
        return self.superseded(
            _filter_by_months(self.zone.read(self.table), self._changed_months())
        )

    def apply(self) -> None:
        """Rewrite the affected month partitions of the staging table."""
        changed_months = self._changed_months()
        inserts = self.arrivals().select("*", file_month("source_file"))
        self.zone.rewrite_partitions(
            self.table,
            changed_months,
            lambda df: self.survivors(df).unionByName(inserts),
        )

    def report(self) -> DataFrame:
        """Report each file's archive, kept rows, distinct ids and dropped rows in a merged crimes or outcomes table."""
        by_file = with_source_metadata(self.zone.read(self.table)).groupBy(
            "file_name", "archive"
        )
        counts = by_file.agg(
            F.count("*").alias("kept_rows"),
            F.count_distinct("crime_id").alias("crime_ids"),
        )
        return counts.join(
            self.winners.select("file_name", "dropped_rows"), "file_name"
        )

    def _changed_months(self) -> DataFrame:
        return self.winners.filter("delivered OR dropped_rows > 0").select(
            file_month("file_name")
        )

    def _match(self, df: DataFrame, condition: str, how: str) -> DataFrame:
        join_keys = ["file_name", "archive"]
        return lookup_join(
            with_source_metadata(df),
            self.winners.filter(condition).select(*join_keys),
            join_keys,
            how,
        ).drop(*join_keys)


def with_source_metadata(df: DataFrame) -> DataFrame:
    """Add `archive` and `file_name` columns parsed from `source_file`."""
    return df.withColumns(
        {
            "archive": F.substring_index("source_file", "/", 1),
            "file_name": F.substring_index("source_file", "/", -1),
        }
    )


def file_month(path_col: str) -> Column:
    """Extract the month from a file name: 201807 for '2018-07-...', or 0 if there is none."""
    prefix = F.left(F.substring_index(path_col, "/", -1), F.lit(7))
    digits = F.when(prefix.rlike(r"\A\d{4}-[01]\d\z"), F.replace(prefix, F.lit("-")))
    return F.coalesce(digits.cast("int"), F.lit(0)).alias(FILE_MONTH)


def _filter_by_months(df: DataFrame, months: DataFrame) -> DataFrame:
    """Prune a staging table to the given partitions. Months have six digits, so the collected list is bounded."""
    return df.filter(
        F.col(FILE_MONTH).isin([month for (month,) in months.distinct().collect()])
    )
