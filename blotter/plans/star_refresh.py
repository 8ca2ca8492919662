"""Incrementally load a delivery of street and search files into a star schema, with the same result as a full rebuild.

Only net inserts and deletes are cleaned and located, however much a delivery restates. Only their year
partitions are read and rewritten, in both the clean zone and the fact table; dimensions are derived from
stored counts. Other years are read only if an LSOA is reassigned, or a dimension member is removed or respelled.

A few late-arriving rows, or one reassigned LSOA, can affect every year. Unchanged rows in an affected
partition are therefore only copied: they are not shuffled, joined to dimensions or compared again.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.numbers import total
from blotter.operators.changes import (
    COUNT_DELTA,
    merge_counts,
    apply_changes,
    compute_changes,
    consolidate_changes,
)
from blotter.operators.dispositions import get_kept_rows
from blotter.operators.joins import lookup_join
from blotter.operators.reshape import union_by_name
from blotter.operators.weights import is_empty
from blotter.plans.build import Build
from blotter.plans.catalog import CATALOG, MART_TABLES, COUNT_TABLES
from blotter.plans.star_update import (
    FACT,
    LOCATED_TABLES,
    StarUpdate,
    incident_year,
    collect_years,
)
from blotter.session import run_concurrently
from blotter.sources.deliveries import DeliveryMerge, store_staging
from blotter.sources.feeds import SEARCH, STREET, Feed
from blotter.sources.importer import CsvDialect, read_feed
from blotter.sources.scratch import materialise
from blotter.sources.zone import Zone
from blotter.star.fact import DIMENSION_JOINS, denormalize_facts

_FEEDS = (STREET, SEARCH)
# Tables derived row by row from their first input.
_ROW_WISE_TABLES = (
    "clean_street",
    "located_street",
    "clean_searches",
    "located_searches",
)
_CHANGES_PREFIX = "changes:"
# Surrogate keys, and the search count stored with the search details.
_DIFF_EXCLUDED_COLUMNS = ("id", "fact_id", "yearly_force_id", "searches")


def refresh_warehouse(
    spark: SparkSession,
    delivery_dir: str,
    mart_dir: str,
    staging_dir: str,
    dialect: CsvDialect = CsvDialect(),
) -> DataFrame:
    """Merge a delivery into the star schema and return each table's before, after, added and removed row counts.

    `staging_dir` is the warehouse's own directory for the merged feeds, which start as copies of the raw
    feeds, and for the delivery's rejected lines. Readers see the old snapshot until the new one passes
    all key checks, so an interrupted refresh can simply be rerun. The refresh is idempotent.
    """
    update = _DeliveryUpdate(spark, mart_dir, staging_dir)

    def merge_and_detect_changes(feed: Feed) -> bool:
        if not (already_staged := update.reset_staged(feed.table)):
            store_staging(update.staging, feed.table, update.before.table(feed.table))
        merge = DeliveryMerge.plan(
            update.staging,
            feed.table,
            read_feed(spark, delivery_dir, feed, dialect),
            already_staged,
        )
        update.staged_changes[feed.table] = _apply(merge, feed)
        return not is_empty(update.staged_changes[feed.table])

    has_changes = any(run_concurrently(spark, merge_and_detect_changes, _FEEDS))
    after = update.finish([feed.table for feed in _FEEDS], rebuild=has_changes)
    return _build_refresh_report(update, after)


class _DeliveryUpdate(StarUpdate):
    """Exposes the change set of a staging table, or of a table derived from one row by row, as `changes:<name>`.

    Steps that need only the change set do not wait for the table itself to be rewritten.
    """

    def __init__(self, spark: SparkSession, mart_dir: str, staging_dir: str):
        super().__init__(spark, mart_dir, staging_dir)
        self.staged_changes: dict[str, DataFrame] = {}

    def _make(self, name: str) -> Any:
        if name.startswith(_CHANGES_PREFIX):
            return self._follow(name.removeprefix(_CHANGES_PREFIX))
        if self.is_published(name) or name not in (*COUNT_TABLES, *_ROW_WISE_TABLES):
            return super()._make(name)
        if name in COUNT_TABLES:
            count_deltas_df = CATALOG[name].make(
                get_kept_rows(self.table(_CHANGES_PREFIX + CATALOG[name].inputs[0]))
            )
            return self._publish(
                name, merge_counts(self.before.table(name), count_deltas_df)
            )
        changes_df = self.table(_CHANGES_PREFIX + name)
        return self._rewrite_years(
            name,
            collect_years(changes_df),
            lambda df: apply_changes(df, changes_df, incident_year(df)),
        )

    def _follow(self, name: str) -> DataFrame:
        if name in self.staged_changes:
            return self.staged_changes[name]
        source, *indexes = CATALOG[name].inputs
        return materialise(
            consolidate_changes(
                CATALOG[name].make(
                    *self.tables(_CHANGES_PREFIX + source, *indexes),
                    carry=[COUNT_DELTA],
                )
            )
        )

    def _changed_incidents(self) -> list[DataFrame]:
        return [
            get_kept_rows(self.table(_CHANGES_PREFIX + name)) for name in LOCATED_TABLES
        ]


def _apply(merge: DeliveryMerge, feed: Feed) -> DataFrame:
    """Merge one feed and return its change set. A row that only moves to another file does not count as a change."""
    content_columns = [field.name for field in feed.fields]
    changes_df = materialise(
        compute_changes(
            merge.departures().select(content_columns),
            merge.arrivals().select(content_columns),
        )
    )
    merge.apply()
    return changes_df


def _build_refresh_report(update: StarUpdate, after: Build) -> DataFrame:
    """Count row changes per mart table. Stored files are immutable, so the same directories imply the same rows."""

    def diff_table(name: str) -> DataFrame:
        before_df = update.before.table(name)
        after_df = after.table(name)
        if (
            update.before.published.tables[name][1].folders
            == after.published.tables[name][1].folders
        ):
            diff_inputs = (before_df.limit(0), after_df.limit(0))
        else:
            diff_inputs = (
                _get_facts_to_compare(update, after)
                if name == FACT
                else (before_df, after_df)
            )
        return compute_changes(
            *[df.drop(*_DIFF_EXCLUDED_COLUMNS) for df in diff_inputs]
        ).agg(
            F.lit(name).alias("table_name"),
            F.lit(before_df.count()).cast("long").alias("rows_before"),
            F.lit(after_df.count()).cast("long").alias("rows_after"),
            total(F.greatest(COUNT_DELTA, F.lit(0))).alias("rows_added"),
            total(F.greatest(-F.col(COUNT_DELTA), F.lit(0))).alias("rows_removed"),
        )

    return union_by_name(run_concurrently(after.spark, diff_table, MART_TABLES))


def _get_facts_to_compare(update: StarUpdate, after: Build) -> Iterable[DataFrame]:
    """Return the denormalized deleted and inserted facts, each with any retained facts whose search details were respelled."""
    builds = (update.before, after)
    detail_changes_df = compute_changes(
        *[build.table("dim_search_details").drop("searches") for build in builds]
    )
    flagged_ids_df = detail_changes_df.groupBy(
        F.col("id").alias("search_details_id")
    ).agg((F.count("*") > 1).alias("respelled"))
    respelled_df = materialise(flagged_ids_df.filter("respelled"))
    diff_inputs = [update.withdrawn_facts, after.table(FACT).filter(update.is_new_fact)]
    if not is_empty(respelled_df):
        retained_df = lookup_join(
            after.table(FACT).filter(~update.is_new_fact),
            respelled_df,
            ["search_details_id"],
            "left_semi",
        )
        diff_inputs = [df.unionByName(retained_df) for df in diff_inputs]
    return [
        denormalize_facts(df, build.named_tables(*DIMENSION_JOINS))
        for df, build in zip(diff_inputs, builds)
    ]
