"""Batch entry points that build the clean zone or the validated star schema from the raw tables.

Both are safe to interrupt. If the raw tables are unchanged, a rerun resumes and skips the completed
tables. Otherwise it starts from scratch and overwrites every table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.integrity import check_keys, compute_key_usage, find_orphan_rows
from blotter.operators.reshape import blank_row, union_by_name
from blotter.plans.build import DEFAULT_AS_OF, Build
from blotter.plans.catalog import (
    BREAKDOWN_TABLES,
    CATALOG,
    CELL_TABLES,
    CLEAN,
    CLEAN_TABLES,
    MART,
    MART_TABLES,
    COUNT_TABLES,
    get_raw_inputs,
    get_upstream_tables,
)
from blotter.plans.runs import PublishedBuild, RunLog
from blotter.session import run_concurrently
from blotter.sources.files import Location
from blotter.sources.raw import check_raw_schemas, resolve_raw_location
from blotter.sources.scratch import materialise
from blotter.sources.zone import Zone


def build_clean_zone(spark: SparkSession, raw_dir: str, clean_dir: str) -> DataFrame:
    """Write every clean table, and return the `row_count` of each."""
    zones = {CLEAN: Zone(spark, clean_dir)}
    build = _run(
        spark,
        raw_dir,
        zones,
        CLEAN,
        CLEAN_TABLES + BREAKDOWN_TABLES,
        DEFAULT_AS_OF,
        replace=True,
    )
    return union_by_name(
        build.table(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in CLEAN_TABLES
    )


def build_warehouse(
    spark: SparkSession,
    raw_dir: str,
    clean_dir: str,
    mart_dir: str,
    as_of: date = DEFAULT_AS_OF,
    replace: bool = False,
) -> DataFrame:
    """Write the star schema and its upstream clean tables, and return `mart_report`.

    A table with a primary or foreign key violation raises `IntegrityError` and is not published. An
    existing mart is overwritten only if `replace` is set; otherwise `FileExistsError` is raised.
    """
    upstream = get_upstream_tables(*MART_TABLES)
    storable = (
        CLEAN_TABLES + BREAKDOWN_TABLES + COUNT_TABLES + CELL_TABLES + MART_TABLES
    )
    tables = [name for name in storable if name in upstream]
    zones = {CLEAN: Zone(spark, clean_dir), MART: Zone(spark, mart_dir)}
    return mart_report(_run(spark, raw_dir, zones, MART, tables, as_of, replace))


def register_views(spark: SparkSession, zone_dir: str) -> list[str]:
    """Register every table of a published mart or clean zone as a temporary view, and return the view names."""
    published = RunLog(Zone(spark, zone_dir)).published()
    if published is None:
        raise FileNotFoundError(f"{zone_dir} holds no finished build")
    for name in published.tables:
        published.read(name).createOrReplaceTempView(name)
    return list(published.tables)


def mart_report(build: Build) -> DataFrame:
    """Count the rows, distinct ids and orphan rows of each stored mart table."""

    def compute_metrics(name: str) -> DataFrame:
        id_column = CATALOG[name].id_column
        df = build.table(name)
        parents = build.parents(name)
        checks = build.checks.get(name) or check_keys(df, id_column, parents=parents)
        orphan_count = 0
        if any(checks[column].faults for column in parents):
            orphan_count = find_orphan_rows(
                df, materialise(compute_key_usage(df, parents))
            ).count()
        counts = {
            "row_count": next(iter(checks.values())).row_count,
            "distinct_ids": checks[id_column].distinct_values if id_column else None,
            "orphan_rows": orphan_count,
        }
        metric_columns = [
            F.lit(count).cast("long").alias(column) for column, count in counts.items()
        ]
        return blank_row(build.spark).select(
            F.lit(name).alias("table_name"), *metric_columns
        )

    return union_by_name(run_concurrently(build.spark, compute_metrics, MART_TABLES))


def _run(
    spark: SparkSession,
    raw_dir: str,
    zones: Mapping[str, Zone],
    target_zone: str,
    tables: Sequence[str],
    as_of: date,
    replace: bool,
) -> Build:
    raw_dir = Location(spark, raw_dir).qualified()
    if len({raw_dir, *[zone.root.qualified() for zone in zones.values()]}) <= len(
        zones
    ):
        raise ValueError("the raw tables and each zone need a folder of their own")
    sources = get_raw_inputs(*tables)
    check_raw_schemas(spark, raw_dir, sources)

    inputs = {
        name: resolve_raw_location(spark, raw_dir, name).fingerprint()
        for name in sources
    }
    inputs |= {"raw_dir": raw_dir, "as_of": str(as_of)}
    run_log = RunLog(zones[target_zone])
    run_id = run_log.unfinished(inputs)
    if run_id is None and run_log.published() and not replace:
        raise FileExistsError(
            f"{zones[target_zone].root.path} is already built; ask to replace it"
        )

    build = Build(spark, raw_dir, zones, tables, as_of, run_id or run_log.start(inputs))
    build.tables(*tables)
    table_zones = {name: zones[CATALOG[name].zone] for name in tables}
    run_log.finish(
        PublishedBuild(
            raw_dir,
            as_of,
            {name: (zone, zone.manifest(name)) for name, zone in table_zones.items()},
        )
    )
    return build
