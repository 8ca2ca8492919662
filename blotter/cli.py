"""Load police incident feeds, build the warehouse and query it."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.analysis.dashboard import MapView, query_map_views
from blotter.analysis.extract import publish_extract, list_region_partitions
from blotter.analysis.maps import GEO_LEVELS
from blotter.cleansing.classify import CRIME_CLASSES
from blotter.geo.validity import GeometryError, with_valid_wkt
from blotter.operators.integrity import IntegrityError
from blotter.operators.reshape import union_by_name
from blotter.plans.build import DEFAULT_AS_OF, Build, derive_tables
from blotter.plans.refresh import StreetIncidents
from blotter.plans.release_refresh import refresh_release
from blotter.plans.retention import find_unused_versions
from blotter.plans.star_refresh import refresh_warehouse
from blotter.plans.warehouse import build_clean_zone, build_warehouse, register_views
from blotter.queries import QUERIES
from blotter.session import run_concurrently, create_session
from blotter.sources.deliveries import DeliveryMerge
from blotter.sources.exports import import_table
from blotter.sources.feeds import FEEDS, STREET, Feed
from blotter.sources.importer import (
    CsvDialect,
    import_new_files,
    get_loaded_files,
    read_feed,
)
from blotter.sources.raw import EXPORTED_TABLES, RAW_COLUMNS, SchemaError
from blotter.sources.sheet_files import import_sheets, read_rejected_sheets
from blotter.sources.zone import Zone
from blotter.star.fact import DIMENSION_JOINS
from blotter.streaming.arrivals import passed_over
from blotter.streaming.inbox import IngestOptions
from blotter.streaming.ledger import build_ledger_report, start_delivery_ledger
from blotter.streaming.outcomes import start_latest_outcomes, start_outcome_matching
from blotter.streaming.searches import start_search_geotag
from blotter.streaming.street import start_street_counts

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print the first rows of its result and return the exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:27}{query.__doc__}")
        return 0
    try:
        result = options.run(
            SparkSession.getActiveSession() or create_session(options.master), options
        )
    except (
        FileExistsError,
        FileNotFoundError,
        GeometryError,
        IntegrityError,
        SchemaError,
    ) as error:
        print(f"blotter: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(options.show, truncate=60)
    return 0


def _import_feeds(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append the feed files that are not in staging yet."""
    staging = Zone(spark, options.raw)
    report = import_new_files(
        options.folder, staging, _build_dialect(options), options.max_files
    )
    files = report.join(
        union_by_name(get_loaded_files(staging, feed) for feed in FEEDS).distinct(),
        "source_file",
    )
    return files.groupBy("feed").agg(
        F.count("*").alias("files"),
        F.count_if(~F.col("header_ok")).alias("unexpected_headers"),
        *[F.sum(name).alias(name) for name in ("loaded_rows", "rejected_lines")],
    )


def _merge_feeds(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load FOLDER/<archive>/..., keeping only the latest archive's version of each monthly file."""

    def merge_feed(feed: Feed) -> DataFrame:
        delivery = read_feed(spark, options.folder, feed, _build_dialect(options))
        merge = DeliveryMerge.plan(Zone(spark, options.raw), feed.table, delivery)
        merge.apply()
        return merge.winners.selectExpr(
            f"'{feed.name}' AS feed",
            "count_if(delivered) AS files_taken",
            "sum(dropped_rows) AS dropped_rows",
        )

    return union_by_name(run_concurrently(spark, merge_feed, FEEDS))


def _import_sheets(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load spreadsheets exported as FOLDER/<release id>/<sheet>.csv and show the rejected files."""
    raw_zone = Zone(spark, options.raw)
    import_sheets(options.folder, raw_zone)
    return read_rejected_sheets(raw_zone)


def _import_table(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load boundaries, a lookup table or the crosswalks from CSV, repairing invalid geometries."""
    repair = (
        with_valid_wkt
        if "wkt" in RAW_COLUMNS[options.table] and not options.as_drawn
        else None
    )
    return import_table(options.path, Zone(spark, options.raw), options.table, repair)


def _build_clean(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the clean zone, or resume an interrupted build."""
    return build_clean_zone(spark, options.raw, options.clean)


def _build_warehouse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Build the star schema and its upstream clean tables, or resume an interrupted build."""
    return build_warehouse(
        spark, options.raw, options.clean, options.mart, options.as_of, options.replace
    )


def _refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Apply a folder of delivered street files to the staging table and incidents in ZONE."""
    build = Build.open(spark, options.data)
    incidents = StreetIncidents(
        Zone(spark, options.zone), *build.tables("force_index", "crosswalks")
    )
    if not incidents.exists():
        incidents.initialise(build.table(STREET.table))
    delivery = read_feed(spark, options.folder, STREET, _build_dialect(options))
    return incidents.refresh(delivery).filter("incidents_before <> incidents_after")


def _refresh_warehouse(spark: SparkSession, options: Namespace) -> DataFrame:
    """Refresh MART from a folder of delivered street and search files, storing the merged feeds in STAGING."""
    return refresh_warehouse(
        spark, options.folder, options.mart, options.staging, _build_dialect(options)
    )


def _refresh_sheets(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Refresh MART from spreadsheets exported as FOLDER/<release id>/<sheet>.csv and show the changed figures."""
    figures = refresh_release(spark, options.folder, options.mart, options.staging)
    return _show_or_save(
        figures.filter("figure_before IS DISTINCT FROM figure_after"), options
    )


def _extract(spark: SparkSession, options: Namespace) -> None:
    """Publish the dashboard extract to ZONE and print each region's row count and current folder."""
    build = Build.open(spark, options.data)
    zone = Zone(spark, options.zone)
    publish_extract(
        build.table("fact_incident"), build.named_tables(*DIMENSION_JOINS), zone
    )
    for region in list_region_partitions(zone).toLocalIterator():
        print(region.region_code, region.rows, region.folder, sep="\t")


def _map(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Query a dashboard map view, sorting areas by descending incident count."""
    view = MapView(options.level, options.year, options.region, options.crime_class)
    areas = query_map_views(Build.open(spark, options.data), view, options.threshold)
    return _show_or_save(areas.orderBy(F.desc("incidents"), "area_code"), options)


def _query(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a named query on a raw folder, a clean zone or a mart."""
    return _show_or_save(QUERIES[options.name](spark, options.data), options)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Run a Spark SQL statement on the tables of a mart or a clean zone."""
    register_views(spark, options.zone)
    return _show_or_save(spark.sql(options.statement), options)


def _list_unused(spark: SparkSession, options: Namespace) -> None:
    """List unreferenced table versions. Pass a mart together with its clean zone."""
    for folder in find_unused_versions([Zone(spark, root) for root in options.zones]):
        print(folder)


def _stream_counts(spark: SparkSession, options: Namespace) -> None:
    """Maintain monthly counts of incoming street records."""
    start_street_counts(
        options.inbox, Zone(spark, options.zone), _intake(options)
    ).awaitTermination()


def _stream_searches(spark: SparkSession, options: Namespace) -> None:
    """Geotag incoming searches and maintain daily counts."""
    indexes = derive_tables(spark, options.data, "force_index", "lsoa_index")
    start_search_geotag(
        options.inbox, Zone(spark, options.zone), *indexes, _intake(options)
    ).awaitTermination()


def _stream_outcomes(spark: SparkSession, options: Namespace) -> None:
    """Maintain the latest outcome for each crime."""
    start_latest_outcomes(
        options.inbox, Zone(spark, options.zone), _intake(options)
    ).awaitTermination()


def _stream_pairs(spark: SparkSession, options: Namespace) -> None:
    """Match incoming crimes with incoming outcomes."""
    zone = Zone(spark, options.zone)
    start_outcome_matching(
        options.crime_inbox, options.outcome_inbox, zone, _intake(options)
    ).awaitTermination()


def _stream_deliveries(spark: SparkSession, options: Namespace) -> None:
    """Stream feed files from FOLDER into classified incidents, retracting superseded records."""
    lookups = derive_tables(
        spark, options.data, "force_index", "lsoa_index", "crosswalks"
    )
    ingest_options = replace(_intake(options), dialect=_build_dialect(options))
    start_delivery_ledger(
        options.folder, Zone(spark, options.zone), *lookups, ingest_options
    ).awaitTermination()


def _ledger(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Account for every file that stream-deliveries has seen."""
    return _show_or_save(
        build_ledger_report(Zone(spark, options.zone)).orderBy("source_file"), options
    )


def _passed_over(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """List the anomalous, pending, ignored and unreadable files logged by the stream that writes TABLE, latest first."""
    file_log = passed_over(Zone(spark, options.zone), options.table)
    return _show_or_save(file_log.orderBy(F.desc("batch_no"), "source_file"), options)


def _show_or_save(result: DataFrame, options: Namespace) -> DataFrame | None:
    if options.output is None:
        return result
    result.write.save(options.output, options.format, header=True, escape='"')
    return None


def _build_dialect(options: Namespace) -> CsvDialect:
    return CsvDialect(
        options.encoding,
        None if options.any_line_end else CsvDialect.line_end,
        options.quoted,
        options.strict,
    )


def _intake(options: Namespace) -> IngestOptions:
    return IngestOptions(
        options.files_per_batch,
        options.every,
        _build_dialect(options) if options.csv else None,
        options.waiting,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("blotter", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="how many rows of the result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str,
        handler: Command,
        *positionals: str,
        parents: Sequence[ArgumentParser] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional, metavar=positional.upper())
        return subparser

    dialect_parser = ArgumentParser(add_help=False)
    dialect_parser.add_argument(
        "--encoding",
        default=CsvDialect.encoding,
        help="utf-8 or a single-byte code page",
    )
    dialect_parser.add_argument(
        "--quoted", action="store_true", help="honour double quotes and apply no widths"
    )
    dialect_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad line instead of quarantining it",
    )
    dialect_parser.add_argument(
        "--any-line-end", action="store_true", help="accept LF and CR as well as CRLF"
    )
    ingest_parser = ArgumentParser(add_help=False, parents=[dialect_parser])
    ingest_parser.add_argument(
        "--csv",
        action="store_true",
        help="the inbox holds feed files, not staged Parquet",
    )
    ingest_parser.add_argument(
        "--files-per-batch", type=int, default=IngestOptions.files_per_batch
    )
    ingest_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes', say",
    )
    ingest_parser.add_argument(
        "--waiting",
        default=IngestOptions.waiting,
        metavar="REGEX",
        help="the paths of unfinished files",
    )
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new folder"
    )
    output_parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )

    feeds_parser = add_command(
        "import-feeds", _import_feeds, "folder", "raw", parents=[dialect_parser]
    )
    feeds_parser.add_argument(
        "--max-files", type=int, help="leave the rest of each feed for the next run"
    )
    add_command("merge-feeds", _merge_feeds, "folder", "raw", parents=[dialect_parser])
    add_command("import-sheets", _import_sheets, "folder", "raw")
    table_parser = add_command("import-table", _import_table, "path", "raw")
    table_parser.add_argument("table", choices=EXPORTED_TABLES)
    table_parser.add_argument(
        "--as-drawn",
        action="store_true",
        help="store invalid shapes without repairing them",
    )
    add_command("build-clean", _build_clean, "raw", "clean")
    warehouse_parser = add_command(
        "build-warehouse", _build_warehouse, "raw", "clean", "mart"
    )
    warehouse_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULT_AS_OF,
        help="where the calendar ends",
    )
    warehouse_parser.add_argument(
        "--replace", action="store_true", help="replace a mart that is already built"
    )
    add_command("refresh", _refresh, "folder", "data", "zone", parents=[dialect_parser])
    add_command(
        "refresh-warehouse",
        _refresh_warehouse,
        "folder",
        "mart",
        "staging",
        parents=[dialect_parser],
    )
    add_command(
        "refresh-sheets",
        _refresh_sheets,
        "folder",
        "mart",
        "staging",
        parents=[output_parser],
    )
    add_command("extract", _extract, "data", "zone")
    map_parser = add_command("map", _map, "data", parents=[output_parser])
    map_parser.add_argument("--level", choices=GEO_LEVELS, default="force")
    map_parser.add_argument("--year", type=int, help="all years by default")
    map_parser.add_argument("--region", metavar="CODE", help="all regions by default")
    map_parser.add_argument(
        "--class",
        dest="crime_class",
        choices=CRIME_CLASSES,
        help="all classes by default",
    )
    map_parser.add_argument(
        "--threshold",
        type=float,
        help="mark the areas with more incidents; the mean by default",
    )
    add_command("query", _query, "data", parents=[output_parser]).add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    add_command("sql", _sql, "zone", "statement", parents=[output_parser])
    add_command("list-unused", _list_unused).add_argument(
        "zones", nargs="+", metavar="ZONE"
    )
    add_command(
        "stream-counts", _stream_counts, "inbox", "zone", parents=[ingest_parser]
    )
    add_command(
        "stream-searches",
        _stream_searches,
        "inbox",
        "data",
        "zone",
        parents=[ingest_parser],
    )
    add_command(
        "stream-outcomes", _stream_outcomes, "inbox", "zone", parents=[ingest_parser]
    )
    add_command(
        "stream-pairs",
        _stream_pairs,
        "crime_inbox",
        "outcome_inbox",
        "zone",
        parents=[ingest_parser],
    )
    add_command(
        "stream-deliveries",
        _stream_deliveries,
        "folder",
        "data",
        "zone",
        parents=[ingest_parser],
    )
    add_command("ledger", _ledger, "zone", parents=[output_parser])
    add_command("passed-over", _passed_over, "zone", "table", parents=[output_parser])
    return parser
