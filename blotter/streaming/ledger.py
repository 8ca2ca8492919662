"""Streaming ingestion of delivered files into classified incidents, with a per-file audit ledger.

Each archive restates some files from the previous one, and archives may arrive out of order. Staged
rows and incidents therefore keep their `source_file`. They are partitioned by the month in the file name
and by the stream `segment` in which the file arrived. Each batch appends its rows and rewrites only
the partitions containing files that it supersedes, regardless of how large the rest of that month is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.cleansing.classify import classify_incidents
from blotter.cleansing.incidents import (
    clean_searches,
    clean_street,
    located_searches,
    located_street,
)
from blotter.functions.numbers import total
from blotter.geo.grid import BoundaryIndex
from blotter.operators.dispositions import DISPOSITION, KEPT, get_kept_rows
from blotter.operators.joins import lookup_join
from blotter.operators.reshape import union_by_name
from blotter.session import run_concurrently
from blotter.sources.deliveries import FILE_MONTH, file_month, with_source_metadata
from blotter.sources.feeds import (
    FEEDS,
    QUARANTINED,
    SEARCH,
    STREET,
    Feed,
    detect_feed,
    get_rejected_lines,
)
from blotter.sources.importer import CsvDialect, parse_feed
from blotter.sources.scratch import materialise
from blotter.sources.zone import Zone
from blotter.streaming.arrivals import (
    start_ingest_stream,
    is_batch_committed,
    passed_over,
    get_quarantine_table,
)
from blotter.streaming.inbox import EMPTY, IGNORED, Inbox, IngestOptions

LEDGER_TABLE = "delivery_ledger"
INCIDENTS_TABLE = "incidents"
# Number of accepted lines after which a new segment starts. Small batches share one, so their files can be compacted.
SEGMENT_LINES = 2**24

_LINEAGE_COLUMNS = ["source_file"]
_PARTITION_COLUMNS = [FILE_MONTH, "segment"]


def start_delivery_ledger(
    input_dir: str,
    zone: Zone,
    forces: BoundaryIndex,
    lsoas: BoundaryIndex,
    crosswalks: DataFrame,
    options: IngestOptions = IngestOptions(),
) -> StreamingQuery:
    """Stream the CSV files in `input_dir` into the three staging tables, `incidents` and `delivery_ledger`.

    The result is independent of arrival order, batch size and restarts.
    """
    spark, options = zone.spark, replace(
        options, dialect=options.dialect or CsvDialect()
    )

    def build_incidents(street: DataFrame, searches: DataFrame) -> DataFrame:
        street = get_kept_rows(
            located_street(
                clean_street(street, _LINEAGE_COLUMNS), forces, _LINEAGE_COLUMNS
            )
        )
        searches = get_kept_rows(
            located_searches(
                clean_searches(searches, _LINEAGE_COLUMNS),
                forces,
                lsoas,
                _LINEAGE_COLUMNS,
            )
        )
        return classify_incidents(street, searches, crosswalks, _LINEAGE_COLUMNS)

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        lines = materialise(lines)
        parsed_dfs = run_concurrently(
            spark,
            lambda feed: materialise(parse_feed(lines, feed, options.dialect)),
            FEEDS,
        )
        segment = _get_current_segment(zone)
        entries = materialise(
            _build_ledger_entries(zone, union_by_name(parsed_dfs), batch_id).withColumn(
                "segment", F.lit(segment)
            )
        )
        batch = _ParsedBatch(
            zone,
            batch_id,
            segment,
            dict(zip(FEEDS, parsed_dfs)),
            materialise(_get_latest_archives(zone, entries)),
        )
        rejected_df = get_rejected_lines(union_by_name(parsed_dfs)).selectExpr(
            "*", "1L AS copies"
        )
        writes = [
            lambda: run_concurrently(
                spark,
                lambda feed: batch.store(feed.table, batch.staged(feed), [feed]),
                FEEDS,
            ),
            lambda: batch.store(
                INCIDENTS_TABLE,
                build_incidents(batch.staged(STREET), batch.staged(SEARCH)),
                [STREET, SEARCH],
            ),
            lambda: get_quarantine_table(zone, LEDGER_TABLE).upsert(
                rejected_df, batch_id
            ),
        ]
        run_concurrently(spark, lambda write: write(), writes)
        # Commit the ledger last, so that a replayed batch makes the same decisions as its first attempt.
        zone.write(LEDGER_TABLE, entries, mode="append", mark=batch_id)

    return start_ingest_stream(
        [Inbox(spark, input_dir, FEEDS, options)],
        lambda lines: lines,
        zone,
        LEDGER_TABLE,
        write_batch,
        options,
    )


def build_ledger_report(zone: Zone) -> DataFrame:
    """Report each delivered file's `status` and its counts of rejected lines, staged rows and incidents.

    A file is 'ignored' if it matches no feed, 'empty' if it has no accepted lines, 'superseded' if a later
    archive has a file of the same name with accepted lines, and otherwise 'current'.
    """
    ledger = zone.read(LEDGER_TABLE)
    staged_dfs = [
        zone.read(feed.table).selectExpr("source_file", "1L AS staged_rows")
        for feed in FEEDS
    ]
    incidents = zone.read(INCIDENTS_TABLE).selectExpr("source_file", "1L AS incidents")
    count_columns = ["rejected_lines", "staged_rows", "incidents"]
    sums = [total(name).alias(name) for name in ("accepted_lines", *count_columns)]
    files = materialise(
        with_source_metadata(
            union_by_name([ledger, *staged_dfs, incidents])
            .groupBy("source_file")
            .agg(*sums)
        )
    )

    latest_archives = (
        files.filter("accepted_lines > 0")
        .groupBy("file_name")
        .agg(F.max("archive").alias("newest"))
    )
    status = (
        F.when(F.isnull(detect_feed("source_file")), IGNORED)
        .when(F.col("accepted_lines") == 0, EMPTY)
        .when(F.col("archive") < F.col("newest"), "superseded")
        .otherwise("current")
    )
    return lookup_join(files, latest_archives, ["file_name"], part_of=files).select(
        "source_file", status.alias("status"), *count_columns
    )


@dataclass(frozen=True)
class _ParsedBatch:
    """A batch's parsed lines per feed, and the latest archive per file name from `_get_latest_archives`."""

    zone: Zone
    number: int
    segment: int
    parsed: Mapping[Feed, DataFrame]
    archives: DataFrame

    def staged(self, feed: Feed) -> DataFrame:
        """Return the feed's accepted rows, excluding those already superseded by a later archive."""
        return self._current(get_kept_rows(self.parsed[feed]))

    def store(self, table: str, df: DataFrame, feeds: Sequence[Feed]) -> None:
        """Atomically add rows to a table derived from `feeds` and delete the rows they supersede."""
        if is_batch_committed(self.zone, table, self.number):
            return
        df = df.select(
            "*", file_month("source_file"), F.lit(self.segment).alias("segment")
        )
        feed_archives = self.archives.filter(
            detect_feed("file_name").isin([feed.name for feed in feeds])
        )
        stale_partitions = feed_archives.select(
            file_month("file_name"), F.explode("withdrawn_from").alias("segment")
        )
        if stale_partitions.isEmpty():
            self.zone.write(
                table,
                df.hint("rebalance", FILE_MONTH),
                "append",
                _PARTITION_COLUMNS,
                self.number,
            )
        else:
            self.zone.rewrite_partitions(
                table,
                stale_partitions,
                lambda existing_df: self._current(existing_df).unionByName(df),
                self.number,
            )

    def _current(self, df: DataFrame) -> DataFrame:
        is_superseded = F.col("archive") < F.col("newest")
        return lookup_join(
            with_source_metadata(df),
            self.archives,
            ["file_name"],
            "left_anti",
            is_superseded,
        ).select(df.columns)


def _build_ledger_entries(zone: Zone, parsed_df: DataFrame, batch_id: int) -> DataFrame:
    """Build one ledger row per file in the batch, including files that produced no lines."""
    skipped_files = passed_over(zone, LEDGER_TABLE).filter(
        (F.col("batch_no") == batch_id) & F.col("status").isin(IGNORED, EMPTY)
    )
    lines = union_by_name(
        [
            parsed_df.select("source_file", DISPOSITION),
            skipped_files.select("source_file"),
        ]
    )
    return lines.groupBy("source_file").agg(
        F.count_if(F.col(DISPOSITION) == KEPT).alias("accepted_lines"),
        F.count_if(F.col(DISPOSITION) == QUARANTINED).alias("rejected_lines"),
        F.lit(batch_id).cast("long").alias("batch_no"),
    )


def _get_current_segment(zone: Zone) -> int:
    total_accepted_lines = (
        zone.read(LEDGER_TABLE).agg(total("accepted_lines")).first()[0]
        if zone.manifest(LEDGER_TABLE)
        else 0
    )
    return total_accepted_lines // SEGMENT_LINES


def _get_latest_archives(zone: Zone, entries: DataFrame) -> DataFrame:
    """Return the latest archive (`newest`) for each `file_name` with accepted lines in the batch.

    `withdrawn_from` lists the segments holding a stored version that the batch supersedes.
    """
    incoming_files = with_source_metadata(entries.filter("accepted_lines > 0")).select(
        "file_name", "archive"
    )
    version_dfs = [incoming_files.withColumn("segment", F.lit(None).cast("int"))]
    if zone.manifest(LEDGER_TABLE):
        existing_files = with_source_metadata(
            zone.read(LEDGER_TABLE).filter("accepted_lines > 0")
        )
        version_dfs.append(
            lookup_join(
                existing_files,
                incoming_files.select("file_name"),
                ["file_name"],
                "left_semi",
                part_of=entries,
            )
        )
    archives = (
        union_by_name(version_dfs)
        .groupBy("file_name", "archive")
        .agg(F.collect_set("segment").alias("segments"))
    )
    latest_stored = F.expr(
        "max(struct(archive, segments)) FILTER (WHERE size(segments) > 0)"
    )
    stale_segments = F.when(
        latest_stored["archive"] < F.max("archive"), latest_stored["segments"]
    )
    return archives.groupBy("file_name").agg(
        F.max("archive").alias("newest"), stale_segments.alias("withdrawn_from")
    )
