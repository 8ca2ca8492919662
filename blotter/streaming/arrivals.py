"""Streaming ingestion from input directories, with exactly-once micro-batch writes.

Each job keeps its checkpoint inside its target table's directory. On restart, Spark replays the
unfinished batch with the same ID, and the table's manifest records whether it was already committed.
Jobs do not use watermarks: files can restate much older months, and no late row may be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.operators.dispositions import get_kept_rows
from blotter.operators.joins import split_by_bloom_filter
from blotter.operators.reshape import blank_row, union_by_name
from blotter.operators.weights import is_empty
from blotter.sources.feeds import Feed, get_rejected_lines
from blotter.sources.importer import parse_feed
from blotter.sources.scratch import materialise, scratch_scope
from blotter.sources.zone import SIZE_CLASSES, Zone
from blotter.streaming.inbox import READ, UNREADABLE, Inbox, IngestOptions

BatchWriter = Callable[[DataFrame, int], None]

_LOG_COLUMN_TYPES = {
    "inbox": "string",
    "source_file": "string",
    "size": "long",
    "status": "string",
    "problem": "string",
}
# Maximum number of keys to push down to the Parquet reader. More would touch most pages anyway.
_MAX_PUSHDOWN_KEYS = 500
# Write amplification limit: bytes of a keyed table rewritten per byte of pending changes.
_REWRITE_RATIO = 4


def start(
    input_dirs: Mapping[Feed, str],
    zone: Zone,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    write_batch: BatchWriter,
    options: IngestOptions,
) -> StreamingQuery:
    """Ingest one directory per feed, applying a row-wise `transform` to accepted staging rows tagged with their `feed`."""

    def to_staging_rows(*feed_dfs: DataFrame) -> DataFrame:
        if options.dialect:
            feed_dfs = [
                parse_feed(lines, feed, options.dialect)
                for feed, lines in zip(input_dirs, feed_dfs)
            ]
        return union_by_name(
            df.withColumn("feed", F.lit(feed.name))
            for feed, df in zip(input_dirs, feed_dfs)
        )

    def quarantine_and_write(batch_df: DataFrame, batch_id: int) -> None:
        if options.dialect:
            get_quarantine_table(zone, table).upsert(
                get_rejected_lines(batch_df).selectExpr("*", "1L AS copies"), batch_id
            )
        write_batch(transform(get_kept_rows(batch_df)), batch_id)

    inboxes = [
        Inbox(zone.spark, input_dir, [feed], options)
        for feed, input_dir in input_dirs.items()
    ]
    return start_ingest_stream(
        inboxes, to_staging_rows, zone, table, quarantine_and_write, options
    )


def start_ingest_stream(
    inboxes: Sequence[Inbox],
    combine: Callable[..., DataFrame],
    zone: Zone,
    table: str,
    write_batch: BatchWriter,
    options: IngestOptions,
) -> StreamingQuery:
    """Merge the inboxes' records with `combine` and call `write_batch` on each batch not yet committed to `table`.

    `write_batch` must write `table` last, with the batch ID as its `mark`. Its scratch tables are
    dropped after each batch. Files skipped by Spark's file source are listed on every trigger if an
    interval is set, and otherwise once. Skipped and unreadable files are logged before any data is
    written, so a replayed batch processes the same files.
    """
    log_table, has_listed_files = _skipped_log_name(table), False

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal has_listed_files
        if not is_batch_committed(zone, log_table, batch_id):
            status_dfs = (
                []
                if options.dialect
                else [
                    _try_read_files(
                        inbox, inbox.in_doubt(_filter_by_inbox(inbox, batch_df))
                    )
                    for inbox in inboxes
                ]
            )
            if options.interval or not has_listed_files:
                log_df = (
                    zone.read(log_table)
                    if zone.manifest(log_table)
                    else _create_empty_log(zone)
                )
                status_dfs += [
                    _find_skipped_files(inbox, _filter_by_inbox(inbox, log_df))
                    for inbox in inboxes
                ]
            new_entries, has_listed_files = (
                materialise(union_by_name([_create_empty_log(zone), *status_dfs])),
                True,
            )
            if (
                options.interval
                and is_empty(new_entries)
                and zone.manifest(table)
                and batch_df.isEmpty()
            ):
                return
            zone.write(
                log_table,
                new_entries.withColumn("batch_no", F.lit(batch_id).cast("long")),
                "append",
                mark=batch_id,
            )
        entries = zone.read(log_table).filter(F.col("batch_no") == batch_id)
        write_batch(
            combine(
                *[
                    inbox.records(
                        _filter_by_inbox(inbox, batch_df),
                        _filter_by_inbox(inbox, entries),
                    )
                    for inbox in inboxes
                ]
            ),
            batch_id,
        )

    def process_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(zone, table, batch_id):
            with scratch_scope(zone.spark):
                process_batch(batch_df, batch_id)

    # The heartbeat emits no rows. It only triggers a batch even when the file source finds no new files.
    heartbeat = (
        zone.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
        .filter("false")
        .select()
    )
    stream = union_by_name(
        [
            *[
                inbox.stream().withColumn("inbox", F.lit(inbox.name))
                for inbox in inboxes
            ],
            heartbeat,
        ]
    )
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_if_uncommitted).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{zone.root.path}/{table}/_checkpoint"
    ).start()


def passed_over(zone: Zone, table: str) -> DataFrame:
    """Read the log of files that Spark's file source skipped in the job for `table`.

    Each file (`inbox`, `source_file`, `size`) has one row per `status` it has had, with the `batch_no`
    that first recorded it: read, waiting, ignored, empty, or unreadable (with the error in `problem`).
    Only 'read' is a terminal status.
    """
    return zone.read(_skipped_log_name(table))


def get_quarantine_table(zone: Zone, table: str) -> KeyedTable:
    """Return the table of CSV lines rejected by the job for `table`: `source_file`, `line`, `reason` and `copies` count."""

    def sum_copies(df: DataFrame) -> DataFrame:
        return df.groupBy("source_file", "line", "reason").agg(
            F.sum("copies").alias("copies")
        )

    return KeyedTable(zone, f"{table}_quarantine", sum_copies)


def is_batch_committed(zone: Zone, table: str, batch_id: int) -> bool:
    """Return whether the batch has already been committed to `table`."""
    manifest = zone.manifest(table)
    return (
        manifest is not None and manifest.mark is not None and manifest.mark >= batch_id
    )


def append_batch_once(
    zone: Zone, table: str, df: DataFrame, batch_id: int
) -> DataFrame:
    """Append a batch idempotently and return its stored rows, even if it was already committed."""
    if not is_batch_committed(zone, table, batch_id):
        return zone.write(table, df, mode="append", mark=batch_id)
    return zone.read_last_write(table)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts and exposes one row per key.

    `fold` aggregates rows with the table's schema to one per key and must be order-independent.
    A full rewrite per batch would make small batches as expensive as the entire history, so changes
    are appended and merged on read, and the table is compacted only after `max_pending` batches.
    Above `cheap_bytes`, compaction also waits until pending changes reach a quarter of the table's size,
    keeping total rewrite cost proportional to the data ingested. Rows are sorted by `search_key`, if set.
    """

    zone: Zone
    name: str
    fold: Callable[[DataFrame], DataFrame]
    max_pending: int = 16
    cheap_bytes: float = SIZE_CLASSES[0]
    search_key: str | None = None

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert new keys and update existing ones, unless the batch is already committed."""
        if is_batch_committed(self.zone, self.name, batch_id):
            return
        mode = "replace" if self._is_worth_rewriting() else "append"
        if mode == "replace":
            df = self.zone.read(self.name).unionByName(df)
        self.zone.write(
            self.name, self.fold(df), mode, mark=batch_id, sort_by=self.search_key
        )

    def search(self, keys_df: DataFrame) -> DataFrame:
        """Return the unmerged rows whose string `search_key` appears in `keys_df`. May include false positives.

        Small key sets use predicate pushdown to skip pages. Large ones scan the table without shuffling it.
        """
        df = self.zone.read(self.name)
        key = self.search_key
        hex_keys = (
            keys_df.select(F.hex(key)).dropna().distinct().take(_MAX_PUSHDOWN_KEYS + 1)
        )
        if len(hex_keys) > _MAX_PUSHDOWN_KEYS:
            return split_by_bloom_filter(df, keys_df, key)[0]
        literals = [f"string(X'{hex_key}')" for (hex_key,) in hex_keys] or ["NULL"]
        # IN is faster per row, but Parquet skips pages using only the list's min and max, so add per-key predicates too.
        equality_predicate = " OR ".join(f"{key} = {literal}" for literal in literals)
        return df.filter(f"{key} IN ({', '.join(literals)}) AND ({equality_predicate})")

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        manifest = self.zone.manifest(self.name)
        df = self.zone.read(self.name, manifest)
        return self.fold(df) if len(manifest.folders) > 1 else df

    def compact(self) -> DataFrame:
        """Rewrite the table with one row per key and return the result. Call only while the job is stopped."""
        return self.zone.write(
            self.name,
            self.read(),
            mark=self.zone.manifest(self.name).mark,
            sort_by=self.search_key,
        )

    def _is_worth_rewriting(self) -> bool:
        manifest = self.zone.manifest(self.name)
        table_dir = self.zone.root / self.name
        if manifest is None or len(manifest.folders) < self.max_pending:
            return False
        sizes = [
            manifest.sizes.get(folder) or (table_dir / folder).stored_bytes()
            for folder in manifest.folders
        ]
        base_size, *pending_sizes = sizes
        return base_size <= max(self.cheap_bytes, _REWRITE_RATIO * sum(pending_sizes))


def _skipped_log_name(table: str) -> str:
    return f"{table}_passed_over"


def _create_empty_log(zone: Zone) -> DataFrame:
    columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _LOG_COLUMN_TYPES.items()
    }
    return blank_row(zone.spark).withColumns(columns).limit(0)


def _filter_by_inbox(inbox: Inbox, df: DataFrame) -> DataFrame:
    return df.filter(F.col("inbox") == inbox.name).drop("inbox")


def _try_read_files(inbox: Inbox, files: DataFrame) -> DataFrame:
    return inbox.tried(files).withColumn("inbox", F.lit(inbox.name))


def _find_skipped_files(inbox: Inbox, log_df: DataFrame) -> DataFrame:
    """Find files skipped by the file source, excluding those already read or logged with the same status."""
    read_files, unreadable_files = (
        log_df.filter(F.col("status") == status) for status in (READ, UNREADABLE)
    )
    unread_files = inbox.passed_over(unreadable_files).join(
        read_files, "source_file", "left_anti"
    )
    return _try_read_files(inbox, unread_files).join(
        log_df, ["source_file", "status"], "left_anti"
    )
