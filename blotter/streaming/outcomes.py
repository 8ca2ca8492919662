"""Streaming jobs that track each crime's latest outcome and join crimes to their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.cleansing.incidents import clean_street, repair_outcomes
from blotter.functions.periods import is_month, month_number, parse_year_month
from blotter.functions.text import match_key
from blotter.operators.reshape import union_by_name
from blotter.sources.feeds import OUTCOMES, STREET
from blotter.sources.scratch import materialise
from blotter.sources.zone import Zone
from blotter.streaming.arrivals import KeyedTable, start
from blotter.streaming.inbox import IngestOptions

CASE_EVENTS_TABLE = "case_events"
OUTCOME_PAIRS_TABLE = "outcome_pairs"


def latest_outcomes(zone: Zone) -> KeyedTable:
    """Return the table of each crime's latest outcome and outcome count. Same-month ties take the max `outcome_type`."""

    def merge_outcomes(df: DataFrame) -> DataFrame:
        latest = F.max(F.struct("latest_month", "outcome_type")).alias("latest")
        merged_df = df.groupBy("crime_id").agg(
            latest, F.sum("outcome_rows").alias("outcome_rows")
        )
        return merged_df.select("crime_id", "latest.*", "outcome_rows")

    return KeyedTable(zone, "latest_outcomes", merge_outcomes)


def start_latest_outcomes(
    input_dir: str, zone: Zone, options: IngestOptions = IngestOptions()
) -> StreamingQuery:
    """Upsert outcomes from `input_dir` into `latest_outcomes`. Late-arriving older outcomes update only the count."""

    def prepare_outcomes(staged_df: DataFrame) -> DataFrame:
        valid_df = repair_outcomes(staged_df).filter(
            F.isnotnull("crime_id") & is_month("outcome_month")
        )
        return valid_df.selectExpr(
            "crime_id",
            "outcome_month AS latest_month",
            "outcome_type",
            "1L AS outcome_rows",
        )

    table = latest_outcomes(zone)
    return start(
        {OUTCOMES: input_dir}, zone, table.name, prepare_outcomes, table.upsert, options
    )


def start_outcome_matching(
    crime_dir: str,
    outcome_dir: str,
    zone: Zone,
    options: IngestOptions = IngestOptions(),
) -> StreamingQuery:
    """Join crimes to their same-month or later outcomes and append each pair to `outcome_pairs` exactly once.

    Either side may arrive years after the other, so state can never be evicted. Deduplicated events
    are therefore kept in the `case_events` table rather than in the state store, which a restart
    would have to reload in full. The table is sorted by `crime_id`, so a small batch reads only the pages
    for its own IDs. A large batch scans the table but shuffles only the affected cases.
    """
    history = KeyedTable(
        zone, CASE_EVENTS_TABLE, _deduplicate_events, search_key="crime_id"
    )

    def write_batch(events: DataFrame, batch_id: int) -> None:
        events = events.withColumn("batch_no", F.lit(batch_id))
        if zone.manifest(CASE_EVENTS_TABLE):
            events = materialise(events)
            events = events.unionByName(history.search(events))
        unique_events = materialise(_deduplicate_events(events))
        history.upsert(unique_events.filter(F.col("batch_no") == batch_id), batch_id)
        zone.write(
            OUTCOME_PAIRS_TABLE,
            _find_new_pairs(unique_events, batch_id),
            mode="append",
            mark=batch_id,
        )

    return start(
        {STREET: crime_dir, OUTCOMES: outcome_dir},
        zone,
        OUTCOME_PAIRS_TABLE,
        _extract_case_events,
        write_batch,
        options,
    )


def count_outcome_delays(zone: Zone) -> DataFrame:
    """Count the stored crime-outcome pairs by crime type and months to outcome."""
    return (
        zone.read(OUTCOME_PAIRS_TABLE)
        .groupBy("crime_type", "months_to_outcome")
        .agg(F.count("*").alias("pairs"))
    )


def _extract_case_events(arrivals: DataFrame) -> DataFrame:
    """Extract crime and outcome events with their month. Cleaned crimes always have a type, so a null type marks an outcome."""
    crimes = clean_street(arrivals.filter(F.col("feed") == STREET.name)).select(
        "crime_id",
        month_number("year", "month").alias("month_no"),
        match_key("crime_type").alias("crime_type"),
    )
    outcomes = arrivals.filter(F.col("feed") == OUTCOMES.name).select(
        "crime_id", month_number(*parse_year_month("outcome_month")).alias("month_no")
    )
    return union_by_name([crimes, outcomes]).dropna(subset=["crime_id", "month_no"])


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by crime ID, month and crime type, keeping the earliest `batch_no`."""
    return events.groupBy("crime_id", "month_no", "crime_type").agg(
        F.min("batch_no").alias("batch_no")
    )


def _find_new_pairs(unique_events: DataFrame, batch_id: int) -> DataFrame:
    """Return the crime-outcome pairs whose later-arriving event was first seen in this batch."""
    crimes = unique_events.filter("crime_type IS NOT NULL")
    outcomes = unique_events.filter("crime_type IS NULL").selectExpr(
        "crime_id", "month_no AS outcome_month_no", "batch_no AS outcome_batch_no"
    )
    pairs = crimes.join(outcomes, "crime_id").filter(
        f"outcome_month_no >= month_no AND greatest(batch_no, outcome_batch_no) = {batch_id}"
    )
    return pairs.selectExpr(
        "crime_id",
        "month_no",
        "crime_type",
        "outcome_month_no - month_no AS months_to_outcome",
    )
