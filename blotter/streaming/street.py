"""Streaming job that maintains monthly crime counts from the street feed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.cleansing.incidents import clean_street
from blotter.functions.text import match_key
from blotter.sources.feeds import STREET
from blotter.sources.zone import Zone
from blotter.streaming.arrivals import KeyedTable, start
from blotter.streaming.inbox import IngestOptions

STREET_COUNTS_TABLE = "street_counts"

_GROUP_COLUMNS = ["year", "month", "area", "crime_type"]


def count_crimes(street_crimes: DataFrame) -> DataFrame:
    """Count cleaned crimes, and those with an outcome, by month, reporting force and crime type."""
    return _sum_counts(_to_unit_counts(street_crimes))


def start_street_counts(
    input_dir: str, zone: Zone, options: IngestOptions = IngestOptions()
) -> StreamingQuery:
    """Incrementally maintain the `count_crimes` aggregate of all files in `input_dir` in the `street_counts` table.

    The table does not grow with the number of crimes, so every batch rewrites it in full.
    """
    counts = KeyedTable(
        zone, STREET_COUNTS_TABLE, _sum_counts, max_pending=1, cheap_bytes=math.inf
    )
    return start(
        {STREET: input_dir},
        zone,
        STREET_COUNTS_TABLE,
        _to_unit_counts,
        counts.upsert,
        options,
    )


def _to_unit_counts(street_crimes: DataFrame) -> DataFrame:
    crimes = clean_street(street_crimes).withColumn(
        "crime_type", match_key("crime_type")
    )
    return crimes.selectExpr(
        *_GROUP_COLUMNS,
        "1L AS crimes",
        "bigint(last_outcome IS NOT NULL) AS with_outcome",
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in ("crimes", "with_outcome")]
    )
