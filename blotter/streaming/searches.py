"""Streaming job that geotags stop-and-search records and maintains daily counts per area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.cleansing.incidents import clean_searches, located_searches
from blotter.geo.grid import BoundaryIndex
from blotter.sources.feeds import SEARCH
from blotter.sources.zone import Zone
from blotter.streaming.arrivals import KeyedTable, append_batch_once, start
from blotter.streaming.inbox import IngestOptions

LOCATED_SEARCHES_TABLE = "located_searches"


def daily_searches(zone: Zone) -> KeyedTable:
    """Return the table of search counts per day, force and LSOA, with the first and last search timestamps."""

    def aggregate_daily_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("search_date", "force_code", "lsoa_code").agg(
            F.sum("searches").alias("searches"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )

    return KeyedTable(zone, "daily_searches", aggregate_daily_counts)


def start_search_geotag(
    input_dir: str,
    zone: Zone,
    forces: BoundaryIndex,
    lsoas: BoundaryIndex,
    options: IngestOptions = IngestOptions(),
) -> StreamingQuery:
    """Geotag searches from `input_dir`, append them to `located_searches` and upsert their counts into `daily_searches`."""
    counts_table = daily_searches(zone)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        geotagged_df = append_batch_once(
            zone,
            LOCATED_SEARCHES_TABLE,
            located_searches(batch_df, forces, lsoas),
            batch_id,
        )
        unit_counts = geotagged_df.dropna(subset="searched_at").selectExpr(
            "CAST(searched_at AS DATE) AS search_date",
            "force_code",
            "lsoa_code",
            "1L AS searches",
            "searched_at AS first_at",
            "searched_at AS last_at",
        )
        counts_table.upsert(unit_counts, batch_id)

    return start(
        {SEARCH: input_dir},
        zone,
        counts_table.name,
        clean_searches,
        write_batch,
        options,
    )
