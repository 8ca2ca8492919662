"""Helpers shared by the tests."""

from __future__ import annotations

import csv
import io
import itertools
import math
import uuid
from codecs import BOM_UTF8
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession

from blotter.geo.shapes import lsoa_boundaries
from blotter.operators.dispositions import get_kept_rows
from blotter.operators.joins import BROADCAST_LIMIT_SETTING
from blotter.plain_sql import PlainSql
from blotter.sources.files import Location
from blotter.sources.raw import RAW_COLUMNS, get_raw_schema
from blotter.sources.scratch import materialise

NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class ExpectedResults:
    """Expected results for one raw directory, computed from the reference SQL and cached in DuckDB."""

    def __init__(
        self, raw_dir: str | Path, sql: PlainSql | None = None, **overrides: pa.Table
    ):
        self._sql = sql or PlainSql()
        self._database = duckdb.connect()
        for name in RAW_COLUMNS:
            if name in overrides:
                self._database.register(name, overrides[name])
            else:
                self._database.read_parquet(f"{raw_dir}/{name}.parquet").create_view(
                    name
                )

    def table(self, name: str) -> pa.Table:
        for step, statement in self._sql.steps(name).items():
            self._database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS\n{statement}")
        return self.query(f"SELECT * FROM {name}")

    def query(self, statement: str) -> pa.Table:
        return self._database.sql(statement).to_arrow_table()


def assert_same_rows(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Doubles use a relative tolerance of 1e-9."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=_row_sort_key)
        for rows in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert len(extra) == len(
        missing
    ), f"{len(extra)} surplus {extra[:3]}, {len(missing)} missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def rows_of(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    selected_df = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def make_raw_rows(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with a raw table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(
        [tuple(map(row.get, RAW_COLUMNS[table])) for row in rows], get_raw_schema(table)
    )


def make_sheet(
    spark: SparkSession, name: str, *rows: list[str | None], release: int = 1
) -> DataFrame:
    """Create a `sheet_rows` DataFrame for one sheet of one release. The first row is the header."""
    return spark.createDataFrame(
        [(release, name, *indexed_row) for indexed_row in enumerate(rows)],
        get_raw_schema("sheet_rows"),
    )


def write_feed_file(
    base_dir: Path,
    name: str,
    *lines: str,
    encoding: str = "cp1252",
    line_end: str = "\r\n",
) -> str:
    """Write a feed file under the delivery directory and return that directory."""
    file = base_dir / "delivery" / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes("".join(line + line_end for line in lines).encode(encoding))
    return str(base_dir / "delivery")


def write_sheet_files(base_dir: Path, files: Mapping[str, bytes]) -> str:
    """Write CSV files, keyed by `<release>/<sheet>`, under the exports directory and return that directory."""
    for name, content in files.items():
        file = base_dir / "exports" / f"{name}.csv"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    return str(base_dir / "exports")


def reference_csv_records(content: bytes) -> list[list[str]]:
    """Parse a CSV export with the standard library. Return no records if it is malformed."""
    try:
        text = (
            content.decode("utf-8-sig")
            if content.startswith(BOM_UTF8)
            else content.decode("cp1252", "replace")
        )
        return list(csv.reader(io.StringIO(text, newline=""), strict=True))
    except (UnicodeDecodeError, csv.Error):
        return []


def make_lsoa_layer(spark: SparkSession, **wkt_by_code: str | None) -> DataFrame:
    """Build a materialised boundary table from WKT geometries keyed by LSOA code."""
    rows = [
        {"lsoa11cd": code, "lsoa11nm": code, "wkt": wkt}
        for code, wkt in wkt_by_code.items()
    ]
    raw_df = make_raw_rows(spark, "lsoa_shapes", *rows)
    return get_kept_rows(materialise(lsoa_boundaries(raw_df)))


def polygon(*rings: Sequence[tuple[float, float]]) -> str:
    return (
        "POLYGON ("
        + ",".join("(" + ",".join(f"{x} {y}" for x, y in ring) + ")" for ring in rings)
        + ")"
    )


def square(west: float, south: float, side: float = 1) -> list[tuple[float, float]]:
    return [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
        (west, south),
    ]


def get_query_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()


@contextmanager
def jobs_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def with_read_counter(rows: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = rows.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return rows.mapInArrow(count_rows, rows.schema), rows_read


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_publishing(table: str, after: int = 0) -> Iterator[None]:
    """Allow `after` publishes of `table`, then fail the next one between writing its data files and its manifest."""
    original_create_text = Location.create_text
    attempts = itertools.count()

    def create_text_or_fail(location: Location, text: str) -> None:
        if f"/{table}/_manifests/" in location.path and next(attempts) >= after:
            raise SimulatedJobFailure(table)
        original_create_text(location, text)

    with mock.patch.object(Location, "create_text", create_text_or_fail), pytest.raises(
        Exception, match=table
    ):
        yield


def _row_sort_key(row: tuple) -> tuple[list[str], list[float]]:
    non_float_key = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted
