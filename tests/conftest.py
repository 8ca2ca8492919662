"""Shared fixtures: a small local Spark session and the sample tables in `$TEST_DATA_DIR`."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from blotter.session import create_session
from blotter.sources.raw import RAW_COLUMNS
from blotter.sources.zone import Zone
from tests.support import ExpectedResults

# Source data guarantees: columns that are never null, and tables that never contain duplicate rows.
_NON_NULL_COLUMNS = {
    "street_crimes": ["source_file"],
    "stop_searches": ["source_file"],
    "crime_outcomes": ["source_file"],
    "lsoa_shapes": ["lsoa11cd", "lsoa11nm"],
    "area_lookup": ["oa11cd", "lsoa11cd", "lsoa11nm"],
    "population_sheets": ["sheet_year"],
    "england_deprivation": ["lsoa_code"],
    "wales_deprivation": [],
    "crosswalks": ["map_name"],
}
_TABLES_WITHOUT_DUPLICATES = (
    "feed_lines",
    "force_shapes",
    "area_lookup",
    "sheet_rows",
    "sheet_files",
)
_EDGE_CASE_MAPPINGS = [
    {"map_name": "crime", "og": "ROBBERY", "mapped_to": "Violence & sexual crime"},
    {
        "map_name": "crime",
        "og": "Criminal damage",
        "mapped_to": "A class that the star lacks",
    },
    {"map_name": "outcome", "og": "Offender given a caution ", "mapped_to": "0"},
    {"map_name": "outcome", "og": "Arrest", "mapped_to": "yes"},
    {"map_name": "outcome", "og": None, "mapped_to": "1"},
]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny jobs, for which the C2 JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.execution.arrow.pyspark.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def zone(spark: SparkSession, tmp_path: Path) -> Zone:
    return Zone(spark, str(tmp_path / "zone"))


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a copy of the mid-sized sample with injected nulls, duplicate rows and edge-case mappings."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(7)
    for name in RAW_COLUMNS:
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet")
        )
        if name not in _TABLES_WITHOUT_DUPLICATES:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.08)]
            )
        for index, field in enumerate(table.schema):
            if field.name not in _NON_NULL_COLUMNS.get(name, table.column_names):
                column_with_nulls = pc.if_else(
                    rng.random(len(table)) < 0.02, None, table[index]
                )
                table = table.set_column(index, field, column_with_nulls)
        if name == "crosswalks":
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(_EDGE_CASE_MAPPINGS, table.schema)]
            )
        pq.write_table(
            table.take(rng.permutation(len(table))), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def expected_rough(rough_dir: str) -> ExpectedResults:
    return ExpectedResults(rough_dir)


@pytest.fixture(scope="session")
def expected_tiny(tiny_dir: str) -> ExpectedResults:
    return ExpectedResults(tiny_dir)
