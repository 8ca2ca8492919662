"""The raw tables and their fixed schemas.

A raw folder stores each table either as `<name>.parquet` or, if the importer loaded it, as a
zone table with the same name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from blotter.session import run_concurrently
from blotter.sources.feeds import FEEDS
from blotter.sources.files import Location
from blotter.sources.zone import Zone

# The sixteen English indices of deprivation. The first eight have Welsh equivalents.
ENGLISH_INDICES = (
    "multiple",
    "income",
    "employment",
    "education",
    "health",
    "crime",
    "housing_services",
    "environment",
    "child_income",
    "elderly_income",
    "youth",
    "adult_skills",
    "geo_barriers",
    "wider_barriers",
    "indoors",
    "outdoors",
)
# Source columns of the nine Welsh indices, keyed by warehouse name.
WELSH_INDICES = {
    "multiple": "wimd",
    "income": "income",
    "employment": "employment",
    "education": "education",
    "health": "health",
    "crime": "community_safety",
    "housing": "housing",
    "services": "access_to_services",
    "environment": "physical_environment",
}


def _texts(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _double_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


# The columns that the jobs require. Tables may have additional columns.
RAW_COLUMNS = {
    **{feed.table: _texts(*feed.columns) for feed in FEEDS},
    "feed_lines": {"file_path": "string", "line_no": "bigint", "line_bytes": "binary"},
    "force_shapes": _texts("pfa16cd", "pfa16nm", "wkt"),
    "lsoa_shapes": _texts("lsoa11cd", "lsoa11nm", "wkt"),
    "area_lookup": _texts("oa11cd", "lsoa11cd", "lsoa11nm", "rgn11cd", "rgn11nm"),
    "population_sheets": {
        **_texts("area_code", "area_name"),
        **_double_columns("mid_year_population", "area_sq_km", "people_per_sq_km"),
        "sheet_year": "int",
    },
    "england_deprivation": {
        **_texts("lsoa_code", "lsoa_name"),
        **_double_columns(*[f"{index}_rank" for index in ENGLISH_INDICES]),
    },
    "wales_deprivation": {**_texts("f1"), **_double_columns(*WELSH_INDICES.values())},
    "crosswalks": _texts("map_name", "og", "mapped_to"),
    "sheet_rows": {
        "release_id": "bigint",
        "sheet": "string",
        "row_no": "bigint",
        "cells": "array<string>",
    },
    "sheet_files": {"release_id": "bigint", "sheet": "string", "content": "binary"},
}
# Flat tables delivered as full snapshots, unlike the feeds and spreadsheets.
EXPORTED_TABLES = (
    "force_shapes",
    "lsoa_shapes",
    "area_lookup",
    "population_sheets",
    "england_deprivation",
    "wales_deprivation",
    "crosswalks",
)


class SchemaError(ValueError):
    """A raw table is missing or lacks a column of the expected type."""


def get_raw_schema(name: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in RAW_COLUMNS[name].items())


def read_raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """Read a raw table without schema inference."""
    location = resolve_raw_location(spark, raw_dir, name)
    if not location.exists():
        raise FileNotFoundError(
            f"{raw_dir} is no finished zone, and has no raw table {name}"
        )
    if location.path.endswith(".parquet"):
        return spark.read.schema(get_raw_schema(name)).parquet(location.path)
    return Zone(spark, raw_dir).read(name).select(*RAW_COLUMNS[name])


def resolve_raw_location(spark: SparkSession, raw_dir: str, name: str) -> Location:
    """Return a raw table's location. Raise if it exists in both forms, since one would shadow the other."""
    zone = Zone(spark, raw_dir)
    parquet_location = zone.root / f"{name}.parquet"
    if not zone.manifest(name):
        return parquet_location
    if parquet_location.exists():
        raise FileExistsError(
            f"{raw_dir} holds {name} twice, as a Parquet file and as an imported table"
        )
    return zone.root / name


def check_raw_schemas(spark: SparkSession, raw_dir: str, names: Iterable[str]) -> None:
    """Validate raw schemas, raising one error that lists all missing tables and missing or mistyped columns.

    Otherwise, a scan with a fixed schema would read a missing column as nulls and silently drop every row.
    """
    zone = Zone(spark, raw_dir)

    def get_schema_errors(name: str) -> list[str]:
        location = resolve_raw_location(spark, raw_dir, name)
        if not location.exists():
            return [f"{name} is missing"]
        df = (
            zone.read(name)
            if zone.manifest(name)
            else spark.read.parquet(location.path)
        )
        actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
            for column, dtype in RAW_COLUMNS[name].items()
            if actual_types.get(column) != dtype
        ]

    errors = [
        error
        for table_errors in run_concurrently(spark, get_schema_errors, names)
        for error in table_errors
    ]
    if errors:
        raise SchemaError(
            f"the raw tables in {raw_dir} cannot be used: {'; '.join(errors)}"
        )
