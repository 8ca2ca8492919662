"""Load CSV exports of boundaries, lookups and other flat tables into the raw zone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from blotter.functions.numbers import to_number
from blotter.sources.raw import RAW_COLUMNS, SchemaError
from blotter.sources.zone import Zone


def import_table(
    path: str,
    raw_zone: Zone,
    table: str,
    repair: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Overwrite a flat raw table from a UTF-8 CSV with a header, matching column names case-insensitively.

    `repair` is applied to the rows before they are written.
    """
    csv_df = raw_zone.spark.read.csv(path, header=True, escape='"', enforceSchema=False)
    columns = RAW_COLUMNS[table]
    if missing := sorted(columns.keys() - {name.lower() for name in csv_df.columns}):
        raise SchemaError(f"{path} lacks the columns {missing} of {table}")
    typed_columns = [
        name if dtype == "string" else to_number(name).cast(dtype)
        for name, dtype in columns.items()
    ]
    df = csv_df.select(*typed_columns).toDF(*columns)
    return raw_zone.write(table, repair(df) if repair else df)
