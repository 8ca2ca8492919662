"""Read exported spreadsheets, stored as one row of text cells per sheet row.

Each release is a full snapshot of every sheet, and column positions change between releases. Headers
are therefore resolved per release by joining to row 0, so a single query plan reads all releases.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import to_number
from blotter.functions.periods import fiscal_year, half_year
from blotter.operators.joins import lookup_join
from blotter.operators.reshape import unpivot
from blotter.operators.weights import get_input_bytes
from blotter.sources.scratch import materialise, scratch_folder

_CHEAP_TO_READ_AGAIN = 8 * 2**20
_TYPICAL_MAX_COLUMNS = 32
# Partition by a hash of the sheet name, since names are arbitrary and their cardinality is unbounded.
_PARTITION_COLUMN = "sheet_hash"
_NUM_PARTITIONS = 256


def get_data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Return the non-header rows, adding the first cell as a `label` column."""
    return sheet_rows.filter("row_no > 0").withColumn("label", F.get("cells", 0))


def divided_by_sheet(sheet_rows: DataFrame) -> DataFrame:
    """Rewrite a large table partitioned by sheet hash, so that `filter_sheets` can prune partitions."""
    if get_input_bytes(sheet_rows) <= _CHEAP_TO_READ_AGAIN:
        return sheet_rows
    spark = sheet_rows.sparkSession
    rows = sheet_rows.withColumn(_PARTITION_COLUMN, _sheet_partition(F.col("sheet")))
    path = f"{scratch_folder(spark)}/rows"
    rows.write.partitionBy(_PARTITION_COLUMN).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def filter_sheets(sheet_rows: DataFrame, *sheets: str) -> DataFrame:
    """Filter to the given sheets. For large inputs the result is materialised, as cleansing reads it repeatedly."""
    rows = sheet_rows.filter(F.col("sheet").isin(*sheets))
    if _PARTITION_COLUMN in rows.columns:
        return rows.filter(
            F.col(_PARTITION_COLUMN).isin(
                [_sheet_partition(F.lit(sheet)) for sheet in sheets]
            )
        )
    return rows if get_input_bytes(rows) <= _CHEAP_TO_READ_AGAIN else materialise(rows)


def read_sheet(
    sheet_rows: DataFrame,
    sheet: str,
    numeric_headers: Iterable[str],
    texts: Mapping[str, str] | None = None,
    fallback_prefixes: Sequence[str] = (),
) -> DataFrame:
    """Parse each data row of `sheet` into `release_id`, `row_no`, `label`, the text columns and `figures`.

    `texts` maps output column names to headers. Cells under `numeric_headers` are parsed as numbers
    into the `figures` array, in that order. Headers match exactly, duplicates resolve to the first,
    and a missing header or cell yields null. However, a missing header that starts with one of
    `fallback_prefixes` is assumed to be renamed, and resolves to the first header with that prefix.
    """
    texts = texts or {}
    numeric_headers = list(numeric_headers)
    rows = filter_sheets(sheet_rows, sheet)
    headers = [*numeric_headers, *texts.values()]
    prefixes = F.lit(
        [next(filter(header.startswith, fallback_prefixes), None) for header in headers]
    ).cast("array<string>")

    def find_position(header: Column, prefix: Column) -> Column:
        prefix_position = F.array_position(
            F.transform("cells", lambda cell: cell.startswith(prefix)), True
        )
        exact_position = F.array_position("cells", header)
        return (
            F.when(exact_position > 0, exact_position).otherwise(prefix_position) - 1
        ).cast("int")

    positions = F.zip_with(F.lit(headers), prefixes, find_position)
    layouts = rows.filter("row_no = 0").select(
        "release_id", positions.alias("positions")
    )
    # Estimate the lookup size across all sheets' layouts, deliberately overestimating the width of each.
    padded_positions = F.array_repeat(F.lit(0), max(len(headers), _TYPICAL_MAX_COLUMNS))
    all_layouts = sheet_rows.filter("row_no = 0").select(
        "release_id", padded_positions.alias("positions")
    )

    def get_cell(index: Column | int) -> Column:
        return F.get("cells", F.get("positions", index))

    numbers = F.transform(
        F.sequence(F.lit(0), F.lit(len(numeric_headers) - 1)),
        lambda i: to_number(get_cell(i)),
    )
    return lookup_join(
        get_data_rows(rows), layouts, ["release_id"], part_of=all_layouts
    ).select(
        "release_id",
        "row_no",
        "label",
        *[
            get_cell(index).alias(name)
            for index, name in enumerate(texts, len(numeric_headers))
        ],
        numbers.alias("figures"),
    )


def counts(names: Iterable[str]) -> list[Column]:
    """Expand the `figures` array from `read_sheet` into named BIGINT columns, truncating toward zero."""
    return [
        F.expr(f"CAST(figures[{index}] AS BIGINT) AS {name}")
        for index, name in enumerate(names)
    ]


def unpivot_years(
    rows: DataFrame, years: Iterable[int], value_column: str, keep_nulls: bool = True
) -> DataFrame:
    """Unpivot the `figures` array from `read_sheet` into one row per `year`."""
    return unpivot(rows, "figures", years, "year", value_column, keep_nulls)


def latest_release(sheet_rows: DataFrame) -> int | None:
    """Return the maximum release id. Filtering on it as a literal lets scans skip other releases' files."""
    return sheet_rows.agg(F.max("release_id")).first()[0]


def filter_release(table: DataFrame, release: int | None) -> DataFrame:
    """Filter the table to a single release."""
    return table.filter(F.col("release_id") == F.lit(release))


def drop_lineage_columns(table: DataFrame) -> DataFrame:
    """Drop the columns that record each row's source release and row number."""
    return table.drop("release_id", "row_no")


def extract_period_cells(sheet_rows: DataFrame) -> DataFrame:
    """Extract the cells under fiscal-year or half-year headers from all sheets into one long-format table."""
    sheet_keys = ["release_id", "sheet"]
    header_rows = sheet_rows.filter("row_no = 0")
    headers = header_rows.select(
        *sheet_keys, "cells", F.posexplode("cells").alias("position", "header")
    )
    is_first_occurrence = (
        F.array_position("cells", F.col("header")) == F.col("position") + 1
    )
    parsed_fiscal_year = fiscal_year("header")
    periods = headers.filter(is_first_occurrence).select(
        *sheet_keys,
        "position",
        "header",
        F.when(parsed_fiscal_year.isNotNull(), "fiscal")
        .otherwise("half")
        .alias("period_kind"),
        F.coalesce(parsed_fiscal_year, half_year("header")).alias("year"),
    )
    return lookup_join(
        get_data_rows(sheet_rows),
        materialise(periods.dropna(subset="year")),
        sheet_keys,
        "inner",
    ).select(
        *sheet_keys,
        "row_no",
        "label",
        "header",
        "period_kind",
        "year",
        to_number(F.get("cells", "position")).alias("figure"),
    )


def _sheet_partition(sheet: Column) -> Column:
    return F.pmod(F.xxhash64(sheet), _NUM_PARTITIONS)
