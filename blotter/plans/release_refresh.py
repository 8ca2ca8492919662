"""Incrementally load newly published spreadsheets into an existing star schema.

The latest valid file of each sheet goes into one new release; sheets without one are carried
forward. Only that release is cleaned and appended to the clean tables. The result matches a full
rebuild with that release as the latest. The fact table is rewritten only where the hierarchy changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.changes import compute_changes
from blotter.operators.joins import lookup_join
from blotter.operators.reshape import combine_measures, union_by_name
from blotter.plans.build import Build
from blotter.plans.catalog import LATEST
from blotter.plans.star_update import StarUpdate
from blotter.sources.scratch import materialise
from blotter.sources.sheet_files import SHEET_ROWS, import_sheets

DELIVERED_SHEETS = "sheet_rows_delivery"
SHEET_ORIGINS = "sheet_origins"

_CONTENT_COLUMNS = ["sheet", "row_no", "cells"]
# SQL expression for the area code of each yearly dimension.
_AREAS = {
    "dim_yearly_force": "force_code",
    "dim_yearly_region": "region_code",
    "dim_yearly_national": "string(NULL)",
}
_NON_MEASURE_COLUMNS = (
    "id",
    "year",
    "force_code",
    "force_name",
    "region_code",
    "region_name",
)


def refresh_release(
    spark: SparkSession, sheets_dir: str, mart_dir: str, staging_dir: str
) -> DataFrame:
    """Update the star schema from `<sheets_dir>/<release id>/<sheet>.csv` and return all yearly measures before and after.

    `staging_dir` is the warehouse's own directory for `sheet_rows`, which starts as a copy of the raw
    table. Rejected files are kept there as the side output of `sheet_rows_delivery`. The `sheet_origins`
    table, published with the star schema, records sheet lineage for each release created here.
    If the files contain no changes, such as when they are reapplied, no release is created.
    """
    update = _ReleaseUpdate(spark, mart_dir, staging_dir)
    before = after = update.before
    current_df, latest_id = before.tables(LATEST + SHEET_ROWS, "release")
    sheets_df = materialise(
        get_latest_sheets(
            import_sheets(sheets_dir, update.staging, DELIVERED_SHEETS), current_df
        )
    )

    if not compute_changes(
        current_df.select(_CONTENT_COLUMNS), sheets_df.select(_CONTENT_COLUMNS)
    ).isEmpty():
        new_id = max(
            (latest_id or 0) + 1, sheets_df.agg(F.max("source_release_id")).first()[0]
        )
        release_df = sheets_df.withColumn("release_id", F.lit(new_id).cast("long"))
        origins_df = release_df.select(
            "release_id", "sheet", "source_release_id", "from_file"
        ).distinct()
        if not update.reset_staged(SHEET_ROWS):
            update.staging.write(SHEET_ROWS, before.table(SHEET_ROWS))
        update.staging.write(
            SHEET_ROWS, release_df.select("release_id", *_CONTENT_COLUMNS), "append"
        )
        update.staging.write(
            SHEET_ORIGINS,
            origins_df,
            "append" if update.reset_staged(SHEET_ORIGINS) else "replace",
        )
        after = update.finish([SHEET_ROWS, SHEET_ORIGINS])

    measure_dfs = [
        yearly_figures(before, "figure_before"),
        yearly_figures(after, "figure_after"),
    ]
    return combine_measures(measure_dfs, ["table_name", "year", "area_code", "measure"])


def get_latest_sheets(delivered_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each sheet in full from its latest delivered release with a non-header row, falling back to `current_df`.

    Rows include their `source_release_id` and a `from_file` flag. Sheet names must match exactly.
    """
    data_rows_df = delivered_df.filter("row_no > 0")
    latest_df = materialise(
        data_rows_df.groupBy("sheet").agg(F.max("release_id").alias("release_id"))
    )
    incoming_df = lookup_join(
        delivered_df, latest_df, ["sheet", "release_id"], "left_semi"
    ).withColumn("from_file", F.lit(True))
    retained_df = lookup_join(
        current_df, latest_df.select("sheet"), ["sheet"], "left_anti", part_of=latest_df
    )
    combined_df = incoming_df.unionByName(
        retained_df.withColumn("from_file", F.lit(False))
    )
    return combined_df.withColumnRenamed("release_id", "source_release_id")


def yearly_figures(build: Build, value_column: str = "figure") -> DataFrame:
    """Unpivot the three yearly dimensions into one table with a row per member and `measure`, including nulls."""

    def unpivot_dimension(name: str, area_expr: str) -> DataFrame:
        dim_df = build.table(name)
        measures = [
            f"double({column}) AS {column}"
            for column in dim_df.columns
            if column not in _NON_MEASURE_COLUMNS
        ]
        wide_df = dim_df.selectExpr(
            f"'{name}' AS table_name", "year", f"{area_expr} AS area_code", *measures
        )
        return wide_df.unpivot(
            ["table_name", "year", "area_code"], None, "measure", value_column
        )

    return union_by_name(
        unpivot_dimension(name, area_expr) for name, area_expr in _AREAS.items()
    )


class _ReleaseUpdate(StarUpdate):
    def _write(self, name: str, inputs: list) -> DataFrame:
        if "release_id" not in self.before.table(name).columns:
            return super()._write(name, inputs)
        zone = self._reset(name)
        zone.write(name, self._tidy_latest_release(name), "append")
        return zone.read(name)
