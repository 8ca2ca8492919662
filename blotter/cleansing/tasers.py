"""Police use of tasers, published in four sheets with three different layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleansing.forces import with_force
from blotter.functions.text import (
    RenameRule,
    ReplaceRule,
    canonical_name,
    contains_any,
    is_one_of,
)
from blotter.operators.joins import lookup_join, explode_substrings
from blotter.operators.reshape import union_by_name
from blotter.sources.sheets import unpivot_years, filter_sheets, read_sheet

# Half-year header to calendar year, for the 2009-2013 sheet.
_HALF_YEARS = {
    "Jan09 - Jun09": 2009,
    "Jul09 - Dec09": 2009,
    "Jan10 - Jun10": 2010,
    "Jul10 - Dec10": 2010,
    "Jan11 - Jun11": 2011,
    "Jul11 - Dec11": 2011,
    "Jan12 - Jun12": 2012,
    "Jul12 - Dec12": 2012,
    "Jan13 - Jun13": 2013,
    "Jul13-Dec13": 2013,
}
# Header of the annual total column in each single-year sheet.
_TOTAL_HEADERS = {2014: "Total8", 2015: "Total", 2016: "Total"}
# Exceptions to substring matching on official names: forces that fail to match, and regions that falsely match.
_FORCES_WITH_AMPERSAND = ("Avon & Somerset", "Devon & Cornwall")
_REGIONS_LIKE_FORCES = ("Wales", "London")
_NAME_RULES = (
    ReplaceRule("&", "and"),
    RenameRule("Metropolitan", "Metropolitan Police"),
)


def taser_use(sheet_rows: DataFrame, forces: DataFrame) -> DataFrame:
    """Return counts of incidents involving a taser, fired or not, per release, year and force.

    If a region shares a force's name, the smaller value belongs to the force.
    """
    sheets_df = filter_sheets(
        sheet_rows, "taser_2009_13", *[f"taser_{year}" for year in _TOTAL_HEADERS]
    )
    yearly_df = union_by_name(
        [_parse_half_year_sheet(sheets_df), _parse_yearly_sheets(sheets_df, forces)]
    )
    matched_df = with_force(yearly_df, canonical_name("label", _NAME_RULES), forces)
    return matched_df.groupBy("release_id", "year", "force_code", "force_name").agg(
        F.min("figure").alias("taser_incidents")
    )


def _parse_half_year_sheet(sheet_rows: DataFrame) -> DataFrame:
    sheet_df = _with_normalised_label(
        read_sheet(sheet_rows, "taser_2009_13", _HALF_YEARS)
    )
    detail_df = sheet_df.filter(~contains_any("label", ["Region", "Total"]))
    half_yearly_df = unpivot_years(
        detail_df, _HALF_YEARS.values(), "figure", keep_nulls=False
    )
    return half_yearly_df.groupBy("release_id", "year", "label").agg(
        F.sum("figure").alias("figure")
    )


def _parse_yearly_sheets(sheet_rows: DataFrame, forces: DataFrame) -> DataFrame:
    """Parse the single-year sheets. Region rows are unmarked, so keep labels that are substrings of a force name."""
    yearly_df = union_by_name(
        read_sheet(sheet_rows, f"taser_{year}", [header]).selectExpr(
            "release_id", f"{year} AS year", "label", "figures[0] AS figure"
        )
        for year, header in _TOTAL_HEADERS.items()
    )
    substrings_df = (
        explode_substrings(forces, "force_name", "label")
        .select("label", F.lit(True).alias("in_a_name"))
        .distinct()
    )
    flagged_df = lookup_join(
        _with_normalised_label(yearly_df), substrings_df, ["label"]
    )
    is_force = F.isnotnull("in_a_name") | is_one_of("label", _FORCES_WITH_AMPERSAND)
    return flagged_df.filter(is_force & ~is_one_of("label", _REGIONS_LIKE_FORCES)).drop(
        "in_a_name"
    )


def _with_normalised_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.lower(F.trim("label")))
