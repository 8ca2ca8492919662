"""Firearm offences by injury, location, offence and force. The source sheets have one column per fiscal year."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import exact_sum, to_count
from blotter.functions.text import is_one_of, match_key
from blotter.operators.reshape import pivot
from blotter.operators.windows import top_n_per_key
from blotter.sources.sheets import unpivot_years, read_sheet

# Output column to source row label, including footnote suffixes.
_INJURIES = {
    "fatal": "Fatal injury4",
    "serious": "Serious injury5",
    "lesser": "Slight injury",
    "no_injury": "No injury",
}
_LOCATIONS = {
    "shop": "Shop, stall etc.",
    "garage": "Garage, service station",
    "post_office": "Post Office",
    "bank": "Bank",
    "building_society": "Building society",
    "residential": "Residential2",
    "road": "Public highway",
    "other": "Other premises or open space",
}
_OFFENCES = {
    "homicide": "Homicide3",
    "attempted_murder": "Attempted murder and other most serious violence",
    "attempted_murder_second": "Attempted murder and GBH with intent offences4",
    "attempted_murder_third": "Attempted murder, assault with intent to cause serious harm and endangering life4",
    "other_violence": "Other",
    "robbery": "Robbery",
    "burglary": "Burglary",
    "criminal_damage": "Criminal damage",
    "public_fear": "Public fear, alarm or distress",
    "possession": "Possession of weapons",
    "other": "Other firearm offences",
}
# Labels of regional subtotal rows. West Midlands is omitted because it is also a force name.
_REGION_TOTALS = (
    "East",
    "South West",
    "South East",
    "North West",
    "North East",
    "Wales",
    "Yorkshire and The Humber",
    "London",
    "East Midlands",
)


def firearm_by_injury(sheet_rows: DataFrame) -> DataFrame:
    """Return offences per year by injury severity. Rows after row 10 repeat the labels for air weapons and are skipped."""
    yearly_df = _unpivot_yearly_figures(
        sheet_rows, "firearm_injury", range(2003, 2018), footnotes={2011: "3"}, rows=10
    )
    return _pivot_by_year(yearly_df, _INJURIES)


def firearm_by_location(sheet_rows: DataFrame) -> DataFrame:
    """Return offences per year by location type. Building societies count as banks."""
    pivoted_df = _pivot_by_year(
        _unpivot_yearly_figures(sheet_rows, "firearm_location", range(2003, 2018)),
        _LOCATIONS,
    )
    return pivoted_df.withColumn(
        "bank", F.col("bank") + F.col("building_society")
    ).drop("building_society")


def firearm_by_offence(sheet_rows: DataFrame) -> DataFrame:
    """Return offences per year by type, excluding the air weapon rows after row 17.

    Attempted murder was published under three successive definitions, which are coalesced into one column.
    """
    yearly_df = _unpivot_yearly_figures(
        sheet_rows, "firearm_offence", range(2004, 2018), footnotes={2006: "2"}, rows=17
    )
    fallback_columns = ["attempted_murder_second", "attempted_murder_third"]
    attempted_murder = F.coalesce("attempted_murder", *fallback_columns)
    return (
        _pivot_by_year(yearly_df, _OFFENCES)
        .withColumn("attempted_murder", attempted_murder)
        .drop(*fallback_columns)
    )


def firearm_by_force(sheet_rows: DataFrame) -> DataFrame:
    """Return offences per year and force. If a region shares a force's name, the smaller value belongs to the force."""
    yearly_df = _unpivot_yearly_figures(sheet_rows, "firearm_force", range(2008, 2018))
    return (
        yearly_df.filter(~is_one_of("label", _REGION_TOTALS))
        .groupBy("release_id", "year", match_key("label").alias("name_key"))
        .agg(F.max(F.rtrim("label")).alias("area"), F.min("figure").alias("offences"))
        .drop("name_key")
    )


def _unpivot_yearly_figures(
    sheet_rows: DataFrame,
    sheet: str,
    years: range,
    footnotes: Mapping[int, str] | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Unpivot a sheet, or its first `rows` data rows, to one non-null value per row with its `label` and `year`."""
    footnotes = footnotes or {}
    headers = [
        f"Apr '{(year - 1) % 100:02d} to Mar '{year % 100:02d}{footnotes.get(year, '')}"
        for year in years
    ]
    sheet_df = read_sheet(sheet_rows, sheet, headers)
    if rows:
        sheet_df = top_n_per_key(sheet_df, ["release_id"], ["row_no"], rows)
    return unpivot_years(sheet_df, years, "figure", keep_nulls=False)


def _pivot_by_year(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    return pivot(
        df,
        ["release_id", "year"],
        "label",
        {"figure": labels},
        lambda column: to_count(exact_sum(column)),
    )
