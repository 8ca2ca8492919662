"""Knife offences by quarter, by offence and by force."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import to_count
from blotter.functions.periods import ending_year, parse_year_quarter
from blotter.functions.text import contains_any, is_one_of, match_key
from blotter.operators.joins import salted_join
from blotter.sources.sheets import unpivot_years, counts, read_sheet

_QUARTER_KEYS = ("release_id", "row_no", "year", "quarter")

# Output column to source header.
_AGES = {"minor": "Aged 10 to 17", "adult": "Aged 18 and over"}
_DISPOSALS = {
    "caution": "Caution",
    "discharged": "Absolute / Conditional discharge",
    "fine": "Fine",
    "community_sentence": "Community sentence",
    "suspended_sentence": "Suspended sentence",
    "immediate_custody": "Immediate custody",
    "other_disposal": "Other disposal 4",
}
_OFFENCES = {
    "attempted_murder": "Attempted murder",
    "threats_to_kill": "Threats to kill",
    "assault": "Assault with injury and intent to cause serious harm",
    "robbery": "Robbery",
    "rape": "Rape",
    "sexual_assault": "Sexual assault",
    "homicide": "Homicide",
}


def knife_by_quarter(sheet_rows: DataFrame) -> DataFrame:
    """Return quarterly case counts by offender age and by disposal type."""
    measures = _AGES | _DISPOSALS
    year, quarter = parse_year_quarter("label")
    sheet_df = read_sheet(sheet_rows, "knife_quarter", measures.values()).withColumns(
        {"year": year, "quarter": quarter}
    )
    return sheet_df.filter("year IS NOT NULL").select(*_QUARTER_KEYS, *counts(measures))


def knife_by_age(quarters: DataFrame) -> DataFrame:
    """Select the two age count columns from `knife_by_quarter`."""
    return quarters.select(*_QUARTER_KEYS, *_AGES)


def knife_by_disposal(quarters: DataFrame) -> DataFrame:
    """Select the seven disposal count columns from `knife_by_quarter`."""
    return quarters.select(*_QUARTER_KEYS, *_DISPOSALS)


def knife_by_offence(sheet_rows: DataFrame) -> DataFrame:
    """Return offences per fiscal year by type.

    Only the rolling year is filtered out, because it overlaps two fiscal years. Rows with a null label are kept.
    """
    sheet_df = read_sheet(sheet_rows, "knife_offence", _OFFENCES.values())
    fiscal_years_df = sheet_df.filter(
        F.isnull("label") | ~contains_any("label", ["Year ending"])
    )
    return fiscal_years_df.select(
        "release_id", "row_no", ending_year("label").alias("year"), *counts(_OFFENCES)
    )


def knife_by_force(sheet_rows: DataFrame) -> DataFrame:
    """Return offences per sheet row and year, excluding totals identifiable by their label.

    A region that shares a force's name cannot be identified by label, so all rows with the same name
    get the minimum value for that release and year.
    """
    years = range(2009, 2018)
    sheet_df = read_sheet(
        sheet_rows,
        "knife_force",
        [f"Number{index or ''}" for index in range(len(years))],
    )
    is_total = is_one_of("label", ["Wales"]) | contains_any(
        "label", ["Region", "England"]
    )
    detail_df = sheet_df.filter(~is_total).withColumn("name_key", match_key("label"))
    yearly_df = unpivot_years(detail_df, years, "figure", keep_nulls=False)

    join_keys = ["release_id", "year", "name_key"]
    min_offences_df = yearly_df.groupBy(*join_keys).agg(
        to_count(F.min("figure")).alias("offences")
    )
    return salted_join(yearly_df, min_offences_df, join_keys).select(
        "release_id", "row_no", "year", F.rtrim("label").alias("area"), "offences"
    )
