"""Drug statistics: deaths, police seizures, hospital admissions and self-reported use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.cleansing.forces import with_force
from blotter.functions.numbers import to_count
from blotter.functions.text import (
    RenameRule,
    ReplaceRule,
    canonical_name,
    contains_any,
    is_one_of,
    match_key,
    strip_footnote_marks,
)
from blotter.operators.joins import lookup_join, salted_join
from blotter.operators.reshape import pivot, unpivot
from blotter.operators.windows import forward_fill_heading, forward_fill
from blotter.sources.scratch import materialise
from blotter.sources.sheets import unpivot_years, read_sheet

_ENGLAND_CODE = "E92000001"

# Stripping footnote marks also removes punctuation from force names. These rules restore the official names.
_SEIZURE_NAME_RULES = (
    RenameRule("London", "City of London"),
    RenameRule("Dyfed", "Dyfed-Powys"),
    ReplaceRule("  ", " and "),
)
# Year to source header in the seizures sheet, including footnote suffixes.
_SEIZURE_HEADERS = {
    2007: "2006/07",
    2008: "2007/08",
    2009: "2008/09 1",
    2010: "2009/10",
    2011: "2010/11",
    2012: "2011/12 2",
    2013: "2012/13 3",
    2014: "2013/14 4",
    2015: "2014/15 5",
    2016: "2015/16 6",
    2017: "2016/17 7",
}
# Drug columns of the single-year snapshot, excluding class totals. The last has no header in the sheet.
_UNNAMED_DRUG_COLUMN = "F25"
_SEIZED_DRUGS = (
    "Cocaine",
    "Crack",
    "Ecstasy",
    "Heroin",
    "LSD",
    "Methadone 5",
    "Morphine",
    "Other Class A",
    "Cannabis 3",
    "Amphetamines",
    "Barbiturates 6",
    "Ketamine 8",
    "Mephedrone (non-injection)",
    "Other Class B",
    "Anabolic steroids",
    "Benzodiazepines 7",
    "GHB",
    "Temazepam",
    "Other Class C",
    _UNNAMED_DRUG_COLUMN,
)
_SNAPSHOT_YEAR = 2017

# The header suffix of each year's admission counts. Odd suffixes are rates.
_ADMISSION_SUFFIXES = {2017: "", 2016: "2", 2015: "4", 2014: "6"}
_GENDERS = ("Male", "Female")
_ADMISSION_CELLS = [
    (year, gender) for year in _ADMISSION_SUFFIXES for gender in _GENDERS
]
_ADMISSION_KEYS = ["release_id", "region_code"]
_CAUSES = ("mental", "poison")

# Keywords that identify heading rows in the drug use sheet, and the source heading for each pivoted column.
_HEADING_WORDS = (
    "Powder",
    "Ecstasy",
    "Hallucinogens",
    "Amphetamines",
    "Cannabis",
    "Class A",
    "Any Drug",
)
_USE_COLUMNS = {
    "any_drug_pct": "Any drug",
    "cannabis_pct": "Cannabis",
    "class_a_pct": "Any Class A drug",
    "cocaine_pct": "Powder cocaine",
    "ecstasy_pct": "Ecstasy",
    "amphetamine_pct": "Amphetamines",
    "hallucinogen_pct": "Hallucinogens",
}
_REGION_NAME_RULES = (RenameRule("Yorkshire", "Yorkshire and The Humber"),)


def drug_deaths(sheet_rows: DataFrame) -> DataFrame:
    """Return deaths per year and area since 2000, split into drug misuse and other poisoning.

    The year appears only in the first row of each block, which is often a total, so it is
    forward-filled before any rows are filtered out.
    """
    text_columns = {"region_code": "Area code", "region_name": "Area name"}
    sheet_df = read_sheet(
        sheet_rows, "deaths", ["Registration Year", "Deaths", "Deaths1"], text_columns
    )
    raw_year, total_deaths, misuse_deaths = (
        F.get("figures", index) for index in range(3)
    )
    typed_df = sheet_df.select(
        "release_id",
        "row_no",
        to_count(raw_year).alias("year"),
        *[F.trim(name).alias(name) for name in text_columns],
        misuse_deaths.alias("misuse_deaths"),
        (total_deaths - misuse_deaths).alias("poison_deaths"),
    )
    filled_df = forward_fill(typed_df, "year", ["release_id"], "row_no").filter(
        F.col("year").between(2000, 9999)
    )
    areas_df = filled_df.filter(
        F.isnotnull("region_name") & (F.col("region_code") != _ENGLAND_CODE)
    )
    return areas_df.withColumn("year", F.col("year").try_cast("int"))


def drug_seizures(sheet_rows: DataFrame, forces: DataFrame) -> DataFrame:
    """Return seizures per force and fiscal year, excluding regional and national totals."""
    seizures_df = _match_seizure_forces(
        read_sheet(sheet_rows, "seizures_year", _SEIZURE_HEADERS.values()), forces
    )
    yearly_df = unpivot_years(seizures_df, _SEIZURE_HEADERS, "seizures")
    return yearly_df.select(
        "release_id", "row_no", "year", "force_code", "force_name", "seizures"
    )


def seizures_by_drug(sheet_rows: DataFrame, forces: DataFrame) -> DataFrame:
    """Return seizures per force and drug for the only year with a breakdown by drug."""
    is_agency_or_note = contains_any("label", ["England", "British", "Border"]) | (
        F.length("label") >= 25
    )
    df = _match_seizure_forces(
        read_sheet(sheet_rows, "seizures_drug", _SEIZED_DRUGS), forces
    ).filter(~is_agency_or_note)
    drug_names = [
        (
            "Unknown"
            if header == _UNNAMED_DRUG_COLUMN
            else strip_footnote_marks(F.lit(header))
        )
        for header in _SEIZED_DRUGS
    ]
    return unpivot(df, "figures", drug_names, "drug", "seizures").select(
        "release_id",
        "row_no",
        F.lit(_SNAPSHOT_YEAR).alias("year"),
        "force_code",
        "force_name",
        "drug",
        "seizures",
    )


def drug_admissions(sheet_rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Return hospital admissions for drug-related mental disorders and poisoning, by year, region and gender.

    The two sheets are deduplicated, then joined many-to-many on release and region.
    """
    mental_df, poison_df = (
        _extract_admission_rows(sheet_rows, regions, cause) for cause in _CAUSES
    )
    years, genders = zip(*_ADMISSION_CELLS)
    admission_structs = F.arrays_zip(
        F.lit(list(years)).alias("year"),
        F.lit(list(genders)).alias("gender"),
        F.col("mental").alias("mental_admissions"),
        F.col("poison").alias("poison_admissions"),
    )
    joined_df = salted_join(materialise(mental_df), poison_df, _ADMISSION_KEYS, "inner")
    return joined_df.select(*_ADMISSION_KEYS, F.inline(admission_structs)).select(
        "release_id",
        "year",
        "region_code",
        "gender",
        "mental_admissions",
        "poison_admissions",
    )


def drug_admissions_wide(sheet_rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the sums of `drug_admissions`, with one column per cause and gender.

    The many-to-many join in `drug_admissions` repeats each value once per matching row of the other sheet.
    Multiplying each sum by that row count gives the same totals without the join fan-out.
    """

    def aggregate_admissions(cause: str) -> DataFrame:
        sums = F.array(
            *[F.sum(F.get(cause, index)) for index in range(len(_ADMISSION_CELLS))]
        ).alias(cause)
        admissions_df = _extract_admission_rows(sheet_rows, regions, cause)
        return admissions_df.groupBy(*_ADMISSION_KEYS).agg(
            sums, F.count("*").alias(f"{cause}_rows")
        )

    def build_year_struct(year: int) -> Column:
        field_exprs = [
            f"{cause}[{_ADMISSION_CELLS.index((year, gender))}] * {other_cause}_rows AS {cause}_{gender.lower()}"
            for cause, other_cause in (_CAUSES, _CAUSES[::-1])
            for gender in _GENDERS
        ]
        return F.expr(f"struct({year} AS year, region_code, {', '.join(field_exprs)})")

    mental_df, poison_df = map(aggregate_admissions, _CAUSES)
    year_structs = F.array(*map(build_year_struct, _ADMISSION_SUFFIXES))
    return mental_df.join(poison_df, _ADMISSION_KEYS).select(
        "release_id", F.inline(year_structs)
    )


def drug_survey(sheet_rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Return the percentage of adults who report using each drug, by fiscal year and region.

    Each drug name appears in a heading row above its regions, so the heading is forward-filled.
    """
    years = range(2002, 2019)
    headers = [f"{year - 1}/{year % 100:02d}" for year in years]
    df = read_sheet(sheet_rows, "survey", headers).withColumn(
        "label", strip_footnote_marks("label")
    )
    filled_df = forward_fill_heading(
        df,
        "label",
        contains_any("label", _HEADING_WORDS),
        "drug",
        ["release_id"],
        "row_no",
    )

    def build_region_key(column: str) -> Column:
        return match_key(canonical_name(column, _REGION_NAME_RULES)).alias("region_key")

    region_lookup_df = regions.select(
        build_region_key("region_name"), "region_code"
    ).distinct()
    matched_df = lookup_join(
        filled_df.select("*", build_region_key("label")),
        region_lookup_df,
        ["region_key"],
        "inner",
    )
    return unpivot_years(matched_df, years, "users_pct").select(
        "release_id", "row_no", "year", "region_code", "drug", "users_pct"
    )


def drug_survey_wide(drug_use: DataFrame) -> DataFrame:
    """Pivot `drug_survey` to one column for each of seven drug groups, averaging rows with duplicate keys."""
    return pivot(
        drug_use,
        ["release_id", "year", "region_code"],
        "drug",
        {"users_pct": _USE_COLUMNS},
        F.avg,
    )


def _match_seizure_forces(df: DataFrame, forces: DataFrame) -> DataFrame:
    cleaned_df = df.withColumn("label", strip_footnote_marks("label"))
    is_total = is_one_of("label", ["Wales"]) | contains_any(
        "label", ["Region", "Total"]
    )
    return with_force(
        cleaned_df.filter(~is_total),
        canonical_name("label", _SEIZURE_NAME_RULES),
        forces,
    )


def _extract_admission_rows(
    sheet_rows: DataFrame, regions: DataFrame, cause: str
) -> DataFrame:
    """Return one cause's distinct admission rows for known regions, with counts in a column named after the cause."""
    headers = [gender + _ADMISSION_SUFFIXES[year] for year, gender in _ADMISSION_CELLS]
    sheet_df = read_sheet(
        sheet_rows, f"admissions_{cause}", headers, {"region_code": "F1"}
    )
    matched_df = lookup_join(
        sheet_df, regions.select("region_code"), ["region_code"], "left_semi"
    )
    return matched_df.select(*_ADMISSION_KEYS, F.col("figures").alias(cause)).distinct()
