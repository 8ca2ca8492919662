"""Repair, cast and geotag the three incident feeds.

The cleaning steps are row-level transformations, so they accept both streaming and batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import is_number, to_flag, to_number
from blotter.functions.periods import to_minute, parse_year_month
from blotter.functions.text import is_one_of, recode
from blotter.geo.grid import BoundaryIndex, geotag
from blotter.operators.columns import repair_shifted_columns
from blotter.operators.dispositions import disposition
from blotter.operators.joins import salted_join

# Crime types excluded from the warehouse because they have little relevance to drugs, weapons or gangs.
EXCLUDED_CRIME_TYPES = (
    "Anti-social behaviour",
    "Bicycle theft",
    "Burglary",
    "Criminal damage and arson",
    "Other crime",
    "Other theft",
    "Public order",
    "Shoplifting",
    "Vehicle crime",
)
# The feed's open-ended age ranges, normalised to the format of the other ranges.
AGE_RANGES = {"0-10": ["under 10"], "34+": ["over 34"]}
# Objects of search, grouped so that they can be compared with crime types.
SEARCH_OBJECTS = {
    "Theft": ["Article for use in theft", "Stolen goods"],
    "Drugs": ["Controlled drugs", "Psychoactive substances"],
    "Weapons": [
        "Crossbows",
        "Offensive weapons",
        "Anything to threaten or harm anyone",
        "Firearms",
    ],
    "Criminal damage": ["Articles for use in criminal damage"],
}


def clean_street(street_crimes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Filter to in-scope crimes with a numeric longitude and cast them, passing through the raw columns in `carry`.

    Shifted rows are repaired before filtering, because their crime type is in the wrong column.
    """
    repaired_df = repair_shifted_columns(
        street_crimes,
        _is_shifted(),
        ["lsoa_code", "lsoa_name", "crime_type", "last_outcome", "context_note"],
    )
    in_scope_df = repaired_df.filter(
        ~is_one_of("crime_type", EXCLUDED_CRIME_TYPES) & is_number("longitude")
    )
    typed_df = in_scope_df.withColumns(
        {
            "longitude": F.col("longitude").try_cast("double"),
            "latitude": to_number("latitude"),
        }
    )
    return typed_df.select(
        *_crime_columns("crime_month"), "crime_type", "last_outcome", *carry
    )


def clean_searches(stop_searches: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast and recode all stop and search records. Ethnicity is dropped so that no analysis can use it."""
    return stop_searches.withColumns(_parse_coordinates()).select(
        "longitude",
        "latitude",
        "search_type",
        to_minute("search_time").alias("searched_at"),
        to_flag("in_operation").alias("in_operation"),
        "gender",
        recode("age_range", AGE_RANGES).alias("age_range"),
        "legislation",
        recode("object_of_search", SEARCH_OBJECTS).alias("object_of_search"),
        "outcome",
        *carry,
    )


def repair_outcomes(crime_outcomes: DataFrame) -> DataFrame:
    """Repair shifted columns in staged outcomes, leaving the values as strings."""
    return repair_shifted_columns(
        crime_outcomes, _is_shifted(), ["lsoa_code", "lsoa_name", "outcome_type"]
    )


def clean_outcomes(crime_outcomes: DataFrame, street: DataFrame) -> DataFrame:
    """Repair and cast outcomes that match a clean street crime. Duplicate crime IDs cause no join fan-out."""
    crime_ids_df = street.select("crime_id").dropna().distinct()
    matched_df = salted_join(
        crime_outcomes.dropna(subset="crime_id"),
        crime_ids_df,
        ["crime_id"],
        "left_semi",
    )
    typed_df = repair_outcomes(matched_df).withColumns(_parse_coordinates())
    return typed_df.select(*_crime_columns("outcome_month"), "outcome_type")


def located_street(
    street: DataFrame, forces: BoundaryIndex, carry: Sequence[str] = ()
) -> DataFrame:
    """Assign each crime to the force whose boundary contains it, tagging unmatched rows with a rejection reason.

    The reporting force cannot be used: its name matches no other table, and the crime may be outside its area.
    """
    return forces.locate(street, "left").select(
        "force_code",
        "force_name",
        "lsoa_code",
        "lsoa_name",
        "year",
        "month",
        "crime_type",
        "last_outcome",
        "longitude",
        "latitude",
        *carry,
        disposition(
            no_point=_is_missing_coordinates(), no_force=F.isnull("force_code")
        ),
    )


def located_searches(
    searches: DataFrame,
    forces: BoundaryIndex,
    lsoas: BoundaryIndex,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Geotag each search with its force and LSOA. Rows missing either are tagged with a single rejection reason."""
    is_missing_lsoa = F.isnull("lsoa_code")
    return geotag(searches, forces, lsoas).select(
        "force_code",
        "force_name",
        "lsoa_code",
        "lsoa_name",
        "searched_at",
        "search_type",
        "object_of_search",
        "in_operation",
        "gender",
        "age_range",
        "legislation",
        "outcome",
        *carry,
        *[
            F.when(is_missing_lsoa, F.col(axis)).alias(f"rejected_{axis}")
            for axis in ("longitude", "latitude")
        ],
        disposition(
            no_point=_is_missing_coordinates(),
            no_force=F.isnull("force_code"),
            no_lsoa=is_missing_lsoa,
        ),
    )


def _is_shifted() -> Column:
    """Detect rows where a quoted place name was split on its comma and overflowed into `lsoa_code`."""
    return F.col("lsoa_code").endswith('"')


def _is_missing_coordinates() -> Column:
    return F.isnull("longitude") | F.isnull("latitude")


def _parse_coordinates() -> dict[str, Column]:
    return {axis: to_number(axis) for axis in ("longitude", "latitude")}


def _crime_columns(month_column: str) -> list[Column | str]:
    year, month = parse_year_month(month_column)
    return [
        "crime_id",
        year.alias("year"),
        month.alias("month"),
        F.col("falls_within").alias("area"),
        "longitude",
        "latitude",
        "lsoa_code",
        "lsoa_name",
    ]
