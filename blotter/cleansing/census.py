"""Deprivation ranks and population estimates for LSOAs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.numbers import finite_or_null
from blotter.sources.raw import ENGLISH_INDICES, WELSH_INDICES

ENGLISH_RANKS = tuple(f"{index}_rank" for index in ENGLISH_INDICES)

_LSOA_CODE_LENGTH = 9
_YEAR_WITHOUT_HEADCOUNT = 2011


def deprivation_ranks_england(england_deprivation: DataFrame) -> DataFrame:
    """Return the sixteen deprivation ranks for each English LSOA. Rank 1 is the most deprived."""
    return england_deprivation.select(
        "lsoa_code",
        "lsoa_name",
        *[finite_or_null(rank).alias(rank) for rank in ENGLISH_RANKS],
    )


def deprivation_ranks_wales(wales_deprivation: DataFrame) -> DataFrame:
    """Return the nine deprivation ranks for each Welsh LSOA.

    Column names follow the England table, but the two countries are ranked independently.
    """
    ranks = [
        finite_or_null(column).alias(f"{index}_rank")
        for index, column in WELSH_INDICES.items()
    ]
    return wales_deprivation.filter("f1 IS NOT NULL").select(
        extract_welsh_lsoa_code().alias("lsoa_code"), *ranks
    )


def extract_welsh_lsoa_code() -> Column:
    """Extract the LSOA code from the Welsh sheet, which stores the code and name in one padded cell."""
    return F.substring(F.trim("f1"), 1, _LSOA_CODE_LENGTH)


def lsoa_population(population_sheets: DataFrame) -> DataFrame:
    """Return the mid-year population for each sheet row.

    The 2011 sheet has no population count, so it is derived from density and area.
    """
    derived_population = finite_or_null("people_per_sq_km") * finite_or_null(
        "area_sq_km"
    )
    lacks_headcount = F.col("sheet_year") == _YEAR_WITHOUT_HEADCOUNT
    return population_sheets.select(
        F.col("sheet_year").alias("year"),
        F.col("area_code").alias("lsoa_code"),
        F.col("area_name").alias("lsoa_name"),
        F.when(lacks_headcount, derived_population)
        .otherwise(finite_or_null("mid_year_population"))
        .alias("population"),
    )
