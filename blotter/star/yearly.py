"""Yearly dimensions of published statistics at force, region and national grain.

Each has a row for every year, even if there is no data, and expects inputs from a single release.
Fiscal years map to the calendar year in which they end.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleansing.forces import (
    BY_CODE,
    FIREARM_OFFENCE_ALIASES,
    KNIFE_ALIASES,
    LICENSING_ALIASES,
    force_name_join_keys,
    build_force_name_lookup,
)
from blotter.operators.keys import with_id
from blotter.operators.reshape import blank_row, combine_measures, cross_join_axes
from blotter.sources.sheets import drop_lineage_columns
from blotter.star.dimensions import calendar_years

# Force data starts in 2009 and national data ends in 2017. Only some years have all four quarters.
_FIRST_FORCE_YEAR = 2009
_LAST_NATIONAL_YEAR = 2017
_COMPLETE_QUARTERLY_YEARS = (2008, 2016)

_LICENSING_METRICS = (
    "new_granted",
    "renewal_granted",
    "new_refused",
    "renewal_refused",
    "revocations",
    "on_issue",
    "weapons",
)
_ALIASES_BY_SOURCE = {
    "knife": KNIFE_ALIASES,
    "firearm": FIREARM_OFFENCE_ALIASES,
    "licensing": LICENSING_ALIASES,
}


def force_years(as_of: date) -> range:
    """Return the years covered by the yearly force dimension."""
    return range(_FIRST_FORCE_YEAR, calendar_years(as_of).stop)


def force_figures(
    seizures: DataFrame,
    tasers: DataFrame,
    knives: DataFrame,
    firearm_offences: DataFrame,
    firearms: DataFrame,
    shotguns: DataFrame,
    dealers: DataFrame,
) -> DataFrame:
    """Combine one release's measures from seven tables, keyed by year and each source's force name or code."""

    def project(
        table: DataFrame, force_column: str, naming_scheme: str, *measures: str
    ) -> DataFrame:
        return table.select(
            "year",
            *force_name_join_keys(force_column, naming_scheme),
            *map(F.expr, measures),
        )

    sources = [
        project(seizures, "force_code", BY_CODE, "seizures"),
        project(tasers, "force_code", BY_CODE, "taser_incidents"),
        project(knives, "area", "knife", "offences AS knife_offences"),
        project(firearm_offences, "area", "firearm", "offences AS firearm_offences"),
        project(
            firearms,
            "force_name",
            "licensing",
            *[f"{name} AS firearm_{name}" for name in _LICENSING_METRICS],
        ),
        project(
            shotguns,
            "force_name",
            "licensing",
            *[f"{name} AS shotgun_{name}" for name in _LICENSING_METRICS],
        ),
        project(dealers, "force_name", "licensing", "dealers"),
    ]
    return combine_measures(sources, ["year", "naming", "spelling"])


def dim_yearly_force(geo: DataFrame, figures: DataFrame, as_of: date) -> DataFrame:
    """Return seizures, taser use, weapon offences and licensing per year and force.

    Firearm and shotgun measures are summed. If any term is null the total is null, to avoid undercounting.
    """

    def sum_across_weapons(*metrics: str) -> str:
        return " + ".join(
            f"{weapon}_{metric}"
            for weapon in ("firearm", "shotgun")
            for metric in metrics
        )

    key_columns = ["year", "force_code", "force_name"]
    name_lookup = build_force_name_lookup(
        geo.select("force_code", "force_name").distinct(), _ALIASES_BY_SOURCE
    )
    joined = cross_join_axes(name_lookup, year=force_years(as_of)).join(
        figures, ["year", "naming", "spelling"], "left"
    )
    yearly = combine_measures([joined], key_columns).selectExpr(
        *key_columns,
        "seizures",
        "taser_incidents",
        "knife_offences",
        "firearm_offences",
        f"{sum_across_weapons('new_granted', 'renewal_granted')} AS licences_granted",
        f"{sum_across_weapons('new_refused', 'renewal_refused', 'revocations')} AS licences_refused",
        f"{sum_across_weapons('on_issue')} AS certificates",
        f"{sum_across_weapons('weapons')} AS licensed_firearms",
        "dealers",
    )
    return with_id(yearly.orderBy("year", "force_name", "force_code"))


def region_figures(
    drug_use: DataFrame, deaths: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Combine one release's drug measures by year and region code."""
    sources = [
        drop_lineage_columns(table)
        for table in (drug_use, deaths.drop("region_name"), admissions)
    ]
    return combine_measures(sources, ["year", "region_code"])


def dim_yearly_region(geo: DataFrame, figures: DataFrame, as_of: date) -> DataFrame:
    """Return drug use, drug deaths and hospital admissions per year and region."""
    regions = (
        geo.dropna(subset="region_code")
        .groupBy("region_code")
        .agg(F.min("region_name").alias("region_name"))
    )
    return with_id(
        cross_join_axes(regions, year=calendar_years(as_of)).join(
            figures, ["year", "region_code"], "left"
        )
    )


def dim_yearly_national(
    gun_offences: DataFrame,
    gun_injuries: DataFrame,
    gun_places: DataFrame,
    knife_offences: DataFrame,
    knife_quarters: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return yearly firearm and knife measures for England and Wales, with column names prefixed by source."""
    quarters = drop_lineage_columns(knife_quarters).filter(
        F.col("year").between(*_COMPLETE_QUARTERLY_YEARS)
    )
    knife_cases = quarters.groupBy("year").agg(
        *[
            F.sum(name).alias(name)
            for name in quarters.columns
            if name not in ("year", "quarter")
        ]
    )
    tables_by_prefix = {
        "gun_offence": drop_lineage_columns(gun_offences),
        "gun_injury": drop_lineage_columns(gun_injuries),
        "gun_place": drop_lineage_columns(gun_places),
        "knife_offence": drop_lineage_columns(knife_offences),
        "knife_case": knife_cases,
    }
    sources = [
        table.toDF(
            *[name if name == "year" else f"{prefix}_{name}" for name in table.columns]
        )
        for prefix, table in tables_by_prefix.items()
    ]
    years = cross_join_axes(
        blank_row(gun_offences.sparkSession), year=calendar_years(as_of)
    )
    year_spine = years.filter(F.col("year") <= _LAST_NATIONAL_YEAR)
    return with_id(
        year_spine.join(combine_measures(sources, ["year"]), "year", "left").orderBy(
            "year"
        )
    )
