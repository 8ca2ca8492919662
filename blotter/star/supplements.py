"""Supplementary tables that reference the yearly force dimension at a finer grain than year and force."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import match_key
from blotter.operators.joins import lookup_join
from blotter.sources.sheets import drop_lineage_columns

_CITY_OF_LONDON_LICENSING_NAME = "London, City of"


def supp_seizures(by_drug: DataFrame, yearly_force: DataFrame) -> DataFrame:
    """Return seizures per force and drug."""
    return _add_yearly_force_key(drop_lineage_columns(by_drug), yearly_force)


def supp_certs_by_age(
    holders: DataFrame, geo: DataFrame, yearly_force: DataFrame
) -> DataFrame:
    """Return certificate holders per year, force, weapon and age band, such as '18-34' or '65+'."""
    rows = _unpivot_holders(
        holders,
        geo,
        "age_range",
        lambda band: band.replace("_plus", "+").replace("_", "-"),
    )
    return _add_yearly_force_key(rows, yearly_force)


def supp_certs_by_gender(
    holders: DataFrame, geo: DataFrame, yearly_force: DataFrame
) -> DataFrame:
    """Return certificate holders per year, force, weapon and gender."""
    return _add_yearly_force_key(
        _unpivot_holders(holders, geo, "gender", str.title), yearly_force
    )


def _unpivot_holders(
    holders: DataFrame,
    geo: DataFrame,
    group_column: str,
    format_label: Callable[[str], str],
) -> DataFrame:
    """Unpivot the `<weapon>_<group>` columns for the forces in `geo`, joining on their names in the licensing data."""
    force_name = F.col("force_name")
    licensing_name = F.when(
        force_name.contains("City"), _CITY_OF_LONDON_LICENSING_NAME
    ).otherwise(force_name)
    forces = geo.select("force_code", licensing_name.alias("force_name")).distinct()
    matched = lookup_join(
        holders.withColumn("name_key", match_key(force_name)).drop("force_name"),
        forces.withColumn("name_key", match_key(force_name)),
        ["name_key"],
        "inner",
    )

    stack_args = []
    for column in holders.columns:
        weapon, _, group = column.partition("_")
        if weapon in ("firearm", "shotgun"):
            stack_args += [F.lit(weapon.title()), F.lit(format_label(group)), column]
    counts = F.stack(F.lit(len(stack_args) // 3), *stack_args).alias(
        "weapon_type", group_column, "certificates"
    )
    return matched.select("year", "force_code", "force_name", counts)


def _add_yearly_force_key(rows: DataFrame, yearly_force: DataFrame) -> DataFrame:
    lookup = yearly_force.selectExpr("year", "force_code", "id AS yearly_force_id")
    return lookup_join(rows, lookup, ["year", "force_code"]).withColumn(
        "linked", F.isnotnull("yearly_force_id")
    )
