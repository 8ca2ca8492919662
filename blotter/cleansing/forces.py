"""Lookups for official police force names and the aliases used in the source statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import literal_match_key, match_key
from blotter.operators.joins import lookup_join

BY_CODE = "code"

# Alias to official force name, for each group of source sheets.
KNIFE_ALIASES = {"Northumberland": "Northumbria"}
FIREARM_OFFENCE_ALIASES = {"City  of London": "City of London"}
LICENSING_ALIASES = {"London, City of": "City of London"}
ALL_ALIASES = KNIFE_ALIASES | FIREARM_OFFENCE_ALIASES | LICENSING_ALIASES


def official_forces(force_shapes: DataFrame) -> DataFrame:
    """Return the code and name of every force, including those whose geometry cannot be parsed."""
    return force_shapes.selectExpr("pfa16cd AS force_code", "pfa16nm AS force_name")


def with_force(df: DataFrame, name_column: Column, forces: DataFrame) -> DataFrame:
    """Add the force code and official name by a case-insensitive join on `name_column`, dropping unmatched rows."""
    keyed_df = df.withColumn("_name", F.lower(name_column))
    return lookup_join(
        keyed_df, forces.withColumn("_name", F.lower("force_name")), ["_name"], "inner"
    ).drop("_name")


def build_force_name_lookup(
    forces: DataFrame, aliases_by_scheme: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Build a lookup with one row per force, naming scheme (`naming`) and join key (`spelling`).

    Each scheme in `aliases_by_scheme` matches its aliases as well as the official name. The `BY_CODE`
    scheme is always included. Enumerating the name variants lets any table use an equi-join.
    """
    official_key = F.col("own_spelling")
    stack_args = [F.lit(BY_CODE), F.col("force_code")]
    for scheme, aliases in aliases_by_scheme.items():
        stack_args += [F.lit(scheme), official_key]
        for alias, name in aliases.items():
            stack_args += [
                F.lit(scheme),
                F.when(
                    official_key == literal_match_key(name), literal_match_key(alias)
                ),
            ]
    join_keys = F.stack(F.lit(len(stack_args) // 2), *stack_args).alias(
        "naming", "spelling"
    )
    lookup_df = forces.withColumn("own_spelling", match_key("force_name")).select(
        *forces.columns, join_keys
    )
    return lookup_df.dropna(subset="spelling")


def force_name_join_keys(column: str, scheme: str) -> list[Column]:
    """Return the `naming` and `spelling` keys for joining a force column to `build_force_name_lookup`."""
    join_key = F.col(column) if scheme == BY_CODE else match_key(column)
    return [F.lit(scheme).alias("naming"), join_key.alias("spelling")]
