"""The incident fact table: one row per crime or search, with keys but no measures."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.cleansing.classify import SEARCH_DETAIL_COLUMNS
from blotter.operators.joins import lookup_join
from blotter.operators.keys import with_id
from blotter.star.dimensions import search_detail_keys


@dataclass(frozen=True)
class DimensionJoin:
    """Join spec for a dimension: `key` is the fact's foreign key column, and `on` lists the natural key columns."""

    key: str
    on: Sequence[str]
    null_safe: bool = False


# Listed in join order. Geography comes first because force and region are derived from the incident's LSOA.
DIMENSION_JOINS = {
    "dim_geo": DimensionJoin("geo_id", ["lsoa_code"]),
    "dim_date": DimensionJoin("date_id", ["year", "month"]),
    "dim_crime_outcome": DimensionJoin(
        "crime_outcome_id", ["crime_class", "outcome_flag"], null_safe=True
    ),
    "dim_search_details": DimensionJoin(
        "search_details_id",
        [f"{detail}_key" for detail in SEARCH_DETAIL_COLUMNS],
        null_safe=True,
    ),
    "dim_yearly_force": DimensionJoin("yearly_force_id", ["year", "force_code"]),
    "dim_yearly_region": DimensionJoin("yearly_region_id", ["year", "region_code"]),
    "dim_yearly_national": DimensionJoin("yearly_national_id", ["year"]),
    "dim_population": DimensionJoin("population_id", ["year", "lsoa_code"]),
}


def fact_incident(incidents: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Build the fact table from classified incidents and the stored dimensions, given in `DIMENSION_JOINS` order."""
    joined = add_dimension_keys(
        incidents, dict(zip(DIMENSION_JOINS, dimensions, strict=True))
    )
    return with_id(
        joined.select(
            "source", "year", *[spec.key for spec in DIMENSION_JOINS.values()]
        ),
        "fact_id",
    )


def add_dimension_keys(
    incidents: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a foreign key for each of the given dimensions. Unmatched rows are kept with a null key."""
    rows = base_rows = incidents.drop("force_code")
    if "dim_search_details" in dimensions:
        rows = base_rows = base_rows.withColumns(search_detail_keys())
    for name, spec in DIMENSION_JOINS.items():
        if dimension := dimensions.get(name):
            key_source = base_rows if set(spec.on) <= set(base_rows.columns) else None
            lookup = _select_dimension_keys(name, dimension)
            rows = lookup_join(
                rows,
                lookup,
                spec.on,
                null_safe=spec.null_safe,
                keys_from=key_source,
                part_of=dimension,
            )
    return rows


def join_dimension(
    facts: DataFrame, name: str, dimension: DataFrame, *columns: str
) -> DataFrame:
    """Add `columns` from the dimension `name` by joining on its foreign key. A null key yields nulls."""
    return join_dimensions(facts, {name: dimension}, {name: columns})


def join_dimensions(
    facts: DataFrame,
    dimensions: Mapping[str, DataFrame],
    columns_by_dimension: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Join each dimension in `columns_by_dimension` on its foreign key, adding the requested columns."""
    rows = facts
    for name, columns in columns_by_dimension.items():
        key = DIMENSION_JOINS[name].key
        dimension = dimensions[name]
        rows = lookup_join(
            rows,
            dimension.selectExpr(f"id AS {key}", *columns),
            [key],
            keys_from=facts,
            part_of=dimension,
        )
    return rows


def denormalize_facts(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each fact's eight foreign keys with attributes from the referenced dimensions."""
    attributes = {
        "dim_date": ["month"],
        "dim_geo": ["lsoa_code"],
        "dim_crime_outcome": ["crime_class", "outcome_flag"],
        "dim_search_details": SEARCH_DETAIL_COLUMNS,
        "dim_yearly_force": ["force_code"],
        "dim_yearly_region": ["region_code"],
        "dim_yearly_national": ["year AS national_year"],
        "dim_population": ["population"],
    }
    return join_dimensions(facts, dimensions, attributes).drop(
        *[spec.key for spec in DIMENSION_JOINS.values()]
    )


def count_facts(facts: DataFrame, dimensions: Iterable[str]) -> DataFrame:
    """Count `incidents` by year and the foreign keys of the given dimensions."""
    return facts.groupBy(
        "year", *[DIMENSION_JOINS[name].key for name in dimensions]
    ).agg(F.count("*").alias("incidents"))


def tally_incidents(incidents: DataFrame) -> DataFrame:
    """Count `incidents` by year, LSOA, crime class and outcome flag.

    Adding dimension keys to the result gives the same totals as `count_facts` without building a fact table.
    """
    return incidents.groupBy("year", "lsoa_code", "crime_class", "outcome_flag").agg(
        F.count("*").alias("incidents")
    )


def _select_dimension_keys(name: str, dimension: DataFrame) -> DataFrame:
    if name == "dim_search_details":
        dimension = dimension.withColumns(search_detail_keys())
    downstream_keys = ["force_code", "region_code"] if name == "dim_geo" else []
    return dimension.selectExpr(
        *DIMENSION_JOINS[name].on,
        *downstream_keys,
        f"id AS {DIMENSION_JOINS[name].key}",
    )
