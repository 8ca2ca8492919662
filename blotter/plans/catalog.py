"""Catalog of derived warehouse tables, with their build functions, inputs and storage settings.

An input names another entry, a raw table, or one of the build parameters `spark` and `as_of`.
Clean tables keep every release of the statistics. The star schema reads only the latest, as `latest:<name>`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from blotter.cleansing import (
    census,
    classify,
    drugs,
    firearms,
    forces,
    hierarchy,
    incidents,
    knives,
    licensing,
    tasers,
)
from blotter.geo import shapes
from blotter.geo.grid import BoundaryIndex, tiled_cells
from blotter.geo.validity import make_valid
from blotter.sources.raw import RAW_COLUMNS
from blotter.sources.sheets import divided_by_sheet, latest_release
from blotter.star import dimensions, fact, supplements, yearly

CLEAN = "clean"
MART = "mart"
LATEST = "latest:"


@dataclass(frozen=True)
class Table:
    """A catalog entry. Entries without a zone are helpers and are never published.

    A one-off query materializes only the requested tables and those marked `always_stored`,
    which are read repeatedly or hold generated ids. It also materializes a table marked
    `is_costly` if that table has more than one consumer.
    """

    make: Callable[..., Any]
    inputs: Sequence[str]
    zone: str | None = None
    always_stored: bool = False
    is_costly: bool = False
    partition_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    id_column: str | None = None
    natural_key: Sequence[str] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


def _helper_table(build_fn: Callable[..., Any], *inputs: str) -> Table:
    return Table(build_fn, inputs)


def _intermediate_table(build_fn: Callable[..., Any], *inputs: str) -> Table:
    return Table(build_fn, inputs, always_stored=True)


def _clean_table(
    build_fn: Callable[..., Any], *inputs: str, always_stored: bool = False
) -> Table:
    return Table(build_fn, inputs, CLEAN, always_stored)


def _crime_table(
    build_fn: Callable[..., Any], *inputs: str, is_costly: bool = False
) -> Table:
    return Table(build_fn, inputs, CLEAN, is_costly=is_costly, partition_by=["year"])


def _search_table(build_fn: Callable[..., Any], *inputs: str) -> Table:
    return Table(
        build_fn,
        inputs,
        CLEAN,
        partition_by=["year"],
        derived={"year": "year(searched_at)"},
    )


def _dimension_table(
    build_fn: Callable[..., Any], *inputs: str, key: Sequence[str]
) -> Table:
    return Table(
        build_fn, inputs, MART, always_stored=True, id_column="id", natural_key=key
    )


def _supplement_table(build_fn: Callable[..., Any], *inputs: str) -> Table:
    return Table(
        build_fn, inputs, MART, foreign_keys={"yearly_force_id": "dim_yearly_force"}
    )


CATALOG = {
    # Boundaries
    "force_boundaries": _clean_table(
        shapes.force_boundaries, "force_shapes", always_stored=True
    ),
    "lsoa_boundaries": _clean_table(
        shapes.lsoa_boundaries, "lsoa_shapes", always_stored=True
    ),
    "force_cells": _clean_table(
        partial(tiled_cells, layer="force"), "force_boundaries"
    ),
    "lsoa_cells": _clean_table(partial(tiled_cells, layer="lsoa"), "lsoa_boundaries"),
    "force_index": _helper_table(
        partial(BoundaryIndex.of_cells, layer="force"), "force_cells"
    ),
    "lsoa_index": _helper_table(
        partial(BoundaryIndex.of_cells, layer="lsoa"), "lsoa_cells"
    ),
    "valid_forces": _intermediate_table(
        partial(make_valid, key=["force_code"]), "force_boundaries"
    ),
    "valid_lsoas": _intermediate_table(
        partial(make_valid, key=["lsoa_code"]), "lsoa_boundaries"
    ),
    "forces": _helper_table(forces.official_forces, "force_shapes"),
    "regions": _intermediate_table(hierarchy.policed_regions, "area_lookup"),
    # Incidents
    "clean_street": _crime_table(incidents.clean_street, "street_crimes"),
    "clean_searches": _search_table(incidents.clean_searches, "stop_searches"),
    "clean_outcomes": _clean_table(
        incidents.clean_outcomes, "crime_outcomes", "clean_street"
    ),
    "located_street": _crime_table(
        incidents.located_street, "clean_street", "force_index", is_costly=True
    ),
    "located_searches": _search_table(
        incidents.located_searches, "clean_searches", "force_index", "lsoa_index"
    ),
    "classify_incidents": _clean_table(
        classify.classify_incidents, "located_street", "located_searches", "crosswalks"
    ),
    "incident_tally": _intermediate_table(fact.tally_incidents, "classify_incidents"),
    "listed_lsoas": _intermediate_table(
        hierarchy.listed_lsoas, "area_lookup", "latest:firearm_dealers"
    ),
    "reporting_forces": _intermediate_table(
        hierarchy.reporting_forces, "latest:drug_seizures"
    ),
    "force_votes": _clean_table(hierarchy.force_votes, "located_street"),
    "search_variants": _clean_table(dimensions.search_variants, "located_searches"),
    "area_hierarchy": _clean_table(
        hierarchy.area_hierarchy, "listed_lsoas", "reporting_forces", "force_votes"
    ),
    # Statistics
    "release": _helper_table(latest_release, "sheet_rows"),
    "divided_sheets": _helper_table(divided_by_sheet, "sheet_rows"),
    "firearm_certificates": _clean_table(licensing.firearm_certificates, "sheet_rows"),
    "shotgun_certificates": _clean_table(licensing.shotgun_certificates, "sheet_rows"),
    "firearm_dealers": _clean_table(licensing.firearm_dealers, "sheet_rows"),
    "certificate_holders": _clean_table(licensing.certificate_holders, "sheet_rows"),
    "holders_by_gender": _clean_table(
        licensing.holders_by_gender, "certificate_holders"
    ),
    "holders_by_age": _clean_table(licensing.holders_by_age, "certificate_holders"),
    "firearm_by_injury": _clean_table(firearms.firearm_by_injury, "sheet_rows"),
    "firearm_by_location": _clean_table(firearms.firearm_by_location, "sheet_rows"),
    "firearm_by_offence": _clean_table(firearms.firearm_by_offence, "sheet_rows"),
    "firearm_by_force": _clean_table(firearms.firearm_by_force, "sheet_rows"),
    "knife_by_quarter": _clean_table(knives.knife_by_quarter, "sheet_rows"),
    "knife_by_age": _clean_table(knives.knife_by_age, "knife_by_quarter"),
    "knife_by_disposal": _clean_table(knives.knife_by_disposal, "knife_by_quarter"),
    "knife_by_offence": _clean_table(knives.knife_by_offence, "sheet_rows"),
    "knife_by_force": _clean_table(knives.knife_by_force, "sheet_rows"),
    "taser_use": _clean_table(tasers.taser_use, "sheet_rows", "forces"),
    "drug_deaths": _clean_table(drugs.drug_deaths, "sheet_rows"),
    "drug_seizures": _clean_table(drugs.drug_seizures, "sheet_rows", "forces"),
    "seizures_by_drug": _clean_table(drugs.seizures_by_drug, "sheet_rows", "forces"),
    "drug_admissions": _clean_table(drugs.drug_admissions, "sheet_rows", "regions"),
    "drug_admissions_wide": _clean_table(
        drugs.drug_admissions_wide, "sheet_rows", "regions"
    ),
    "drug_survey": _clean_table(drugs.drug_survey, "sheet_rows", "regions"),
    "drug_survey_wide": _clean_table(drugs.drug_survey_wide, "drug_survey"),
    "deprivation_ranks_england": _clean_table(
        census.deprivation_ranks_england, "england_deprivation"
    ),
    "deprivation_ranks_wales": _clean_table(
        census.deprivation_ranks_wales, "wales_deprivation"
    ),
    "lsoa_population": _clean_table(census.lsoa_population, "population_sheets"),
    # Star schema
    "shared_ranks": _intermediate_table(
        dimensions.shared_ranks, "deprivation_ranks_england", "deprivation_ranks_wales"
    ),
    "force_figures": _intermediate_table(
        yearly.force_figures,
        "latest:drug_seizures",
        "latest:taser_use",
        "latest:knife_by_force",
        "latest:firearm_by_force",
        "latest:firearm_certificates",
        "latest:shotgun_certificates",
        "latest:firearm_dealers",
    ),
    "region_figures": _intermediate_table(
        yearly.region_figures,
        "latest:drug_survey_wide",
        "latest:drug_deaths",
        "latest:drug_admissions_wide",
    ),
    "dim_geo": _dimension_table(
        dimensions.dim_geo,
        "area_hierarchy",
        "lsoa_boundaries",
        "force_boundaries",
        "shared_ranks",
        key=["lsoa_code"],
    ),
    "dim_population": _dimension_table(
        dimensions.dim_population, "lsoa_population", key=["year", "lsoa_code"]
    ),
    "dim_date": _dimension_table(
        dimensions.dim_date, "spark", "as_of", key=["year", "month"]
    ),
    "dim_yearly_force": _dimension_table(
        yearly.dim_yearly_force,
        "dim_geo",
        "force_figures",
        "as_of",
        key=["year", "force_code"],
    ),
    "dim_yearly_region": _dimension_table(
        yearly.dim_yearly_region,
        "dim_geo",
        "region_figures",
        "as_of",
        key=["year", "region_code"],
    ),
    "dim_yearly_national": _dimension_table(
        yearly.dim_yearly_national,
        "latest:firearm_by_offence",
        "latest:firearm_by_injury",
        "latest:firearm_by_location",
        "latest:knife_by_offence",
        "latest:knife_by_quarter",
        "as_of",
        key=["year"],
    ),
    "dim_search_details": _dimension_table(
        dimensions.dim_search_details,
        "search_variants",
        key=classify.SEARCH_DETAIL_COLUMNS,
    ),
    "dim_crime_outcome": _dimension_table(
        dimensions.dim_crime_outcome, "spark", key=["crime_class", "outcome_flag"]
    ),
    "supp_seizures": _supplement_table(
        supplements.supp_seizures, "latest:seizures_by_drug", "dim_yearly_force"
    ),
    "supp_certs_by_age": _supplement_table(
        supplements.supp_certs_by_age,
        "latest:holders_by_age",
        "dim_geo",
        "dim_yearly_force",
    ),
    "supp_certs_by_gender": _supplement_table(
        supplements.supp_certs_by_gender,
        "latest:holders_by_gender",
        "dim_geo",
        "dim_yearly_force",
    ),
    "fact_incident": Table(
        fact.fact_incident,
        ("classify_incidents", *fact.DIMENSION_JOINS),
        MART,
        partition_by=["year"],
        id_column="fact_id",
        foreign_keys={
            join_spec.key: dimension
            for dimension, join_spec in fact.DIMENSION_JOINS.items()
        },
    ),
}

# Narrower copies of two clean tables, one for each breakdown in the source sheet.
BREAKDOWNS = {
    "certificate_holders": ("holders_by_gender", "holders_by_age"),
    "knife_by_quarter": ("knife_by_age", "knife_by_disposal"),
}
BREAKDOWN_TABLES = tuple(name for names in BREAKDOWNS.values() for name in names)
# The only incident aggregates the dimensions need. Stored with the star schema so refreshes need not recompute them.
COUNT_TABLES = ("force_votes", "search_variants")
# Also stored with the star schema, so refreshes need not tile the boundaries into grid cells again.
CELL_TABLES = ("force_cells", "lsoa_cells")
# Classified incidents are excluded: they change with the crosswalks, and only the fact table needs them.
CLEAN_TABLES = tuple(
    name
    for name, table in CATALOG.items()
    if table.zone == CLEAN
    and name
    not in (*BREAKDOWN_TABLES, *COUNT_TABLES, *CELL_TABLES, "classify_incidents")
)
MART_TABLES = tuple(name for name, table in CATALOG.items() if table.zone == MART)


def get_upstream_tables(*names: str) -> set[str]:
    """Return the given entries and their transitive dependencies."""
    base_names = {name.removeprefix(LATEST) for name in names}
    return base_names.union(
        *[
            get_upstream_tables(*CATALOG[name].inputs)
            for name in base_names
            if name in CATALOG
        ]
    )


def get_tables_to_materialize(*names: str) -> set[str]:
    """Return the expensive entries that building the given ones and their dependencies would compute more than once."""
    read_counts = Counter(
        source
        for name in get_upstream_tables(*names) & CATALOG.keys()
        for source in CATALOG[name].inputs
    )
    return {
        name
        for name, table in CATALOG.items()
        if table.is_costly and read_counts[name] + (name in names) > 1
    }


def get_raw_inputs(*names: str) -> list[str]:
    """Return the raw tables that the given entries depend on."""
    return sorted(get_upstream_tables(*names) & RAW_COLUMNS.keys())
