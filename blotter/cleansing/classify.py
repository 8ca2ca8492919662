"""Mapping of crimes and searches to shared classes using manually maintained crosswalks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import match_key
from blotter.operators.dispositions import disposition
from blotter.operators.joins import coalesce_if_small, lookup_join
from blotter.operators.reshape import union_by_name

# Crime classes shared by street crimes and searches.
DRUGS = "Drugs"
WEAPONS = "Weapons"
VIOLENCE = "Violence & sexual crime"
THEFT = "Theft & robbery"
DISORDER = "Criminal damage or disorder"
CRIME_CLASSES = (DRUGS, WEAPONS, VIOLENCE, THEFT, DISORDER)

SEARCH_DETAIL_COLUMNS = ("search_type", "gender", "age_range", "legislation")

# Input column for each crosswalk, by incident source.
LABEL_COLUMNS = {
    "street": {"crime": "crime_type", "outcome": "last_outcome"},
    "search": {"crime": "object_of_search", "outcome": "outcome"},
}


def label_key(label: Column | str) -> Column:
    """Normalise a source label into a crosswalk join key. Crosswalks use the string "NULL" for missing labels."""
    return F.coalesce(match_key(label), F.lit("null"))


def label_keys(source: str) -> dict[str, Column]:
    """Return a source's `crime_label` and `outcome_label` join keys for the crime and outcome maps."""
    return {
        f"{name}_label": label_key(column)
        for name, column in LABEL_COLUMNS[source].items()
    }


def build_crime_map(crosswalks: DataFrame) -> DataFrame:
    """Return distinct (`crime_label`, `crime_class`) pairs. The target string "NULL" becomes a null class."""
    valid_mappings = crosswalks.filter(
        "map_name = 'crime' AND og IS NOT NULL AND mapped_to IS NOT NULL"
    )
    target = F.nullif("mapped_to", F.lit("NULL"))
    return valid_mappings.select(
        match_key("og").alias("crime_label"), target.alias("crime_class")
    ).distinct()


def build_outcome_map(crosswalks: DataFrame) -> DataFrame:
    """Return distinct (`outcome_label`, `outcome_flag`) pairs. The flag is true if action was taken."""
    valid_mappings = crosswalks.filter(
        "map_name = 'outcome' AND og IS NOT NULL AND mapped_to IN ('0', '1')"
    )
    target = F.col("mapped_to") == "1"
    return valid_mappings.select(
        match_key("og").alias("outcome_label"), target.alias("outcome_flag")
    ).distinct()


def with_crime_class(crimes: DataFrame, crosswalks: DataFrame) -> DataFrame:
    """Add `crime_class` by looking up `crime_type`, regardless of outcome.

    Each input row yields one row per matching class. Unmapped rows are dropped.
    """
    labelled = crimes.withColumn("crime_label", label_key("crime_type"))
    return lookup_join(
        labelled, build_crime_map(crosswalks), ["crime_label"], "inner"
    ).drop("crime_label")


def classify_incidents(
    street: DataFrame,
    searches: DataFrame,
    crosswalks: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Union located crimes and searches, and add the crime class and outcome flag.

    Search detail columns are preserved. Incidents with an unmapped label are marked as rejected.
    """
    dated_searches = searches.withColumns(
        {"year": F.year("searched_at"), "month": F.month("searched_at")}
    )
    source_dfs = [
        _select_incident_columns(street, "street", carry),
        _select_incident_columns(
            dated_searches, "search", [*SEARCH_DETAIL_COLUMNS, *carry]
        ),
    ]
    return _classify(union_by_name(source_dfs), crosswalks)


def classify_street(
    street: DataFrame, crosswalks: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Classify street crimes only, using the same rules as `classify_incidents`."""
    return _classify(_select_incident_columns(street, "street", carry), crosswalks)


def _select_incident_columns(
    located: DataFrame, source: str, carry: Sequence[str] = ()
) -> DataFrame:
    labels = [label.alias(name) for name, label in label_keys(source).items()]
    return located.select(
        F.lit(source).alias("source"),
        "year",
        "month",
        "force_code",
        "lsoa_code",
        *labels,
        *carry,
    )


def _classify(incidents: DataFrame, crosswalks: DataFrame) -> DataFrame:
    mappings = coalesce_if_small(crosswalks)
    crime_map = build_crime_map(mappings).withColumn("has_class", F.lit(True))
    classified = lookup_join(incidents, crime_map, ["crime_label"], part_of=crosswalks)
    with_outcomes = lookup_join(
        classified, build_outcome_map(mappings), ["outcome_label"], part_of=crosswalks
    )
    is_crime_unmapped = F.isnull("has_class")
    is_outcome_unmapped = F.isnull("outcome_flag")
    return with_outcomes.select(
        "*",
        F.when(is_crime_unmapped, F.col("crime_label")).alias("rejected_crime_label"),
        F.when(is_outcome_unmapped, F.col("outcome_label")).alias(
            "rejected_outcome_label"
        ),
        disposition(
            unmapped_crime=is_crime_unmapped, unmapped_outcome=is_outcome_unmapped
        ),
    ).drop("crime_label", "outcome_label", "has_class")
