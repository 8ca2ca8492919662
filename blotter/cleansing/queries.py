"""One query per clean table. Each writes the table and its side output, then returns the persisted table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.cleansing.classify import SEARCH_DETAIL_COLUMNS
from blotter.operators.integrity import require_keys
from blotter.operators.keys import with_dense_id
from blotter.plans.build import derive_tables, materialize_table
from blotter.plans.catalog import BREAKDOWNS
from blotter.sources.scratch import create_scratch_zone


def clean_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise in-scope street crimes with columns repaired and cast."""
    return materialize_table(spark, data_dir, "clean_street")


def clean_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise stop and search records with columns cast and recoded, and ethnicity dropped."""
    return materialize_table(spark, data_dir, "clean_searches")


def clean_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the outcomes of clean street crimes with columns repaired and cast."""
    return materialize_table(spark, data_dir, "clean_outcomes")


def located_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise clean street crimes geotagged with the force whose boundary contains them."""
    return materialize_table(spark, data_dir, "located_street")


def located_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise clean searches geotagged with their force and LSOA."""
    return materialize_table(spark, data_dir, "located_searches")


def area_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the mapping of each LSOA to its region and the force with the largest share of its crimes."""
    return materialize_table(spark, data_dir, "area_hierarchy")


def classify_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the union of crimes and searches, with a shared class and outcome flag."""
    return materialize_table(spark, data_dir, "classify_incidents").drop(
        *SEARCH_DETAIL_COLUMNS
    )


def firearm_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise firearm certificate statistics by release, year and force."""
    return materialize_table(spark, data_dir, "firearm_certificates")


def shotgun_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise shotgun certificate statistics by release, year and force."""
    return materialize_table(spark, data_dir, "shotgun_certificates")


def firearm_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise firearm dealer statistics by release, year and force."""
    return materialize_table(spark, data_dir, "firearm_dealers")


def certificate_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise certificate holders by release, year and force, plus the gender and age breakdown tables."""
    return materialize_table(
        spark, data_dir, "certificate_holders", *BREAKDOWNS["certificate_holders"]
    )


def holders_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise firearm and shotgun certificate holders by release, year and force, with a column per gender."""
    return materialize_table(spark, data_dir, "holders_by_gender")


def holders_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise firearm and shotgun certificate holders by release, year and force, with a column per age band."""
    return materialize_table(spark, data_dir, "holders_by_age")


def firearm_by_injury(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise firearm offences by release and year, with a column per injury severity."""
    return materialize_table(spark, data_dir, "firearm_by_injury")


def firearm_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise firearm offences by release and year, with a column per location type."""
    return materialize_table(spark, data_dir, "firearm_by_location")


def firearm_by_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise firearm offences by release and year, with a column per offence type."""
    return materialize_table(spark, data_dir, "firearm_by_offence")


def firearm_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise firearm offences by release, year and force."""
    return materialize_table(spark, data_dir, "firearm_by_force")


def knife_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise knife cases by release and quarter, plus the age and disposal breakdown tables."""
    return materialize_table(
        spark, data_dir, "knife_by_quarter", *BREAKDOWNS["knife_by_quarter"]
    )


def knife_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise knife cases by release and quarter, for minors and adults."""
    return materialize_table(spark, data_dir, "knife_by_age")


def knife_by_disposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise knife cases by release and quarter, with a column per disposal type."""
    return materialize_table(spark, data_dir, "knife_by_disposal")


def knife_by_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise knife offences by release and year, with a column per offence type."""
    return materialize_table(spark, data_dir, "knife_by_offence")


def knife_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise knife offences by release, year and force."""
    return materialize_table(spark, data_dir, "knife_by_force")


def taser_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise taser incidents by release, year and force."""
    return materialize_table(spark, data_dir, "taser_use")


def drug_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise deaths from drug misuse and other poisoning by release, year and area."""
    return materialize_table(spark, data_dir, "drug_deaths")


def drug_seizures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise drug seizures by release, year and force."""
    return materialize_table(spark, data_dir, "drug_seizures")


def seizures_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the single-year snapshot of drug seizures by release, force and drug."""
    return materialize_table(spark, data_dir, "seizures_by_drug")


def drug_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise drug-related hospital admissions by release, year, region and gender."""
    return materialize_table(spark, data_dir, "drug_admissions")


def drug_admissions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise drug-related hospital admissions with a column per cause and gender."""
    return materialize_table(spark, data_dir, "drug_admissions_wide")


def drug_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise self-reported drug use by release, year, region and drug."""
    return materialize_table(spark, data_dir, "drug_survey")


def drug_survey_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise self-reported drug use with a column per drug."""
    return materialize_table(spark, data_dir, "drug_survey_wide")


def deprivation_ranks_england(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the sixteen deprivation ranks of English LSOAs."""
    return materialize_table(spark, data_dir, "deprivation_ranks_england")


def deprivation_ranks_wales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the nine deprivation ranks of Welsh LSOAs."""
    return materialize_table(spark, data_dir, "deprivation_ranks_wales")


def lsoa_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise the population of each LSOA from each yearly sheet."""
    return materialize_table(spark, data_dir, "lsoa_population")


def street_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise clean street crimes with consecutive surrogate keys from 1, as source IDs are not a valid key."""
    (street_df,) = derive_tables(spark, data_dir, "clean_street")
    keyed_df = with_dense_id(
        street_df.select("crime_id", "year", "month", "lsoa_code", "crime_type")
    )
    return create_scratch_zone(spark).write(
        "keyed_street",
        keyed_df,
        audit=lambda df: require_keys(df, "keyed_street", "id"),
    )
