"""Firearm and shotgun licensing: certificates, dealers and holders by year and force."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.periods import ending_year
from blotter.sources.sheets import counts, read_sheet

_KEYS = ("release_id", "row_no", "year", "region", "force_name")

# Output column to source header. The export numbers duplicate headers and encodes line breaks as '_'.
_APPLICATIONS = {
    "new_granted": "Granted",
    "new_refused": "Refused",
    "renewal_granted": "Granted1",
    "renewal_refused": "Refused1",
}
_FIREARM_CERTIFICATES = {
    **_APPLICATIONS,
    "variation_granted": "Granted2",
    "variation_refused": "Refused2",
    "revocations": "Revocations",
    "on_issue": "Firearm certificates on issue as at 31 March",
    "weapons": "Firearms covered by certificates on issue as at 31 March",
}
_SHOTGUN_CERTIFICATES = {
    **_APPLICATIONS,
    "revocations": "Revocations",
    "on_issue": "Shotgun certificates on issue as at 31 March",
    "weapons": "Shotguns covered by certificates in force as at 31 March",
}
# These headers are matched by prefix because their endings can vary between releases.
_HEADER_PREFIXES = (
    "Shotgun certificates on issue",
    "Shotguns covered",
    "Shotguns per 100,000",
)
_DEALERS = {
    **_APPLICATIONS,
    "dealers_removed": "Dealers removed from register",
    "dealers": "Dealers registered as at 31 March",
}
_HOLDERS_BY_GENDER = {
    "firearm_female": "Females",
    "firearm_male": "Males",
    "firearm_unknown": "Gender not _known",
    "shotgun_female": "Females1",
    "shotgun_male": "Males1",
    "shotgun_unknown": "Gender not known",
}
_HOLDERS_BY_AGE = {
    "firearm_14_17": "14 to 17",
    "firearm_18_34": "18 to 34",
    "firearm_35_49": "35 to 49",
    "firearm_50_64": "50 to 64",
    "firearm_65_plus": "65 and _over",
    "shotgun_0_13": "13 and _under1",
    "shotgun_14_17": "14 to 171",
    "shotgun_18_34": "18 to 341",
    "shotgun_35_49": "35 to 491",
    "shotgun_50_64": "50 to 641",
    "shotgun_65_plus": "65 and _over1",
}


def firearm_certificates(sheet_rows: DataFrame) -> DataFrame:
    """Applications, revocations, certificates on issue and the firearms that they cover."""
    rate_columns = {"weapons_per_100k": "Firearms per 100,000 people as at 31 March"}
    return _parse_force_sheet(
        sheet_rows, "firearm_certs", _FIREARM_CERTIFICATES, rate_columns
    )


def shotgun_certificates(sheet_rows: DataFrame) -> DataFrame:
    """Return the `firearm_certificates` measures for shotguns, except variations, which do not apply to them."""
    rate_columns = {"weapons_per_100k": "Shotguns per 100,000 people as at 31 March"}
    return _parse_force_sheet(
        sheet_rows, "shotgun_certs", _SHOTGUN_CERTIFICATES, rate_columns
    )


def firearm_dealers(sheet_rows: DataFrame) -> DataFrame:
    """Return counts of dealer applications, removals from the register and registered dealers."""
    return _parse_force_sheet(sheet_rows, "dealers", _DEALERS, {})


def certificate_holders(sheet_rows: DataFrame) -> DataFrame:
    """Return holder counts for each certificate type, by gender and by age band."""
    return _parse_force_sheet(
        sheet_rows, "holders", _HOLDERS_BY_GENDER | _HOLDERS_BY_AGE, {}
    )


def holders_by_gender(holders: DataFrame) -> DataFrame:
    """Select the six gender count columns from `certificate_holders`."""
    return holders.select(*_KEYS, *_HOLDERS_BY_GENDER)


def holders_by_age(holders: DataFrame) -> DataFrame:
    """Select the eleven age count columns from `certificate_holders`. Only shotguns have holders under 14."""
    return holders.select(*_KEYS, *_HOLDERS_BY_AGE)


def _parse_force_sheet(
    sheet_rows: DataFrame,
    sheet: str,
    count_columns: Mapping[str, str],
    rate_columns: Mapping[str, str],
) -> DataFrame:
    """Parse a sheet with one row per fiscal year and force, excluding total rows (prefixed with '*')."""
    text_columns = {
        "period": "Year",
        "region": "Region",
        "force_name": "Police force area",
    }
    df = read_sheet(
        sheet_rows,
        sheet,
        [*count_columns.values(), *rate_columns.values()],
        text_columns,
        _HEADER_PREFIXES,
    )
    detail_df = df.filter(~F.col("force_name").startswith("*")).withColumn(
        "year", ending_year("period")
    )
    rate_exprs = [
        F.get("figures", index).alias(name)
        for index, name in enumerate(rate_columns, len(count_columns))
    ]
    return detail_df.select(*_KEYS, *counts(count_columns), *rate_exprs)
