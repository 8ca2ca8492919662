"""Parse months, timestamps and the period label formats used in spreadsheets.

Nothing here depends on the session's time zone or locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import as_column

DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_MONTH_PATTERN = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(?:Z|[+-]\d\d:\d\d)?\z"
)
_FISCAL_HEADER_PATTERN = r"\A(?:\d{4}/|Apr '\d\d to Mar ')(\d\d)"
_HALF_YEAR_HEADER_PATTERN = r"\A(?:Jan|Jul)\d\d *- *(?:Jun|Dec)(\d\d)\z"


def is_month(text: Column | str) -> Column:
    """Check whether the text is exactly YYYY-MM with a month from 01 to 12."""
    return as_column(text).rlike(_MONTH_PATTERN)


def parse_year_month(text: Column | str) -> tuple[Column, Column]:
    """Parse YYYY-MM into (year, month). Both are null if the input is invalid."""
    is_valid = is_month(text)
    return (
        F.when(is_valid, F.substring(text, 1, 4).try_cast("int")),
        F.when(is_valid, F.substring(text, 6, 2).try_cast("int")),
    )


def month_number(year: Column | str, month: Column | str) -> Column:
    """Return the number of months since year 0, so subtraction gives a difference in calendar months."""
    return as_column(year) * 12 + as_column(month) - 1


def from_month_number(number: Column | str) -> tuple[Column, Column]:
    """Convert a `month_number` back to (year, month)."""
    number = as_column(number)
    return F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int")


def to_minute(text: Column | str) -> Column:
    """Parse an ISO timestamp as wall-clock time, rounded to the nearest minute. Return null if invalid.

    The UTC offset is ignored on purpose: applying it would move a search just after midnight into
    the day, or even the month, before the one in which the officer recorded it.
    """
    minute = F.substring(text, 1, 16).try_cast("timestamp_ntz")
    round_up = (F.substring(text, 18, 2) >= "30").cast("int")
    return F.when(
        as_column(text).rlike(_TIMESTAMP_PATTERN),
        minute + F.make_dt_interval(mins=round_up),
    )


def season(month: Column | str) -> Column:
    """Return the meteorological season for a month from 1 to 12."""
    month = as_column(month)
    return (
        F.when(month.between(3, 5), "Spring")
        .when(month.between(6, 8), "Summer")
        .when(month.between(9, 11), "Autumn")
        .when(month.isNotNull(), "Winter")
    )


def extract_day_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return day of month, day name, weekday flag, hour and minute as a mapping for `withColumns`."""
    weekday = F.weekday(timestamp)
    return {
        "day": F.dayofmonth(timestamp),
        "day_name": F.get(F.lit(DAY_NAMES), weekday),
        "is_weekday": weekday < 5,
        "hour": F.hour(timestamp),
        "minute": F.minute(timestamp),
    }


def ending_year(label: Column | str) -> Column:
    """Extract the end year, e.g. 2009 from '08/09' or '2008/09'. Return null unless the label ends in two digits."""
    return _extract_year(label, r"(\d\d)\z")


def fiscal_year(header: Column | str) -> Column:
    """Extract the end year from a header like '2011/12 2' or "Apr '10 to Mar '113", ignoring trailing footnote marks."""
    return _extract_year(header, _FISCAL_HEADER_PATTERN)


def half_year(header: Column | str) -> Column:
    """Extract the year from a half-year header like 'Jan09 - Jun09' or 'Jul13-Dec13'."""
    return _extract_year(header, _HALF_YEAR_HEADER_PATTERN)


def parse_year_quarter(label: Column | str) -> tuple[Column, Column]:
    """Parse a label like 'Q1 2009' into (year, quarter). Default to Q4, the only quarter with other spellings."""
    label = F.trim(label)
    year = F.regexp_extract(label, r"(\d{4})\z", 1).try_cast("int")
    quarter = F.regexp_extract(label, r"\A[Qq]([123])", 1).try_cast("int")
    return year, F.coalesce(quarter, F.lit(4))


def _extract_year(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1).try_cast("int") + 2000
