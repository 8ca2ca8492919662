"""Test column expressions on edge-case inputs."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blotter.functions.numbers import (
    correlation,
    finite_or_null,
    to_count,
    to_flag,
    to_number,
)
from blotter.functions.periods import (
    extract_day_parts,
    ending_year,
    fiscal_year,
    half_year,
    season,
    to_minute,
    parse_year_month,
    parse_year_quarter,
)
from blotter.functions.text import (
    RenameRule,
    ReplaceRule,
    canonical_name,
    recode,
    split_once,
    strip_footnote_marks,
)

NAME_RULES = [RenameRule("Dyfed", "Dyfed-Powys"), ReplaceRule("  ", " and ")]

CASES = {
    "number": (
        to_number,
        {" -1.50 ": -1.5, "+7": 7.0, "9" * 15: 1e15 - 1}
        | dict.fromkeys(
            [
                "9" * 16,
                "1e3",
                "NaN",
                "5d",
                ".5",
                "5.",
                "1,000",
                "..",
                "",
                "1\n",
                "\t1",
                "٣",
                None,
            ]
        ),
    ),
    "count": (lambda col: to_count(to_number(col)), {"2.9": 2, "-2.9": -2, "-": None}),
    "finite": (
        lambda col: finite_or_null(col.cast("double")),
        {"1.5": 1.5, "NaN": None, "-Infinity": None},
    ),
    "flag": (
        to_flag,
        {
            "TRUE ": True,
            "1": True,
            "False": False,
            "0": False,
            " true": None,
            "yes": None,
        },
    ),
    "month": (
        lambda col: F.array(*parse_year_month(col)),
        {"2016-07": [2016, 7]}
        | dict.fromkeys(
            ["2016-13", "2016-00", "2016-7", "07/2014", "2016-07 "], [None, None]
        ),
    ),
    "minute": (
        to_minute,
        {
            "2016-07-01T00:30:00+01:00": datetime(2016, 7, 1, 0, 30),
            "2016-07-01T00:30:29Z": datetime(2016, 7, 1, 0, 30),
            "2016-12-31T23:59:30": datetime(2017, 1, 1),
        }
        | dict.fromkeys(
            [
                "2015-02-29T10:00:00",
                "2016-01-01T24:00:00",
                "2016-01-01T10:00:60",
                "2016-01-01 10:00:00",
            ]
        ),
    ),
    "day parts": (
        lambda col: F.struct(*extract_day_parts(to_minute(col)).values()),
        {
            "2018-10-19T23:59:45": (20, "Saturday", False, 0, 0),
            "2018-10-18T07:05:00": (18, "Thursday", True, 7, 5),
        },
    ),
    "season": (
        lambda col: season(col.cast("int")),
        {"2": "Winter", "3": "Spring", "11": "Autumn", None: None},
    ),
    "ending year": (
        ending_year,
        {"08/09": 2009, "2008/09": 2009, "2008/09 ": None, "9": None},
    ),
    "fiscal year": (
        fiscal_year,
        {"2011/12 2": 2012, "Apr '05 to Mar '062": 2006, "1996": None, "apr '05": None},
    ),
    "half year": (
        half_year,
        {"Jan09 - Jun09": 2009, "Jul13-Dec13": 2013, "Jul13-Dec13 2": None},
    ),
    "quarter": (
        lambda col: F.array(*parse_year_quarter(col)),
        {" q2 2009 ": [2009, 2], "Oct-Dec 2010": [2010, 4], "Q1": [None, 1]},
    ),
    "recode": (
        lambda col: recode(col, {"0-10": ["under 10"]}),
        {"Under 10 ": "0-10", "Other ": "Other ", None: None},
    ),
    "split once": (
        lambda col: F.array(*split_once(col, ",")),
        {
            "a,b,c": ["a", "b,c"],
            "a": ["a", None],
            ",": [None, None],
            None: [None, None],
        },
    ),
    "force name": (
        lambda col: canonical_name(strip_footnote_marks(col), NAME_RULES),
        {
            "Avon & Somerset 2": "Avon and Somerset",
            "DYFED-POWYS": "Dyfed-Powys",
            "Café¹": "Café¹",
            None: None,
        },
    ),
    "rule with special characters": (
        lambda col: RenameRule("(a)", r"$1 \ b")(col),
        {"x(A)y": r"$1 \ b", "a": "a"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    expression, expected = CASES[name]
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(df.select("text", expression(F.col("text"))).collect()) == expected


def test_correlation_is_null_for_constant_column(spark):
    rows = [
        ("line", 1.0, 5.0),
        ("line", 2.0, 3.0),
        ("single", 1.0, 1.0),
        *[("flat", 0.1, float(y)) for y in range(7)],
    ]
    df = spark.createDataFrame(rows, "kind string, x double, y double")
    result = dict(df.groupBy("kind").agg(correlation("x", "y")).collect())
    assert result == {"line": pytest.approx(-1), "single": None, "flat": None}
