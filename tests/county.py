"""Synthetic test data for three police forces and four LSOAs, small enough to compute expected results by hand.

Dyfed-Powys (F3): Dinas
Northumbria (F1): Ayton, Ceeton and half of Beeton | City of London (F2): the other half of Beeton
"""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.sources.raw import RAW_COLUMNS
from tests.support import polygon, square

DINAS_LSOA_CODE = "W00000001"

_FORCE_HEADERS = ["Year", "Region", "Police force area"]
_APPLICATION_HEADERS = ["Granted", "Refused", "Granted1", "Refused1"]
_HOLDER_HEADERS = [
    *[
        "Females",
        "Males",
        "Gender not _known",
        "Females1",
        "Males1",
        "Gender not known",
    ],
    *["14 to 17", "18 to 34", "35 to 49", "50 to 64", "65 and _over"],
    *[
        "13 and _under1",
        "14 to 171",
        "18 to 341",
        "35 to 491",
        "50 to 641",
        "65 and _over1",
    ],
]
_FIREARMS_HELD_HEADERS = [
    "Firearm certificates on issue as at 31 March",
    "Firearms covered last year",
    "Firearms covered by certificates on issue as at 31 March",
    "Firearms per 100,000 people as at 31 March",
]
_SHOTGUNS_HELD_HEADERS = [
    "Shotgun certificates on issue",
    "Shotguns covered",
    "Shotguns per 100,000 people as at 31 March",
]
_ADMISSION_HEADERS = ["F1", "Male", "Female", "Male2", "Female2"]

EARLIER_SHEETS = {"seizures_year": [["Force", "2015/16 6"], ["Northumbria", 1]]}
LATEST_SHEETS = {
    "firearm_certs": [
        [
            *_FORCE_HEADERS,
            *_APPLICATION_HEADERS,
            "Granted2",
            "Refused2",
            "Revocations",
            *_FIREARMS_HELD_HEADERS,
        ],
        [
            "15/16",
            "North East",
            "Northumbria",
            10,
            1,
            20,
            2,
            30,
            3,
            4,
            100.9,
            999,
            200,
            1.5,
        ],
        [
            "15/16",
            "London",
            "London, City of",
            5,
            "..",
            6,
            0,
            0,
            0,
            1,
            7,
            999,
            8,
            "n/a",
        ],
        ["15/16", "North East", "*Total", 999],
    ],
    "shotgun_certs": [
        [
            *_FORCE_HEADERS,
            *_APPLICATION_HEADERS,
            "Revocations",
            *_SHOTGUNS_HELD_HEADERS,
        ],
        ["15/16", "North East", "Northumbria", 1, 1, 1, 1, 1, 50, 60, 2.5],
        ["15/16", "London", "London, City of", 2, 2, 2, 2, 2, 3, 4, 0.5],
    ],
    "dealers": [
        [
            *_FORCE_HEADERS,
            "Dealers registered as at 31 March",
            "Dealers removed from register",
            *_APPLICATION_HEADERS,
        ],
        ["15/16", "North East", "Northumbria", 9, 8, 4, 3, 2, 1],
        ["15/16", "London", "London, City of", 2],
        ["2016/17", "Wales", "Dyfed-Powys", 5],
    ],
    "holders": [
        [*_FORCE_HEADERS, *_HOLDER_HEADERS],
        ["15/16", "London", "london, city of", *range(1, 18)],
        ["n/a", "North East", "Northumbria", 99],
        ["15/16", "Sea", "Atlantis", 1],
    ],
    "firearm_offence": [
        ["Offence", "Apr '05 to Mar '062", "Apr '15 to Mar '16"],
        ["Homicide3", 1.5, 2],
        ["HOMICIDE3 ", 1.7, ".."],
        ["Attempted murder and other most serious violence", 7, ".."],
        ["Attempted murder and GBH with intent offences4", 8, 9],
        *[[None]] * 13,
        ["Robbery", 99, 99],
    ],
    "firearm_force": [
        ["Force", "Apr '15 to Mar '16"],
        ["City  of London", 2.5],
        ["London", 500],
    ],
    "knife_quarter": [
        ["Quarter", "Aged 10 to 17", "Fine"],
        ["q1 2016", 3, 1.9],
        ["Oct-Dec 2016 ", 4, ".."],
        ["Q2 2017", 5, 5],
        ["Notes", 9, 9],
    ],
    "knife_force": [
        ["Force", "Number7", "Number8"],
        ["Northumberland", 40, ".."],
        ["northumberland ", 30.9, 35],
        ["North East Region", 99, 99],
    ],
    "taser_2016": [
        ["Force", "Total"],
        ["Northumbria", 12],
        ["City of London", 3],
        ["o", 99],
    ],
    "seizures_year": [
        ["Force", "2015/16 6"],
        ["Northumbria", 70],
        ["London, City of 3", 80],
        ["Dyfed", ".."],
    ],
    "seizures_drug": [
        ["Force", "Cannabis 3", "F25", "Class A"],
        ["Dyfed-Powys 2", 11, 1, 99],
        ["Total", 99, 99, 99],
    ],
    "admissions_mental": [
        _ADMISSION_HEADERS,
        ["R1", 1, 2, 3, 4],
        ["R1", 1, 2, 3, 4],
        ["R1", 1, 2, 5, ".."],
        ["R2", 9],
    ],
    "admissions_poison": [_ADMISSION_HEADERS, ["R1", 10, 20, 30, 40]],
    "deaths": [
        ["Registration Year", "Area code", "Area name", "Deaths", "Deaths1"],
        [2016, "E92000001", "England", 900, 500],
        [None, "R1", "North East", 30, 20],
    ],
    "survey": [
        ["Drug", "2000", "2015/16"],
        ["Any drug1"],
        ["North East", 99, 10],
        ["North East", 99, 15],
        ["Cannabis"],
        ["north east", 99, 5],
        ["Scotland", 99, 99],
    ],
}

# Maps each raw table to its populated columns, followed by its rows.
TABLES = {
    "force_shapes": (
        "pfa16cd pfa16nm wkt",
        ("F1", "Northumbria", polygon(square(0, 50, 2))),
        ("F2", "City of London", polygon(square(2, 50, 2))),
        ("F3", "Dyfed-Powys", polygon(square(0, 52, 2))),
    ),
    "lsoa_shapes": (
        "lsoa11cd lsoa11nm wkt",
        ("E1", "Ayton", polygon(square(0, 50))),
        ("E2", "Beeton", polygon(square(1.5, 50))),
        ("E3", "Ceeton", polygon(square(0, 51, 0.5))),
        (DINAS_LSOA_CODE, "Dinas", polygon(square(0, 53))),
    ),
    "area_lookup": (
        "oa11cd lsoa11cd lsoa11nm rgn11cd rgn11nm",
        ("O1", "E1", "Ayton", "R1", "North East"),
        ("O2", "E2", "Beeton", "R2", "London"),
        ("O3", "E3", "Ceeton", "R1", "North East"),
        ("O4", DINAS_LSOA_CODE, "Dinas", "R3", "Wales"),
        ("O5", "S1", "Glen", "R4", "Scotland"),
    ),
    "street_crimes": (
        "source_file crime_id crime_month falls_within longitude latitude lsoa_code lsoa_name crime_type last_outcome",
        *[
            (
                "a1/old-street.csv",
                "a",
                "2016-07",
                "North",
                "0.5",
                "50.5",
                "E1",
                "Ayton",
                "Drugs",
                "Charged",
            )
        ]
        * 2,
        (
            "a1/old-street.csv",
            "b",
            "2016-07",
            "North",
            "1.75",
            "50.5",
            "E2",
            "Beeton",
            "Weapons",
            None,
        ),
        (
            "a1/old-street.csv",
            "c",
            "2016-08",
            "City",
            "2.25",
            "50.5",
            "E2",
            "Beeton",
            "Violent crime",
            "Charged",
        ),
        (
            "a1/new-street.csv",
            "d",
            "2018-01",
            "City",
            "2.25",
            "50.5",
            "E2",
            "Beeton",
            "DRUGS ",
            None,
        ),
        (
            "a1/old-street.csv",
            "e",
            "2016-13",
            "West",
            "0.5",
            "53.5",
            DINAS_LSOA_CODE,
            "Dinas",
            "Drugs",
            "Charged",
        ),
        (
            "a1/old-street.csv",
            "f",
            "2016-07",
            "North",
            "0.5",
            "50.5",
            "X9",
            "Nowhere",
            "Robbery",
            "Charged",
        ),
        (
            "a1/old-street.csv",
            "g",
            "2016-07",
            "North",
            "9",
            "9",
            None,
            None,
            "Drugs",
            "Let off",
        ),
        (
            "a1/old-street.csv",
            None,
            "2016-07",
            "North",
            "0.5",
            "50.5",
            "E1",
            "Ayton",
            "Burglary",
            None,
        ),
    ),
    "stop_searches": (
        "source_file search_type search_time longitude latitude gender object_of_search outcome",
        (
            "a1/old-search.csv",
            "Person",
            "2016-07-31T23:59:45",
            "0.25",
            "51.25",
            "Male",
            "Firearms",
            "Charged",
        ),
        (
            "a1/old-search.csv",
            "Vehicle",
            "2016-07-01T10:00:00",
            "2",
            "50.5",
            None,
            "Controlled drugs",
            None,
        ),
        (
            "a1/old-search.csv",
            "Person",
            "2016-07-01T10:00:00",
            None,
            None,
            "Female",
            "Firearms",
            None,
        ),
    ),
    "crosswalks": (
        "map_name og mapped_to",
        ("crime", "Drugs", "Drugs"),
        ("crime", "Weapons", "Weapons"),
        ("crime", "weapons", "Weapons"),
        ("crime", "Violent crime", "Violence & sexual crime"),
        ("outcome", "Charged", "1"),
        ("outcome", "NULL", "0"),
    ),
    "population_sheets": (
        "sheet_year area_code area_name mid_year_population area_sq_km people_per_sq_km",
        (2011, "E1", "Ayton", 999, 3, 10.5),
        (2016, "E1", "Ayton", 1000, 3, 10.5),
        (2016, "E1", "Ayton (revised)", 1200),
        (2016, "E2", "Beeton", 0),
        (2016, "E3", "Ceeton", 500),
        (2016, None, "Source: census"),
    ),
    "england_deprivation": (
        "lsoa_code multiple_rank crime_rank",
        ("E1", 7.9, 3),
        ("E1", 9, 2),
        ("E2", 1),
        ("E3", 4),
    ),
    "wales_deprivation": (
        "f1 wimd housing community_safety access_to_services",
        (f"  {DINAS_LSOA_CODE} Dinas", 5, 6, 8, 9),
        (None, 1),
    ),
    "sheet_rows": (
        "release_id sheet row_no cells",
        *[
            (
                release,
                name,
                row_no,
                [None if cell is None else str(cell) for cell in row],
            )
            for release, sheets in ((1, EARLIER_SHEETS), (2, LATEST_SHEETS))
            for name, rows in sheets.items()
            for row_no, row in enumerate(rows)
        ],
    ),
}


def write_county(output_dir: Path) -> str:
    """Write the raw tables as Parquet files to a new directory and return its path."""
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "array<string>": pa.list_(pa.string()),
    }
    output_dir.mkdir()
    for name, (columns, *rows) in TABLES.items():
        schema = pa.schema(
            {
                column: arrow_types.get(dtype, dtype)
                for column, dtype in RAW_COLUMNS[name].items()
            }
        )
        table = pa.Table.from_pylist(
            [dict(zip(columns.split(), row)) for row in rows], schema
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
