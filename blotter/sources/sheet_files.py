"""Load spreadsheets exported as CSV files into the ordered table used by cleansing.

Row order is significant, quoted fields may contain line breaks, and one malformed quote makes the
rest of a file unparseable. Each file is therefore read in full by a single task and accepted or
rejected as a whole. Spreadsheet row limits keep files small enough for this to be safe.
"""

from __future__ import annotations

import codecs

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import empty_to_null
from blotter.operators.dispositions import disposition
from blotter.operators.joins import lookup_join
from blotter.sources.feeds import QUARANTINED, decode, split_quoted
from blotter.sources.trees import FileTree
from blotter.sources.zone import Zone

SHEET_ROWS = "sheet_rows"

# Possessive quantifiers prevent Java's regex engine from recursing once per field in a file.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD_PATTERN = rf"\G(?!\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_COMPLETE_FIELDS_PATTERN = rf"\A(?:{_FIELD_PATTERN}(?:,|\r?\n))*+"

_FILL_HEADERS_SQL = r"""
    transform(cells, (name, index) -> coalesce(regexp_replace(name, r'\r?\n', '_'), 'F' || (index + 1)))
"""
_DEDUPLICATE_HEADERS_SQL = """
    transform(cells, (name, index) ->
        concat_ws('', name, string(nullif(size(filter(slice(cells, 1, index), earlier -> earlier = name)), 0))))
"""


def import_sheets(folder: str, zone: Zone, table: str = SHEET_ROWS) -> DataFrame:
    """Overwrite a table of sheet rows and its quarantine from the files `<folder>/<release id>/<sheet>.csv`."""
    return zone.write(table, parse_sheets(_read_files(zone.spark, folder)))


def read_rejected_sheets(zone: Zone, table: str = SHEET_ROWS) -> DataFrame:
    """Return the files rejected by the latest import, with the rejection reason."""
    return zone.side_output(table).selectExpr(
        "release_id", "sheet", "rejected_because AS reason"
    )


def parse_sheets(files: DataFrame) -> DataFrame:
    """Parse files (`release_id`, `sheet`, `content`) into one row of `cells` per record, quarantining invalid files.

    A file is decoded as UTF-8 if it starts with a byte order mark, and as code page 1252 otherwise.
    Empty fields become null. In the header, line breaks become '_', blank names become 'F' plus the
    column number, and duplicate names get a numeric suffix starting at 1: 'Granted', 'Granted1'.
    """
    has_bom = F.substring("content", 1, 3) == F.lit(codecs.BOM_UTF8)
    without_bom = F.substr("content", F.lit(4)).cast("string")
    decoded_df = files.withColumn(
        "text", F.when(has_bom, without_bom).otherwise(decode("content"))
    )
    text = F.col("text")
    rejection_reason = (
        F.when(F.isnull("release_id"), "not in the folder of a release")
        .when(text == "", "no record")
        .when(~F.is_valid_utf8(text), "invalid UTF-8")
        .when(text.rlike(rf"{_COMPLETE_FIELDS_PATTERN}{_FIELD_PATTERN}\z"), None)
        .when(
            text.rlike(rf"{_COMPLETE_FIELDS_PATTERN}{_UNCLOSED_FIELD_PATTERN}\z"),
            "unclosed quote",
        )
        .otherwise("text after a closing quote")
    )
    all_records = F.when(
        F.isnull("rejected_because"),
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1),
    )
    records_df = decoded_df.withColumn("rejected_because", rejection_reason).select(
        "release_id",
        "sheet",
        F.posexplode_outer(all_records).alias("row_no", "record"),
        "rejected_because",
    )
    df = records_df.withColumn(
        "cells", F.transform(split_quoted(F.col("record")), empty_to_null)
    )
    for header_sql in (_FILL_HEADERS_SQL, _DEDUPLICATE_HEADERS_SQL):
        df = df.withColumn("cells", F.expr(f"IF(row_no = 0, {header_sql}, cells)"))
    disposition_col = disposition(**{QUARANTINED: F.isnotnull("rejected_because")})
    return df.select(
        "release_id",
        "sheet",
        F.col("row_no").cast("long"),
        "cells",
        "rejected_because",
        disposition_col,
    )


def explode_cells_with_headers(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per data cell, with its 1-based `column_no` and its `header`, if any."""
    join_keys = ["release_id", "sheet"]
    headers = sheet_rows.filter("row_no = 0").selectExpr(*join_keys, "cells AS headers")
    cells = lookup_join(sheet_rows.filter("row_no > 0"), headers, join_keys).selectExpr(
        "*", "posexplode(cells) AS (index, cell)"
    )
    return cells.selectExpr(
        *join_keys,
        "row_no",
        "index + 1 AS column_no",
        "get(headers, index) AS header",
        "cell",
    )


def _read_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        FileTree(spark, folder, ".csv")
        .contents()
        .select(
            F.regexp_extract("source_file", r"([^/]+)/[^/]+\z", 1)
            .try_cast("long")
            .alias("release_id"),
            F.regexp_extract("source_file", r"(?i)([^/]*)\.csv\z", 1).alias("sheet"),
            "content",
        )
    )
