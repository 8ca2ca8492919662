"""Schemas and line parsing for the three incident feeds."""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.text import as_column, empty_to_null
from blotter.operators.columns import with_pushdown_barrier
from blotter.operators.dispositions import DISPOSITION, disposition

HEADER = "header"
QUARANTINED = "quarantined"


@dataclass(frozen=True)
class Field:
    """A feed column. A value over `width` characters is truncated if `cut` is set; otherwise its line is rejected."""

    name: str
    title: str
    width: int = 50
    cut: bool = False


@dataclass(frozen=True)
class Feed:
    """A set of files whose names end in `<name>.csv`, and their target staging table."""

    name: str
    table: str
    fields: Sequence[Field]

    @property
    def suffix(self) -> str:
        return f"{self.name}.csv"

    @property
    def header(self) -> str:
        return ",".join(field.title for field in self.fields)

    @property
    def columns(self) -> list[str]:
        """The staging table's column names. All columns are strings."""
        return [field.name for field in self.fields] + ["source_file"]

    def owns(self, path: Column | str) -> Column:
        return F.lower(path).endswith(self.suffix)


# Column titles as the police publish them, with the widths that staging accepts.
_CRIME_FIELDS = (
    Field("reported_by", "Reported by", 200),
    Field("falls_within", "Falls within", 200),
    Field("longitude", "Longitude"),
    Field("latitude", "Latitude"),
    Field("place", "Location", 100),
    Field("lsoa_code", "LSOA code"),
    Field("lsoa_name", "LSOA name", 100),
)
STREET = Feed(
    "street",
    "street_crimes",
    (
        Field("crime_id", "Crime ID", 200),
        Field("crime_month", "Month"),
        *_CRIME_FIELDS,
        Field("crime_type", "Crime type"),
        Field("last_outcome", "Last outcome category", cut=True),
        Field("context_note", "Context"),
    ),
)
SEARCH = Feed(
    "search",
    "stop_searches",
    (
        Field("search_type", "Type", 100),
        Field("search_time", "Date"),
        Field("in_operation", "Part of a policing operation"),
        Field("operation_name", "Policing operation", cut=True),
        Field("latitude", "Latitude"),
        Field("longitude", "Longitude"),
        Field("gender", "Gender"),
        Field("age_range", "Age range"),
        Field("self_ethnicity", "Self-defined ethnicity", 100),
        Field("officer_ethnicity", "Officer-defined ethnicity", 100),
        Field("legislation", "Legislation", 1000),
        Field("object_of_search", "Object of search", 1000),
        Field("outcome", "Outcome", 1000, cut=True),
        Field("outcome_linked", "Outcome linked to object of search", 1000, cut=True),
        Field(
            "clothing_removed",
            "Removal of more than just outer clothing",
            1000,
            cut=True,
        ),
    ),
)
OUTCOMES = Feed(
    "outcomes",
    "crime_outcomes",
    (
        Field("crime_id", "Crime ID", 200),
        Field("outcome_month", "Month"),
        *_CRIME_FIELDS,
        Field("outcome_type", "Outcome type", 1000, cut=True),
    ),
)
FEEDS = (STREET, SEARCH, OUTCOMES)

# Matches a field and its leading comma. `\G` anchors each match to the end of the previous one.
_QUOTED_FIELD = r'\G,("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
_WELL_QUOTED = r'\A"(?:[^"]++|"")*+"\z'


def detect_feed(path: Column | str) -> Column:
    """Return the name of the feed that a file belongs to, or null."""
    return F.coalesce(*[F.when(feed.owns(path), feed.name) for feed in FEEDS])


def decode(data: Column | str, encoding: str = "cp1252") -> Column:
    """Decode bytes as UTF-8 or any single-byte code page, without failing on invalid bytes.

    Latin-1 is the only code page Spark decodes natively, so characters that differ from it are
    translated afterwards. This applies only to the few lines that are not plain ASCII.
    """
    if codecs.lookup(encoding).name == "utf-8":
        return F.make_valid_utf8(as_column(data).cast("string"))
    high_bytes = bytes(range(128, 256))
    characters = high_bytes.decode(encoding, errors="replace")
    if len(characters) != len(high_bytes):
        raise ValueError(f"{encoding} is neither UTF-8 nor a single-byte code page")
    translated = F.translate(
        F.decode(data, "ISO-8859-1"), high_bytes.decode("latin-1"), characters
    )
    return F.when(is_ascii(data), as_column(data).cast("string")).otherwise(translated)


def is_ascii(data: Column | str) -> Column:
    """Check that no byte exceeds 127, which is equivalent to valid UTF-8 with one byte per character."""
    text = as_column(data).cast("string")
    return F.is_valid_utf8(text) & (F.length(text) == F.octet_length(data))


def parse_lines(
    lines: DataFrame, feed: Feed, quoted: bool = False, encoding: str = "cp1252"
) -> DataFrame:
    """Parse lines (`source_file`, `is_header`, `line_bytes`) into staging rows with a disposition.

    By default, every comma is a delimiter, the last field takes the remainder, and widths are enforced.
    This matches the existing staging rows, whose shifted columns are repaired during cleansing. With
    `quoted`, commas inside double quotes are literal, the field count must be exact and nothing is truncated.

    Empty lines are skipped. Headers and malformed lines are marked for the side output, the latter
    with a rejection reason.
    """
    feed_lines = lines.filter(
        feed.owns("source_file")
        & (F.col("is_header") | (F.octet_length("line_bytes") > 0))
    )
    decoded_df = feed_lines.select(
        "source_file", "is_header", decode("line_bytes", encoding).alias("line")
    )
    expected_count = len(feed.fields)
    tokens = (
        split_quoted(F.col("line")) if quoted else F.split("line", ",", expected_count)
    )
    split_df = decoded_df.withColumn("pieces", tokens)

    field_count = F.size("pieces")
    errors = [
        F.when(
            field_count != expected_count,
            F.format_string(f"%d fields instead of {expected_count}", field_count),
        )
    ]
    values = {}
    for position, field in enumerate(feed.fields):
        value = F.get("pieces", position)
        if not quoted and field.cut:
            value = F.substring(value, 1, field.width)
        elif not quoted:
            exceeds_width = (F.octet_length(value) > field.width) & (
                F.length(value) > field.width
            )
            errors.append(
                F.when(exceeds_width, f"{field.name} is over {field.width} characters")
            )
        values[field.name] = empty_to_null(value)

    is_header = F.col("is_header")
    validated_df = split_df.withColumn(
        "rejected_because", F.when(~is_header, F.coalesce(*errors))
    )
    is_malformed = F.isnotnull("rejected_because")
    is_accepted = ~(is_header | is_malformed)
    return with_pushdown_barrier(validated_df, "rejected_because").select(
        *[F.when(is_accepted, value).alias(name) for name, value in values.items()],
        "source_file",
        F.when(~is_accepted, F.col("line")).alias("rejected_line"),
        "rejected_because",
        disposition(**{HEADER: is_header, QUARANTINED: is_malformed}),
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the quarantined lines from `parse_lines` output, with their source file and rejection reason."""
    rejected_df = parsed_df.filter(F.col(DISPOSITION) == QUARANTINED)
    return rejected_df.selectExpr(
        "source_file", "rejected_line AS line", "rejected_because AS reason"
    )


def parse_numbered_lines(feed_lines: DataFrame, feed: Feed) -> DataFrame:
    """Apply `parse_lines` to a delivery stored as a table of numbered lines instead of as files."""
    lines = feed_lines.selectExpr(
        "file_path AS source_file", "line_no = 1 AS is_header", "line_bytes"
    )
    return parse_lines(lines, feed)


def audit_files(feed_lines: DataFrame) -> DataFrame:
    """Validate each delivered file against its feed's schema before loading.

    Every comma counts as a delimiter, as in the default load, so `overflow_lines` predicts how many
    rows will have shifted columns. Files that match no feed are included with null validation results.
    """
    line_bytes = F.col("line_bytes")
    is_data = (F.col("line_no") > 1) & (F.octet_length(line_bytes) > 0)
    without_commas = F.replace(line_bytes.cast("string"), F.lit(","))
    header_feed = F.coalesce(
        *[
            F.when(line_bytes == F.lit(feed.header.encode()), feed.name)
            for feed in FEEDS
        ]
    )
    line_counts = feed_lines.groupBy(
        "file_path",
        F.when(
            is_data, F.octet_length(line_bytes) - F.octet_length(without_commas) + 1
        ).alias("fields"),
        (is_data & ~is_ascii(line_bytes)).alias("non_ascii"),
        F.when(F.col("line_no") == 1, header_feed).alias("header_of"),
    ).count()

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    expected_count = F.coalesce(
        *[F.when(F.col("feed") == feed.name, len(feed.fields)) for feed in FEEDS]
    )
    has_feed = F.isnotnull("feed")
    return (
        line_counts.withColumn("feed", detect_feed("file_path"))
        .groupBy("file_path", "feed")
        .agg(
            F.when(has_feed, F.bool_or(F.equal_null("header_of", "feed"))).alias(
                "header_ok"
            ),
            count_lines_where(F.isnotnull("fields")).alias("data_lines"),
            F.when(has_feed, count_lines_where(F.col("fields") < expected_count)).alias(
                "short_lines"
            ),
            F.when(has_feed, count_lines_where(F.col("fields") > expected_count)).alias(
                "overflow_lines"
            ),
            count_lines_where(F.col("non_ascii")).alias("non_ascii_lines"),
        )
    )


def split_quoted(line: Column) -> Column:
    """Split a CSV line into fields. An unmatched quote is treated as a literal and does not affect other lines."""

    def unquote(token: Column) -> Column:
        unescaped = F.replace(
            token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(token.rlike(_WELL_QUOTED), unescaped).otherwise(token)

    tokens = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_QUOTED_FIELD), 1)
    return F.when(line.contains('"'), F.transform(tokens, unquote)).otherwise(
        F.split(line, ",")
    )
