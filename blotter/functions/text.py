"""Compare, recode and split manually entered labels."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def match_key(text: Column | str) -> Column:
    """Normalise a label for comparison by lowercasing it and trimming trailing spaces."""
    return F.lower(F.rtrim(text))


def literal_match_key(label: str) -> str:
    """Apply the `match_key` normalisation to a Python string."""
    return label.rstrip(" ").lower()


def is_one_of(text: Column | str, labels: Iterable[str]) -> Column:
    """Check whether the text matches any label, ignoring case and trailing spaces. Nulls propagate."""
    return match_key(text).isin([literal_match_key(label) for label in labels])


def contains_any(text: Column | str, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings, ignoring case. Nulls propagate."""
    lowercased = F.lower(text)
    return reduce(
        operator.or_,
        [lowercased.contains(substring.lower()) for substring in substrings],
    )


def recode(text: Column | str, groups: Mapping[str, Iterable[str]]) -> Column:
    """Map each label listed in `groups` to its group name, leaving other values unchanged."""
    result = as_column(text)
    for group, labels in groups.items():
        result = F.when(is_one_of(text, labels), group).otherwise(result)
    return result


def strip_footnote_marks(text: Column | str) -> Column:
    """Remove footnote digits and punctuation, then trim.

    Inner spaces are preserved, so a removed ampersand leaves a double space, distinct from a normal word separator.
    """
    return F.trim(F.regexp_replace(text, r"[0-9\p{Punct}]", ""))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are unchanged."""
    return F.nullif(text, F.lit(""))


def split_once(text: Column | str, delimiter: str) -> tuple[Column, Column]:
    """Split the text at the first delimiter. Empty or missing parts are null."""
    parts = F.split(text, rf"\Q{delimiter}\E", 2)
    return empty_to_null(F.get(parts, 0)), empty_to_null(F.get(parts, 1))


@dataclass(frozen=True)
class RenameRule:
    """Rule that replaces a whole label with `name` if it contains `word`, ignoring case."""

    word: str
    name: str

    def __call__(self, label: Column) -> Column:
        return F.when(contains_any(label, [self.word]), self.name).otherwise(label)


@dataclass(frozen=True)
class ReplaceRule:
    """Rule that replaces every occurrence of `old` in a label with `new`."""

    old: str
    new: str

    def __call__(self, label: Column) -> Column:
        return F.replace(label, F.lit(self.old), F.lit(self.new))


def canonical_name(
    label: Column | str, rules: Sequence[RenameRule | ReplaceRule]
) -> Column:
    """Normalise a label by applying the rules in order, each to the output of the previous one."""
    return reduce(lambda name, rule: rule(name), rules, as_column(label))


def quote_identifier(name: str) -> str:
    """Quote a column or field name for Spark SQL, escaping embedded backticks."""
    return "`" + name.replace("`", "``") + "`"
