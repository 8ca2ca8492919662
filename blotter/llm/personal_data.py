"""Detect and redact personal data (PII): regexes find candidates, checksums validate them, and context words score them.

All logic is expressed as per-row column expressions, so there is no shuffle and no Python runs in the tasks.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.recognisers import RECOGNISERS, Recogniser
from blotter.llm.text import null_to_empty

MIN_SCORE = 0.5

# Context window in characters before and after a span, cut off at the adjacent matches of its pattern.
_BEFORE, _AFTER = 48, 24
_SUPPORT, _OPPOSITION = 0.35, -0.3
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
    output_col: str = "spans",
) -> DataFrame:
    """Add `output_col` with the PII spans (`kind`, `start`, `end`, `score`) found in each row's full `text`.

    Positions are 0-based code point offsets, and the end is exclusive. Spans are ordered by
    recogniser and then by start. Spans of different kinds may overlap.

    Null and empty texts have no spans, and a text may be of any length. Rows are processed independently, so
    duplicate rows get identical spans. An existing `output_col` is replaced and other columns are preserved.
    """
    return docs.withColumn(
        output_col, _find_all_spans(null_to_empty("text"), recognisers, min_score)
    )


def redact(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder for its kind, e.g. '<EMAIL>'.

    Overlapping spans merge into one placeholder, named after the first. Null texts and other columns are unchanged.
    """
    text = F.col("text")
    sortable_spans = F.transform(
        _find_all_spans(null_to_empty(text), recognisers, min_score),
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")]
        ),
    )
    redacted = _let(
        F.sort_array(sortable_spans),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans)),
    )
    return docs.withColumn("text", F.coalesce(redacted, text))


def _find_all_spans(
    text: Column, recognisers: Sequence[Recogniser], min_score: float
) -> Column:
    spans_by_hint = [
        F.when(
            text.rlike(hint),
            F.concat(*[_find_spans(text, recogniser) for recogniser in group]),
        ).otherwise(F.array())
        for hint, group in groupby(recognisers, key=lambda recogniser: recogniser.hint)
    ]
    return F.filter(F.concat(*spans_by_hint), lambda span: span["score"] >= min_score)


def _find_spans(text: Column, recogniser: Recogniser) -> Column:
    """Find one recogniser's spans. Spark returns no match offsets, so they are summed from match and gap lengths."""

    def locate_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            context = F.concat_ws(
                " ",
                F.right(gaps[index], F.lit(_BEFORE)),
                F.left(gaps[index + 1], F.lit(_AFTER)),
            )
            span = F.struct(
                F.lit(recogniser.kind).alias("kind"),
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                _score_span(context, recogniser).alias("score"),
            )
            return F.when(recogniser.confirms(matches[index]), span)

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.array_compact(
            F.transform(_prefix_scan(segment_lengths, operator.add), build_span)
        )

    def locate_if_any_valid(matches: Column) -> Column:
        spans = _let(
            F.split(text, recogniser.pattern), lambda gaps: locate_spans(matches, gaps)
        )
        return F.when(F.exists(matches, recogniser.confirms), spans).otherwise(
            F.array()
        )

    return _let(
        F.regexp_extract_all(text, F.lit(recogniser.pattern), 0), locate_if_any_valid
    )


def _score_span(context: Column, recogniser: Recogniser) -> Column:
    score = F.lit(recogniser.prior)
    for keywords, adjustment in (
        (recogniser.supporting, _SUPPORT),
        (recogniser.opposing, _OPPOSITION),
    ):
        if keywords:
            keyword_pattern = (
                rf"(?iU)\b(?:{'|'.join(map(re.escape, keywords.split()))})\b"
            )
            score += F.when(context.rlike(keyword_pattern), adjustment).otherwise(0)
    return F.round(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)), 2)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with placeholders. Slicing UTF-32 by byte offset avoids rescanning the text for each span."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            return F.decode(
                F.concat(
                    F.lit(_BYTE_ORDER_MARK),
                    utf32.substr(4 * start + 1, 4 * (stop - start)),
                ),
                "UTF-32",
            )

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.array_max(max_ends), F.shiftright(F.length(utf32), 2))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    running_max_ends = _prefix_scan(spans["end"], F.greatest)
    return _let(
        F.encode(text, "UTF-32"),
        lambda utf32: _let(
            running_max_ends, lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan with doubling strides. Appending one element at a time would be quadratic."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, index: combine(
                x, F.coalesce(F.get(acc, index - stride), F.lit(0))
            ),
        )

    strides = F.expr("transform(sequence(0, 30), power -> shiftleft(1, power))")
    return _let(
        numbers,
        lambda values: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(values)), values, scan_step
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, however often `body` references it."""
    return F.transform(F.array(value), body)[0]
