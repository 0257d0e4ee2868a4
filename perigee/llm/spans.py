"""Helpers for arrays of spans: structs with a zero-based `start` and an exclusive `end`."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from perigee.functions.arrays import bind_once
from perigee.llm.texts import map_text_batches
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)


def span_boundaries(spans: Column) -> Column:
    """Return the `opening` and `closing` span of each contiguous covered interval, in order."""

    def sort_by(field: str) -> Column:
        keyed = transform(
            spans, lambda span: struct(span[field].alias("at"), span.alias("of"))
        )
        return sort_array(keyed).alias(field)

    def is_gap(end: Column, start: Column) -> Column:
        return coalesce(start["at"] > end["at"], lit(True))

    def make_pair(start: Column, end: Column) -> Column:
        return struct(start["of"].alias("opening"), end["of"].alias("closing"))

    # With starts and ends sorted separately, a gap occurs where a start exceeds the previous end.
    def split_at_gaps(endpoints: Column) -> Column:
        starts = endpoints["start"]
        ends = endpoints["end"]
        opening = F.filter(starts, lambda start, i: is_gap(get(ends, i - 1), start))
        closing = F.filter(ends, lambda end, i: is_gap(end, get(starts, i + 1)))
        return zip_with(opening, closing, make_pair)

    return bind_once(struct(sort_by("start"), sort_by("end")), split_at_gaps)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them sorted by start."""

    def to_span(pair: Column) -> Column:
        start = pair["opening"]["start"]
        end = pair["closing"]["end"]
        return struct(start.alias("start"), end.alias("end"))

    return transform(span_boundaries(spans), to_span)


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def replace_spans(spans: Column, replacement: str = "") -> Column:
    """Replace spans in the `text` column. Spans must use code point offsets and be sorted by start.

    `replacement` may reference span fields, as in `<{kind}>`. Overlapping spans are replaced once.
    """

    def replace_in_text(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], replacement.format_map(span)]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def replace_in_batch(
        texts: list[bytes], span_lists: list[list[dict] | None]
    ) -> list[str]:
        return [
            replace_in_text(text.decode(), text_spans or [])
            for text, text_spans in zip(texts, span_lists)
        ]

    return map_text_batches(replace_in_batch, "string", spans)
