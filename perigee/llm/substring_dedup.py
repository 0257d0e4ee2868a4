"""Hash-based substring deduplication: removes text that occurs earlier in the corpus.

Text units are normalised, hashed and grouped by digest across the corpus, and all but the earliest
occurrence are removed at their original offsets. Lines or paragraphs alone would miss a passage
pasted into the middle of one, so word n-grams serve as a second kind of unit. Their start positions
are content-defined (by winnowing), so they line up in every copy of a passage. These n-grams may
not reach the ends of the passage, so a second pass checks every n-gram around each span boundary.
"""

import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    min_by,
    stack,
    struct,
)

from perigee.llm import spans
from perigee.llm.documents import join_results, document_key
from perigee.llm.texts import NON_SPACE, Words, map_text_batches, run_start_mask
from perigee.operators.skew import build_hot_key_predicate
from perigee.runtime.scratch import materialize
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

LINE_SEPARATOR = rb"\n"
PARAGRAPH_SEPARATOR = rb"\n[ \t\r]*\n"

_UNITS_SCHEMA = "array<struct<high: long, low: long, start: int, end: int>>"


@dataclass(frozen=True)
class SegmentationConfig:
    """Controls how texts are split into units. Matching ignores ASCII case and whitespace type.

    Each `separator`-delimited segment of at least `min_words` words is a unit. So are n-grams of
    `min_words` words, selected so that any passage of `passage_words` words contains one and at
    most `margin_words` at either end are uncovered. Set `passage_words` to None to disable n-grams.
    """

    separator: bytes = LINE_SEPARATOR
    min_words: int = 32
    passage_words: int | None = 50

    def __post_init__(self):
        if not 0 < self.min_words <= (self.passage_words or self.min_words):
            raise ValueError("min_words must lie between 1 and passage_words")

    @property
    def margin_words(self) -> int:
        """The maximum number of words a duplicate passage can extend past its outermost unit."""
        return (self.passage_words or self.min_words) - self.min_words

    def digest(self, texts: list[bytes]) -> pa.Array:
        """Return each text's units as the two halves of a 128-bit digest and a code point span."""
        words = _split_words(texts)
        return _hash_units(
            words, np.concatenate([self._stretches(words), self._runs(words)])
        )

    def digest_margins(
        self, texts: list[bytes], boundaries: list[list[int]]
    ) -> pa.Array:
        """Like `digest`, but for all n-grams extending up to `margin_words` past `boundaries`."""
        words = _split_words(texts)
        text_starts, starts, ends = _to_code_point_offsets(
            words.data, words.text_starts, words.starts, words.ends
        )
        text_idx = np.repeat(np.arange(len(texts)), list(map(len, boundaries)))[:, None]
        offsets = (
            text_starts[text_idx]
            + np.fromiter(chain.from_iterable(boundaries), np.int64)[:, None]
        )
        word_idx = np.searchsorted(ends, offsets)
        shifts = np.arange(1, self.margin_words + 1)
        first = np.where(
            starts[word_idx] == offsets,
            word_idx - shifts,
            word_idx + shifts + 1 - self.min_words,
        )
        stop = first + self.min_words
        in_bounds = (first >= words.first[text_idx]) & (
            stop <= words.first[text_idx + 1]
        )
        return _hash_units(words, np.column_stack([first[in_bounds], stop[in_bounds]]))

    def _stretches(self, words: Words) -> np.ndarray:
        separator_offsets = [
            match.start() for match in re.finditer(self.separator, words.data)
        ]
        bounds = np.union1d(
            np.searchsorted(words.starts, separator_offsets), words.first
        )
        return np.column_stack([bounds[:-1], bounds[1:]])[
            np.diff(bounds) >= self.min_words
        ]

    def _runs(self, words: Words) -> np.ndarray:
        if self.passage_words is None:
            return np.empty((0, 2), np.int64)
        _, winnowed_starts, _ = words.winnow(self.passage_words, self.min_words)
        # Include each text's first and last n-gram so that exact duplicates are removed entirely.
        long_texts = np.flatnonzero(words.counts >= self.min_words)
        boundary_starts = [
            words.first[long_texts],
            words.first[long_texts + 1] - self.min_words,
        ]
        starts = np.concatenate(
            [winnowed_starts[run_start_mask(winnowed_starts)], *boundary_starts]
        )
        return np.column_stack([starts, starts + self.min_words])


def _split_words(texts: list[bytes]) -> Words:
    return Words([text.lower() for text in texts], NON_SPACE)


def _hash_units(words: Words, ranges: np.ndarray) -> pa.Array:
    """Hash each distinct range of word indices into a unit, and group the units by text."""
    packed = np.sort(ranges[:, 0] << 32 | ranges[:, 1])
    packed = packed[run_start_mask(packed)]
    first, stop = packed >> 32, packed & 0xFFFFFFFF

    hashes = words.hashes.data
    slices = map(slice, first.tolist(), stop.tolist())
    digests = b"".join(
        [xxhash.xxh3_128_digest(hashes[word_slice]) for word_slice in slices]
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    byte_offsets = (
        words.text_starts[words.text_of[first]],
        words.starts[first],
        words.ends[stop - 1],
    )
    text_start, start, end = _to_code_point_offsets(words.data, *byte_offsets)
    fields = [
        high,
        low,
        (start - text_start).astype(np.int32),
        (end - text_start).astype(np.int32),
    ]
    units = pa.StructArray.from_arrays(fields, ["high", "low", "start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(first, words.first).astype(np.int32), units
    )


def _to_code_point_offsets(data: bytes, *byte_offsets: np.ndarray) -> list[np.ndarray]:
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
    return [
        offsets - np.searchsorted(continuations, offsets) for offsets in byte_offsets
    ]


def remove_duplicate_substrings(
    docs: DataFrame,
    config: SegmentationConfig = SegmentationConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Add `removed_spans` (code point offsets in the original text) and the remaining `kept_text`.

    The first occurrence of each unit is kept, ordered by `rank` (if given), `doc_id` and position,
    nulls first. Duplicates within a document are also removed. Rows with the same id and text count
    as one document and get the same result. Null texts become empty, and texts with no units are
    left unchanged.
    """
    ranked = docs.select(
        (lit(0) if rank is None else rank).alias("rank"), "doc_id", "text"
    )
    duplicates = _find_duplicate_occurrences(
        ranked, map_text_batches(config.digest, _UNITS_SCHEMA)
    )
    if config.margin_words:
        duplicates = _extend_duplicate_spans(duplicates, ranked, config)

    merged = spans.merge_spans(collect_set(struct("start", "end"))).alias(
        "removed_spans"
    )
    return (
        join_results(
            docs,
            document_key(),
            materialize(duplicates.groupBy("document").agg(merged)),
        )
        .withColumn("removed_spans", coalesce("removed_spans", array()))
        .withColumn("kept_text", spans.replace_spans(col("removed_spans")))
    )


def _extend_duplicate_spans(
    duplicates: DataFrame, ranked: DataFrame, config: SegmentationConfig
) -> DataFrame:
    """Return the merged spans of `duplicates`, plus duplicate n-grams extending past them.

    N-grams are hashed at each span boundary and at the matching boundary of the kept occurrence.
    """
    outer_spans = spans.span_boundaries(
        collect_set(struct("start", "end", "first"))
    ).alias("of")
    intervals = materialize(
        duplicates.groupBy("document").agg(outer_spans).select("document", inline("of"))
    )
    boundary_columns = [
        ("document", "opening.start"),
        ("document", "closing.end"),
        ("opening.first.document", "opening.first.start"),
        ("closing.first.document", "closing.first.end"),
    ]
    boundaries = (
        intervals.select(
            stack(lit(len(boundary_columns)), *chain(*boundary_columns)).alias(
                "document", "edge"
            )
        )
        .groupBy("document")
        .agg(collect_set("edge").alias("edges"))
    )
    margins = _find_duplicate_occurrences(
        join_results(ranked, document_key(), materialize(boundaries), "inner"),
        map_text_batches(config.digest_margins, _UNITS_SCHEMA, col("edges")),
    )
    return margins.drop("first").union(
        intervals.select("document", "opening.start", "closing.end")
    )


def _find_duplicate_occurrences(ranked: DataFrame, units: Column) -> DataFrame:
    """Return each duplicate's `document`, `start`, `end` and `first` occurrence, in one shuffle.

    The few hot digests that would skew a task skip the shuffle: their earliest occurrence is
    aggregated map-side and broadcast.
    """
    hashed = materialize(ranked.select("rank", document_key(), units.alias("units")))
    occurrences = hashed.select("rank", "document.*", inline("units"))
    digest_columns = ["high", "low"]
    document = struct("doc_id", "text_hash").alias("document")
    location = struct(document, "start", "end")

    is_hot = build_hot_key_predicate(occurrences, digest_columns)
    non_hot_rows = occurrences if is_hot is None else occurrences.where(~is_hot)
    window = Window.partitionBy(*digest_columns).orderBy(
        "rank", "doc_id", "text_hash", "start"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_first = non_hot_rows.withColumn(
        "first", F.first(location).over(running_window)
    )
    if is_hot is not None:
        hot_rows = occurrences.where(is_hot)
        earliest = hot_rows.groupBy(*digest_columns).agg(
            min_by(location, struct("rank", location)).alias("first")
        )
        with_first = with_first.unionByName(
            hot_rows.join(broadcast(earliest), digest_columns)
        )
    return with_first.where(location != col("first")).select(
        document, "start", "end", "first"
    )
