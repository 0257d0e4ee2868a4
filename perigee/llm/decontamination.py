"""Detect benchmark contamination in training documents using winnowing.

Each window of words is fingerprinted by the minimum hash of its k-grams, so a document containing a
benchmark window is guaranteed to contain its fingerprint. The two sides are joined on fingerprint,
and each hit is extended to the full window and verified word by word. A size-bounded bit filter
prunes nearly all clean-text fingerprints before the join, with false positives but no false negatives.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    struct,
)

from perigee.llm import spans
from perigee.llm.documents import join_results, document_key
from perigee.llm.texts import (
    LETTERS_AND_DIGITS,
    Words,
    map_text_batches,
    run_start_mask,
)
from perigee.operators.joins import join_many_to_many, size_aware_lookup
from perigee.runtime.scratch import materialize
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

FILTER_BITS_PER_WINDOW = 1024
MAX_FILTER_BYTES = 16 << 20

_WINDOWS_SCHEMA = "array<struct<fingerprint: long, lead: int, words: array<string>>>"
_SEEDS_SCHEMA = "array<struct<fingerprint: long, position: int, origin: int, context: array<string>>>"


@dataclass(frozen=True)
class WinnowingConfig:
    """Matches span `window_words` words, or the whole item if shorter. `gram_words` only affects cost."""

    window_words: int = 10
    gram_words: int = 6

    def windows(self, items: list[bytes]) -> list[list[tuple]]:
        """Return each item's windows as (fingerprint, its word offset in the window, words)."""
        words = _split_words(items)
        lengths = np.minimum(words.counts, self.window_words)
        windows_by_item = [[] for _ in items]
        for length in set(lengths.tolist()) - {0}:
            winnowed = np.column_stack(
                words.winnow(length, min(length, self.gram_words))
            )
            item_indices = words.text_of[winnowed[:, 0]]
            for start, position, fingerprint in winnowed[
                lengths[item_indices] == length
            ].tolist():
                window = words.between(start, start + length)
                windows_by_item[words.text_of[start]].append(
                    (fingerprint, position - start, window)
                )
        return windows_by_item

    def seeds(
        self, texts: list[bytes], lengths: list[int], bit_filter: Broadcast
    ) -> list[tuple]:
        """Return each text's word count and the fingerprints that pass the filter.

        Each fingerprint comes with its position and a context covering every window that could
        have selected it. `origin` is the start position of that context.
        """
        words = _split_words(texts)
        seeds_by_text = [[] for _ in texts]
        for length in lengths:
            gram_size = min(length, self.gram_words)
            _, positions, fingerprints = words.winnow(length, gram_size)
            selected = np.column_stack([positions, fingerprints])[
                run_start_mask(positions)
            ]
            for position, fingerprint in selected[
                _might_contain(selected[:, 1], bit_filter.value)
            ].tolist():
                text_index = words.text_of[position]
                start, end = words.first[text_index : text_index + 2].tolist()
                origin = max(position - (length - gram_size), start)
                context = words.between(origin, min(position + length, end))
                seeds_by_text[text_index].append(
                    (fingerprint, position - start, origin - start, context)
                )
        return list(zip(words.counts.tolist(), seeds_by_text))


def _split_words(texts: list[bytes]) -> Words:
    return Words([text.lower() for text in texts], LETTERS_AND_DIGITS)


def _build_filter(windows: DataFrame) -> np.ndarray:
    """Build a bit filter with one bit per fingerprint, aggregated in Spark into 64-bit cells."""
    n_cells = min(
        windows.count() * FILTER_BITS_PER_WINDOW // 64 + 1, MAX_FILTER_BYTES // 8
    )
    cell = pmod(shiftright("fingerprint", 6), n_cells).alias("cell")
    bits = expr("bit_or(shiftleft(1L, int(fingerprint & 63)))").alias("bits")
    nonzero_cells = windows.groupBy(cell).agg(bits).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return cells


def _might_contain(fingerprints: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (cells[(fingerprints >> 6) % len(cells)] >> (fingerprints & 63)) & 1 == 1


def _extend_seeds(seeds: DataFrame, windows: DataFrame) -> DataFrame:
    """Extend seeds to candidate windows: one row per `document` and `phrase`, with its `spans`.

    Windows that share a fingerprint have only a few distinct (offset, length) shapes. Extending each
    seed once per shape avoids a cross product of documents and items for common phrases.
    """
    shape = struct("lead", size("words").alias("length"))
    shapes = materialize(
        windows.groupBy("fingerprint").agg(collect_set(shape).alias("shapes"))
    )
    start = col("position") - col("lead")
    context_offset = start - col("origin")
    span = struct(start.alias("start"), (start + col("length")).alias("end"))
    phrase = array_join(F.slice("context", context_offset + 1, "length"), " ").alias(
        "phrase"
    )
    return (
        size_aware_lookup(seeds, shapes, ["fingerprint"])
        .select("*", inline("shapes"))
        .where(context_offset.between(0, size("context") - col("length")))
        .groupBy("document", phrase)
        .agg(collect_set(span).alias("spans"))
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, method: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return `document`, `doc_id`, `n_words`, `hit_spans`, `n_hit` and `items` for each input row.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. `hit_spans` are
    word ranges covering every occurrence of a window from a benchmark item's `text`. `items` lists the
    matching `item_id`s as sorted distinct strings, with null mapped to the empty string. Null and
    empty texts have no words on either side, and an empty benchmark produces no matches.
    """
    item = coalesce(col("item_id").cast("string"), lit("")).alias("item")
    item_windows = benchmark.select(
        item, map_text_batches(method.windows, _WINDOWS_SCHEMA).alias("windows")
    )
    windows = materialize(item_windows.select("item", inline("windows")).distinct())
    lengths = sorted(windows.agg(collect_set(size("words"))).first()[0])
    bit_filter = docs.sparkSession.sparkContext.broadcast(_build_filter(windows))

    find_seeds = partial(method.seeds, lengths=lengths, bit_filter=bit_filter)
    seeds_expr = map_text_batches(
        find_seeds, f"struct<n_words: long, seeds: {_SEEDS_SCHEMA}>"
    )
    doc_seeds = materialize(
        docs.select(document_key(), seeds_expr.alias("of")).select("document", "of.*")
    )
    candidates = materialize(
        _extend_seeds(doc_seeds.select("document", inline("seeds")), windows)
    )

    phrases = windows.select(array_join("words", " ").alias("phrase"), "item")
    hits = (
        join_many_to_many([candidates, phrases], "phrase")
        .groupBy("document")
        .agg(
            spans.merge_spans(flatten(collect_set("spans"))).alias("hit_spans"),
            sort_array(collect_set("item")).alias("items"),
        )
    )
    hit_spans = coalesce("hit_spans", array())
    return join_results(doc_seeds, col("document"), materialize(hits)).select(
        "document",
        "document.doc_id",
        "n_words",
        hit_spans.alias("hit_spans"),
        spans.total_length(hit_spans).alias("n_hit"),
        coalesce("items", array()).alias("items"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, method: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Drop rows in which `find_contamination` finds a match, leaving the rest unchanged."""
    report = find_contamination(docs, benchmark, method)
    contaminated = report.where(col("n_hit") > 0).select("document").distinct()
    return join_results(docs, document_key(), materialize(contaminated), "left_anti")
