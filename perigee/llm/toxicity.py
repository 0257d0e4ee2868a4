"""Score document toxicity using fuzzy lexicon matching and context weighting.

The lexicon holds curated terms and terms learned from labels, in any language. Each match is
weighted by its context: quoted, reported or negated insults are down-weighted, and insults aimed
at someone are up-weighted. A logistic regression converts the weighted matches to a probability.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, pmod, sqrt, struct

from perigee.llm.documents import (
    join_results,
    document_key,
    normalized_text,
    with_label,
)
from perigee.llm.fuzzy_terms import TermAutomaton
from perigee.llm.texts import (
    CHUNK_BYTES,
    LETTERS_AND_DIGITS,
    Words,
    chunk_slices,
    map_text_batches,
    run_start_mask,
)
from perigee.runtime.scratch import materialize
from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Common English insults, used as the default curated terms.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)
# Benign English words within the allowed edit distance of one of those insults.
FUZZY_MATCH_ALLOWLIST = (
    "batch",
    "birch",
    "botch",
    "butch",
    "crown",
    "discussing",
    "digesting",
    "idiom",
    "laser",
    "loner",
    "looser",
    "lose",
    "loses",
    "lover",
    "lower",
    "moon",
    "mormon",
    "morn",
    "wordless",
    "workless",
)
# English context words that change the weight of a nearby match.
SECOND_PERSON_WORDS = frozenset(b"you your yours yourself yourselves u ur".split())
REPORTED_SPEECH_WORDS = frozenset(
    b"called calling insult means quote quoted said saying says slur term word wrote".split()
)
NEGATION_WORDS = frozenset(b"aren isn never no nobody not wasn".split())

CONTEXT_WORDS = 4
ADDRESSED = 2.0
REPORTED = 0.4
DENIED = 0.2
QUOTED = 0.2

# Default weights before training: the intercept, then the count weights and the density weights
# for curated, misspelled curated, learned and misspelled learned terms.
PRIOR_WEIGHTS = np.array([-4.0, 1.5, 1.5, 1.0, 0.0, 1.5, 1.2, 1.0, 0.0])
_N_KINDS = 4
_COUNTS = ("seen", "toxic", "spare_seen", "spare_toxic")

_QUOTATION_MARKS = "“”„«»"
_WIDE_PUNCTUATION = re.compile(r"[\xa0-\xbf\N{EN QUAD}-\N{NOMINAL DIGIT SHAPES}]")


@dataclass(frozen=True)
class Lexicon:
    """Lowercase abusive terms, plus an allowlist (`innocent`) excluded from fuzzy matching.

    Terms of five or more letters allow one edit; curated terms of nine or more allow two.
    """

    curated: Sequence[str] = INSULTS
    learned: Sequence[str] = ()
    innocent: frozenset[str] = frozenset(FUZZY_MATCH_ALLOWLIST)

    @cached_property
    def _automaton(self) -> TermAutomaton:
        curated = [(term, (len(term) >= 5) + (len(term) >= 9)) for term in self.curated]
        return TermAutomaton(
            curated + [(term, int(len(term) >= 5)) for term in self.learned]
        )

    def kind_of(self, word: bytes) -> int:
        """Return the match kind: 0 curated, 1 fuzzy curated, 2 learned, 3 fuzzy learned, -1 none."""
        decoded = word.decode()
        match = self._automaton.match(decoded)
        if match is None or (match[0] and decoded in self.innocent):
            return -1
        edit_distance, term_index = match
        return 2 * (term_index >= len(self.curated)) + (edit_distance > 0)

    def evidence(self, texts: list[bytes]) -> np.ndarray:
        """Return one feature vector per text, in the same order as `PRIOR_WEIGHTS`."""
        words = _words(texts)
        kinds = words.mapped(self.kind_of, np.int8)
        hits = np.flatnonzero(kinds >= 0)
        totals = np.zeros((len(texts), _N_KINDS))
        np.add.at(
            totals, (words.text_of[hits], kinds[hits]), _context_weights(words, hits)
        )
        densities = 400 * totals / (words.counts[:, None] + 50)
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(totals), np.log1p(densities)]
        )


def _words(texts: list[bytes]) -> Words:
    def to_ascii(match: re.Match) -> str:
        return '"' if match[0] in _QUOTATION_MARKS else " "

    normalized = [
        _WIDE_PUNCTUATION.sub(to_ascii, text.decode().lower()).encode()
        for text in texts
    ]
    return Words(normalized, LETTERS_AND_DIGITS)


def _context_weights(words: Words, hits: np.ndarray) -> np.ndarray:
    """Weight each matched word by its context window and whether it is quoted."""
    weights = np.ones(len(hits))
    text_ids = words.text_of[hits]
    starts = np.maximum(hits - CONTEXT_WORDS, words.first[text_ids])
    stops = np.minimum(hits + CONTEXT_WORDS + 1, words.first[text_ids + 1])
    for i, (start, hit, stop) in enumerate(
        zip(starts.tolist(), hits.tolist(), stops.tolist())
    ):
        window = words.between(start, stop)
        if not NEGATION_WORDS.isdisjoint(window[: hit - start]):
            weights[i] = DENIED
        elif not REPORTED_SPEECH_WORDS.isdisjoint(window):
            weights[i] = REPORTED
        elif not SECOND_PERSON_WORDS.isdisjoint(window):
            weights[i] = ADDRESSED
    return np.where(
        _is_quoted(words, words.starts[hits]), QUOTED * np.minimum(weights, 1), weights
    )


def _is_quoted(words: Words, offsets: np.ndarray) -> np.ndarray:
    """Return whether each byte offset is between an opening and a closing quote on its line."""
    data = np.frombuffer(words.data, np.uint8)
    quotes = np.flatnonzero(data == ord('"'))
    newlines = np.flatnonzero(data == ord("\n"))
    line = np.searchsorted(newlines, offsets)
    quotes_before = np.searchsorted(quotes, offsets)
    is_open = (quotes_before - np.searchsorted(quotes, newlines[line - 1])) % 2 == 1
    return is_open & (np.searchsorted(quotes, newlines[line]) > quotes_before)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its feature weights. The defaults work without training."""

    lexicon: Lexicon = Lexicon()
    weights: Sequence[float] = tuple(PRIOR_WEIGHTS)

    def score(self) -> Column:
        """Return the probability that `text` is toxic. Null or empty text has no matches."""
        lexicon = self.lexicon
        weights = np.array(self.weights)
        return map_text_batches(
            lambda texts: _sigmoid(lexicon.evidence(texts) @ weights), "double"
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    curated: Sequence[str] = INSULTS,
    max_terms: int = 20_000,
    max_examples: int = 200_000,
) -> ToxicityModel:
    """Train on the documents with a `toxic` label in `labels`, counting duplicate texts once.

    Learns at most `max_terms` terms and `max_terms` allowlist words. The weights must generalise
    to unseen text, so they are fitted on a 25% holdout, capped at a deterministic sample of
    `max_examples` documents, using a lexicon learned from the other 75%.
    Returns the default model if there are no labels.
    """
    labelled = with_label(docs.select("doc_id", document_key()), labels, "toxic")
    text_hash = col("document.text_hash")
    examples = materialize(
        labelled.groupBy(text_hash, "label")
        .agg(F.min("document.doc_id").alias("doc_id"))
        .select(struct("doc_id", "text_hash").alias("document"), "label")
    )

    def join_texts(df: DataFrame) -> DataFrame:
        return join_results(docs.select("doc_id", "text"), document_key(), df, "inner")

    is_holdout = pmod(text_hash, 4) == 0
    keyed_docs = join_texts(examples).withColumn("document", document_key())
    counts = materialize(
        keyed_docs.select(
            normalized_text().cast("binary").alias("text"),
            "label",
            is_holdout.alias("spare"),
        )
        .mapInArrow(_count_documents, f"text string, {' long, '.join(_COUNTS)} long")
        .groupBy("text")
        .agg(*[F.sum(name).alias(name) for name in _COUNTS])
        .where(col("seen") > 1)
    )
    train_counts = {
        name: col(name) - col(f"spare_{name}") for name in ("seen", "toxic")
    }
    base_rate = examples.agg(avg("label")).first()[0] or 0.0
    lexicon, train_lexicon = (
        _learn_lexicon(df.where(col("seen") > 1), base_rate, curated, max_terms)
        for df in (counts, counts.withColumns(train_counts))
    )

    sample = materialize(
        examples.where(is_holdout).orderBy(text_hash, "label").limit(max_examples)
    )
    features = map_text_batches(
        lambda texts: list(train_lexicon.evidence(texts)), "array<double>"
    )
    features_df = (
        join_texts(sample)
        .select("doc_id", "label", features.alias("evidence"))
        .distinct()
    )
    return ToxicityModel(lexicon, _fit_weights(features_df.toArrow().sort_by("doc_id")))


def _learn_lexicon(
    counts: DataFrame, base_rate: float, curated: Sequence[str], max_terms: int
) -> Lexicon:
    """Learn words whose toxic rate (Wilson lower bound) is at least halfway from `base_rate` to 1."""
    toxic_count = col("toxic")
    doc_count = col("seen")

    def collect_top_words(words: DataFrame) -> list[str]:
        top = words.orderBy(desc(doc_count), "text").limit(max_terms)
        return top.toArrow()["text"].to_pylist()

    candidates = counts.where(
        _wilson_lower_bound(toxic_count, doc_count) >= (1 + base_rate) / 2
    )
    draft = Lexicon(
        curated, [word for word in collect_top_words(candidates) if word not in curated]
    )
    is_match = map_text_batches(
        lambda words: [draft.kind_of(word) >= 0 for word in words], "boolean"
    )
    allowlist = collect_top_words(
        counts.where(2 * toxic_count <= doc_count).where(is_match)
    )
    return Lexicon(curated, draft.learned, draft.innocent.union(allowlist))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequencies per chunk: total, toxic, holdout and toxic holdout."""
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), CHUNK_BYTES
        ):
            words = _words(batch["text"][chunk].to_pylist())
            vocabulary, vocab_indices = words.vocabulary
            pairs = np.sort(words.text_of << 32 | vocab_indices)
            pairs = pairs[run_start_mask(pairs)]
            word_ids = pairs & 0xFFFFFFFF
            text_ids = pairs >> 32
            is_toxic = np.asarray(batch["label"][chunk])[text_ids] == 1
            is_holdout = np.asarray(batch["spare"][chunk])[text_ids]
            subsets = (
                word_ids,
                word_ids[is_toxic],
                word_ids[is_holdout],
                word_ids[is_holdout & is_toxic],
            )
            counts = [np.bincount(ids, minlength=len(vocabulary)) for ids in subsets]
            yield pa.record_batch(
                [pa.array(vocabulary, pa.string()), *counts], ["text", *_COUNTS]
            )


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 1.645) -> Column:
    margin = z * sqrt(successes * (1 - successes / trials) + z**2 / 4)
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _fit_weights(examples: pa.Table) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with an N(`PRIOR_WEIGHTS`, I) prior."""
    features = (
        pc.list_flatten(examples["evidence"]).to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
    )
    labels = examples["label"].to_numpy()
    weights = PRIOR_WEIGHTS.copy()
    for _ in range(200):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (probs - labels) + weights - PRIOR_WEIGHTS
        hessian = (features.T * probs * (1 - probs)) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, 4 * np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(weights.tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
