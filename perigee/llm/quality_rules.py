"""Quality rules with statistically calibrated cutoffs, using only built-in Spark functions.

Cutoff selection follows "Learn then Test" (Angelopoulos et al., 2021). A candidate is a rule set
at one strictness level. It is certified for a stratum if an exact binomial test on labelled good
documents bounds its false rejection rate. A stricter candidate rejects everything a looser one
does, so each rule set is a fixed-sequence test; a Bonferroni correction covers sets and strata.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    col,
    concat,
    concat_ws,
    create_map,
    exp,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    min_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from perigee.functions.arrays import bind_once
from perigee.llm.documents import join_results, normalized_text, with_label
from perigee.runtime.scratch import materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
CALIBRATION_STEPS = 20

# In Java regexes, whitespace is the space character plus tab through carriage return.
_WORD = r"\S+"
_LETTERLESS_WORD = r"(?<!\S)[^\s\p{L}]++(?!\S)"


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose `count` / `per` ratio exceeds a cutoff in the given range."""

    name: str
    count: str
    per: str
    strictest: float
    loosest: float

    def ratio(self) -> Column:
        return col(self.count) / greatest(self.per, lit(1))

    def cutoff(self, step: Column) -> Column:
        """Interpolate the cutoff for a step from 0 (strictest) to `CALIBRATION_STEPS` (loosest)."""
        return (
            self.strictest + (self.loosest - self.strictest) * step / CALIBRATION_STEPS
        )


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1, 1.0),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.4, 0.9),
    Rule("capitals", "n_capitals", "word_chars", 0.3, 0.9),
    Rule("letterless_words", "n_letterless_words", "n_words", 0.2, 0.8),
    Rule("long_words", "word_chars", "n_words", 12.0, 24.0),
    Rule("short_words", "n_words", "word_chars", 0.4, 0.9),
)


def measure(docs: DataFrame, stratum: Column) -> DataFrame:
    """Return `doc_id`, `stratum`, `text_hash`, all counts and `base_failed` for each input row.

    Words are split on ASCII whitespace; a null text has none. `n_dup_lines` counts non-blank lines
    that duplicate an earlier line, and `n_repeat_words` counts words covered by repeated n-grams.
    `base_failed` flags texts with under `MIN_WORDS` words or over `MAX_REPEAT_PERCENT` repetition.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select(
        "doc_id", stratum.alias("stratum"), normalized_text().alias("text")
    ).select(
        "*",
        regexp_extract_all(text, lit(_WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD)).alias("lines"),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_letterless_words": regexp_count(text, lit(_LETTERLESS_WORD)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    # A generator stops the optimizer from inlining these counts into downstream expressions.
    metrics = struct(
        *[count.cast("long").alias(name) for name, count in counts.items()]
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    text_hash = xxhash64(text).alias("text_hash")
    return tokenized.select(
        "doc_id", "stratum", text_hash, inline(array(metrics))
    ).withColumn("base_failed", (col("n_words") < MIN_WORDS) | too_repetitive)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams, matching by hash and then verifying by text."""

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(concat(*ngram_at(start))).cast("long"), 32).bitwiseOR(
            start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(
            transform(starts, count_non_overlapping), lit(0), lambda acc, n: acc + n
        )

    hashed = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = _elements_with_duplicate_key(
        hashed, lambda packed: shiftright(packed, 32)
    )
    repeated = _elements_with_duplicate_key(
        transform(candidates, unpack_ngram), lambda ngram: ngram["phrase"]
    )
    n_covered = bind_once(sort_array(repeated["start"]), count_covered_words)
    return when(size(words) > REPEAT_WINDOW, n_covered).otherwise(0)


def _elements_with_duplicate_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements whose `key` occurs more than once. `key` must be the leading sort key."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, i - 1)), key(get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return bind_once(sort_array(values), filter_duplicates)


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate each stratum's `cutoffs` (a map keyed by rule) on documents with a `quality` label.

    At the given `confidence`, jointly over all strata, the cutoffs reject at most
    `max_false_rejection` of the good documents that pass the base rules, assuming the labelled
    ones are an independent sample. Duplicate texts add no evidence, so they count once per stratum.

    The candidates are the full rule set and each leave-one-out subset. The certified candidate
    with the fewest errors on the labels is selected; ties go to more rules, then to stricter
    cutoffs. Strata with too few labels to certify a candidate are omitted. The remaining columns
    hold the supporting test statistics.
    """
    rule_sets = [
        list(rules),
        *([r for r in rules if r != excluded] for excluded in rules),
    ]
    holdout = with_label(metrics.where(~col("base_failed")), labels, "quality")
    candidates = materialize(
        _count_rejections(holdout.drop("doc_id").distinct(), rule_sets)
    )
    n_strata = candidates.where((col("rule_set") == 0) & (col("step") == 0)).count()
    alpha = (1 - confidence) / (max(n_strata, 1) * len(rule_sets))

    p_value = binomial_cdf(col("good_rejected"), col("n_good"), max_false_rejection)
    certified = candidates.withColumn("p_value", p_value).where(col("p_value") <= alpha)
    sort_key = struct(col("good_rejected") - col("bad_rejected"), "rule_set", "step")
    stat_columns = ["n_good", "good_rejected", "bad_rejected", "p_value"]
    best = min_by(struct("rule_set", "step", *stat_columns), sort_key).alias("best")

    def build_cutoff_map(rule_set: list[Rule]) -> Column:
        pairs = [(lit(rule.name), rule.cutoff(col("best.step"))) for rule in rule_set]
        return create_map(*[item for pair in pairs for item in pair])

    cutoffs = array(*map(build_cutoff_map, rule_sets))[col("best.rule_set")].alias(
        "cutoffs"
    )
    best_per_stratum = certified.groupBy("stratum").agg(best)
    return best_per_stratum.select(
        "stratum", cutoffs, *[f"best.{name}" for name in stat_columns]
    )


def _count_rejections(holdout: DataFrame, rule_sets: list[list[Rule]]) -> DataFrame:
    """Count the rejected good and bad documents for each stratum, rule set and step."""
    steps = sequence(lit(0), lit(CALIBRATION_STEPS))

    def count_failed_steps(rule: Rule) -> Column:
        return size(F.filter(steps, lambda step: rule.ratio() > rule.cutoff(step)))

    failed_steps = [
        array_max(array(lit(0), *map(count_failed_steps, rules))) for rules in rule_sets
    ]
    histogram = (
        holdout.select(
            "stratum", "label", posexplode(array(*failed_steps)).alias("rule_set", "n")
        )
        .groupBy("stratum", "rule_set", "n")
        .agg(F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad"))
    )
    is_rejected = (col("n") > col("step")).cast("int")
    return (
        histogram.withColumn("step", explode(steps))
        .groupBy("stratum", "rule_set", "step")
        .agg(
            F.sum("good").alias("n_good"),
            F.sum(col("good") * is_rejected).alias("good_rejected"),
            F.sum(col("bad") * is_rejected).alias("bad_rejected"),
        )
    )


def binomial_cdf(max_successes: Column, trials: Column, p: float) -> Column:
    """Return the exact binomial P(X <= `max_successes`), computing each term in log space."""

    def add_term(state: Column, successes: Column) -> Column:
        log_ratio = log((trials - successes) / (successes + 1)) + math.log(p / (1 - p))
        total = state["total"] + exp(state["log_term"])
        return struct(
            total.alias("total"), (state["log_term"] + log_ratio).alias("log_term")
        )

    initial = struct(
        lit(0.0).alias("total"), (trials * math.log1p(-p)).alias("log_term")
    )
    return aggregate(sequence(lit(0), max_successes), initial, add_term)["total"]


def apply_quality_rules(
    metrics: DataFrame, calibration: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add `failed_rules` and a `kept` flag for rows that pass both the calibrated and base rules.

    A ratio equal to its cutoff passes. Null is treated as its own stratum, and strata without
    cutoffs are checked against the base rules only.
    """
    join_key = struct("stratum")
    joined = join_results(
        metrics,
        join_key,
        materialize(calibration.select(join_key.alias("key"), "cutoffs")),
    )
    failures = [
        when(rule.ratio() > col("cutoffs")[rule.name], rule.name) for rule in rules
    ]
    return (
        joined.withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop("cutoffs")
    )
