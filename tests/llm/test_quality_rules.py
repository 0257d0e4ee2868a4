import math
from collections import Counter
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from perigee.llm.quality_rules import (
    binomial_cdf,
    calibrate,
    apply_quality_rules,
    measure,
)
from perigee.runtime.scratch import materialize
from tests.llm.corpora import (
    ascii_words,
    collect_multiset,
    documents,
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(text: str | None) -> tuple:
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force_without_python_udfs(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "ab ", "A\n", "#\t", "\n", " \n", "é\xa0"]
    rows = [(i, "".join(rng.choices(fragments[: 2 + i % 7], k=i))) for i in range(150)]
    rows += [*make_edge_case_rows(), (200, "ab c d e f x a bc d e f")]
    metrics_df = measure(
        with_conflicting_columns(documents(spark, rows)), lit(None).cast("string")
    )

    expected = Counter((doc_id, *brute_force(text)) for doc_id, text in rows)
    assert collect_multiset(metrics_df.select("doc_id", *BASE_COLUMNS)) == expected
    assert "Python" not in metrics_df._jdf.queryExecution().executedPlan().toString()


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 10), (3, 10), (10, 10), (4, 200), (180, 4000)]
    cases_df = spark.createDataFrame(cases, "k long, n long")
    p = Fraction(1, 20)
    for k, n, cdf in cases_df.withColumn(
        "p", binomial_cdf(col("k"), col("n"), 0.05)
    ).collect():
        exact = sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert cdf == pytest.approx(float(exact), rel=1e-9)


def test_calibration_selects_only_cutoffs_supported_by_stratum_labels(spark):
    good_texts_by_lang = {
        None: [generate_prose(i, 40) for i in range(200)],
        "markup": [generate_prose(i, 40).replace(" ", "<> ") for i in range(200)],
        "rare": [generate_prose(i, 40) for i in range(40)],
    }
    bad_texts = [generate_low_quality_text(1, 60), generate_low_quality_text(2, 60)]
    rows, labels = [], []
    for lang, texts in good_texts_by_lang.items():
        for text in texts + bad_texts:
            labels.append((len(rows), int(text not in bad_texts)))
            rows.append((len(rows), text, lang))
    metrics_df = materialize(
        measure(documents(spark, rows, ", lang string"), col("lang"))
    )
    calibration_df = materialize(
        calibrate(metrics_df, spark.createDataFrame(labels, ["doc_id", "quality"]))
    )

    by_stratum = {row.stratum: row for row in calibration_df.collect()}
    assert set(by_stratum) == {None, "markup"}
    assert (
        "symbols" in by_stratum[None].cutoffs
        and "symbols" not in by_stratum["markup"].cutoffs
    )
    assert by_stratum[None].p_value == pytest.approx(0.95**200)

    rejected = (
        apply_quality_rules(metrics_df, calibration_df).where("NOT kept").collect()
    )
    assert Counter((row.stratum, *row.failed_rules) for row in rejected) == Counter(
        [(None, "capitals"), (None, "symbols"), ("markup", "capitals")]
    )


def test_more_strata_require_more_labels_per_stratum(spark):
    rows = [(i, generate_prose(i, 30), f"lang{i // 100}") for i in range(200)]
    metrics_df = materialize(
        measure(documents(spark, rows, ", lang string"), col("lang"))
    )
    labels = spark.range(200).select(col("id").alias("doc_id"), lit(1).alias("quality"))
    assert calibrate(metrics_df.where("doc_id < 100"), labels).count() == 1
    assert calibrate(metrics_df, labels).count() == 0


def test_duplicate_texts_do_not_inflate_calibration_sample_size(spark):
    rows = [(i, generate_prose(i % 10, 30)) for i in range(300)]
    metrics_df = materialize(measure(documents(spark, rows), lit("all")))
    labels = spark.range(300).select(col("id").alias("doc_id"), lit(1).alias("quality"))
    assert calibrate(metrics_df, labels).count() == 0
