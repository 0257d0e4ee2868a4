"""Reports that run the operators on a directory of tables and return one row per document.

The directory contains `documents`, plus `labels` or `benchmark` for some reports. Texts and spans
are reported as digests so that two runs can be compared cheaply.
"""

import logging
import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from perigee.llm import (
    decontamination,
    line_dedup,
    mixing,
    personal_data,
    quality_classifier,
    quality_rules,
    simhash,
    spans,
    substring_dedup,
    toxicity,
)
from perigee.llm.documents import with_label
from perigee.llm.token_files import TokenFolder
from perigee.runtime.folders import Folder
from perigee.runtime.scratch import new_output_folder, materialize
from perigee.sources.datasets import get_table_folder

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_folder(Folder(spark, data_dir), name).path)


def get_report_sql(report: str) -> str:
    """Return the DuckDB query for a report that has a SQL equivalent."""
    return (files(__package__) / "sql" / f"{report}.sql").read_text(encoding="utf-8")


def _in_fold(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def held_out_for_quality() -> Column:
    """Return whether `doc_id` is in the 25% holdout excluded from quality model training."""
    return _in_fold(4, 2)


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the non-holdout labels and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = held_out_for_quality()
    features = materialize(
        docs.select("doc_id", quality_classifier.text_statistics().alias("statistics"))
    )
    model = quality_classifier.fit(
        with_label(features, labels.where(~held_out), "quality")
    )
    scored = features.withColumn("score", model.score(col("statistics")))
    return _predictions(scored, held_out, QUALITY_THRESHOLD)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the high-confidence kinds."""
    detected = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    certain_kinds = [
        recogniser.kind
        for recogniser in personal_data.RECOGNISERS
        if recogniser.certain
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(formatted, ",")

    return detected.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ],
        sha2(serialize_spans(filter_spans(*certain_kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of frequent lines dropped per document and a digest of the kept text."""
    docs = read_table(spark, data_dir, "documents")
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes the rules calibrated per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    metrics = materialize(quality_rules.measure(docs, col("lang")))
    results = quality_rules.apply_quality_rules(
        metrics, quality_rules.calibrate(metrics, labels)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *count_columns, "base_failed", "kept", failed_rules)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the non-holdout labels and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(5, 0)
    model = toxicity.train(docs, labels.where(~held_out))
    return _predictions(
        docs.withColumn("score", model.score()), held_out, TOXICITY_THRESHOLD
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each `text` without passages seen earlier in the corpus, plus the removed spans."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    removed_chars = spans.total_length(col("removed_spans")).alias("removed_chars")
    text = col("kept_text").alias("text")
    return deduplicated.select("doc_id", removed_chars, "removed_spans", text)


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token folder and report each document's offset and token id checksum."""
    return write_and_verify_tokens(read_table(spark, data_dir, "documents"))


def write_and_verify_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize `docs` into a new `tokens-*` folder under the shared folder and read back a report.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the TOKENIZER_DIR env variable.
    """
    tokens = TokenFolder(new_output_folder(docs.sparkSession, "tokens"))
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    tokens.write(docs, tokenizer_file, END_ID)
    logging.getLogger(__name__).info("token ids are in %s", tokens.folder.path)
    checksum = crc32("ids").alias("ids_crc32")
    return tokens.documents().select("doc_id", "start", "n_tokens", checksum)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select("doc_id", hex_fingerprint, "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a data mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a digest of matched item ids."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
