"""Pipeline that turns raw documents into packed training tokens.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last return unmodified rows of `documents`; source mixing may repeat rows.
"""

from pyspark.sql import DataFrame, SparkSession

from perigee.llm import decontamination, mixing, quality_classifier, queries, simhash
from perigee.runtime.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the non-holdout labels."""
    labels = queries.read_table(spark, sf_dir, "labels").where(
        ~queries.held_out_for_quality()
    )
    model = quality_classifier.train(docs, labels)
    return quality_classifier.filter_by_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    return mixing.mix_documents(
        docs, mixing.round_robin_weights(queries.SOURCE_WEIGHTS)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's packed token ids and return their locations in the output."""
    return queries.write_and_verify_tokens(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = materialize(apply_stage(spark, docs, sf_dir))
    return docs
