"""Sampling and bucketing helpers for handling key skew.

Samples affect only how rows are partitioned across tasks, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

SLICES_PER_PARTITION = 4
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 32


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which sets the operators' parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_slice_count(spark: SparkSession) -> int:
    """Return how many equal logical slices a table needs for hash partitioning to balance tasks."""
    return min(get_shuffle_partitions(spark) * SLICES_PER_PARTITION, MAX_SLICES)


def sample_rows(df: DataFrame) -> DataFrame:
    """Take a sample of fixed expected size, with `SAMPLES_PER_SLICE` rows per slice."""
    sample_size = get_slice_count(df.sparkSession) * SAMPLES_PER_SLICE
    return df.sample(sample_size / max(df.count(), sample_size), seed=1)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching keys that fill at least one slice, or None if there are none.

    The number of hot keys is bounded by the slice count, regardless of table size.
    """
    key_hash = xxhash64(*keys)
    counts_df = sample_rows(df).groupBy(key_hash.alias("digest")).count()
    hot_hashes = [
        row.digest
        for row in counts_df.where(col("count") >= SAMPLES_PER_SLICE).collect()
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def with_bucket_index(
    df: DataFrame, name: str, value: Column, boundaries: Column, n_boundaries: int
) -> DataFrame:
    """Add a column with the number of `boundaries` less than or equal to `value`.

    `boundaries` must be a sorted array of length `n_boundaries`. This is a binary search with one
    projection per step, which Spark compiles into a single loop.
    """
    indexed_df = df.withColumns({"_cuts": boundaries, "_sought": value, name: lit(0)})
    for bit in reversed(range(n_boundaries.bit_length())):
        should_advance = f"get(_cuts, {name} + {2**bit - 1}) <= _sought"
        indexed_df = indexed_df.withColumn(
            name, expr(f"{name} + if({should_advance}, {2**bit}, 0)")
        )
    return indexed_df.drop("_cuts", "_sought")
