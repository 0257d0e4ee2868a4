"""Exact ranks and medians, computed without sorting or holding a whole column in one task."""

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    equal_null,
    get,
    percentile_approx,
    pmod,
    rank,
    when,
    xxhash64,
)

from perigee.functions.arrays import constant_array
from perigee.operators.ordered import OrderedGroups, sum_after, sum_before
from perigee.operators.skew import sample_rows, get_slice_count, with_bucket_index
from perigee.runtime.scratch import materialize
from perigee.schemas import BIGINT, DOUBLE


def median_per_key(
    frequencies_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `median` per key from its distinct non-null values and their `count`.

    For an even number of values, the median is the mean of the middle two.
    """
    count = col("count")
    cumulative_counts = OrderedGroups.of(frequencies_df, keys, [value_col]).scan(
        below=sum_before(count), above=sum_after(count)
    )
    middle_df = cumulative_counts.where(
        F.abs(col("below") - col("above")) <= count
    ).rows
    return middle_df.groupBy(*keys).agg(avg(value_col).alias("median"))


def with_global_ranks(df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
    """Add a rank column for each DOUBLE expression: 1 plus the number of rows with a smaller value.

    Null values get a null rank. Each expression is bucketed by quantile; a row's rank is its rank
    within its bucket plus the row count of all lower buckets.
    """
    df = materialize(df)
    n_slices = get_slice_count(df.sparkSession)
    boundaries = _compute_quantile_boundaries(df, values, n_slices)
    ranked_df = df
    for name, value in values.items():
        ranked_df = _with_bucket(ranked_df, name, value, boundaries[name])
    bucket_sizes = _count_rows_per_bucket(ranked_df, list(values))

    salt = pmod(xxhash64(*df.columns), n_slices)
    for name, value in values.items():
        bucket = col(name)
        lower_bucket_sizes = [
            bucket_sizes.get((name, index), 0)
            for index in range(2 * len(boundaries[name]))
        ]
        offsets = constant_array(
            json.dumps([0, *accumulate(lower_bucket_sizes)]), BIGINT
        )
        # All rows in an odd bucket tie, so they can be salted across tasks without changing rank.
        tie_salt = when(bucket % 2 == 0, 0).otherwise(salt)
        rank_in_bucket = rank().over(
            Window.partitionBy(bucket, tie_salt).orderBy(value)
        )
        ranked_df = ranked_df.withColumn(name, get(offsets, bucket) + rank_in_bucket)
    return ranked_df


def _compute_quantile_boundaries(
    df: DataFrame, values: Mapping[str, Column], n_slices: int
) -> dict[str, list[float]]:
    probabilities = constant_array(
        json.dumps([step / n_slices for step in range(1, n_slices)]), DOUBLE
    )
    quantiles = [
        percentile_approx(value, probabilities, 4 * n_slices)
        for value in values.values()
    ]
    quantiles_row = sample_rows(df).agg(*quantiles).first()
    return {
        name: sorted(set(boundaries or []))
        for name, boundaries in zip(values, quantiles_row)
    }


def _with_bucket(
    df: DataFrame, name: str, value: Column, boundaries: list[float]
) -> DataFrame:
    """Add a bucket index: even between boundaries, odd on a boundary, and -1 for null.

    Very frequent values become boundaries, so each gets its own odd bucket.
    """
    boundary_array = constant_array(json.dumps(boundaries), DOUBLE)
    index = col(name)
    is_on_boundary = equal_null(get(boundary_array, index - 1), value)
    indexed_df = with_bucket_index(df, name, value, boundary_array, len(boundaries))
    return indexed_df.withColumn(name, 2 * index - is_on_boundary.cast("int"))


def _count_rows_per_bucket(
    df: DataFrame, bucket_cols: list[str]
) -> dict[tuple[str, int], int]:
    """Collect row counts per column and bucket: about two per boundary, for any table size."""
    counts_df = (
        df.unpivot([], bucket_cols, "column", "band").groupBy("column", "band").count()
    )
    return {(column, bucket): size for column, bucket, size in counts_df.collect()}
