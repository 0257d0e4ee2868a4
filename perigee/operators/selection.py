"""Select the latest or top-k rows of each group.

Both operators reduce groups map-side, so even a group that holds most of the table shuffles only
a few rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, pmod, row_number, struct, xxhash64

from perigee.operators.skew import get_slice_count


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key. Nulls sort lowest."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows per key, sorted by `order_by`, with a 1-based `rank` column."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def select_top_k(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates_df.withColumn("rank", rank).where(col("rank") <= k)

    spark = df.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        # Spark skips the map-side limit above this threshold, so take a salted top-k first.
        df = select_top_k(
            df, *keys, pmod(xxhash64(*df.columns), get_slice_count(spark))
        )
    return select_top_k(df, *keys)
