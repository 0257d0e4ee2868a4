"""Approximate aggregations that merge fixed-size sketches instead of shuffling rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    trunc,
)
from pyspark.sql.types import BinaryType

from perigee.functions.times import month_start
from perigee.ingest.approaches import entries_with_valid_id
from perigee.operators.frames import union_with_source
from perigee.schemas import BIGINT, DATE, make_struct
from perigee.sources.datasets import Tables
from perigee.warehouse.keyed import KeyedTable
from perigee.warehouse.store import Warehouse

# 2^15 HyperLogLog registers: at most 32 KiB a day, and a standard error of 0.6%.
_REGISTER_BITS = 15

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
QUANTILE_MEASURES = {
    "miss_distance_kilometers": "miss_distance",
    "relative_velocity_km_per_sec": "relative_velocity",
    "estimated_diameter_max_km": "estimated_size",
}

# A frequent-items sketch with c counters has an error bound of 3.5 / c times the total row count.
_COUNTERS_PER_SHARE = 20
_MERGE_GROUPS = 256


def daily_summaries_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of daily row counts and HyperLogLog sketches of object ids."""
    schema = make_struct(date=DATE, approach_count=BIGINT, objects=BinaryType())
    return KeyedTable(warehouse.folder("daily_summaries"), schema, ["date"])


def summarise_days(space_objects: DataFrame) -> DataFrame:
    """Build rows for `daily_summaries_table`.

    The input must include all stored approaches for each day it covers.
    """
    return (
        space_objects.dropna(subset=["id", "close_approach_date"])
        .groupBy(to_date("close_approach_date").alias("date"))
        .agg(
            count("*").alias("approach_count"),
            hll_sketch_agg("id", _REGISTER_BITS).alias("objects"),
        )
    )


def distinct_objects_per_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct objects per day, month, year and overall by merging daily sketches."""
    period_starts = {
        "day": col("date"),
        "month": trunc("date", "month"),
        "year": trunc("date", "year"),
        "all": lit(None).cast("date"),
    }
    periods = summaries.withColumns(period_starts).unpivot(
        summaries.columns, None, "level", "start"
    )
    merged = periods.groupBy("level", "start").agg(
        coalesce("start", F.min("date")).alias("period_start"),
        F.sum("approach_count").alias("approach_count"),
        hll_sketch_estimate(hll_union_agg("objects")).alias("object_estimate"),
    )
    return merged.drop("start")


def measure_quantiles(
    tables: Tables, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 1_000
) -> DataFrame:
    """Estimate distance, speed and size percentiles per load month.

    The relative rank error is at most 1/`accuracy`.
    """
    measure_dfs = {
        measure: tables[table].select("feed_date", col(measure).alias("value")).dropna()
        for measure, table in QUANTILE_MEASURES.items()
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_quantiles = (
        union_with_source(measure_dfs, "measure")
        .groupBy("measure", month_start("feed_date").alias("month"))
        .agg(
            count("*").alias("value_count"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx("value", probabilities, accuracy).alias("estimate"),
        )
    )
    exploded = monthly_quantiles.select(
        "measure", "month", "value_count", inline(arrays_zip("percentile", "estimate"))
    )
    return exploded.select("measure", "month", "percentile", "value_count", "estimate")


def frequent_objects(entries: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find heavy-hitter objects and estimate their row counts in a single pass.

    Every object with at least 1/`inverse_support` of the rows is returned, and objects with less
    than half that share never are.
    """
    num_counters = _COUNTERS_PER_SHARE * inverse_support
    # Merge in two stages so that no task has to read a sketch from every input split.
    partial_sketches = (
        entries_with_valid_id(entries)
        .select("id", (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(id, {num_counters})").alias("summary"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark cannot merge zero sketches.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(summary, {num_counters})").alias("summary"),
        F.sum("rows").alias("total_rows"),
    )
    candidates = merged.select(
        inline(expr(f"approx_top_k_estimate(summary, {2 * inverse_support})")),
        "total_rows",
    ).toDF("id", "row_estimate", "total_rows")
    return candidates.where(
        col("row_estimate") * inverse_support >= 0.75 * col("total_rows")
    )
