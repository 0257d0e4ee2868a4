"""Reports over feed entries, deduplicated to the latest record per visit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    isnotnull,
    isnull,
    lit,
    negative,
    struct,
    to_date,
    when,
)

from perigee.functions.times import month_start
from perigee.ingest.approaches import latest_visits
from perigee.operators.frames import null_safe_join
from perigee.operators.order_statistics import median_per_key, with_global_ranks
from perigee.operators.ordered import OrderedGroups, min_before, nearest_after
from perigee.operators.selection import top_per_key
from perigee.runtime.scratch import materialize
from perigee.schemas import HAZARD_FLAG, RISK_FLAG

SIZE_LIMITS_METERS = (25, 140, 1000)
DISTANCE_LIMITS_LUNAR = (1, 10, 50)

_TIME = "close_approach_date"
_DISTANCE = "miss_distance_kilometers"
_DIAMETER = "estimated_diameter_max_km"


def approach_rankings(entries: DataFrame) -> DataFrame:
    """Rank every visit globally by distance, speed and size."""
    speed_col = "relative_velocity_km_per_hour"
    return with_global_ranks(
        latest_visits(entries, "name", _DISTANCE, speed_col, _DIAMETER),
        {
            "distance_rank": col(_DISTANCE),
            "speed_rank": negative(speed_col),
            "size_rank": negative(_DIAMETER),
        },
    )


def closest_per_day(entries: DataFrame, k: int = 3) -> DataFrame:
    """Return the `k` closest visits per calendar day."""
    visits = latest_visits(entries, "name", _DISTANCE, "miss_distance_lunar")
    dated = visits.where(isnotnull(_DISTANCE)).withColumn("date", to_date(_TIME))
    closest = top_per_key(dated, ["date"], [_DISTANCE, _TIME, "id"], k)
    return closest.select(
        "date", "rank", "id", "name", _TIME, _DISTANCE, "miss_distance_lunar"
    )


def find_record_breaking_approaches(entries: DataFrame) -> DataFrame:
    """Find visits that set a new minimum distance per body, and when each record was broken."""
    visits = latest_visits(entries, "name", "orbiting_body", _DISTANCE)
    closest_per_timestamp = (
        visits.dropna(subset=["orbiting_body", _DISTANCE])
        .groupBy("orbiting_body", _TIME)
        .agg(F.min(struct(_DISTANCE, "id", "name")).alias("closest"))
        .select(
            "orbiting_body", _TIME, "closest.id", "closest.name", f"closest.{_DISTANCE}"
        )
    )
    is_new_min = isnull("previous_record_km") | (
        col(_DISTANCE) < col("previous_record_km")
    )
    return (
        OrderedGroups.of(closest_per_timestamp, ["orbiting_body"], [_TIME])
        .scan(previous_record_km=min_before(col(_DISTANCE)))
        .where(is_new_min)
        .scan(broken_at=nearest_after(col(_TIME)))
        .rows
    )


def monthly_rollup(entries: DataFrame) -> DataFrame:
    """Aggregate visits by month and orbiting body, with subtotals for each and a grand total."""
    speed_col = "relative_velocity_km_per_sec"
    visits = latest_visits(
        entries,
        "orbiting_body",
        HAZARD_FLAG,
        RISK_FLAG,
        _DISTANCE,
        speed_col,
        _DIAMETER,
    )
    visits = materialize(visits.withColumn("month", month_start(_TIME)).drop(_TIME))
    groups = [["month", "orbiting_body"], ["month"], ["orbiting_body"], []]
    keys = ["level", "month", "orbiting_body"]

    totals = visits.groupingSets(groups, "month", "orbiting_body").agg(
        _rollup_level(),
        count("*").alias("approach_count"),
        count_distinct("id").alias("object_count"),
        count_if(HAZARD_FLAG).alias("hazardous_count"),
        count_if(RISK_FLAG).alias("flagged_count"),
        F.min(_DISTANCE).alias("closest_km"),
        F.max(_DIAMETER).alias("largest_km"),
    )
    speed_counts = (
        visits.where(isnotnull(speed_col))
        .groupingSets(
            [[*group, speed_col] for group in groups],
            "month",
            "orbiting_body",
            speed_col,
        )
        .agg(_rollup_level(), count("*").alias("count"))
    )
    return null_safe_join(
        totals, median_per_key(speed_counts, keys, speed_col), keys, "left"
    ).select(
        *keys,
        "approach_count",
        "object_count",
        "hazardous_count",
        "flagged_count",
        "closest_km",
        col("median").alias("median_km_per_sec"),
        "largest_km",
    )


def _rollup_level() -> Column:
    by_month = grouping("month") == 0
    by_body = grouping("orbiting_body") == 0
    level = (
        when(by_month & by_body, "month_body")
        .when(by_month, "month")
        .when(by_body, "body")
    )
    return level.otherwise("all").alias("level")


def size_distance_matrix(
    entries: DataFrame,
    size_thresholds: Sequence[float] = SIZE_LIMITS_METERS,
    distance_thresholds: Sequence[float] = DISTANCE_LIMITS_LUNAR,
) -> DataFrame:
    """Count visits by size band and distance band.

    The band index is the number of thresholds a value meets or exceeds, or -1 for null.
    """
    size_col = "estimated_diameter_meters_max"
    distance_col = "miss_distance_lunar"
    band_counts = (
        latest_visits(entries, HAZARD_FLAG, size_col, distance_col)
        .groupBy(
            _bucketize(size_col, size_thresholds).alias("size_band"),
            _bucketize(distance_col, distance_thresholds).alias("distance_band"),
        )
        .agg(
            count("*").alias("approach_count"),
            count_distinct("id").alias("object_count"),
            count_if(HAZARD_FLAG).alias("hazardous_count"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per pair of bands.
    total = F.sum("approach_count").over(Window.partitionBy())
    return band_counts.withColumn("share", col("approach_count") / total)


def _bucketize(measure: str, thresholds: Sequence[float]) -> Column:
    bucket = sum(
        ((col(measure) >= threshold).cast("int") for threshold in thresholds), lit(0)
    )
    return when(isnull(measure), -1).otherwise(bucket)
