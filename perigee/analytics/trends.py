"""Time-series reports on close approaches."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    isnotnull,
    lead,
    lit,
    min_by,
    negative,
    sequence,
    struct,
    to_date,
    when,
    zeroifnull,
)

from perigee.functions.times import hour_start, hours
from perigee.operators.frames import union_all
from perigee.schemas import HAZARD_FLAG, VISIT_KEY


def daily_trend(space_objects: DataFrame) -> DataFrame:
    """Count approaches and newly seen objects per day, zero-filling gaps in the date range."""
    dated = space_objects.withColumn("date", to_date("close_approach_date")).dropna(
        subset="date"
    )
    first_seen = (
        dated.where("id IS NOT NULL").groupBy("id").agg(F.min("date").alias("date"))
    )
    events = union_all(
        [
            dated.select("date", HAZARD_FLAG, lit(True).alias("is_approach")),
            first_seen.select("date", lit(True).alias("is_new")),
        ]
    )
    daily_counts = events.groupBy("date").agg(
        count_if("is_approach").alias("approach_count"),
        count_if(HAZARD_FLAG).alias("hazardous_count"),
        count_if("is_new").alias("new_objects"),
    )
    return _fill_missing_days(daily_counts).select(
        "*",
        F.sum("new_objects").over(_daily_window()).alias("objects_so_far"),
        avg("approach_count")
        .over(_daily_window().rowsBetween(-6, 0))
        .alias("mean_7_days"),
    )


def _daily_window() -> WindowSpec:
    """Return a date-ordered window, safe to leave unpartitioned with only one row per day."""
    return Window.orderBy("date")


def _fill_missing_days(counts: DataFrame) -> DataFrame:
    """Add a row of zero counts for each missing day between the first and last dates."""
    gap_end = coalesce(date_sub(lead("date").over(_daily_window()), 1), "date")
    filled = counts.withColumn("until", gap_end)
    filled = filled.withColumn("day", explode(sequence("date", "until")))
    has_data = col("day") == col("date")
    zero_filled = {
        name: when(has_data, col(name)).otherwise(0) for name in counts.columns[1:]
    }
    return filled.withColumns(zero_filled).select(
        col("day").alias("date"), *zero_filled
    )


def peak_hour_per_day(space_objects: DataFrame) -> DataFrame:
    """Find each day's busiest 60-minute sliding window among those that start at a visit.

    A window starting on the hour contains that clock hour's visits. As it slides forward, visits
    leave at the start and enter at the end, so a running sum within each clock hour gives every
    window's count without a self-join.
    """
    time, visits = col("time"), col("visits")
    counts = (
        space_objects.select(*VISIT_KEY)
        .dropna()
        .distinct()
        .groupBy(col("close_approach_date").alias("time"))
        .agg(count("*").alias("visits"))
    )
    events = union_all(
        [counts, counts.select((time - hours(1)).alias("time"), visits.alias("gained"))]
    )
    # Window starts sort first on timestamp ties, which makes the window end exclusive.
    hour_window = Window.partitionBy(hour_start(time)).orderBy(
        "time", asc_nulls_first("gained")
    )
    full_frame = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = hour_window.rowsBetween(Window.unboundedPreceding, -1)
    delta = F.sum(zeroifnull("gained") - zeroifnull(visits)).over(preceding_frame)
    window_counts = events.withColumn(
        "held", F.sum(visits).over(full_frame) + zeroifnull(delta)
    )
    return (
        window_counts.where(isnotnull(visits))
        .groupBy(to_date(time).alias("date"))
        .agg(
            min_by(time, struct(negative("held"), time)).alias("window_start"),
            F.max("held").alias("window_visits"),
            F.sum(visits).alias("day_visits"),
        )
    )
