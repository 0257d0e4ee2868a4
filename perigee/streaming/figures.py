"""Streaming metrics. Aggregates live in Spark's state store; each batch upserts changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, max_by, struct, to_date

from perigee.functions.aggregates import closest_approach_aggs
from perigee.functions.documents import HTTP_OK, is_blank
from perigee.functions.times import hour_start
from perigee.ingest.approaches import valid_approaches
from perigee.operators.frames import union_with_source
from perigee.schemas import ARRIVAL_ORDER, DELIVERY_KEY, HAZARD_FLAG
from perigee.streaming.runner import LiveTable, StreamRunner
from perigee.warehouse.keyed import KeyedTable

_HTTP_TOO_MANY_REQUESTS = 429

_TIME_COLUMN = "close_approach_date"
_DISTANCE_COLUMN = "miss_distance_kilometers"
_SPEED_COLUMN = "relative_velocity_km_per_hour"


def track_daily_metrics(runner: StreamRunner, entries: DataFrame) -> LiveTable:
    """Maintain `daily_figures`: approach counts, minimum distance and maximum speed per day."""
    daily_metrics = (
        _deduplicate_approaches(entries, HAZARD_FLAG)
        .groupBy(to_date(_TIME_COLUMN).alias("date"))
        .agg(
            count("*").alias("asteroid_count"),
            count_if(HAZARD_FLAG).alias("hazardous_count"),
            F.min(_DISTANCE_COLUMN).alias("closest_km"),
            F.max(_SPEED_COLUMN).alias("fastest_km_per_hour"),
        )
    )
    return _start_live_table(runner, "daily_figures", daily_metrics, ["date"])


def track_object_metrics(runner: StreamRunner, entries: DataFrame) -> LiveTable:
    """Maintain `object_records`: the latest name and approach statistics for each object."""
    object_metrics = (
        _deduplicate_approaches(entries, "id", "name", "received_at")
        .groupBy("id")
        .agg(
            max_by("name", struct(*ARRIVAL_ORDER)).alias("name"),
            count("*").alias("approach_count"),
            F.min(_TIME_COLUMN).alias("first_approach"),
            F.max(_TIME_COLUMN).alias("last_approach"),
            *closest_approach_aggs(),
            F.max(_SPEED_COLUMN).alias("fastest_km_per_hour"),
        )
    )
    return _start_live_table(runner, "object_records", object_metrics, ["id"])


def track_fetch_health(
    runner: StreamRunner, feed: DataFrame, lookups: DataFrame
) -> LiveTable:
    """Maintain `fetch_health`: response and failure counts per service and clock hour."""
    status = col("status")
    failure_conditions = {
        "timeouts": isnull(status),
        "throttled": status == _HTTP_TOO_MANY_REQUESTS,
        "other_errors": ~status.isin(HTTP_OK, _HTTP_TOO_MANY_REQUESTS),
        "empty_bodies": (status == HTTP_OK) & is_blank(col("body")),
    }
    hourly_metrics = (
        union_with_source({"feed": feed, "risk": lookups}, "source")
        .groupBy("source", hour_start(col("fetched_at")).alias("hour_start"))
        .agg(
            count("*").alias("responses"),
            *[
                count_if(condition).alias(name)
                for name, condition in failure_conditions.items()
            ],
        )
        .withColumn(
            "failure_share", sum(map(col, failure_conditions)) / col("responses")
        )
    )
    return _start_live_table(
        runner, "fetch_health", hourly_metrics, ["source", "hour_start"]
    )


def _deduplicate_approaches(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate valid approaches, pruning unneeded columns before the shuffle."""
    projected = valid_approaches(entries).select(
        *DELIVERY_KEY, _TIME_COLUMN, _DISTANCE_COLUMN, _SPEED_COLUMN, *extra_columns
    )
    return projected.dropDuplicates(list(DELIVERY_KEY))


def _start_live_table(
    runner: StreamRunner, name: str, metrics: DataFrame, keys: list[str]
) -> LiveTable:
    table = KeyedTable(runner.warehouse.folder(name), metrics.schema.toNullable(), keys)
    query = runner.start(
        name, metrics, lambda batch_df, _: table.upsert(batch_df), "update"
    )
    return LiveTable(table, query)
