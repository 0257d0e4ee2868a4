"""Full rankings for the five standard reports.

The stored tables share only the object id as a join key, so joins fan out: each of an object's n
approaches matches all n of its measurements, pairing one visit's distance with other visits' times.
`analytics.top` and `analytics.visits` provide the same reports without the fan-out.

Every sort uses the remaining columns as tie-breakers. This makes the order deterministic and lets
Spark split a skewed sort key across tasks.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    desc_nulls_last,
    isnull,
    rank,
    to_date,
    when,
)

from perigee.analytics.views import size_label
from perigee.functions.labels import bomb_equivalent, danger_label
from perigee.ingest.approaches import validate_approaches
from perigee.ingest.feed import RESPONSE_COLUMNS, explode_entries, valid_responses
from perigee.operators.frames import union_with_source
from perigee.operators.joins import join_many_to_many
from perigee.runtime.scratch import materialize
from perigee.schemas import FETCH_ORDER, HAZARD_FLAG, PAGE_KEY


def count_by_day(approaches: DataFrame) -> DataFrame:
    """Count rows (not distinct objects) per approach date."""
    day = to_date("close_approach_date").alias("date")
    return approaches.groupBy(day).agg(count("*").alias("asteroid_count"))


def busiest_days(approaches: DataFrame) -> DataFrame:
    """Rank days by approach count, descending."""
    return count_by_day(approaches).orderBy(desc("asteroid_count"), "date")


def busiest_days_in_feed(responses: DataFrame) -> DataFrame:
    """Compute `busiest_days` over the valid approaches in each page's latest valid response.

    Responses are aggregated to daily counts before the latest one is selected.
    """
    validated = validate_approaches(
        explode_entries(valid_responses(responses), keep_empty=True)
    )
    day = when(isnull("reason"), to_date("close_approach_date")).alias("date")
    page_window = Window.partitionBy(*PAGE_KEY).orderBy(*map(desc, FETCH_ORDER))
    return (
        validated.groupBy(*RESPONSE_COLUMNS, day)
        .count()
        .withColumn("age", rank().over(page_window))
        .where("age = 1 AND date IS NOT NULL")
        .groupBy("date")
        .agg(F.sum("count").alias("asteroid_count"))
        .orderBy(desc("asteroid_count"), "date")
    )


def closest_approaches(space_objects: DataFrame, miss_distance: DataFrame) -> DataFrame:
    """Rank objects by miss distance, ascending with nulls first."""
    distance_cols = ["miss_distance_kilometers", "miss_distance_lunar"]
    objects = space_objects.select("id", "name", "close_approach_date")
    joined = join_many_to_many(
        [objects, miss_distance.select("id", *distance_cols)], "id"
    )
    result = joined.select("name", *distance_cols, "close_approach_date")
    return result.orderBy(*distance_cols, "close_approach_date", "name")


def fastest_objects(
    space_objects: DataFrame, relative_velocity: DataFrame
) -> DataFrame:
    """Rank objects by relative speed, descending."""
    km_per_sec = "relative_velocity_km_per_sec"
    km_per_hour = "relative_velocity_km_per_hour"
    speeds = relative_velocity.select("id", km_per_sec, km_per_hour)
    joined = join_many_to_many([space_objects.select("id", "name"), speeds], "id")
    return joined.drop("id").orderBy(desc_nulls_last(km_per_hour), "name", km_per_sec)


def largest_objects(space_objects: DataFrame, estimated_size: DataFrame) -> DataFrame:
    """Rank objects by maximum diameter, descending, with the size view's kilometre label.

    Logically this joins both tables to a view that also joins them, so an id with n and m rows
    yields (n * m)^2 combinations. Duplicate rows are never generated: their count, `copies`, is
    the product of the frequencies of their values.
    """
    diameter_col = "estimated_diameter_max_km"
    label_col = "estimated_diameter_km"
    labelled = estimated_size.withColumn(label_col, size_label("estimated_size_km"))
    factors = {
        "name_rows": space_objects.select("id", "name"),
        "object_rows": space_objects.select("id"),
        "label_rows": labelled.select("id", label_col),
        "diameter_rows": estimated_size.select("id", diameter_col),
    }
    values = union_with_source(factors, "factor").where("id IS NOT NULL")
    value_counts = materialize(values.groupBy(values.columns).count())
    factor_counts = [
        value_counts.where(col("factor") == name).select(
            *df.columns, col("count").alias(name)
        )
        for name, df in factors.items()
    ]
    joined = join_many_to_many(factor_counts, "id")
    copies = math.prod(col(name).cast("decimal(38,0)") for name in factors)
    totals = joined.groupBy("name", label_col, diameter_col).agg(
        F.sum(copies).alias("copies")
    )
    return totals.orderBy(desc_nulls_last(diameter_col), "name", label_col)


def impact_energy(space_objects: DataFrame, sentry_object: DataFrame) -> DataFrame:
    """Rank objects on the risk list by impact energy, descending."""
    is_dangerous = danger_label(col(HAZARD_FLAG)).alias("is_dangerous")
    tsar_bombs = bomb_equivalent(col("energy")).alias("tsar_bombs")
    objects = space_objects.select("id", "name", is_dangerous)
    joined = join_many_to_many(
        [objects, sentry_object.select("id", "energy", tsar_bombs)], "id"
    )
    return joined.drop("id").orderBy(desc_nulls_last("energy"), "name", "is_dangerous")
