"""Aggregate expressions shared by batch and streaming queries."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, struct, when


def closest_approach_aggs() -> list[Column]:
    """Return the minimum non-null distance (`closest_km`) and its earliest time (`closest_at`)."""
    distance_col = "miss_distance_kilometers"
    time_col = "close_approach_date"
    closest = F.min(when(isnotnull(distance_col), struct(distance_col, time_col)))
    return [
        closest[distance_col].alias("closest_km"),
        closest[time_col].alias("closest_at"),
    ]
