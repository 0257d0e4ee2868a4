"""Row counts and control totals for the five stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, greatest, least

from perigee.operators.frames import union_with_source
from perigee.schemas import APPROACH_TABLES, VALUE_COLUMNS
from perigee.sources.datasets import Tables

# The column summed in each table to detect missing, duplicated or modified rows.
CONTROL_COLUMNS = {
    "space_objects": "absolute_magnitude",
    "estimated_size": "estimated_diameter_max_km",
    "relative_velocity": "relative_velocity_km_per_sec",
    "miss_distance": "miss_distance_kilometers",
    "sentry_object": "energy",
}


def union_tables(tables: Tables) -> DataFrame:
    """Union all tables, filling missing columns with nulls."""
    value_cols = [column for name in tables for column in VALUE_COLUMNS[name]]
    return union_with_source(tables).select(
        "table_name", "feed_date", "id", *value_cols
    )


def control_totals(tables: Tables) -> DataFrame:
    """Return the row count, distinct object count and control sum per table and feed date."""
    projected_tables = {
        name: df.select("feed_date", "id", col(CONTROL_COLUMNS[name]).alias("control"))
        for name, df in tables.items()
    }
    return (
        union_with_source(projected_tables)
        .groupBy("table_name", "feed_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("object_count"),
            F.sum("control").alias("control_sum"),
        )
    )


def count_rows_per_table(
    tables: Tables, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return a `<table>_rows` count per table, plus `extra_aggs`, for each key in any table.

    The tables are unioned and counted in a single aggregation, which avoids join skew.
    """
    counts = [
        count_if(col("table_name") == name).alias(f"{name}_rows") for name in tables
    ]
    return union_with_source(tables).groupBy(*keys).agg(*counts, *extra_aggs)


def row_counts_match() -> Column:
    """Check whether a `count_rows_per_table` row has equal counts for the four approach tables."""
    count_cols = [f"{name}_rows" for name in APPROACH_TABLES]
    return least(*count_cols) == greatest(*count_cols)
