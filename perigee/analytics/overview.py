"""Catalog queries that need only a SparkSession and a database name."""

from pyspark.sql import DataFrame, SparkSession

from perigee.analytics.views import LINKS_VIEW, SIZE_RANGE_VIEW

# Output metrics and their source tables or views.
_COUNTS = {"link_rows": LINKS_VIEW, "size_range_rows": SIZE_RANGE_VIEW}
_EXTREMES = {
    "last_approach": ("max(close_approach_date)", "space_objects"),
    "closest_km": ("min(miss_distance_kilometers)", "miss_distance"),
    "fastest_km_per_hour": ("max(relative_velocity_km_per_hour)", "relative_velocity"),
    "largest_km": ("max(estimated_diameter_max_km)", "estimated_size"),
    "max_energy": ("max(energy)", "sentry_object"),
}


def object_overview(spark: SparkSession, database: str) -> DataFrame:
    """Return each object's row counts in both views and min/max metrics from the five tables.

    Each relation is aggregated to one row per id before joining.
    """
    metrics = _EXTREMES | {name: ("count(*)", view) for name, view in _COUNTS.items()}
    base, *subqueries = [
        f"(SELECT id, {agg_expr} AS {name} FROM {database}.{relation} GROUP BY id)"
        for name, (agg_expr, relation) in metrics.items()
    ]
    columns = [*(f"coalesce({name}, 0) AS {name}" for name in _COUNTS), *_EXTREMES]
    joins = " ".join(f"LEFT JOIN {subquery} USING (id)" for subquery in subqueries)
    return spark.sql(
        f"SELECT id, {', '.join(columns)} FROM {base} {joins} WHERE id IS NOT NULL"
    )
