"""Top-k versions of the standard reports that avoid global sorts and join fan-out."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, lit, when

from perigee.analytics.rankings import count_by_day
from perigee.operators.frames import union_with_source, union_all
from perigee.operators.joins import lookup
from perigee.operators.selection import top_per_key
from perigee.runtime.scratch import materialize
from perigee.schemas import RISK_FLAG
from perigee.sources.datasets import Tables


class RankingMetric(NamedTuple):
    """Source table, measure column and sort direction for a ranking."""

    table: str
    measure: str
    smallest_wins: bool = False


RANKING_METRICS = {
    "closest": RankingMetric(
        "miss_distance", "miss_distance_kilometers", smallest_wins=True
    ),
    "fastest": RankingMetric("relative_velocity", "relative_velocity_km_per_hour"),
    "largest": RankingMetric("estimated_size", "estimated_diameter_max_km"),
    "most_energy": RankingMetric("sentry_object", "energy"),
}


def top_k_by_metric(tables: Tables, k: int = 10) -> DataFrame:
    """Return the `k` busiest days and the top `k` objects for each ranking metric."""
    objects = tables["space_objects"]
    daily_counts = count_by_day(
        objects.where("close_approach_date IS NOT NULL")
    ).select(
        lit("busiest_day").alias("question"),
        "date",
        F.col("asteroid_count").cast("double").alias("value"),
    )
    names = objects.groupBy("id").agg(F.min("name").alias("name"))
    best = {
        name: _best_per_object(tables, metric)
        for name, metric in RANKING_METRICS.items()
    }
    candidates = union_all(
        [daily_counts, union_with_source(best, "question").join(names, "id")]
    )
    ranked = top_per_key(
        candidates, ["question"], [_ranking_sort_key(), "date", "id"], k
    )
    return ranked.select("question", "rank", "date", "id", "name", "value")


def top_approaches(
    approaches: DataFrame, energies: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` deduplicated approaches per metric, ranked by each visit's own value.

    `energies` has one row per object and applies to flagged approaches only.
    """
    visit_cols = ["id", "name", "close_approach_date"]
    metrics = {
        name: m.measure
        for name, m in RANKING_METRICS.items()
        if m.measure in approaches.columns
    }
    visits = materialize(approaches.select(*visit_cols, RISK_FLAG, *metrics.values()))
    metric_values = visits.unpivot(
        visit_cols,
        [F.col(col).alias(name) for name, col in metrics.items()],
        "question",
        "value",
    )
    energy_values = lookup(visits.where(RISK_FLAG), energies, ["id"]).select(
        *visit_cols,
        lit("most_energy").alias("question"),
        F.col("energy").alias("value")
    )
    candidates = (
        union_all([metric_values, energy_values]).where("value IS NOT NULL").distinct()
    )
    sort_keys = [_ranking_sort_key(), "close_approach_date", "id", "name"]
    ranked = top_per_key(candidates, ["question"], sort_keys, k)
    return ranked.select("question", "rank", *visit_cols, "value")


def _best_per_object(tables: Tables, metric: RankingMetric) -> DataFrame:
    agg_func = F.min if metric.smallest_wins else F.max
    non_null = tables[metric.table].where(isnotnull(metric.measure))
    return non_null.groupBy("id").agg(agg_func(metric.measure).alias("value"))


def _ranking_sort_key() -> Column:
    ascending = [
        name for name, metric in RANKING_METRICS.items() if metric.smallest_wins
    ]
    value = F.col("value")
    return when(F.col("question").isin(ascending), value).otherwise(-value)
