"""Tests that compare sketches with exact results and evaluate models on held-out objects."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from perigee.analytics import sketches
from perigee.ingest.approaches import entries_with_valid_id
from perigee.models.energy import predict_energy
from perigee.models.hazard import score_hazard
from perigee.models.outliers import score_unusual_visits
from perigee.plans import estimates
from perigee.sources.datasets import Dataset
from tests.builders import make_approach, make_delivery, make_entry, table


def test_approx_distinct_counts_are_within_three_percent(spark, medium_data):
    approaches_df = (
        Dataset(spark, medium_data)
        .read("space_objects")
        .select("id", "close_approach_date")
    )
    object_dates = [
        (object_id, timestamp.date())
        for object_id, timestamp in approaches_df.dropna().collect()
    ]
    first_day = min(day for _, day in object_dates)
    ids_by_period = defaultdict(list)
    for object_id, day in object_dates:
        period_starts = [
            day,
            day.replace(day=1),
            day.replace(month=1, day=1),
            first_day,
        ]
        for period in zip(["day", "month", "year", "all"], period_starts):
            ids_by_period[period].append(object_id)

    estimate_rows = estimates.approx_distinct_objects(spark, medium_data).collect()

    assert sorted(row[:2] for row in estimate_rows) == sorted(ids_by_period)
    for level, start, approach_count, object_estimate in estimate_rows:
        ids = ids_by_period[level, start]
        assert approach_count == len(ids)
        assert object_estimate == pytest.approx(len(set(ids)), rel=0.03, abs=2)


def test_approx_quantile_rank_error_is_within_one_percent(spark, medium_data):
    monthly_values = defaultdict(list)
    for measure, table_name in sketches.QUANTILE_MEASURES.items():
        measure_df = (
            Dataset(spark, medium_data)
            .read(table_name)
            .select(measure, "feed_date")
            .dropna()
        )
        for value, day in sorted(measure_df.collect()):
            monthly_values[measure, day.replace(day=1)].append(value)

    estimate_rows = estimates.approx_measure_quantiles(spark, medium_data).collect()

    assert len(estimate_rows) == len(monthly_values) * len(sketches.PERCENTILES)
    for measure, month, percentile, count, estimate in estimate_rows:
        sorted_values = monthly_values[measure, month]
        ranks = range(
            bisect_left(sorted_values, estimate) + 1,
            bisect_right(sorted_values, estimate) + 1,
        )
        assert count == len(sorted_values)
        assert any(
            abs(rank - count * percentile / 100) <= count / 100 + 1 for rank in ranks
        )


def test_finds_frequent_objects_when_cardinality_exceeds_sketch_capacity(spark):
    # Ids 1 to 40 have 20 to 800 rows each, one hot id has about a third of all rows, and the rest occur once.
    repeated_ids_df = spark.range(1, 41).selectExpr(
        "explode(array_repeat(id, int(20 * id))) AS id"
    )
    skewed_ids_df = spark.range(100, 400_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    entries_df = repeated_ids_df.union(skewed_ids_df).selectExpr("string(id) AS id")
    total = entries_df.count()
    exact_counts = dict(
        entries_with_valid_id(entries_df)
        .groupBy("id")
        .count()
        .where("count > 1")
        .collect()
    )

    heavy_hitters = sketches.frequent_objects(entries_df).collect()

    assert {row.id for row in heavy_hitters} >= {
        key for key, count in exact_counts.items() if count >= total / 1000
    }
    for object_id, row_estimate, total_rows in heavy_hitters:
        assert total_rows == total
        assert exact_counts[object_id] >= total / 2000
        assert abs(row_estimate - exact_counts[object_id]) <= total / 2000


def test_hazard_model_generalises_without_label_leakage(spark, medium_data):
    entries_df = Dataset(spark, medium_data).read("feed_entries")
    predictions = score_hazard(entries_df).orderBy("id").toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    labels = test.label.to_numpy(bool)
    scores = test.score.to_numpy()

    assert predictions.score.between(0, 1).all()
    assert np.mean(scores[labels][:, None] > scores[~labels]) >= 0.9
    assert np.mean((scores - labels) ** 2) < np.mean((train.label.mean() - labels) ** 2)

    label_col = "is_potentially_hazardous_asteroid"
    is_held_out = col("id").try_cast("bigint") % 5 == 0
    flipped_df = entries_df.withColumn(
        label_col, when(is_held_out, ~col(label_col)).otherwise(col(label_col))
    )
    assert np.allclose(
        score_hazard(flipped_df).orderBy("id").toPandas().score,
        predictions.score,
        0,
        1e-10,
    )


def test_energy_model_generalises_without_label_leakage(spark, medium_data):
    dataset = Dataset(spark, medium_data)
    entries_df = dataset.read("feed_entries")
    lookups_df = dataset.read("risk_raw")
    predictions = predict_energy(entries_df, lookups_df).orderBy("id").toPandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]

    def log_rmse(log_prediction):
        return np.sqrt(np.mean((np.log10(test.energy) - log_prediction) ** 2))

    assert np.isfinite(np.log10(predictions.predicted_energy)).all()
    assert (
        log_rmse(np.log10(test.predicted_energy))
        <= log_rmse(np.log10(train.energy).mean()) / 3
    )

    without_test_labels = (
        predict_energy(entries_df, lookups_df.where("id % 5 != 0"))
        .orderBy("id")
        .toPandas()
    )
    assert np.allclose(
        without_test_labels.predicted_energy, predictions.predicted_energy, 1e-10, 0
    )


def test_clustering_converges_with_low_inertia(spark, medium_data):
    clustered = estimates.approach_clusters(spark, medium_data).toPandas()
    points = clustered[["z_magnitude", "z_speed", "z_distance"]].to_numpy()
    centroids = np.array(
        [
            points[clustered.cluster == cluster_id].mean(axis=0)
            for cluster_id in range(6)
        ]
    )
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    assert np.allclose(points.mean(axis=0), 0) and np.allclose(points.std(axis=0), 1)
    assert set(clustered.cluster) == set(range(6))
    assert np.mean(nearest_cluster == clustered.cluster) >= 0.98
    assert ((points - centroids[clustered.cluster]) ** 2).sum() <= 0.42 * (
        points**2
    ).sum()


def test_injected_outliers_score_highest(spark):
    rng = Random(1)

    def make_asteroid_delivery(object_id, magnitude, size_magnitude=None, km=None):
        size_km = 10 ** (3.7 - (size_magnitude or magnitude) / 5)
        approach = make_approach(
            km=km or rng.uniform(1e7, 7e7), speed=rng.uniform(5, 25)
        )
        entry = make_entry(
            object_id, approach, size_km=size_km, absolute_magnitude_h=str(magnitude)
        )
        return make_delivery(object_id, entry)

    inliers = [
        make_asteroid_delivery(object_id, rng.uniform(18, 27))
        for object_id in range(10, 500)
    ]
    distance_outlier = make_asteroid_delivery(1, 22, km=9000)
    size_mismatch = make_asteroid_delivery(2, 25, size_magnitude=20)
    null_features_entry = make_entry(
        3,
        make_approach(relative_velocity=None, miss_distance=None),
        absolute_magnitude_h=None,
        estimated_diameter=None,
    )
    injected_rows = [
        distance_outlier,
        size_mismatch,
        make_delivery(3, null_features_entry),
    ]
    entries_df = table(spark, "feed_entries", *inliers, *injected_rows)

    first, second, *others, last = score_unusual_visits(entries_df).collect()

    factors = {row.id: row.main_factor for row in (first, second)}
    assert factors[1] == "distance" and factors[2] in ("size", "brightness")
    assert max(row.score for row in others) < 3 < second.score
    assert (last.id, last.score) == (3, None)

    extreme_magnitude_df = table(
        spark,
        "feed_entries",
        *inliers,
        make_asteroid_delivery(4, 999, size_magnitude=22),
    )
    top_outlier = score_unusual_visits(extreme_magnitude_df).first()
    assert (top_outlier.id, top_outlier.main_factor) == (4, "brightness")
