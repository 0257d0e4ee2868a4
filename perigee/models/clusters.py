"""K-means clustering of visits."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from perigee.ingest.approaches import latest_visits
from perigee.models.features import fit_scales
from perigee.runtime.scratch import materialize
from perigee.schemas import VISIT_KEY

_Z_SCORE_COLUMNS = {
    "absolute_magnitude": "z_magnitude",
    "relative_velocity_km_per_sec": "z_speed",
    "miss_distance_kilometers": "z_distance",
}


def cluster_visits(entries: DataFrame, k: int = 6, seed: int = 1) -> DataFrame:
    """Return z-scores and a k-means `cluster` (0 to k - 1) for each visit with no null features."""
    visits = materialize(latest_visits(entries, *_Z_SCORE_COLUMNS).dropna())
    scales = fit_scales(visits, list(_Z_SCORE_COLUMNS))
    scaled = visits.select(
        *VISIT_KEY, *[s.z_score().alias(_Z_SCORE_COLUMNS[s.column]) for s in scales]
    )
    if not any(scale.deviation for scale in scales):
        return scaled.withColumn("cluster", lit(0))
    features_df = scaled.withColumn(
        "features", array_to_vector(array(*_Z_SCORE_COLUMNS.values()))
    )
    # Unlike the default solver, the row solver handles fewer than k distinct points.
    kmeans = KMeans(
        k=k, seed=seed, solver="row", maxIter=100, tol=0.01, predictionCol="cluster"
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
