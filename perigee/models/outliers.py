"""Multivariate outlier detection for finding unusual visits or errors in the feed."""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    col,
    desc_nulls_last,
    element_at,
    get,
    greatest,
    isnotnull,
    lit,
    log10,
    sqrt,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType

from perigee.functions.arrays import constant_array
from perigee.ingest.approaches import latest_visits
from perigee.models.features import PLAUSIBLE_MAGNITUDES, fit_scales
from perigee.runtime.scratch import materialize
from perigee.schemas import DOUBLE

_MEASURES = {
    "size": "estimated_diameter_max_km",
    "speed": "relative_velocity_km_per_sec",
    "distance": "miss_distance_kilometers",
}

# Floor that keeps log10 defined for non-positive values; an extreme outlier for all three measures.
_MIN_MEASURE = 1e-9

# Eigenvalue floor: the minimum variance assumed in any direction, in squared z-scores.
_MIN_VARIANCE = 0.01


def score_unusual_visits(entries: DataFrame) -> DataFrame:
    """Return every visit with its outlier `score` and `main_factor`, highest score first.

    The score is the Mahalanobis distance over magnitude and the logarithms of size, speed and
    distance, scaled so that a typical visit scores about 1. It accounts for correlation: a common
    size still scores high if it is inconsistent with the magnitude. Each visit is scored on its
    non-null features, and the score is null if all of them are missing.
    """
    visits = latest_visits(entries, "name", "absolute_magnitude", *_MEASURES.values())
    features = {name: _safe_log10(measure) for name, measure in _MEASURES.items()}
    features["brightness"] = _clipped_magnitude()
    names = list(features)
    df = materialize(visits.withColumns(features))
    df = df.withColumns({s.column: s.z_score() for s in fit_scales(df, names)})

    observed = [isnotnull(name).cast("int") for name in names]
    bitmask = sum(flag * 2**bit for bit, flag in enumerate(observed))
    inverses = json.dumps(_inverse_per_pattern(_correlations(df, names)))
    z_scores = array(*map(zeroifnull, names))
    inverse = get(constant_array(inverses, ArrayType(ArrayType(DOUBLE))), bitmask)
    contributions = zip_with(z_scores, inverse, lambda z, row: z * _dot(row, z_scores))

    has_features = sum(observed) > 0
    squared_distance = aggregate("shares", lit(0.0), lambda acc, x: acc + x)
    main_factor_index = array_position("shares", array_max("shares")).cast("int")
    scored = df.withColumn("shares", contributions).select(
        *visits.columns,
        when(has_features, sqrt(F.abs(squared_distance) / sum(observed))).alias(
            "score"
        ),
        when(has_features, element_at(lit(names), main_factor_index)).alias(
            "main_factor"
        ),
    )
    return scored.orderBy(desc_nulls_last("score"), "id", "close_approach_date")


def _clipped_magnitude() -> Column:
    """Clip the magnitude to the plausible range so extreme values don't distort standardisation."""
    lower, upper = PLAUSIBLE_MAGNITUDES
    value = col("absolute_magnitude")
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def _safe_log10(measure: str) -> Column:
    return when(isnotnull(measure), log10(greatest(measure, lit(_MIN_MEASURE))))


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _correlations(z_scores: DataFrame, names: list[str]) -> np.ndarray:
    """Compute pairwise correlations, clipping eigenvalues to keep the matrix positive definite.

    Clipping is needed because nulls exclude different rows for each pair of features.
    """
    products = [zeroifnull(avg(col(a) * col(b))) for a in names for b in names]
    matrix = np.reshape(z_scores.agg(*products).first(), (len(names), len(names)))
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvectors * np.maximum(eigenvalues, _MIN_VARIANCE) @ eigenvectors.T


def _inverse_per_pattern(correlations: np.ndarray) -> list:
    """Invert the correlation submatrix for each bitmask of non-null features, padding with zeros."""
    n_features = len(correlations)
    inverses = np.zeros((2**n_features, n_features, n_features))
    for bitmask in range(1, 2**n_features):
        cols = [i for i in range(n_features) if bitmask >> i & 1]
        inverses[bitmask][np.ix_(cols, cols)] = np.linalg.inv(
            correlations[np.ix_(cols, cols)]
        )
    return inverses.tolist()
