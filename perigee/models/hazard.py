"""Predict the hazard flag from an object's measures.

The flag is threshold-based rather than linear, so the model is a logistic regression on one-hot
encoded feature bins. The label counts per combination of bins are sufficient statistics for this
model. Spark aggregates them in a single pass into at most 26^3 rows, regardless of the number of
objects, and the weights are then fitted to those counts on the driver.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_if,
    exp,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from perigee.functions.arrays import constant_array
from perigee.ingest.approaches import valid_approaches
from perigee.models.features import (
    Scale,
    fit_scales,
    log_measure,
    magnitude,
    magnitude_from_size,
    split_label,
)
from perigee.runtime.scratch import materialize
from perigee.schemas import DOUBLE, HAZARD_FLAG

# Bins are a quarter of a standard deviation wide and cover z-scores from -3 to 3. The last bin is
# reserved for missing values.
_BINS_PER_STDDEV = 4
_MAX_BIN_OFFSET = 12
_BINS = 2 * _MAX_BIN_OFFSET + 2

# L2 penalties on the differences between adjacent bins' weights, and on the weights themselves.
_SMOOTHING = 2.0
_RIDGE = 0.01
_NEWTON_STEPS = 50


def score_hazard(entries: DataFrame) -> DataFrame:
    """Return each object's `label`, `split` and `score`, the probability that it is hazardous.

    The model is fitted on the training split only. If that split is empty, every score is 0.5.
    """
    features = {
        "brightest": F.min(coalesce(magnitude(), magnitude_from_size())),
        "closest": F.min(log_measure("miss_distance_kilometers")),
        "fastest": F.max(log_measure("relative_velocity_km_per_sec")),
    }
    objects = materialize(
        valid_approaches(entries)
        .groupBy("id")
        .agg(
            bool_or(HAZARD_FLAG).alias("label"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .withColumn("split", split_label(isnotnull("label")))
    )
    train_df = objects.where("split = 'train'")
    bins = [_bin(scale) for scale in fit_scales(train_df, list(features))]
    bin_counts = train_df.groupBy(*bins).agg(count("*"), count_if("label")).collect()

    log_odds = sum(
        get(constant_array(json.dumps(weights), DOUBLE), bin_index)
        for weights, bin_index in zip(_fit_weights(sorted(bin_counts), len(bins)), bins)
    )
    return objects.select(
        "id", "split", "label", (1 / (1 + exp(-log_odds))).alias("score")
    )


def _bin(scale: Scale) -> Column:
    offset = F.round(scale.z_score() * _BINS_PER_STDDEV)
    clipped = least(greatest(offset, lit(-_MAX_BIN_OFFSET)), lit(_MAX_BIN_OFFSET)).cast(
        "int"
    )
    return when(isnull(scale.column), _BINS - 1).otherwise(clipped + _MAX_BIN_OFFSET)


def _fit_weights(bin_counts: Sequence[tuple], n_features: int) -> list[list[float]]:
    """Fit each feature's bin weights from rows of (*bin indices, total count, hazardous count)."""
    counts = np.array(bin_counts, dtype=np.int64).reshape(-1, n_features + 2)
    design = np.eye(_BINS)[counts[:, :n_features]].reshape(-1, n_features * _BINS)
    totals, positives = counts[:, -2], counts[:, -1]

    adjacent_diffs = np.diff(np.eye(_BINS)[:-1], axis=0)
    missing_vs_middle = np.eye(_BINS)[[-1]] - np.eye(_BINS)[[_MAX_BIN_OFFSET]]
    contrasts = np.vstack([adjacent_diffs, missing_vs_middle])
    feature_penalty = _SMOOTHING * contrasts.T @ contrasts + _RIDGE * np.eye(_BINS)
    penalty = np.kron(np.eye(n_features), feature_penalty)

    weights = np.zeros(n_features * _BINS)
    for _ in range(_NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (positives - totals * probs) - penalty @ weights
        hessian = design.T * (totals * probs * (1 - probs)) @ design + penalty
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
    return weights.reshape(n_features, _BINS).tolist()
