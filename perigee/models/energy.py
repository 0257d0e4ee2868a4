"""Estimate the impact energy of objects that have no risk assessment."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    hypot,
    least,
    lit,
    log10,
    zeroifnull,
)

from perigee.ingest.approaches import valid_approaches
from perigee.ingest.risk import latest_assessments
from perigee.models.features import (
    fit_scales,
    log_measure,
    magnitude,
    magnitude_from_size,
    split_label,
)
from perigee.runtime.scratch import materialize

ESCAPE_KM_PER_SEC = 11.2

_RIDGE = 1e-4
_MAX_EXPONENT = 300.0


def predict_energy(entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the assessed `energy` and a `predicted_energy` for each object with a magnitude.

    Energy is half the mass times the squared impact speed, and magnitude is a proxy for mass, so
    log energy is regressed linearly on magnitude and log speed. Only the training split is fitted.
    """
    approach_speed = F.pow(10.0, log_measure("relative_velocity_km_per_sec"))
    features = {
        "magnitude": avg(coalesce(magnitude(), magnitude_from_size())),
        "log_impact_speed": avg(log10(hypot(approach_speed, ESCAPE_KM_PER_SEC))),
    }
    objects = materialize(
        valid_approaches(entries)
        .groupBy("id")
        .agg(
            count("absolute_magnitude").alias("known"),
            *[feature.alias(name) for name, feature in features.items()],
        )
        .where("known > 0")
        .join(latest_assessments(lookups, "energy"), "id", "left")
        .withColumns(
            {"split": split_label(col("energy") > 0), "target": log10("energy")}
        )
    )
    is_training = col("split") == "train"
    target_scale, *scales = fit_scales(
        objects.where(is_training), ["target", *features]
    )
    scaled_features = [
        zeroifnull(scale.z_score()) for scale in scales if scale.deviation
    ]
    if target_scale.deviation and scaled_features:
        features_df = objects.withColumn(
            "features", array_to_vector(array(*scaled_features))
        )
        regression = GeneralizedLinearRegression(labelCol="target", regParam=_RIDGE)
        objects = regression.fit(features_df.where(is_training)).transform(features_df)
        limit = lit(_MAX_EXPONENT)
        exponent = least(greatest("prediction", -limit), limit)
    else:
        exponent = lit(target_scale.mean).cast("double")
    return objects.select(
        "id", "split", "energy", F.pow(10.0, exponent).alias("predicted_energy")
    )
