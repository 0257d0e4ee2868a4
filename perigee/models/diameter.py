"""Impute missing diameters from absolute magnitude."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    log10,
    regr_intercept,
    regr_slope,
    when,
)

from perigee.ingest.approaches import deduplicate_deliveries, valid_approaches
from perigee.runtime.scratch import materialize
from perigee.schemas import DELIVERY_KEY


def impute_diameters(entries: DataFrame) -> DataFrame:
    """Predict the maximum diameter for approaches that lack one but have a magnitude.

    Fits a least-squares regression of log10(diameter) on magnitude and adds its `slope` and
    `intercept` to every row. These and the prediction are null without two distinct magnitudes.
    """
    magnitude = "absolute_magnitude"
    diameter = "estimated_diameter_max_km"
    with_magnitude = valid_approaches(entries).where(isnotnull(magnitude))
    approaches = materialize(
        deduplicate_deliveries(with_magnitude, "id", magnitude, diameter)
    )

    log_diameter = log10(diameter)
    has_variance = F.min(magnitude) < F.max(magnitude)
    coefficients = approaches.where(col(diameter) > 0).agg(
        when(has_variance, regr_slope(log_diameter, magnitude)),
        when(has_variance, regr_intercept(log_diameter, magnitude)),
    )
    slope, intercept = (lit(value).cast("double") for value in coefficients.first())
    return approaches.where(isnull(diameter)).select(
        *DELIVERY_KEY,
        "id",
        magnitude,
        F.pow(10.0, intercept + slope * col(magnitude)).alias("predicted_max_km"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    )
