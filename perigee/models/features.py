"""Feature engineering for approach measures, robust to missing and implausible values."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    log10,
    stddev_pop,
    struct,
    when,
)

from perigee.units import UNIT_CONVERSIONS

# Objects whose id is a multiple of this are held out of training for evaluation.
HOLDOUT_EVERY = 5

# For an asteroid of typical albedo, log10(diameter in km) = 3.55 - magnitude / 5.
LOG_KM_AT_MAGNITUDE_ZERO = 3.55
MAGNITUDES_PER_DECADE = 5

# This range covers everything from planets to dust; magnitudes outside it are treated as missing.
PLAUSIBLE_MAGNITUDES = (-15, 60)

_OVERFLOW_SCALE = 2.0**600


def split_label(is_labelled: Column) -> Column:
    """Assign `train`, `test` or `unlabelled`, splitting by id so the result is deterministic."""
    is_holdout = col("id") % HOLDOUT_EVERY == 0
    return (
        when(is_labelled & is_holdout, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )


def log_measure(base: str) -> Column:
    """Return log10 of a base measure, falling back to other units if it is null or not positive."""
    in_base_unit = [
        col(column) * factor for column, factor in UNIT_CONVERSIONS[base].items()
    ]
    return coalesce(*map(log10, [col(base), *in_base_unit]))


def magnitude() -> Column:
    """Return the absolute magnitude, or null if it is outside the plausible range."""
    value = col("absolute_magnitude")
    return when(value.between(*PLAUSIBLE_MAGNITUDES), value)


def magnitude_from_size() -> Column:
    """Estimate the magnitude from the geometric mean of the minimum and maximum diameter."""
    low = log_measure("estimated_diameter_min_km")
    high = log_measure("estimated_diameter_max_km")
    return MAGNITUDES_PER_DECADE * (LOG_KM_AT_MAGNITUDE_ZERO - (low + high) / 2)


@dataclass(frozen=True)
class Scale:
    """Mean and population standard deviation of a column."""

    column: str
    mean: float | None
    deviation: float | None

    def z_score(self) -> Column:
        """Standardise the column, returning 0 if it has zero variance. Nulls are preserved."""
        value = col(self.column)
        if not self.deviation:
            return when(isnotnull(value), 0.0)
        return (value - self.mean) / self.deviation


def fit_scales(df: DataFrame, columns: Sequence[str]) -> list[Scale]:
    """Compute each column's mean and standard deviation in a single pass."""
    stats_row = df.agg(
        *[struct(avg(name), _safe_stddev(name)) for name in columns]
    ).first()
    return [Scale(name, *stats) for name, stats in zip(columns, stats_row)]


def _safe_stddev(column: str) -> Column:
    """Compute the population standard deviation, rescaling the values if their squares overflow."""
    stddev = stddev_pop(column)
    rescaled_stddev = stddev_pop(col(column) / _OVERFLOW_SCALE) * _OVERFLOW_SCALE
    return when(stddev < math.inf, stddev).otherwise(rescaled_stddev)
