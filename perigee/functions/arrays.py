"""Array helpers for building literals and avoiding repeated expression evaluation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform
from pyspark.sql.types import ArrayType, DataType


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often `func` references it."""
    return transform(array(value), func)[0]


def constant_array(json_text: str, element_type: DataType) -> Column:
    """Parse JSON text into a typed array that the optimizer constant-folds into one literal."""
    return from_json(lit(json_text), ArrayType(element_type))
