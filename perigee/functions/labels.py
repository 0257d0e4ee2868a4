"""Number formatting and display labels for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

# Yield of the largest bomb ever tested, used as the reference unit for impact energy.
MEGATONS_PER_BOMB = 57


def round_measure(value: Column) -> Column:
    """Round the decimal representation to two places, ties away from zero (1.005 -> 1.01)."""
    return F.round(value, 2)


def format_measure(value: str) -> str:
    """Build SQL that formats a number rounded to two decimals, then six significant digits.

    The output has no exponent or trailing fractional zeros.
    """
    rounded = f"round({value}, 2)"
    six_digits = (
        f"CASE WHEN abs({value}) < 1e4 THEN {rounded} "
        f"WHEN abs({value}) < 1e5 THEN round({rounded}, 1) ELSE round({rounded}, 0) END"
    )
    formatted = f"regexp_replace(CAST({six_digits} AS STRING), '[.]0$', '')"
    return (
        f"CASE WHEN abs({value}) < 1e6 THEN {formatted} "
        f"WHEN abs({value}) >= 1e6 THEN {_format_large(rounded)} END"
    )


def _format_large(value: str) -> str:
    """Build SQL that formats a large number as six significant digits padded with zeros.

    Uses string operations because no decimal type covers the full range of a double.
    """
    scientific = f"format_string('%.5e', {value})"
    digits = f"replace(substring_index({scientific}, 'e', 1), '.')"
    exponent = f"try_cast(substring_index({scientific}, 'e', -1) AS INT)"
    return f"concat({digits}, repeat('0', {exponent} - 5))"


def range_label(min_col: str, max_col: str, unit: str) -> str:
    """Build SQL for a label such as `5.28 km - 11.8 km`; null if either column is null."""
    bounds = f"transform(array({min_col}, {max_col}), measure -> {format_measure('measure')})"
    label = f"concat(array_join({bounds}, ' {unit} - '), ' {unit}')"
    return f"CASE WHEN {min_col} IS NOT NULL AND {max_col} IS NOT NULL THEN {label} END"


def danger_label(hazard_flag: Column) -> Column:
    """Format the hazard flag as the string `True` or `False`, treating null as `True`."""
    return when(~hazard_flag, "False").otherwise("True")


def bomb_equivalent(megatons: Column) -> Column:
    """Convert megatons to Tsar Bomba equivalents, rounded to two decimals."""
    return round_measure(megatons / MEGATONS_PER_BOMB)
