"""Data quality checks for the five stored tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField

from perigee.operators.frames import union_with_source, union_all
from perigee.quality.totals import row_counts_match, count_rows_per_table
from perigee.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    MEASURE_TABLES,
    RISK_FLAG,
    TEXT,
    TIME,
)
from perigee.sources.datasets import Tables
from perigee.units import UNIT_CONVERSIONS

# Profiling unpivots all values into one long-format table, with a field per type family.
_PROFILE_FIELD_TYPES = {
    "whole": BIGINT,
    "real": DOUBLE,
    "text": TEXT,
    "flag": BOOLEAN,
    "time": TIME,
}
_PROFILE_FIELD_BY_TYPE = {
    data_type: name for name, data_type in _PROFILE_FIELD_TYPES.items()
} | {INT: "whole", DATE: "time"}


def load_reconciliation(tables: Tables) -> DataFrame:
    """Return objects and dates whose row counts differ across tables or from their risk flags."""
    flagged_count = count_if(RISK_FLAG).alias("flagged_rows")
    counts_df = count_rows_per_table(tables, ["feed_date", "id"], flagged_count)
    return counts_df.where(
        ~row_counts_match() | (col("sentry_object_rows") != col("flagged_rows"))
    )


def join_fanout(tables: Tables) -> DataFrame:
    """Count the output and unmatched rows of each join with `space_objects` without running it."""
    detail_tables = [name for name in tables if name != "space_objects"]
    stats_df = count_rows_per_table(tables, ["id"]).agg(
        array(*map(_fanout_stats, detail_tables)).alias("joins")
    )
    return stats_df.select(inline("joins"))


def _fanout_stats(detail_table: str) -> Column:
    object_count = col("space_objects_rows")
    detail_count = col(f"{detail_table}_rows")
    is_matched = isnotnull("id") & (object_count > 0) & (detail_count > 0)
    joined_count = when(is_matched, object_count * detail_count)
    return struct(
        lit(detail_table).alias("detail_table"),
        count_if(is_matched).alias("matched_ids"),
        zeroifnull(F.sum(joined_count)).alias("joined_rows"),
        zeroifnull(F.sum(when(~is_matched, object_count))).alias(
            "unmatched_object_rows"
        ),
        zeroifnull(F.sum(when(~is_matched, detail_count))).alias(
            "unmatched_detail_rows"
        ),
        min_by("id", when(is_matched, struct(-joined_count, "id"))).alias("worst_id"),
        F.max(joined_count).alias("worst_rows"),
    )


def unit_conflicts(tables: Tables, tolerance: float = 0.01) -> DataFrame:
    """Return measures whose relative error against the converted base value exceeds `tolerance`."""
    comparison_df = union_with_source(
        {name: _with_expected_values(tables[name]) for name in MEASURE_TABLES}
    )
    stored = col("stored_value")
    expected = col("expected_value")
    return comparison_df.where(F.abs(stored - expected) > tolerance * F.abs(expected))


def _with_expected_values(df: DataFrame) -> DataFrame:
    comparisons = [
        struct(
            lit(column).alias("name"),
            col(column).alias("stored"),
            col(base_col) / divisor,
        )
        for base_col, conversions in UNIT_CONVERSIONS.items()
        for column, divisor in conversions.items()
        if base_col in df.columns
    ]
    exploded_cols = inline(array(*comparisons)).alias(
        "column_name", "stored_value", "expected_value"
    )
    return df.select("id", "feed_date", exploded_cols)


def profile_tables(tables: Tables) -> DataFrame:
    """Profile all columns in one scan: nulls, exact distinct count, numeric range and max length."""
    group_keys = ["table_name", "column_name"]
    unpivoted_df = union_with_source(
        {name: _unpivot_columns(df) for name, df in tables.items()}
    )
    value_counts_df = unpivoted_df.groupBy(*group_keys, *_PROFILE_FIELD_TYPES).agg(
        F.sum("weight").alias("rows")
    )
    is_null = (
        sum(
            isnotnull(profile_field).cast("int")
            for profile_field in _PROFILE_FIELD_TYPES
        )
        == 0
    )
    numeric_value = coalesce("real", col("whole").cast("double"))
    return value_counts_df.groupBy(*group_keys).agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(is_null, col("rows"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(length("text")).alias("max_length"),
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per value, adding a zero-weight null per column to cover empty tables."""
    structs_sql = ", ".join(map(_build_value_struct_sql, df.schema))
    placeholders_df = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("weight")
    )
    return union_all(
        [df.selectExpr(f"inline(array({structs_sql}))", "1 AS weight"), placeholders_df]
    )


def _build_value_struct_sql(field: StructField) -> str:
    cast_exprs = [
        f"CAST({field.name if profile_field == _PROFILE_FIELD_BY_TYPE[field.dataType] else 'NULL'} "
        f"AS {data_type.simpleString()}) AS {profile_field}"
        for profile_field, data_type in _PROFILE_FIELD_TYPES.items()
    ]
    return f"struct('{field.name}' AS column_name, {', '.join(cast_exprs)})"
