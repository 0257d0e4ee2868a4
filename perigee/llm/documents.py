"""Document keys and helpers for joining narrow result tables back to document rows."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from perigee.operators.joins import bloom_filter_join
from perigee.runtime.scratch import materialize


def normalized_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def document_key() -> Column:
    """Return a non-null `document` key whose text hash disambiguates null or duplicate ids."""
    text_hash = xxhash64(normalized_text()).alias("text_hash")
    return struct(col("doc_id").cast("long").alias("doc_id"), text_hash).alias(
        "document"
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_work_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add every field of a struct as a column, replacing columns of the same name."""
    temp_col = unused_column_name(df)
    struct_df = df.withColumn(temp_col, struct_expr)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_results(
    df: DataFrame, join_key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` on `join_key` to materialized `results`, whose first column must be a unique key.

    Texts are not shuffled if the measured size of `results` is small. Otherwise rows are shuffled,
    except those with hot keys and those that a Bloom filter shows to have no match.
    """
    temp_col = unused_column_name(df)
    results_key, *value_cols = results.columns
    keyed = df.withColumn(temp_col, join_key).drop(*value_cols)
    joined = bloom_filter_join(
        keyed, results.withColumnRenamed(results_key, temp_col), [temp_col], how
    )
    return joined.drop(temp_col)


def with_label(df: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Keep rows whose `doc_id` has a 0 or 1 in `labels[label_col]`, and add that value as `label`.

    Null ids, null labels and ids with conflicting labels are treated as unlabelled.
    """
    label = col(label_col).cast("int")
    consistent_labels = (
        labels.where(col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .dropna()
    )
    return join_results(
        df, col("doc_id").cast("long"), materialize(consistent_labels), "inner"
    )
