"""Schema drift checks that compare the fields the services send with those the tables expect."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    map_keys,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from perigee.functions.arrays import bind_once
from perigee.functions.documents import HTTP_OK, parse_document, parse_variant
from perigee.functions.times import month_start
from perigee.ingest.feed import RESPONSE_COLUMNS, current_responses, validate_responses
from perigee.operators.frames import union_all, with_computed_once
from perigee.operators.joins import filter_by_keys
from perigee.runtime.scratch import materialize
from perigee.runtime.session import default_settings
from perigee.schemas import ENTRY_SCHEMA, RISK_FIELDS, TEXT, make_struct

# One more than the depth of the known schema, so that one pass is usually enough.
_LEVELS_PER_PASS = 5


def feed_field_drift(feed_df: DataFrame) -> DataFrame:
    """Count the current entries that contain each dotted leaf path, per feed date.

    Paths omit array indices, and fields may nest to any depth. `is_known` indicates whether the
    load jobs read the field.
    """
    valid_df = validate_responses(feed_df).where("reason IS NULL")
    pages_df = materialize(
        current_responses(valid_df.select(*RESPONSE_COLUMNS, "entry_count"))
    )
    path_counts_df = (
        _collect_entry_paths(filter_by_keys(feed_df, pages_df.select("fetch_id")))
        .select("feed_date", explode("paths").alias("path"))
        .groupBy("feed_date", "path")
        .agg(count("*").alias("entries_with_path"))
    )
    daily_totals_df = pages_df.groupBy("feed_date").agg(
        F.sum("entry_count").alias("day_entries")
    )
    return path_counts_df.join(broadcast(daily_totals_df), "feed_date").withColumn(
        "is_known", col("path").isin(list(_iter_leaf_paths(ENTRY_SCHEMA)))
    )


def _collect_entry_paths(valid_df: DataFrame) -> DataFrame:
    """Find each entry's distinct leaf `paths`, traversing breadth-first until `nodes` is empty."""
    entries_by_date = try_variant_get(
        parse_variant(col("body")),
        "$.near_earth_objects",
        "map<string, array<variant>>",
    )
    entries = try_element_at(entries_by_date, col("feed_date").cast("string"))
    root = _make_node(lit(None).cast("string"), col("entry"))
    pending_df = valid_df.select("feed_date", explode(entries).alias("entry")).select(
        "feed_date",
        array().cast("array<string>").alias("paths"),
        array(root).alias("nodes"),
    )
    completed_dfs = []
    with default_settings(
        valid_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        while not completed_dfs or not pending_df.isEmpty():
            levels = sequence(lit(1), lit(_LEVELS_PER_PASS))
            next_state = aggregate(
                levels, struct("paths", "nodes"), lambda acc, _: _expand_nodes(acc)
            )
            expanded_df = materialize(
                pending_df.select("feed_date", inline(array(next_state)))
            )
            completed_dfs.append(expanded_df.where(size("nodes") == 0).drop("nodes"))
            pending_df = expanded_df.where(size("nodes") > 0)
    return union_all(completed_dfs)


def _expand_nodes(state: Column) -> Column:
    """Replace object and array nodes with their children, and record non-null leaf paths."""

    def with_children(node: Column) -> Column:
        path, value = node["path"], node["value"]
        fields = transform(
            map_entries(value.try_cast("map<string, variant>")),
            lambda field: _make_node(
                concat_ws(".", path, field["key"]), field["value"]
            ),
        )
        items = transform(
            value.try_cast("array<variant>"), lambda item: _make_node(path, item)
        )
        return node.withField("children", coalesce(fields, items))

    def build_next_state(expanded_nodes: Column) -> Column:
        leaves = F.filter(
            expanded_nodes,
            lambda node: isnull(node["children"]) & ~is_variant_null(node["value"]),
        )
        paths = array_union(state["paths"], leaves["path"]).alias("paths")
        return struct(
            paths, flatten(array_compact(expanded_nodes["children"])).alias("nodes")
        )

    return bind_once(transform(state["nodes"], with_children), build_next_state)


def _make_node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))


def risk_key_coverage(lookups_df: DataFrame) -> DataFrame:
    """Count, per month and key, the risk summaries where it is present and where it is non-null."""
    summary = parse_document(col("body"), make_struct(summary=MapType(TEXT, TEXT)))[
        "summary"
    ]
    summaries_df = with_computed_once(
        lookups_df.where(col("status") == HTTP_OK), "summary", summary
    )
    non_null_keys = map_keys(map_filter("summary", lambda _, value: isnotnull(value)))
    # Most summaries share the same keys, so pre-aggregate before exploding them.
    key_sets_df = materialize(
        summaries_df.where("summary IS NOT NULL")
        .groupBy(
            month_start("fetched_at").alias("month"),
            array_distinct(map_keys("summary")).alias("present"),
            non_null_keys.alias("filled"),
        )
        .count()
    )
    has_value = array_contains("filled", col("summary_key"))
    key_counts_df = (
        key_sets_df.withColumn("summary_key", explode("present"))
        .groupBy("month", "summary_key")
        .agg(
            F.sum("count").alias("present_count"),
            F.sum(when(has_value, col("count")).otherwise(0)).alias("filled_count"),
        )
    )
    monthly_totals_df = key_sets_df.groupBy("month").agg(
        F.sum("count").alias("month_summaries")
    )
    return key_counts_df.join(broadcast(monthly_totals_df), "month").withColumn(
        "is_stored", col("summary_key").isin(list(RISK_FIELDS))
    )


def _iter_leaf_paths(
    data_type: DataType, path_parts: tuple[str, ...] = ()
) -> Iterator[str]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_paths(field.dataType, (*path_parts, field.name))
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_paths(data_type.elementType, path_parts)
    else:
        yield ".".join(path_parts)
