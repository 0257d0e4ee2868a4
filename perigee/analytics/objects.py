"""Per-object analytics: version history, return intervals and linked ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    every,
    isnotnull,
    median,
    struct,
    when,
)

from perigee.functions.parsing import whole_number
from perigee.functions.times import seconds_between
from perigee.ingest.approaches import entries_with_valid_id, valid_approaches
from perigee.operators.components import connected_components
from perigee.operators.frames import union_all
from perigee.operators.joins import lookup
from perigee.operators.ordered import (
    OrderedGroups,
    nearest_after,
    nearest_before,
    sum_before,
)
from perigee.runtime.scratch import materialize
from perigee.schemas import ARRIVAL_ORDER, OBJECT_ATTRIBUTES, VISIT_KEY
from perigee.units import SECONDS_PER_DAY


def object_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each object's name, magnitude and flags.

    Consecutive entries with equal attributes form one version, valid from its first entry until
    the next version starts. The current version has a null `valid_to`.
    """
    attributes = struct(*OBJECT_ATTRIBUTES)
    records = (
        valid_approaches(entries)
        .select("id", *ARRIVAL_ORDER, *OBJECT_ATTRIBUTES)
        .distinct()
    )
    is_new_version = (~equal_null("previous", attributes)).cast("bigint")
    versioned = (
        OrderedGroups.of(records, ["id"], ARRIVAL_ORDER)
        .scan(
            previous=nearest_before(attributes),
            next_at=nearest_after(col("received_at")),
        )
        .scan(earlier_versions=sum_before(is_new_version))
        .rows.withColumn("version", col("earlier_versions") + is_new_version)
    )
    return versioned.groupBy("id", "version", *OBJECT_ATTRIBUTES).agg(
        F.min("received_at").alias("valid_from"),
        when(every(isnotnull("next_at")), F.max("next_at")).alias("valid_to"),
        count("*").alias("entry_count"),
    )


def compute_return_intervals(space_objects: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize days between visits for objects with at least two visits across both sources."""
    visit_time = col("close_approach_date")
    sources = [space_objects, valid_approaches(entries)]
    visits = (
        union_all(source.select(*VISIT_KEY) for source in sources).dropna().distinct()
    )
    return_visits = (
        OrderedGroups.of(visits, ["id"], ["close_approach_date"])
        .scan(previous=nearest_before(visit_time))
        .rows.where("previous IS NOT NULL")
    )
    gap_days = (
        seconds_between(col("previous"), visit_time).cast("double") / SECONDS_PER_DAY
    )
    # `median` keeps one counter per distinct gap. Gaps sum to the length of the history, so at
    # minute precision there are only a few thousand, regardless of how often an object returns.
    return return_visits.groupBy("id").agg(
        (count("*") + 1).alias("visit_count"),
        F.min("previous").alias("first_visit"),
        F.max(visit_time).alias("last_visit"),
        F.min(gap_days).alias("shortest_gap_days"),
        median(gap_days).alias("median_gap_days"),
        F.max(gap_days).alias("longest_gap_days"),
    )


def group_linked_ids(entries: DataFrame) -> DataFrame:
    """Group ids into connected components, using `neo_reference_id` links as edges.

    Return each id with its component's smallest id, id count and distinct entry count.
    """
    other_id = whole_number(col("neo_reference_id")).alias("other_id")
    deduplicated = (
        entries_with_valid_id(entries).select("entry_id", "id", other_id).distinct()
    )
    edges = materialize(
        deduplicated.groupBy("id", "other_id").agg(count("*").alias("entries"))
    )
    components = connected_components(edges.select("id", "other_id").toDF("a", "b"))

    endpoints = union_all(
        [edges.drop("other_id"), edges.select("other_id").toDF("id").dropna()]
    )
    nodes = materialize(
        endpoints.groupBy("id")
        .agg(F.sum("entries").alias("entries"))
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .withColumn("component", coalesce("component", "id"))
    )
    component_stats = nodes.groupBy("component").agg(
        F.min("id").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("entries").alias("group_entries"),
    )
    enriched = lookup(nodes, component_stats, ["component"])
    return enriched.select("id", "group_id", "group_size", "group_entries")
