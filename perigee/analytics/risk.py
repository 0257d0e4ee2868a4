"""Reports on impact risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    equal_null,
    isnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from perigee.functions.aggregates import closest_approach_aggs
from perigee.ingest.approaches import flagged_entries, latest_visits
from perigee.ingest.risk import valid_assessments, decode_lookups, latest_assessments
from perigee.operators.asof import join_as_of
from perigee.operators.ordered import OrderedGroups, nearest_before, sum_before
from perigee.schemas import ARRIVAL_ORDER, FETCH_ORDER, RISK_FIELDS, RISK_FLAG

# Summary metrics of an assessment: impact probability, energy and the cumulative hazard scale.
_KEY_RISK_FIELDS = ("ip", "energy", "ps_cum")


def find_objects_to_refresh(entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Find flagged objects that need a lookup: `never_asked`, `no_valid_answer`, or `stale`."""
    flagged = (
        flagged_entries(entries)
        .groupBy("id")
        .agg(
            count_distinct("entry_id").alias("flagged_entries"),
            F.max("received_at").alias("last_flagged_at"),
        )
    )
    lookup_times = (
        decode_lookups(lookups)
        .groupBy("id")
        .agg(
            F.max("fetched_at").alias("asked_at"),
            F.max(when(isnull("reason"), col("fetched_at"))).alias("assessed_at"),
        )
    )
    reason = (
        when(isnull("asked_at"), "never_asked")
        .when(isnull("assessed_at"), "no_valid_answer")
        .when(col("assessed_at") < col("last_flagged_at"), "stale")
    )
    candidates = flagged.join(lookup_times, "id", "left").withColumn("reason", reason)
    return candidates.where("reason IS NOT NULL").drop("asked_at")


def assessment_changes(lookups: DataFrame) -> DataFrame:
    """Return each object's assessment history with consecutive duplicates removed."""
    fields = struct(*RISK_FIELDS)
    changed = (
        OrderedGroups.of(valid_assessments(lookups), ["id"], FETCH_ORDER)
        .scan(previous=nearest_before(fields))
        .where(~equal_null("previous", fields))
        .scan(earlier_versions=sum_before(lit(1)))
        .rows
    )
    return changed.select(
        "fetch_id",
        "id",
        (col("earlier_versions") + 1).alias("version"),
        "fetched_at",
        *RISK_FIELDS,
        col("previous.ip").alias("previous_ip"),
        try_divide("ip", "previous.ip").alias("ip_ratio"),
    )


def risk_as_of_entry(entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join each flagged entry to the latest assessment as of its arrival time, if any."""
    joined = join_as_of(
        flagged_entries(entries).distinct(),
        valid_assessments(lookups, *_KEY_RISK_FIELDS),
        "id",
        ARRIVAL_ORDER,
        FETCH_ORDER,
    )
    return joined.select(
        "entry_id", "id", "received_at", "fetch_id", "fetched_at", *_KEY_RISK_FIELDS
    )


def build_watchlist(entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Rank assessed objects with a flagged visit by probability times energy, descending."""
    visit_stats = (
        latest_visits(entries, "name", RISK_FLAG, "miss_distance_kilometers")
        .groupBy("id")
        .agg(
            bool_or(RISK_FLAG).alias("is_flagged"),
            max_by("name", "close_approach_date").alias("name"),
            count("*").alias("approach_count"),
            *closest_approach_aggs(),
        )
    )
    joined = visit_stats.where("is_flagged").join(
        latest_assessments(lookups, *_KEY_RISK_FIELDS), "id"
    )
    return joined.select(
        "id",
        "name",
        *_KEY_RISK_FIELDS,
        (col("ip") * col("energy")).alias("expected_energy"),
        "approach_count",
        "closest_km",
        "closest_at",
    ).orderBy(desc_nulls_last("expected_energy"), "id")
