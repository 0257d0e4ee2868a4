"""Data quality checks for the feed: revisions, missing dates and inconsistent timestamps."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    equal_null,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    to_date,
    when,
)

from perigee.functions.documents import HTTP_OK
from perigee.functions.parsing import whole_number
from perigee.functions.times import epoch_millis
from perigee.ingest.approaches import deduplicate_deliveries, valid_approaches
from perigee.ingest.feed import (
    RESPONSE_COLUMNS,
    current_responses,
    explode_entries,
    valid_responses,
    validate_responses,
)
from perigee.operators.frames import union_all
from perigee.operators.ordered import OrderedGroups, nearest_after, nearest_before
from perigee.runtime.scratch import materialize
from perigee.schemas import (
    BODY_ORDER,
    FETCH_ORDER,
    FIRST_DAY,
    HAZARD_FLAG,
    MEASURES,
    PAGE_KEY,
    RISK_FLAG,
    VISIT_KEY,
)

_MILLIS_PER_MINUTE = 60_000


def revision_diff(feed_df: DataFrame) -> DataFrame:
    """Return visits `added`, `removed` or `changed` between a page's consecutive valid responses.

    Each approach is emitted twice, as the new side of one comparison and the old side of the next,
    so a single aggregation computes all diffs.
    """
    approaches_df = valid_approaches(explode_entries(_with_adjacent_responses(feed_df)))
    comparisons = array(
        struct(col("previous").alias("older"), col("fetch_id").alias("newer")),
        struct(col("fetch_id").alias("older"), col("next").alias("newer")),
    )
    exploded_df = approaches_df.select(
        "fetch_id",
        *VISIT_KEY,
        *BODY_ORDER,
        struct("name", HAZARD_FLAG, RISK_FLAG, "orbiting_body", *MEASURES).alias(
            "values"
        ),
        inline(comparisons),
    )
    comparison_df = (
        exploded_df.dropna(subset=["older", "newer"])
        .groupBy("older", "newer", *VISIT_KEY)
        .agg(_last_in_body("older").alias("old"), _last_in_body("newer").alias("new"))
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    return comparison_df.where(~equal_null("old", "new")).select(
        col("newer").alias("fetch_id"),
        *VISIT_KEY,
        col("older").alias("previous_fetch_id"),
        change_type.alias("change"),
        col("old.miss_distance_kilometers").alias("old_miss_km"),
        col("new.miss_distance_kilometers").alias("new_miss_km"),
    )


def _with_adjacent_responses(feed_df: DataFrame) -> DataFrame:
    """Return valid responses with the `previous` and `next` fetch ids for the same page.

    Pages with only one HTTP 200 response have nothing to compare and are dropped before parsing.
    """
    successful_df = feed_df.where(col("status") == HTTP_OK)
    pages_df = successful_df.groupBy(*PAGE_KEY).agg(
        count("*").alias("answers"), F.min("fetch_id").alias("fetch_id")
    )
    refetched_df = successful_df.join(
        pages_df.where("answers = 1"), "fetch_id", "left_anti"
    )
    valid_df = materialize(valid_responses(refetched_df))
    fetch_id = col("fetch_id")
    adjacent_df = (
        OrderedGroups.of(valid_df.select(*RESPONSE_COLUMNS), PAGE_KEY, FETCH_ORDER)
        .scan(previous=nearest_before(fetch_id), next=nearest_after(fetch_id))
        .rows.select("fetch_id", "previous", "next")
    )
    return valid_df.join(adjacent_df, "fetch_id")


def _last_in_body(side: str) -> Column:
    return max_by("values", when(col("fetch_id") == col(side), struct(*BODY_ORDER)))


def load_calendar(
    feed_df: DataFrame, space_objects_df: DataFrame, start: date = FIRST_DAY
) -> DataFrame:
    """Return the `stored`, `landed`, `empty`, `failed` and `unfetched` date ranges from `start`."""
    since_start = col("feed_date") >= start
    stored_dates_df = space_objects_df.where(since_start).select("feed_date").distinct()
    # Broadcast the stored dates (one row each) and anti-join to avoid parsing their responses.
    unstored_df = feed_df.where(since_start).join(
        broadcast(stored_dates_df), "feed_date", "left_anti"
    )
    valid_df = validate_responses(unstored_df).where("reason IS NULL")
    current_df = current_responses(valid_df.select(*RESPONSE_COLUMNS, "entry_count"))
    known_dates_df = union_all(
        [
            stored_dates_df.withColumn("is_stored", lit(True)),
            feed_df.where(since_start).select(
                "feed_date", lit(True).alias("was_asked")
            ),
        ]
    )
    calendar_df = known_dates_df.agg(
        sequence(lit(start), F.max("feed_date")).alias("days")
    )
    state = (
        when(bool_or("is_stored"), "stored")
        .when(F.max("entry_count") > 0, "landed")
        .when(F.max("entry_count") == 0, "empty")
        .when(bool_or("was_asked"), "failed")
        .otherwise("unfetched")
    )
    source_dfs = [
        known_dates_df,
        current_df,
        calendar_df.select(explode("days").alias("feed_date")),
    ]
    return _runs(union_all(source_dfs).groupBy("feed_date").agg(state.alias("state")))


def _runs(daily_states_df: DataFrame) -> DataFrame:
    """Group consecutive dates by state (gaps and islands: date minus row number is constant)."""
    row_number = F.row_number().over(Window.partitionBy("state").orderBy("feed_date"))
    runs = daily_states_df.withColumn("run", date_sub("feed_date", row_number)).groupBy(
        "state", "run"
    )
    return runs.agg(
        F.min("feed_date").alias("first_day"),
        F.max("feed_date").alias("last_day"),
        count("*").cast("int").alias("day_count"),
    ).select("first_day", "last_day", "day_count", "state")


def time_mismatches(entries_df: DataFrame) -> DataFrame:
    """Return approaches whose timestamp does not match their date field, epoch or feed date."""
    approach_time = col("close_approach_date")
    approach_date = to_date(approach_time)
    raw_date = col("approach.close_approach_date")
    raw_epoch = col("approach.epoch_date_close_approach")
    minute_start = epoch_millis(approach_time)
    minute_end = minute_start + _MILLIS_PER_MINUTE - 1
    is_same_minute = whole_number(raw_epoch).between(minute_start, minute_end)
    flags = {
        "date_differs": isnotnull(raw_date)
        & (raw_date != approach_date.cast("string")),
        "epoch_differs": isnotnull(raw_epoch) & ~coalesce(is_same_minute, lit(False)),
        "feed_day_differs": col("feed_date") != approach_date,
    }
    checked_df = valid_approaches(entries_df).withColumns(
        {"approach_time": approach_time, **flags}
    )
    return deduplicate_deliveries(
        checked_df.where(greatest(*flags)), "id", "approach_time", *flags
    )
