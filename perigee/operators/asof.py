"""As-of join: match each row to the nearest event in time for its key, without a pairwise join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from perigee.operators.frames import union_all
from perigee.operators.ordered import OrderedGroups, nearest_after, nearest_before


def join_as_of(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_order: tuple[str, str],
    event_order: tuple[str, str],
    forward: bool = False,
) -> DataFrame:
    """Left join each row to the latest event with the same key at or before the row's time.

    With `forward`, use the earliest event at or after that time. Unmatched rows are kept, with
    nulls. `row_order` and `event_order` each name a time column and a unique numeric tiebreaker.
    Rows and events are unioned into one timeline per key, so the work is linear in the input size.
    """

    def to_timeline(
        side: DataFrame, name: str, order: tuple[str, str], rank: int
    ) -> DataFrame:
        time_col, tiebreaker_col = order
        return side.select(
            key,
            col(time_col).alias("time"),
            lit(rank).alias("turn"),
            col(tiebreaker_col).alias("serial"),
            struct(*[column for column in side.columns if column != key]).alias(name),
        )

    # To include exact time matches, sort tied events after the row if `forward`, else before it.
    timeline = union_all(
        [
            to_timeline(df, "row", row_order, rank=0),
            to_timeline(events, "event", event_order, rank=1 if forward else -1),
        ]
    )
    nearest = nearest_after if forward else nearest_before
    groups = OrderedGroups.of(timeline, [key], ["time", "turn", "serial"])
    matched = groups.scan(match=nearest(col("event"))).rows
    return matched.where(col("turn") == 0).select(key, "row.*", "match.*")
