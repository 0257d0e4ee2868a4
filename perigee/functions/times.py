"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

`date_trunc`, `unix_timestamp` and `timestamp_diff` convert through the session time zone and shift
timestamps that fall into a daylight-saving gap. These expressions avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, to_date, trunc


def hours(count: int) -> Column:
    """Return a day-time interval of `count` hours."""
    return make_dt_interval(hours=lit(count))


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return to_date(time).cast("timestamp_ntz") + make_dt_interval(hours=hour(time))


def month_start(time: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(to_date(time), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_millis(time: Column) -> Column:
    """Return milliseconds since the Unix epoch, treating the timestamp as UTC."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return (seconds_between(epoch, time) * 1000).cast("bigint")
