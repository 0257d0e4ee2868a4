"""Impact risk streams: latest assessments, alerts, and matching entries to subsequent lookups."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    floor,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from perigee.functions.times import hour_start, hours, month_start, seconds_between
from perigee.ingest.approaches import flagged_entries, valid_approaches
from perigee.ingest.risk import valid_assessments, decode_lookups, latest_assessments
from perigee.ingest.screening import ValidationResult
from perigee.operators.asof import join_as_of
from perigee.operators.frames import union_with_source, union_all
from perigee.operators.joins import lookup
from perigee.runtime.scratch import materialize
from perigee.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    FETCH_ORDER,
    HAZARD_FLAG,
    RISK_FIELDS,
    RISK_FLAG,
    TEXT,
    TIME,
    VISIT_KEY,
    make_struct,
)
from perigee.streaming.runner import LiveTable, StreamRunner
from perigee.units import SECONDS_PER_HOUR
from perigee.warehouse.keyed import KeyedTable
from perigee.warehouse.partitioned import PartitionedTable, get_partition_values

ALERT_LIMIT_LUNAR = 10.0

_LATEST_ASSESSMENT_SCHEMA = make_struct(
    id=BIGINT,
    fetch_id=BIGINT,
    fetched_at=TIME,
    **RISK_FIELDS,
    valid_responses=BIGINT,
    batch_id=BIGINT,
)
_ALERT_SCHEMA = make_struct(
    id=BIGINT, close_approach_date=TIME, ip=DOUBLE, energy=DOUBLE, batch_id=BIGINT
)
_PAIRING_SCHEMA = make_struct(
    entry_id=BIGINT,
    id=BIGINT,
    fetch_id=BIGINT,
    wait_seconds=BIGINT,
    ip=DOUBLE,
    energy=DOUBLE,
)
# An event is either an entry or a lookup; `serial` holds its `entry_id` or `fetch_id`.
_EVENT_SCHEMA = make_struct(
    kind=TEXT,
    id=BIGINT,
    time=TIME,
    serial=BIGINT,
    ip=DOUBLE,
    energy=DOUBLE,
    month=DATE,
    batch_id=BIGINT,
)


def track_assessments(runner: StreamRunner, lookups: DataFrame) -> LiveTable:
    """Maintain `latest_assessments`: the latest valid lookup and valid lookup count per object.

    State is stored in the target table. Each row records the last batch merged into it, so a
    replayed batch is not counted twice.
    """
    warehouse = runner.warehouse
    table = KeyedTable(
        warehouse.folder("latest_assessments"), _LATEST_ASSESSMENT_SCHEMA, ["id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        validation = ValidationResult(batch_df)
        warehouse.set_aside(rejected_lookups=validation)
        incoming = validation.accepted.withColumn("valid_responses", lit(1))
        existing = table.read().join(
            incoming.select("id").distinct(), "id", "left_semi"
        )
        latest = max_by(struct(*FETCH_ORDER, *RISK_FIELDS), struct(*FETCH_ORDER))
        merged = (
            union_all([existing, incoming])
            .groupBy("id")
            .agg(
                latest.alias("newest"),
                F.sum("valid_responses").alias("valid_responses"),
                F.max("batch_id").alias("last_batch"),
            )
        )
        updates = merged.where(~equal_null("last_batch", lit(batch_id)))
        table.upsert(updates.select("*", "newest.*", lit(batch_id).alias("batch_id")))

    return LiveTable(
        table, runner.start("latest_assessments", decode_lookups(lookups), upsert_batch)
    )


def raise_alerts(
    runner: StreamRunner,
    entries: DataFrame,
    lookups: DataFrame,
    max_distance_lunar: float = ALERT_LIMIT_LUNAR,
) -> LiveTable:
    """Append one row to `close_alerts` per distinct close approach of a hazardous or flagged object.

    Alerts include the latest impact probability and energy from `lookups`, a static DataFrame.
    """
    table = PartitionedTable(
        runner.warehouse.folder("close_alerts"), _ALERT_SCHEMA, ["batch_id"]
    )
    is_close = col("miss_distance_lunar") <= max_distance_lunar
    is_hazardous_or_flagged = col(HAZARD_FLAG) | col(RISK_FLAG)
    approaches = (
        valid_approaches(entries.where(is_hazardous_or_flagged))
        .where(is_close)
        .select(*VISIT_KEY)
    )
    assessments = materialize(latest_assessments(lookups, "ip", "energy"))

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts = lookup(batch_df, assessments, ["id"], "left")
        table.replace([batch_id], alerts.withColumn("batch_id", lit(batch_id)))

    return LiveTable(
        table, runner.start("close_alerts", approaches.dropDuplicates(), write_alerts)
    )


def pair_with_lookups(
    runner: StreamRunner, entries: DataFrame, lookups: DataFrame
) -> LiveTable:
    """Maintain `risk_pairings`: match each flagged entry to the next valid lookup within an hour.

    A stream-stream outer join would require a watermark and drop late rows. Instead, both sides are
    logged, and each batch recomputes matches only for the objects and hours that it affects.
    """
    warehouse = runner.warehouse
    table = KeyedTable(warehouse.folder("risk_pairings"), _PAIRING_SCHEMA, ["entry_id"])
    event_log = PartitionedTable(
        warehouse.folder("pairing_events"), _EVENT_SCHEMA, ["month", "batch_id"]
    )
    streams = {
        "entry": flagged_entries(entries).toDF("serial", "id", "time"),
        "lookup": valid_assessments(lookups, "ip", "energy").toDF(
            "id", "time", "serial", "ip", "energy"
        ),
    }

    def upsert_pairings(batch_df: DataFrame, batch_id: int) -> None:
        log_rows = batch_df.withColumns(
            {"month": month_start("time"), "batch_id": lit(batch_id)}
        )
        event_log.overwrite(log_rows)
        months = _with_adjacent_months(get_partition_values(log_rows, "month"))
        history = (
            event_log.read(months)
            .where(col("batch_id") < batch_id)
            .select(*batch_df.columns)
        )
        events = (
            union_all([batch_df, _select_affected_events(history, batch_df)])
            if batch_id
            else batch_df
        )
        table.upsert(_pair_events(events))

    return LiveTable(
        table,
        runner.start(
            "risk_pairings", union_with_source(streams, "kind"), upsert_pairings
        ),
    )


def _with_adjacent_months(months: list[date]) -> set[date]:
    return {
        (month + timedelta(days)).replace(day=1)
        for month in months
        for days in (-1, 0, 31)
    }


def _select_affected_events(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return logged entries that may match a new lookup, and all their candidate lookups."""
    hour = hour_start(col("time"))

    def make_bucket(kind: str, offset: int) -> Column:
        return struct(lit(kind).alias("kind"), (hour + hours(offset)).alias("hour"))

    buckets = [
        make_bucket("entry", -1),
        make_bucket("entry", 0),
        *[make_bucket("lookup", offset) for offset in (-1, 0, 1)],
    ]
    join_keys = incoming.select("id", inline(array(*buckets))).distinct()
    return lookup(
        history.withColumn("hour", hour), join_keys, join_keys.columns, "left_semi"
    ).drop("hour")


def _pair_events(events: DataFrame) -> DataFrame:
    entries = events.where("kind = 'entry'").select("id", "time", "serial").distinct()
    lookups = events.where("kind = 'lookup'").select(
        "id", "time", "serial", "ip", "energy"
    )
    joined = join_as_of(
        entries.toDF("id", "received_at", "entry_id"),
        lookups.toDF("id", *FETCH_ORDER, "ip", "energy"),
        "id",
        ("received_at", "entry_id"),
        FETCH_ORDER,
        forward=True,
    )
    wait_seconds = seconds_between(col("received_at"), col("fetched_at"))
    lookup_columns = {name: col(name) for name in ("fetch_id", "ip", "energy")}
    lookup_columns["wait_seconds"] = floor(wait_seconds).cast("bigint")
    is_within_hour = wait_seconds <= SECONDS_PER_HOUR
    return joined.withColumns(
        {name: when(is_within_hour, value) for name, value in lookup_columns.items()}
    )
