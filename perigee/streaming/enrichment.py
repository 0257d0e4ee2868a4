"""Incrementally update `sentry_object` from the feed response and risk lookup streams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from perigee.ingest.feed import decode_responses
from perigee.ingest.risk import decode_lookups, latest_per_object
from perigee.ingest.screening import (
    ValidatedPages,
    ValidationResult,
    assess_flagged,
    filter_current_responses,
    flatten_responses,
)
from perigee.operators.frames import union_with_source
from perigee.operators.joins import filter_by_keys
from perigee.runtime.scratch import materialize
from perigee.runtime.session import run_concurrently
from perigee.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    RAW_TABLES,
    RISK_FIELDS,
    RISK_FLAG,
    TEXT,
    TIME,
    make_struct,
)
from perigee.streaming.runner import StreamRunner
from perigee.warehouse.keyed import KeyedTable
from perigee.warehouse.partitioned import PartitionedTable, get_partition_values

_ASSESSMENT_SCHEMA = make_struct(
    id=BIGINT, fetched_at=TIME, fetch_id=BIGINT, **RISK_FIELDS
)
_FLAGGED_APPROACH_SCHEMA = make_struct(
    feed_date=DATE,
    page_id=BIGINT,
    fetched_at=TIME,
    fetch_id=BIGINT,
    response=TEXT,
    id=BIGINT,
    close_approach_date=TIME,
    is_sentry_object=BOOLEAN,
    batch_id=BIGINT,
)


def start_risk_enrichment(
    runner: StreamRunner, feed: DataFrame, lookups: DataFrame
) -> StreamingQuery:
    """Join each current flagged approach to its object's latest assessment, or mark it pending.

    Either side may arrive first. The stream logs flagged approaches from valid responses and stores
    the latest assessment per object. It uses both tables to rewrite the partitions affected by each
    batch: the feed dates of its responses, and those on which a newly assessed object approaches.
    """
    warehouse = runner.warehouse
    spark = runner.warehouse.spark
    flagged_log = PartitionedTable(
        warehouse.folder("flagged_log"),
        _FLAGGED_APPROACH_SCHEMA,
        ["feed_date", "batch_id"],
    )
    assessment_table = KeyedTable(
        warehouse.folder("assessments_in_force"), _ASSESSMENT_SCHEMA, ["id"]
    )

    def log_flagged_approaches(feed_batch: DataFrame, batch_id: int) -> DataFrame:
        pages = ValidatedPages(
            materialize(
                flatten_responses(decode_responses(feed_batch), batch_id), spark
            )
        )
        approaches = pages.current_approaches()
        warehouse.set_aside(
            rejected_responses=pages.responses, rejected_approaches=approaches
        )
        # Add an unflagged marker row per response so one with no flags still supersedes its page.
        page_versions = pages.responses.accepted.withColumn(RISK_FLAG, lit(False))
        log_rows = approaches.accepted.where(RISK_FLAG).unionByName(page_versions)
        flagged_log.overwrite(log_rows.withColumn("batch_id", lit(batch_id)))
        return page_versions.select("feed_date")

    def upsert_assessments(risk_batch: DataFrame) -> DataFrame:
        validation = ValidationResult(materialize(decode_lookups(risk_batch), spark))
        warehouse.set_aside(rejected_lookups=validation)
        incoming = validation.accepted.to(_ASSESSMENT_SCHEMA)
        assessed_ids = materialize(incoming.select("id").distinct())
        candidates = incoming.unionByName(
            filter_by_keys(assessment_table.read(), assessed_ids)
        )
        assessment_table.upsert(materialize(latest_per_object(candidates)))
        return assessed_ids

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed_batch, risk_batch = (
            batch_df.where(col("table_name") == name).to(RAW_TABLES[name])
            for name in ("feed_raw", "risk_raw")
        )
        tasks = [
            lambda: log_flagged_approaches(feed_batch, batch_id),
            lambda: upsert_assessments(risk_batch),
        ]
        response_dates, assessed_ids = run_concurrently(spark, tasks)
        assessed_dates = filter_by_keys(
            flagged_log.read().where(RISK_FLAG), assessed_ids
        ).select("feed_date")
        if affected_dates := get_partition_values(response_dates.union(assessed_dates)):
            assessed = assess_flagged(
                filter_current_responses(flagged_log.read(affected_dates)),
                assessment_table.read(),
            )
            warehouse.replace_days(affected_dates, warehouse.risk_tables(assessed))

    raw_stream = union_with_source({"feed_raw": feed, "risk_raw": lookups})
    return runner.start("enrichment", raw_stream, enrich_batch, staged=False)
