"""Jobs that call the feed and risk services to land responses or run the full daily load."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, floor, lit

from perigee.functions.links import mask_api_keys_in_json
from perigee.ingest.approaches import flagged_entries
from perigee.ingest.feed import decode_responses, is_valid_response
from perigee.ingest.risk import is_valid_lookup
from perigee.ingest.screening import ValidatedPages, screen_pages
from perigee.jobs.loads import prepare_load
from perigee.operators.frames import union_all
from perigee.operators.joins import filter_by_keys
from perigee.operators.selection import latest_per_key
from perigee.runtime.scratch import materialize, staging_scope
from perigee.runtime.session import run_concurrently
from perigee.schemas import FETCH_ORDER, PAGE_KEY
from perigee.sources.fetch import fetch, is_successful_response
from perigee.sources.services import Service
from perigee.warehouse.partitioned import get_partition_values
from perigee.warehouse.store import Warehouse


def pages_between(
    spark: SparkSession, start: date, end: date, per_day: int = 1
) -> DataFrame:
    """Return the pages to request from `start` to `end` inclusive, numbered from 0 each day."""
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    row_index = col("id")
    return spark.range(((end - start).days + 1) * per_day).select(
        date_add(lit(start), floor(row_index / per_day).cast("int")).alias("feed_date"),
        (row_index % per_day).alias("page_id"),
    )


@staging_scope()
def land_feed(
    warehouse: Warehouse,
    pages: DataFrame,
    service: Service,
    retry_delay_seconds: float = 0,
) -> None:
    """Fetch each page and land the response from its final attempt, even if that failed."""
    requested_pages = materialize(pages.select(*PAGE_KEY).distinct())
    responses = fetch(
        requested_pages, service, is_successful_response(), retry_delay_seconds
    )
    warehouse.table("feed_raw").append(responses)


@staging_scope()
def land_risk(
    warehouse: Warehouse,
    entries: DataFrame,
    service: Service,
    retry_delay_seconds: float = 0,
) -> None:
    """Look up each distinct flagged object and land the response from its final attempt."""
    ids = materialize(flagged_entries(entries).select("id").distinct())
    _land_lookups(
        warehouse,
        ids,
        fetch(ids, service, is_successful_response(), retry_delay_seconds),
    )


@staging_scope()
def run_day(
    warehouse: Warehouse,
    day: date | None,
    feed_service: Service,
    risk_service: Service,
    pages: DataFrame | None = None,
    retry_delay_seconds: float = 0,
) -> None:
    """Fetch one day's feed, look up its flagged objects and overwrite that day's partitions.

    This is the scheduler entry point; it is a no-op without a date, as when a job is only checked.
    `pages` lists the feed's pages and defaults to one per day. A request is retried unless its
    response is valid, and every final response is also landed. If a request fails on a rerun,
    responses from earlier runs are still used.
    """
    if day is None:
        return
    if pages is None:
        pages = pages_between(warehouse.spark, day, day)
    requested_pages = pages.where(col("feed_date") == day).select(*PAGE_KEY).distinct()
    landed = warehouse.table("feed_raw").read([day])
    _fetch_and_load(
        warehouse,
        requested_pages,
        landed,
        feed_service,
        risk_service,
        retry_delay_seconds,
    )


@staging_scope()
def catch_up(
    warehouse: Warehouse,
    pages: DataFrame,
    feed_service: Service,
    risk_service: Service,
    retry_delay_seconds: float = 0,
) -> None:
    """Backfill all days in `pages` like `run_day`, in one job, without refetching valid pages."""
    requested_pages = pages.select(*PAGE_KEY).distinct()
    landed = warehouse.table("feed_raw").read(get_partition_values(requested_pages))
    missing_pages = requested_pages.subtract(
        landed.where(is_valid_response()).select(*PAGE_KEY).distinct()
    )
    _fetch_and_load(
        warehouse,
        missing_pages,
        landed,
        feed_service,
        risk_service,
        retry_delay_seconds,
    )


def _fetch_and_load(
    warehouse: Warehouse,
    pages: DataFrame,
    landed: DataFrame,
    feed_service: Service,
    risk_service: Service,
    retry_delay_seconds: float,
) -> None:
    """Fetch and land new responses, then load them together with the valid ones in `landed`.

    A failed request therefore never supersedes an earlier response or the rows loaded from it.
    """
    fetch_masked = partial(
        fetch, retry_delay_seconds=retry_delay_seconds, mask=mask_api_keys_in_json
    )

    def fetch_and_land_lookups(ids: DataFrame) -> DataFrame:
        return _land_lookups(
            warehouse, ids, fetch_masked(ids, risk_service, is_valid_lookup())
        )

    def validate_pages() -> ValidatedPages:
        decoded = [
            decode_responses(responses),
            decode_responses(landed).where("reason IS NULL"),
        ]
        return screen_pages(union_all(decoded))

    responses = fetch_masked(materialize(pages), feed_service, is_valid_response())
    land_responses = partial(warehouse.table("feed_raw").append, responses)
    _, validated_pages = run_concurrently(
        warehouse.spark, [land_responses, validate_pages]
    )
    load = prepare_load(warehouse, validated_pages, fetch_and_land_lookups)
    warehouse.replace_days(load.days, load.tables)


def _land_lookups(
    warehouse: Warehouse, ids: DataFrame, responses: DataFrame
) -> DataFrame:
    """Land the responses for `ids` and return them with each id's latest prior valid lookup.

    Prior lookups come from `latest_lookups`, which is built lazily once there is history. It is
    updated before the responses land, so a failure between the two writes never leaves it stale.
    """
    landing_table = warehouse.risk_landing
    latest_table = warehouse.latest_lookups
    lookups = responses
    if landing_table.folder.exists():
        if not latest_table.exists():
            latest_table.write_snapshot(_latest_valid(landing_table.read()))
        lookups = union_all(
            [responses, materialize(filter_by_keys(latest_table.read(), ids))]
        )
        latest_table.upsert(_latest_valid(lookups))
    landing_table.append(responses)
    return lookups


def _latest_valid(lookups: DataFrame) -> DataFrame:
    return latest_per_key(lookups.where(is_valid_lookup()), ["id"], FETCH_ORDER)
