"""Bulk service requests with retries on failure."""

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, length, lit

from perigee.functions.documents import HTTP_OK
from perigee.functions.links import mask_api_keys
from perigee.operators.frames import union_all
from perigee.runtime.scratch import materialize
from perigee.sources.services import Service

MAX_ATTEMPTS = 2


def is_successful_response() -> Column:
    """Check the minimum success criteria: HTTP status 200 and a non-null body."""
    return (col("status") == HTTP_OK) & isnotnull("body")


def fetch(
    requests_df: DataFrame,
    service: Service,
    success_condition: Column,
    retry_delay_seconds: float = 0,
    mask: Callable[[Column], Column] = mask_api_keys,
) -> DataFrame:
    """Return the final response to each request, retrying those that fail `success_condition`.

    `requests_df` must be materialized and deduplicated. Responses include `attempts` and the body's
    `received_length`. API keys are masked before any write, and each attempt is materialized
    immediately, so reading the result never calls the service.
    """
    pending_df, completed_dfs = requests_df, []
    for attempt in range(1, MAX_ATTEMPTS + 1):
        is_final = (
            lit(True)
            if attempt == MAX_ATTEMPTS
            else coalesce(success_condition, lit(False))
        )
        response_cols = {
            "attempts": lit(attempt),
            "received_length": length("body"),
            "body": mask(col("body")),
            "is_final": is_final,
        }
        responses_df = materialize(
            service.ask(pending_df, attempt).withColumns(response_cols)
        )
        completed_dfs.append(responses_df.where("is_final"))
        pending_df = responses_df.where("NOT is_final").select(*requests_df.columns)
        if attempt == MAX_ATTEMPTS or pending_df.isEmpty():
            break
        time.sleep(retry_delay_seconds)
    return union_all(completed_dfs).drop("is_final")
