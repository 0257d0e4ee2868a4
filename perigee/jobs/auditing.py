"""Reconcile the stored approach tables against the landed feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, zeroifnull

from perigee.ingest.approaches import split_approaches
from perigee.ingest.feed import decode_responses
from perigee.ingest.screening import screen_pages
from perigee.operators.frames import union_with_source, union_all
from perigee.runtime.folders import Folder
from perigee.runtime.scratch import materialize
from perigee.runtime.session import run_concurrently
from perigee.schemas import APPROACH_TABLES, STORED_TABLES
from perigee.sources.datasets import Tables, get_table_folder

COUNTS = ("matched_rows", "missing_rows", "surplus_rows")


def audit_against_feed(
    stored: Tables, feed: DataFrame, output_folder: Folder
) -> DataFrame:
    """Match stored and expected rows one to one for every day that has a valid response.

    Returns the `COUNTS` per table and day; a revised row is both missing and surplus. Unmatched
    rows and their counts are written to a new table of the same name in `output_folder`.
    """
    pages = screen_pages(decode_responses(feed))
    expected = split_approaches(pages.current_approaches().accepted)
    days = [
        day
        for day, has_valid_response in pages.answered_days().items()
        if has_valid_response
    ]

    def audit_table(table_name: str) -> DataFrame:
        actual = stored[table_name].where(col("feed_date").isin(days))
        reconciled = materialize(
            _reconcile_rows(expected[table_name], actual.to(STORED_TABLES[table_name]))
        )
        unmatched = reconciled.where("missing_rows > 0 OR surplus_rows > 0")
        unmatched.write.parquet(get_table_folder(output_folder, table_name).path)
        valid_response_dates = pages.responses.accepted.select("feed_date")
        return union_all(
            [reconciled.select("feed_date", *COUNTS), valid_response_dates]
        )

    results = run_concurrently(
        output_folder.spark, [partial(audit_table, name) for name in APPROACH_TABLES]
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in COUNTS]
    combined = union_with_source(dict(zip(APPROACH_TABLES, results)))
    return combined.groupBy("table_name", "feed_date").agg(*totals)


def _reconcile_rows(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute `COUNTS` per distinct row. Aggregating instead of joining keeps duplicates cheap."""
    expected_count, stored_count = (
        count_if(col("side") == side) for side in ("expected", "stored")
    )
    matched_count = least(expected_count, stored_count)
    counts = zip(
        [matched_count, expected_count - matched_count, stored_count - matched_count],
        COUNTS,
    )
    combined = union_with_source({"expected": expected, "stored": stored}, "side")
    return combined.groupBy(*expected.columns).agg(
        *[count.alias(name) for count, name in counts]
    )
