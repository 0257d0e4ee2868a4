"""Tests for loading landed responses. The malformed bodies are synthetic test data."""

from pathlib import Path

import pytest
from perigee.jobs import entries, quarantine
from perigee.schemas import APPROACH_TABLES
from tests.builders import (
    DAY,
    NEXT_DAY,
    make_approach,
    make_delivery,
    make_entry,
    make_feed_response,
    make_risk_response,
    get_stored_ids,
    table,
    values,
)


@pytest.fixture
def lookups(spark):
    valid = make_risk_response(1, 1, {"energy": 5})
    failed = make_risk_response(2, 1, status=500)
    return table(spark, "risk_raw", valid, failed)


def expected_ids_by_table(approach_ids, sentry_ids):
    return dict.fromkeys(APPROACH_TABLES, approach_ids) | {"sentry_object": sentry_ids}


def list_partition_files(warehouse, day):
    return sorted(Path(warehouse.path).glob(f"*/feed_date={day}/*.parquet"))


def test_each_approach_table_gets_one_row_per_stored_approach(spark, warehouse):
    delivery = make_delivery(1, make_entry(1, make_approach(), None, make_approach()))
    stored_df = entries.load_approaches(
        warehouse, table(spark, "feed_entries", delivery, delivery)
    )

    assert values(stored_df, "position") == [0, 2]
    assert get_stored_ids(warehouse) == expected_ids_by_table([1, 1], [])
    assert values(warehouse.quarantine("rejected_approaches").read(), "position") == [1]


def test_link_prefixes_are_deduplicated_across_loads(spark, warehouse):
    for load_index, days in enumerate([[DAY], [DAY, NEXT_DAY]]):
        rows = [
            make_delivery(10 * load_index + day.day, make_entry(load_index), day=day)
            for day in days
        ]
        entries.load_with_links(warehouse, table(spark, "feed_entries", *rows))

    assert values(warehouse.links.read(), "feed_date") == [DAY, DAY, NEXT_DAY, NEXT_DAY]
    assert values(spark.table(entries.LINK_VIEW), "type", "link") == [
        ("link_self", "http://api.example.invalid/v1/rocks/"),
        ("nasa_url", "https://orbits.example.invalid/tools/lookup.html#/?obj="),
    ]


def test_quarantines_json_injection_and_schema_mismatches(spark, warehouse):
    injection_response = make_feed_response(1, body='{"near_earth_objects":{}}],"x":[1')
    string_flag_response = make_feed_response(2, make_entry(1, is_sentry_object="true"))
    feed_df = table(spark, "feed_raw", injection_response, string_flag_response)
    lookups_df = table(
        spark, "risk_raw", make_risk_response(1, 1, body='{"summary":{}}],"x":[1')
    )

    rejected_df = quarantine.quarantine_responses(warehouse, feed_df)
    assert values(rejected_df, "fetch_id", "reason") == [
        (1, "bad_json"),
        (2, "no_feed"),
    ]
    assert values(quarantine.quarantine_lookups(warehouse, lookups_df), "reason") == [
        "bad_json"
    ]
