"""Tests for service calls using a file-backed fake transport. The API key is a dummy value."""

import io
import json
import urllib.error
import urllib.request
from pathlib import Path

import pytest

from perigee.jobs import daily
from perigee.schemas import STORED_TABLES
from perigee.sources.services import HttpService
from perigee.sources.web import http_get
from tests.builders import (
    DAY,
    NEXT_DAY,
    make_delivery,
    make_entry,
    make_feed_body,
    flagged,
    get_stored_ids,
    table,
    values,
)

API_KEY = "made-up-secret"


class FakeTransport:
    """Return each path's scripted responses in order, tracking request counts in files."""

    def __init__(
        self, folder: Path, responses_by_path: dict[str, list[tuple[int, str]]]
    ):
        self.folder = folder

        def transport(url, timeout_seconds):
            path, _, query = url.partition("?")
            with open(folder / f"asked-{path}", "a") as log:
                request_index = log.tell()
                log.write("x")
            responses = responses_by_path.get(path, [])
            if query != f"api_key={API_KEY}" or request_index >= len(responses):
                raise TimeoutError
            return responses[request_index]

        self.feed = HttpService(
            "{feed_date}.{page_id}?api_key={api_key}", API_KEY, 2, 1, transport
        )
        self.risk = HttpService("{id}?api_key={api_key}", API_KEY, 2, 1, transport)

    def requests(self) -> dict[str, int]:
        logs = self.folder.glob("asked-*")
        return {log.name.removeprefix("asked-"): log.stat().st_size for log in logs}


def test_land_feed_retries_failures_once_and_masks_api_keys(spark, warehouse, tmp_path):
    responses = {
        f"{DAY}.0": [(200, f"self?api_key={API_KEY}&day")],
        f"{DAY}.1": [(429, "slow down"), (200, "second")],
    }
    transport = FakeTransport(tmp_path, responses)

    daily.land_feed(
        warehouse, daily.pages_between(spark, DAY, DAY, per_day=3), transport.feed
    )

    assert values(
        warehouse.table("feed_raw").read(), "page_id", "attempts", "status", "body"
    ) == [
        (0, 1, 200, "self?api_key=***&day"),
        (1, 2, 200, "second"),
        (2, 2, None, None),
    ]
    assert transport.requests() == {f"{DAY}.0": 1, f"{DAY}.1": 2, f"{DAY}.2": 2}
    assert API_KEY not in repr(transport.feed)


def test_land_risk_requests_each_flagged_object_once(spark, warehouse, tmp_path):
    transport = FakeTransport(tmp_path, {"1": [(200, "{}")]})
    entries = [flagged(1), flagged(" 01 "), make_entry(2), flagged("x")]
    entries_df = table(
        spark, "feed_entries", *[make_delivery(n, e) for n, e in enumerate(entries)]
    )

    daily.land_risk(warehouse, entries_df, transport.risk)

    assert values(warehouse.risk_landing.read(), "id", "body") == [(1, "{}")]
    assert transport.requests() == {"1": 1}


def test_catch_up_reuses_pages_fetched_by_daily_run(spark, warehouse, tmp_path):
    risk_response = (200, json.dumps({"summary": {"energy": 5}}))
    responses = {
        f"{DAY}.0": [(200, "<html>"), (200, make_feed_body([flagged(1)]))],
        f"{NEXT_DAY}.0": [(200, make_feed_body([flagged(1)], NEXT_DAY))],
        "1": [(200, '{"summary": {"energy": "much"}}'), risk_response, risk_response],
    }
    transport = FakeTransport(tmp_path, responses)

    daily.run_day(warehouse, DAY, transport.feed, transport.risk)
    assert get_stored_ids(warehouse) == dict.fromkeys(STORED_TABLES, [1])
    assert transport.requests() == {f"{DAY}.0": 2, "1": 2}

    daily.catch_up(
        warehouse,
        daily.pages_between(spark, DAY, NEXT_DAY),
        transport.feed,
        transport.risk,
    )
    assert get_stored_ids(warehouse) == dict.fromkeys(STORED_TABLES, [1, 1])
    assert transport.requests() == {f"{DAY}.0": 2, f"{NEXT_DAY}.0": 1, "1": 3}


def test_rerun_with_failing_services_preserves_stored_rows(spark, warehouse, tmp_path):
    first_page = (200, make_feed_body([flagged(1)]))
    responses = {
        f"{DAY}.0": [first_page, first_page],
        f"{DAY}.1": [(200, make_feed_body([flagged(2)]))],
        "1": [(200, '{"summary": {}}'), (503, "down"), (503, "down")],
        "2": [(200, '{"summary": {}}')],
    }
    transport = FakeTransport(tmp_path, responses)
    pages_df = daily.pages_between(spark, DAY, DAY, per_day=2)

    for _ in range(2):
        daily.run_day(warehouse, DAY, transport.feed, transport.risk, pages_df)
        assert get_stored_ids(warehouse) == dict.fromkeys(STORED_TABLES, [1, 2])
    daily.catch_up(warehouse, pages_df, transport.feed, transport.risk)
    assert get_stored_ids(warehouse) == dict.fromkeys(STORED_TABLES, [1, 2])


def test_failed_lookup_falls_back_to_latest_valid_response(spark, warehouse, tmp_path):
    risk_responses = [
        (200, json.dumps({"summary": {"energy": energy}})) for energy in (5, 7, "much")
    ]
    transport = FakeTransport(
        tmp_path,
        {f"{DAY}.0": [(200, make_feed_body([flagged(1)]))], "1": risk_responses},
    )
    for _ in risk_responses:
        daily.land_risk(
            warehouse,
            table(spark, "feed_entries", make_delivery(1, flagged(1))),
            transport.risk,
        )
    # Write a deliberately corrupt Parquet file so that any scan of the lookup history fails the test.
    Path(warehouse.risk_landing.folder.path, "broken.parquet").write_text("not a table")

    daily.run_day(warehouse, DAY, transport.feed, transport.risk)

    assert values(warehouse.table("sentry_object").read(), "id", "energy") == [(1, 7)]


def test_api_key_masking_preserves_valid_json(spark, warehouse, tmp_path):
    body = make_feed_body([make_entry(1, name='"api_key=made/up"')]).replace(
        "made/up", "made\\/up"
    )
    transport = FakeTransport(tmp_path, {f"{DAY}.0": [(200, body)]})

    daily.run_day(warehouse, DAY, transport.feed, transport.risk)

    assert values(warehouse.table("space_objects").read(), "name") == ['"api_key=***"']


def test_run_day_without_date_is_noop(warehouse, tmp_path):
    transport = FakeTransport(tmp_path, {})
    daily.run_day(warehouse, None, transport.feed, transport.risk)
    assert list(tmp_path.iterdir()) == []


def test_pages_between_rejects_start_after_end(spark):
    with pytest.raises(ValueError, match="after end"):
        daily.pages_between(spark, NEXT_DAY, DAY)


def test_http_get_returns_status_and_body_on_http_error(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://feed.example.invalid/", 1) == (429, "slow down")
