"""Executor-side HTTP request handling."""

import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from http.client import HTTPException

import pyarrow as pa

from perigee.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Takes a URL and a timeout in seconds, and returns the status code and body.
Transport = Callable[[str, float], tuple[int, str]]

# Response bodies can be large, so each task yields them in small batches.
_RESPONSES_PER_BATCH = 16


def http_get(url: str, timeout_seconds: float) -> tuple[int, str]:
    """Send a GET request and return the status code and body, even for HTTP error statuses."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def answer_requests(
    batches: Iterator[pa.RecordBatch],
    *,
    url_template: str,
    api_key: str,
    timeout_seconds: float,
    transport: Transport,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Send the requests sequentially. Status and body are null if no response is received."""

    def send_request(request: dict) -> dict:
        params = request | {"api_key": api_key}
        encoded = {
            name: urllib.parse.quote(str(value), safe="")
            for name, value in params.items()
        }
        try:
            status, body = transport(url_template.format(**encoded), timeout_seconds)
        except (OSError, HTTPException):
            status, body = None, None
        return request | {
            "fetch_id": uuid.uuid4().int % 2**62,
            "status": status,
            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
            "body": body,
        }

    for batch in batches:
        for offset in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
            requests = batch.slice(offset, _RESPONSES_PER_BATCH).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [send_request(request) for request in requests], schema
            )
