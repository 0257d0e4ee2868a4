"""Feed and risk service clients that map a DataFrame of requests to a DataFrame of responses."""

from dataclasses import dataclass, field
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from perigee.operators.joins import filter_by_keys
from perigee.operators.selection import top_per_key
from perigee.schemas import (
    BIGINT,
    FETCH_ORDER,
    INT,
    TEXT,
    TIME,
    get_field_types,
    make_struct,
)
from perigee.sources.web import Transport, answer_requests, http_get

RESPONSE_FIELDS = {"fetch_id": BIGINT, "status": INT, "fetched_at": TIME, "body": TEXT}


class Service(Protocol):
    """Client interface that the fetch jobs use to call a service."""

    def ask(self, requests: DataFrame, attempt: int) -> DataFrame:
        """Return each distinct request with its `RESPONSE_FIELDS`; status is null on timeout."""


@dataclass(frozen=True)
class HttpService:
    """HTTP client that runs on the executors with at most `connections` concurrent connections.

    `url_template` may contain placeholders for the request columns and `{api_key}`, for example
    `https://feed.example.invalid/v1?start_date={feed_date}&end_date={feed_date}&api_key={api_key}`.
    """

    url_template: str
    api_key: str = field(default="", repr=False)
    connections: int = 8
    timeout_seconds: float = 30.0
    transport: Transport = http_get

    def ask(self, requests: DataFrame, attempt: int) -> DataFrame:
        schema = make_struct(**get_field_types(requests.schema), **RESPONSE_FIELDS)
        call_service = partial(
            answer_requests,
            url_template=self.url_template,
            api_key=self.api_key,
            timeout_seconds=self.timeout_seconds,
            transport=self.transport,
            schema=to_arrow_schema(schema),
        )
        repartitioned = requests.repartition(self.connections, *requests.columns)
        return repartitioned.mapInArrow(call_service, schema)


@dataclass(frozen=True)
class RecordedService:
    """Client that replays recorded responses, to rerun a past day or test a change offline.

    The nth attempt of a request returns its nth recorded response, or a timeout if there is
    none.
    """

    responses: DataFrame

    def ask(self, requests: DataFrame, attempt: int) -> DataFrame:
        keys = requests.columns
        ranked = top_per_key(
            filter_by_keys(self.responses, requests), keys, FETCH_ORDER, attempt
        )
        responses = ranked.where(col("rank") == attempt).select(*keys, *RESPONSE_FIELDS)
        return requests.join(responses, keys, "left")
