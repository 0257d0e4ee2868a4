"""Decode responses from the daily feed.

A *page* is one part of a day's entry list. A response is *valid* if its status is 200 and its
entire body is JSON with a `near_earth_objects` map from dates to lists of entries. Only the list
under the response's own date is used. A page's *current* response is its latest valid one.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from perigee.functions.documents import HTTP_OK, parse_document, response_error_reason
from perigee.operators.frames import with_computed_once
from perigee.operators.joins import filter_by_keys
from perigee.operators.selection import latest_per_key
from perigee.runtime.scratch import materialize
from perigee.schemas import ENTRY_SCHEMA, FETCH_ORDER, PAGE_KEY, TEXT, make_struct

RESPONSE_COLUMNS = (*PAGE_KEY, *FETCH_ORDER)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Add parsed `entries` or a rejection `reason`. Only invalid responses keep their `body`."""
    decoded = _decode(responses, _parse_entries_by_day(outline=False))
    return decoded.withColumn("body", when(isnotnull("reason"), col("body")))


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add `entry_count` and, for invalid responses, a `reason`. Cheaper than a full decode."""
    validated = _decode(responses, _parse_entries_by_day(outline=True))
    return validated.withColumn("entry_count", zeroifnull(array_size("entries"))).drop(
        "entries"
    )


def is_valid_response() -> Column:
    """Return whether a row's `status` and `body` form a valid response."""
    return isnotnull(_parse_entries_by_day(outline=True))


def valid_responses(responses: DataFrame) -> DataFrame:
    """Return the valid responses with their parsed `entries`."""
    return (
        decode_responses(responses)
        .where("reason IS NULL")
        .select(*RESPONSE_COLUMNS, "entries")
    )


def current_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per page. Expects valid responses; intended for narrow rows."""
    return latest_per_key(responses, PAGE_KEY, FETCH_ORDER)


def explode_entries(decoded: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per entry, with its response's columns and its `entry_position` in the list.

    With `keep_empty`, a response without entries yields one row with a null position.
    """
    passthrough_columns = [name for name in decoded.columns if name != "entries"]
    explode = posexplode_outer if keep_empty else posexplode
    exploded = decoded.select(
        *passthrough_columns, explode("entries").alias("entry_position", "entry")
    )
    return exploded.select(*passthrough_columns, "entry_position", "entry.*")


def current_entries(responses: DataFrame) -> DataFrame:
    """Return the entries of each page's current response, selected using only the key columns."""
    valid = materialize(
        valid_responses(responses).withColumn("serial", monotonically_increasing_id())
    )
    current = current_responses(valid.select(*RESPONSE_COLUMNS, "serial"))
    return explode_entries(
        filter_by_keys(valid, current.select("serial")).drop("serial")
    )


def _decode(responses: DataFrame, entries_by_day: Column) -> DataFrame:
    return (
        with_computed_once(responses, "days", entries_by_day)
        .withColumns(_validation_columns())
        .drop("days")
    )


@cache
def _parse_entries_by_day(outline: bool) -> Column:
    entry_schema = _drop_string_fields(ENTRY_SCHEMA) if outline else ENTRY_SCHEMA
    body_schema = make_struct(near_earth_objects=MapType(TEXT, ArrayType(entry_schema)))
    document = parse_document(col("body"), body_schema)
    return when(col("status") == HTTP_OK, document["near_earth_objects"])


@cache
def _validation_columns() -> dict[str, Column]:
    error_reason = response_error_reason(
        col("status"), col("body"), otherwise="no_feed"
    )
    return {
        "reason": when(isnull("days"), error_reason),
        "entries": try_element_at("days", col("feed_date").cast("string")),
    }


def _drop_string_fields(data_type: DataType) -> DataType:
    """Recursively drop string fields, which accept any value and so never affect validation."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_drop_string_fields(data_type.elementType))
    if isinstance(data_type, StructType):
        return make_struct(
            **{
                f.name: _drop_string_fields(f.dataType)
                for f in data_type
                if f.dataType != TEXT
            }
        )
    return data_type
