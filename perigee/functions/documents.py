"""Strict JSON parsing of response bodies, with no partial results.

`from_json` stops after the first value and returns whatever it could parse, so it would accept a
body with trailing garbage or a schema mismatch. To detect these, the body is wrapped in an array
keyed by a random token and followed by a sentinel element. The sentinel is at index 1 only if the
body is exactly one well-formed value. Because the token is unguessable, a body cannot forge the
sentinel or redefine the array.
"""

import json
import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    replace,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from perigee.functions.arrays import bind_once
from perigee.schemas import TEXT, get_field_types, make_struct

HTTP_OK = 200

_SENTINEL_TOKEN = f"x{secrets.token_hex(12)}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_document(body: Column, schema: StructType) -> Column:
    """Parse the body into a struct; null unless all of it is a JSON object matching `schema`.

    Invalid JSON is retried with single quotes replaced by double quotes. Apostrophes in valid
    JSON are preserved.
    """
    document = coalesce(
        _parse_strict_json(body, schema)[0],
        when(
            ~_is_strict_json(body),
            _parse_strict_json(_normalize_quotes(body), schema)[0],
        ),
    )
    return bind_once(document, lambda value: value.dropFields("seal"))


def parse_variant(body: Column) -> Column:
    """Parse a body accepted by `parse_document` into a VARIANT, preserving all fields."""
    return coalesce(try_parse_json(body), try_parse_json(_normalize_quotes(body)))


def response_error_reason(status: Column, body: Column, otherwise: str) -> Column:
    """Classify a failed response, using `otherwise` for valid JSON with a schema mismatch."""
    return (
        when(isnull(status), "timeout")
        .when(status != HTTP_OK, "http_error")
        .when(is_blank(body), "empty_body")
        .when(
            ~_is_strict_json(body) & ~_is_strict_json(_normalize_quotes(body)),
            "bad_json",
        )
        .otherwise(otherwise)
    )


def is_blank(body: Column) -> Column:
    """Check whether the body is null or empty."""
    return isnull(body) | (body == "")


def _parse_strict_json(text: Column, schema: DataType) -> Column:
    """Return an array starting with the parsed value (possibly a JSON null), or null if invalid."""
    is_struct = isinstance(schema, StructType)
    element_type = (
        make_struct(**get_field_types(schema), seal=TEXT) if is_struct else schema
    )
    sentinel = json.dumps({"seal": _SENTINEL_TOKEN} if is_struct else _SENTINEL_TOKEN)
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL_TOKEN}":['), text, lit(f",{sentinel}]}}")),
        make_struct(**{_SENTINEL_TOKEN: ArrayType(element_type)}, unreadable=TEXT),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        values = parsed[_SENTINEL_TOKEN]
        token = get(values, 1)["seal"] if is_struct else get(values, 1)
        return when(isnull(parsed["unreadable"]) & (token == _SENTINEL_TOKEN), values)

    return bind_once(envelope, unwrap_if_valid)


def _is_strict_json(text: Column) -> Column:
    return isnotnull(_parse_strict_json(text, TEXT))


def _normalize_quotes(text: Column) -> Column:
    return replace(text, lit("'"), lit('"'))
