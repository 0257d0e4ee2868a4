"""Decode responses from the impact-risk service.

A lookup is *valid* if its status is 200, its entire body is a JSON object with a `summary` object,
and each risk field in it is absent, null or valid for its column. A valid lookup is called an
*assessment*. It is keyed by the requested id, regardless of any id in the body.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    forall,
    isnotnull,
    isnull,
    length,
    struct,
    when,
)

from perigee.functions.arrays import bind_once
from perigee.functions.documents import HTTP_OK, parse_document, response_error_reason
from perigee.functions.parsing import (
    clock_time,
    is_malformed,
    number,
    observation_date,
    whole_number,
)
from perigee.operators.frames import with_computed_once
from perigee.operators.selection import latest_per_key
from perigee.schemas import (
    DATE,
    DOUBLE,
    FETCH_ORDER,
    INT,
    RISK_FIELDS,
    TEXT,
    MAX_TEXT_LENGTHS,
    TIME,
    make_struct,
)


def parse_summaries(lookups: DataFrame) -> DataFrame:
    """Add `summary`, a struct of the risk fields as strings, or null if the body has no summary."""
    return with_computed_once(lookups, "summary", _summary())


def decode_lookups(lookups: DataFrame) -> DataFrame:
    """Add the typed risk fields, or the `reason` and offending `field` of an invalid lookup.

    Only invalid lookups keep their `body`.
    """
    typed = with_computed_once(lookups, "typed", _typed_summary())
    validated = typed.select(
        *lookups.columns, "typed.*", _rejection_reason().alias("reason")
    )
    return validated.withColumn("body", when(isnotnull("reason"), col("body")))


def valid_assessments(lookups: DataFrame, *fields: str) -> DataFrame:
    """Return the valid lookups with the given risk fields (all by default)."""
    valid = decode_lookups(lookups).where("reason IS NULL")
    return valid.select("id", *FETCH_ORDER, *(fields or RISK_FIELDS))


def latest_per_object(assessments: DataFrame) -> DataFrame:
    """Return the latest assessment per object. Nulls are never filled from older assessments."""
    return latest_per_key(assessments, ["id"], FETCH_ORDER)


def latest_assessments(lookups: DataFrame, *fields: str) -> DataFrame:
    """Return the given risk fields (all by default) from each object's latest valid lookup."""
    return latest_per_object(valid_assessments(lookups, *fields)).drop(*FETCH_ORDER)


def is_valid_lookup() -> Column:
    """Return whether a row's `status` and `body` form a valid lookup."""
    return forall(
        array(_typed_summary()), lambda typed: isnotnull(typed) & isnull(typed["field"])
    )


def is_removal_notice() -> Column:
    """Return whether a decoded lookup reports that the object was removed from the risk list."""
    removed = parse_document(col("body"), make_struct(removed=TEXT))["removed"]
    return when(col("reason") == "no_summary", isnotnull(removed)).otherwise(False)


def _parse(field_name: str, raw_value: Column) -> Column:
    data_type = RISK_FIELDS[field_name]
    if data_type == TEXT:
        return when(length(raw_value) <= MAX_TEXT_LENGTHS[field_name], raw_value)
    if data_type == INT:
        return whole_number(raw_value, "int")
    return {DOUBLE: number, TIME: clock_time, DATE: observation_date}[data_type](
        raw_value
    )


def _cast_summary(summary: Column) -> Column:
    """Cast the risk fields to their column types and name the first invalid one in `field`."""

    def with_first_invalid_field(typed: Column) -> Column:
        invalid_fields = [
            when(is_malformed(summary[name], typed[name]), name) for name in RISK_FIELDS
        ]
        return typed.withField("field", coalesce(*invalid_fields))

    fields = struct(*[_parse(name, summary[name]).alias(name) for name in RISK_FIELDS])
    return when(isnotnull(summary), bind_once(fields, with_first_invalid_field))


# Cached because building these wide expressions takes hundreds of JVM calls.
@cache
def _summary() -> Column:
    body_schema = make_struct(summary=make_struct(**dict.fromkeys(RISK_FIELDS, TEXT)))
    return when(
        col("status") == HTTP_OK, parse_document(col("body"), body_schema)["summary"]
    )


@cache
def _typed_summary() -> Column:
    return bind_once(_summary(), _cast_summary)


@cache
def _rejection_reason() -> Column:
    error_reason = response_error_reason(
        col("status"), col("body"), otherwise="no_summary"
    )
    return when(isnull("typed"), error_reason).when(
        isnotnull("typed.field"), "bad_value"
    )
