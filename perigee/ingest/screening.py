"""Split an input into accepted and rejected rows, parsing it only once."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    uuid,
    when,
)

from perigee.ingest.approaches import validate_approaches
from perigee.ingest.feed import RESPONSE_COLUMNS, decode_responses, explode_entries
from perigee.ingest.risk import decode_lookups, latest_per_object
from perigee.operators.asof import join_as_of
from perigee.operators.joins import lookup, filter_by_keys
from perigee.operators.selection import latest_per_key
from perigee.runtime.scratch import materialize
from perigee.schemas import ARRIVAL_ORDER, FETCH_ORDER, PAGE_KEY, RISK_FIELDS, RISK_FLAG

# Diagnostic columns that only apply to rejected rows.
_QUARANTINE_COLUMNS = ("reason", "field", "status", "body", "entry", "approach")


class RejectedInputError(ValueError):
    """Raised in strict mode instead of quarantining rejected rows."""


@dataclass(frozen=True)
class ValidationResult:
    """A staged table whose `reason` is null for rows that passed validation."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """The rows that passed validation."""
        return self.rows.where("reason IS NULL").drop(*_QUARANTINE_COLUMNS)

    @property
    def rejected(self) -> DataFrame:
        """The rows that failed validation, with their reason and raw content."""
        return self.rows.where("reason IS NOT NULL")

    def require_clean(self, label: str) -> None:
        """Raise `RejectedInputError`, with a count per reason, if any row was rejected."""
        counts = sorted(self.rejected.groupBy("reason").count().collect())
        if counts:
            details = ", ".join(f"{count} {reason}" for reason, count in counts)
            raise RejectedInputError(f"{label}: {details}")


def screen_responses(responses: DataFrame) -> ValidationResult:
    """Validate feed responses, keeping entries for valid ones and bodies for invalid ones."""
    return ValidationResult(materialize(decode_responses(responses)))


def validated_approaches(entries: DataFrame) -> DataFrame:
    """Cast and validate all approaches. Only invalid ones keep their raw values."""
    raw_columns = {
        name: when(isnotnull("reason"), col(name)) for name in ("entry", "approach")
    }
    return validate_approaches(entries).withColumns(raw_columns)


def flatten_responses(decoded: DataFrame, batch_id: int = 0) -> DataFrame:
    """Flatten decoded responses into validated approaches, to be written once for `ValidatedPages`.

    A rejected or empty response is preserved as a single row without an entry.
    The `response` column uniquely identifies each response, even one that was landed twice.
    """
    response_id = concat_ws("-", lit(batch_id), monotonically_increasing_id())
    responses = decoded.withColumn("response", response_id).withColumnRenamed(
        "reason", "verdict"
    )
    return validated_approaches(explode_entries(responses, keep_empty=True))


def filter_current_responses(df: DataFrame) -> DataFrame:
    """Filter materialized rows of valid responses to those from each page's current response.

    Selection uses only the key columns, so the payload is not sorted or aggregated.
    """
    versions = df.select(*RESPONSE_COLUMNS, "response")
    current = latest_per_key(versions, PAGE_KEY, [*FETCH_ORDER, "response"])
    return filter_by_keys(df, current.select("response"))


@dataclass(frozen=True)
class ValidatedPages:
    """The materialized output of `flatten_responses`."""

    rows: DataFrame

    @property
    def responses(self) -> ValidationResult:
        """The validation result with one row per response."""
        is_first_row = "entry_position IS NULL OR entry_position = 0 AND position <= 0"
        return ValidationResult(
            self.rows.where(is_first_row).withColumn("reason", col("verdict"))
        )

    def answered_days(self) -> dict[date, bool]:
        """Map each day that has responses to whether any of them is valid."""
        any_valid = bool_or(isnull("verdict"))
        return dict(self.rows.groupBy("feed_date").agg(any_valid).collect())

    def current_approaches(self) -> ValidationResult:
        """Return the approaches from each page's current response."""
        current = filter_current_responses(self.rows.where("verdict IS NULL"))
        return ValidationResult(current.where("entry_position IS NOT NULL"))


def screen_pages(decoded: DataFrame) -> ValidatedPages:
    """Validate decoded feed responses and their approaches in one pass, without a shuffle."""
    return ValidatedPages(materialize(flatten_responses(decoded)))


def screen_deliveries(entries: DataFrame) -> ValidationResult:
    """Cast and validate approaches, deduplicating redeliveries. Invalid ones keep raw values."""
    return ValidationResult(materialize(validated_approaches(entries).distinct()))


def screen_lookups(lookups: DataFrame) -> ValidationResult:
    """Cast and validate risk lookups. Invalid ones keep their bodies."""
    return ValidationResult(materialize(decode_lookups(lookups)))


def assess_flagged(
    approaches: DataFrame, assessments: DataFrame, *passthrough_columns: str
) -> ValidationResult:
    """Join flagged approaches to their object's latest assessment, rejecting unmatched rows."""
    flagged = approaches.where(RISK_FLAG).select(
        "id", "feed_date", "close_approach_date", *passthrough_columns
    )
    return _validate_enriched(
        lookup(flagged, latest_per_object(assessments), ["id"], "left")
    )


def assess_on_arrival(
    approaches: DataFrame, assessments: DataFrame, *passthrough_columns: str
) -> ValidationResult:
    """Like `assess_flagged`, but join to the latest assessment as of each entry's arrival."""
    columns = dict.fromkeys(
        ["id", "feed_date", "close_approach_date", *ARRIVAL_ORDER, *passthrough_columns]
    )
    flagged = approaches.where(RISK_FLAG).select(*columns)
    history = assessments.select("id", *FETCH_ORDER, *RISK_FIELDS)
    return _validate_enriched(
        join_as_of(flagged, history, "id", ARRIVAL_ORDER, FETCH_ORDER)
    )


def _validate_enriched(enriched: DataFrame) -> ValidationResult:
    """Mark approaches without an assessment as pending, with a `ticket` for exactly-once replay."""
    is_pending = isnull("fetch_id")
    pending_columns = {
        "reason": when(is_pending, "no_assessment"),
        "ticket": when(is_pending, uuid()),
    }
    return ValidationResult(
        materialize(enriched.withColumns(pending_columns).drop(*FETCH_ORDER))
    )
