"""Validate inputs without loading them, and replay pending approaches.

Each validation job quarantines rejected rows with their reason and raw content, and returns the
quarantine table. In strict mode it raises `RejectedInputError` instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from perigee.ingest.approaches import validate_approaches
from perigee.ingest.feed import validate_responses
from perigee.ingest.risk import decode_lookups, latest_assessments
from perigee.ingest.screening import ValidationResult
from perigee.operators.joins import lookup, filter_by_keys, size_aware_lookup
from perigee.runtime.scratch import materialize, staging_scope
from perigee.schemas import DELIVERY_KEY, PAGE_KEY, RISK_FIELDS, TEXT
from perigee.warehouse.partitioned import get_partition_values
from perigee.warehouse.store import PENDING_TABLE, Warehouse


def quarantine_responses(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Quarantine invalid feed responses; `recovered` marks those whose page has a valid one."""
    rejected_body = when(isnotnull("reason"), col("body"))
    validated = ValidationResult(
        materialize(validate_responses(feed).withColumn("body", rejected_body))
    )
    rejected = _write_quarantine(warehouse, "rejected_responses", validated)
    valid_pages = validated.accepted.select(
        *PAGE_KEY, lit(True).alias("recovered")
    ).distinct()
    return lookup(rejected, valid_pages, PAGE_KEY, "left").fillna({"recovered": False})


@staging_scope()
def quarantine_approaches(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Quarantine invalid approaches and entries without approaches, once per entry id."""
    rejected = validate_approaches(entries).where("reason IS NOT NULL")
    records = rejected.select(*DELIVERY_KEY, "feed_date", "entry", "approach", "reason")
    return _write_quarantine(
        warehouse,
        "rejected_approaches",
        ValidationResult(materialize(records.distinct())),
    )


@staging_scope()
def quarantine_lookups(warehouse: Warehouse, lookups: DataFrame) -> DataFrame:
    """Quarantine invalid risk lookups, with the first offending `field` if there is one."""
    rejected = decode_lookups(lookups).where("reason IS NOT NULL").drop(*RISK_FIELDS)
    return _write_quarantine(
        warehouse, "rejected_lookups", ValidationResult(materialize(rejected))
    )


@staging_scope()
def replay(warehouse: Warehouse, lookups: DataFrame) -> None:
    """Move each pending approach whose object now has an assessment to `sentry_object`.

    Existing rows are never modified. `ticket` is the idempotency key: after a failure between the
    two writes, the next replay finds the row in the target and only removes the pending copy.
    """
    pending_table = warehouse.table(PENDING_TABLE)
    target_table = warehouse.table("sentry_object").carrying(ticket=TEXT)
    candidates = pending_table.read()
    ids = materialize(candidates.select("id").distinct())
    latest = materialize(latest_assessments(filter_by_keys(lookups, ids)))
    matched = materialize(size_aware_lookup(candidates, latest, ["id"]))
    if days := get_partition_values(matched):
        target_table.append_missing(matched, ["ticket"])
        pending_table.replace(
            days,
            materialize(pending_table.read(days).join(matched, "ticket", "left_anti")),
        )


def _write_quarantine(
    warehouse: Warehouse, table_name: str, result: ValidationResult
) -> DataFrame:
    warehouse.set_aside(**{table_name: result})
    return warehouse.quarantine(table_name).read()
