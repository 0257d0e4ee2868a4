"""Jobs that decode entries from landed responses and load them into the warehouse.

A day's entries may arrive in multiple deliveries, so these loads append. They return the rows
they wrote, with entry id and position.
"""

from pyspark.sql import DataFrame

from perigee.ingest.approaches import (
    unpivot_links,
    split_approaches,
    with_link_prefixes,
)
from perigee.ingest.feed import explode_entries
from perigee.ingest.screening import (
    assess_flagged,
    assess_on_arrival,
    screen_deliveries,
    screen_lookups,
    screen_responses,
)
from perigee.runtime.scratch import staging_scope
from perigee.schemas import DELIVERY_KEY, RISK_FLAG
from perigee.warehouse.partitioned import get_partition_values
from perigee.warehouse.store import Warehouse

LINK_VIEW = "link_prefixes"

_LINK_JOB_TABLES = ("space_objects", "estimated_size", "relative_velocity")


@staging_scope()
def decode_feed(warehouse: Warehouse, feed: DataFrame) -> None:
    """Write the raw, nested entries of all valid responses, overwriting their date partitions."""
    responses = screen_responses(feed)
    warehouse.set_aside(rejected_responses=responses)
    valid = responses.accepted
    warehouse.table("decoded_entries").replace(
        get_partition_values(valid), explode_entries(valid)
    )


def load_approaches(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Append each valid approach, once per entry id, to the four approach tables."""
    approaches = screen_deliveries(entries)
    warehouse.set_aside(rejected_approaches=approaches)
    warehouse.append(split_approaches(approaches.accepted))
    return approaches.accepted


def load_assessments(
    warehouse: Warehouse,
    entries: DataFrame,
    lookups: DataFrame,
    on_arrival: bool = False,
) -> DataFrame:
    """Append each flagged valid approach, with its latest assessment, to `sentry_object`.

    With `on_arrival`, only lookups fetched by the time the entry was received are considered.
    Approaches without an assessment are quarantined as pending.
    """
    approaches = screen_deliveries(entries.where(RISK_FLAG))
    validated_lookups = screen_lookups(lookups)
    join_assessments = assess_on_arrival if on_arrival else assess_flagged
    enriched = join_assessments(
        approaches.accepted, validated_lookups.accepted, *DELIVERY_KEY
    )
    warehouse.set_aside(rejected_lookups=validated_lookups)
    warehouse.append(warehouse.risk_tables(enriched))
    return enriched.accepted


@staging_scope()
def load_with_links(warehouse: Warehouse, entries: DataFrame) -> None:
    """Load only the object, size and velocity tables, plus each day's distinct link prefixes.

    The prefixes across all days are registered as the temporary view `link_prefixes`.
    """
    approaches = screen_deliveries(with_link_prefixes(entries))
    warehouse.set_aside(rejected_approaches=approaches)
    tables = split_approaches(approaches.accepted)
    warehouse.append({name: tables[name] for name in _LINK_JOB_TABLES})
    links = warehouse.links
    links.append(unpivot_links(approaches.accepted).distinct().subtract(links.read()))
    links.read().select("type", "link").distinct().createOrReplaceTempView(LINK_VIEW)
