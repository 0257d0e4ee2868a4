"""Flatten, clean and cast feed entries.

An *approach* is one element of an entry's `close_approach_data` together with the entry's own
fields. It is *valid* if it meets the types and constraints of the stored tables. A *visit* is an
object's pass at a given time, and may be reported by several approaches.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, length, posexplode_outer, struct, when

from perigee.functions.links import api_prefix, page_prefix
from perigee.functions.parsing import (
    any_malformed_number,
    approach_time,
    clean_name,
    whole_number,
)
from perigee.operators.selection import latest_per_key
from perigee.schemas import (
    APPROACH_TABLES,
    ARRIVAL_ORDER,
    DELIVERY_KEY,
    DIAMETER_PATHS,
    DISTANCE_PATHS,
    ENTRY_SCHEMA,
    HAZARD_FLAG,
    RISK_FLAG,
    SPEED_PATHS,
    STORED_TABLES,
    MAX_TEXT_LENGTHS,
    VISIT_KEY,
)

NO_APPROACH = -1
LINK_TYPES = ("nasa_url", "link_self")

ENTRY_FIELDS = [name for name in ENTRY_SCHEMA.names if name != "close_approach_data"]

# Path to each measure's raw string after an entry is exploded into one row per approach.
RAW_MEASURE_PATHS = {
    "absolute_magnitude": "entry.absolute_magnitude_h",
    **{name: f"entry.{path}" for name, path in DIAMETER_PATHS.items()},
    **{
        name: f"approach.{path}"
        for name, path in (SPEED_PATHS | DISTANCE_PATHS).items()
    },
}


def pair_approaches(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per approach, with `position`, raw `approach` and raw `entry`.

    An entry without approaches yields one row at position -1. Columns outside the entry schema,
    such as the entry id and arrival time, are passed through.
    """
    passthrough_columns = [
        name for name in entries.columns if name not in ENTRY_SCHEMA.names
    ]
    exploded = entries.select(
        *passthrough_columns,
        posexplode_outer("close_approach_data").alias("position", "approach"),
        _entry_struct(),
    )
    return exploded.fillna({"position": NO_APPROACH})


def validate_approaches(entries: DataFrame) -> DataFrame:
    """Apply `pair_approaches`, then add the typed columns and the first rejection `reason`.

    Typed values are unreliable in rows with a non-null reason.
    """
    return (
        pair_approaches(entries)
        .withColumns(_typed_columns())
        .withColumn("reason", _rejection_reason())
    )


def valid_approaches(entries: DataFrame) -> DataFrame:
    """Return the approaches that pass validation, including duplicates. Requires no shuffle."""
    return validate_approaches(entries).where("reason IS NULL").drop("reason")


def deduplicate_deliveries(approaches: DataFrame, *columns: str) -> DataFrame:
    """Select entry id, position and `columns`, dropping duplicates from redelivered entries."""
    return approaches.select(*DELIVERY_KEY, *columns).distinct()


def latest_visits(entries: DataFrame, *columns: str) -> DataFrame:
    """Return the visit key and `columns` from the latest valid approach for each visit."""
    order_by = [*ARRIVAL_ORDER, "position"]
    approaches = valid_approaches(entries).select(*VISIT_KEY, *columns, *order_by)
    return latest_per_key(approaches, VISIT_KEY, order_by).drop(*order_by)


def entries_with_valid_id(entries: DataFrame) -> DataFrame:
    """Parse `id` as an integer and drop the entries where parsing fails."""
    return entries.withColumn("id", whole_number(col("id"))).where("id IS NOT NULL")


def flagged_entries(entries: DataFrame) -> DataFrame:
    """Return ids and arrival times of entries flagged for a risk lookup, excluding null flags."""
    return entries_with_valid_id(entries.where(RISK_FLAG)).select(
        "entry_id", "id", "received_at"
    )


def split_approaches(approaches: DataFrame) -> dict[str, DataFrame]:
    """Split valid approaches into the four approach tables, each with one row per approach."""
    return {name: approaches.to(STORED_TABLES[name]) for name in APPROACH_TABLES}


def with_link_prefixes(entries: DataFrame) -> DataFrame:
    """Add both links of each entry, stripped of the id and the API key."""
    prefixes = page_prefix(col("nasa_jpl_url")), api_prefix(col("links.self"))
    return entries.withColumns(dict(zip(LINK_TYPES, prefixes)))


def unpivot_links(df: DataFrame) -> DataFrame:
    """Unpivot the `with_link_prefixes` columns into rows of `feed_date`, `type` and `link`."""
    return df.unpivot("feed_date", LINK_TYPES, "type", "link").where("link IS NOT NULL")


# Cached because building these wide expressions takes hundreds of JVM calls.
@cache
def _entry_struct() -> Column:
    return struct(*ENTRY_FIELDS).alias("entry")


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        "id": whole_number(col("entry.id")),
        "name": clean_name(col("entry.name")),
        HAZARD_FLAG: col(f"entry.{HAZARD_FLAG}"),
        RISK_FLAG: col(f"entry.{RISK_FLAG}"),
        "close_approach_date": approach_time(col("approach.close_approach_date_full")),
        "orbiting_body": col("approach.orbiting_body"),
        **{
            name: col(path).try_cast("double")
            for name, path in RAW_MEASURE_PATHS.items()
        },
    }


@cache
def _rejection_reason() -> Column:
    measures = [col(path) for path in RAW_MEASURE_PATHS.values()]
    return (
        when(col("position") == NO_APPROACH, "no_approach")
        .when(isnull("id"), "bad_id")
        .when(isnull("name") | (length("name") > MAX_TEXT_LENGTHS["name"]), "bad_name")
        .when(isnull("close_approach_date"), "bad_time")
        .when(length("orbiting_body") > MAX_TEXT_LENGTHS["orbiting_body"], "bad_body")
        .when(any_malformed_number(measures), "bad_number")
    )
