"""Idempotent upserts into the stored tables.

Each merge returns the resulting table, with an `action` column recording what happened to each row.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from perigee.ingest.approaches import valid_approaches
from perigee.ingest.feed import current_entries
from perigee.ingest.risk import decode_lookups, is_removal_notice, latest_per_object
from perigee.operators.frames import union_all
from perigee.operators.joins import lookup
from perigee.operators.selection import latest_per_key
from perigee.runtime.scratch import materialize, staging_scope
from perigee.schemas import (
    ARRIVAL_ORDER,
    BIGINT,
    BODY_ORDER,
    DATE,
    FETCH_ORDER,
    OBJECT_ATTRIBUTES,
    RISK_FIELDS,
    STORED_TABLES,
    VISIT_KEY,
    make_struct,
)
from perigee.warehouse.keyed import KeyedTable
from perigee.warehouse.partitioned import get_partition_values
from perigee.warehouse.store import Warehouse

_OBJECTS = STORED_TABLES["space_objects"]


def merge_revised_approaches(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert visits from current responses into `space_objects`, replacing all matches on any day.

    Only partitions that lose or gain a row are rewritten. Actions: `replaced`, `inserted`, `kept`.
    """
    table = warehouse.table("space_objects")
    keys = list(VISIT_KEY)
    order_by = [*FETCH_ORDER, *BODY_ORDER]
    approaches = valid_approaches(current_entries(feed)).select(
        *_OBJECTS.names, *order_by
    )
    updates = materialize(latest_per_key(approaches, keys, order_by).drop(*order_by))
    key_partitions = table.read().select(*keys, "feed_date").distinct()
    outdated = materialize(key_partitions.join(updates, keys, "left_semi"))
    affected_days = get_partition_values(union_all([updates, outdated]))

    with staging_scope():
        unchanged = lookup(
            table.read(affected_days), updates.select(*keys), keys, "left_anti"
        )
        table.replace(affected_days, materialize(unchanged.unionByName(updates)))

    replaced = outdated.select(*keys, lit("replaced").alias("action")).distinct()
    actions = (
        updates.select(*keys)
        .join(replaced, keys, "left")
        .fillna({"action": "inserted"})
    )
    rewritten = lookup(table.read(affected_days), actions, keys, "left")
    unaffected = table.read().where(~col("feed_date").isin(affected_days))
    return union_all([unaffected, rewritten]).fillna({"action": "kept"})


def object_catalog_table(warehouse: Warehouse) -> KeyedTable:
    """Return the catalog table, with one current row per object."""
    attributes = {name: _OBJECTS[name].dataType for name in OBJECT_ATTRIBUTES}
    schema = make_struct(id=BIGINT, **attributes, feed_date=DATE)
    return KeyedTable(warehouse.folder("object_catalog"), schema, ["id"])


def initialize_object_catalog(warehouse: Warehouse, space_objects: DataFrame) -> None:
    """Initialize the catalog with each object's most recently loaded row."""
    order_by = ["feed_date", "close_approach_date", *OBJECT_ATTRIBUTES]
    latest = latest_per_key(space_objects.where("id IS NOT NULL"), ["id"], order_by)
    object_catalog_table(warehouse).write_snapshot(latest)


def upsert_object_catalog(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Upsert each object from its latest entry with a valid approach, including null values."""
    versions = valid_approaches(entries).select(
        "id", *OBJECT_ATTRIBUTES, "feed_date", *ARRIVAL_ORDER
    )
    latest = materialize(
        latest_per_key(versions, ["id"], ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)
    )
    return _merge(object_catalog_table(warehouse), latest)


def current_risk_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table with one current assessment per object on the risk list."""
    return KeyedTable(
        warehouse.folder("current_risk"), make_struct(id=BIGINT, **RISK_FIELDS), ["id"]
    )


def initialize_current_risk(warehouse: Warehouse, sentry_object: DataFrame) -> None:
    """Initialize the risk list with each object's most recently loaded assessment."""
    order_by = ["feed_date", *RISK_FIELDS]
    latest = latest_per_key(sentry_object.where("id IS NOT NULL"), ["id"], order_by)
    current_risk_table(warehouse).write_snapshot(latest)


def upsert_current_risk(warehouse: Warehouse, lookups: DataFrame) -> DataFrame:
    """Apply each object's latest change: upsert on an assessment, delete on a removal notice."""
    decoded = decode_lookups(lookups).withColumn("is_removed", is_removal_notice())
    changes = decoded.where("reason IS NULL OR is_removed").select(
        "id", *FETCH_ORDER, *RISK_FIELDS, "is_removed"
    )
    latest = materialize(latest_per_object(changes))
    updates = latest.where("NOT is_removed")
    deletes = latest.where("is_removed")
    return _merge(current_risk_table(warehouse), updates, deletes)


def _merge(
    table: KeyedTable, updates: DataFrame, deletes: DataFrame | None = None
) -> DataFrame:
    """Merge, then read the table back with each row marked `updated`, `inserted` or `kept`."""
    existing = table.read().select("id", lit("updated").alias("action"))
    table.merge(updates, deletes)
    actions = (
        updates.select("id").join(existing, "id", "left").fillna({"action": "inserted"})
    )
    return table.read().join(actions, "id", "left").fillna({"action": "kept"})
