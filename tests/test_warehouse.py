"""Tests for warehouse tables, merges, the SQL catalog and CSV exports."""

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from perigee.jobs import maintenance, upserts
from perigee.runtime.folders import Folder
from perigee.schemas import BIGINT, make_struct
from perigee.warehouse.catalog import SqlCatalog
from perigee.warehouse.csv_folders import read_csv, write_csv
from perigee.warehouse.keyed import KeyedTable
from tests.builders import (
    DAY,
    NEXT_DAY,
    NOON,
    make_delivery,
    make_entry,
    make_df,
    make_feed_response,
    make_risk_response,
    table,
    values,
)

# Synthetic strings that exercise edge cases in CSV writers and readers.
EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "\r",
    "\n",
    "\r\n",
    " x ",
    "\t",
    "#1",
]
EDGE_CASE_NAMES += [
    "null",
    "\\N",
    "?",
    "\ufeffx",
    "\u2028",
    "a\0b",
    "\0",
    '"a',
    'a"',
    "🪨" * 50,
]


def make_space_objects_df(spark, *rows):
    return table(spark, "space_objects", *[{"feed_date": DAY} | row for row in rows])


def test_append_rejects_overlong_strings_and_type_mismatches(spark, warehouse):
    target = warehouse.table("space_objects")
    with pytest.raises(PySparkException, match="longer than 50"):
        target.append(make_space_objects_df(spark, {"name": "x" * 51}))
    with pytest.raises(AnalysisException):
        target.append(make_df(spark, "id string, feed_date date", [("one", DAY)]))
    assert target.read().isEmpty()


def test_unpartitioned_table_rejects_overwrite(spark, warehouse):
    with pytest.raises(ValueError, match="only be appended to"):
        warehouse.risk_landing.overwrite(table(spark, "risk_raw"))


def test_keyed_table_compacts_changes_into_snapshots(spark, warehouse):
    keyed_table = KeyedTable(
        warehouse.folder("keyed"), make_struct(key=BIGINT, value=BIGINT), ["key"], 2
    )
    expected = {}
    for step in range(5):
        changes = {0: step, step + 1: None}
        keyed_table.upsert(make_df(spark, "key bigint, value bigint", changes.items()))
        expected |= changes
        assert values(keyed_table.read(), "key", "value") == sorted(expected.items())
    version_types = [name.split("-")[1] for name in keyed_table.folder.children()]
    assert version_types == ["snapshot", "changes", "changes", "snapshot", "changes"]

    Path(keyed_table.folder.path, "0000000006-snapshot").mkdir()
    keyed_table.merge(
        make_df(spark, "key bigint", []), deleted=make_df(spark, "key bigint", [(0,)])
    )
    assert values(keyed_table.read(), "key") == [1, 2, 3, 4, 5]


def test_keyed_table_expires_only_old_versions_written_by_same_instance(
    spark, warehouse
):
    def open_table():
        return KeyedTable(warehouse.folder("keyed"), make_struct(key=BIGINT), ["key"])

    open_table().write_snapshot(make_df(spark, "key bigint", [(0,)]))
    keyed_table = open_table()
    for key in range(1, 5):
        keyed_table.merge(make_df(spark, "key bigint", [(key,)]))

    assert [int(name.split("-")[0]) for name in keyed_table.folder.children()] == [
        1,
        4,
        5,
    ]
    assert values(keyed_table.read(), "key") == [0, 1, 2, 3, 4]


def test_merge_moves_revised_approach_to_new_partition_idempotently(spark, warehouse):
    stale_row = {"id": 1, "name": "old", "close_approach_date": NOON}
    warehouse.append(
        {"space_objects": make_space_objects_df(spark, stale_row, stale_row)}
    )
    feed_df = table(
        spark, "feed_raw", make_feed_response(1, make_entry(1), day=NEXT_DAY)
    )

    for _ in range(2):
        merged_df = upserts.merge_revised_approaches(warehouse, feed_df)
        assert values(merged_df, "name", "feed_date", "action") == [
            ("Rock 1", NEXT_DAY, "replaced")
        ]


def test_object_catalog_upsert_is_idempotent(spark, warehouse):
    upserts.initialize_object_catalog(
        warehouse, make_space_objects_df(spark, {"id": 1, "name": "a"}, {"id": 2})
    )
    entries_df = table(
        spark,
        "feed_entries",
        make_delivery(1, make_entry(2)),
        make_delivery(2, make_entry(3)),
    )

    for _ in range(2):
        upserts.upsert_object_catalog(warehouse, entries_df)
        assert values(upserts.object_catalog_table(warehouse).read(), "name") == [
            "Rock 2",
            "Rock 3",
            "a",
        ]


def test_current_risk_upsert_is_idempotent(spark, warehouse):
    existing_rows = [
        {"id": object_id, "energy": 1.0, "feed_date": DAY} for object_id in (1, 2, 3)
    ]
    upserts.initialize_current_risk(
        warehouse, table(spark, "sentry_object", *existing_rows)
    )
    removal_response = make_risk_response(
        2, 3, body='{"error": "gone", "removed": "today"}'
    )
    risk_responses_df = table(
        spark, "risk_raw", make_risk_response(1, 2, {"energy": 7}), removal_response
    )

    for _ in range(2):
        upserts.upsert_current_risk(warehouse, risk_responses_df)
        current_risk_df = upserts.current_risk_table(warehouse).read()
        assert values(current_risk_df, "id", "energy") == [(1, 1.0), (2, 7.0)]


def test_in_place_compaction_deduplicates_idempotently(spark, warehouse):
    signed_zero_rows = [{"absolute_magnitude": 0.0}, {"absolute_magnitude": -0.0}]
    warehouse.append(
        {
            "space_objects": make_space_objects_df(
                spark, *signed_zero_rows, {"name": "a"}, {"name": "A"}
            )
        }
    )
    assert values(maintenance.compact(warehouse), "rows_after", "rows_removed") == [
        (3, 1)
    ]
    assert values(maintenance.compact(warehouse), "rows_after", "rows_removed") == [
        (3, 0)
    ]


def test_sql_catalog_enforces_schema_and_setup_is_idempotent(spark, warehouse):
    catalog = SqlCatalog(warehouse, f"test_{uuid.uuid4().hex}")
    for _ in range(2):
        catalog.declare()
        catalog.fill({"space_objects": make_space_objects_df(spark, {"id": 1})})
    warehouse.append(
        {
            "space_objects": make_space_objects_df(
                spark, {"id": 2, "feed_date": NEXT_DAY}
            )
        }
    )
    catalog.declare()
    catalog.store_views()

    insert_sql = f"INSERT INTO {catalog.database}.space_objects (id, name, feed_date) VALUES (?, ?, ?)"
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(insert_sql, [3, "x" * 51, DAY])
    with pytest.raises(AnalysisException, match="CANNOT_SAFELY_CAST"):
        spark.sql(insert_sql, ["three", "x", DAY])
    assert values(spark.table(f"{catalog.database}.space_objects_links"), "id") == [
        1,
        2,
    ]
    assert spark.table(f"{catalog.database}.estimated_size_range").isEmpty()


def test_persistent_size_view_reflects_appended_rows_for_skewed_key(spark, warehouse):
    catalog = SqlCatalog(warehouse, f"test_{uuid.uuid4().hex}")
    rows = [
        {"id": 1, "name": str(n), "estimated_diameter_min_km": n} for n in range(501)
    ]
    sizes_df = table(
        spark, "estimated_size", *[row | {"feed_date": DAY} for row in rows]
    )
    history_tables = {
        "space_objects": make_space_objects_df(spark, *rows),
        "estimated_size": sizes_df,
    }
    catalog.set_up(history_tables)

    warehouse.append(
        {"space_objects": make_space_objects_df(spark, {"id": 1, "name": "later"})}
    )
    catalog.set_up(history_tables)

    view_df = spark.newSession().table(f"{catalog.database}.estimated_size_range")
    assert values(view_df.groupBy("name").count(), "count") == [501] * 502
    with pytest.raises(ValueError, match="already belongs"):
        replace(
            catalog, warehouse=replace(warehouse, path=f"{warehouse.path}-other")
        ).declare()


def test_csv_round_trips_edge_cases_and_rejects_existing_folder(spark, tmp_path):
    target = Folder(spark, str(tmp_path))
    edge_case_floats = [5e-324, 0.1 + 0.2, -1.7976931348623157e308]
    rows = [{"name": name} for name in EDGE_CASE_NAMES] + [
        {"absolute_magnitude": n} for n in edge_case_floats
    ]
    source_df = make_space_objects_df(spark, *rows)

    write_csv({"space_objects": source_df}, target)

    round_trip_df = read_csv(target, "space_objects")
    assert sorted(map(repr, round_trip_df.collect())) == sorted(
        map(repr, source_df.collect())
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_csv({"space_objects": source_df}, target)
