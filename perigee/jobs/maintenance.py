"""Maintenance jobs that clean up after repeated or interrupted loads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from perigee.operators.frames import null_safe_join, union_with_source, union_all
from perigee.runtime.scratch import materialize
from perigee.schemas import (
    APPROACH_TABLES,
    INT,
    MEASURE_TABLES,
    VALUE_COLUMNS,
    STORED_TABLES,
    get_field_types,
    make_struct,
)
from perigee.sources.datasets import Tables
from perigee.warehouse.partitioned import PartitionedTable
from perigee.warehouse.store import Warehouse

_LOAD_KEY = ("id", "feed_date")


def compact(warehouse: Warehouse, tables: Tables | None = None) -> DataFrame:
    """Deduplicate `tables` (by default the warehouse's own) and overwrite the stored tables.

    Returns the row counts before and after for each table and day.
    """
    tables = tables or warehouse.tables()
    counts_before = materialize(_rows_per_day(tables, "rows_before"))
    warehouse.overwrite({name: df.distinct() for name, df in tables.items()})
    counts_after = _rows_per_day(warehouse.tables(tables), "rows_after")
    removed_count = col("rows_before") - col("rows_after")
    return counts_before.join(counts_after, ["table_name", "feed_date"]).withColumn(
        "rows_removed", removed_count
    )


def _rows_per_day(tables: Tables, name: str) -> DataFrame:
    feed_dates = union_with_source(
        {table: df.select("feed_date") for table, df in tables.items()}
    )
    return feed_dates.groupBy("table_name", "feed_date").agg(count("*").alias(name))


def facts_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the wide fact table, with one row per distinct stored approach."""
    column_types = {
        key: STORED_TABLES["space_objects"][key].dataType for key in _LOAD_KEY
    }
    for name in APPROACH_TABLES:
        column_types |= get_field_types(STORED_TABLES[name])
    schema = make_struct(**column_types, matched_tables=INT)
    return PartitionedTable(warehouse.folder("approach_facts"), schema)


def assemble_facts(tables: Tables) -> DataFrame:
    """Denormalize the four approach tables, using only unambiguous matches.

    The only shared join key is (`id`, `feed_date`). A table's measures are therefore attached
    only where that key has a single distinct row in both that table and `space_objects`;
    `matched_tables` counts the tables that meet this condition.
    """
    combined = union_all(
        tables[name].select(*_LOAD_KEY, struct(*VALUE_COLUMNS[name]).alias(name))
        for name in APPROACH_TABLES
    )
    unambiguous = (
        combined.where("id IS NOT NULL")
        .groupBy(*_LOAD_KEY)
        .agg(*map(_unique_value_or_null, APPROACH_TABLES))
        .where("space_objects IS NOT NULL")
    )
    matched_count = sum(isnotnull(name).cast("int") for name in MEASURE_TABLES)
    measures = unambiguous.select(
        *_LOAD_KEY,
        *[f"{name}.*" for name in APPROACH_TABLES],
        matched_count.alias("matched_tables"),
    )
    # Join on all columns to avoid skew when an object has very many rows in one day.
    objects = tables["space_objects"].distinct()
    facts = null_safe_join(objects, measures, objects.columns, "left")
    return facts.fillna({"matched_tables": 0})


def _unique_value_or_null(name: str) -> Column:
    """Return a group's value if all its non-null values are equal, without collecting them."""
    return when(F.min(name) == F.max(name), F.min(name)).alias(name)
