"""Register warehouse tables and views in the Spark catalog so analysts can query them with SQL."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit
from pyspark.sql.types import StructField

from perigee.analytics.views import (
    VIEW_NAMES,
    LinkPatterns,
    build_links_sql,
    build_size_ranges_sql,
)
from perigee.functions.sql import quoted
from perigee.operators.frames import union_all
from perigee.runtime.folders import Folder
from perigee.runtime.scratch import materialize
from perigee.runtime.session import (
    default_settings,
    parallelize_small_writes,
    limit_listing_parallelism,
    run_concurrently,
)
from perigee.schemas import STORED_TABLES, MAX_TEXT_LENGTHS
from perigee.sources.datasets import Tables
from perigee.warehouse.partitioned import get_partition_values
from perigee.warehouse.store import Warehouse


@dataclass(frozen=True)
class SqlCatalog:
    """A Spark catalog database of external tables backed by the warehouse folders."""

    warehouse: Warehouse
    database: str

    def __post_init__(self):
        if not (self.database.isidentifier() and self.database.isascii()):
            raise ValueError(f"not a plain database name: {self.database}")

    def set_up(
        self,
        history: Tables | None = None,
        link_patterns: LinkPatterns = LinkPatterns(),
    ) -> None:
        """Create the five tables and two views, and backfill missing dates from `history`.

        Any session that shares the catalog can then query them by name. This is idempotent:
        rerunning it neither adds nor removes rows.
        """
        self.declare()
        self.fill(history or {})
        self.store_views(link_patterns)

    def declare(self) -> None:
        """Register the five tables with schemas that enforce column types and string lengths.

        Rerunning this preserves existing rows and discovers partitions added by later loads.
        """
        spark = self.warehouse.spark
        warehouse_uri = Folder(spark, self.warehouse.path).uri
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {quoted(warehouse_uri)}"
        )
        if (
            database_uri := get_database_location(spark, self.database)
        ) != warehouse_uri:
            raise ValueError(
                f"database {self.database} already belongs to {database_uri}"
            )

        def register_table(name: str) -> None:
            folder = self.warehouse.folder(name)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._qualified(name)} "
                f"({', '.join(map(_column_definition, STORED_TABLES[name]))}) "
                "USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY (feed_date) LOCATION {quoted(folder.uri)}"
            )
            if folder.exists():
                spark.sql(f"REPAIR TABLE {self._qualified(name)} SYNC PARTITIONS")

        with default_settings(spark, {"spark.sql.hive.gatherFastStats": "false"}):
            run_concurrently(
                spark, [partial(register_table, name) for name in STORED_TABLES]
            )

    def fill(self, tables: Tables) -> None:
        """Backfill only the feed dates that have no rows in each table, so reruns are no-ops."""
        spark = self.warehouse.spark

        def insert_missing_dates(name: str) -> None:
            is_loaded = col("feed_date").isin(
                get_partition_values(spark.table(self._qualified(name)))
            )
            new_rows = tables[name].to(STORED_TABLES[name]).where(~is_loaded)
            new_rows.hint("rebalance", "feed_date").write.insertInto(
                self._qualified(name)
            )

        with parallelize_small_writes(spark), limit_listing_parallelism(spark):
            run_concurrently(
                spark, [partial(insert_missing_dates, name) for name in tables]
            )

    def tables(self) -> Tables:
        """Read the five tables through the catalog."""
        return {
            name: self.warehouse.spark.table(self._qualified(name))
            for name in STORED_TABLES
        }

    def store_views(self, link_patterns: LinkPatterns = LinkPatterns()) -> None:
        """Create or replace both persistent views. They reflect the table contents at query time."""
        objects_table = self._qualified("space_objects")
        sizes_table = self._qualified("estimated_size")
        queries = build_links_sql(objects_table, link_patterns), build_size_ranges_sql(
            objects_table, sizes_table
        )
        for name, query in zip(VIEW_NAMES, queries):
            self.warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {self._qualified(name)} AS {query}"
            )

    def inventory(self) -> DataFrame:
        """Return the columns, row count and distinct object count of each catalog table and view."""
        spark = self.warehouse.spark
        views = {name: spark.table(self._qualified(name)) for name in VIEW_NAMES}
        summaries = [
            _describe_relation(name, "table", df) for name, df in self.tables().items()
        ]
        summaries += [
            _describe_relation(name, "view", df) for name, df in views.items()
        ]
        with limit_listing_parallelism(spark):
            return materialize(union_all(summaries))

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}"


def get_database_location(spark: SparkSession, database: str) -> str | None:
    """Return the database's location URI, or None if the database does not exist."""
    if not spark.catalog.databaseExists(database):
        return None
    return Folder(spark, spark.catalog.getDatabase(database).locationUri).uri


def _column_definition(field: StructField) -> str:
    max_length = MAX_TEXT_LENGTHS.get(field.name)
    return f"{field.name} {f'VARCHAR({max_length})' if max_length else field.dataType.simpleString()}"


def _describe_relation(name: str, kind: str, df: DataFrame) -> DataFrame:
    column_names = ",".join(column for column in df.columns if column != "feed_date")
    return df.agg(
        lit(name).alias("relation_name"),
        lit(kind).alias("kind"),
        lit(column_names).alias("column_names"),
        count("*").alias("row_count"),
        count_distinct("id").alias("object_count"),
    )
