"""Scratch warehouses that plans write to and report from."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from perigee.operators.frames import union_with_source
from perigee.runtime.scratch import new_output_folder
from perigee.schemas import RISK_FIELDS, STORED_TABLES
from perigee.sources.datasets import Dataset
from perigee.warehouse.store import PENDING_TABLE, Warehouse


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared folder."""
    return Warehouse(spark, new_output_folder(spark, "warehouse").path)


def create_seeded_warehouse(
    dataset: Dataset, table_names: Iterable[str] = STORED_TABLES
) -> Warehouse:
    """Create a warehouse seeded with copies of the dataset's stored tables."""
    warehouse = create_empty_warehouse(dataset.spark)
    warehouse.append(dataset.tables(table_names))
    return warehouse


def read_loaded_and_pending(warehouse: Warehouse) -> DataFrame:
    """Return all `sentry_object` rows and pending approaches, tagged by `state`."""
    loaded_df, pending_df = warehouse.tables(["sentry_object", PENDING_TABLE]).values()
    combined_df = union_with_source(
        {"loaded": loaded_df, "waiting": pending_df}, "state"
    )
    return combined_df.select("state", "feed_date", "id", *RISK_FIELDS)
