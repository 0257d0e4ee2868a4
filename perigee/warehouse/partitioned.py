"""A schema-enforced Parquet table that supports appends and partition overwrites."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, raise_error, when
from pyspark.sql.types import DataType, StructType

from perigee.operators.frames import empty_dataframe, null_safe_join
from perigee.runtime.folders import Folder
from perigee.runtime.session import (
    parallelize_small_writes,
    limit_listing_parallelism,
    run_concurrently,
)
from perigee.schemas import get_field_types, make_struct


def get_partition_values(df: DataFrame, partition_column: str = "feed_date") -> list:
    """Collect the sorted distinct partition values. Cardinality is at most one per calendar day."""
    return sorted(row[0] for row in df.select(partition_column).distinct().collect())


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Hive-partitioned Parquet table. A *partition* is a value of `partition_by[0]`."""

    folder: Folder
    schema: StructType
    partition_by: Sequence[str] = ("feed_date",)
    text_limits: Mapping[str, int] = field(default_factory=dict)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the full table, or only the given partitions without listing files in the others."""
        spark = self.folder.spark
        if partitions is None:
            folders = [self.folder] if self.folder.exists() else []
        else:
            folders = [
                self.folder / self._name(value) for value in self._stored(partitions)
            ]
        if not folders:
            return empty_dataframe(spark, self.schema)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        with limit_listing_parallelism(spark):
            return reader.parquet(*[folder.path for folder in folders]).to(self.schema)

    def append(self, df: DataFrame) -> None:
        """Append `df`, matching columns by name. Fail on incompatible types or oversized strings."""
        self._write(df, "append", self.partition_by)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Idempotently append the rows of a staged `df` whose `keys` are not in their partition."""
        if self.folder.exists():
            affected_partitions = get_partition_values(df, self.partition_by[0])
            existing_keys = self.read(affected_partitions).select(*keys)
            df = null_safe_join(df.to(self.schema), existing_keys, keys, "left_anti")
        self.append(df)

    def carrying(self, **extra_columns: DataType) -> "PartitionedTable":
        """Return this table with extra columns, ignored by other readers and null in other rows."""
        return replace(
            self, schema=make_struct(**get_field_types(self.schema), **extra_columns)
        )

    def overwrite(self, df: DataFrame, rebalance: bool = True) -> None:
        """Overwrite only the leaf partitions present in `df` (dynamic partition overwrite).

        Disabling `rebalance` avoids a shuffle at the cost of more output files.
        """
        if not self.partition_by:
            raise ValueError(
                f"{self.folder.path} has no partitions and can only be appended to"
            )
        self._write(df, "overwrite", self.partition_by if rebalance else None)

    def replace(self, partitions: Collection, df: DataFrame) -> None:
        """Replace the given partitions with `df`, truncating those that have no rows in `df`."""
        stale_partitions = set(self._stored(partitions))
        if stale_partitions:
            stale_partitions -= set(get_partition_values(df, self.partition_by[0]))
        self._write(df, "overwrite", self.partition_by if len(partitions) > 1 else ())
        self.clear(stale_partitions)

    def clear(self, partitions: Iterable) -> None:
        """Truncate the given partitions, since a dynamic overwrite skips those with no new rows."""
        spark = self.folder.spark

        def truncate_partition(partition) -> None:
            empty_df = empty_dataframe(spark, self.schema).drop(*self.partition_by)
            empty_df.write.parquet(
                (self.folder / self._name(partition)).path, mode="overwrite"
            )

        run_concurrently(
            spark,
            [partial(truncate_partition, value) for value in self._stored(partitions)],
        )

    def _name(self, partition) -> str:
        return f"{self.partition_by[0]}={partition}"

    def _stored(self, partitions: Iterable) -> list:
        """Return the subset of `partitions` whose folders exist."""
        values_by_folder = {self._name(value): value for value in partitions}
        glob_pattern = "{" + ",".join(values_by_folder) + "}"
        return [values_by_folder[name] for name in self.folder.children(glob_pattern)]

    def _write(
        self, df: DataFrame, mode: str, rebalance_by: Sequence[str] | None
    ) -> None:
        """Write `df`. Rebalancing gives small partitions one file and splits large ones over tasks."""
        output_df = df.to(self.schema)
        for name in self.text_limits.keys() & self.schema.names:
            output_df = output_df.withColumn(
                name, _enforce_max_length(name, self.text_limits[name])
            )
        if rebalance_by is not None:
            output_df = output_df.hint("rebalance", *rebalance_by)
        # Dynamic mode overwrites only the partitions present in the data, never the whole table.
        writer = output_df.write.option("partitionOverwriteMode", "dynamic").mode(mode)
        with (
            parallelize_small_writes(df.sparkSession) if rebalance_by else nullcontext()
        ):
            writer.partitionBy(*self.partition_by).parquet(self.folder.path)


def _enforce_max_length(name: str, max_length: int) -> Column:
    length_error = raise_error(f"{name} is longer than {max_length} characters")
    return when(length(name) > max_length, length_error).otherwise(col(name))
