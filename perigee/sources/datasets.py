"""Batch and streaming readers for a folder of tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from perigee.runtime.folders import Folder
from perigee.runtime.session import limit_listing_parallelism
from perigee.schemas import RAW_TABLES, STORED_TABLES

Tables = dict[str, DataFrame]

_SCHEMAS = {**RAW_TABLES, **STORED_TABLES}


def get_table_folder(root: Folder, name: str) -> Folder:
    """Return a table's location: a single Parquet file or an optionally partitioned folder."""
    return root / f"{name}.parquet"


@dataclass(frozen=True)
class Dataset:
    """A folder of raw and stored tables accessed by name, such as a warehouse."""

    spark: SparkSession
    path: str

    def read(self, name: str) -> DataFrame:
        """Read the full table with its declared schema."""
        df = self._scan(name)
        return _repartition_for_parsing(df, df)

    def tables(self, names: Iterable[str] = STORED_TABLES) -> Tables:
        """Read tables by name, defaulting to the five stored tables."""
        return {name: self.read(name) for name in names}

    def stream(self, name: str, max_files_per_trigger: int = 10_000) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        folder = self._folder(name)
        reader = self.spark.readStream.schema(_SCHEMAS[name])
        if not folder.is_file():
            return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(
                folder.path
            )
        # The file stream source requires a directory or glob, so match a single file with a glob.
        pattern = f"{folder.path[:-1]}[{folder.path[-1]}]"
        return _repartition_for_parsing(reader.parquet(pattern), self._scan(name))

    def _scan(self, name: str) -> DataFrame:
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(_SCHEMAS[name]).parquet(
                self._folder(name).path
            )

    def _folder(self, name: str) -> Folder:
        return get_table_folder(Folder(self.spark, self.path), name)


def _repartition_for_parsing(df: DataFrame, scan_df: DataFrame) -> DataFrame:
    """Repartition response bodies across all cores if the scan has too few input splits.

    JSON compresses well, so a single split can take a long time to parse.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if "body" in df.columns and 2 * scan_df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, "fetch_id")
    return df
