"""Run streaming queries that write to the warehouse.

These streams have no watermark because late rows must never be dropped. Spark may replay a batch
after a restart, so every batch handler is idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from perigee.runtime.folders import Folder
from perigee.runtime.scratch import materialize, staging_scope
from perigee.runtime.session import default_settings
from perigee.warehouse.keyed import KeyedTable
from perigee.warehouse.partitioned import PartitionedTable
from perigee.warehouse.store import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

# State is unbounded without a watermark, so store it on disk rather than on the executor heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class LiveTable:
    """A table and the streaming query that updates it."""

    table: KeyedTable | PartitionedTable
    query: StreamingQuery

    def read_when_done(self) -> DataFrame:
        """Wait for the query to terminate, then read the table without the `batch_id` column."""
        self.query.awaitTermination()
        return self.table.read().drop("batch_id")


@dataclass(frozen=True)
class StreamRunner:
    """Target warehouse and trigger for streams. Checkpoints are stored alongside the tables.

    With an `interval` such as `1 minute`, a query runs until stopped. Without one, it processes
    all available data and terminates; restarting it resumes from the checkpoint.
    """

    warehouse: Warehouse
    interval: str | None = None

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        handler: BatchHandler,
        output_mode: str = "append",
        staged: bool = True,
    ) -> StreamingQuery:
        """Start a query that materializes each micro-batch and passes it to `handler` with its ID.

        Pass `staged=False` if the handler materializes the batch itself.
        """
        spark = self.warehouse.spark

        @staging_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(materialize(batch_df, spark) if staged else batch_df, batch_id)

        checkpoint = Folder(spark, self.warehouse.path) / "_checkpoints" / name
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with default_settings(spark, _ROCKSDB_STATE_CONF):
            return writer.option("checkpointLocation", checkpoint.path).start()
