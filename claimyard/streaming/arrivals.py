"""Shared streaming utilities: the file source and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimyard.sources.tables import Table
from claimyard.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamSource:
    """A streaming Parquet source (a folder or single file) and its trigger settings.

    Without an ``interval``, such as ``"10 minutes"``, the stream processes all available files
    and stops. ``files_per_batch`` limits how much is reprocessed after a failure.
    """

    path: str
    interval: str | None = None
    files_per_batch: int = 1000

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read the source as a streaming DataFrame with the schema of ``table``."""
        # By default Spark ignores files more than a week older than the newest one it has seen.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        # The file source requires a folder or a glob, so convert a single file path to a glob.
        parent, separator, name = str(self.path).rstrip("/").rpartition("/")
        pattern = (
            f"{parent}{separator}{{{name}}}"
            if name.endswith(".parquet")
            else str(self.path)
        )
        return spark.readStream.schema(table.schema).options(**options).parquet(pattern)

    def start(
        self,
        stream_df: DataFrame,
        warehouse: Warehouse,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start the streaming query, checkpointing in the warehouse next to its target tables."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the last micro-batch included in ``df``."""
    return df.selectExpr("*", f"{batch_id}L AS batch_id")


def merge_batch(
    warehouse: Warehouse,
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``batch_df`` into ``table`` exactly once by applying ``merge_fn`` to their union.

    Spark replays a batch if the query stopped before committing it. The table stores its last
    batch ID in the same write as the data, so replayed batches are detected and skipped.
    """
    if not warehouse.has(table):
        warehouse.replace(table, with_batch_id(merge_fn(batch_df), batch_id))
        return
    existing_df = warehouse.read(table)
    if existing_df.filter(f"batch_id >= {batch_id}").isEmpty():
        combined_df = existing_df.selectExpr(*batch_df.columns).unionByName(batch_df)
        with warehouse.revision() as staged_write:
            staged_write.write(table, with_batch_id(merge_fn(combined_df), batch_id))
