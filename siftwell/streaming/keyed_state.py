"""Upserts whose cost scales with batch size, regardless of table size or key distribution.

Looking up a batch's rows in Parquet files requires a scan. Instead, a streaming aggregation in update mode merges the
events with the table's rows. Spark keeps one row per key in RocksDB, fetches only the keys in the batch, and emits the
merged rows, ready to append. The table's own files are a second source for the stream, which populates the state with
the table's initial rows and those of any bulk load.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from siftwell.session import with_settings
from siftwell.sources import keyed_table
from siftwell.sources.files import Folder
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.scratch import cached, temporary_tables
from siftwell.sources.sizes import estimate_source_bytes
from siftwell.streaming.consumer import Consumer

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    # Keep state on the executors' local disks and checkpoint only each batch's changes to shared storage.
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would cost an extra lookup per key.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted file system, Spark's default checkpoint file manager spawns several processes per file.
_MOUNT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}
# Events set few fields and span several batches, so one partition can handle this multiple of `SLICE_BYTES` of backlog.
_LOG_SLICES = 4


class StatefulConsumer(Consumer):
    """Keeps a keyed table up to date without scanning it.

    When the stream first starts, the state gets one partition per `SLICE_BYTES` of table data, more for a backlog passed
    to `expect`, and at least one per core. This bounds how much each task sorts as the table and backlog grow. `load`
    bypasses the state and joins with the table, which suits changes to a large fraction of its rows.

    With `needs_before`, `revise` always receives the last written version of each row, so it can derive before images.
    The stream must then read its own writes while running, which rules out `availableNow`, as well as `load` once the
    stream has started.
    """

    needs_before = False

    def __init__(self, spark: SparkSession, path: str, table: KeyedTable) -> None:
        super().__init__(path)
        self._spark = spark
        self._table = table
        self._log_bytes = 0

    def expect(self, backlog: DataFrame) -> None:
        self._log_bytes = estimate_source_bytes(backlog)

    @abstractmethod
    def revise(self, stored: DataFrame, prepared: DataFrame) -> DataFrame:
        """Compute the rows changed by the events in a single aggregation. `stored` may hold several versions of a row."""

    def write_batch(self, batch: DataFrame, label: str) -> None:
        with temporary_tables(self._spark) as write_temp:
            # Materialize the batch so the stateful aggregation runs only once and downstream joins know its size.
            updates = write_temp(batch)
            # The table is also a stream source, so even an empty write would trigger another batch.
            if (
                not updates.isEmpty()
                or not self._table.exists()
                or self._table.has(label)
            ):
                self._write_revised(updates, label)

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        if self.needs_before and trigger.get("availableNow"):
            raise ValueError(
                f"{type(self).__name__} must see its own writes; use catch_up instead of availableNow"
            )
        return super().start(stream, **trigger)

    def catch_up(self, stream: DataFrame) -> None:
        if not self.needs_before:
            return super().catch_up(stream)
        query = self.start(stream)
        try:
            return query.processAllAvailable()
        finally:
            query.stop()

    @abstractmethod
    def _row_schema(self, prepared: DataFrame) -> StructType | str:
        """Return the table's schema."""

    @abstractmethod
    def _write_revised(self, updates: DataFrame, label: str) -> None:
        """Upsert the output of `revise` and update any dependent tables."""

    def _load(self, prepared: DataFrame, label: str) -> None:
        if self.needs_before and Folder(self._spark, self._position).read("metadata"):
            raise ValueError(
                f"{self.path} follows a stream, which must bring all further events"
            )
        with cached(prepared):
            stored = (
                self._table.versions_of(prepared)
                if self._table.exists()
                else self._no_rows(prepared)
            )
            self.write_batch(self.revise(stored, prepared), label)

    def _writer(self, prepared: DataFrame) -> DataStreamWriter:
        rows = self._no_rows(prepared)
        if self._table.exists():
            rows = rows.unionByName(self._table.read())
        updates = self.revise(self._table.follow(rows.schema), prepared)
        settings = _STATE_SETTINGS | self._sizing()
        if Folder(self._spark, self.path).full_path().startswith("file:"):
            settings |= _MOUNT_SETTINGS
        return with_settings(updates, settings).writeStream.outputMode("update")

    def _sizing(self) -> dict[str, str]:
        num_cores = self._spark.sparkContext.defaultParallelism
        estimated_partitions = (
            self._table.stored_bytes() + self._log_bytes / _LOG_SLICES
        ) / keyed_table.SLICE_BYTES
        partitions_per_core = max(1, math.ceil(estimated_partitions / num_cores))
        return {
            "spark.sql.shuffle.partitions": str(
                max(partitions_per_core * num_cores, self._table.n_parts)
            ),
            # Each partition retains off-heap buffers between batches, so a core's partitions share one memory budget.
            f"{_STATE_STORE_PREFIX}.rocksdb.writeBufferSizeMB": str(
                min(64, max(4, 256 // partitions_per_core))
            ),
            f"{_STATE_STORE_PREFIX}.rocksdb.blockCacheSizeMB": str(
                min(8, max(1, 64 // partitions_per_core))
            ),
        }

    def _no_rows(self, prepared: DataFrame) -> DataFrame:
        return self._spark.createDataFrame([], self._row_schema(prepared)).limit(0)
