"""Streaming consumer for index rebuild requests."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from siftwell.sources.table import Table
from siftwell.streaming.consumer import Consumer
from siftwell.streaming.ledger import EventLedger


class RebuildWorker(Consumer):
    """Rebuilds each index named in a request (`request_id`, `index_name`) into its own table.

    `builders` maps each index name to a function that rereads the sources and returns the documents. Unknown indexes
    and redelivered requests are skipped. Requests for the same index within a batch trigger a single rebuild.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        builders: Mapping[str, Callable[[], DataFrame]],
    ) -> None:
        super().__init__(path)
        self._builders = builders
        self._requests = EventLedger(spark, f"{path}/requests", "request_id")
        self._indexes = {
            name: Table(spark, f"{path}/indexes/{name}") for name in builders
        }

    def requests(self) -> DataFrame:
        """Return the deduplicated requests received so far for known indexes."""
        return self._requests.read()

    def built(self) -> dict[str, DataFrame]:
        """Return the documents of each built index, keyed by index name."""
        return {
            name: table.read()
            for name, table in self._indexes.items()
            if table.exists()
        }

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.where(col("index_name").isin(*self._builders))

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self._requests.admit(batch, label)
        for name in sorted(
            self._requests.written(label).select(collect_set("index_name")).first()[0]
        ):
            self._indexes[name].replace(self._builders[name](), label)
