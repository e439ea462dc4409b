"""Partition the change stream by how each event affects the indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwell.operators.changes import route_changes
from siftwell.streaming.consumer import Consumer
from siftwell.streaming.ledger import EventLedger


class ChangeRouter(Consumer):
    """Writes each event exactly once, to the `entity=.../route=...` partition of its batch."""

    def __init__(self, spark: SparkSession, path: str, definitions: DataFrame) -> None:
        super().__init__(path)
        self._definitions = definitions
        self._routed = EventLedger(spark, f"{path}/routed", "seq")

    def read(self) -> DataFrame:
        """Return all events written so far, with their `route`."""
        # Partition directory names do not distinguish an empty entity from null.
        return self._routed.read().fillna("", ["entity"])

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self._routed.admit(
            batch,
            label,
            lambda events: route_changes(events, self._definitions),
            ["entity", "route"],
        )
