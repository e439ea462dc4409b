"""Base class for stream consumers."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class Consumer(ABC):
    """Applies a stream to tables under `path`. The checkpoint is stored alongside them so that they stay in sync."""

    def __init__(self, path: str) -> None:
        self.path = path
        self._position = f"{path}/position"

    def prepare(self, events: DataFrame) -> DataFrame:
        """Apply stateless transformations. They are part of the streaming plan, so filters are pushed down to the source."""
        return events

    def expect(self, backlog: DataFrame) -> None:
        """Size any state for a backlog like this table, without reading it. Call before the stream first starts."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Apply one prepared batch. Must be idempotent for a given label."""

    def load(self, events: DataFrame, label: str | None = None) -> None:
        """Apply events from a static DataFrame, such as a periodic batch load.

        Previously applied events have no effect. `label` must be unique to this load, as a committed label is skipped.
        To resume a load that failed midway, retry it with the same label.
        """
        self._load(self.prepare(events), label or f"load-{uuid.uuid4().hex}")

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start a background query that resumes from the checkpoint. `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = self._writer(self.prepare(stream)).option(
            "checkpointLocation", self._position
        )
        writer = writer.foreachBatch(
            lambda batch, batch_id: self.write_batch(batch, f"batch-{batch_id}")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all currently available data, then stop."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _load(self, prepared: DataFrame, label: str) -> None:
        self.write_batch(prepared, label)

    def _writer(self, prepared: DataFrame) -> DataStreamWriter:
        return prepared.writeStream
