"""Deduplicate redelivered events without keeping every ID in memory or dropping late events."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siftwell.sources.scratch import cached
from siftwell.sources.table import Table


class EventLedger(Table):
    """A table of events deduplicated by an integer ID, which only redeliveries of the same event share.

    Each write records its ID range. Because IDs increase over time, a batch is checked against only the few earlier
    writes whose ranges overlap its own, no matter how long the stream has run.
    """

    def __init__(self, spark: SparkSession, path: str, id_column: str) -> None:
        super().__init__(spark, path)
        self._id = id_column

    def admit(
        self,
        batch: DataFrame,
        label: str,
        enrich: Callable[[DataFrame], DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Deduplicate the batch and append its new events, with any columns added by `enrich`."""
        if self.has(label):
            return
        with cached(batch):
            min_id, max_id = batch.agg(F.min(self._id), F.max(self._id)).first()
            new_events = (
                batch if min_id is None else self._unseen(batch, min_id, max_id)
            )
            id_range = {} if min_id is None else {"low": min_id, "high": max_id}
            self.append(
                enrich(new_events) if enrich else new_events,
                label,
                partition_by=partition_by,
                properties=id_range,
            )

    def _unseen(self, batch: DataFrame, min_id: int, max_id: int) -> DataFrame:
        deduplicated = batch.dropDuplicates([self._id])
        overlapping = self.appended(
            lambda id_range: bool(id_range)
            and id_range["low"] <= max_id
            and min_id <= id_range["high"]
        )
        if overlapping is None:
            return deduplicated
        existing_ids = overlapping.select(self._id).where(
            col(self._id).between(min_id, max_id)
        )
        return deduplicated.join(existing_ids, self._id, "left_anti").select(
            *batch.columns
        )
