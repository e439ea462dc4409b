"""Resumable index rebuilds, run as checkpointed batches in ascending ID order."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, substr

from siftwell.errors import StalledRebuildError
from siftwell.functions.flat import PAIRS, merge_pairs
from siftwell.operators.flat_store import SOURCE_ID, encode_pairs, filter_by_key_prefix
from siftwell.schema import DOC_KEY, Index
from siftwell.sources.journal import Journal
from siftwell.sources.keyed_table import KeyedTable

# Checkpoints expire because the rows they cover may have changed since they were processed.
CHECKPOINT_TTL_S = 86400

BatchBoundsFn = Callable[[DataFrame], Iterable[int]]


def last_id_if_unexpired(last_id: int | None, age_s: float | None) -> int | None:
    """Return the checkpointed ID, or None if the checkpoint has expired or its age is unknown."""
    return last_id if age_s is not None and age_s < CHECKPOINT_TTL_S else None


class RebuildCheckpoint:
    """Tracks the last ID written by a rebuild."""

    def __init__(
        self,
        spark: SparkSession,
        checkpoint_dir: str,
        clock: Callable[[], float] = time.time,
    ) -> None:
        self._journal = Journal(spark, checkpoint_dir)
        self._clock = clock

    def last_id(self) -> int | None:
        """Return the checkpointed ID, or None if the checkpoint is missing, cleared or expired."""
        record = self._journal.last()
        return (
            last_id_if_unexpired(
                record["last_id"], self._clock() - record["recorded_at"]
            )
            if record
            else None
        )

    def record(self, last_id: int | None) -> None:
        """Record that all rows up to and including `last_id` have been written."""
        self._journal.add(last_id=last_id, recorded_at=self._clock())

    def clear(self) -> None:
        """Reset the checkpoint so the next rebuild starts from the beginning."""
        self.record(None)


def quantile_batches(
    at_least: int = 1, rows_per_batch: int = 2_000_000_000
) -> BatchBoundsFn:
    """Return a function that computes batch upper bounds from ID quantiles, balancing batches despite ID gaps."""

    def compute_upper_bounds(ids: DataFrame) -> list[int]:
        n_rows, max_id = ids.agg(count(SOURCE_ID), F.max(SOURCE_ID)).first()
        if not n_rows:
            return []
        n_batches = max(at_least, math.ceil(n_rows / rows_per_batch))
        probabilities = [i / n_batches for i in range(1, n_batches)]
        bounds = (
            ids.select(percentile_approx(SOURCE_ID, probabilities)).first()[0]
            if probabilities
            else []
        )
        return sorted({*(bound for bound in bounds if bound < max_id), max_id})

    return compute_upper_bounds


def rebuild(
    store: KeyedTable,
    index: Index,
    source_df: DataFrame,
    checkpoint: RebuildCheckpoint,
    start_after: int | None = None,
    batch_ends: BatchBoundsFn | None = None,
) -> None:
    """Upsert source rows into their flat documents, preserving any other fields those documents have.

    Resumes after the checkpointed ID, falling back to `start_after`. `batch_ends` takes the remaining IDs and returns
    each batch's inclusive upper bound. Each batch is one parallel, idempotent job. The store is compacted at the end
    so that readers do not have to merge the batches.
    """
    checkpointed_id = checkpoint.last_id()
    last_id = start_after if checkpointed_id is None else checkpointed_id
    documents = encode_pairs(index, source_df)
    # Batches have disjoint keys, so each can be merged with its own ID range of the store's initial snapshot.
    id_from_key = (
        substr(DOC_KEY, lit(len(index.key_prefix) + 1))
        .try_cast("bigint")
        .alias(SOURCE_ID)
    )
    snapshot = filter_by_key_prefix(store.read(), index.key_prefix).select(
        DOC_KEY, col(PAIRS).alias("_before"), id_from_key
    )

    for end_id in (batch_ends or quantile_batches())(
        documents.where(_is_after(last_id)).select(SOURCE_ID)
    ):
        if last_id is not None and end_id <= last_id:
            raise StalledRebuildError(
                f"the rebuild of {index.name} does not advance from id {last_id} to {end_id}"
            )
        in_batch = _is_after(last_id) & ~_is_after(end_id)
        batch = documents.where(in_batch).join(
            snapshot.where(in_batch).drop(SOURCE_ID), DOC_KEY, "left"
        )
        store.upsert(
            batch.withColumn(PAIRS, merge_pairs(col("_before"), col(PAIRS))).drop(
                "_before"
            )
        )
        checkpoint.record(last_id := end_id)
    store.compact()
    checkpoint.clear()


def _is_after(row_id: int | None) -> Column:
    return lit(True) if row_id is None else col(SOURCE_ID) > row_id
