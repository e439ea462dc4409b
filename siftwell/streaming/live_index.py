"""Incrementally maintain an entity's index and its derived tables from the change stream."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from siftwell.operators import patches
from siftwell.operators.collection import Collection
from siftwell.operators.corrections import NEEDS_RECOMPUTE, apply_aggregate_deltas
from siftwell.operators.inverted import InvertedIndex
from siftwell.operators.steps import AggregationState
from siftwell.plans.aggregation import Aggregation
from siftwell.schema import Index
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.scratch import materialize
from siftwell.sources.table import PARTITION_COLUMN, Table, in_partitions
from siftwell.streaming.keyed_state import StatefulConsumer

_SEED = "seed"


class LiveIndex(StatefulConsumer):
    """Maintains one entity's documents with column-level updates. See `siftwell.operators.patches` for the merge rules.

    Each batch is merged with the state of only the affected documents, and only those are written. With `strict`,
    an event with an invalid value is rejected entirely, and all rejected events go to `quarantine`.
    """

    def __init__(
        self, spark: SparkSession, path: str, index: Index, strict: bool = False
    ) -> None:
        super().__init__(
            spark, path, KeyedTable(spark, f"{path}/index", [index.id_column])
        )
        self.index = index
        self._strict = strict
        self._quarantine = Table(spark, f"{path}/quarantine")

    def seed(self, documents: DataFrame) -> None:
        """Write the initial snapshot of typed documents, which precedes all events. Later calls are no-ops."""
        self._table.replace(patches.initial_patches(documents, self.index), _SEED)

    def documents(self) -> DataFrame:
        """Return the current documents with their ID, fields and `last_seq`."""
        return patches.patches_to_documents(self._table.read(), self.index)

    def quarantine(self) -> DataFrame:
        """Return the distinct events rejected in strict mode, each with its `reason`."""
        if self._quarantine.exists():
            return self._quarantine.read().distinct()
        null_columns = [
            "bigint(NULL) AS seq",
            *(f"string(NULL) AS {name}" for name in ("op", "payload", patches.REASON)),
        ]
        return (
            self._table.read()
            .selectExpr(f"`{self.index.id_column}`", *null_columns)
            .limit(0)
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        decoded = patches.read_events(events, self.index, self._strict)
        return decoded if self._strict else decoded.where(patches.is_accepted())

    def revise(self, stored: DataFrame, prepared: DataFrame) -> DataFrame:
        return patches.compute_patch_revisions(
            stored, prepared, self.index, self.needs_before
        )

    def _row_schema(self, prepared: DataFrame) -> StructType:
        return patches.accepted_patches(prepared).schema

    def _write_revised(self, updates: DataFrame, label: str) -> None:
        if self._strict:
            self._quarantine.append(patches.rejected_events(updates, self.index), label)
        self._table.upsert(
            patches.accepted_patches(updates).drop(patches.BEFORE_IMAGE), label
        )

    def _written_documents(self, label: str) -> DataFrame:
        return patches.patches_to_documents(self._table.written(label), self.index)


class DerivedTable(LiveIndex):
    """A table computed per document from an entity, such as a joined index or the postings of a field.

    `derive` maps any set of documents to output rows, which must include the ID column. After each batch, the rows
    of the affected documents are replaced with its new output for them, which may be empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index: Index,
        derive: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, index)
        self._derive = derive
        self._derived = KeyedTable(spark, f"{path}/derived", [index.id_column])

    def read(self) -> DataFrame:
        """Return the current derived rows."""
        return self._derived.read()

    def seed(self, documents: DataFrame) -> None:
        super().seed(documents)
        self._derived.replace(self._derive(self._written_documents(_SEED)), _SEED)

    def _write_revised(self, updates: DataFrame, label: str) -> None:
        super()._write_revised(updates, label)
        self._derived.upsert(
            self._derive(self._written_documents(label)),
            label,
            cleared=self._table.written(label),
        )


class LiveSearchIndex(LiveIndex):
    """Maintains an inverted index, exposed as `inverted`, that is searchable after every batch.

    Each batch adds postings for only its own documents and updates the statistics from their old and new text.
    """

    needs_before = True

    def __init__(self, spark: SparkSession, path: str, index: Index) -> None:
        super().__init__(spark, path, index)
        self.inverted = InvertedIndex(spark, f"{path}/inverted", index.uncleaned())

    def seed(self, documents: DataFrame) -> None:
        super().seed(documents)
        self.inverted.build(self._written_documents(_SEED), _SEED)

    def _write_revised(self, updates: DataFrame, label: str) -> None:
        # Write the table last. Until it commits the batch, a retried load can still read the before images.
        versions = (updates, patches.previous_patches(updates, self.index))
        self.inverted.update(
            *(patches.patches_to_documents(rows, self.index) for rows in versions),
            label,
        )
        super()._write_revised(updates, label)


class LiveAggregate(LiveIndex):
    """An aggregation over an entity, refreshed after each batch.

    For a large index, counts, sums, minima and maxima are stored per partition and updated incrementally from the changed
    documents. A partition is rescanned only if its minimum or maximum may have been removed, which is less likely for
    larger partitions. Other reducers are recomputed from the whole index, so it should track only the fields they use.
    """

    needs_before = True

    def __init__(
        self, spark: SparkSession, path: str, index: Index, aggregation: Aggregation
    ) -> None:
        super().__init__(spark, path, index)
        self._aggregation = aggregation
        self._partials = Table(spark, f"{path}/partials")
        self._result = Table(spark, f"{path}/result")

    def read(self) -> DataFrame:
        """Return the result as of the last batch, or compute it from the seed data if no batch has run."""
        return self._result.read() if self._result.exists() else self._from_all_rows()

    def _write_revised(self, updates: DataFrame, label: str) -> None:
        is_retry = self._table.has(label)
        super()._write_revised(updates, label)
        split_plan = (
            self._aggregation.split(PARTITION_COLUMN)
            if self._table.n_parts > 1
            else None
        )
        if split_plan is None:
            self._result.replace(self._from_all_rows(), label)
            return
        (partial_agg, final_steps), layout = split_plan, {
            "n_parts": self._table.n_parts
        }
        if self._partials.properties() != layout:
            self._partials.replace(
                self._compute(partial_agg),
                label,
                partition_by=[PARTITION_COLUMN],
                properties=layout,
            )
        elif not self._partials.has(label):
            affected_partitions = self._table.parts_of(self._table.written(label))
            # A retried load can no longer read the before images, so recompute the affected partitions.
            new_partials = (
                self._compute(partial_agg, affected_partitions)
                if is_retry
                else self._corrected(partial_agg, updates, affected_partitions)
            )
            self._partials.replace_parts(new_partials, affected_partitions, label)
        partials = self._partials.read()
        final_state = functools.reduce(
            AggregationState.after,
            final_steps,
            AggregationState(partials, [PARTITION_COLUMN], partials.columns),
        )
        self._result.replace(final_state.all_rows(), label)

    def _from_all_rows(self) -> DataFrame:
        return Collection(self.index, self.documents()).aggregate(self._aggregation)

    def _corrected(
        self, partial_agg: Aggregation, updates: DataFrame, partitions: Sequence[int]
    ) -> DataFrame:
        added, retracted = (
            self._figures(partial_agg, rows)
            for rows in (updates, patches.previous_patches(updates, self.index))
        )
        partials = materialize(
            apply_aggregate_deltas(
                self._partials.read().where(in_partitions(partitions)),
                added,
                retracted,
                partial_agg.steps[-1],
            )
        )
        stale_partitions = (
            partials.where(NEEDS_RECOMPUTE)
            .select(collect_set(PARTITION_COLUMN))
            .first()[0]
        )
        return (
            partials.where(~in_partitions(stale_partitions))
            .drop(NEEDS_RECOMPUTE)
            .unionByName(self._compute(partial_agg, stale_partitions))
        )

    def _compute(
        self, partial_agg: Aggregation, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        return self._figures(partial_agg, self._table.read(partitions))

    def _figures(
        self, partial_agg: Aggregation, merged_patches: DataFrame
    ) -> DataFrame:
        rows = patches.patches_to_documents(merged_patches, self.index)
        return Collection(self.index, rows.select("*", self._table.part())).aggregate(
            partial_agg
        )
