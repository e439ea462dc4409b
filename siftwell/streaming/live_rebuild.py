"""On-demand index rebuilds that run while the indexes keep ingesting changes and serving searches.

Each request has a watermark (`mark`): the highest `seq` logged before it. Events up to the watermark are applied to the
entity's table as the rebuild reads it, where a soft delete is a reversible column value. Later events are applied to
the rebuilt documents, where a soft delete removes the document if the index has no field for the flag. Events may
arrive arbitrarily out of order.

An index is a snapshot of merged patches plus subsequent events, which are merged on read, so a batch only appends its
events. A rebuild writes the next snapshot, one id range after each batch, then cuts over with a single journal record.
It catches up from the same events with the same merge logic, so no change is lost or overwritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from siftwell.errors import UnknownIndexError
from siftwell.functions.logic import all_of
from siftwell.functions.parsing import parse_integer
from siftwell.maintenance.rebuild import BatchBoundsFn, quantile_batches
from siftwell.operators import patches
from siftwell.operators.collection import Collection
from siftwell.operators.documents import documents, is_live
from siftwell.operators.flat_store import SOURCE_ID
from siftwell.operators.joins import join_small_side
from siftwell.operators.patches import INITIAL_SEQ
from siftwell.schema import Field, FieldType, Index
from siftwell.sources.journal import Journal
from siftwell.sources.scratch import cached
from siftwell.sources.table import Table
from siftwell.streaming.consumer import Consumer

# A rebuild step blocks the next micro-batch of changes, so each step processes only part of the table.
REBUILD_BATCHING = quantile_batches(at_least=2, rows_per_batch=100_000_000)

# Besides its fields, a patch holds the soft-delete column as of the watermark, and the latest `seq` that set that column
# to anything but 0, that wrote a field or inserted the row, and that made any write up to the watermark, respectively.
_FLAG = "_flag"
_MILESTONES = ("_dropped", "_indexed", "_existed")


def union_with_requests(changes: DataFrame, requests: DataFrame) -> DataFrame:
    """Union change events, which must have `logged_at`, with rebuild requests (`index_name`, `requested_at`)."""
    return changes.unionByName(
        requests.select("index_name", "requested_at"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class _Generation:
    """Metadata for a snapshot of the first `batches` batches, split at `first_mark`, with id range bounds `cuts`."""

    number: int
    requested_at: str
    mark: int
    first_mark: int
    batches: int
    cuts: list[int]


class RebuildableIndex:
    """An index of one entity's documents. `source` reads the entity's table as it was before any event.

    After `fold_after` batches without a request, the same rebuild steps compact the events into a new snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index: Index,
        source: Callable[[], DataFrame],
        batch_ends: BatchBoundsFn = REBUILD_BATCHING,
        fold_after: int = 200,
    ) -> None:
        self.index = index
        self._spark = spark
        self._path = path
        self._source = source
        self._batch_ends = batch_ends
        self._fold_after = fold_after
        flag_fields = (
            [Field(index.soft_delete, FieldType.TAG, column=_FLAG)]
            if index.drops_soft_deleted
            else []
        )
        self._as_table = replace(index, soft_delete=None).plus(*flag_fields)
        self._patched = self._as_table.plus(
            *(Field(name, FieldType.INTEGER) for name in _MILESTONES)
        )
        self._stamps = {
            field.column: seq_col
            for seq_col, field in patches.fields_by_seq_column(self._patched).items()
        }
        self._events = Table(spark, f"{path}/events")
        self._progress = Journal(spark, f"{path}/_progress")

    def documents(self) -> DataFrame:
        """Return each document's id, fields and `rebuilt` flag (created by the last build and not removed since)."""
        serving = self._generations()["serving"]
        watermark = lit(serving.mark)
        removed_seq = greatest("_removed", "_dropped")
        was_live = (
            zeroifnull(parse_integer(col(_FLAG))) == 0
            if self.index.drops_soft_deleted
            else lit(True)
        )
        is_rebuilt = (
            isnotnull("_existed")
            & was_live
            & (removed_seq.isNull() | (removed_seq <= watermark))
        )
        # Values written at or before this `seq` are excluded from the document.
        cleared_seq = when(is_rebuilt, col("_removed")).otherwise(
            greatest(removed_seq, watermark)
        )
        merged = self._merged(serving, lit(True)).withColumns(
            {"rebuilt": is_rebuilt, "_cleared": cleared_seq}
        )
        columns = [
            field.column for field in patches.fields_by_seq_column(self.index).values()
        ]
        field_exprs = [
            f"IF({self._stamps[name]} <= _cleared, NULL, `{name}`) AS `{name}`"
            for name in columns
        ]
        live_docs = merged.where("rebuilt OR _indexed > _cleared")
        return live_docs.selectExpr(
            f"`{self.index.id_column}`", *field_exprs, "rebuilt"
        )

    def is_searchable(self) -> bool:
        """Return whether the initial build has finished."""
        return "serving" in self._generations()

    def is_rebuilding(self) -> bool:
        """Return whether a rebuild has started but not yet cut over."""
        return "building" in self._generations()

    def apply(self, batch: DataFrame, label: str) -> None:
        """Ingest a micro-batch from `union_with_requests`. Idempotent for a given label."""
        generations = self._generations()
        last_request = F.max(
            when(col("index_name") == self.index.name, col("requested_at"))
        ).cast("string")
        watermarks = [
            _request_watermark(generation.requested_at, generation.mark)
            for generation in generations.values()
        ]
        min_seq, max_seq, requested_at, *watermarks = batch.agg(
            F.min("seq"), F.max("seq"), last_request, *watermarks
        ).first()

        parsed = patches.read_events(batch, self._as_table, strict=False).withColumn(
            "_op", col("_event.op")
        )
        # Keep the event timestamps of all entities, which are needed to compute a later request's watermark.
        events = patches.accepted_patches(parsed).unionByName(
            batch.select("seq", "logged_at"), allowMissingColumns=True
        )
        batch_number = len(self._events.append_properties())
        metadata = {
            "number": batch_number,
            "low": min_seq,
            "high": max_seq,
            "requested_at": requested_at,
        }
        self._events.append(events, label, properties=metadata)
        self._record(
            **{
                role: replace(gen, mark=seq)
                for (role, gen), seq in zip(generations.items(), watermarks)
            }
        )

    def step(self) -> bool:
        """Start, continue or finish a rebuild. Return False if none was due."""
        generations = self._generations()
        serving = generations.get("serving")
        building = generations.get("building") or self._begin(serving)
        if building is None:
            return False
        snapshot = self._snapshot(building)
        row_id = col(self.index.id_column)
        ranges_written = len(snapshot.append_properties())
        if ranges_written <= len(building.cuts):
            lower_filters = [
                row_id > bound for bound in building.cuts[:ranges_written][-1:]
            ]
            in_range = all_of(
                [
                    *lower_filters,
                    *(row_id <= bound for bound in building.cuts[ranges_written:][:1]),
                ]
            )
            is_compaction = (
                serving is not None and serving.requested_at == building.requested_at
            )
            snapshot.append(
                self._merged(serving, in_range)
                if is_compaction
                else self._from_source(building, in_range)
            )
        if ranges_written >= len(building.cuts):
            self._record(serving=building)
        return True

    def _begin(self, serving: _Generation | None) -> _Generation | None:
        """Start a rebuild if one is due, covering all requests so far. Those that arrive mid-rebuild wait for the next."""
        batches = self._events.append_properties()
        requested_at = max(
            (metadata["requested_at"] or "" for metadata in batches), default=""
        )
        if (
            serving
            and requested_at == serving.requested_at
            and len(batches) - serving.batches < self._fold_after
        ):
            return None
        watermark = (
            self._events.read().agg(_request_watermark(requested_at)).first()[0]
            if requested_at
            else INITIAL_SEQ
        )
        bounds = list(
            self._batch_ends(
                self._source().select(col(self.index.id_column).alias(SOURCE_ID))
            )
        )[:-1]
        building = _Generation(
            serving.number + 1 if serving else 0,
            requested_at,
            watermark,
            watermark,
            len(batches),
            bounds,
        )
        self._record(**self._generations(), building=building)
        return building

    def _from_source(self, building: _Generation, predicate: Column) -> DataFrame:
        source_df = self._source().where(predicate)
        docs = documents(
            self._as_table,
            source_df.withColumn(_FLAG, when(~is_live(self.index, source_df), "1")),
        )
        milestones = {name: lit(INITIAL_SEQ).cast("bigint") for name in _MILESTONES}
        all_patches = patches.initial_patches(
            docs.withColumns(milestones), self._patched
        )
        if self._events.exists():
            all_patches = all_patches.unionByName(
                self._split(self._events.read(), building.first_mark).where(predicate)
            )
        return patches.combine_patches(all_patches, self._patched)

    def _merged(self, generation: _Generation, predicate: Column) -> DataFrame:
        """Merge the snapshot with newer batches and with batches that the watermark has since advanced into."""

        def needs_merge(metadata: Mapping) -> bool:
            if metadata["low"] is None:
                return False
            watermark_crossed = max(metadata["low"], generation.first_mark + 1) <= min(
                metadata["high"], generation.mark
            )
            return watermark_crossed or metadata["number"] >= generation.batches

        snapshot = self._snapshot(generation).read().where(predicate)
        events = self._events.appended(needs_merge)
        if events is None:
            return snapshot
        updates = self._split(events, generation.mark).where(predicate)
        key = [self.index.id_column]
        ids = updates.select(key)
        unmatched, matched = (
            join_small_side(snapshot, ids.distinct(), key, key, how, sized_like=ids)
            for how in ("left_anti", "left_semi")
        )
        return unmatched.unionByName(
            patches.combine_patches(matched.unionByName(updates), self._patched)
        )

    def _split(self, events: DataFrame, watermark: int) -> DataFrame:
        """Convert the entity's events to patches that record which side of the watermark they fall on."""
        write_seq = col("_written")
        flag_seq_col = self._stamps.get(_FLAG)
        sets_field = coalesce(
            lit(None), *patches.fields_by_seq_column(self.index)
        ).isNotNull()
        milestones = {
            "_dropped": expr(
                f"{flag_seq_col} IS NOT NULL AND NOT {_FLAG} <=> '0'"
                if flag_seq_col
                else "false"
            ),
            "_indexed": sets_field | (col("_op") == "insert"),
            "_existed": write_seq <= watermark,
        }
        columns = (
            {flag_seq_col: when(write_seq <= watermark, col(flag_seq_col))}
            if flag_seq_col
            else {}
        )
        for name, condition in milestones.items():
            columns[name] = columns[self._stamps[name]] = when(condition, write_seq)
        return (
            events.where(isnotnull(self.index.id_column))
            .withColumns(columns)
            .drop("seq", "logged_at", "_op")
        )

    def _snapshot(self, generation: _Generation) -> Table:
        return Table(self._spark, f"{self._path}/snapshots/{generation.number}")

    def _generations(self) -> dict[str, _Generation]:
        return {
            role: _Generation(**fields)
            for role, fields in self._progress.last().items()
        }

    def _record(self, **generations: _Generation) -> None:
        if generations != self._generations():
            self._progress.add(
                **{role: asdict(generation) for role, generation in generations.items()}
            )


class RebuildingStore(Consumer):
    """Maintains indexes from a single `union_with_requests` stream. Requests for unknown indexes are skipped.

    `sources` maps each index to a function that reads its entity's table. `options` are passed to `RebuildableIndex`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sources: Mapping[Index, Callable[[], DataFrame]],
        **options: object,
    ) -> None:
        super().__init__(path)
        self.indexes = {
            index.name: RebuildableIndex(
                spark, f"{path}/indexes/{index.name}", index, source, **options
            )
            for index, source in sources.items()
        }

    def collection(self, name: str) -> Collection:
        """Return an index's current documents, even while it is being rebuilt."""
        if name not in self.indexes:
            raise UnknownIndexError(f"unknown index {name}")
        return Collection(
            self.indexes[name].index, self.indexes[name].documents()
        ).by_index_name()

    def seed(self) -> None:
        """Run the initial build of every index that is not yet searchable. Later calls are no-ops."""
        for index in self.indexes.values():
            while not index.is_searchable():
                index.step()

    def finish_rebuilds(self) -> None:
        """Run all remaining rebuild steps without waiting for more batches. The stream must be stopped."""
        for index in self.indexes.values():
            while index.step():
                pass

    def write_batch(self, batch: DataFrame, label: str) -> None:
        with cached(batch):
            for index in self.indexes.values():
                index.apply(batch, label)
        for index in self.indexes.values():
            index.step()

    def catch_up(self, stream: DataFrame) -> None:
        super().catch_up(stream)
        self.finish_rebuilds()


def _request_watermark(requested_at: str, min_seq: int = INITIAL_SEQ) -> Column:
    """Aggregate the highest `seq` logged before `requested_at`, a timestamp string that is empty if there is no request."""
    is_before_request = col("logged_at") < requested_at if requested_at else lit(False)
    return greatest(F.max(when(is_before_request, col("seq"))), lit(min_seq))
