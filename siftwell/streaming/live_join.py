"""Incrementally maintain an index that joins several tables, from a single stream of changes to any of them.

The streaming state provides the before and after image of every changed row. For a child row, these adjust the sums of
its old and new parent. For a main row, they update a foreign key lookup table, which identifies the documents affected
when a referenced row changes. Only the affected documents are rejoined, and the index itself is never read.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    substring_index,
    transform_keys,
    zeroifnull,
)
from pyspark.sql.types import StructType

from siftwell.operators import patches
from siftwell.operators.changes import PAYLOAD_MAP, with_payload_map
from siftwell.operators.documents import documents
from siftwell.operators.evaluation import evaluate_once
from siftwell.operators.joins import skew_safe_join
from siftwell.schema import Index
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.scratch import temporary_tables
from siftwell.sources.table import Table
from siftwell.streaming.keyed_state import StatefulConsumer

_SEED = "seed"
_KEY = "_key"


@dataclass(frozen=True)
class ReferencedEntity:
    """An `entity` whose fields are denormalized into the documents that reference it through the foreign key `column`."""

    entity: Index
    column: str


@dataclass(frozen=True)
class ChildEntity:
    """An `entity` whose rows reference a parent document through the foreign key `column` and contribute to its `sums`.

    Each sum is a SQL expression for one child's contribution, which must be an integer so that retracting it is exact.
    """

    entity: Index
    column: str
    sums: Mapping[str, str]


class LiveJoinedIndex(StatefulConsumer):
    """Maintains the documents of `index` by joining the `main` entity with its referenced entities and child sums.

    An entity's fields are the columns to track, and no two may share a name unless one belongs to a child entity. Events
    are applied as they would be to the entity's table, where a soft delete is an ordinary column update. After every
    batch, the documents match a full rebuild: a missing referenced row yields nulls, and a row without children has
    sums of 0.
    """

    needs_before = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        index: Index,
        main: Index,
        referred: Sequence[ReferencedEntity] = (),
        children: Sequence[ChildEntity] = (),
    ) -> None:
        super().__init__(spark, path, KeyedTable(spark, f"{path}/rows", [_KEY]))
        self.index = index
        self._main, self._id = main, main.id_column
        self._entities = {
            entity.name: entity
            for entity in (
                main,
                *(relation.entity for relation in (*referred, *children)),
            )
        }
        # All entities share one state store, with keys and columns prefixed by entity name.
        fields = [
            replace(
                field,
                name=f"{name}:{field.name}",
                column=_prefixed_column_name(entity, field.column),
            )
            for name, entity in self._entities.items()
            for field in entity.fields
        ]
        self._all_rows = Index("rows", _KEY, fields)

        self._referrers = [
            (
                relation,
                KeyedTable(spark, f"{path}/referrers/{i}", [self._id, relation.column]),
            )
            for i, relation in enumerate(referred)
        ]
        self._sums = [
            (relation, KeyedTable(spark, f"{path}/sums/{i}", [self._id]))
            for i, relation in enumerate(children)
        ]
        self._stale = Table(spark, f"{path}/stale")
        self._documents = KeyedTable(spark, f"{path}/index", [self._id])

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Build all tables from each entity's initial snapshot, which precedes all events. Later calls are no-ops."""
        prefixed_dfs = [
            tables[name].select(
                _key(entity, entity.id_column),
                *(
                    col(field.column).alias(_prefixed_column_name(entity, field.column))
                    for field in entity.fields
                ),
            )
            for name, entity in self._entities.items()
        ]
        combined = functools.reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), prefixed_dfs
        )
        self._table.replace(
            patches.initial_patches(
                documents(self._all_rows, combined), self._all_rows
            ),
            _SEED,
        )

        stored = self._table.written(_SEED)
        main_rows = self._rows(self._main, stored)
        for relation, fk_table in self._referrers:
            fk_table.replace(self._references(relation, stored), _SEED)
        for relation, sums_table in self._sums:
            sums_table.replace(self._added_up(self._shares(relation, stored)), _SEED)
        referenced_dfs = [
            self._rows(relation.entity, stored) for relation, _ in self._referrers
        ]
        self._documents.replace(
            self._joined(
                main_rows,
                referenced_dfs,
                [sums_table.written(_SEED) for _, sums_table in self._sums],
            ),
            _SEED,
        )

    def documents(self) -> DataFrame:
        """Return the current documents."""
        return self._documents.read()

    def prepare(self, events: DataFrame) -> DataFrame:
        parsed = with_payload_map(events.where(col("entity").isin(*self._entities)))
        prefixed_payload = transform_keys(
            PAYLOAD_MAP, lambda name, _: concat("entity", lit(":"), name)
        )
        keyed = evaluate_once(
            parsed,
            **{PAYLOAD_MAP: prefixed_payload},
            entity_id=expr("entity || ':' || entity_id"),
        )
        return patches.decode_events(keyed, self._all_rows, strict=False).where(
            patches.is_accepted()
        )

    def revise(self, stored: DataFrame, prepared: DataFrame) -> DataFrame:
        return patches.compute_patch_revisions(
            stored, prepared, self._all_rows, with_before=True
        )

    def _row_schema(self, prepared: DataFrame) -> StructType:
        return patches.accepted_patches(prepared).schema

    def _write_revised(self, updates: DataFrame, label: str) -> None:
        before_images = patches.previous_patches(updates, self._all_rows)
        stale_id_dfs = [_select_entity_ids(self._main, updates)]
        with temporary_tables(self._spark) as write_temp:
            for relation, fk_table in self._referrers:
                fk_table.upsert(
                    self._references(relation, updates),
                    label,
                    cleared=self._references(relation, before_images),
                )
                stale_id_dfs.append(
                    fk_table.rows_of(
                        _select_entity_ids(relation.entity, updates).toDF(
                            relation.column
                        )
                    ).select(self._id)
                )
            for relation, sums_table in self._sums:
                deltas = self._added_up(
                    self._shares(relation, updates).union(
                        self._shares(relation, before_images, sign=-1)
                    )
                )
                deltas = write_temp(
                    deltas.where(
                        " OR ".join(f"`{name}` != 0" for name in relation.sums)
                    )
                )
                sums_table.upsert(
                    self._added_up(
                        deltas.unionByName(sums_table.rows_of(deltas))
                        if sums_table.exists()
                        else deltas
                    ),
                    label,
                )
                stale_id_dfs.append(deltas.select(self._id))
            # Write everything that depends on the before images first, because the upsert replaces them.
            stale_ids = self._stale.replace(
                functools.reduce(DataFrame.union, stale_id_dfs).distinct(), label
            ).written(label)
            self._table.upsert(
                patches.accepted_patches(updates).drop(patches.BEFORE_IMAGE), label
            )

            main_rows = write_temp(self._look_up(self._main, stale_ids))
            foreign_keys = [
                (
                    relation.entity,
                    write_temp(main_rows.select(relation.column).dropna().distinct()),
                )
                for relation, _ in self._referrers
            ]
            referenced_dfs = [
                self._look_up(entity, referenced_ids)
                for entity, referenced_ids in foreign_keys
            ]
            updated_documents = self._joined(
                main_rows,
                referenced_dfs,
                [sums_table.rows_of(stale_ids) for _, sums_table in self._sums],
            )
            self._documents.upsert(updated_documents, label, cleared=stale_ids)

    def _joined(
        self,
        main_rows: DataFrame,
        referenced_dfs: Sequence[DataFrame],
        child_sums: Sequence[DataFrame],
    ) -> DataFrame:
        for (relation, _), rows in zip(self._referrers, referenced_dfs):
            lookup = rows.withColumnRenamed(relation.entity.id_column, relation.column)
            main_rows = skew_safe_join(
                main_rows, lookup, [relation.column], [self._id], "left"
            )
        for (relation, _), rows in zip(self._sums, child_sums):
            sum_columns = {
                name: zeroifnull(name).cast("bigint") for name in relation.sums
            }
            main_rows = main_rows.join(rows, self._id, "left").withColumns(sum_columns)
        return documents(self.index, main_rows)

    def _rows(self, entity: Index, merged_patches: DataFrame) -> DataFrame:
        """Extract one entity's rows from the merged patches of all entities."""
        entity_rows = patches.patches_to_documents(
            merged_patches, self._all_rows
        ).where(_belongs_to_entity(entity))
        fields = [
            col(_prefixed_column_name(entity, field.column)).alias(field.column)
            for field in entity.fields
        ]
        return entity_rows.select(_id(entity), *fields)

    def _look_up(self, entity: Index, ids: DataFrame) -> DataFrame:
        return self._rows(
            entity, self._table.rows_of(ids.select(_key(entity, *ids.columns)))
        )

    def _references(
        self, relation: ReferencedEntity, merged_patches: DataFrame
    ) -> DataFrame:
        return (
            self._rows(self._main, merged_patches)
            .select(self._id, relation.column)
            .dropna()
        )

    def _shares(
        self, relation: ChildEntity, merged_patches: DataFrame, sign: int = 1
    ) -> DataFrame:
        contribution_exprs = [
            f"{sign} * CAST(nvl({sql}, 0) AS decimal(20)) AS `{name}`"
            for name, sql in relation.sums.items()
        ]
        return (
            self._rows(relation.entity, merged_patches)
            .selectExpr(f"`{relation.column}` AS `{self._id}`", *contribution_exprs)
            .dropna()
        )

    def _added_up(self, contributions: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum(name).cast("decimal(38)").alias(name)
            for name in contributions.drop(self._id).columns
        ]
        return contributions.groupBy(self._id).agg(*agg_exprs)


def _prefixed_column_name(entity: Index, column: str) -> str:
    return f"{entity.name}__{column}"


def _key(entity: Index, id_column: str) -> Column:
    return concat(lit(f"{entity.name}:"), col(id_column).cast("string")).alias(_KEY)


def _belongs_to_entity(entity: Index) -> Column:
    return col(_KEY).startswith(f"{entity.name}:")


def _id(entity: Index) -> Column:
    return substring_index(_KEY, ":", -1).cast("bigint").alias(entity.id_column)


def _select_entity_ids(entity: Index, merged_patches: DataFrame) -> DataFrame:
    return merged_patches.where(_belongs_to_entity(entity)).select(_id(entity))
