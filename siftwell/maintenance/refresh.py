"""Refresh the denormalized fields of a joined index when the referenced rows change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from siftwell.operators import patches
from siftwell.operators.documents import documents
from siftwell.operators.joins import skew_safe_join
from siftwell.schema import Index
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.scratch import materialize


def get_changed_rows(
    index: Index, source_df: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the ID and updated fields of each row affected by the change events. Deleted rows have all-null fields."""
    id_column = index.id_column
    events = materialize(
        patches.accepted_patches(patches.read_events(changes, index, strict=False))
    )
    affected_docs = documents(index, source_df).join(
        events.select(id_column).distinct(), id_column, "left_semi"
    )
    merged = patches.merge_patches(
        patches.initial_patches(affected_docs, index), events, index
    )
    return materialize(
        merged.select(
            id_column,
            *(field.column for field in index.fields if field.column != id_column),
        )
    )


def refresh_denormalized_fields(
    table: KeyedTable, changed_rows: DataFrame, on: str
) -> DataFrame:
    """Upsert only the documents whose denormalized fields differ from `changed_rows`.

    `on` is the join key between documents and the rows they reference. Returns the updated documents, each with a
    `before` struct holding its previous values.
    """
    denormalized_columns = [name for name in changed_rows.columns if name != on]
    current = table.read().withColumn("before", struct(*denormalized_columns))
    new_values = changed_rows.select(on, struct(*denormalized_columns).alias("_after"))
    stale = skew_safe_join(current, new_values, [on], table.key).where(
        "NOT before <=> _after"
    )
    updated = materialize(
        stale.drop(*denormalized_columns)
        .select("*", "_after.*")
        .select(*current.columns)
    )
    table.upsert(updated.drop("before"))
    return updated
