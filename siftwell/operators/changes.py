"""Decode, route and compact change data capture (CDC) events.

Each event has `seq` (its position in commit order), `entity`, `entity_id`, `op` and `payload` (a JSON object of the new
column values as strings). Events may arrive late or be duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_entries,
    map_keys,
    sort_array,
    try_element_at,
    when,
)

from siftwell.functions import decoding
from siftwell.functions.parsing import parse_object
from siftwell.operators.evaluation import evaluate_once
from siftwell.operators.joins import join_small_side
from siftwell.operators.net_writes import compact_writes
from siftwell.schema import Index

PAYLOAD_MAP = "_values"


def with_payload_map(changes: DataFrame) -> DataFrame:
    """Add the parsed payload as a map column, which is null if the payload is not a JSON object."""
    return evaluate_once(changes, **{PAYLOAD_MAP: parse_object("payload")})


def is_delete() -> Column:
    """Check whether the event is a delete."""
    return expr("op = 'delete'")


def payload_has_column(name: str) -> Column:
    """Check whether the payload sets the given column, even if to null."""
    return map_contains_key(PAYLOAD_MAP, name)


def get_payload_value(name: str) -> Column:
    """Return the payload's raw string value for the given column."""
    return try_element_at(PAYLOAD_MAP, lit(name))


def is_soft_delete(flag_column: str) -> Column:
    """Check whether the payload sets the soft-delete column to anything other than 0."""
    return payload_has_column(flag_column) & ~get_payload_value(flag_column).eqNullSafe(
        "0"
    )


def decode_changes(changes: DataFrame, index: Index) -> DataFrame:
    """Deduplicate the inserts and updates for the index's entity and decode them into one typed column per field.

    `changed` lists the columns set by the event, which distinguishes an explicit null from an unchanged field.
    `unparsed` lists the fields that are null because their value failed to parse.
    """
    events = changes.where((col("entity") == index.name) & ~is_delete()).select(
        "seq", "entity_id", "payload"
    )
    field_exprs = {
        field.column: decoding.from_text(field, get_payload_value(field.name))
        for field in index.fields
    }
    decoded = (
        with_payload_map(events.distinct())
        .where(isnotnull(PAYLOAD_MAP))
        .withColumns(field_exprs)
    )
    parse_errors = {
        f.name: decoding.parse_error(f, get_payload_value(f.name), col(f.column))
        for f in index.fields
    }
    unparsed = [
        when(error.isNotNull(), name)
        for name, error in sorted(parse_errors.items())
        if error is not None
    ]
    return decoded.select(
        "seq",
        col("entity_id").alias(index.id_column),
        sort_array(map_keys(PAYLOAD_MAP)).alias("changed"),
        *(
            decoding.clean_value(f, col(f.column)).alias(f.column)
            for f in index.fields
            if f.column != index.id_column
        ),
        array_compact(array(*unparsed).cast("array<string>")).alias("unparsed"),
    )


def route_changes(
    changes: DataFrame, definitions: DataFrame, flag_column: str = "soft_delete"
) -> DataFrame:
    """Add a `route` column that classifies each event by its effect on the index named after its entity.

    The route is `no_index`, `delete`, `rejected` (malformed payload), `soft_remove` (a soft delete on an index without
    the soft-delete column), `write`, or `skip` (an update that changes no indexed columns).
    """
    indexed_fields = definitions.selectExpr(
        "index_name AS entity", "field_defs.name AS _indexed"
    )
    joined = with_payload_map(
        join_small_side(changes, indexed_fields, ["entity"], ["seq"], "left")
    )
    route = (
        when(isnull("_indexed"), "no_index")
        .when(is_delete(), "delete")
        .when(isnull(PAYLOAD_MAP), "rejected")
        .when(
            is_soft_delete(flag_column) & ~array_contains("_indexed", flag_column),
            "soft_remove",
        )
        .when(
            expr("op = 'insert'") | arrays_overlap(map_keys(PAYLOAD_MAP), "_indexed"),
            "write",
        )
        .otherwise("skip")
    )
    return joined.select(*changes.columns, route.alias("route"))


def compact_changes(changes: DataFrame) -> DataFrame:
    """Compact events into one net change per row across all entities, dropping writes with malformed payloads.

    `net_op` is `delete` if the last event is a delete, `replace` if the row was deleted and recreated, or else `patch`.
    """
    valid_events = with_payload_map(changes).where(is_delete() | isnotnull(PAYLOAD_MAP))
    compacted = compact_writes(
        valid_events,
        ["entity_id", "entity"],
        "seq",
        is_delete(),
        map_entries(PAYLOAD_MAP),
    )
    return compacted.selectExpr(
        "entity",
        "entity_id",
        "IF(last_delete IS NULL, 'patch', IF(last_delete = last_write, 'delete', 'replace')) AS net_op",
        "writes AS events",
        "last_write AS last_seq",
        "fields.name AS field_names",
        "fields.value AS field_values",
    )
