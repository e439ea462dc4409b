"""Idempotent, order-independent column-level updates to documents.

A patch holds, for one document, the `seq` of its latest write, the `seq` of its latest delete, and each field's
value with the `seq` that set it. Initial documents and individual events are both represented as patches, and
merging keeps the highest `seq` of each kind. The merge is commutative, associative and idempotent, so late events
cannot overwrite newer ones, duplicate events have no effect, and Spark can partially aggregate the events of a hot
document before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from siftwell.functions import decoding
from siftwell.functions.logic import any_of
from siftwell.operators.changes import (
    PAYLOAD_MAP,
    is_delete,
    payload_has_column,
    is_soft_delete,
    get_payload_value,
    with_payload_map,
)
from siftwell.operators.evaluation import evaluate_once
from siftwell.schema import Field, Index

REASON = "reason"
BEFORE_IMAGE = "_before"
# Sentinel `seq` for data from the initial snapshot.
INITIAL_SEQ = -(2**63)

_INITIAL_SEQ_SQL = f"{INITIAL_SEQ}L"


def fields_by_seq_column(index: Index) -> dict[str, Field]:
    """Return the updatable fields, keyed by the name of each field's `seq` column."""
    return {
        f"_seq_{i}": field
        for i, field in enumerate(index.fields)
        if field.column != index.id_column
    }


def initial_patches(documents: DataFrame, index: Index) -> DataFrame:
    """Convert typed documents to baseline patches that any event overrides."""
    columns = [
        f"`{index.id_column}`",
        f"{_INITIAL_SEQ_SQL} AS _written",
        "CAST(NULL AS BIGINT) AS _removed",
    ]
    for seq_col, field in fields_by_seq_column(index).items():
        columns += [f"`{field.column}`", f"{_INITIAL_SEQ_SQL} AS {seq_col}"]
    return documents.selectExpr(*columns)


def read_events(changes: DataFrame, index: Index, strict: bool) -> DataFrame:
    """Decode the change events that affect the index. Split the result with `accepted_patches` and `rejected_events`.

    A delete removes the document, as does a soft delete that the index cannot flag. Any other event upserts the fields
    in its payload, and an insert creates the document even without fields. Events with malformed payloads are rejected.
    If `strict` is set, so are events with invalid values; otherwise unparseable values become null. Supports streaming.
    """
    return decode_events(
        with_payload_map(changes.where(col("entity") == index.name)), index, strict
    )


def decode_events(parsed: DataFrame, index: Index, strict: bool) -> DataFrame:
    """Decode events already filtered to this index and parsed by `with_payload_map`. See `read_events`."""
    fields = fields_by_seq_column(index)
    values = {
        f"_value{seq_col}": decoding.from_text(field, get_payload_value(field.name))
        for seq_col, field in fields.items()
    }
    events = parsed.withColumns(values)

    is_removal = is_delete()
    if index.drops_soft_deleted:
        is_removal |= coalesce(is_soft_delete(index.soft_delete), lit(False))
    reasons = [when(isnull(PAYLOAD_MAP), "bad_payload")]
    for seq_col, field in fields.items() if strict else ():
        error = decoding.validation_error(
            field, col(f"_value{seq_col}"), get_payload_value(field.name)
        )
        if error is not None:
            reasons.append(concat(error, lit(f" in {field.name}")))
    field_seqs = {
        seq_col: when(payload_has_column(field.name), col("seq"))
        for seq_col, field in fields.items()
    }
    validated = evaluate_once(
        events,
        _removes=is_removal,
        **{REASON: when(~is_removal, coalesce(*reasons))},
        **field_seqs,
    )

    is_relevant = expr(f"_removes OR {REASON} IS NOT NULL OR op = 'insert'") | any_of(
        map(isnotnull, fields)
    )
    columns = [
        expr("IF(_removes, NULL, seq) AS _written"),
        expr("IF(_removes, seq, NULL) AS _removed"),
    ]
    for seq_col, field in fields.items():
        columns += [
            decoding.clean_value(field, col(f"_value{seq_col}")).alias(field.column),
            col(seq_col),
        ]
    audit_cols = [
        "seq",
        "op",
        expr(f"IF({REASON} IS NULL, NULL, payload) AS payload"),
        REASON,
    ]
    return validated.where(is_relevant).select(
        col("entity_id").alias(index.id_column),
        struct(*audit_cols).alias("_event"),
        *columns,
    )


def is_accepted() -> Column:
    """Return a predicate for the rows from `read_events` that passed validation."""
    return isnull(f"_event.{REASON}")


def accepted_patches(events: DataFrame) -> DataFrame:
    """Return the valid events from `read_events` as patches."""
    return events.where(is_accepted()).drop("_event")


def rejected_events(events: DataFrame, index: Index) -> DataFrame:
    """Return the id, `seq`, `op`, `payload` and `reason` of each event rejected by `read_events`."""
    return events.where(~is_accepted()).select(index.id_column, "_event.*")


def combine_patches(
    patches: DataFrame, index: Index, extra_keys: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Merge patches by document id and `extra_keys`, adding the SQL aggregates in `extra_aggs`. Supports streaming.

    A deleted document keeps a tombstone (a patch without values) so that older events cannot recreate it.
    """
    aggs = ["max(_written) AS _written", "max(_removed) AS _removed"]
    columns = [f"`{index.id_column}`", "_written", "_removed"]
    for seq_col, field in fields_by_seq_column(index).items():
        name, effective_seq = f"`{field.column}`", f"greatest({seq_col}, _removed)"
        aggs += [
            f"max_by(IF({seq_col} <= _removed, NULL, {name}), {effective_seq}) AS {name}",
            f"max({seq_col}) AS {seq_col}",
        ]
        columns += [name, f"IF({seq_col} <= _removed, NULL, {seq_col}) AS {seq_col}"]
    aggs += [f"{sql} AS {name}" for name, sql in extra_aggs.items()]
    return (
        patches.groupBy(index.id_column, *extra_keys)
        .agg(*map(expr, aggs))
        .selectExpr(*columns, *extra_aggs)
    )


def merge_patches(stored: DataFrame, updates: DataFrame, index: Index) -> DataFrame:
    """Merge `updates` with the stored patches, returning one patch per document in `updates`."""
    patches = stored.selectExpr("*", "false AS _touched").unionByName(
        updates.selectExpr("*", "true AS _touched")
    )
    return (
        combine_patches(patches, index, _touched="bool_or(_touched)")
        .where("_touched")
        .drop("_touched")
    )


def compute_patch_revisions(
    stored: DataFrame, events: DataFrame, index: Index, with_before: bool = False
) -> DataFrame:
    """Return the merged patches that differ from their latest stored version, plus deduplicated rejected events.

    `events` comes from `read_events`, and the result can be split the same way. If `with_before` is set, the
    `BEFORE_IMAGE` column holds the stored version for use by `previous_patches`. Supports streaming.
    """
    fields = fields_by_seq_column(index)
    # Merging never lowers a `seq` except through a later delete, so the latest version sorts highest on these columns.
    version_cols = ["_removed", "_written", *fields]
    value_cols = [field.column for field in fields.values() if with_before]
    existing = stored.withColumn(BEFORE_IMAGE, struct(*version_cols, *value_cols))
    updates = events.withColumn("_event", when(~is_accepted(), col("_event")))
    combined = existing.unionByName(
        updates.withColumn("_rejected", col("_event.seq")), allowMissingColumns=True
    )
    merged = combine_patches(
        combined,
        index,
        ["_rejected"],
        **{BEFORE_IMAGE: f"max({BEFORE_IMAGE})", "_event": "max(_event)"},
    )
    revisions = merged.where(
        " OR ".join(f"NOT {name} <=> {BEFORE_IMAGE}.{name}" for name in version_cols)
    )
    return revisions if with_before else revisions.drop(BEFORE_IMAGE)


def previous_patches(revisions: DataFrame, index: Index) -> DataFrame:
    """Extract the before images from the output of `compute_patch_revisions`."""
    return revisions.select(index.id_column, f"{BEFORE_IMAGE}.*")


def patches_to_documents(merged: DataFrame, index: Index) -> DataFrame:
    """Convert merged patches to live documents, adding `last_seq`, the `seq` of the latest event that set a field."""
    fields = fields_by_seq_column(index)
    return merged.where(
        "_written IS NOT NULL AND (_removed IS NULL OR _written > _removed)"
    ).select(
        index.id_column,
        *(field.column for field in fields.values()),
        _last_event_seq(list(fields)).alias("last_seq"),
    )


def _last_event_seq(seq_cols: list[str]) -> Column:
    return expr(
        f"nullif(array_max(array({', '.join([_INITIAL_SEQ_SQL, *seq_cols])})), {_INITIAL_SEQ_SQL})"
    )
