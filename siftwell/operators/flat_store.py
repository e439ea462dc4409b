"""Operations on a store of flat documents (`doc_key`, `pairs`), where each index owns the keys under its prefix."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    struct,
    when,
)

from siftwell.functions import flat
from siftwell.functions.flat import PAIRS
from siftwell.functions.keys import document_key
from siftwell.functions.parsing import NULL_NUMBER, parse_number
from siftwell.operators.collection import Collection
from siftwell.operators.digests import filter_by_key_hashes, find_differing_keys
from siftwell.operators.documents import documents, filter_indexable_rows
from siftwell.operators.net_writes import compact_writes
from siftwell.plans.scope import presence_column
from siftwell.schema import DOC_KEY, Field, Index, Kind
from siftwell.sources.sizes import fits_broadcast

SOURCE_ID = "source_id"

_PUSHED_PAIRS_TYPE = "array<struct<name:string,value:string,push_id:bigint>>"


def filter_by_key_prefix(store: DataFrame, prefix: str) -> DataFrame:
    """Return the documents whose key starts with the literal prefix."""
    return store.where(col(DOC_KEY).startswith(prefix))


def encode_columns(index: Index, rows: DataFrame, escaped: bool = False) -> DataFrame:
    """Encode rows as documents with `doc_key` and one flat string column per field."""
    encoded_cols = [
        flat.to_flat(field, col(field.column), escaped).alias(field.name)
        for field in index.fields
    ]
    return documents(index, rows).select(DOC_KEY, *encoded_cols)


def encode_pairs(index: Index, rows: DataFrame, escaped: bool = False) -> DataFrame:
    """Encode rows as documents with `doc_key`, `pairs` and `source_id` (the source row's ID)."""
    pairs = [
        struct(
            lit(field.name).alias("name"),
            flat.to_flat(field, col(field.column), escaped).alias("value"),
        )
        for field in index.fields
    ]
    return documents(index, rows).select(
        DOC_KEY, array(*pairs).alias(PAIRS), col(index.id_column).alias(SOURCE_ID)
    )


def decode_collection(
    index: Index, store: DataFrame, escaped: bool = False, keep: Sequence[str] = ()
) -> Collection:
    """Decode the index's flat documents into a typed collection for searching by index name.

    Extra columns named in `keep` are passed through. Documents are identified by key, and soft-deleted ones stay
    visible. A missing field or unparseable number is returned as null but, unlike a stored null, matches no filter
    and sorts lowest.
    """
    raw_fields = _extract_field_texts(index, store, *keep)
    columns = list(keep)
    for field in index.fields:
        text = col(field.name)
        parsed = (
            flat.parse_stored_number(field, text)
            if field.kind is Kind.NUMERIC
            else text
        )
        value = flat.from_flat(field, text, escaped)
        columns += [
            value.alias(field.column),
            parsed.isNotNull().alias(presence_column(field)),
        ]
    return Collection(
        replace(index, id_column=DOC_KEY),
        raw_fields.select(DOC_KEY, *columns),
        hide_deleted=False,
    )


def delete_documents(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the store without the documents whose `doc_key` appears in `keys`."""
    return store.join(keys.select(DOC_KEY).distinct(), DOC_KEY, "left_anti")


def purge_stale(store: DataFrame, index: Index, rows: DataFrame) -> DataFrame:
    """Remove documents under the index's prefix that have no matching indexable row.

    Only the documents under the prefix take part in the join.
    """
    has_prefix = col(DOC_KEY).startswith(index.key_prefix)
    keys = filter_indexable_rows(index, rows).select(document_key(index))
    return store.where(~has_prefix).unionByName(
        store.where(has_prefix).join(keys, DOC_KEY, "left_semi")
    )


def merge_pushes(store: DataFrame, pushes: DataFrame) -> DataFrame:
    """Apply pushes (`push_id`, `doc_key`, `op`, `pairs`) in `push_id` order.

    A delete removes the document; any other push upserts its pairs and preserves the document's other fields. In the
    result, every pair has the `push_id` that set it, or null. An older push never overwrites a pair, so replaying the
    same pushes is idempotent.
    """
    if "push_id" not in store.schema[PAIRS].dataType.elementType.names:
        store = store.withColumn(
            PAIRS, arrays_zip(f"{PAIRS}.name", f"{PAIRS}.value", array())
        )
    store = store.select(DOC_KEY, col(PAIRS).cast(_PUSHED_PAIRS_TYPE))
    keys = pushes.select(DOC_KEY).distinct()
    if not fits_broadcast(keys):
        return _merged(store, pushes)
    # For a small batch, broadcast the keys so that unaffected documents are not shuffled.
    affected, unaffected = (
        store.join(broadcast(keys), DOC_KEY, how) for how in ("left_semi", "left_anti")
    )
    return unaffected.unionByName(_merged(affected, pushes))


def _merged(store: DataFrame, pushes: DataFrame) -> DataFrame:
    changes = compact_writes(
        pushes, [DOC_KEY], "push_id", expr("op = 'delete'"), col(PAIRS)
    )
    joined = store.withColumnRenamed(PAIRS, "_old").join(
        changes.select(
            DOC_KEY, "last_delete", col("fields").cast(_PUSHED_PAIRS_TYPE).alias("_new")
        ),
        DOC_KEY,
        "full",
    )
    retained = """IF(_new IS NULL, _old, filter(coalesce(_old, array()), old ->
        (last_delete IS NULL OR old.push_id > last_delete)
        AND NOT exists(_new, new -> new.name = old.name AND (old.push_id IS NULL OR new.push_id >= old.push_id))))"""
    merged = "concat(_kept, filter(coalesce(_new, array()), new -> NOT array_contains(_kept.name, new.name)))"
    is_live = "(_old IS NOT NULL AND last_delete IS NULL) OR size(_new) > 0 OR array_max(_old.push_id) > last_delete"
    return (
        joined.where(is_live)
        .withColumn("_kept", expr(retained))
        .select(DOC_KEY, expr(merged).alias(PAIRS))
    )


def compute_coverage(index: Index, rows: DataFrame, store: DataFrame) -> DataFrame:
    """Return one row with the `expected` document count, the count `present` in the store, and the ratio as `share`."""
    keys = filter_by_key_prefix(store, index.key_prefix).select(
        DOC_KEY, lit(True).alias("_present")
    )
    joined = (
        filter_indexable_rows(index, rows)
        .select(document_key(index))
        .join(keys, DOC_KEY, "left")
    )
    counts = joined.selectExpr("count(*) AS expected", "count(_present) AS present")
    return counts.selectExpr("*", "coalesce(try_divide(present, expected), 1) AS share")


def drift(index: Index, rows: DataFrame, store: DataFrame) -> DataFrame:
    """Return the keys for which the store is out of sync with the source rows.

    `state` is `missing`, `extra` or `changed`, and `changed_fields` lists the fields of a changed document that differ.
    """
    expected = documents(index, rows).select(
        DOC_KEY, struct(*(f.column for f in index.fields)).alias("_row")
    )
    stored = _extract_field_texts(index, store).select(
        DOC_KEY, struct(*(f.name for f in index.fields)).alias("_stored")
    )
    mismatches = [
        when(
            ~_matches_encoded_value(
                field, col("_row")[field.column], col("_stored")[field.name]
            ),
            field.name,
        )
        for field in sorted(index.fields, key=lambda field: field.name)
    ]
    state = expr(
        "CASE WHEN _stored IS NULL THEN 'missing' WHEN _row IS NULL THEN 'extra' ELSE 'changed' END"
    )
    changed_fields = when(
        state == "changed", array_compact(array(*mismatches))
    ).otherwise(array())
    compared = expected.join(stored, DOC_KEY, "full").select(
        DOC_KEY, state.alias("state"), changed_fields.alias("changed_fields")
    )
    return compared.where("state != 'changed' OR size(changed_fields) > 0")


def drift_by_digests(index: Index, rows: DataFrame, store: DataFrame) -> DataFrame:
    """Compute `drift` for a store that is mostly in sync. Scans both inputs twice but joins only differing keys."""
    expected, stored = [], []
    for field in index.fields:
        value = col(field.column)
        text = col(field.name)
        is_numeric = field.kind is Kind.NUMERIC
        expected.append(
            coalesce(value, lit(NULL_NUMBER))
            if is_numeric
            else flat.to_flat(field, value)
        )
        stored.append(flat.parse_stored_number(field, text) if is_numeric else text)
    sides = (
        documents(index, rows).select(DOC_KEY, *expected),
        _extract_field_texts(index, store).select(DOC_KEY, *stored),
    )
    candidates = find_differing_keys(
        *(side.toDF(DOC_KEY, *(f.name for f in index.fields)) for side in sides),
        DOC_KEY,
    )
    keyed_rows = rows.withColumn(DOC_KEY, document_key(index))
    return drift(
        index,
        *(
            filter_by_key_hashes(side, candidates, DOC_KEY)
            for side in (keyed_rows, store)
        ),
    )


def _extract_field_texts(index: Index, store: DataFrame, *keep: str) -> DataFrame:
    text_cols = [
        flat.get_field_value(field.name).alias(field.name) for field in index.fields
    ]
    return filter_by_key_prefix(store, index.key_prefix).select(
        DOC_KEY, *keep, *text_cols
    )


def _matches_encoded_value(field: Field, value: Column, text: Column) -> Column:
    """Check whether `text` encodes `value`. Numbers are compared numerically because their formatting can vary."""
    if field.kind is not Kind.NUMERIC:
        return text.eqNullSafe(flat.to_flat(field, value))
    number = coalesce(value, lit(NULL_NUMBER))
    return coalesce(
        flat.parse_stored_number(field, text) == number,
        parse_number(text) == number,
        lit(False),
    )
