"""A store of flat documents, kept up to date from a single change stream covering all entities."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    expr,
    lit,
    map_contains_key,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from siftwell.functions.flat import PAIRS, get_field_value, encode_payload_number
from siftwell.operators.catalog import get_definition
from siftwell.operators.changes import (
    PAYLOAD_MAP,
    is_delete,
    is_soft_delete,
    with_payload_map,
)
from siftwell.operators.digests import filter_by_key_hashes, find_differing_keys
from siftwell.operators.evaluation import evaluate_once
from siftwell.operators.field_index import FieldIndex
from siftwell.operators.flat_store import encode_pairs, filter_by_key_prefix
from siftwell.operators.joins import join_small_side
from siftwell.operators.patches import INITIAL_SEQ
from siftwell.schema import DOC_KEY
from siftwell.sources.journal import Journal
from siftwell.sources.keyed_table import KeyedTable
from siftwell.streaming.keyed_state import StatefulConsumer

# Watermark for a table snapshot that is newer than the store's seed documents but older than every event.
PRE_LOG_SEQ = INITIAL_SEQ + 1

_FIELDS_TYPE = "array<struct<name:string,value:string,written_by:bigint>>"
_ROW_SCHEMA = (
    f"{DOC_KEY} string, last_write bigint, last_delete bigint, fields {_FIELDS_TYPE}"
)
# The version increases with every change to a document.
_VERSION_SQL = "named_struct('deleted', last_delete, 'written', last_write, 'fields', sort_array(fields.written_by, false))"
_RETAINED_FIELDS_SQL = """filter(nvl(_stored.fields, array()),
    old -> NOT exists(_set, new -> new.name = old.name AND new.written_by > old.written_by))"""
_MERGED_FIELDS_SQL = """filter(concat(_kept, filter(_set, new -> NOT array_contains(_kept.name, new.name))),
    field -> last_delete IS NULL OR field.written_by > last_delete)"""

Encoders = Mapping[str, Callable[[Column], Column]]


class LiveStore(StatefulConsumer):
    """Applies each change event to the index named after its entity in the definitions table.

    A delete removes the document, as does a soft delete via `flag_col` if the index lacks that field. Any other event
    with a parseable payload sets the indexed fields it contains, plus `id` if it contains any or is an insert. Values
    are stored as received, except for numeric fields (see `encode_payload_number`) and fields listed in `encoders`.

    Each field records the `seq` that wrote it, so out-of-order and duplicate events do not affect the result. The
    streaming state stores a definition's fields by position, so changing the definitions requires a new `path`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        definitions: DataFrame,
        encoders: Encoders,
        flag_col: str = "soft_delete",
    ) -> None:
        super().__init__(spark, path, KeyedTable(spark, f"{path}/documents", [DOC_KEY]))
        self._rules = definitions.selectExpr(
            "index_name AS entity",
            "key_prefix",
            "field_defs.name AS _indexed",
            "filter(field_defs, field -> field.kind = 'numeric').name AS _numeric",
        )
        self._definitions = definitions
        self._rebuilds = Journal(spark, f"{path}/_rebuilds")
        self._encoders = encoders
        self._flag = flag_col

    def seed(self, initial_docs: DataFrame) -> None:
        """Write the flat documents that exist before any event. Later calls are no-ops."""
        fields_sql = f"transform({PAIRS}, pair -> struct(pair.name, pair.value, {INITIAL_SEQ}L AS written_by))"
        state_exprs = [
            f"{INITIAL_SEQ}L AS last_write",
            "bigint(NULL) AS last_delete",
            f"{fields_sql} AS fields",
        ]
        self._table.replace(initial_docs.selectExpr(DOC_KEY, *state_exprs), "seed")

    def documents(self) -> DataFrame:
        """Return the current documents as `doc_key` and `pairs`."""
        return _to_flat_documents(self._table.read()).dropna(subset=PAIRS)

    def rebuild(
        self,
        index: Index,
        source_df: DataFrame,
        watermark: int = PRE_LOG_SEQ,
        by_digests: bool = False,
    ) -> None:
        """Rebuild an index's documents from `source_df`, a snapshot taken right after the event with `seq` = `watermark`.

        Later events still apply, whether they arrive before or after the rebuild. Earlier ones are ignored from now on.
        Searches can continue during the rebuild, but stop the stream first: the store supports only a single writer.

        `by_digests` gives the same result but writes only the documents that differ, which helps if most are in sync.
        Rerunning with the same watermark only completes unfinished work. Raises ValueError for an earlier watermark,
        and UnknownIndexError for an index without a definition.
        """
        definition = get_definition(self._definitions, index.name)
        last_watermark = self._marks().get(index.name, INITIAL_SEQ)
        if watermark < last_watermark:
            raise ValueError(
                f"index {index.name} has been rebuilt from later rows, as of event {last_watermark}"
            )
        if watermark == last_watermark:
            return
        prefix = definition.key_prefix
        stored = _to_flat_documents(
            self._table.read(self._table.parts_under(prefix))
        ).dropna(subset=PAIRS)
        sides = [
            encode_pairs(replace(index, key_prefix=prefix), source_df),
            filter_by_key_prefix(stored, prefix),
        ]
        if by_digests:
            normalized = (
                side.select(DOC_KEY, sort_array(PAIRS).alias(PAIRS)) for side in sides
            )
            differing_keys = find_differing_keys(*normalized, DOC_KEY)
            sides = [
                filter_by_key_hashes(side, differing_keys, DOC_KEY) for side in sides
            ]
        field_names = [field.name for field in definition.field_defs]
        self._load(
            _build_replacement_events(*sides, field_names, watermark),
            f"rebuild-{index.name}-{watermark}",
        )
        self._rebuilds.add(index_name=index.name, mark=watermark)

    def revise(self, stored: DataFrame, prepared: DataFrame) -> DataFrame:
        existing = stored.selectExpr(
            "* EXCEPT (fields)", f"struct({_VERSION_SQL} AS version, fields) AS _stored"
        )
        positions = range(
            self._rules.selectExpr("greatest(max(size(_indexed)), 1)").first()[0]
        )
        latest_fields_sql = ", ".join(
            f"max_by(get(_set, {pos}), get(_set, {pos}).written_by)"
            for pos in positions
        )
        agg_exprs = [
            f"max({name}) AS {name}"
            for name in ("last_write", "last_delete", "_stored")
        ]
        merged = existing.unionByName(prepared, allowMissingColumns=True).groupBy(
            DOC_KEY
        )
        merged = merged.agg(
            *map(expr, agg_exprs), expr(f"array({latest_fields_sql}) AS _set")
        )
        return (
            merged.where(f"last_write > {INITIAL_SEQ}L")
            .transform(evaluate_once, _set=array_compact("_set"))
            .transform(evaluate_once, _kept=expr(_RETAINED_FIELDS_SQL))
            .transform(evaluate_once, fields=expr(_MERGED_FIELDS_SQL))
            .where(f"NOT {_VERSION_SQL} <=> _stored.version")
            .select(stored.columns)
        )

    def prepare(self, events: DataFrame) -> DataFrame:
        """Return the events that change a document. `_set` holds the updated fields, by position in the definition."""
        for index_name, watermark in self._marks().items():
            events = events.where(
                (col("entity") != index_name) | (col("seq") > watermark)
            )
        enriched = with_payload_map(
            join_small_side(events, self._rules, ["entity"], ["seq"])
        )
        is_removal = is_delete() | (
            is_soft_delete(self._flag) & ~array_contains("_indexed", self._flag)
        ).eqNullSafe(True)
        is_upsert = expr(
            f"op = 'insert' AND {PAYLOAD_MAP} IS NOT NULL OR arrays_overlap(map_keys({PAYLOAD_MAP}), _indexed)"
        )

        def build_field_update(name: Column) -> Column:
            encoded = when(
                map_contains_key(PAYLOAD_MAP, name),
                self._encode(name, try_element_at(PAYLOAD_MAP, name)),
            )
            value = when(name == "id", col("entity_id").cast("string")).otherwise(
                encoded
            )
            field = struct(
                name.alias("name"), value.alias("value"), col("seq").alias("written_by")
            )
            return when((name == "id") | map_contains_key(PAYLOAD_MAP, name), field)

        return enriched.where(is_removal | is_upsert).select(
            expr(f"key_prefix || entity_id AS {DOC_KEY}"),
            col("seq").alias("last_write"),
            when(is_removal, col("seq")).alias("last_delete"),
            when(~is_removal, transform("_indexed", build_field_update)).alias("_set"),
        )

    def _marks(self) -> dict[str, int]:
        return {
            rebuild["index_name"]: rebuild["mark"]
            for rebuild in self._rebuilds.records()
        }

    def _row_schema(self, prepared: DataFrame) -> str:
        return _ROW_SCHEMA

    def _write_revised(self, updates: DataFrame, label: str) -> None:
        self._table.upsert(updates, label)

    def _encode(self, name: Column, raw_value: Column) -> Column:
        encoded = when(
            array_contains("_numeric", name), encode_payload_number(raw_value)
        ).otherwise(raw_value)
        for field, encode in self._encoders.items():
            encoded = when(name == field, encode(raw_value)).otherwise(encoded)
        return encoded


class IndexedStore(LiveStore):
    """A `LiveStore` whose `fields` index serves numeric, tag and radius searches by index name, updated every batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        definitions: DataFrame,
        encoders: Encoders,
        flag_col: str = "soft_delete",
    ) -> None:
        super().__init__(spark, path, definitions, encoders, flag_col)
        self.fields = FieldIndex(spark, f"{path}/fields")

    def seed(self, initial_docs: DataFrame) -> None:
        """Write and index the flat documents that exist before any event. Must be called first, even if there are none."""
        super().seed(initial_docs)
        self.fields.build(self.documents(), self._definitions, label="seed")

    def _write_revised(self, updates: DataFrame, label: str) -> None:
        super()._write_revised(updates, label)
        # Read back the written rows, because a load retried after a failure here would find nothing left to update.
        self.fields.update(_to_flat_documents(self._table.written(label)), label)


def _build_replacement_events(
    rebuilt: DataFrame, stored: DataFrame, field_names: Sequence[str], watermark: int
) -> DataFrame:
    """Build prepared events at the watermark that overwrite each rebuilt document and delete all other stored ones."""
    seq = lit(watermark).cast("bigint")
    values = {name: get_field_value(name) for name in field_names}
    fields = [
        when(value.isNotNull(), struct(lit(name), value, seq))
        for name, value in values.items()
    ]
    upserts = rebuilt.select(DOC_KEY, seq, seq - 1, array(*fields).cast(_FIELDS_TYPE))
    deletes = stored.join(rebuilt, DOC_KEY, "left_anti").select(
        DOC_KEY, seq, seq, lit(None)
    )
    return upserts.union(deletes).toDF(DOC_KEY, "last_write", "last_delete", "_set")


def _to_flat_documents(df: DataFrame) -> DataFrame:
    """Convert store rows to `doc_key` and `pairs`. `pairs` is null for deleted documents."""
    pairs = when(
        expr("NOT last_write <=> last_delete"),
        arrays_zip("fields.name", "fields.value"),
    )
    return df.select(DOC_KEY, pairs.alias(PAIRS))
