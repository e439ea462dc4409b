"""Index catalog: definition tables, diffs between declared and stored definitions, and per-index statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    exists,
    expr,
    transform,
    when,
)

from siftwell.errors import UnknownIndexError
from siftwell.functions.flat import PAIRS, get_field_value
from siftwell.functions.parsing import NULL_WORD, parse_integer, parse_number
from siftwell.functions.text import tokens
from siftwell.operators.evaluation import evaluate_once
from siftwell.operators.joins import join_by_prefix
from siftwell.schema import DOC_KEY, Field, FieldType, Index, Kind
from siftwell.sources.sizes import repartition_if_small

DEFINITION_SCHEMA = (
    "index_name string, key_prefix string, stop_words array<string>, default_score double, "
    "field_defs array<struct<name:string,kind:string,sortable:boolean,noindex:boolean,weight:double>>"
)
DEFINITION_COLUMNS = (
    "index_name",
    "key_prefix",
    "stop_words",
    "default_score",
    "field_defs",
)

_FIELD_TYPE_BY_KIND = {
    Kind.TEXT: FieldType.TEXT,
    Kind.NUMERIC: FieldType.FLOAT,
    Kind.TAG: FieldType.TAG_LIST,
    Kind.GEO: FieldType.POINT,
}

_DEFINITION_DIFF_SQL = """sort_array(array_compact(concat(
    array(
        IF(declared.key_prefix != stored.key_prefix, 'different prefixes', NULL),
        IF(coalesce(declared.stop_words, array()) != coalesce(stored.stop_words, array()),
            'different stop words', NULL),
        IF(declared.default_score != stored.default_score, 'different default score', NULL)),
    transform(array_except(declared.field_defs.name, stored.field_defs.name), name -> 'new field ' || name),
    transform(array_except(stored.field_defs.name, declared.field_defs.name), name -> 'unneeded field ' || name),
    flatten(transform(declared.field_defs, new -> flatten(transform(
        filter(stored.field_defs, old -> old.name = new.name), old -> array(
            IF(new.kind != old.kind, 'different field type ' || new.name, NULL),
            IF(new.kind = 'text' AND old.kind = 'text' AND NOT new.weight <=> old.weight,
                'different field weight ' || new.name, NULL),
            IF(new.sortable != old.sortable, 'different field sortable ' || new.name, NULL),
            IF(new.noindex != old.noindex, 'different field noindex ' || new.name, NULL))))))
)))"""


def build_definitions(spark: SparkSession, indexes: Sequence[Index]) -> DataFrame:
    """Build a definitions table from indexes declared in code."""

    def to_field_def(field: Field) -> tuple:
        weight = {
            FieldType.TEXT: float(field.weight),
            FieldType.REFERENCE_LIST: 0.0,
        }.get(field.type)
        return (
            field.name,
            field.kind.value,
            field.sortable,
            not field.searchable,
            weight,
        )

    rows = [
        (
            index.name,
            index.key_prefix,
            index.stop_words,
            float(index.default_score),
            list(map(to_field_def, index.fields)),
        )
        for index in indexes
    ]
    return spark.createDataFrame(rows, DEFINITION_SCHEMA)


def get_definition(definitions: DataFrame, name: str) -> Row:
    """Return the definition of the named index. Raise UnknownIndexError if it does not exist."""
    definition = definitions.where(col("index_name") == name).first()
    if definition is None:
        raise UnknownIndexError(f"unknown index {name}")
    return definition


def index_from_definition(
    definition: Row, separators: Mapping[str, str] | None = None
) -> Index:
    """Build an `Index` from a stored definition, to search documents whose index is not declared in code.

    Definitions record only field kinds, so all numeric fields become floats and all tag fields become lists. Tags are
    split on commas unless `separators` overrides the separator for the field.
    """
    fields = [
        Field(
            f.name,
            _FIELD_TYPE_BY_KIND[f.kind],
            f.sortable,
            not f.noindex,
            1.0 if f.weight is None else f.weight,
        )
        for f in definition.field_defs
    ]
    fields = [
        replace(field, separator=(separators or {}).get(field.name, field.separator))
        for field in fields
    ]
    options = {
        "stop_words": definition.stop_words or (),
        "default_score": definition.default_score or 1.0,
    }
    return Index(
        definition.index_name, DOC_KEY, fields, definition.key_prefix, **options
    )


def normalize_definitions(declared: DataFrame) -> DataFrame:
    """Declared definitions as the store keeps them: a default score that is null or 0 becomes 1."""
    score = expr("coalesce(nullif(default_score, 0), 1)")
    return declared.select(*DEFINITION_COLUMNS).withColumn("default_score", score)


def plan_sync(
    declared: DataFrame, stored: DataFrame, documents: DataFrame
) -> DataFrame:
    """Diff the declared and stored definitions and return one row per index that needs to change.

    Each row has the `action` (`create`, `rebuild` or `drop`), the `changes` that triggered it, the index's current
    `documents` count, and its old and new `key_prefixes`.
    """
    desired = normalize_definitions(declared).selectExpr(
        "index_name", "struct(*) AS declared"
    )
    current = stored.selectExpr("index_name", "struct(*) AS stored")
    matched_docs = join_by_prefix(
        documents.select(DOC_KEY),
        stored.select("index_name", "key_prefix"),
        DOC_KEY,
        "key_prefix",
    )
    doc_counts = matched_docs.groupBy("index_name").agg(expr("count(*) AS documents"))
    diff = (
        desired.join(current, "index_name", "full")
        .join(doc_counts, "index_name", "left")
        .selectExpr(
            "index_name",
            "CASE WHEN stored IS NULL THEN 'create' WHEN declared IS NULL THEN 'drop' ELSE 'rebuild' END AS action",
            f"CASE WHEN stored IS NULL THEN array('new index') ELSE coalesce({_DEFINITION_DIFF_SQL}, array()) END AS changes",
            "coalesce(documents, 0) AS documents",
            "array_distinct(array_compact(array(stored.key_prefix, declared.key_prefix))) AS key_prefixes",
        )
    )
    return diff.where("action != 'rebuild' OR size(changes) > 0")


def statistics(definitions: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute size statistics for each defined index in a single pass over the documents.

    A document with an unparseable numeric field is counted only in `failures`. A record is a distinct
    (document, text field, term) combination.
    """
    index_configs = definitions.selectExpr(
        "index_name",
        "key_prefix",
        "coalesce(stop_words, array()) AS _stop_words",
        "filter(field_defs, field -> field.kind = 'numeric').name AS _numeric",
        "filter(field_defs, field -> field.kind = 'text' AND NOT field.noindex).name AS _text",
    )
    matched_docs = join_by_prefix(
        repartition_if_small(documents), index_configs, DOC_KEY, "key_prefix"
    )
    validated = evaluate_once(
        matched_docs,
        _failed=exists(PAIRS, _is_invalid_number),
        _id=parse_integer(get_field_value("id")),
    )
    records = (
        validated.withColumn(
            "_fields",
            when(~col("_failed"), transform(F.filter(PAIRS, _is_text), _terms)),
        )
        .selectExpr(
            "index_name",
            "_failed",
            "_id",
            "_fields",
            "array_size(flatten(_fields)) AS _occurrences",
        )
        .selectExpr(
            "*",
            "posexplode_outer(flatten(transform(_fields, f -> array_distinct(f)))) AS (_place, _term)",
        )
        .selectExpr("*", "coalesce(_place, 0) = 0 AS _is_first")
    )
    stats = records.groupBy("index_name").agg(
        expr("count_if(_is_first AND NOT _failed) AS num_docs"),
        expr("count_if(_failed) AS failures"),
        expr("max(IF(_failed, NULL, _id)) AS max_id"),
        expr("count(DISTINCT _term) AS num_terms"),
        expr("count(_term) AS num_records"),
        expr("sum(IF(_is_first, _occurrences, 0)) AS _occurrences"),
    )
    count_columns = ["num_docs", "failures", "num_terms", "num_records"]
    all_index_stats = (
        definitions.select("index_name")
        .join(stats, "index_name", "left")
        .fillna(0, count_columns)
    )
    return all_index_stats.selectExpr(
        "* EXCEPT (_occurrences)",
        "num_records DIV nullif(num_docs, 0) AS records_per_doc",
        "_occurrences / nullif(num_records, 0) AS offsets_per_record",
    )


def _is_invalid_number(pair: Column) -> Column:
    return (
        array_contains("_numeric", pair["name"]) & parse_number(pair["value"]).isNull()
    )


def _is_text(pair: Column) -> Column:
    return array_contains("_text", pair["name"]) & (pair["value"] != NULL_WORD)


def _terms(pair: Column) -> Column:
    return F.filter(
        tokens(pair["value"]), lambda token: array_position("_stop_words", token) == 0
    )
