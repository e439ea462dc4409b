"""Building index documents from source rows and validating their field values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.types import StringType

from siftwell.errors import RejectedRowsError
from siftwell.functions import decoding
from siftwell.functions.curve import curve_key
from siftwell.functions.keys import document_key
from siftwell.functions.text import tokens
from siftwell.operators.evaluation import evaluate_once
from siftwell.plans.scope import Scope, curve_column
from siftwell.schema import Field, FieldType, Index, Kind
from siftwell.sources.table import Table

VALIDATION_ERRORS = "faults"
_VALIDATION_ERRORS_TYPE = (
    "array<struct<field_name:string,reason:string,raw_value:string>>"
)


def is_live(index: Index, df: DataFrame) -> Column:
    """Return a predicate that is true for rows that are not soft-deleted."""
    flag_column = index.soft_delete
    if flag_column not in df.columns:
        return lit(True)
    return ~decoding.from_column(
        Field(flag_column, FieldType.DELETE_FLAG), df.schema[flag_column].dataType
    )


def filter_indexable_rows(index: Index, df: DataFrame) -> DataFrame:
    """Return the source rows to index, keeping soft-deleted rows only if the index can flag them."""
    return df.where(is_live(index, df)) if index.drops_soft_deleted else df


def documents(index: Index, df: DataFrame) -> DataFrame:
    """Build a typed document (`doc_key`, id and fields) for each indexable row. Unparseable values become null."""
    return filter_indexable_rows(index, df).select(
        *_document_columns(index, _values(index, df))
    )


def build_validated_documents(index: Index, df: DataFrame) -> DataFrame:
    """Build `documents` with an additional `faults` column listing their validation errors."""
    validated, values = _with_validation_errors(index, filter_indexable_rows(index, df))
    return validated.select(*_document_columns(index, values), VALIDATION_ERRORS)


def tokenize_documents(index: Index, documents_df: DataFrame) -> DataFrame:
    """Replace each text field with its token array. The result can be searched like untokenized documents."""
    return documents_df.withColumns(
        {field.column: tokens(field.column) for field in index.text_fields}
    )


def sort_spatially(index: Index, documents_df: DataFrame, field_name: str) -> DataFrame:
    """Sort documents by the space-filling curve key of a geo field, to cluster them on write.

    A radius search can then skip the files, row groups and pages outside its curve ranges. Ties are broken by id,
    so documents that share a point are distributed across tasks without skew.
    """
    field = Scope(index, documents_df.schema).field(field_name, Kind.GEO)
    keyed = documents_df.withColumn(curve_column(field), curve_key(col(field.column)))
    return keyed.orderBy(curve_column(field), index.id_column)


def build_index(
    index: Index, df: DataFrame, table: Table, quarantine: Table
) -> DataFrame:
    """Overwrite the index table with the valid documents and return it. Write validation errors to `quarantine`."""
    validated = build_validated_documents(index, df)
    invalid = table.replace_except(
        validated,
        size(VALIDATION_ERRORS) > 0,
        validated.drop(VALIDATION_ERRORS).columns,
    )
    quarantine.replace(invalid.select(index.id_column, inline(VALIDATION_ERRORS)))
    return table.read()


def validate_and_route_rows(
    index: Index, df: DataFrame, accepted: Table, rejected: Table, strict: bool = False
) -> DataFrame:
    """Write each source row, unchanged, to `accepted` or `rejected`. Returns one row per validation error.

    In strict mode, any invalid value raises RejectedRowsError and nothing is written.
    """
    validated = _with_validation_errors(index, df)[0].select(
        *df.columns, VALIDATION_ERRORS
    )
    if strict and (
        first_error := validated.select(
            index.id_column, inline(VALIDATION_ERRORS)
        ).first()
    ):
        raise RejectedRowsError(
            f"index {index.name} cannot take {first_error.asDict()}"
        )
    invalid = accepted.replace_except(
        validated, size(VALIDATION_ERRORS) > 0, df.columns
    )
    return (
        rejected.replace(invalid)
        .read()
        .select(index.id_column, inline(VALIDATION_ERRORS))
    )


def _values(index: Index, df: DataFrame) -> dict[Field, Column]:
    return {
        field: decoding.from_column(field, df.schema[field.column].dataType)
        for field in index.fields
    }


def _document_columns(
    index: Index, values: Mapping[Field, Column]
) -> list[Column | str]:
    field_columns = [
        decoding.clean_value(field, value).alias(field.column)
        for field, value in values.items()
        if field.column != index.id_column
    ]
    return [document_key(index), index.id_column, *field_columns]


def _with_validation_errors(
    index: Index, df: DataFrame
) -> tuple[DataFrame, dict[Field, Column]]:
    """Return `df` with a `faults` column, and each field's decoded value. Validated values are parsed only once."""
    values = _values(index, df)
    parsed_columns, errors = {}, []
    for field in index.fields:
        name = f"_checked_{field.name}"
        raw_value = col(field.column)
        is_string = isinstance(df.schema[field.column].dataType, StringType)
        reason = decoding.validation_error(
            field, col(name), raw_value if is_string else None
        )
        if reason is not None:
            parsed_columns[name], values[field] = values[field], col(name)
            errors.append(
                when(
                    reason.isNotNull(),
                    struct(lit(field.name), reason, raw_value.cast("string")),
                )
            )
    error_array = array_compact(array(*errors).cast(_VALIDATION_ERRORS_TYPE))
    return (
        evaluate_once(
            df.withColumns(parsed_columns), **{VALIDATION_ERRORS: error_array}
        ),
        values,
    )
