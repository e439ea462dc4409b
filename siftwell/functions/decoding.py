"""Decode source columns and change payloads into typed document values.

Documents store text and tags as strings, integers and references as bigint, floats as double, times as epoch
seconds, flags as booleans, lists as arrays and points as structs. Nulls are SQL nulls, not sentinel values.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    split,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from siftwell.functions import geo
from siftwell.functions.cleaning import null_word_to_null
from siftwell.functions.parsing import (
    NULL_WORD,
    parse_integer,
    parse_number,
    parse_reference_ids,
    parse_time,
)
from siftwell.functions.times import epoch_seconds
from siftwell.schema import Field, FieldType

# Maximum value of a sortable integer field.
MAX_SORTABLE = 2147483647

# Rejection reason for each field type that can fail to parse.
_PARSE_ERRORS = {
    FieldType.INTEGER: "bad_number",
    FieldType.FLOAT: "bad_number",
    FieldType.REFERENCE: "bad_number",
    FieldType.TIME: "bad_time",
    FieldType.REFERENCE_LIST: "bad_json",
    FieldType.POINT: "bad_point",
}


def from_text(field: Field, text: Column) -> Column:
    """Parse text into the field's type, treating the string `NULL` as null. Unparseable text returns null."""
    nullable_text = null_word_to_null(text)
    match field.type:
        case FieldType.INTEGER | FieldType.REFERENCE:
            return parse_integer(text)
        case FieldType.FLOAT:
            return parse_number(text)
        case FieldType.TIME:
            return parse_time(text)
        case FieldType.BOOLEAN:
            return nullable_text.isin("true", "1")
        case FieldType.DELETE_FLAG:
            return nullable_text.isNotNull() & ~parse_integer(text).eqNullSafe(0)
        case FieldType.REFERENCE_LIST:
            return when(text.isin("", NULL_WORD), array()).otherwise(
                parse_reference_ids(text)
            )
        case FieldType.TAG_LIST:
            return when(text == "", array()).otherwise(
                split(nullable_text, re.escape(field.separator))
            )
        case FieldType.POINT:
            lon, lat = (parse_number(get(split(text, ",", 2), i)) for i in (0, 1))
            return when(lon.isNotNull() & lat.isNotNull(), geo.point(lon, lat))
    return nullable_text


def from_column(field: Field, data_type: DataType) -> Column:
    """Convert the field's column from its source type to the document type. Decoded columns pass through unchanged."""
    column = col(field.column)
    match field.type, data_type:
        case FieldType.TEXT | FieldType.TAG, _:
            return column
        case FieldType.REFERENCE_LIST, StringType():
            return from_text(field, coalesce(column, lit("")))
        case _, StringType():
            return from_text(field, column)
        case FieldType.TIME, TimestampType():
            return unix_seconds(column)
        case FieldType.TIME, TimestampNTZType() | DateType():
            return epoch_seconds(column.cast("timestamp_ntz"))
        case FieldType.DELETE_FLAG, NumericType():
            return column.isNotNull() & (column != 0)
        case FieldType.DELETE_FLAG, BooleanType():
            return column.eqNullSafe(True)
        case FieldType.BOOLEAN, NumericType():
            return column != 0
    return column


def clean_value(field: Field, value: Column) -> Column:
    """Prepare a typed value for storage by normalizing points and applying the field's `clean` rule, if any."""
    if field.type is FieldType.POINT:
        value = geo.normalize_point(value)
    return field.clean(value) if field.clean else value


def parse_error(field: Field, text: Column, value: Column) -> Column | None:
    """Return the rejection reason where `text` failed to parse (null elsewhere), or None if any text is accepted."""
    if field.type not in _PARSE_ERRORS:
        return None
    return when(value.isNull() & (text != NULL_WORD), _PARSE_ERRORS[field.type])


def validation_error(field: Field, value: Column, text: Column | None) -> Column | None:
    """Return the rejection reason for invalid values (null for valid ones), or None if no checks apply.

    `text` is the raw string that `value` was parsed from, if any.
    """
    reason = None if text is None else parse_error(field, text, value)
    if field.type is FieldType.INTEGER and field.sortable:
        return when(value > MAX_SORTABLE, "too_high").otherwise(reason)
    return reason
