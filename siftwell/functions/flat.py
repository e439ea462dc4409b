"""Encode and decode flat documents: the arrays of string name-value pairs used by an external search store."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_position,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    transform,
    when,
)

from siftwell.functions.cleaning import blank_to_null, null_word_to_null
from siftwell.functions.decoding import clean_value, from_text
from siftwell.functions.geo import STORED_DECIMALS
from siftwell.functions.parsing import (
    NULL_NUMBER,
    NULL_WORD,
    parse_integer,
    parse_number,
    parse_time,
)
from siftwell.schema import Field, FieldType, Kind

PAIRS = "pairs"


def get_field_value(name: str, pairs_col: str = PAIRS) -> Column:
    """Return a field's string value from a flat document, or null if the field is missing."""
    pos = array_position(f"{pairs_col}.name", name).cast("int")
    return get(pairs_col, pos - 1)["value"]


def merge_pairs(existing: Column, updates: Column) -> Column:
    """Upsert the pairs in `updates` into `existing` by name. `existing` may be null."""
    unchanged = F.filter(
        existing, lambda pair: ~array_contains(updates["name"], pair["name"])
    )
    return coalesce(concat(updates, unchanged), updates)


def escape(text: Column) -> Column:
    """Backslash-escape ASCII punctuation. An underscore is escaped only when it is the entire string."""
    return regexp_replace(text, r"[\p{Punct}&&[^_]]|\A_\z", r"\\$0")


def unescape(text: Column) -> Column:
    """Remove the backslashes added by `escape`."""
    return regexp_replace(text, r"\\(\p{Punct})", "$1")


def _identity(text: Column) -> Column:
    return text


def to_flat(field: Field, value: Column, escaped: bool = False) -> Column:
    """Serialize a typed document value to flat text. Nulls become sentinels, so the result is never null."""
    maybe_escape = escape if escaped else _identity
    match field.type:
        case FieldType.TEXT | FieldType.TAG:
            text = maybe_escape(value)
        case FieldType.TAG_LIST:
            text = array_join(
                transform(value, lambda tag: maybe_escape(blank_to_null(tag))),
                field.separator,
                NULL_WORD,
            )
        case FieldType.REFERENCE_LIST:
            text = concat_ws(
                " ",
                transform(
                    value, lambda ref_id: concat(lit("e"), ref_id.cast("string"))
                ),
            )
        case FieldType.POINT:
            lon, lat = (
                value[axis].cast(f"decimal(9,{STORED_DECIMALS})").cast("string")
                for axis in ("lon", "lat")
            )
            text = concat(lon, lit(","), lat)
        case _:
            text = value.cast("string")
    return coalesce(
        text, lit(str(NULL_NUMBER) if field.kind is Kind.NUMERIC else NULL_WORD)
    )


def encode_payload_number(text: Column) -> Column:
    """Encode a numeric field's payload as flat text. `NULL` and times become numbers; other values are unchanged."""
    return when(text == NULL_WORD, str(NULL_NUMBER)).otherwise(
        coalesce(parse_time(text).cast("string"), text)
    )


def payload_encoder(field: Field) -> Callable[[Column], Column]:
    """Return a function that parses and cleans payload text, then serializes it to flat text."""
    return lambda text: to_flat(field, clean_value(field, from_text(field, text)))


def parse_stored_number(field: Field, text: Column) -> Column:
    """Parse a numeric field's stored text, preserving the null sentinel. Unparseable text returns null."""
    return parse_number(text) if field.type is FieldType.FLOAT else parse_integer(text)


def from_flat(field: Field, text: Column, escaped: bool = False) -> Column:
    """Deserialize flat text to a typed document value. Null sentinels and unparseable text return null."""
    if field.kind is Kind.NUMERIC:
        return nullif(parse_stored_number(field, text), lit(NULL_NUMBER))
    maybe_unescape = unescape if escaped else _identity
    match field.type:
        case FieldType.TEXT | FieldType.TAG:
            return maybe_unescape(null_word_to_null(text))
        case FieldType.BOOLEAN | FieldType.DELETE_FLAG:
            return when(text == "true", True).when(text == "false", False)
        case FieldType.REFERENCE_LIST:
            ref_ids = regexp_extract_all(text, lit("(?<![^ ])e([0-9]+)(?![^ ])"))
            return array_compact(ref_ids.try_cast("array<bigint>"))
        case FieldType.TAG_LIST:
            non_separator = f"[^{re.escape(field.separator)}]"
            tag_pattern = (
                rf"(?:\\.|{non_separator})++" if escaped else f"{non_separator}+"
            )
            tags = regexp_extract_all(null_word_to_null(text), lit(tag_pattern), 0)
            return transform(tags, lambda tag: maybe_unescape(null_word_to_null(tag)))
    return from_text(field, text)
