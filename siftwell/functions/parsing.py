"""Strict parsers for string values. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    transform,
    when,
    xxhash64,
)

from siftwell.functions.times import epoch_seconds

# Sentinels used in payloads and flat documents for a null, a null number and an unset timestamp.
NULL_WORD = "NULL"
NULL_NUMBER = -9223372036854775807
ZERO_DATE = "0001-01-01"

# Spark's casts also accept padded text, "NaN", "12d" or "2025-1", so validate the format first.
_INTEGER = r"\A[+-]?[0-9]+\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_TIME = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING = r'"((?:[^"\\]|\\.)*+)"'

# Fast path: ids can be extracted from the common reference list format without parsing JSON.
_REFERENCE = r'\{"ID":[1-9][0-9]{0,17}\}'
_PLAIN_REFERENCES = rf"\A\[(?:{_REFERENCE}(?:,{_REFERENCE})*+)?\]\z"


def parse_integer(text: Column) -> Column:
    """Parse a decimal integer that fits in a bigint."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a decimal number with an optional exponent as a double."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse `YYYY-MM-DD` or `YYYY-MM-DD HH:MM:SS` into epoch seconds. `ZERO_DATE` maps to 0."""
    seconds = epoch_seconds(text.try_cast("timestamp_ntz"))
    return when(text.startswith(ZERO_DATE), 0).when(text.rlike(_TIME), seconds)


def parse_object(text: Column | str) -> Column:
    """Parse exactly one JSON object into a map of strings, keeping the last value for duplicate keys."""

    def deduplicate_keys(json_map: Column) -> Column:
        keys = map_keys(json_map)

        def is_last_occurrence(entry: Column, i: Column) -> Column:
            return array_position(reverse(keys), entry["key"]) == size(keys) - i

        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(
            has_duplicates,
            map_from_entries(F.filter(map_entries(json_map), is_last_occurrence)),
        ).otherwise(json_map)

    return _parse_strict_json(
        text,
        "map<string,string>",
        '{"seal":"%s"}',
        lambda sentinel: sentinel["seal"],
        deduplicate_keys,
    )


def parse_reference_ids(text: Column) -> Column:
    """Parse exactly one JSON array and return its objects' integer `ID` values in order, skipping other elements."""

    def extract_ids(elements: Column) -> Column:
        return array_compact(
            transform(elements, lambda element: from_json(element, "_ID bigint")["_ID"])
        )

    # Elements are parsed as strings, so prefix each JSON string to avoid mistaking a quoted object for a real one.
    prefixed_json = regexp_replace(text, _JSON_STRING, '"_$1"')
    parsed_ids = _parse_strict_json(
        prefixed_json,
        "array<string>",
        '["%s"]',
        lambda sentinel: get(sentinel, 0),
        extract_ids,
    )
    fast_path_ids = regexp_extract_all(text, lit("[0-9]+"), 0).cast("array<bigint>")
    return when(text.rlike(_PLAIN_REFERENCES), fast_path_ids).otherwise(parsed_ids)


def _parse_strict_json(
    text: Column | str,
    schema: str,
    sentinel_template: str,
    read_sentinel: Callable[[Column], Column],
    convert: Callable[[Column], Column],
) -> Column:
    """Parse exactly one JSON value with the given schema and apply `convert`. Any other input returns null.

    Spark ignores anything after the first value, so the text is wrapped in an array, followed by a sentinel containing
    its hash. Truncated input, trailing content or an extra closing bracket displaces the sentinel from second position.
    """
    digest = xxhash64(text).cast("string")
    prefix, suffix = sentinel_template.split("%s")
    wrapped_json = concat(lit("["), text, lit(f",{prefix}"), digest, lit(f"{suffix}]"))

    def validate_and_convert(pair: Column) -> Column:
        return when(
            (size(pair) == 2) & (read_sentinel(get(pair, 1)) == digest),
            convert(get(pair, 0)),
        )

    # Bind the result to a lambda variable so the JSON is parsed once, not once per reference.
    return transform(
        array(from_json(wrapped_json, f"array<{schema}>", _STRICT_JSON)),
        validate_and_convert,
    )[0]
