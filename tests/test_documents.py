"""Tests for value parsing, document building and flat encoding. The malformed inputs are synthetic."""

from __future__ import annotations

import string
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from siftwell import Field, FieldType, Index, RejectedRowsError
from siftwell.functions import cleaning, flat, parsing
from siftwell.functions.keys import id_from_key
from siftwell.functions.text import tokenize, tokens
from siftwell.operators.documents import build_index, documents, validate_and_route_rows
from siftwell.operators.flat_store import (
    encode_columns,
    encode_pairs,
    decode_collection,
)
from siftwell.sources.flat_files import read_flat_files, write_flat_files
from siftwell.sources.table import Table
from tests.support import assert_same_rows, column, make_df

INVALID_NUMBERS = dict.fromkeys(
    [
        None,
        "",
        " 1",
        "1\n",
        "12x",
        "n/a",
        "NULL",
        "1d",
        "NaN",
        "Infinity",
        "0x1p3",
        "-",
        "١",
    ]
)
CONVERSIONS = {
    parsing.parse_integer: {
        "-07": -7,
        "+3": 3,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
        "1.0": None,
        **INVALID_NUMBERS,
    },
    parsing.parse_number: {
        "-1.5": -1.5,
        "2": 2.0,
        ".5": 0.5,
        "1E-2": 0.01,
        "1e": None,
        "1.2.3": None,
        **INVALID_NUMBERS,
    },
    parsing.parse_time: {
        "1970-01-02": 86400,
        "1969-12-31 23:59:59": -1,
        "2025-03-09 02:30:00": 1741487400,
        "0001-01-01 junk": 0,
        **dict.fromkeys(["2026-02-30", "0000-01-01", "2025-01-01 24:00:00"]),
        **dict.fromkeys(["2025-1-1", "2025-01-01T00:00:00", "", None]),
    },
    parsing.parse_object: {
        ' {"a":"1","b":"x\\ty"} ': {"a": "1", "b": "x\ty"},
        "{}": {},
        **dict.fromkeys(['{"a":"1"', '{"a":"1",', '{"a":"1"}x', "{'a':'1'}"]),
        **dict.fromkeys(['[{"a":"1"}]', "[]", "null", '"a"', "", None]),
        **dict.fromkeys(
            [
                '{"name":"a"},{"name":"b"}',
                '{"name":"a"}]',
                '{"name":"a"}] junk',
                '{"age":NaN}',
            ]
        ),
        **dict.fromkeys(
            [
                '{"a":"1"},{"seal":"0"}]',
                '{"a":"\\q}',
                '{"a":"x\\q"}',
                '{"a":x}',
                '{"a":"1",}',
                '""',
            ]
        ),
        '{"a":"1","b":"2","a":"3"}': {"a": "3", "b": "2"},
    },
    parsing.parse_reference_ids: {
        '[{"ID":4}, {"ID":4,"Title":"x"},{"ID":-1}]': [4, 4, -1],
        '[1,null,"x",[{"ID":5}],{"id":6},{"ID":"7"},{"ID":1.5},{"x":{"ID":8}},{"ID":9}]': [
            9
        ],
        '[{"ID":99999999999999999999}]': [],
        '[{"ID":1,"x":1,"x":2}]': [1],
        '["{\\"ID\\":5}", {"ID": 6, "x": "\\"]"}]': [6],
        **dict.fromkeys(
            ['[{"ID":1}],"x":2', '[{"ID":1}]}]', '[{"ID":1}],[]', '[{"ID":NaN}]', "[x]"]
        ),
        "[]": [],
        **dict.fromkeys(
            [
                '[{"ID":1}',
                '[{"ID":1},]',
                '[{"ID":01}]',
                '[{"ID":1}]]',
                '{"ID":1}',
                "null",
                "",
                None,
            ]
        ),
    },
    cleaning.optional_text: {
        '""a""': '"a"',
        '"': "",
        'a"\n': 'a"\n',
        '"NULL"': "NULL",
        "NULL": None,
        "null": "null",
    },
    flat.escape: {
        "_": "\\_",
        "a_b": "a_b",
        "_\n": "_\n",
        "a-\\ é": "a\\-\\\\ é",
        "": "",
    },
    id_from_key: {
        "p:007": 7,
        "p:5:copy": 5,
        "p:-5": None,
        "p:": None,
        "5": None,
        "p:" + "9" * 20: None,
    },
    tokens: {
        text: tokenize(text)
        for text in [" A\x0bb\xa0C\x1c ", "ΟΔΟΣ Σ", "İSTANBUL ẞ", ""]
    },
}


@pytest.mark.parametrize("convert", CONVERSIONS, ids=lambda convert: convert.__name__)
def test_conversion(spark, convert):
    df = make_df(
        spark, "text string", [(text,) for text in CONVERSIONS[convert]]
    ).repartition(1)
    assert (
        dict(df.select("text", convert(col("text"))).collect()) == CONVERSIONS[convert]
    )


INDEX = Index(
    "member",
    "id",
    [
        Field("rank", FieldType.INTEGER, sortable=True),
        Field("views", FieldType.INTEGER),
        Field("due", FieldType.TIME),
        Field("refs", FieldType.REFERENCE_LIST),
    ],
    key_prefix="m:",
    soft_delete="gone",
)
SCHEMA = (
    "id long, rank long, views long, due string, refs string, secret string, gone long"
)
ROWS = [
    (1, 2147483647, 2**40, "1970-01-02", '[{"ID":3}]', "x", 0),
    (2, -(2**40), None, "NULL", None, "x", 0),
    (3, 2147483648, 0, "2026-02-30", "", "x", 0),
    (4, None, 0, None, '[{"ID":3', "x", 0),
    (5, 1, 1, None, "NULL", "x", 5),
]
EXPECTED_ERRORS = [
    (3, "rank", "too_high", "2147483648"),
    (3, "due", "bad_time", "2026-02-30"),
    (4, "refs", "bad_json", '[{"ID":3'),
]


def test_build_quarantines_invalid_rows_and_overwrites_existing_index(spark, tmp_path):
    index = Table(spark, f"{tmp_path}/index")
    quarantine = Table(spark, f"{tmp_path}/quarantine")
    indexed_df = build_index(INDEX, make_df(spark, SCHEMA, ROWS), index, quarantine)
    assert_same_rows(
        indexed_df,
        [
            ("m:1", 1, 2147483647, 2**40, 86400, [3]),
            ("m:2", 2, -(2**40), None, None, []),
        ],
    )
    assert_same_rows(quarantine.read(), EXPECTED_ERRORS)
    assert column(
        build_index(INDEX, make_df(spark, SCHEMA, ROWS[1:2]), index, quarantine), "id"
    ) == [2]


def test_validation_routes_each_row_to_exactly_one_table(spark, tmp_path):
    accepted = Table(spark, f"{tmp_path}/accepted")
    rejected = Table(spark, f"{tmp_path}/rejected")
    with pytest.raises(RejectedRowsError):
        validate_and_route_rows(
            INDEX, make_df(spark, SCHEMA, ROWS), accepted, rejected, strict=True
        )
    assert not any(tmp_path.iterdir())
    assert_same_rows(
        validate_and_route_rows(
            INDEX, make_df(spark, SCHEMA, ROWS), accepted, rejected
        ),
        EXPECTED_ERRORS,
    )
    assert_same_rows(accepted.read(), [ROWS[0], ROWS[1], ROWS[4]])
    assert_same_rows(rejected.read().drop("faults"), ROWS[2:4])


ALL_TYPES_INDEX = Index(
    "thing",
    "id",
    [Field(field_type.name.lower(), field_type) for field_type in FieldType],
    key_prefix="t:",
)


@pytest.fixture(scope="module")
def things(spark):
    schema = """id long, text string, integer long, float double, time timestamp_ntz, reference long,
        reference_list array<long>, tag string, tag_list array<string>, boolean boolean, delete_flag long,
        point struct<lon:double,lat:double>"""
    timestamp = datetime(1970, 1, 1, 0, 1, 40, 5)
    point = {"lon": -0.0000005, "lat": 1.5}
    full_row = (
        1,
        f"a\n{string.punctuation}",
        -5,
        1e-9,
        timestamp,
        7,
        [1, 22],
        "_",
        ["a,b", None, "\\"],
        True,
        1,
        point,
    )
    null_row = {"id": 2, "reference_list": []}
    empty_lists_row = {"id": 3, "reference_list": [], "tag_list": []}
    return make_df(spark, schema, [full_row, null_row, empty_lists_row])


def test_escaped_flat_encoding_round_trips(things):
    expected_df = documents(ALL_TYPES_INDEX, things).drop("id")
    decoded = decode_collection(
        ALL_TYPES_INDEX,
        encode_pairs(ALL_TYPES_INDEX, things, escaped=True),
        escaped=True,
    )
    assert_same_rows(decoded.rows.select(*expected_df.columns), expected_df)


def test_flat_files_contain_expected_encoded_values(spark, things, tmp_path):
    write_flat_files(encode_columns(ALL_TYPES_INDEX, things), f"{tmp_path}/files")
    full_row, null_row, _ = sorted(
        read_flat_files(spark, f"{tmp_path}/files", ALL_TYPES_INDEX).collect()
    )
    assert full_row[2:] == (
        "-5",
        "1.0E-9",
        "100",
        "7",
        "e1 e22",
        "_",
        "a,b,NULL,\\",
        "true",
        "true",
        "-0.000001,1.500000",
    )
    assert null_row[1:] == (
        "NULL",
        *["-9223372036854775807"] * 4,
        "",
        "NULL",
        "NULL",
        "NULL",
        "false",
        "NULL",
    )
