"""Value filters return the same ids on a table, its bulk-built index and an index built from events."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import collect_list, sort_array

from siftwell import (
    Collection,
    Date,
    DateTime,
    Field,
    FieldType,
    Flag,
    Float,
    Geo,
    Index,
    Int,
    InvalidSearchError,
    Query,
    References,
    Tag,
    Text,
)
from siftwell.functions.keys import id_from_key
from siftwell.operators.documents import documents
from siftwell.operators.flat_store import encode_pairs, decode_collection
from siftwell.sources.scratch import materialize
from siftwell.streaming.live_index import LiveIndex
from tests.brute_force import haversine_m
from tests.support import column, make_df

SCHEMA = """id long, n long, x double, at timestamp_ntz, tag string, tags array<string>, ok boolean, refs string,
    s string"""
INDEX = Index(
    "item",
    "id",
    [
        Field("id", FieldType.INTEGER),
        Field("n", FieldType.INTEGER),
        Field("x", FieldType.FLOAT),
        Field("at", FieldType.TIME),
        Field("tag", FieldType.TAG),
        Field("tags", FieldType.TAG_LIST),
        Field("ok", FieldType.BOOLEAN),
        Field("refs", FieldType.REFERENCE_LIST),
        Field("s", FieldType.TEXT),
    ],
)
ROWS = [
    (
        1,
        2,
        4.1,
        datetime(2000, 5, 11),
        "one",
        ["a", "b"],
        False,
        '[{"ID":1},{"ID":2}]',
        "oak table 1",
    ),
    (
        2,
        4,
        3.100006,
        datetime(2000, 5, 12),
        "two",
        ["b"],
        True,
        '[{"ID":12}]',
        "oak table 2",
    ),
    (
        3,
        5,
        3.10002,
        datetime(2000, 5, 12, 3, 0, 0, 999999),
        "Two",
        [],
        None,
        "[]",
        "lantern",
    ),
    (4, None, None, None, None, None, True, None, None),
    (
        5,
        7,
        2.1,
        datetime(2000, 5, 13),
        "one two",
        ["c++", "a"],
        False,
        '[{"ID":2}]',
        "lantern-1",
    ),
]
DAY_FILTER_TIMESTAMP = datetime(
    2000, 5, 12, 23, 30, tzinfo=timezone(timedelta(hours=-9))
)
SECOND_FILTER_TIMESTAMP = datetime(
    2000, 5, 12, 3, 0, 0, 500000, tzinfo=timezone(timedelta(hours=9))
)

FILTER_CASES = {
    "int any of": ([Int("n").any_of(3, 4, 5)], [2, 3]),
    "int any of nothing": ([Int("n").any_of()], [1, 2, 3, 4, 5]),
    "int none of": ([Int("n").none_of(3, 4, 5)], [1, 4, 5]),
    "int null": ([Int("n").is_null()], [4]),
    "int not null": ([Int("n").not_null()], [1, 2, 3, 5]),
    "int at least": ([Int("n").at_least(5)], [3, 5]),
    "int above": ([Int("n").above(5)], [5]),
    "int at most": ([Int("n").at_most(5)], [1, 2, 3, 4]),
    "int below": ([Int("n").below(5)], [1, 2, 4]),
    "int between": ([Int("n").between(4, 5)], [2, 3]),
    "id between": ([Int("id").between(2, 4)], [2, 3, 4]),
    "one field gives a union": (
        [Int("n").at_least(7), Int("n").any_of(2), Int("n").is_null()],
        [1, 4, 5],
    ),
    "an empty list is no alternative": ([Int("n").at_least(7), Int("n").any_of()], [5]),
    "exclusions still apply": ([Int("n").at_least(4), Int("n").none_of(5)], [2, 5]),
    "and gives an intersection": ([Int("n").at_least(4) & Int("n").at_most(5)], [2, 3]),
    "two fields must both hold": ([Int("n").at_least(4), Int("id").at_most(2)], [2]),
    "negation includes null": ([~Int("n").between(4, 5)], [1, 4, 5]),
    "or across kinds": ([Int("n").any_of(2) | Text("s").phrase("lantern")], [1, 3]),
    "float equal": ([Float("x").any_of(3.1, 4.1)], [1, 2]),
    "float between": ([Float("x").between(2.1, 3.1)], [2, 5]),
    "float at least": ([Float("x").at_least(3.1)], [1, 2, 3]),
    "float above": ([Float("x").above(3.1)], [1, 3]),
    "float at most": ([Float("x").at_most(3.1)], [2, 4, 5]),
    "float below": ([Float("x").below(3.1)], [4, 5]),
    "float null": ([Float("x").is_null()], [4]),
    "date is its midnight": ([Date("at").any_of(DAY_FILTER_TIMESTAMP)], [2]),
    "date not": ([Date("at").none_of(DAY_FILTER_TIMESTAMP)], [1, 3, 4, 5]),
    "date between": (
        [Date("at").between(date(2000, 5, 11), DAY_FILTER_TIMESTAMP)],
        [1, 2],
    ),
    "date at least": ([Date("at").at_least(DAY_FILTER_TIMESTAMP)], [2, 3, 5]),
    "date above": ([Date("at").above(DAY_FILTER_TIMESTAMP)], [3, 5]),
    "date at most": ([Date("at").at_most(DAY_FILTER_TIMESTAMP)], [1, 2, 4]),
    "date below": ([Date("at").below(DAY_FILTER_TIMESTAMP)], [1, 4]),
    "date null": ([Date("at").is_null()], [4]),
    "date not null": ([Date("at").not_null()], [1, 2, 3, 5]),
    "whole day": ([Date("at").on_day(DAY_FILTER_TIMESTAMP)], [2, 3]),
    "second equal": ([DateTime("at").any_of(SECOND_FILTER_TIMESTAMP)], [3]),
    "second between": (
        [DateTime("at").between(datetime(2000, 5, 12), SECOND_FILTER_TIMESTAMP)],
        [2, 3],
    ),
    "second at least": ([DateTime("at").at_least(SECOND_FILTER_TIMESTAMP)], [3, 5]),
    "second above": ([DateTime("at").above(SECOND_FILTER_TIMESTAMP)], [5]),
    "second at most": ([DateTime("at").at_most(SECOND_FILTER_TIMESTAMP)], [1, 2, 3, 4]),
    "second below": ([DateTime("at").below(SECOND_FILTER_TIMESTAMP)], [1, 2, 4]),
    "all of time": ([DateTime("at").between(datetime.min, datetime.max)], [1, 2, 3, 5]),
    "tag exactly": ([Tag("tag").any_of("two")], [2]),
    "tag or null": ([Tag("tag").any_of("two", "")], [2, 4]),
    "tag none of": ([Tag("tag").none_of("two")], [1, 3, 4, 5]),
    "tag neither that nor null": ([Tag("tag").none_of("two", "NULL")], [1, 3, 5]),
    "tag calls must all hold": (
        [Tag("tag").any_of("one", "two"), Tag("tag").any_of("two", "Two")],
        [2],
    ),
    "list any": ([Tag("tags").any_of("b", "c++")], [1, 2, 5]),
    "list all": ([Tag("tags").any_of("a"), Tag("tags").any_of("b")], [1]),
    "list none": ([Tag("tags").none_of("a")], [2, 3, 4]),
    "list null": ([Tag("tags").any_of("NULL")], [4]),
    "true": ([Flag("ok").equals(True)], [2, 4]),
    "false": ([Flag("ok").equals(False)], [1, 5]),
    "boolean as a tag": ([Tag("ok").any_of("true", "")], [2, 3, 4]),
    "references any": ([References("refs").any_of(1, 2)], [1, 5]),
    "references none": ([References("refs").none_of(1)], [2, 3, 4, 5]),
    "phrase": ([Text("s").phrase("oak table 1")], [1]),
    "no phrase": ([Text("s").no_phrase("oak table 1")], [2, 3, 4, 5]),
    "null text": ([Text("s").phrase("")], [4]),
    "all words": ([Text("s").all_words("2 oak")], [2]),
    "prefixes drop short words": ([Text("s").word_prefixes("oa tab 1")], [1, 2]),
    "suffix": ([Text("s").wildcard("*tern")], [3]),
    "prefix": ([Text("s").wildcard("lante*")], [3, 5]),
    "infix with a number": ([Text("s").wildcard("*ante*"), Int("n").any_of(7)], [5]),
}


def _as_text(value) -> str:
    if isinstance(value, datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(value, bool):
        return str(int(value))
    return (
        "NULL"
        if value is None
        else ",".join(value) if isinstance(value, list) else str(value)
    )


@pytest.fixture(scope="module", params=["table", "bulk", "events", "flat"])
def found(request, spark, tmp_path_factory):
    """Return the sorted matching ids, keyed by filter case name."""
    source_df = make_df(spark, SCHEMA, ROWS)
    if request.param == "events":
        payloads = [
            json.dumps(dict(zip(source_df.columns, map(_as_text, row)))) for row in ROWS
        ]
        events = [
            (row[0], "item", row[0], "insert", payload)
            for row, payload in zip(ROWS, payloads)
        ]
        live = LiveIndex(spark, str(tmp_path_factory.mktemp("live")), INDEX)
        live.load(
            make_df(
                spark,
                "seq long, entity string, entity_id long, op string, payload string",
                events,
            ),
            "all",
        )
        collection = Collection(INDEX, live.documents())
    elif request.param == "flat":
        collection = decode_collection(
            INDEX,
            materialize(encode_pairs(INDEX, source_df, escaped=True)),
            escaped=True,
        )
    else:
        collection = Collection(
            INDEX,
            materialize(
                source_df if request.param == "table" else documents(INDEX, source_df)
            ),
        )
    labelled_df = collection.label(
        {name: Query().where(*filters) for name, (filters, _) in FILTER_CASES.items()},
        "name",
    )
    return dict(
        labelled_df.groupBy("name").agg(sort_array(collect_list("id"))).collect()
    )


@pytest.mark.parametrize("name", FILTER_CASES)
def test_filter_returns_expected_ids(found, name):
    assert found.get(name, []) == FILTER_CASES[name][1]


def test_missing_field_is_distinct_from_stored_null(spark):
    records = [
        ("i:1", [{"name": "n", "value": value}]) for value in ["-9223372036854775807"]
    ]
    records += [
        ("i:2", []),
        ("i:3", [{"name": "n", "value": "12x"}]),
        ("i:4", [{"name": "n", "value": "3"}]),
    ]
    store_df = make_df(
        spark, "doc_key string, pairs array<struct<name:string,value:string>>", records
    )
    collection = decode_collection(
        Index("i", "id", [Field("n", FieldType.INTEGER)], key_prefix="i:"), store_df
    )
    matches_df = collection.matches(Query().where(Int("n").at_most(5)))
    assert column(matches_df.select(id_from_key("doc_key").alias("id")), "id") == [1, 4]
    assert column(collection.ranked(Query().sort_by("n", True)), "doc_key", "pos") == [
        "i:4",
        "i:1",
        "i:3",
        "i:2",
    ]


@pytest.mark.parametrize(
    "time",
    [
        "TIMESTAMP '2000-05-12 00:00:00.7Z'",
        "DATE '2000-05-12'",
        "'2000-05-12 00:00:00'",
        "958089600L",
    ],
)
def test_time_field_accepts_timestamp_date_string_and_epoch_columns(spark, time):
    collection = Collection(INDEX, spark.sql(f"SELECT 1L AS id, {time} AS at"))
    assert (
        collection.count(Query().where(Date("at").any_of(DAY_FILTER_TIMESTAMP)))
        .first()
        .total
        == 1
    )


def test_int_filter_supports_unsigned_values_beyond_bigint_range(spark):
    df = make_df(
        spark,
        "id long, n decimal(20,0)",
        [(1, Decimal(2**64 - 1)), (2, Decimal(2**64 - 2))],
    )
    assert column(
        Collection(INDEX, df).matches(Query().where(Int("n").above(2**64 - 2))), "id"
    ) == [1]


def test_sql_predicate_is_grouped_and_treats_null_as_false(spark):
    query = Query().where(Int("id").at_least(2)).where_sql("@n = 2 || @n > @x * 1.5")
    assert column(
        Collection(INDEX, make_df(spark, SCHEMA, ROWS)).matches(query), "id"
    ) == [3, 5]


PLACE_INDEX = Index("place", "id", [Field("geo", FieldType.POINT)])


def test_radius_filter_matches_brute_force_search(spark):
    rng = random.Random(1)
    points = [
        (place_id, rng.uniform(-180, 180), rng.uniform(-90, 90))
        for place_id in range(1500)
    ]
    invalid = [(-1, None, 5.0), (-2, 181.0, 0.0), (-3, 0.0, 91.0)]
    df = make_df(spark, "id long, lon double, lat double", points + invalid).selectExpr(
        "id", "struct(lon, lat) AS geo"
    )
    circles = [
        (0, 0, 900),
        (179.5, 10, 1500),
        (-179.5, -60, 1200),
        (20, 88, 700),
        (0, -90, 500),
        (5, 5, 30000),
    ]
    queries = {
        str(circle): Query().where(Geo("geo").within(*circle, "km"))
        for circle in circles
    }
    actual = (
        Collection(PLACE_INDEX, df)
        .label(queries, "circle")
        .select("circle", "id")
        .collect()
    )
    expected = {
        (str(c), place_id)
        for c in circles
        for place_id, *coords in points
        if haversine_m(*c[:2], *coords) <= c[2] * 1000
    }
    assert set(map(tuple, actual)) == expected


def test_only_last_radius_filter_on_a_field_applies(spark):
    df = spark.sql("SELECT 1L AS id, struct(1.2D AS lon, 1.5D AS lat) AS geo")
    far_filter = Geo("geo").within(50, 50, 1, "mi")
    near_filter = Geo("geo").within(1.2, 1.5, 1, "ft")
    queries = {
        "last": Query().where(far_filter, near_filter),
        "and": Query().where(far_filter & near_filter),
    }
    labelled_df = Collection(PLACE_INDEX, df).label(queries, "by")
    assert column(labelled_df, "by") == ["last"]


@pytest.mark.parametrize(
    "circle", [(0, 0, 1, "yd"), (181, 0, 1, "m"), (0, -91, 1, "m"), (0, 0, -1, "m")]
)
def test_radius_filter_rejects_invalid_arguments(circle):
    with pytest.raises(InvalidSearchError):
        Geo("geo").within(*circle)
