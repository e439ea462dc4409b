"""Test parsing of raw query strings and expressions. The malformed inputs are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import collect_list, sort_array

from siftwell import (
    Collection,
    Field,
    FieldType,
    Index,
    Int,
    InvalidSearchError,
    Page,
    Query,
)
from siftwell.plans.expressions import to_sql
from tests.support import column, make_df

INDEX = Index(
    "post",
    "id",
    [
        Field("title", FieldType.TEXT),
        Field("body", FieldType.TEXT),
        Field("tags", FieldType.TAG_LIST),
        Field("views", FieldType.INTEGER),
        Field("geo", FieldType.POINT),
    ],
)
SCHEMA = "id long, title string, body string, tags array<string>, views long, geo struct<lon:double,lat:double>"
ROWS = [
    (
        1,
        "Copper kettle",
        "by the river",
        ["news", "q&a"],
        100,
        {"lon": 1.0, "lat": 1.0},
    ),
    (
        2,
        "Kettle",
        "copper boat on the river-side",
        ["open source"],
        200,
        {"lon": 9.0, "lat": 9.0},
    ),
    (3, "Garden", "rover and anchor", ["a|b"], None, None),
    (4, None, "gardens 50% (off)", [], 5, None),
]
SEARCH_CASES = {
    "*": [1, 2, 3, 4],
    "copper KETTLE": [1, 2],
    '"copper kettle"': [1],
    "copper boat | garden": [2, 3],
    "copper (boat | river)": [1, 2],
    "kettle -boat": [1],
    "-(kettle | garden)": [4],
    "kettle ~boat": [1, 2],
    "gard*": [3, 4],
    "*side": [2],
    "river-side": [2],
    "%river%": [1, 3],
    "%%kettler%% 50%": [],
    r"50% \(off\)": [4],
    "@title:copper": [1],
    "@title: kettle boat": [2],
    "@title|body:(anchor|boat)": [2, 3],
    '@title:""': [4],
    "-@body:boat @title:(kettle|garden)": [1, 3],
    "@views:[100 +inf]": [1, 2],
    "@views:[(100 200]": [2],
    "@views:[-inf (100]": [3, 4],
    "@views:[4.5 1e2]": [1, 4],
    "@views:[0 150] @views:[50 250]": [1],
    r"@tags:{ q\&a | open source }": [1, 2],
    r"@tags:{a\|b}": [3],
    "@geo:[1 1.1 20 km]": [1],
}


@pytest.fixture(scope="module")
def posts(spark):
    return Collection(INDEX, make_df(spark, SCHEMA, ROWS))


@pytest.fixture(scope="module")
def found(posts):
    labelled_df = posts.label(
        {text: Query().where_raw(text) for text in SEARCH_CASES}, "text"
    )
    return dict(
        labelled_df.groupBy("text").agg(sort_array(collect_list("id"))).collect()
    )


@pytest.mark.parametrize("text", SEARCH_CASES)
def test_raw_query_returns_expected_ids(found, text):
    assert found.get(text, []) == SEARCH_CASES[text]


def test_raw_query_intersects_with_typed_filters(posts):
    query = (
        Query()
        .where(Int("views").at_least(150))
        .where_raw("kettle | garden")
        .where_raw("@views:[0 +inf]")
    )
    assert column(posts.matches(query), "id") == [2]


def test_optional_term_boosts_score(posts):
    assert column(
        posts.search(Query().where_raw("copper ~river").with_scores(), Page(1, 5)),
        "id",
        "pos",
    ) == [1, 2]
    assert column(
        posts.search(Query().where_raw("copper ~boat").with_scores(), Page(1, 5)),
        "id",
        "pos",
    ) == [2, 1]


@pytest.mark.parametrize(
    "text",
    [
        "",
        "a |",
        "(a",
        "a)",
        "()",
        '"open',
        "@title:",
        "-",
        "{news}",
        "[1 2]",
        "@views:[1]",
        "@views:[a b]",
        "(" * 500,
    ],
)
def test_malformed_query_is_rejected(text):
    with pytest.raises(InvalidSearchError):
        Query().where_raw(text)


def test_shorthands_are_not_expanded_inside_string_literals():
    sql = to_sql("exists(@a)&&@b == 'x@y || it\\'s' || exists(c, v -> v)")
    assert (
        sql
        == "CAST(`a` IS NOT NULL AS INT) AND `b` == 'x@y || it\\'s'  OR  exists(c, v -> v)"
    )
