"""Tests comparing bitmap index searches with a full scan. All documents, including malformed ones, are synthetic."""

from __future__ import annotations

import math
import random
import re
from datetime import date, datetime

import pytest

from siftwell import (
    Date,
    DateTime,
    Field,
    FieldType,
    Flag,
    Float,
    Geo,
    Index,
    Int,
    Page,
    Query,
    Tag,
    Text,
)
from siftwell.errors import InvalidSearchError
from siftwell.functions.geo import METRES_PER_UNIT
from siftwell.jobs.tables import SCHEMAS
from siftwell.operators import field_postings
from siftwell.operators.catalog import (
    get_definition,
    build_definitions,
    index_from_definition,
)
from siftwell.operators.field_index import FieldIndex
from siftwell.operators.flat_store import decode_collection
from siftwell.operators.saved.fields import (
    field_searches,
    filter_clauses,
    radius_clauses,
)
from siftwell.plans.clauses import CLAUSE_TYPE, build_clauses
from siftwell.plans.filters import AllOf
from siftwell.plans.scope import Scope
from tests.brute_force import haversine_m
from tests.support import assert_same_rows, make_df

FIELDS = [
    Field("name", FieldType.TEXT),
    Field("n", FieldType.FLOAT, sortable=True),
    Field("at", FieldType.TIME),
    Field("rank", FieldType.INTEGER, sortable=True, searchable=False),
    Field("tags", FieldType.TAG_LIST),
    Field("geo", FieldType.POINT),
]
INDEXES = [Index("item", "id", FIELDS, "i:"), Index("other", "id", FIELDS, "i:1")]
NULL = "-9223372036854775807"
LONGITUDES = (-180, -179.9, 0, 12.5, 12.501, 179.9, 181)
TEXTS = {
    "name": ["x", "NULL", ""],
    "n": [
        *map(str, range(-3, 40)),
        *["7"] * 30,
        *[NULL] * 9,
        "-0.0",
        "2.000005",
        "-1e300",
        "n/a",
        "",
    ],
    "at": ["0", "86399", "86400", "86401", NULL],
    "rank": ["1", "2"],
    "tags": ["a", "a,b", "b,,b", "A", "NULL", "c,NULL", "", "true", "a;b"],
    "geo": [f"{lon},{lat}" for lon in LONGITUDES for lat in (-17, 47.25, 89.9, 90)]
    + ["1"],
}
RNG = random.Random(8)
DOCUMENTS = {
    f"i:{n}": {
        name: RNG.choice(values) for name, values in TEXTS.items() if RNG.random() < 0.9
    }
    for n in range(600)
}

FILTERS = [
    (),
    (Int("n").between(0, 7),),
    (Int("n").between(9, 3),),
    (Int("n").at_least(30), Int("n").below(2)),
    (Int("n").above(7) & Int("n").at_most(20),),
    (Int("n").at_least(-1e301),),
    (Int("n").none_of(7, 0), Tag("tags").none_of("b")),
    (Int("n").is_null(),),
    (Int("n").not_null(), ~Int("n").any_of(7)),
    (Float("n").any_of(2),),
    (Date("at").on_day(date(1970, 1, 1)),),
    (DateTime("at").above(datetime(1970, 1, 2)),),
    (Tag("tags").any_of("a"), Tag("tags").any_of("b", "absent")),
    (Tag("tags").any_of(""),),
    (Tag("tags").none_of("a"), Tag("tags").none_of("NULL")),
    (Flag("tags").equals(True) | Int("n").any_of(1),),
    (Geo("geo").within(180, -17, 20, "km"),),
    (~Geo("geo").within(50, 90, 12, "km"),),
    Query().where_raw("-@n:[1 (9] (@tags:{a} | @at:[1 86400])").filters,
]


@pytest.fixture(scope="module")
def store(spark):
    rows = [(key, list(fields.items())) for key, fields in DOCUMENTS.items()] + [
        ("j:1", [("n", "7")])
    ]
    return make_df(spark, SCHEMAS["stored_documents"], rows)


@pytest.fixture(scope="module")
def fields(spark, store, tmp_path_factory):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(field_postings, "LEAF_VALUES", 5)
        return FieldIndex(spark, str(tmp_path_factory.mktemp("fields"))).build(
            store, build_definitions(spark, INDEXES)
        )


@pytest.fixture(scope="module")
def scanned(store, fields):
    return decode_collection(
        index_from_definition(get_definition(fields.definitions(), "item")), store
    )


def test_all_filter_types_match_full_scan(spark, fields, scanned):
    queries = {str(i): Query().where(*filters) for i, filters in enumerate(FILTERS)}
    scope = Scope(scanned.index, scanned.rows.schema)
    requests = [
        (key, "item", build_clauses(AllOf(tuple(q.conditions(scope))), scope), 0, 999)
        for key, q in queries.items()
    ]
    schema = f"search_id string, index_name string, clauses array<{CLAUSE_TYPE}>, _skip long, _end long"
    actual_df = (
        fields.pages(make_df(spark, schema, requests))
        .select("search_id", "doc_key")
        .dropna()
    )
    expected = scanned.label(queries, "search_id").select(actual_df.columns).collect()
    assert len({row.search_id for row in expected}) == len(FILTERS) - 1
    assert_same_rows(actual_df, expected)


def test_pages_match_full_scan_for_each_sort_order(fields, scanned):
    query = Query().where(Tag("tags").none_of("a"))
    searches = {
        "keys": (query, Page(2, 7)),
        "sortable": (query.sort_by("n").returning("name"), Page(3, 30)),
        "other": (query.sort_by("at", descending=True), Page(1, 9)),
        "past the end": (query.sort_by("n"), Page(9, 100)),
    }
    for key, actual_df in fields.search_all("item", searches, keep_total=True).items():
        expected_df = scanned.search(*searches[key], keep_total=True)
        assert (
            actual_df.dtypes == expected_df.dtypes
            and actual_df.collect() == expected_df.collect()
        )


@pytest.mark.parametrize(
    "query",
    [
        Query().matching("x"),
        Query().where(Int("rank").any_of(1)),
        Query().in_keys("i:1"),
        Query().sort_by("x"),
    ],
)
def test_rejects_queries_unsupported_by_postings(fields, query):
    with pytest.raises(InvalidSearchError):
        fields.search("item", query, Page(1, 1))


def test_bitmaps_prefilter_partially_supported_query(fields, scanned):
    range_filter = Int("n").between(0, 7)
    text_or_tag_filter = Text("name").phrase("x") | Tag("tags").any_of("c")
    query = Query().where(range_filter, text_or_tag_filter & Tag("tags").none_of("a"))
    prefiltered = fields.collection("item", query)
    candidates = (
        scanned.matches(Query().where(range_filter, Tag("tags").none_of("a")))
        .select("doc_key")
        .collect()
    )
    assert_same_rows(prefiltered.rows.select("doc_key"), candidates)
    assert_same_rows(
        prefiltered.matches(query), expected := scanned.matches(query).collect()
    )
    assert 0 < len(expected) < len(candidates) < len(DOCUMENTS) / 2
    with pytest.raises(InvalidSearchError, match="score"):
        fields.collection("item", query.with_scores())


def test_prefilter_keeps_all_index_documents_for_text_only_query(fields):
    candidates_df = fields.collection("other", Query().matching("x")).rows.select(
        "doc_key"
    )
    assert_same_rows(
        candidates_df, [(key,) for key in DOCUMENTS if key.startswith("i:1")]
    )


def matches_filters(document, filters):
    or_groups = {}
    for i, (name, kind, negate, low, high, terms) in enumerate(filters):
        text = document.get(name, "")
        if kind == "tag":
            is_match = negate != any(
                (term or "NULL") in text.split(",")
                for term in terms or ()
                if term is not None
            )
        else:
            low = -math.inf if low is None else low
            high = math.inf if high is None else high
            is_match = bool(re.fullmatch(r"[-0-9.e]+", text)) and negate != (
                low <= float(text) <= high
            )
        or_groups.setdefault(
            name if kind == "numeric" and not negate else i, []
        ).append(is_match)
    return all(map(any, or_groups.values()))


def is_within_radius(document, lon, lat, radius, unit):
    point = [float(part) for part in document.get("geo", "0").split(",")]
    if (
        len(point) < 2
        or max(abs(point[0]), abs(lon)) > 180
        or unit not in METRES_PER_UNIT
        or radius is None
    ):
        return False
    return haversine_m(*point, lon, lat) <= radius * METRES_PER_UNIT[unit]


def random_entry():
    bounds = RNG.choices(
        [None, -9223372036854775807.0, -0.0, 7.0, 7.5, 30.0, 86400.0], k=2
    )
    terms = RNG.choice([None, [], ["a", None], ["b", "c"], [""], ["a,b"]])
    name = RNG.choice(["n", "n", "at", "tags", "tags"])
    return (
        name,
        "tag" if name == "tags" else "numeric",
        RNG.random() < 0.4,
        *bounds,
        terms,
    )


def test_saved_searches_match_brute_force(spark, fields, at_any_scale):
    filter_lists = [
        [random_entry() for _ in range(RNG.randint(0, 3))] for _ in range(80)
    ]
    circles = [
        (12.5, 47.25, 0, "m"),
        (12.5, 47.25, 300, "ft"),
        (-180, -17, 7, "mi"),
        (3, 89.95, 9, "km"),
    ]
    circles += [
        (0, 0, 30_000, "km"),
        (0, 90, 5, "yd"),
        (181, -17, 500, "km"),
        (0, 90, -1, "m"),
        (0, 90, None, "m"),
    ]
    searches = [{"filters": filters or None} for filters in filter_lists]
    searches += [
        dict(zip(("lon", "lat", "radius", "unit"), circle), kind="geo")
        for circle in circles
    ]
    matches = [
        [
            key
            for key, document in DOCUMENTS.items()
            if matches_filters(document, filters)
        ]
        for filters in filter_lists
    ]
    matches += [
        [
            key
            for key, document in DOCUMENTS.items()
            if is_within_radius(document, *circle)
        ]
        for circle in circles
    ]
    expected = []
    for search_id, keys in enumerate(matches):
        page_keys = sorted(keys)[search_id % 3 * 20 :][:20]
        expected.append(
            (
                search_id,
                len(keys),
                page_keys,
                [DOCUMENTS[key].get("name") for key in page_keys],
            )
        )

    invalid = [
        {"filters": [(name, "numeric", False, None, None, None)]}
        for name in ("rank", "tags", "unknown")
    ]
    defaults = {"entity": "item", "kind": "filter", "page_size": 20}
    rows = [
        defaults | {"search_id": n, "page_no": 1 + n % 3} | search
        for n, search in enumerate(searches + invalid)
    ]
    searches_df = make_df(
        spark, SCHEMAS["saved_searches"], [*rows, defaults | {"search_id": -1}]
    )
    filters_df = filter_clauses(
        searches_df.where("kind = 'filter'"), fields.definitions()
    )
    clauses_df = filters_df.union(
        radius_clauses(searches_df.where("kind = 'geo'"), "item", "geo")
    )
    assert_same_rows(field_searches(clauses_df, fields, "name"), expected)


def test_pages_span_blocks_and_range_filter_checks_only_boundary_buckets(
    spark, tmp_path, monkeypatch
):
    pairs_expr = "array(struct('n', string(id * 7919 % 70000)), struct('tags', IF(id % 2 = 0, 'a,b;c', 'c')))"
    cast_expr = (
        f"CAST({pairs_expr} AS array<struct<name:string,value:string>>) AS pairs"
    )
    store = spark.range(70_000).selectExpr(
        "format_string('i:%05d', id) AS doc_key", cast_expr
    )
    index = FieldIndex(spark, str(tmp_path)).build(
        store, build_definitions(spark, INDEXES[:1]), {"tags": ";"}
    )

    candidate_dfs = []
    original = field_postings.FieldPostings.candidates
    monkeypatch.setattr(
        field_postings.FieldPostings,
        "candidates",
        lambda *args: candidate_dfs.append(original(*args)) or candidate_dfs[-1],
    )
    query = (
        Query()
        .where(Int("n").between(1000, 66_000), Tag("tags").any_of("a,b"))
        .returning("n")
    )
    actual_df = index.search("item", query, Page(16, 1000))
    ids = [n for n in range(0, 70_000, 2) if 1000 <= n * 7919 % 70_000 <= 66_000]
    assert ids[15_000] < 32_768 < ids[15_999] and candidate_dfs[0].count() <= (
        2 * 70_000 / field_postings.BANDS
    )
    expected = [
        (f"i:{n:05d}", n * 7919 % 70_000, pos, len(ids)) for pos, n in enumerate(ids, 1)
    ]
    assert actual_df.collect() == expected[15_000:16_000]
