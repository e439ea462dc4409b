"""Test sorting, pagination, counts, soft deletes, validation and reference loading."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, desc

from siftwell import (
    Collection,
    Field,
    FieldType,
    Geo,
    Index,
    Int,
    InvalidIndexError,
    InvalidSearchError,
    Page,
    Query,
    Reference,
    References,
    Tag,
    Text,
)
from siftwell.operators import collection, pages
from siftwell.operators.facets import facet_counts
from siftwell.operators.page_export import export_pages, read_page
from siftwell.operators.references import load_references
from siftwell.plans.paging import SortKey, descending
from siftwell.schema import entity_key_prefix
from siftwell.sources.scratch import materialize, pin
from siftwell.sources.table import Table
from tests.support import assert_same_rows, column, make_df, get_physical_plan

FIELDS = [
    Field("n", FieldType.INTEGER),
    Field("name", FieldType.TEXT),
    Field("team", FieldType.REFERENCE),
]
INDEX = Index(
    "user",
    "id",
    [*FIELDS, Field("gone", FieldType.DELETE_FLAG)],
    key_prefix="u:",
    soft_delete="gone",
)
SCHEMA = (
    "id long, n long, name string, team long, clubs array<long>, note string, gone long"
)
ROWS = [
    (1, 3, "b", 10, [20, 10, 99, 20], "first", 0),
    (2, 1, "É", 20, [], "second", 0),
    (3, 3, "Z", 10, None, "third", 0),
    (4, None, None, 99, [10], "fourth", 0),
    (5, 2, "a", None, [20], "fifth", 5),
]


@pytest.fixture(scope="module")
def users(spark):
    return Collection(INDEX, make_df(spark, SCHEMA, ROWS))


@pytest.fixture(scope="module")
def teams(spark):
    return make_df(
        spark,
        "team_id long, title string, rival long",
        [(10, "red", 20), (20, None, None)],
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (Query(), [1, 2, 3, 4]),
        (Query().sort_by("n"), [4, 2, 1, 3]),
        (Query().sort_by("n", descending=True), [3, 1, 2, 4]),
        (Query().sort_by("n").sort_by("name"), [4, 3, 1, 2]),
    ],
)
def test_sort_order(users, query, expected):
    assert column(users.ids(query, Page(1, 10)), "id", "pos") == expected
    assert column(users.ranked(query), "id", "pos") == expected


def test_page_includes_positions_and_total(users):
    assert_same_rows(users.ids(Query(), Page(2, 3)), [(4, 4, 4)])
    assert_same_rows(users.keys(Query(), Page(2, 3)), [("u:4", 4, 4)])
    assert_same_rows(users.ids(Query(), Page(3, 3)), [(None, None, 4)])
    assert users.search(Query(), Page(3, 3)).isEmpty()


def test_out_of_range_page_can_keep_total(users, at_any_scale):
    query = Query().returning("n")
    assert_same_rows(
        users.search(query, Page(3, 3), keep_total=True), [(None, None, None, None, 4)]
    )
    assert_same_rows(
        users.search(query, Page(2, 3), keep_total=True),
        users.search(query, Page(2, 3)),
    )
    assert_same_rows(
        users.keys(query, Page(9000, 3), keep_total=True), [(None, None, 4)]
    )


@pytest.fixture
def written_sizes(monkeypatch):
    """Record the row count of each DataFrame materialized during pagination."""
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(pages, "materialize", materialize_and_count)
    return row_counts


def test_deep_pagination_sorts_only_the_range_containing_the_page(spark, written_sizes):
    df = spark.range(70_000).selectExpr("id", "id % 7 AS n")
    page_df = Collection(INDEX, df).search(
        Query().sort_by("n", descending=True), Page(20_001, 3)
    )
    assert_same_rows(
        page_df.select("pos", "id", "total"),
        [(60_001 + k, 69_993 - 7 * k, 70_000) for k in range(3)],
    )
    assert 0 < sum(written_sizes) < 2000


@pytest.mark.parametrize("number", [1, 40, 286, 287])
def test_pages_with_mixed_sort_directions_and_nulls_match_full_sort(
    spark, at_scale, number
):
    df = spark.range(2000).selectExpr(
        "id", "nullif(id % 5, 0) AS n", "nullif(string(id % 3), '1') AS name"
    )
    page_df = pages.take_page(
        df, [descending("n"), SortKey("name"), descending("id")], Page(number, 7)
    )
    expected = [row.id for row in df.orderBy(desc("n"), "name", desc("id")).collect()]
    assert column(page_df, "id", "pos") == expected[(number - 1) * 7 : number * 7]


def test_first_page_of_large_table_uses_multilevel_merge_of_ids(
    spark, monkeypatch, written_sizes
):
    plans = []
    monkeypatch.setattr(pages, "scan_tasks", lambda df: 800_000)
    monkeypatch.setattr(
        collection, "pin", lambda df: plans.append(get_physical_plan(df)) or pin(df)
    )
    source_df = materialize(
        spark.range(3000).selectExpr("id", "id % 7 AS n", "'text ' || id AS note")
    )
    page_df = Collection(INDEX, source_df).search(
        Query().sort_by("n").returning("note"), Page(1, 10)
    )
    assert_same_rows(
        page_df.drop("doc_key"),
        [(7 * k, f"text {7 * k}", k + 1, 3000) for k in range(10)],
    )
    assert (
        not written_sizes
        and "rangepartitioning" not in plans[0]
        and "note" not in plans[0]
    )
    assert re.search(r"hashpartitioning\(.*, 40\)", plans[0])


def test_filters_on_field_name_and_column_name_combine_with_or(spark):
    index = Index("user", "user_id", [Field("id", FieldType.INTEGER, column="user_id")])
    query = Query().where(Int("id").any_of(1), Int("user_id").any_of(2))
    assert column(
        Collection(index, spark.range(5).toDF("user_id")).matches(query), "user_id"
    ) == [1, 2]


def test_soft_deleted_rows_by_scope(users):
    def count_matches(collection, query):
        return collection.count(query).first().total

    assert count_matches(users, Query()) == 4
    assert [
        count_matches(users, Query().with_deleted()),
        count_matches(users.by_index_name(), Query()),
    ] == [5, 5]
    unflagged = Collection(replace(INDEX, fields=FIELDS), users.rows)
    assert [
        count_matches(unflagged, Query().with_deleted()),
        count_matches(unflagged.by_index_name(), Query()),
    ] == [4, 4]


def test_in_keys_restricts_matches(users):
    query = Query().in_keys("u:1", "u:02", "v:3", "u:5", "u:" + "9" * 30).in_keys("u:4")
    assert column(users.matches(query), "id") == [1, 4]
    stored = Collection(INDEX, users.matches(Query()))
    assert column(stored.matches(query), "id") == [1, 4]


def test_returned_fields(users):
    page_df = users.search(Query().returning("note", "n"), Page(1, 1))
    assert page_df.columns == ["doc_key", "id", "note", "n", "pos", "total"]
    assert users.matches(Query()).columns == ["doc_key", *users.rows.columns]


def test_first_always_returns_one_row(users):
    assert_same_rows(
        users.first(Query().where(Int("n").any_of(3))).select("found", "id"),
        [(True, 1)],
    )
    assert_same_rows(
        users.first(Query().where(Int("n").any_of(8))).select("found", "id"),
        [(False, None)],
    )


def test_loads_references_for_page_and_all_matches(users, teams, at_any_scale):
    references = [
        Reference("own", "team", teams, "team_id"),
        Reference("foe", "own.rival", teams, "team_id"),
        Reference("joined", "clubs", teams, "team_id"),
    ]
    expected = [
        (1, "red", 20, [20, 10, 20]),
        (2, None, None, []),
        (3, "red", 20, []),
        (4, None, None, [10]),
    ]
    page_df = users.search(Query(), Page(1, 9), references)
    for loaded_df in page_df, load_references(users.matches(Query()), "id", references):
        assert_same_rows(
            loaded_df.select("id", "own.title", "foe.team_id", "joined.team_id"),
            expected,
        )


def test_loading_references_preserves_sort_order(users, teams, at_scale):
    references = [
        Reference("own", "team", teams, "team_id"),
        Reference("joined", "clubs", teams, "team_id"),
    ]
    page_df = users.search(
        Query().sort_by("n", descending=True), Page(1, 9), references
    )
    assert [row.id for row in page_df.collect()] == [3, 1, 2, 4]


@pytest.mark.parametrize(
    ("query", "message"),
    [
        (Query().where(Int("height").any_of(1)), "unknown field height"),
        (Query().where(Text("note").phrase("x")), "note is not indexed"),
        (
            Query().where(Tag("n").none_of("x")),
            "tag filter is not allowed on the numeric field n",
        ),
        (Query().where(Int("name").none_of(1)), "numeric filter is not allowed"),
        (Query().where(Geo("n").within(0, 0, 1, "m")), "geo filter is not allowed"),
        (Query().where(References("name").any_of(1)), "no list of references"),
        (Query().matching("x").in_fields("n"), "text filter is not allowed"),
        (Query().sort_by("note"), "note is not indexed"),
        (Query().returning("height"), "unknown field height"),
    ],
)
def test_rejects_query_incompatible_with_index(users, query, message):
    with pytest.raises(InvalidSearchError, match=message):
        users.search(query, Page(1, 1))


def test_rejects_missing_or_invalid_page(users):
    with pytest.raises(InvalidSearchError, match="needs a page"):
        users.search(Query(), None)
    for number, size in [(1, 10_001), (0, 10), (1, None)]:
        with pytest.raises(InvalidSearchError):
            Page(number, size)


def test_queries_are_immutable():
    query = Query()
    query.where(Int("n").any_of(1)).sort_by("n").with_deleted().in_fields("name")
    assert query == Query()


def test_index_default_prefix_and_validation():
    assert (
        entity_key_prefix("profile")
        == "1900e:"
        == Index("profile", "id", FIELDS).key_prefix
    )
    for build_index in (
        lambda: Index("x", "id", []),
        lambda: INDEX.plus(FIELDS[0]),
        lambda: INDEX.only("height"),
    ):
        with pytest.raises(InvalidIndexError):
            build_index()


def test_exported_pages_match_search_results(spark, tmp_path, at_scale):
    collection = Collection(
        INDEX, spark.range(2500).selectExpr("id", "nullif(id % 3, 0) AS n")
    )
    query = Query().sort_by("n", descending=True)
    table = Table(spark, str(tmp_path))
    assert export_pages(collection.ranked(query), 2, table).count() == 2500
    for number in (1, 1000, 1001, 1250, 1251):
        expected_ids = column(collection.search(query, Page(number, 2)), "id", "pos")
        assert [row.id for row in read_page(table, number).collect()] == expected_ids


def test_facet_counts(spark):
    rows = [("a", ["x", "x", ""]), (None, ["x", None, "y"]), ("b", None)]
    df = make_df(spark, "kind string, tags array<string>", rows)
    counts_df = facet_counts(df, {"kind": col("kind"), "tag": col("tags")}, top=2)
    expected = [
        ("kind", 1, None, 1, 3),
        ("kind", 2, "a", 1, 3),
        ("tag", 1, "x", 2, 3),
        ("tag", 2, "y", 1, 3),
    ]
    assert_same_rows(counts_df, expected)
