"""Tests that inverted index searches return the same results as a full scan."""

from __future__ import annotations

from dataclasses import replace

import pytest

from siftwell import (
    Collection,
    Field,
    FieldType,
    Int,
    InvalidSearchError,
    Page,
    Query,
    Text,
)
from siftwell.functions.terms import Word
from siftwell.operators.inverted import InvertedIndex
from siftwell.operators.saved.indexed import indexed_searches
from tests import notes
from tests.brute_force import bm25, contains_phrase, split
from tests.support import assert_same_rows, column, make_df, get_physical_plan

FIELDS = [
    Field("title", FieldType.TEXT, weight=2),
    Field("body", FieldType.TEXT, stem=True),
]
INDEX = replace(
    notes.INDEX,
    fields=[*FIELDS, Field("n", FieldType.INTEGER)],
    stop_words=["of", "the"],
)
EXTRA = [
    (500, None, "edge big dark forest"),
    (501, "", "edge forest"),
    (502, "edge", "Forests edge the of forest"),
]
ROWS = [(*note, note[0] % 5) for note in notes.NOTES + EXTRA]

QUERIES = {
    "words": Query().matching("B the c++").where(Int("n").above(0)),
    "phrase": Query().where(Text("body").phrase("a A the b")),
    "patterns": Query().where_raw("(@title:ab* | %c+% | *y) -É ~null"),
    "without": Query().where(Text().no_phrase("a"), Text("title").phrase("", "b")),
    "near": Query().matching("a b c").near(3, in_order=True),
    "stemmed": Query().matching("forests"),
    "no text": Query().where(Int("n").any_of(1)).sort_by("n", descending=True),
}


@pytest.fixture(scope="module")
def table(spark):
    return make_df(spark, f"{notes.SCHEMA}, n long", ROWS)


@pytest.fixture(scope="module")
def inverted(spark, table, tmp_path_factory):
    return InvertedIndex(spark, str(tmp_path_factory.mktemp("inverted")), INDEX).build(
        table
    )


@pytest.mark.parametrize("name", QUERIES)
def test_results_scores_and_pages_match_full_scan(table, inverted, name):
    query = QUERIES[name].returning("n")
    full_scan = Collection(INDEX, table)
    expected = full_scan.search(query.explain_scores(), Page(1, 30)).collect()
    assert expected
    assert_same_rows(inverted.search(query.explain_scores(), Page(1, 30)), expected)
    assert_same_rows(
        inverted.collection(query).matches(QUERIES[name]), full_scan.matches(query)
    )


def test_phrase_matching_ignores_stop_word_positions(inverted):
    assert column(
        inverted.search(Query().where(Text().phrase("edge of the forest")), Page(1, 9)),
        "id",
    ) == [501, 502]


def test_text_is_not_stored_and_term_lookup_prunes_partitions(inverted):
    assert "string" not in inverted.documents().schema.simpleString()
    plan = get_physical_plan(inverted.postings.lookup([Word("ab")]))
    assert "PartitionFilters: [isnotnull(bucket" in plan and "EqualTo(term,ab)" in plan


@pytest.mark.parametrize(
    "query",
    [Query().sort_by("title"), Query().returning("body"), Query().keep_stop_words()],
)
def test_rejects_queries_requiring_unstored_data(inverted, query):
    with pytest.raises(InvalidSearchError):
        inverted.collection(query)


def test_saved_searches_match_brute_force(spark, inverted, at_any_scale):
    texts = [
        "a",
        "B  a",
        "a a",
        "a the b",
        "c++ É ab",
        "edge of forest",
        "absent a",
        "the",
        "",
        None,
    ]
    pages = [(1, 5), (3, 2), (2, 10_000)]
    searches = [
        (kind, text, *page)
        for kind in ("terms", "phrase")
        for text in texts
        for page in pages
    ]
    corpora = [
        [[t for t in split(row[col_idx]) if t not in INDEX.stop_words] for row in ROWS]
        for col_idx in (1, 2)
    ]

    expected = []
    for search_id, (kind, text, page_no, page_size) in enumerate(searches):
        terms, matches = [
            term for term in split(text) if term not in INDEX.stop_words
        ], []
        for row, title, body in zip(ROWS, *corpora):
            is_match = (
                set(terms) <= {*title, *body}
                if kind == "terms"
                else contains_phrase([*title, "", *body], terms)
            )
            if terms and is_match and row[3] > 0:
                score = sum(
                    2 * bm25(title, term, corpora[0]) + bm25(body, term, corpora[1])
                    for term in set(terms)
                )
                matches.append((row[0], score))
        ranked = list(
            enumerate(
                sorted(matches, key=lambda match: (-round(match[1], 9), match[0])), 1
            )
        )
        page_matches = ranked[(page_no - 1) * page_size : page_no * page_size] or [
            (None, (None, None))
        ]
        expected += [
            (search_id, pos, *match, len(matches)) for pos, match in page_matches
        ]

    schema = (
        "search_id long, kind string, query_text string, page_no int, page_size int"
    )
    searches_df = make_df(
        spark,
        schema,
        [(n, *search) for n, search in enumerate([*searches, ("terms", "a", 0, 5)])],
    )
    assert_same_rows(
        indexed_searches(
            searches_df, inverted, Query().where(Int("n").above(0)).with_scores()
        ),
        expected,
    )
