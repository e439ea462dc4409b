"""Tests for join-based batch search, compared with individual searches and brute-force results."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest

from siftwell import Collection, Field, FieldType, Index, Query
from siftwell.functions.inflection import get_language, apply_suffix_rules
from siftwell.jobs import saved
from siftwell.jobs.tables import SCHEMAS
from siftwell.operators.saved import conditions
from siftwell.operators.saved.conditions import (
    CONDITION_SCHEMA,
    ConditionJoin,
    build_condition_row,
)
from siftwell.operators.saved.raw import raw_searches
from siftwell.plans.scope import Scope
from siftwell.plans.syntax import parse_search
from tests import notes, test_syntax
from tests.brute_force import split
from tests.support import make_df, write_tables

# All searches, posts and articles below are synthetic test data.
CLAUSES = [
    *"a b the É c++ ab* *b, *+* a*, ab,* *c++ x\\*y %ab% %%null%% %absent% absent @title:c @body:a".split(),
    *('"a b"', '"c the a"', '"the"', '@title:""'),
]


def run_searches(spark, query_texts, index, documents_df):
    """Return a mapping from each query text to the sorted IDs of all matching documents."""
    searches_df = make_df(
        spark,
        SCHEMAS["raw_searches"],
        [(n, text, 1, 500) for n, text in enumerate(query_texts)],
    )
    results = raw_searches(searches_df, index, documents_df).collect()
    assert all(row.error is None and row.total == len(row.page_ids) for row in results)
    return {query_texts[row.search_id]: sorted(row.page_ids) for row in results}


def random_search(rng, depth):
    if depth == 0 or rng.random() < 0.2:
        return rng.choice(CLAUSES)
    operands = [
        rng.choice(["", "", "", "-", "~"]) + random_search(rng, depth - 1)
        for _ in range(2)
    ]
    return f"({rng.choice([' ', ' | ']).join(operands)})"


def test_all_syntax_forms_return_expected_matches(spark):
    df = make_df(spark, test_syntax.SCHEMA, test_syntax.ROWS)
    assert (
        run_searches(spark, list(test_syntax.SEARCH_CASES), test_syntax.INDEX, df)
        == test_syntax.SEARCH_CASES
    )


def test_batch_of_random_nested_searches_matches_individual_searches(spark):
    rng = random.Random(3)
    index = replace(notes.INDEX, stop_words=["the"])
    texts = [*CLAUSES, *(random_search(rng, 3) for _ in range(25))]
    df = make_df(spark, notes.SCHEMA, notes.NOTES)
    matches = (
        Collection(index, df)
        .label({text: Query().where_raw(text) for text in texts}, "text")
        .collect()
    )
    expected = {
        text: sorted(row.id for row in matches if row.text == text) for text in texts
    }
    assert run_searches(spark, texts, index, df) == expected


def test_anchors_and_bounds_preserve_boundary_matches(spark):
    fields = [
        Field("body", FieldType.TEXT),
        Field("tier", FieldType.TAG),
        Field("n", FieldType.INTEGER),
    ]
    rows = [
        (1, "xarden", "pro", 2**60),
        (2, "garde", None, 2**60 + 1),
        (3, "garxden 🌿🌿ab", "free", None),
    ]
    expected = {
        "%garden%": [1, 2, 3],
        "🌿🌿a* | gar* | *den": [1, 2, 3],
        "*🌿ab": [3],
        "@tier:{NULL | pro}": [1, 2],
        f"@n:[({2**60} +inf]": [2],
        f"@n:[-inf {2**60}]": [1, 3],
    }
    df = make_df(spark, "id long, body string, tier string, n long", rows)
    assert (
        run_searches(spark, list(expected), Index("note", "id", fields), df) == expected
    )


def test_null_arrays_and_null_tags_do_not_drop_documents(spark):
    index = Index(
        "note", "id", [Field("body", FieldType.TEXT), Field("tags", FieldType.TAG_LIST)]
    )
    rows = [
        (1, "river boat", None),
        (2, "river boat", [None, "news"]),
        (3, None, ["news"]),
    ]
    df = make_df(spark, "id long, body string, tags array<string>", rows)
    expected = {
        "river | boat": [1, 2],
        "-@tags:{news}": [1],
        "@tags:{NULL}": [1, 2],
        "boat | @tags:{news}": [1, 2, 3],
    }
    assert run_searches(spark, list(expected), index, df) == expected


def test_broad_searches_skip_pairwise_evaluation(spark, monkeypatch):
    monkeypatch.setattr(
        ConditionJoin,
        "pairs",
        lambda *_, **__: pytest.fail("documents were paired with searches"),
    )
    df = make_df(
        spark,
        notes.SCHEMA,
        [(n, "old river", "stone bridge" if n % 2 else "boats") for n in range(400)],
    )
    even_ids = list(range(0, 400, 2))
    odd_ids = list(range(1, 400, 2))
    expected = {
        'riv* "stone bridge"': odd_ids,
        "%rover% -*idg*": even_ids,
        "-%boat% ~old": odd_ids,
    }
    assert run_searches(spark, list(expected), notes.INDEX, df) == expected


def test_block_and_pairwise_evaluation_return_same_pages(spark, monkeypatch):
    types = {
        "n": FieldType.INTEGER,
        "x": FieldType.FLOAT,
        "big": FieldType.INTEGER,
        "tags": FieldType.TAG_LIST,
    }
    rng = random.Random(8)
    index = replace(notes.INDEX, stop_words=["the"]).plus(
        *map(Field, types, types.values())
    )
    values = [
        (None, -2, 3, 2**60, 2**60 + 1),
        (None, 0.5, 3.0, float("nan")),
        (None, [], ["a b", None], ["c"]),
    ]
    edge_cases = [
        (-1, "🌿a a\0", "a the\tthe b"),
        (-1, "🌿a a\0", "a the\tthe b"),
        (None, "a", "b"),
    ]
    rows = [(*note, *map(rng.choice, values)) for note in [*notes.NOTES, *edge_cases]]
    df = make_df(spark, f"{notes.SCHEMA}, n long, x double, tags array<string>", rows)
    df = df.selectExpr("*", "CAST(n AS decimal(20, 0)) AS big")
    texts = [*CLAUSES, *(random_search(rng, 3) for _ in range(40))]
    texts += ["*", "**", "%a%", "%🌿b%", "%%%abc%%%", "a*b*,"]
    texts += [
        f"{sign}@{name}:[({low} +inf] ~a"
        for sign in " -"
        for name in ("n", "x", "big")
        for low in (0.5, 2**60)
    ]
    texts += ["@tags:{a b | NULL}", "-@tags:{c} | b", "@n:[-2 3] @x:[-inf 3]"]
    searches_df = make_df(
        spark,
        SCHEMAS["raw_searches"],
        [(n, text, 1, 500) for n, text in enumerate(texts)],
    )
    block_results = sorted(raw_searches(searches_df, index, df).collect())
    monkeypatch.setattr(conditions, "MAX_BLOCK_CHECKS", 0)
    assert block_results == sorted(raw_searches(searches_df, index, df).collect())
    assert not any(row.error for row in block_results)


def count_candidate_pairs(spark, texts, index, documents_df):
    scope = Scope(index, documents_df.schema)
    conditions_df = make_df(
        spark,
        CONDITION_SCHEMA,
        [build_condition_row(parse_search(text), scope) for text in texts],
    )
    join = ConditionJoin(conditions_df, scope, documents_df)
    return join.pairs().count() + join.pairs(by_default=True).count()


def test_selective_searches_join_only_relevant_documents(spark):
    df = make_df(
        spark, notes.SCHEMA, [(n, "the", f"the word{n % 1000}") for n in range(3000)]
    )
    assert (
        count_candidate_pairs(
            spark,
            [f"the (word{n} | other{n}) -rare" for n in range(1000)],
            notes.INDEX,
            df,
        )
        == 3000
    )


def test_ranges_negations_and_short_patterns_join_only_relevant_documents(spark):
    index = notes.INDEX.plus(Field("n", FieldType.INTEGER))
    words = [chr(0x4E00 + n) * 3 for n in range(1000)]
    df = make_df(
        spark,
        f"{notes.SCHEMA}, n long",
        [(n, "the", words[n % 1000], n) for n in range(3000)],
    )
    templates = [
        "-{0}",
        "%{0}%",
        "*{0:.2}*",
        "@n:[{1} {2}]",
        "-@n:[{1} {2}]",
        "-%{0}% ~{0}",
        "-absent | {0}",
    ]
    texts = [
        templates[n % len(templates)].format(word, 3 * n, 3 * n + 2)
        for n, word in enumerate(words)
    ]
    assert count_candidate_pairs(spark, texts, index, df) == 3000


def test_negation_and_range_pages_match_brute_force(spark, at_any_scale):
    index = notes.INDEX.plus(Field("n", FieldType.INTEGER))
    rng = random.Random(6)
    rows = [
        (3 * n - 50, *texts, rng.choice([None, rng.randint(-9, 9), 10**n % 977]))
        for n, *texts in notes.NOTES
    ]
    # Query text -> (predicate on a document's tokens and numeric value, terms used for ranking).
    searches = {
        "*": (lambda tokens, n: True, ""),
        "-a": (lambda tokens, n: "a" not in tokens, ""),
        "-absent ~b ~c": (lambda tokens, n: True, "bc"),
        "c | -(a b)": (
            lambda tokens, n: "c" in tokens or not {"a", "b"} <= tokens,
            "c",
        ),
        "-*b*": (lambda tokens, n: not any("b" in token for token in tokens), ""),
        "-@n:[-3 (4]": (lambda tokens, n: n is None or not -3 <= n < 4, ""),
        "@n:[-inf 0] -a": (
            lambda tokens, n: (n is None or n <= 0) and "a" not in tokens,
            "",
        ),
        "@n:[(8.5 +inf] | a": (lambda tokens, n: (n or 0) > 8.5 or "a" in tokens, "a"),
    }
    requests = [
        (text, *page)
        for text in searches
        for page in ((1, 5), (2 + len(text) % 7, 40), (5000, 10_000))
    ]
    expected = []
    for search_id, (text, page_no, page_size) in enumerate(requests):
        predicate, terms = searches[text]
        docs = {
            row_id: ({*split(title), *split(body)}, n)
            for row_id, title, body, n in rows
        }
        ranked = sorted(
            (-len(tokens & set(terms)), row_id)
            for row_id, (tokens, n) in docs.items()
            if predicate(tokens, n)
        )
        expected.append(
            (
                search_id,
                len(ranked),
                [
                    row_id
                    for _, row_id in ranked[(page_no - 1) * page_size :][:page_size]
                ],
                None,
            )
        )
    searches_df = make_df(
        spark,
        SCHEMAS["raw_searches"],
        [(n, *search) for n, search in enumerate(requests)],
    )
    assert (
        sorted(
            raw_searches(
                searches_df, index, make_df(spark, f"{notes.SCHEMA}, n long", rows)
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("texts", [[], [None, "(a"]])
def test_returns_only_errors_when_no_search_is_valid(spark, texts):
    searches_df = make_df(
        spark,
        SCHEMAS["raw_searches"],
        [(n, text, 1, 5) for n, text in enumerate(texts)],
    )
    results = raw_searches(
        searches_df, notes.INDEX, make_df(spark, notes.SCHEMA, notes.NOTES)
    ).collect()
    assert len(results) == len(texts) and all(
        row.error and row.total is None for row in results
    )


def test_raw_search_pages_are_ranked_by_matched_term_count(spark, tmp_path):
    posts = [
        (1, "river", 0),
        (2, "river boat", 0),
        (3, "river boat", 3),
        (4, None, 0),
        (5, "stone river", 0),
    ]
    searches = [
        ("river ~boat", 1),
        ("river ~boat", 2),
        ("-(river -stone)", 1),
        ("@title:[1 5]", 1),
    ]
    tables = {
        "posts": [
            dict(zip(("post_id", "body", "soft_delete"), post)) for post in posts
        ],
        "raw_searches": [(n, *search, 2) for n, search in enumerate(searches)],
    }
    assert sorted(
        saved.nested_query_search(spark, write_tables(tmp_path, tables)).collect()
    ) == [
        (0, 3, [2, 1], None),
        (1, 3, [5], None),
        (2, 2, [4, 5], None),
        (3, None, None, "a numeric filter is not allowed on the text field title"),
    ]


def test_stemming_uses_search_language_or_falls_back_to_article_language(
    spark, tmp_path
):
    articles = [
        (1, "fr", "Chevaux", None),
        (2, "FR", None, "un cheval"),
        (3, "en", "chevaux", "hoping"),
        (4, "xx", None, "hopes"),
        (5, None, "hopping", "cheval"),
    ]
    searches = {
        ("cheval", None, False): [1, 2, 5],
        ("cheval", "FR", None): [1, 2, 3, 5],
        ("cheval", "fr", True): [2, 5],
        ("hope", None, None): [3, 4],
        ("hope chevaux", "en", False): [3],
        ("hope", "xx", False): None,
        (" ", None, False): None,
    }
    tables = {
        "articles": articles,
        "article_searches": [(n, *search) for n, search in enumerate(searches)],
        "word_endings": [
            (1, "fr", "aux", "al"),
            (2, "fr", "x", ""),
            (3, "fr", "aux", "al"),
        ],
    }
    results = sorted(
        saved.stemmed_article_search(spark, write_tables(tmp_path, tables)).collect()
    )
    assert [row.page_ids for row in results] == list(searches.values())
    assert [bool(row.error) for row in results] == [
        ids is None for ids in searches.values()
    ]


def test_suffix_rules_override_or_add_languages():
    languages = apply_suffix_rules(
        [("ES", "ces", "z"), ("spanish", "s", ""), ("it", "i", "o")]
    )
    assert get_language("es", languages).other_forms("nariz") == ("narices", "narizs")
    assert get_language("it", languages).other_forms("libri") == ("libro",)
    assert get_language("en", languages) == get_language("en")
