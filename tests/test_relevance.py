"""Test scores, snippets, postings and learned weights against brute-force implementations on synthetic text."""

from __future__ import annotations

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from siftwell import Collection, InvalidSearchError, Page, Query, Text
from siftwell.functions.proximity import Proximity
from siftwell.operators.documents import tokenize_documents
from siftwell.operators.postings import postings, build_term_dictionary
from siftwell.operators.term_estimates import find_frequent_terms
from siftwell.operators.proximity import proximity_matches
from siftwell.operators.weights import (
    aggregate_click_feedback,
    fit_field_weights,
    with_learned_weights,
)
from tests.brute_force import bm25, smallest_gap, split
from tests.notes import INDEX, NOTES, SCHEMA
from tests.support import assert_same_rows, column, make_df, get_physical_plan

TEXTS = [
    (row_id, name, split(text))
    for row_id, *texts in NOTES
    for name, text in zip(("title", "body"), texts)
]


@pytest.fixture(scope="module")
def notes(spark):
    return make_df(spark, SCHEMA, NOTES)


def test_weighted_scores_and_explanations(notes):
    index = replace(
        INDEX.with_weights({"title": 3}), score_column="boost", default_score=0.5
    )
    collection = Collection(index, notes.selectExpr("*", "nullif(id % 3, 1) AS boost"))
    titles, bodies = ([split(row[col_index]) for row in NOTES] for col_index in (1, 2))
    expected = []
    for row_id, (title, body) in enumerate(zip(titles, bodies)):
        if {"é", "c++"} <= {*title, *body}:
            score = sum(
                3 * bm25(title, term, titles) + bm25(body, term, bodies)
                for term in ("é", "c++")
            )
            expected.append((row_id, score, score * [0, 0.5, 2][row_id % 3]))

    query = Query().matching("É c++ é").explain_scores()
    matches = collection.matches(query).collect()
    assert_same_rows([(row.id, row.text_score, row.score) for row in matches], expected)
    assert all(
        row.text_score
        == pytest.approx(sum(part.contribution for part in row.explanation))
        for row in matches
    )
    top_rows = sorted(expected, key=lambda row: (-round(row[2], 9), row[0]))[:5]
    page = collection.search(query, Page(1, 5)).select("pos", "id", "total")
    assert_same_rows(
        page, [(pos, row[0], len(expected)) for pos, row in enumerate(top_rows, 1)]
    )


def test_score_filter_does_not_inline_scoring_expression(notes):
    matches = Collection(INDEX, notes.repartition(1)).matches(
        Query().matching("a b c the ab").explain_scores()
    )
    plan = get_physical_plan(matches.where("score > 1 AND size(explanation) > 1"))
    assert not any(
        "tf_0" in line for line in plan.splitlines() if line.startswith("Condition")
    )


def test_scores_with_empty_query_or_null_text(spark):
    collection = Collection(INDEX, make_df(spark, SCHEMA, [(1, None, "x")]))
    assert_same_rows(
        collection.matches(Query().explain_scores()).select("score", "explanation"),
        [(0.0, [])],
    )
    assert collection.matches(
        Query().matching("x").with_scores()
    ).first().score == pytest.approx(math.log(4 / 3))


def test_highlighting_modifies_only_matched_tokens(spark):
    collection = Collection(
        INDEX,
        make_df(
            spark, SCHEMA, [(1, None, " Café\tcafé, CAFÉ  cafés\nteapot x\xa0café ")]
        ),
    )
    query = (
        Query().matching("café").where(Text().wildcard("tea*"), Text().no_phrase("x y"))
    )
    highlighted = collection.matches(query.highlight(tags=("$1[", "\\]"))).first()
    assert (highlighted.title, highlighted.body) == (
        None,
        " $1[Café\\]\tcafé, $1[CAFÉ\\]  cafés\n$1[teapot\\] x\xa0café ",
    )


def test_highlights_and_summaries_apply_only_to_returned_fields(spark):
    collection = Collection(INDEX, make_df(spark, SCHEMA, [(1, "a x", "x b")]))
    query = (
        Query()
        .matching("x")
        .returning("title")
        .highlight()
        .summarize("body")
        .explain_scores()
    )
    page = collection.search(query, Page(1, 1))
    assert page.columns == [
        "doc_key",
        "id",
        "title",
        "text_score",
        "score",
        "pos",
        "total",
        "explanation",
    ]
    assert page.first().title == "a <b>x</b>"
    with pytest.raises(InvalidSearchError, match="tokens"):
        Collection(INDEX, tokenize_documents(INDEX, collection.rows)).matches(query)


def test_summaries(spark):
    text = "0 X 2 3 4 5 6 x x 9 10 11 x 13 14 15 16 x"
    collection = Collection(
        INDEX,
        make_df(spark, SCHEMA, [(1, "no hit in here at all", text), (2, None, "x")]),
    )
    query = (
        Query()
        .matching("x")
        .summarize(count=3, length=4, separator=" | ")
        .highlight("body")
    )
    assert_same_rows(
        collection.matches(query).select("title", "body", "body_hits"),
        [
            (
                "no hit in here",
                "0 <b>X</b> 2 3 | 6 <b>x</b> <b>x</b> 9 | 11 <b>x</b> 13 14",
                5,
            ),
            (None, "<b>x</b>", 1),
        ],
    )


def test_postings_include_all_tokens_except_stop_words(notes):
    index = replace(INDEX, stop_words=["the"])
    rows = postings(index, notes, with_steps=True).collect()
    assert all(
        row.tf == len(row.positions) and row.positions == sorted(row.positions)
        for row in rows
    )
    expected = []
    for row_id, name, tokens in TEXTS:
        indexed = [
            (pos, token) for pos, token in enumerate(tokens, 1) if token != "the"
        ]
        expected += [
            (row_id, name, token, pos, step)
            for step, (pos, token) in enumerate(indexed, 1)
        ]
    actual = [
        (row.id, row.field_name, row.term, *occurrence)
        for row in rows
        for occurrence in zip(row.positions, row.steps)
    ]
    assert_same_rows(actual, expected)
    assert_same_rows(postings(index, notes), [row[:-1] for row in rows])


def test_term_dictionary(notes):
    titles = [Counter(split(title)) for _, title, _ in NOTES]
    bodies = [Counter(split(body)) for _, _, body in NOTES]
    documents = [title + body for title, body in zip(titles, bodies)]
    expected = [
        (
            term,
            *(
                sum(term in counts for counts in corpus)
                for corpus in (documents, titles, bodies)
            ),
            sum(counts[term] for counts in documents),
            max(counts[term] for counts in documents),
        )
        for term in set().union(*documents)
    ]
    assert_same_rows(build_term_dictionary(INDEX, notes), expected)
    frequent_terms = [
        (term, count, len(NOTES), len(expected))
        for term, _, _, count, *_ in expected
        if count >= 200
    ]
    assert_same_rows(find_frequent_terms(notes, "body", 0.5), frequent_terms)


def test_proximity_gaps_with_multiple_rules(notes):
    rules = {"close": Proximity(2), "ordered": Proximity(in_order=True)}
    expected = [
        (row_id, name, gap)
        for row_id, _, body in NOTES
        for name, rule in rules.items()
        if (gap := smallest_gap(split(body), ["c", "a", "é"], rule.in_order))
        <= (rule.slop or 99)
    ]
    assert_same_rows(
        proximity_matches(notes, "body", "c A é", rules, "rule").select(
            "id", "rule", "gap"
        ),
        expected,
    )


FEEDBACK_SCHEMA = "feedback_id long, search_id long, id long, clicked boolean"
TRAINING_SCHEMA = "shares array<double>, examples long, positives long"


def test_learned_weights_predict_held_out_clicks(spark, notes):
    rng = random.Random(5)
    queries = ["a", "b É", "the c++ the", "ab c b", " ", None]
    true_weights = np.array([-2.0, 3.0, 1.0])
    examples = []
    for feedback_id in range(12_000):
        search_id, (row_id, *texts) = rng.randrange(4), rng.choice(NOTES)
        query_terms = set(split(queries[search_id]))
        features = np.array(
            [
                1,
                *(
                    len(query_terms & set(split(text))) / len(query_terms)
                    for text in texts
                ),
            ]
        )
        examples.append(
            (
                (
                    feedback_id,
                    search_id,
                    row_id,
                    bool(rng.random() < 1 / (1 + np.exp(-true_weights @ features))),
                ),
                features,
            )
        )
    training_rows = [row for row, _ in examples[:9000]]
    invalid_rows = [
        (-1, 0, 0, None),
        (-2, 4, 0, True),
        (-3, 5, 0, True),
        (-4, 9, 0, True),
        (-5, 0, -1, True),
    ]
    feedback_df = make_df(
        spark, FEEDBACK_SCHEMA, training_rows + training_rows[:500] + invalid_rows
    )
    searches_df = make_df(
        spark, "search_id long, query_text string", enumerate(queries)
    )

    weights_df = fit_field_weights(
        aggregate_click_feedback(feedback_df, searches_df, INDEX, notes),
        ["title", "body"],
    )
    fit = weights_df.first()
    weights = np.array([fit.intercept, fit.title_weight, fit.body_weight])

    def log_loss(coefficients, subset):
        return np.mean(
            [
                np.logaddexp(0, (-1 if row[3] else 1) * coefficients @ features)
                for row, features in subset
            ]
        )

    assert (fit.examples, fit.positives) == (9000, sum(row[3] for row in training_rows))
    assert fit.log_loss == pytest.approx(log_loss(weights, examples[:9000]))
    assert fit.log_loss <= log_loss(true_weights, examples[:9000])
    assert (
        log_loss(weights, examples[9000:])
        < log_loss(true_weights, examples[9000:]) + 0.002
    )
    assert [
        field.weight for field in with_learned_weights(INDEX, weights_df).fields
    ] == list(weights[1:])


@pytest.mark.parametrize(
    ("cells", "lowest"),
    [
        ([([0, 0], 9, 0), ([1, 0], 5, 5)], 0.0),
        ([([1, 1], 4, 2)], math.log(2)),
        ([([0.5, 1], 3, 3)], 0.0),
    ],
    ids=["separable", "constant shares", "one label"],
)
def test_fitting_degenerate_clicks(spark, cells, lowest):
    weights_df = fit_field_weights(make_df(spark, TRAINING_SCHEMA, cells), ["a", "b"])
    assert column(weights_df, "log_loss") == [pytest.approx(lowest, abs=1e-4)]


def test_fitting_without_examples(spark):
    assert_same_rows(
        fit_field_weights(make_df(spark, TRAINING_SCHEMA, []), ["a", "b"]),
        [(0, 0, None, None, None, None)],
    )
