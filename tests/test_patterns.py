"""Test wildcard and fuzzy patterns against a brute-force scan of all terms. Terms and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from siftwell import Collection, Query
from siftwell.functions.terms import Wildcard
from siftwell.operators.inverted import InvertedIndex
from siftwell.operators.patterns import (
    MAX_INDEXED_LENGTH,
    TermDictionary,
    parse_pattern,
)
from siftwell.operators.saved.suggestions import (
    pattern_searches,
    extract_query_patterns,
)
from tests import notes
from tests.brute_force import edit_distance, split
from tests.support import assert_same_rows, column, make_df, count_scanned_rows

RNG = random.Random(4)
LETTERS = "aab_é🌿.\\"
WILDCARD_TEMPLATES = ("{}*", "*{}", "*{}*", "{}*{}", "*{}*{}*")
LONG = "ab" * (MAX_INDEXED_LENGTH // 2)


def random_word(max_length: int) -> str:
    return "".join(RNG.choices(LETTERS, k=RNG.randint(1, max_length)))


TERMS = sorted(
    {random_word(7) for _ in range(400)}
    | {LONG[1:], LONG, f"{LONG}é", f"{LONG}é🌿", f"x{'ab' * 3000}y"}
)
WORDS = sorted(
    {
        template.format(random_word(3), random_word(2))
        for _ in range(6)
        for template in WILDCARD_TEMPLATES
    }
    | {
        f"{'%' * max_edits}{random_word(5)}{'%' * max_edits}"
        for max_edits in (1, 2, 3)
        for _ in range(5)
    }
    | {
        "*",
        "a**a",
        "aa*aa",
        "ab",
        "zzz*",
        "%a%",
        "%%%b%%%",
        "x*ba*by",
        *(f"%{LONG[offset:]}é%" for offset in range(3)),
    }
)


def matches_pattern(term: str, pattern: str) -> bool:
    if max_edits := pattern.count("%") // 2:
        return edit_distance(term, pattern.strip("%")) <= max_edits
    return bool(re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), term))


def test_dictionary_expansion_returns_exactly_the_matching_terms(
    spark, tmp_path, at_any_scale
):
    stored_terms_df, new_terms_df = (
        make_df(spark, "term string", zip(terms)) for terms in (TERMS[40:], TERMS[:60])
    )
    patterns_df = make_df(spark, "word string", zip(WORDS)).withColumn(
        "pattern", parse_pattern("word")
    )
    expanded_df = (
        TermDictionary(spark, str(tmp_path))
        .replace(stored_terms_df)
        .expand(patterns_df, new_terms_df)
        .join(patterns_df, "pattern")
    )
    expected = [
        (pattern, term)
        for pattern in WORDS
        for term in TERMS
        if matches_pattern(term, pattern)
    ]
    assert_same_rows(expanded_df.select("word", "term"), expected)


def test_pattern_lookup_scans_only_matching_postings(spark, tmp_path):
    df = make_df(
        spark,
        notes.SCHEMA,
        [(n, "Miravel" if n % 100 else None, f"word{n} and{n}") for n in range(2000)],
    )
    inverted = InvertedIndex(spark, str(tmp_path), notes.INDEX).build(df)
    for pattern in ("mirav*", "*avel", "*rave*"):
        postings_df = inverted.lookup([Wildcard(pattern)])
        assert (
            column(postings_df, "term") == ["miravel"] * 1980
            and count_scanned_rows(postings_df) < 1980 + 4000 / 8
        )
    broad_query = Query().where_raw("word* -*d7*").returning("id")
    assert_same_rows(
        inverted.collection(broad_query).matches(broad_query),
        Collection(notes.INDEX, df).matches(broad_query),
    )


def test_suggestions_totals_and_pages_reflect_index_update(spark, tmp_path):
    original_rows = [*notes.NOTES, (900, "abandoned", None)]
    updated_rows = [(row_id, "Abbey", body) for row_id, _, body in original_rows[:30]]
    inverted = InvertedIndex(spark, str(tmp_path), notes.INDEX).build(
        make_df(spark, notes.SCHEMA, original_rows)
    )
    inverted.update(
        make_df(spark, notes.SCHEMA, updated_rows),
        make_df(spark, notes.SCHEMA, original_rows[:50] + original_rows[-1:]),
    )

    terms_by_id = {
        row_id: {*split(title), *split(body)}
        for row_id, title, body in updated_rows + original_rows[50:-1]
    }
    doc_freqs = Counter(t for terms in terms_by_id.values() for t in terms)
    patterns = ["ab*", "*a*", "%abbe%", "*z"]
    expected = []
    for pattern in patterns:
        terms = sorted(
            (term for term in doc_freqs if matches_pattern(term, pattern)),
            key=lambda term: (-doc_freqs[term], term),
        )
        ids = sorted(
            row_id
            for row_id, doc_terms in terms_by_id.items()
            if doc_terms.intersection(terms)
        )
        expected.append((pattern, len(terms), terms[:3], len(ids), ids[:5]))
    assert_same_rows(
        pattern_searches(
            make_df(spark, "pattern string", zip(patterns)), inverted, 3, 5
        ),
        expected,
    )


def test_pattern_lookup_works_after_update_without_initial_build(spark, tmp_path):
    df = make_df(spark, notes.SCHEMA, [(1, "Miravel", "other")])
    inverted = InvertedIndex(spark, str(tmp_path), notes.INDEX).update(df, df.limit(0))
    assert column(inverted.lookup([Wildcard("*rav*")]), "term") == ["miravel"]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "@title:(Gär*|-*side) %rivar% *ant*,gär*",
            ["%rivar%", "*ant*", "*side", "gär*"],
        ),
        ("a*b %%c%% ** d** %e*", []),
    ],
)
def test_extracts_patterns_from_query_text(spark, text, expected):
    assert (
        column(
            extract_query_patterns(
                make_df(spark, "query_text string", [(text,), (None,)])
            ),
            "pattern",
        )
        == expected
    )
