"""Test text filters against brute-force reference implementations."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest

from siftwell import (
    Collection,
    Field,
    FieldType,
    Index,
    InvalidSearchError,
    Query,
    Text,
)
from siftwell.functions.inflection import LANGUAGES, get_language
from siftwell.operators.documents import documents, tokenize_documents
from tests.brute_force import contains_phrase, smallest_gap, split
from tests.notes import INDEX, NOTES, SCHEMA
from tests.support import make_df


def run_queries(
    collection: Collection, queries: dict[str, Query]
) -> dict[str, set[int]]:
    ids_by_query = {name: set() for name in queries}
    for name, row_id in (
        collection.label(queries, "name").select("name", "id").collect()
    ):
        ids_by_query[name].add(row_id)
    return ids_by_query


def get_ids_matching_body(predicate) -> set[int]:
    return {row_id for row_id, _, body in NOTES if predicate(split(body))}


@pytest.fixture(scope="module", params=["text", "tokens"])
def notes(request, spark):
    df = make_df(spark, SCHEMA, NOTES)
    return Collection(
        INDEX,
        (
            df
            if request.param == "text"
            else tokenize_documents(INDEX, documents(INDEX, df))
        ),
    )


def test_phrases(notes):
    phrases = [
        "a",
        "A  b",
        "a a",
        "ab,",
        "c++ the",
        "x*y",
        "É",
        "a\xa0b",
        "null",
        "\\ a",
        "the a b",
    ]
    matches = run_queries(
        notes,
        {phrase: Query().where(Text("body").phrase(phrase)) for phrase in phrases},
    )
    assert matches == {
        phrase: get_ids_matching_body(
            lambda tokens: contains_phrase(tokens, split(phrase))
        )
        for phrase in phrases
    }


def test_all_words_in_one_field_and_across_fields(notes):
    query = Query().matching("c++  É ab")
    matches = run_queries(
        notes,
        {
            "any": query,
            "title": query.in_fields("title"),
            "body": query.in_fields("body"),
        },
    )
    query_terms = {"c++", "é", "ab"}
    assert matches["body"] == get_ids_matching_body(query_terms.issubset)
    assert matches["title"] == {
        row_id for row_id, title, _ in NOTES if query_terms <= set(split(title))
    }
    assert matches["any"] == {
        row_id
        for row_id, title, body in NOTES
        if query_terms <= {*split(title), *split(body)}
    }


def test_wildcards(notes):
    patterns = ["a*", "*b", "*+*", "*", "a*b", "**,", "*_*", "*\\", "t*h*e", "*a"]
    matches = run_queries(
        notes,
        {
            pattern: Query().where(Text("body").wildcard(pattern))
            for pattern in patterns
        },
    )
    for pattern in patterns:
        regex = re.compile(".*".join(map(re.escape, pattern.split("*"))))
        assert matches[pattern] == get_ids_matching_body(
            lambda tokens: any(map(regex.fullmatch, tokens))
        ), pattern


def test_many_wildcards_on_long_token(spark):
    collection = Collection(
        INDEX,
        make_df(spark, SCHEMA, [(1, None, "a" * 300), (2, None, "a" * 300 + "b")]),
    )
    assert run_queries(
        collection, {"stars": Query().where(Text().wildcard("*a" * 20 + "*b"))}
    ) == {"stars": {2}}


def test_prefixes_are_literal_and_min_length_is_in_bytes(notes):
    required_prefixes = {
        "th x*": ["th", "x*"],
        "É b": ["é"],
        "a* c": ["a*"],
        "ab ab,": ["ab,"],
    }
    matches = run_queries(
        notes,
        {
            text: Query().where(Text("body").word_prefixes(text))
            for text in required_prefixes
        },
    )
    for text, prefixes in required_prefixes.items():
        assert matches[text] == get_ids_matching_body(
            lambda tokens: all(any(t.startswith(p) for t in tokens) for p in prefixes)
        )
    with pytest.raises(InvalidSearchError, match="2 bytes"):
        Text("body").word_prefixes("a b")


def test_stop_words_are_removed_from_query_and_documents(notes):
    collection = Collection(replace(INDEX, stop_words=["the", "a"]), notes.rows)
    phrase = Query().where(Text("body").phrase("b the c"))
    matches = run_queries(
        collection,
        {
            "dropped": phrase,
            "kept": phrase.keep_stop_words(),
            "only": Query().matching("The a"),
        },
    )
    filtered_tokens = {
        row_id: [token for token in split(body) if token not in ("the", "a")]
        for row_id, _, body in NOTES
    }
    assert matches["dropped"] == {
        row_id
        for row_id, tokens in filtered_tokens.items()
        if contains_phrase(tokens, ["b", "c"])
    }
    assert matches["kept"] == get_ids_matching_body(
        lambda tokens: contains_phrase(tokens, ["b", "the", "c"])
    )
    assert matches["only"] == set()


def test_proximity(notes):
    cases = [
        ("a b c", 0, False),
        ("a b c", 3, False),
        ("a b c", 2, True),
        ("c a", None, True),
        ("a é a", 4, True),
    ]
    queries = {
        str(case): Query().where(Text("body").all_words(case[0])).near(*case[1:])
        for case in cases
    }
    matches = run_queries(notes, queries)
    for text, slop, in_order in cases:
        max_gap = 99 if slop is None else slop
        expected = get_ids_matching_body(
            lambda tokens: smallest_gap(tokens, split(text), in_order) <= max_gap
        )
        assert expected and matches[str((text, slop, in_order))] == expected


def test_fuzzy_words(spark):
    spellings = ["river", "rivers", "Rover", "iver", "rvier", "liver,", "quiver", "rv"]
    collection = Collection(
        INDEX,
        make_df(
            spark,
            SCHEMA,
            [(n, None, f"the {word}") for n, word in enumerate(spellings)],
        ),
    )
    matches = run_queries(
        collection,
        {
            str(edits): Query().where(Text().fuzzy("River", edits=edits))
            for edits in (1, 2)
        },
    )
    assert matches == {"1": {0, 1, 2, 3}, "2": {0, 1, 2, 3, 4, 5, 6}}


WORD_FAMILIES = {
    "en": [
        "garden gardens gardening",
        "carry carries carried carrying",
        "stop stops stopped",
        "glass glasses",
    ],
    "de": ["kind kinder kindern kindes", "klein kleine kleinem kleines"],
    "fr": ["chanter chante chantent chanté chantées", "bateau bateaux"],
    "es": ["hablar habla hablamos hablando", "ciudad ciudades"],
}


@pytest.mark.parametrize("name", WORD_FAMILIES)
def test_word_expands_only_to_its_own_inflections(name):
    language = get_language(name)
    families = [set(family.split()) for family in WORD_FAMILIES[name]]
    for family in families:
        for word in family:
            assert {word, *language.other_forms(word)} & set.union(*families) == family


@pytest.mark.parametrize("language", LANGUAGES, ids=lambda language: language.names[0])
def test_query_expansion_is_equivalent_to_stemming_every_token(language):
    roots = ["tr", "try", "tri", "stop", "stopp", "pas", "pass", "mar", "day", "add"]
    tokens = {
        root + infix + suffix
        for root in roots
        for infix in ("", "e", "s")
        for suffix in ("", *language.endings)
    }
    for word in tokens:
        same_stem = {
            token for token in tokens if language.stem(token) == language.stem(word)
        }
        assert {word, *language.other_forms(word)} & tokens == same_stem


ENGLISH_WORD_FAMILIES = [
    "use uses used using",
    "us",
    "speed speeds speeding",
    "agree agrees agreed agreeing",
    "car cars",
    "care cares cared caring",
    "carry carries carried carrying",
    "plan plans planned planning",
    "plane planes",
    "hop hops hopped hopping",
    "hope hopes hoped hoping",
    "pass passes passed passing",
    "box boxes boxed",
    "add adds added adding",
    "play plays played playing",
    "tie ties tied",
    "garden gardens gardening",
    "control controls controlled",
    "bridge bridges bridged",
    "sing sings singing",
]


def test_english_words_match_only_their_own_inflections():
    vocabulary = set(" ".join(ENGLISH_WORD_FAMILIES).split())
    for family in map(str.split, ENGLISH_WORD_FAMILIES):
        for word in family:
            assert {word, *get_language("en").other_forms(word)} & vocabulary == set(
                family
            )


def test_escaped_wildcard_matches_literally(spark):
    df = make_df(
        spark, SCHEMA, [(1, "a*bc", None), (2, "axbc", None), (3, "a\\x", None)]
    )
    query_texts = {"escaped": r"a\*b*", "plain": "a*b*", "backslash": r"a\\*"}
    matches = run_queries(
        Collection(INDEX, df),
        {name: Query().where_raw(text) for name, text in query_texts.items()},
    )
    assert matches == {"escaped": {1}, "plain": {1, 2}, "backslash": {3}}


def test_stemming_uses_query_language_or_falls_back_to_document_language(spark):
    rows = [
        (1, "kinder", "x", "de"),
        (2, "kinder", "x", "en"),
        (3, "kinds", "x", None),
        (4, "x", "kinds", "en"),
    ]
    fields = [Field("title", FieldType.TEXT, stem=True), Field("body", FieldType.TEXT)]
    index = Index("note", "id", fields, language_column="lang")
    collection = Collection(index, make_df(spark, f"{SCHEMA}, lang string", rows))
    query = Query().matching("Kind")
    matches = run_queries(
        collection,
        {
            "own": query,
            "german": query.in_language("German"),
            "verbatim": query.verbatim(),
        },
    )
    assert matches == {"own": {1, 3}, "german": {1, 2, 3}, "verbatim": set()}
    with pytest.raises(InvalidSearchError):
        query.in_language("klingon")
