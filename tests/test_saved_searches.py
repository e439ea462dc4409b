"""Test batch saved searches against per-search brute-force results, with and without broadcast joins."""

from __future__ import annotations

import random

import pytest

from siftwell.jobs.tables import SCHEMAS
from siftwell.operators.saved import filters, raw
from siftwell.operators.saved.filters import filter_searches
from siftwell.operators.saved.geo import radius_searches
from siftwell.operators.saved.keys import key_searches
from siftwell.operators.saved.phrases import phrase_counts
from siftwell.operators.saved.words import prefix_searches, ranked_word_searches
from tests.brute_force import bm25, contains_phrase, haversine_m, split
from tests.notes import INDEX, NOTES, SCHEMA
from tests.support import assert_same_rows, make_df

TEXTS = [
    "a",
    "A  b",
    "b a",
    "a a",
    "c++ the É",
    "ab, x*y",
    "th x*",
    "the a b",
    "absent a",
    "é",
    "a\xa0",
    "",
    " ",
    None,
]

pytestmark = pytest.mark.usefixtures("at_any_scale")


@pytest.fixture(scope="module")
def notes(spark):
    return make_df(spark, SCHEMA, NOTES)


def saved(spark, searches):
    return make_df(
        spark,
        SCHEMAS["saved_searches"],
        [{"search_id": n, **search} for n, search in enumerate(searches)],
    )


@pytest.fixture(scope="module")
def texts(spark):
    return saved(spark, [{"query_text": text} for text in TEXTS])


def expected_top_matches(search_id, matches, top):
    return [
        (search_id, pos, *match, len(matches))
        for pos, match in enumerate(matches[:top], 1)
    ]


@pytest.mark.parametrize(
    "asked", [TEXTS, ["a", "a b c the ab ab, c++ x*y é"]], ids=["short", "long"]
)
def test_ranked_word_searches_match_brute_force(spark, notes, asked):
    searches_df = saved(spark, [{"query_text": text} for text in asked])
    bodies = [split(body) for _, _, body in NOTES]
    expected = []
    for search_id, terms in enumerate(map(set, map(split, asked))):
        matching = [
            (row_id, body)
            for row_id, body in enumerate(bodies)
            if terms and terms <= set(body)
        ]
        scored = [
            (row_id, sum(bm25(body, term, bodies) for term in terms))
            for row_id, body in matching
        ]
        expected += expected_top_matches(
            search_id,
            sorted(scored, key=lambda match: (-round(match[1], 9), match[0])),
            4,
        )
    assert_same_rows(
        ranked_word_searches(searches_df, notes, "id", "body", top=4), expected
    )


def test_prefix_searches_match_brute_force(notes, texts):
    expected = []
    for search_id, text in enumerate(TEXTS):
        prefixes = [word for word in split(text) if len(word.encode()) >= 2]
        matches = [
            (row_id,)
            for row_id, _, body in NOTES
            if prefixes
            and all(
                any(token.startswith(prefix) for token in split(body))
                for prefix in prefixes
            )
        ]
        expected += expected_top_matches(
            search_id,
            sorted(matches, key=lambda match: (match[0] % 50, match))[::-1],
            4,
        )
    result_df = prefix_searches(
        texts,
        notes.selectExpr("*", "nullif(id % 50, 0) AS likes"),
        "id",
        "body",
        "likes",
        top=4,
    )
    assert_same_rows(result_df.select("search_id", "pos", "id", "total"), expected)


def test_phrase_counts_match_brute_force(notes, texts):
    expected = []
    for search_id, text in enumerate(TEXTS):
        phrase = split(text)
        hits = [
            [
                (
                    field is None
                    if text == ""
                    else bool(phrase) and contains_phrase(split(field), phrase)
                )
                for field in fields
            ]
            for _, *fields in NOTES
        ]
        expected.append((search_id, *map(sum, zip(*hits)), sum(map(any, hits))))
    assert_same_rows(phrase_counts(texts, notes, "id", ["title", "body"]), expected)


def matches_entry(entry: dict, value) -> bool:
    if entry["kind"] == "tag":
        is_match = value in [
            None if term in ("", "NULL") else term
            for term in entry["terms"] or []
            if term is not None
        ]
    elif value is None:
        is_match = entry["lo"] is None
    else:
        is_match = (entry["lo"] is None or entry["lo"] <= value) and (
            entry["hi"] is None or value <= entry["hi"]
        )
    return is_match != entry["negate"]


def matches_search(entries: list[dict], row: dict) -> bool:
    clauses = {}
    for position, entry in enumerate(entries):
        clause = (
            entry["field"]
            if entry["kind"] == "numeric" and not entry["negate"]
            else position
        )
        clauses[clause] = clauses.get(clause, False) or matches_entry(
            entry, row[entry["field"]]
        )
    return all(clauses.values())


def test_filter_searches_match_brute_force(spark):
    rng = random.Random(6)
    numbers = [None, -1e18, -3, -0.0, 0, 0.5, 1, 2, 2.0000000000000004, 40, 2.0**60]
    tags = [None, "", "NULL", "a", "A", "=a"]

    def random_entry():
        field = rng.choice(["n", "x", "tag"])
        terms = rng.choice([None, rng.sample(tags, 2), rng.sample(tags, 4)])
        kind, (lo, hi) = "tag" if field == "tag" else "numeric", rng.choices(
            numbers, k=2
        )
        return {
            "field": field,
            "kind": kind,
            "negate": rng.random() < 0.3,
            "lo": lo,
            "hi": hi,
            "terms": terms,
        }

    integers = [None, -3, 0, 1, 2, 40, 2**60]
    rows = [
        dict(
            id=n * n,
            n=rng.choice(integers),
            x=rng.choice(numbers),
            tag=rng.choice(tags),
        )
        for n in range(400)
    ]
    searches = [
        {
            "filters": [random_entry() for _ in range(n % 5)],
            "page_no": rng.choice([1, 1, 2, 9]),
            "page_size": rng.choice([7, 90]),
        }
        for n in range(150)
    ]
    searches.append({"filters": None, "page_no": 2**31 - 1, "page_size": 10_000})
    expected = []
    for search_id, search in enumerate(searches):
        ids = [
            row["id"] for row in rows if matches_search(search["filters"] or [], row)
        ]
        end = search["page_no"] * search["page_size"]
        expected.append((search_id, len(ids), ids[end - search["page_size"] : end]))

    wrong_kind = {
        "filters": [random_entry() | {"field": "n", "kind": "tag"}],
        "page_no": 1,
        "page_size": 1,
    }
    invalid = [
        wrong_kind,
        {},
        {"page_no": 0, "page_size": 5},
        {"page_no": 1, "page_size": 10_001},
    ]
    df = make_df(spark, "id long, n long, x double, tag string", rows)
    assert_same_rows(
        filter_searches(
            saved(spark, searches + invalid), df, "id", ["n", "x"], ["tag"]
        ),
        expected,
    )


def test_selective_filters_produce_few_candidate_pairs(spark, monkeypatch):
    candidate_dfs, original = [], filters._candidates
    monkeypatch.setattr(
        filters,
        "_candidates",
        lambda *args: candidate_dfs.append(original(*args)) or candidate_dfs[-1],
    )
    alternatives = [
        dict(field=name, kind="numeric", negate=False, lo=n, hi=n)
        for name in "nx"
        for n in (0, 9)
    ]
    tag_filters = [
        {"field": "tag", "kind": "tag", "negate": False, "terms": [str(n)]}
        for n in range(1000)
    ]
    searches_df = saved(
        spark,
        [
            {"filters": [tag, *alternatives], "page_no": 1, "page_size": 9}
            for tag in tag_filters
        ],
    )
    df = spark.range(5000).selectExpr(
        "id", "0 AS n", "9D AS x", "string(id % 1000) AS tag"
    )
    result_df = filter_searches(searches_df, df, "id", ["n", "x"], ["tag"])
    assert_same_rows(
        result_df, [(n, 5, list(range(n, 5000, 1000))) for n in range(1000)]
    )
    assert [pairs_df.count() for pairs_df in candidate_dfs] == [5000, 5000]


def test_radius_searches_match_brute_force(spark):
    rng = random.Random(8)
    centres = [(0, 0), (180, 0), (-179.999, 45), (30, 90), (0, -89.99), (12.5, 47.25)]
    points = [(lon, lat) for lon, lat in centres for _ in range(2)]
    for _ in range(900):
        (lon, lat), stddev = rng.choice(centres), 10 ** rng.uniform(-5, 2)
        points.append(
            (
                (lon + rng.gauss(0, stddev) + 180) % 360 - 180,
                max(-90, min(90, lat + rng.gauss(0, stddev))),
            )
        )
    radii = [
        (0.01, "m", 1),
        (300, "ft", 0.3048),
        (7, "mi", 1609.344),
        (900, "km", 1000),
        (1e6, "km", 1000),
    ]
    searches, expected = [], []
    for (lon, lat), (radius, unit, metres_per_unit) in (
        (centre, radius) for centre in centres for radius in radii
    ):
        distances = [
            (point_id, haversine_m(lon, lat, *point))
            for point_id, point in enumerate(points)
        ]
        matches = sorted(
            (d for d in distances if d[1] <= radius * metres_per_unit),
            key=lambda d: (round(d[1], 3), d[0]),
        )
        expected += expected_top_matches(len(searches), matches, 5)
        searches.append({"lon": lon, "lat": lat, "radius": radius, "unit": unit})
    invalid = [
        searches[-1] | override
        for override in ({"lon": 181}, {"lat": None}, {"radius": 0}, {"unit": "KM"})
    ]

    rows = [
        (point_id, {"lon": lon, "lat": lat})
        for point_id, (lon, lat) in enumerate([*points, (None, 0), (0, 90.5)])
    ]
    df = make_df(spark, "id long, geo struct<lon:double,lat:double>", rows)
    assert_same_rows(
        radius_searches(saved(spark, searches + invalid), df, "id", "geo", top=5),
        expected,
    )


def test_key_searches_filter_by_doc_key(spark):
    searches_df = saved(
        spark, [{"doc_keys": keys} for keys in (["a", "a", None, "x"], [], None, ["x"])]
    )
    result_df = key_searches(
        searches_df, make_df(spark, "doc_key string", [("a",), ("b",)])
    )
    assert_same_rows(result_df, [(0, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "b")])


def test_raw_searches_return_pages_totals_and_errors(spark, notes):
    valid = [
        ("@title:b ~c++ -the", 1, 4),
        ("@title:b ~c++ -the", 3, 5),
        ("*", 4, 300),
        ("absent", 1, 5),
    ]
    invalid = [("(a", 1, 5), ("@height:[1 2]", 1, 5), (None, 1, 5), ("a", None, 5)]
    searches_df = saved(
        spark,
        [
            dict(zip(("query_text", "page_no", "page_size"), row))
            for row in valid + invalid
        ],
    )
    results = sorted(raw.raw_searches(searches_df, INDEX, notes).collect())

    tokens_by_id = {
        row_id: split(title) + split(body)
        for row_id, title, body in NOTES
        if "b" in split(title)
    }
    ids = sorted(
        (i for i in tokens_by_id if "the" not in tokens_by_id[i]),
        key=lambda i: ("c++" not in tokens_by_id[i], i),
    )
    assert results[:2] == [
        (0, len(ids), ids[:4], None),
        (1, len(ids), ids[10:15], None),
    ]
    assert results[2:4] == [(2, 400, [], None), (3, 0, [], None)]
    assert [result[:3] for result in results[4:]] == [
        (search_id, None, None) for search_id in range(4, 8)
    ]
    assert all(
        word in result.error
        for word, result in zip(("bracket", "height", "empty", "page"), results[4:])
    )
