"""Test jobs with no SQL equivalent against brute-force results, using edge-case rows and the sample tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from siftwell.jobs import relevance, reports, saved, text_search
from tests.brute_force import contains_phrase, split
from tests.support import assert_same_rows, connect_duckdb, write_tables

# The posts, searches and clicks below are synthetic test data.
WORDS = "Stone stone, BRIDGE bridges repairs repairer gardens Gardening river rover boat NULL é x\xa0y".split(
    " "
)
RAW_SEARCHES = [
    '"stone bridge" | (@tags:{howto} ~boat)',
    "@title:(river|boat) -@body:stone",
    "repai* @view_count:[(7 +inf]",
    "%river% boat",
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(9)

    def random_text(max_words: int) -> str | None:
        words = rng.choices(
            [*WORDS, *(f"w{rng.randrange(999)}" for _ in range(30))],
            k=rng.randint(1, max_words),
        )
        return rng.choice(
            [None, "", " ", *[rng.choice([" ", "\t", " \r\n"]).join(words)] * 9]
        )

    posts = [
        {
            "post_id": 2**40 + i,
            "profile_id": rng.choice([1, 1, None, *rng.choices(range(40), k=3)]),
            "title": random_text(6),
            "body": random_text(rng.choice([25, 25, 400])),
            "lang": rng.choice(["en", "de", "fr", "es", None]),
            "status": rng.choice(["published", ""]),
            "tags": rng.choice(
                [None, [], *[rng.choices(["howto", "Howto", "", None, "a b"], k=3)] * 3]
            ),
            "view_count": rng.choice([0, 7, 7, rng.randrange(2**40)]),
            "soft_delete": rng.choice([0] * 9 + [i + 1]),
        }
        for i in range(300)
    ]
    searches = [
        {
            "search_id": i,
            "kind": "raw" if query in RAW_SEARCHES else "terms",
            "query_text": query,
        }
        | {"page_no": 1 + i % 3, "page_size": 9}
        for i, query in enumerate(
            [*RAW_SEARCHES, "river", "Stone boat stone", " ", None]
        )
    ]
    clicks = [
        {
            "feedback_id": i,
            "search_id": rng.randrange(9),
            "post_id": 2**40 + rng.randrange(310),
        }
        | {"clicked": rng.choice([True, False, False, None])}
        for i in range(600)
    ]
    return {
        "posts": posts,
        "saved_searches": searches,
        "search_feedback": clicks + clicks[:50],
    }


@pytest.fixture(scope="module", params=["odd", "sample"])
def data_dir(request, spark, tmp_path_factory, data_dir):
    if request.param == "sample":
        return data_dir
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="module")
def posts(data_dir):
    """Return the posts as dicts, excluding soft-deleted rows."""
    rows = connect_duckdb(data_dir).sql(
        "SELECT * FROM posts WHERE soft_delete = 0 ORDER BY post_id"
    )
    return [dict(zip(rows.columns, row)) for row in rows.fetchall()]


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_approx_distinct_authors_per_tag(spark, data_dir, posts):
    authors = group_by_key(
        (tag, post["profile_id"])
        for post in posts
        for tag in set(post["tags"] or [])
        if tag
    )
    rows = reports.aggregate_count_distinct_approx(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(tag, len(ids)) for tag, ids in authors.items()]
    )
    for tag, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(authors[tag]) - {None}), rel=0.05, abs=2
        )


def test_approx_view_count_quantiles(spark, data_dir, posts):
    views = group_by_key(
        ((post["lang"], post["status"]), post["view_count"]) for post in posts
    )
    rows = reports.aggregate_quantiles_approx(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*group, len(values)) for group, values in views.items()],
    )
    for lang, status, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, value in enumerate(sorted(views[lang, status]), 1)
                if value == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.002 * count + 1
            )


def test_samples_per_author(spark, data_dir, posts):
    ids_by_author = group_by_key(
        (post["profile_id"], post["post_id"])
        for post in posts
        if post["profile_id"] is not None
    )
    rows = reports.aggregate_random_sample(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(author, len(ids)) for author, ids in ids_by_author.items()],
    )
    for author, count, sample, selected_id in rows:
        assert sample == sorted(set(sample)) and len(sample) == min(3, count)
        assert {*sample, selected_id} <= set(ids_by_author[author])
    ranks = [
        (ids_by_author[a].index(post_id) + 0.5) / n
        for a, n, sample, _ in rows
        if n > 3
        for post_id in sample
    ]
    assert abs(np.mean(ranks) - 0.5) < 1.5 / math.sqrt(len(ranks))


def test_stop_word_candidates(spark, data_dir, posts):
    counts = Counter(term for post in posts for term in set(split(post["body"])))
    rows = relevance.frequent_terms_approx(spark, data_dir).collect()
    assert {term for term, count in counts.items() if count >= 0.05 * len(posts)} <= {
        row.term for row in rows
    }
    for term, doc_freq, total, vocabulary_size in rows:
        assert counts[term] >= 0.04 * len(posts) and abs(
            doc_freq - counts[term]
        ) <= 0.01 * len(posts)
        assert total == len(posts) and vocabulary_size == pytest.approx(
            len(counts), rel=0.05
        )


def test_post_summaries(spark, data_dir, posts):
    expected = []
    for post in (
        post for post in posts if {"stone", "bridge"} <= set(split(post["body"]))
    ):
        words, passages, passage_end = (
            [word.decode() for word in post["body"].encode().split()],
            [],
            0,
        )
        hits = [
            pos for pos, word in enumerate(words) if word.lower() in ("stone", "bridge")
        ]
        for hit in hits:
            if hit >= passage_end and len(passages) < 3:
                passage_end = max(hit - 9, passage_end) + 20
                passages.append(" ".join(words[passage_end - 20 : passage_end]))
        expected.append((post["post_id"], len(hits), passages, "... ".join(passages)))
    assert_same_rows(relevance.summarize_matches(spark, data_dir), expected)


# Hand-written patterns for the suffixes allowed after "repair" and "garden" in each language.
SUFFIX_PATTERNS = {
    "en": "|s|ed|ing|ings",
    "fr": "|s|e|es|er|ent|ez",
    "es": "s",
    None: "s",
}
INFLECTION_PATTERNS = {
    language: [f"repair({suffixes})", f"garden({suffixes})"]
    for language, suffixes in SUFFIX_PATTERNS.items()
}
INFLECTION_PATTERNS["de"] = ["repair(|s|e|es|er|en)", "garden(s|e|es|er|en)"]


def test_stemmed_search_matches_inflections_per_language(spark, data_dir, posts):
    expected = []
    for post in posts:
        tokens = split(post["title"]) + split(post["body"])
        languages = {
            "document_language": post["lang"] or "en",
            "english": "en",
            "german": "de",
            "verbatim": None,
        }
        for name, language in languages.items():
            if all(
                any(re.fullmatch(pattern, token) for token in tokens)
                for pattern in INFLECTION_PATTERNS[language]
            ):
                expected.append((name, post["post_id"], post["lang"]))
    assert_same_rows(text_search.text_stemmed_search(spark, data_dir), expected)


def test_learned_weights_converge_to_zero_gradient(spark, data_dir):
    examples = connect_duckdb(data_dir).sql(
        """SELECT DISTINCT feedback_id, query_text, title, body, clicked
        FROM search_feedback JOIN saved_searches USING (search_id) JOIN posts USING (post_id)
        WHERE clicked IS NOT NULL"""
    )
    valid_rows = [
        (set(split(query)), *rest)
        for _, query, *rest in examples.fetchall()
        if split(query)
    ]
    features = np.array(
        [
            [1, *(len(q & set(split(text))) / len(q) for text in texts)]
            for q, *texts, _ in valid_rows
        ]
    )
    clicks = np.array([row[-1] for row in valid_rows])
    fit = relevance.field_weight_fit(spark, data_dir).first()
    margins = features @ fit[2:5]
    assert (fit.examples, fit.positives) == (len(clicks), clicks.sum())
    assert fit.log_loss == pytest.approx(
        np.mean(np.logaddexp(0, margins) - clicks * margins)
    )
    assert (
        np.abs(features.T @ (1 / (1 + np.exp(-margins)) - clicks)).max() / len(clicks)
        < 1e-3
    )


def one_edit_away(token: str, word: str) -> bool:
    patterns = [
        f"{word[:pos]}.?{word[pos + skip :]}"
        for pos in range(len(word) + 1)
        for skip in (0, 1)
    ]
    return re.fullmatch("|".join(patterns), token) is not None


def matches_raw_search(query_text: str, post: dict) -> bool:
    """Return whether the post matches a raw query. Only the four sample query forms are supported."""
    title = split(post["title"])
    body = split(post["body"])
    if match := re.fullmatch(r'"(.*)" \| \(@tags:\{(\w+)\} ~\w+\)', query_text):
        return (
            contains_phrase(title, split(match[1]))
            or contains_phrase(body, split(match[1]))
            or match[2] in (post["tags"] or [])
        )
    if match := re.fullmatch(r"@title:\((\w+)\|(\w+)\) -@body:(\w+)", query_text):
        return (match[1] in title or match[2] in title) and match[3] not in body
    if match := re.fullmatch(r"(\w+)\* @view_count:\[\((\d+) \+inf\]", query_text):
        return any(token.startswith(match[1]) for token in title + body) and post[
            "view_count"
        ] > int(match[2])
    fuzzy, exact = re.fullmatch(r"%(\w+)% (\w+)", query_text).groups()
    return exact in title + body and any(
        one_edit_away(token, fuzzy) for token in title + body
    )


def test_saved_raw_searches(spark, data_dir, posts):
    results = {
        row.search_id: row for row in saved.raw_query_search(spark, data_dir).collect()
    }
    columns = "search_id, query_text, page_no, page_size"
    searches = connect_duckdb(data_dir).sql(
        f"SELECT {columns} FROM saved_searches WHERE kind = 'raw'"
    )
    for search_id, query_text, page_no, page_size in searches.fetchall():
        result = results.pop(search_id)
        ids = [
            post["post_id"] for post in posts if matches_raw_search(query_text, post)
        ]
        assert result.total == len(ids) and set(result.page_ids) <= set(ids)
        assert len(set(result.page_ids)) == len(
            ids[(page_no - 1) * page_size : page_no * page_size]
        )
    assert not results
