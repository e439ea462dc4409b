"""Check spelling variant grouping against a brute-force comparison. All words and misspellings are synthetic."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from siftwell.llm import spelling
from siftwell.llm.fm_index import FmIndex, Words
from siftwell.llm.spelling import VariantGrouper
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows, make_df


def is_near(word, other):
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    shorter, longer = sorted((word, other), key=len)
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def reference_groups(counts, neighbours=None, min_ratio=10):
    """Compute the expected `VariantGrouper.groups` rows for a vocabulary."""
    neighbours = neighbours or {
        word: [other for other in counts if is_near(word, other)] for word in counts
    }
    best = {
        word: min(matches, key=lambda other: (-counts[other], other))
        for word, matches in neighbours.items()
        if matches
    }
    forms = {
        word: form
        for word, form in best.items()
        if counts[form] >= min_ratio * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), counts.get(forms.get(w)))
        for w, n in counts.items()
    ]


def occurrences(spark, counts):
    return make_df(spark, "word string, n int", counts.items()).selectExpr(
        "explode(array_repeat(word, n)) AS word"
    )


@pytest.mark.parametrize(
    ("n_symbols", "n_words"), [(2, 6), (3, 1), (3, 150), (6, 300), (40, 300)]
)
def test_fm_index_finds_each_single_edit_pair_once(n_symbols, n_words):
    rng = random.Random(n_words)
    vocab = list(
        {
            tuple(rng.choices(range(1, n_symbols), k=rng.randint(1, 7)))
            for _ in range(n_words)
        }
    )
    words = Words.of(np.concatenate(vocab), np.array(list(map(len, vocab))))
    starts = np.tile(words.starts, 2)
    deletes = np.repeat([False, True], len(vocab))
    queries, matches = FmIndex(words, n_symbols).one_error(
        words.text, starts, starts + np.tile(words.lengths, 2), deletes
    )
    expected = [
        [a, b]
        for a, b in itertools.combinations(range(len(vocab)), 2)
        if is_near(vocab[a], vocab[b])
    ]
    assert (
        sorted(sorted(pair) for pair in zip(queries % len(vocab), matches)) == expected
    )


@pytest.mark.parametrize("bucket_size", [4096, 3])
def test_groups_match_brute_force(spark, bucket_size):
    rng = random.Random(5)
    random_words = (
        "".join(rng.choices("aab\x00é😀", k=rng.randint(1, 6))) for _ in range(900)
    )
    counts = {
        word: rng.choice([1, 2, 2, 3, 20, 20, 30, 200, 2000]) for word in random_words
    }
    expected = reference_groups(
        {word: n for word, n in counts.items() if n > 1 and len(word) > 1}
    )
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    assert_same_rows(
        VariantGrouper(min_length=2, bucket_size=bucket_size).groups(
            occurrences(spark, counts)
        ),
        expected,
    )


def test_words_with_long_common_prefix_are_split_into_small_buckets(
    spark, monkeypatch, at_scale
):
    sizes = []
    original_map_buckets = spelling.map_buckets

    def record_bucket_sizes(bucketed_df, *args):
        sizes.extend(
            row["count"] for row in bucketed_df.groupBy("bucket").count().collect()
        )
        return original_map_buckets(bucketed_df, *args)

    monkeypatch.setattr(spelling, "map_buckets", record_bucket_sizes)
    suffixes = map("".join, itertools.product("abcdefgh", repeat=4))
    vocabulary = make_df(
        spark,
        "word string, n long",
        [(f"commonstart{suffix}", 2) for suffix in suffixes],
    )
    pairs = VariantGrouper(bucket_size=100).near_pairs(vocabulary).collect()
    assert max(sizes) <= 100 and len(pairs) == len(set(pairs)) == 8**4 * 4 * 7 // 2
    assert all(is_near(pair.word, pair.other) for pair in pairs)


def test_tokenization_lowercases_only_ascii_and_splits_on_punctuation(spark):
    docs = documents(
        spark,
        [
            {
                "doc_id": 1,
                "text": "GARDENER's ÉCOLIÈRE,Gardeners2 Straßen×a shortly-cut Ābcdefgh",
            }
        ],
    )
    actual = [row.word for row in VariantGrouper().occurrences(docs).collect()]
    assert actual == [
        "gardener",
        "ÉcoliÈre",
        "gardeners",
        "straßen×a",
        "shortly",
        "bcdefgh",
    ]


def test_grouping_handles_edge_cases_long_words_ties_and_empty_input(spark):
    long_word, grouper = "x" * 3000, VariantGrouper()
    texts = [
        "gardenr " * 2,
        "gardens gardena " * 20,
        f"{long_word} " * 20 + f"{long_word}y " * 2,
        "x" * 300_000,
    ]
    rows = [{"text": text} for text in texts] + [
        row for row in make_edge_case_rows() if row.get("doc_id") != 1008
    ]
    words_df = grouper.occurrences(documents(spark, rows))
    counts = {
        word: n
        for word, n in Counter(row.word for row in words_df.collect()).items()
        if n > 1
    }
    groups = grouper.groups(
        words_df.union(spark.sql("SELECT 1, NULL")).withColumn("n", lit("other"))
    ).collect()
    assert_same_rows(groups, reference_groups(counts))
    assert {row.word: row.form for row in groups if row.form} == {
        "gardenr": "gardena",
        f"{long_word}y": long_word,
    }
    assert grouper.groups(grouper.occurrences(documents(spark, []))).collect() == []


def test_rejects_min_ratio_that_allows_cycles():
    with pytest.raises(ValueError, match="min_ratio"):
        VariantGrouper(min_ratio=1)
