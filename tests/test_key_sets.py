"""Test that key set filtering is exact at any scale and leaves few rows to shuffle."""

from __future__ import annotations

import pytest

from siftwell.sources import key_sets
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("words", [1, 2**21])
def test_semi_and_anti_joins_are_exact_at_any_bloom_filter_saturation(
    spark, at_any_scale, monkeypatch, words
):
    monkeypatch.setattr(key_sets, "FILTER_WORDS", words)
    rows = [(n, "ab"[n % 2], n // 2) for n in range(600)] + [
        (-1, None, 3),
        (-2, "a", None),
        (0, "a", 0),
    ]
    keys = {(n, "a") for n in range(0, 400, 3)}
    df = make_df(spark, "value int, kind string, id bigint", rows)
    keys_df = make_df(
        spark, "id int, kind string", [*keys, *keys, (3, None), (None, "a")]
    )
    assert_same_rows(
        key_sets.semi_join_keys(df, keys_df),
        [row for row in rows if (row[2], row[1]) in keys],
    )
    assert_same_rows(
        key_sets.anti_join_keys(df, keys_df),
        [row for row in rows if (row[2], row[1]) not in keys],
    )
    assert_same_rows(key_sets.anti_join_keys(df, keys_df.limit(0)), rows)


def test_bloom_filter_false_positive_rate_is_low_at_five_keys_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(key_sets, "FILTER_WORDS", 2**10)
    df = spark.range(200_000).selectExpr("concat('post:', id) AS key", "id")
    candidates_df, unmatched_df = key_sets.split_by_bloom_filter(
        df, df.where("id % 40 = 0").select("key")
    )
    assert (
        5000
        <= candidates_df.count()
        == 200_000 - unmatched_df.count()
        < 5000 + 0.02 * 200_000
    )
