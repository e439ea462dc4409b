"""Tests that the hash tree finds every differing key while shuffling only a small fraction of the rows."""

from __future__ import annotations

from siftwell.operators import digests
from tests.support import column, make_df


def test_descends_only_into_mismatched_hash_ranges(spark, monkeypatch):
    left_df = spark.range(200_000).selectExpr("string(id) AS key", "id AS n")
    right_df = spark.range(1, 200_001).selectExpr(
        "string(id) AS key", "IF(id = 77, NULL, id) AS n"
    )
    group_counts = []
    original_differing = digests._differing

    def count_groups(entries_df, range_expr):
        group_counts.append(entries_df.select(range_expr).distinct().count())
        return original_differing(entries_df, range_expr)

    monkeypatch.setattr(digests, "_differing", count_groups)
    key_hashes_df = digests.find_differing_keys(left_df, right_df, "key")
    assert column(
        digests.filter_by_key_hashes(left_df.union(right_df), key_hashes_df, "key"),
        "key",
    ) == ["0", "200000", "77", "77"]
    assert len(group_counts) == 3 and sum(group_counts) < 1100


def test_detects_value_swapped_with_null_column(spark, at_any_scale):
    left_df = make_df(
        spark, "key string, a int, b int", [("k", 1, None), ("same", 1, 1)]
    )
    right_df = left_df.select("key", "b", "a").toDF(*left_df.columns)
    assert column(
        digests.filter_by_key_hashes(
            left_df, digests.find_differing_keys(left_df, right_df, "key"), "key"
        ),
        "key",
    ) == ["k"]
    assert digests.find_differing_keys(
        left_df.limit(0), right_df.limit(0), "key"
    ).isEmpty()
