"""Test term estimates on a table large enough that the pilot sample covers only a subset of the rows."""

from __future__ import annotations

import pytest

from siftwell.operators.term_estimates import find_frequent_terms
from tests.support import make_df


def test_counts_are_exact_and_vocabulary_estimate_is_within_tolerance(
    spark, at_any_scale
):
    body_expr = "concat_ws(' ', 'all all', IF(id % 10 = 0, 'Tenth', NULL), IF(id % 11 = 0, 'rarer', NULL), id) AS body"
    frequent_terms = find_frequent_terms(
        spark.range(60_000).selectExpr(body_expr), "body", 0.1
    ).collect()
    assert sorted(row[:3] for row in frequent_terms) == [
        ("all", 60_000, 60_000),
        ("tenth", 6000, 60_000),
    ]
    assert (
        frequent_terms[0].vocabulary
        == frequent_terms[1].vocabulary
        == pytest.approx(60_003, rel=0.03)
    )


@pytest.mark.parametrize("rows", [[], [(None,), (" ",)]])
def test_input_without_terms_returns_no_rows(spark, rows):
    assert (
        find_frequent_terms(make_df(spark, "body string", rows), "body", 0.1).collect()
        == []
    )
