"""Tests for aggregation steps and reducers."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from fractions import Fraction

import pytest

from siftwell import (
    Aggregation,
    Collection,
    Field,
    FieldType,
    Index,
    Int,
    InvalidSearchError,
    Page,
    Query,
    descending,
)
from siftwell import reducers as r
from tests.support import assert_same_rows, column, make_df

FIELDS = [
    Field("g", FieldType.INTEGER),
    Field("v", FieldType.FLOAT),
    Field("at", FieldType.TIME),
]
INDEX = Index(
    "sale", "id", [*FIELDS, Field("gone", FieldType.DELETE_FLAG)], soft_delete="gone"
)
SCHEMA = "id long, g long, v double, gone long"
ROWS = [
    (1, 1, 10, 0),
    (2, 1, 20, 0),
    (3, 1, 30, 0),
    (4, 1, 40, 0),
    (5, 2, 20, 0),
    (6, 2, 30, 0),
    (7, None, None, 0),
]

# Each reducer and its expected results for groups null, 1 and 2.
REDUCER_CASES = {
    "rows": (r.count(), [1, 4, 2]),
    "distinct": (r.count_distinct("@v"), [0, 4, 2]),
    "distinct_approx": (r.count_distinct_approx("@v"), [0, 4, 2]),
    "summed": (r.total("@v"), [None, 100, 50]),
    "least": (r.minimum("@v"), [None, 10, 20]),
    "greatest": (r.maximum("@v"), [None, 40, 30]),
    "mean": (r.mean("@v"), [None, 25, 25]),
    "stddev": (r.stddev("@v"), [None, 12.9099444874, 7.07106781187]),
    "median": (r.quantile("@v", 0.5), [None, 20, 20]),
    "median_approx": (r.quantile_approx("@v", 0.5), [None, 20, 20]),
    "listed": (r.value_list("@v"), [[], [10, 20, 30, 40], [20, 30]]),
    "first": (r.first_value("@v"), [None, 10, 20]),
    "first_by": (r.first_value("@id", by=descending("@v")), [7, 4, 6]),
    "sample": (r.random_sample("@v", size=9), [[], [10, 20, 30, 40], [20, 30]]),
}
ALL_REDUCERS = {name: reducer for name, (reducer, _) in REDUCER_CASES.items()}


@pytest.fixture(scope="module")
def sales(spark):
    return Collection(INDEX, make_df(spark, SCHEMA, [*ROWS, (8, 1, 500, 8)]))


@pytest.fixture(scope="module")
def groups(sales):
    return sales.aggregate(
        Aggregation().group_by("@g", **ALL_REDUCERS).sort("@g")
    ).collect()


@pytest.mark.parametrize("name", REDUCER_CASES)
def test_reducer(groups, name):
    assert_same_rows([[row[name] for row in groups]], [REDUCER_CASES[name][1]])


@pytest.mark.parametrize("name", ["median", "listed", "sample"])
def test_reducer_with_custom_plan_keeps_all_null_groups(sales, name):
    reducer, expected = REDUCER_CASES[name]
    assert (
        column(
            sales.aggregate(Aggregation().group_by("g", result=reducer)), "result", "g"
        )
        == expected
    )


def test_global_aggregation_returns_one_row_when_nothing_matches(sales):
    aggregation = Aggregation(Query().where(Int("g").any_of(9))).group_by(
        **ALL_REDUCERS
    )
    expected = [0, 0, 0, None, None, None, None, None, None, None, [], None, None, []]
    assert_same_rows(sales.aggregate(aggregation), [expected])


def test_steps_apply_in_order(sales):
    totals = Aggregation().keep("@v > 10").group_by("g", amount=r.total("v"))
    assert_same_rows(
        sales.aggregate(totals.keep("@g < 2").compute(half="@amount / 2")),
        [(1, 90.0, 45.0)],
    )
    assert_same_rows(
        sales.aggregate_page(totals.sort(descending("amount")), Page(2, 1)),
        [(2, 2, 50.0, 2)],
    )
    assert_same_rows(sales.by_index_name().aggregate(totals), [(1, 590.0), (2, 50.0)])
    assert_same_rows(
        sales.aggregate(Aggregation().group_by("v").group_by(values=r.count())), [(5,)]
    )


def test_load_selects_output_columns_and_keeps_other_fields_available(sales):
    aggregation = Aggregation().load("@g", amount="@v").compute(has="exists(@v)")
    assert sales.aggregate(aggregation).columns == ["g", "amount", "has"]
    assert sales.aggregate(aggregation.load_all()).columns == [
        "id",
        "g",
        "v",
        "gone",
        "amount",
        "has",
    ]
    assert_same_rows(
        sales.aggregate(aggregation.group_by("has", summed=r.total("@v"))),
        [(0, None), (1, 150.0)],
    )


def test_sort_order_determines_first_value_and_persists_across_steps(sales):
    aggregation = Aggregation().sort(descending("g"), "v").compute(v="-v")
    assert column(sales.aggregate_page(aggregation, Page(1, 4)), "id", "pos") == [
        5,
        6,
        1,
        2,
    ]
    assert_same_rows(
        sales.aggregate(aggregation.group_by(first=r.first_value("id"))), [(5,)]
    )


def test_pagination_rejects_conflicting_column_name(sales):
    with pytest.raises(InvalidSearchError, match="total"):
        sales.aggregate_page(
            Aggregation().group_by("g", total=r.total("v")), Page(1, 1)
        )


def test_timestamps_are_truncated_to_seconds(spark):
    rows = [
        (1, datetime(1969, 12, 31, 23, 59, 59, 900000)),
        (2, datetime(1969, 12, 31, 23, 59, 59, 100000)),
    ]
    aggregation = Aggregation().group_by(
        earliest=r.minimum("at"), first=r.first_value("id", by="at")
    )
    result = Collection(
        INDEX, make_df(spark, "id long, at timestamp_ntz", rows)
    ).aggregate(aggregation)
    assert_same_rows(result, [(datetime(1969, 12, 31, 23, 59, 59), 1)])


def test_exact_quantiles_for_skewed_group_across_partitions(spark, at_scale):
    rng = random.Random(3)
    rows = [
        (
            n,
            rng.choice([0, 0, None, n % 40]),
            rng.choice([None, 7, rng.randint(-50, 900)]),
            0,
        )
        for n in range(3000)
    ]
    rows += [(-n, 77, n, 0) for n in range(1, 101)]
    probabilities = ["0", "0.07", "0.5", "0.95", "1"]
    quantiles = {
        f"q{i}": r.quantile("v", float(p)) for i, p in enumerate(probabilities)
    }
    values_by_group = defaultdict(list)
    for _, group, value, _ in sorted(
        (row for row in rows if row[2] is not None), key=lambda row: row[2]
    ):
        values_by_group[group].append(value)
    expected = [
        (
            group,
            *(
                values[max(1, math.ceil(Fraction(p) * len(values))) - 1]
                for p in probabilities
            ),
        )
        for group, values in values_by_group.items()
    ]
    collection = Collection(INDEX, make_df(spark, SCHEMA, rows))
    assert_same_rows(
        collection.aggregate(Aggregation().group_by("g", **quantiles)), expected
    )


def test_estimates_stay_within_error_bounds_beyond_sketch_size(spark):
    df = spark.range(300_000).selectExpr("id", "id % 100000 AS v")
    aggregation = Aggregation().group_by(
        distinct=r.count_distinct_approx("v"), high=r.quantile_approx("v", 0.9)
    )
    with_duplicates = Collection(INDEX, df).aggregate(aggregation).first()
    assert with_duplicates.distinct == pytest.approx(100_000, rel=0.03)
    assert with_duplicates.high == pytest.approx(90_000, abs=20)
    without_duplicates = (
        Collection(INDEX, df.where("id < 100000").coalesce(1))
        .aggregate(aggregation)
        .first()
    )
    assert without_duplicates.distinct == with_duplicates.distinct


def test_samples_are_uniform_and_independent_of_row_order(spark):
    df = spark.range(20_000).selectExpr("id", "id DIV 10 AS g", "id % 10 AS v")

    def draw_samples(source_df, seed):
        aggregation = Aggregation().group_by(
            "g", drawn=r.random_sample("v", size=3, seed=seed)
        )
        return column(Collection(INDEX, source_df).aggregate(aggregation), "drawn", "g")

    samples = draw_samples(df, seed=1)
    assert all(len(set(sample)) == 3 for sample in samples)
    assert all(
        520 < count < 680
        for count in Counter(value for sample in samples for value in sample).values()
    )
    assert (
        draw_samples(df.repartition(3).sortWithinPartitions("v"), seed=1)
        == samples
        != draw_samples(df, seed=2)
    )


def test_rejects_invalid_reducers():
    for factory in (
        lambda: r.quantile("v", 1.5),
        lambda: r.random_sample("v", 0),
        Aggregation().group_by,
    ):
        with pytest.raises(InvalidSearchError):
            factory()
