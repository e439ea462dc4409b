"""Test joins, ranking and hierarchies on skewed data, including with broadcast joins disabled."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id

from siftwell.operators import hierarchy
from siftwell.operators.joins import join_by_prefix, skew_safe_join
from siftwell.operators.ranking import (
    select_page_candidates,
    with_row_numbers,
    paginate_candidates,
    top_per_group,
)
from siftwell.plans.paging import SortKey, descending
from siftwell.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, get_physical_plan


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and a quarter have a null key."""
    return spark.range(8000).selectExpr(
        "id", "CASE id % 4 WHEN 1 THEN id % 300 WHEN 3 THEN NULL ELSE 0 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot, how, at_scale):
    right_df = spark.range(400).selectExpr("int(id % 200) AS key", "id AS other")
    assert_same_rows(
        skew_safe_join(hot, right_df, ["key"], ["id"], how),
        hot.join(right_df, "key", how),
    )


def test_hot_and_null_keys_are_distributed_across_partitions(spark, hot, at_scale):
    joined_df = skew_safe_join(
        hot,
        spark.range(300).selectExpr("id AS key", "id AS other"),
        ["key"],
        ["id"],
        "left",
    )
    assert "Broadcast" not in get_physical_plan(joined_df)
    sizes = (
        joined_df.groupBy(spark_partition_id())
        .agg(count("*").alias("rows"), F.max("other"))
        .collect()
    )
    assert len(sizes) == 4 and max(size.rows for size in sizes) < 0.35 * 8000


def test_small_right_side_is_broadcast(spark, hot):
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_safe_join(hot, spark.range(9).toDF("key"), ["key"], ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_right_side_is_prefiltered_by_broadcast_semi_join(spark, hot, how):
    right_df = spark.range(3_000_000).selectExpr("id * 3 AS key", "id AS other")
    joined_df = skew_safe_join(hot, right_df, ["key"], ["id"], how)
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(joined_df)
    assert_same_rows(joined_df, hot.join(right_df.where("key < 300"), "key", how))


def test_join_by_prefix(spark):
    df = make_df(spark, "key string", [("a:1",), ("a:b:1",), ("a",), ("a_1",)])
    joined_df = join_by_prefix(
        df,
        make_df(spark, "prefix string", [("a:",), ("a:b:",), ("a",)]),
        "key",
        "prefix",
    )
    keys_by_prefix = {
        "a": ["a", "a:1", "a:b:1", "a_1"],
        "a:": ["a:1", "a:b:1"],
        "a:b:": ["a:b:1"],
    }
    expected = [
        (prefix, key) for prefix in keys_by_prefix for key in keys_by_prefix[prefix]
    ]
    assert_same_rows(joined_df.select("prefix", "key"), expected)


def test_row_numbers_across_partitions_match_window_function(hot, at_scale):
    window = Window.partitionBy("key")
    expected_df = hot.select(
        "*",
        row_number().over(window.orderBy(desc("id"))).alias("pos"),
        count("*").over(window),
    )
    assert_same_rows(with_row_numbers(hot, [desc("id")], ["key"]), expected_df)
    for limit in (3, 1500):
        top_df = top_per_group(hot, ["key"], [desc("id")], limit)
        assert_same_rows(
            top_df, expected_df.where(col("pos") <= limit).select("id", "key", "pos")
        )


def test_small_top_n_limit_is_applied_before_shuffle(hot):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_per_group(hot, ["key"], ["id"], 3)
    )


def walk_ancestors(parents: dict, node: int) -> tuple[list[int], bool]:
    """Return the path from a node through its distinct ancestors, and whether it ends in a cycle."""
    path = [node]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path, parents[path[-1]] in parents


RNG = random.Random(2)
PARENTS = {
    **{node: node - 1 for node in range(70)},
    **{100: 100, 101: 100, 110: 111, 111: 112, 112: 110, 113: 112, 120: None},
    **{
        node: RNG.choice([0, 0, 120, RNG.randrange(200, 300)])
        for node in range(200, 300)
    },
}


def test_find_roots_matches_brute_force(spark, at_scale):
    traversals = {node: walk_ancestors(PARENTS, node) for node in PARENTS}
    expected = [
        (
            (node, None, None, True)
            if has_cycle
            else (node, path[-1], len(path) - 1, False)
        )
        for node, (path, has_cycle) in traversals.items()
    ]
    edges_df = make_df(spark, "id long, parent long", PARENTS.items())
    assert_same_rows(hierarchy.find_roots(edges_df, "id", "parent"), expected)


def check_subtree_counts(spark, parents):
    members = [
        (member, RNG.choices([*parents, 999], k=RNG.randint(0, 4)))
        for member in range(300)
    ]
    tree_df = make_df(spark, "id long, parent long", parents.items())
    members_df = make_df(
        spark, "id long, n array<long>", [*members, (300, None), (301, [None])]
    )
    counts_df = hierarchy.subtree_counts(
        tree_df, "id", "parent", members_df.select("n")
    )
    paths = {node: walk_ancestors(parents, node)[0] for node in parents}
    expected = []
    for root in parents:
        subtree = {node for node, path in paths.items() if root in path}
        node_lists = [nodes for _, nodes in members]
        expected.append(
            (
                root,
                len(subtree),
                sum(root in nodes for nodes in node_lists),
                sum(bool(subtree & {*n}) for n in node_lists),
            )
        )
    assert_same_rows(counts_df, expected)


def test_subtree_counts(spark):
    check_subtree_counts(spark, PARENTS)


def test_shallow_hierarchy_with_cycles_is_counted_without_ordering(
    spark, at_any_scale, monkeypatch
):
    monkeypatch.delattr(hierarchy, "_count_by_order")
    check_subtree_counts(
        spark,
        {
            node: parent
            for node, parent in PARENTS.items()
            if node < 7 or 100 <= node < 200
        },
    )


def test_deep_hierarchy_does_not_materialize_transitive_closure(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        hierarchy,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    chain_df = spark.range(5000).selectExpr("id", "id - 1 AS parent")
    counts_df = hierarchy.subtree_counts(
        chain_df, "id", "parent", chain_df.selectExpr("array(id, id DIV 2) AS nodes")
    )
    assert_same_rows(
        counts_df.drop("direct_members"),
        [(node, 5000 - node, 5000 - node) for node in range(5000)],
    )
    assert max(df.count() for df in materialized_dfs) <= 2 * 5000


def test_chained_salted_joins_run_each_join_once(spark, hot, at_scale):
    right_df = spark.range(300).selectExpr("id AS key", "id % 3 AS next")
    first_df = skew_safe_join(hot, right_df, ["key"], ["id"], "left")
    second_df = skew_safe_join(
        first_df, right_df.toDF("next", "last"), ["next"], ["id"], "left"
    )
    assert (
        get_physical_plan(second_df).count("Join type") == 1
        and second_df.count() == 8000
    )


def test_page_candidates_are_pruned_despite_ties(spark):
    df = spark.range(60_000).selectExpr("id % 3 AS search", "id", "id % 2 AS merit")
    sort_keys = [descending("merit"), SortKey("id")]
    shallow_df = make_df(spark, "search long, _depth long", [(0, 5), (1, 20)])
    depths_df = shallow_df.union(
        make_df(spark, "search long, _depth long", [(2, 15_000)])
    )
    candidates_df = materialize(
        select_page_candidates(df, "search", sort_keys, depths_df)
    )
    candidate_counts = dict(candidates_df.groupBy("search").count().collect())
    assert (
        candidate_counts[0] + candidate_counts[1] < 1500
        and candidate_counts[2] == 20_000
    )
    result_df = paginate_candidates(
        candidates_df,
        "search",
        sort_keys,
        depths_df.selectExpr("search", "_depth - 1 AS _skip", "_depth AS _end"),
    )
    expected = [(0, 5, 27, 20_000), (1, 20, 115, 20_000), (2, 15_000, 29_996, 20_000)]
    assert_same_rows(result_df.select("search", "pos", "id", "total"), expected)
