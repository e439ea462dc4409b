"""Operations on self-referencing tables: root lookup and category tree rollups.

Both traverse parent links by pointer doubling. Each iteration doubles the distance covered, so a chain of a million
edges takes twenty joins. Each iteration is materialized so that losing an executor recomputes only that iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    flatten,
    lag,
    posexplode,
    sort_array,
)

from siftwell.operators.joins import join_small_side, skew_safe_join
from siftwell.operators.ranking import (
    SLICE,
    join_slice_stats,
    range_slices,
    slice_offsets,
)
from siftwell.sources.scratch import materialize

# Maximum doubling iterations when building ancestor lists, which limits each list to 32 nodes.
MAX_LINEAGE_DOUBLINGS = 5


def _parent_edges(rows: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return each `node` with its parent as `ahead`, which is null if the reference is null or dangling."""
    edges = rows.select(col(id_column).alias("node"), col(parent_column).alias("ahead"))
    known_ids = rows.select(
        col(id_column).alias("ahead"), col(id_column).alias("_known")
    )
    return skew_safe_join(edges, known_ids, ["ahead"], ["node"], "left").selectExpr(
        "node", "_known AS ahead"
    )


def find_roots(rows: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Find each row's `root_id` and `depth`. If no root is reachable, both are null and `looped` is true.

    A root is a row whose parent is null or missing. Once an iteration resolves no new rows, all remaining rows are in
    a cycle or lead into one.
    """
    active = materialize(
        _parent_edges(rows, id_column, parent_column).selectExpr(
            "node",
            "coalesce(ahead, node) AS ahead",
            "IF(ahead IS NULL, 0L, 1L) AS depth",
            "ahead IS NULL AS arrived",
        )
    )
    resolved = active.limit(0)
    while not active.where("arrived").isEmpty():
        hops = resolved.unionByName(active).selectExpr(
            "node AS ahead", "struct(ahead, depth, arrived) AS hop"
        )
        joined = skew_safe_join(active.where("NOT arrived"), hops, ["ahead"], ["node"])
        resolved = resolved.unionByName(active.where("arrived"))
        active = materialize(
            joined.selectExpr(
                "node", "hop.ahead", "depth + hop.depth AS depth", "hop.arrived"
            )
        )
    return resolved.unionByName(active).selectExpr(
        f"node AS `{id_column}`",
        "IF(arrived, ahead, NULL) AS root_id",
        "IF(arrived, int(depth), NULL) AS depth",
        "NOT arrived AS looped",
    )


def subtree_counts(
    tree: DataFrame, id_column: str, parent_column: str, memberships: DataFrame
) -> DataFrame:
    """Count members for every `node` of the tree. `memberships` has one column, with each member's array of nodes.

    `subtree_nodes` is the size of the node's subtree; nodes in a cycle are all descendants of each other.
    `direct_members` counts members of the node itself, and `subtree_members` counts members of any node in its
    subtree. A member is counted at most once in each.

    Most category trees are shallow and need only a few iterations with a short ancestor list per node. Deeper trees
    are counted without building ancestor lists.
    """
    edges = materialize(_parent_edges(tree, id_column, parent_column))
    node_sets = memberships.groupBy(
        sort_array(array_distinct(memberships.columns[0])).alias("nodes")
    ).count()
    hashed_sets = node_sets.selectExpr("md5(to_json(nodes)) AS set", "count", "nodes")
    set_nodes = hashed_sets.withColumn("node", explode("nodes")).drop("nodes")
    lineages = _build_lineages(edges)
    return (
        _count_by_order(edges, set_nodes)
        if lineages is None
        else _count_by_lineage(lineages, set_nodes)
    )


def _build_lineages(edges: DataFrame) -> DataFrame | None:
    """Return each `node` with its `lineage` (itself and all ancestors), or None if any lineage exceeds the limit."""
    paths = edges.selectExpr("*", "array(node) AS lineage")
    for _ in range(MAX_LINEAGE_DOUBLINGS):
        hops = paths.selectExpr("node AS ahead", "struct(ahead, lineage) AS hop")
        doubling_exprs = [
            "node",
            "hop.ahead",
            "array_union(lineage, nvl(hop.lineage, array())) AS lineage",
        ]
        paths = materialize(
            skew_safe_join(paths, hops, ["ahead"], ["node"], "left").selectExpr(
                *doubling_exprs
            )
        )
        if paths.where(
            "ahead IS NOT NULL AND NOT array_contains(lineage, ahead)"
        ).isEmpty():
            return paths.drop("ahead")
    return None


def _count_by_lineage(lineages: DataFrame, set_nodes: DataFrame) -> DataFrame:
    """Compute subtree counts by adding each node `set`'s member count to every node in the union of its lineages."""
    ancestors = array_distinct(flatten(collect_list("lineage")))
    joined = skew_safe_join(set_nodes, lineages, ["node"], ["set"])
    node_sets = joined.groupBy("set", "count").agg(
        array(collect_list("node"), ancestors).alias("lists")
    )
    node_lists = node_sets.select(
        "count", posexplode("lists").alias("is_above", "nodes")
    )
    deltas = node_lists.selectExpr(
        "explode(nodes)", "0L", "count * (1 - is_above)", "count * is_above"
    )
    count_cols = ("subtree_nodes", "direct_members", "subtree_members")
    deltas = deltas.union(
        lineages.selectExpr("explode(lineage)", "1L", "0L", "0L")
    ).toDF("node", *count_cols)
    return deltas.groupBy("node").agg(*(F.sum(name).alias(name) for name in count_cols))


def _count_by_order(edges: DataFrame, set_nodes: DataFrame) -> DataFrame:
    """Compute subtree counts for a tree of any depth, using one row per node in each iteration.

    A member adds 1 at each of its nodes and -1 at the lowest common ancestor of each consecutive pair in depth-first
    order, so it sums to 1 in every subtree that contains any of its nodes (Hui, 1992).
    """
    components = materialize(
        edges.join(_find_cycles(edges), "node", "left").selectExpr(
            "node", "nvl(top, node) AS top", "ahead"
        )
    )
    parents = components.selectExpr("node AS ahead", "top AS parent")
    forest = skew_safe_join(
        components.where("node = top"), parents, ["ahead"], ["node"], "left"
    )
    forest = materialize(forest.selectExpr("node", "nullif(parent, node) AS ahead"))
    jumps = _build_jump_tables(forest)
    order = materialize(_depth_first_order(forest, jumps))

    positions = materialize(
        skew_safe_join(
            components.drop("ahead"), order.toDF("top", "place"), ["top"], ["node"]
        )
    )
    set_positions = materialize(skew_safe_join(set_nodes, positions, ["node"], ["set"]))

    deltas = components.selectExpr(
        "top AS node", "1L AS subtree_nodes", "0L AS subtree_members"
    )
    deltas = deltas.union(set_positions.selectExpr("top", "0L", "count"))
    deltas = deltas.union(
        _lowest_common_ancestors(set_positions, order, jumps).selectExpr(
            "node", "0L", "-count"
        )
    )
    sums = materialize(
        _sum_along_paths(deltas, forest, jumps, "node", "ahead")
    ).withColumnRenamed("node", "top")
    direct = set_positions.groupBy("node").agg(F.sum("count").alias("direct_members"))
    counts = (
        skew_safe_join(components, sums, ["top"], ["node"])
        .join(direct, "node", "left")
        .fillna(0, "direct_members")
    )
    return counts.select("node", "subtree_nodes", "direct_members", "subtree_members")


def _find_cycles(edges: DataFrame) -> DataFrame:
    """Return each `node` in a cycle, with the cycle's minimum node as `top`.

    Each path tracks the minimum node it visits. Once doubling changes neither those minimums nor the number of
    distinct endpoints, every path ends in a cycle, and those that started in one have traversed it completely.
    """
    paths = edges.where("ahead IS NOT NULL").selectExpr("*", "node AS top")
    n_ends = None
    while True:
        hops = paths.selectExpr("node AS ahead", "struct(ahead, top) AS hop")
        doubling_exprs = [
            "node",
            "hop.ahead",
            "least(top, hop.top) AS top",
            "hop.top < top AS changed",
        ]
        paths = materialize(
            skew_safe_join(paths, hops, ["ahead"], ["node"]).selectExpr(*doubling_exprs)
        )
        prev_n_ends, (n_ends, changed) = (
            n_ends,
            paths.selectExpr("count(DISTINCT ahead)", "bool_or(changed)").first(),
        )
        if not n_ends or (n_ends == prev_n_ends and not changed):
            return paths.join(
                paths.selectExpr("ahead AS node").distinct(), "node", "left_semi"
            ).select("node", "top")


def _build_jump_tables(forest: DataFrame) -> list[DataFrame]:
    """Build binary lifting tables that map each `node` to its ancestor (`ahead`) 1, 2, 4, ... levels up, if any."""
    jumps = [forest.where("ahead IS NOT NULL")]
    while True:
        doubled = skew_safe_join(
            jumps[-1], jumps[-1].toDF("ahead", "further"), ["ahead"], ["node"]
        )
        if (
            next_jump := materialize(doubled.selectExpr("node", "further AS ahead"))
        ).isEmpty():
            return jumps
        jumps.append(next_jump)


def _sum_along_paths(
    values: DataFrame,
    forest: DataFrame,
    jumps: list[DataFrame],
    source: str,
    target: str,
) -> DataFrame:
    """Sum values over each node's subtree (source `node`, target `ahead`) or its path to the root (the reverse)."""
    sum_exprs = [F.sum(name).alias(name) for name in values.columns if name != "node"]
    values = values.groupBy("node").agg(*sum_exprs)
    for jump in jumps:
        edges = jump.union(forest.select("node", "node"))
        propagated = skew_safe_join(
            edges, values.withColumnRenamed("node", source), [source], [target]
        )
        values = propagated.groupBy(col(target).alias("node")).agg(*sum_exprs)
    return values


def _depth_first_order(forest: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Compute each node's preorder position (`place`): its parent's, plus one, plus earlier siblings' subtree sizes."""
    sizes = _sum_along_paths(
        forest.selectExpr("node", "1L AS size"), forest, jumps, "node", "ahead"
    )
    siblings = range_slices(forest.join(sizes, "node"), ["ahead", "node"])
    slice_stats = slice_offsets(
        siblings.groupBy("ahead", SLICE).agg(F.sum("size").alias("_size")), ["ahead"]
    )
    offset = (
        col("_before")
        + F.sum("size").over(Window.partitionBy("ahead", SLICE).orderBy("node"))
        - col("size")
    )
    relative_positions = join_slice_stats(siblings, slice_stats, ["ahead"]).select(
        "node", (offset + 1).alias("place")
    )
    return _sum_along_paths(relative_positions, forest, jumps, "ahead", "node")


def _lowest_common_ancestors(
    listed: DataFrame, order: DataFrame, jumps: list[DataFrame]
) -> DataFrame:
    """Return the lowest common ancestor (`node`) of each set's consecutive nodes in preorder, with the set's `count`."""
    prev_position = lag("place").over(Window.partitionBy("set").orderBy("place"))
    pairs = listed.select(
        col("top").alias("node"), "place", prev_position.alias("before"), "count"
    )
    pairs = materialize(
        pairs.groupBy("node", "place", "before").agg(F.sum("count").alias("count"))
    )
    # Lift the later node to its highest ancestor that still follows the earlier node. That node's parent is the LCA.
    lifted = pairs.where("before < place")
    for jump in reversed(jumps):
        ancestors = skew_safe_join(
            jump, order.toDF("ahead", "there"), ["ahead"], ["node"]
        )
        joined = join_small_side(
            lifted, ancestors, ["node"], ["before"], "left", sized_like=jump, copies=2
        )
        lifted = joined.selectExpr(
            "IF(before < there, ahead, node) AS node", "before", "count"
        )
    common_ancestors = join_small_side(lifted, jumps[0], ["node"], ["before"]).select(
        "ahead", "count"
    )
    return pairs.where("before = place").select("node", "count").union(common_ancestors)
