"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, least, lit, struct, xxhash64

from siftwell.llm.tasks import Batches, Columns, map_batches
from siftwell.operators.joins import join_small_side


def connected_components(
    edges_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Label each `node` in an edge list of (`node`, `other`) with the `root` of its connected component.

    Each iteration merges every node into its minimum neighbour, and tasks reduce their local subgraphs to star graphs.
    Most graphs converge in two iterations. Every third iteration ranks the nodes by a new hash, which shrinks any graph
    by a constant fraction (Bögeholz, Brand and Todor, 2020). `checkpoint` materializes each iteration's results.
    """
    edges_df = _simplify(edges_df, checkpoint)
    roots_df = parents_df = checkpoint(_find_parents(edges_df, 0))
    for iteration in itertools.count(1):
        edges_df = _simplify(
            _relabel_with_parents(
                _relabel_with_parents(edges_df, "other", "node", parents_df),
                "node",
                "other",
                parents_df,
            ),
            checkpoint,
        )
        if edges_df.isEmpty():
            return roots_df
        parents_df = checkpoint(_find_parents(edges_df, iteration))
        roots_df = checkpoint(
            _relabel_with_parents(roots_df, "root", "node", parents_df)
        )


def min_component_labels(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of an in-memory graph with the minimum node ID in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _simplify(
    edges_df: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    def build_star_edges(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            nodes, endpoints = np.unique(
                np.concatenate([col.to_numpy() for col in batch.columns]),
                return_inverse=True,
            )
            roots = nodes[min_component_labels(len(nodes), *endpoints.reshape(2, -1))]
            yield {"node": nodes[nodes != roots], "other": roots[nodes != roots]}

    distinct_edges_df = (
        edges_df.select("node", "other").where("node != other").distinct()
    )
    return checkpoint(
        map_batches(distinct_edges_df, build_star_edges, "node bigint, other bigint")
    )


def _find_parents(edges_df: DataFrame, iteration: int) -> DataFrame:
    def build_sort_key(name: str) -> Column:
        rank = xxhash64(lit(iteration), name) if iteration % 3 == 2 else lit(0)
        return struct(rank.alias("rank"), F.col(name).alias("node"))

    min_endpoint = least(build_sort_key("node"), build_sort_key("other")).alias("least")
    endpoints_df = edges_df.select(
        explode(array("node", "other")).alias("node"), min_endpoint
    )
    return endpoints_df.groupBy("node").agg(F.min("least")["node"].alias("root"))


def _relabel_with_parents(
    df: DataFrame, node_col: str, salt_col: str, parents_df: DataFrame
) -> DataFrame:
    mapping_df = parents_df.where("node != root").selectExpr(
        f"node AS {node_col}", "root AS parent"
    )
    joined_df = join_small_side(df, mapping_df, [node_col], [salt_col], "left")
    return joined_df.withColumn(node_col, coalesce("parent", node_col)).drop("parent")
