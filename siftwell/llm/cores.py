"""Find the cores of large clusters: token sets close enough to a centroid to match without pairwise comparison.

If sets A and B contain a and b of a centroid's c tokens, their intersection has at least a + b - c tokens. This meets a
Jaccard similarity threshold of p percent whenever (100 + p)(2a - c) >= 2p|A| and the same holds for B, so each set can
be tested independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from siftwell.llm.tasks import Batches, Columns, map_batches, rows_of
from siftwell.llm.token_groups import TokenGroup, candidate_family_pairs
from siftwell.operators.joins import join_small_side


def find_core_sets(
    groups_df: DataFrame,
    large_groups_df: DataFrame,
    threshold_pct: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return `node`, `copies` and `core` for the sets close to the centroid of a family in `large_groups_df`.

    A centroid consists of the tokens found in a majority of the sets in one sample group. Each related family is tested
    against the centroid of its largest neighbour.
    """

    def compute_centroids(batches: Batches) -> Iterator[Columns]:
        for row in rows_of(batches):
            group = TokenGroup.from_bytes(row["group"])
            is_majority_token = 2 * np.bincount(group.columns) > len(group.nodes)
            yield {
                "core": [row["family"]],
                "centre": [group.union[is_majority_token].tobytes()],
            }

    def select_core_members(batches: Batches) -> Iterator[Columns]:
        for row in rows_of(batches):
            group = TokenGroup.from_bytes(row["group"])
            centroid = np.frombuffer(row["centre"], np.int64)
            overlaps = np.bincount(
                group.members[np.isin(group.union, centroid)[group.columns]],
                minlength=len(group.nodes),
            )
            core_idx = np.flatnonzero(
                (100 + threshold_pct) * (2 * overlaps - len(centroid))
                >= 2 * threshold_pct * group.sizes
            )
            yield {
                "node": group.nodes[core_idx],
                "copies": group.copies[core_idx],
                "core": [row["core"]] * len(core_idx),
            }

    first_parts_df = checkpoint(
        large_groups_df.groupBy("family", "n_parts").agg(F.min("part").alias("part"))
    )
    samples_df = join_small_side(
        large_groups_df.select("family", "part", "group"),
        first_parts_df,
        ["family", "part"],
        ["part"],
        "left_semi",
    )
    centroids_df = checkpoint(
        map_batches(samples_df, compute_centroids, "core bigint, centre binary")
    )

    pairs_df = checkpoint(candidate_family_pairs(groups_df, checkpoint)).toDF(
        "family", "core"
    )
    neighbours_df = pairs_df.union(pairs_df.select("core", "family"))
    core_sizes_df = join_small_side(
        neighbours_df,
        first_parts_df.selectExpr("family AS core", "n_parts"),
        ["core"],
        ["family"],
    )
    largest_cores_df = checkpoint(
        core_sizes_df.groupBy("family").agg(
            expr("max(struct(n_parts, core)).core AS core")
        )
    )
    assigned_df = join_small_side(
        groups_df.select("family", "part", "group"),
        largest_cores_df,
        ["family"],
        ["part"],
    )
    with_centroids_df = join_small_side(
        assigned_df, centroids_df, ["core"], ["family", "part"]
    )
    return map_batches(
        with_centroids_df,
        select_core_members,
        "node bigint, copies bigint, core bigint",
    )
