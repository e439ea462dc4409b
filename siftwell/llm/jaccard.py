"""Exact self-join of documents on the Jaccard similarity of their word shingles.

`shingles` reduces the sets, identical sets are deduplicated, `token_groups` finds all links between distinct sets, and
`components` computes the connected components. No caps or sampling are applied. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, isnull, struct

from siftwell.llm.components import connected_components
from siftwell.llm.cores import find_core_sets
from siftwell.llm.documents import (
    deduplicate_documents,
    semi_join_documents,
    anti_join_documents,
)
from siftwell.llm.shingles import shingle_sets
from siftwell.llm.token_groups import (
    build_groups,
    find_links,
    group_pairs,
    candidate_family_pairs,
)
from siftwell.operators.joins import join_small_side
from siftwell.sources.scratch import materialize, workspace

# For families with at most this many groups, comparing all pairs is cheaper than pruning first.
_MAX_PARTS_COMPARED = 16
# One task replicates a group to every group it is compared with. This is the approximate fan-out in large families.
FAN_OUT = 512

Write = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class JaccardJoin:
    """Link (`doc_id`, `text`) rows whose shingle sets satisfy 100 * intersection >= `percent` * union.

    A shingle set holds a text's distinct n-grams of `width` words, with A-Z lowercased. Shorter texts yield one
    shingle. Null texts and texts with no words yield an empty set and never match. Each row is a separate document,
    even if its id is null or duplicated. `group_size` limits how many sets a task compares at once and does not affect
    the result. Empty input returns no rows, and extra columns are ignored or passed through. Each text must fit in a
    single task's memory.
    """

    width: int = 5
    percent: int = 75
    group_size: int = 768

    def __post_init__(self) -> None:
        if self.width < 1 or self.group_size < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "width and group_size must be positive, and percent from 1 to 100"
            )

    def classes(self, docs: DataFrame, count_links: bool = True) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `n_links` for each row.

        `n_links` is the number of other matching rows, including exact duplicates. Links within the core of a large
        cluster are counted without comparisons (see `cores`); non-core texts are compared with the entire cluster.
        If `count_links` is false, the column is omitted and sets already known to be connected are not compared.
        """
        columns = [
            "document.doc_id",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
        ]
        return self._members(docs, count_links).select(
            *columns, *(["n_links"] if count_links else [])
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the minimum id in each connected component, preserving all columns."""
        members = self._members(docs, count_links=False).where("size > 0")
        doc_counts = members.groupBy(
            "document", (col("document") == col("first")).alias("stays")
        ).count()
        duplicates = materialize(doc_counts.where("NOT stays OR count > 1"))
        # If a retained row has exact duplicates, remove every copy and then add one back.
        return anti_join_documents(docs, duplicates).union(
            deduplicate_documents(semi_join_documents(docs, duplicates.where("stays")))
        )

    def _members(self, docs: DataFrame, count_links: bool) -> DataFrame:
        """Return each `document` with its `size`, its component's representative (`first`) and `n_links`."""
        with workspace(docs.sparkSession) as write:
            members = shingle_sets(docs, self.width, self.percent, write)
            sets = write(_deduplicate_sets(members))
            groups = build_groups(sets, self.percent, self.group_size, write)
            large_families = groups.where(col("n_parts") > _MAX_PARTS_COMPARED)
            if large_families.isEmpty():
                links = self._all_links(groups, write)
            else:
                links = (self._counted_links if count_links else self._enough_links)(
                    sets, groups, large_families, write
                )
            components = write(_cluster_sets(sets, links, write))

            linkable = join_small_side(
                members.where("linkable"),
                components,
                ["fingerprint"],
                spread_by=["node"],
            )
            singletons = members.where("NOT linkable").selectExpr(
                "document", "size", "document AS first", "0L AS n_links"
            )
            return materialize(singletons.union(linkable.select(singletons.columns)))

    def _all_links(self, groups: DataFrame, write: Write) -> DataFrame:
        return write(
            find_links(
                groups,
                write(group_pairs(groups, candidate_family_pairs(groups, write))),
                self.percent,
            )
        )

    def _counted_links(
        self,
        sets: DataFrame,
        groups: DataFrame,
        large_families: DataFrame,
        write: Write,
    ) -> DataFrame:
        """Return links with the same components and counts as `_all_links`, using the fact that cores are cliques."""
        members = write(find_core_sets(groups, large_families, self.percent, write))
        cores = write(
            members.groupBy("core").agg(
                F.min("node").alias("root"), F.sum("copies").alias("total")
            )
        )
        assignments = write(
            join_small_side(members, cores, ["core"], spread_by=["node"])
        )
        core_links = assignments.selectExpr(
            "node", "root AS other", "total - copies AS n_links"
        )
        return core_links.union(
            self._other_links(sets, assignments.select("node", "root"), cores, write)
        )

    def _enough_links(
        self,
        sets: DataFrame,
        groups: DataFrame,
        large_families: DataFrame,
        write: Write,
    ) -> DataFrame:
        """Return a subset of links that preserves the connected components.

        The groups of a large family form a high-fan-out tree, and each is first compared only with its parent. Further
        comparisons are skipped within any large cluster found in that pass.
        """
        first_parts = large_families.groupBy("family").agg(
            F.min("part").alias("first_part")
        )
        parent_exprs = (
            "family AS query_family",
            f"greatest(part DIV {FAN_OUT}, first_part) AS query_part",
        )
        parent_pairs = (
            large_families.join(first_parts, "family")
            .selectExpr(*parent_exprs, "family", "part")
            .where("query_part < part")
        )
        initial_links = write(
            find_links(large_families, write(parent_pairs), self.percent)
        )
        roots = connected_components(initial_links, write)
        clusters = write(
            roots.groupBy("root")
            .count()
            .where(col("count") > self.group_size)
            .select("root")
        )
        assignments = join_small_side(
            roots, clusters, ["root"], spread_by=["node"], how="left_semi"
        )
        return initial_links.union(
            self._other_links(sets, assignments, clusters, write)
        )

    def _other_links(
        self, sets: DataFrame, assignments: DataFrame, clusters: DataFrame, write: Write
    ) -> DataFrame:
        """Find all links except intra-cluster ones. Each cluster becomes a family compared only with other families."""
        # Roots are non-negative, so setting the sign bit prevents other family ids from colliding with cluster ids.
        reassigned = sets.join(assignments, "node", "left").withColumn(
            "family", expr("nvl(root, family | shiftleft(1L, 63))")
        )
        groups = build_groups(
            write(reassigned.drop("root")), self.percent, self.group_size, write
        )
        family_pairs = candidate_family_pairs(groups, write).subtract(
            clusters.select("root", "root")
        )
        return write(
            find_links(
                groups,
                write(group_pairs(groups, family_pairs)),
                self.percent,
                within="family < 0",
            )
        )


def _deduplicate_sets(members: DataFrame) -> DataFrame:
    """Return one row per distinct linkable set. `least` holds its minimum document, with null ids sorted last."""
    return (
        members.where("linkable")
        .groupBy("fingerprint", "size")
        .agg(
            F.min("node").alias("node"),
            count("*").alias("copies"),
            F.min(struct(isnull("document.doc_id").alias("unnamed"), "document")).alias(
                "least"
            ),
            F.min("family").alias("family"),
            first("tokens", ignorenulls=True).alias("tokens"),
        )
    )


def _cluster_sets(sets: DataFrame, links: DataFrame, write: Write) -> DataFrame:
    """Return each `fingerprint` with its component's representative (`first`) and per-document `n_links`."""
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    with_roots = sets.join(connected_components(links, write), "node", "left").join(
        link_counts, "node", "left"
    )
    with_roots = write(
        with_roots.selectExpr(
            "fingerprint",
            "least",
            "nvl(root, node) AS root",
            "copies - 1 + nvl(n_links, 0) AS n_links",
        )
    )
    representatives = write(
        with_roots.groupBy("root").agg(F.min("least")["document"].alias("first"))
    )
    return join_small_side(
        with_roots, representatives, ["root"], spread_by=["fingerprint"]
    ).select("fingerprint", "first", "n_links")
