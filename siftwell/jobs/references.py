"""Jobs that resolve references between rows: single references, lists, chains and trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siftwell import Query, Reference, Tag
from siftwell.jobs import indexes
from siftwell.jobs.indexes import PROFILE
from siftwell.jobs.tables import read_table
from siftwell.operators import hierarchy, references
from siftwell.operators.documents import documents


def _read_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each non-deleted profile's circle IDs as `circle_refs`, which is empty if the list cannot be parsed."""
    decoded_df = documents(
        PROFILE.only("circle_refs"), indexes.read_live_rows(spark, data_dir, "profiles")
    )
    return decoded_df.select(
        "profile_id", expr("coalesce(circle_refs, array()) AS circle_refs")
    )


def load_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich flagged and archived posts with the author, the author's city and the name of the author's inviter."""
    profiles_df = read_table(spark, data_dir, "profiles")
    authors_df = profiles_df.select(
        "profile_id", "name", "soft_delete", "address_id", "invited_by"
    )
    query = (
        Query()
        .where(Tag("status").any_of("flagged", "archived"))
        .returning("title", "profile_id")
    )
    enriched_df = references.load_references(
        indexes.posts(spark, data_dir).matches(query),
        "post_id",
        [
            Reference("author", "profile_id", authors_df, "profile_id"),
            indexes.address_reference(spark, data_dir, "author.address_id"),
            Reference(
                "inviter",
                "author.invited_by",
                profiles_df.select("profile_id", "name"),
                "profile_id",
            ),
        ],
    )
    return enriched_df.selectExpr(
        "post_id",
        "title",
        "profile_id",
        "author IS NOT NULL AS author_found",
        "author.name AS author_name",
        "author.soft_delete != 0 AS author_deleted",
        "address.city AS author_city",
        "inviter.name AS inviter_name",
    )


def load_reference_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each non-deleted profile's circles in list order and count the unmatched references."""
    circles_df = read_table(spark, data_dir, "circles").select("circle_id", "title")
    circles_ref = Reference("circles", "circle_refs", circles_df, "circle_id")
    return references.load_references(
        _read_memberships(spark, data_dir), "profile_id", [circles_ref]
    ).selectExpr(
        "profile_id",
        "circles.circle_id AS circle_ids",
        "circles.title AS circle_titles",
        "size(circle_refs) - size(circles) AS missing",
    )


def reference_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each profile's root and depth in its invitation chain."""
    profiles_df = read_table(spark, data_dir, "profiles")
    roots_df = hierarchy.find_roots(profiles_df, "profile_id", "invited_by")
    root_ref = Reference(
        "root", "root_id", profiles_df.select("profile_id", "name"), "profile_id"
    )
    enriched_df = references.load_references(roots_df, "profile_id", [root_ref])
    return enriched_df.selectExpr(
        "profile_id", "root_id", "root.name AS root_name", "depth", "looped"
    )


def reference_tree_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each circle's non-deleted members, both direct and across its entire subtree."""
    memberships_df = _read_memberships(spark, data_dir).select("circle_refs")
    counts_df = hierarchy.subtree_counts(
        read_table(spark, data_dir, "circles"), "circle_id", "parent_id", memberships_df
    )
    return counts_df.toDF(
        "circle_id", "subtree_circles", "direct_profiles", "subtree_profiles"
    )
