"""Jobs that build indexes in bulk from the entity tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from siftwell.functions.cleaning import distinct_tags
from siftwell.jobs import indexes
from siftwell.jobs.indexes import CITY, POST, PROFILE, PROFILE_PLACES
from siftwell.jobs.tables import resolve_output_dir, read_table
from siftwell.operators.documents import (
    build_index,
    documents,
    validate_and_route_rows,
    tokenize_documents,
)
from siftwell.operators.flat_store import encode_columns
from siftwell.schema import Field, FieldType, Index
from siftwell.sources.flat_files import read_flat_files, write_flat_files
from siftwell.sources.sizes import repartition_if_small
from siftwell.sources.table import Table

AUTHORS = Index(
    "authors",
    id_column="profile_id",
    key_prefix="authors:",
    soft_delete="soft_delete",
    fields=[
        Field("name", FieldType.TEXT),
        CITY,
        Field("posts", FieldType.INTEGER),
        Field("total_views", FieldType.INTEGER),
        Field("latest_title", FieldType.TEXT),
        Field("tags", FieldType.TAG_LIST),
    ],
)


def profile_index_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the profile index, keeping and flagging soft-deleted profiles. Invalid rows are quarantined."""
    output_path = resolve_output_dir(spark, out_dir)
    profiles_df = repartition_if_small(read_table(spark, data_dir, "profiles"))
    index_df = build_index(
        PROFILE,
        profiles_df,
        Table(spark, f"{output_path}/index"),
        Table(spark, f"{output_path}/quarantine"),
    )
    return index_df.selectExpr(
        *[
            "doc_key",
            "profile_id",
            "name",
            "bio",
            "age",
            "points",
            "balance",
            "tier",
            "skills",
            "newsletter",
        ],
        "last_seen_at AS last_seen_s",
        "renews_on AS renews_s",
        "circle_refs AS circle_ids",
        "soft_delete AS deleted",
    )


def post_index_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the post index with tokenized text. It has no soft-delete flag, so soft-deleted posts are excluded."""
    documents_df = tokenize_documents(
        POST,
        documents(POST, repartition_if_small(read_table(spark, data_dir, "posts"))),
    )
    index_df = (
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/index")
        .replace(documents_df)
        .read()
    )
    return index_df.selectExpr(
        *[
            "doc_key",
            "post_id",
            "profile_id",
            "title AS title_tokens",
            "body AS body_tokens",
        ],
        *["tags", "status", "view_count", "published_at AS published_s"],
    )


def joined_index_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a denormalized index for searching non-deleted profiles by address text, city and coordinates."""
    documents_df = documents(
        *indexes.load_index_source(spark, data_dir, PROFILE_PLACES.name)
    )
    index_df = (
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/index")
        .replace(documents_df)
        .read()
    )
    return index_df.select(
        "doc_key", "profile_id", "name", "tier", "line1", "city", "geo.lon", "geo.lat"
    )


def child_rollup_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the author index, aggregating published posts into post and view counts, latest title and distinct tags."""
    published_df = indexes.read_live_rows(spark, data_dir, "posts").where(
        "status = 'published'"
    )
    post_stats_df = published_df.groupBy("profile_id").agg(
        expr("count(*) AS posts"),
        expr("sum(view_count) AS total_views"),
        expr("max_by(title, struct(published_at, post_id)) AS latest_title"),
    )
    # Deduplicate before collect_list so the task for an author with many posts receives each tag only once.
    distinct_tags_df = published_df.select(
        "profile_id", explode(distinct_tags("tags")).alias("tag")
    ).distinct()
    author_tags_df = distinct_tags_df.groupBy("profile_id").agg(
        expr("sort_array(collect_list(tag)) AS tags")
    )
    cities_df = indexes.places(spark, data_dir).select("address_id", "city")
    authors_df = (
        indexes.join_addresses(read_table(spark, data_dir, "profiles"), cities_df)
        .join(post_stats_df, "profile_id", "left")
        .join(author_tags_df, "profile_id", "left")
        .fillna(0, ["posts", "total_views"])
        .withColumn("tags", expr("coalesce(tags, array())"))
    )
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/index")
    return table.replace(documents(AUTHORS, authors_df)).read().drop("profile_id")


def ingest_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Route profiles to accepted and rejected tables, and return every value that fails index validation."""
    output_path = resolve_output_dir(spark, out_dir)
    accepted_table = Table(spark, f"{output_path}/accepted")
    rejected_table = Table(spark, f"{output_path}/rejected")
    return validate_and_route_rows(
        PROFILE,
        read_table(spark, data_dir, "profiles"),
        accepted_table,
        rejected_table,
        strict,
    )


def flat_document_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export non-deleted posts as escaped, string-only documents for an external search store, then read them back."""
    base_index = POST.only("profile_id", "view_count", "published_at", "title", "lang")
    export_index = base_index.plus(Field("tags", FieldType.TAG_LIST))
    export_path = f"{resolve_output_dir(spark, out_dir)}/export-{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    write_flat_files(
        encode_columns(
            export_index, read_table(spark, data_dir, "posts"), escaped=True
        ),
        export_path,
    )
    return read_flat_files(spark, export_path, export_index)
