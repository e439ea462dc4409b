"""The application's index definitions and the loaders for their source data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from siftwell.errors import UnknownIndexError
from siftwell.functions.cleaning import (
    blank_to_null,
    blanks_to_nulls,
    null_word_to_null,
    optional_text,
)
from siftwell.functions.flat import payload_encoder
from siftwell.jobs.tables import read_table
from siftwell.operators.catalog import get_definition
from siftwell.operators.collection import Collection
from siftwell.operators.joins import skew_safe_join
from siftwell.operators.references import Reference
from siftwell.schema import Field, FieldType, Index
from siftwell.streaming.live_store import Encoders

PROFILE = Index(
    "profile",
    id_column="profile_id",
    soft_delete="soft_delete",
    fields=[
        Field("id", FieldType.INTEGER, column="profile_id"),
        Field("name", FieldType.TEXT, sortable=True, clean=null_word_to_null),
        Field("bio", FieldType.TEXT, clean=optional_text),
        Field("age", FieldType.INTEGER, sortable=True),
        Field("points", FieldType.INTEGER, sortable=True),
        Field("karma", FieldType.INTEGER),
        Field("balance", FieldType.FLOAT, sortable=True),
        Field("rating", FieldType.FLOAT, sortable=True),
        Field("tier", FieldType.TAG, sortable=True),
        Field("channel", FieldType.TAG),
        Field("skills", FieldType.TAG_LIST),
        Field("verified", FieldType.BOOLEAN),
        Field("newsletter", FieldType.BOOLEAN),
        Field("created_at", FieldType.TIME, sortable=True),
        Field("last_seen_at", FieldType.TIME, sortable=True),
        Field("trial_ends_at", FieldType.TIME),
        Field("renews_on", FieldType.TIME, sortable=True, searchable=False),
        Field("address_id", FieldType.REFERENCE),
        Field("invited_by", FieldType.REFERENCE),
        Field("circle_refs", FieldType.REFERENCE_LIST),
        Field("soft_delete", FieldType.DELETE_FLAG),
    ],
)

POST = Index(
    "post",
    id_column="post_id",
    soft_delete="soft_delete",
    fields=[
        Field("id", FieldType.INTEGER, column="post_id"),
        Field("profile_id", FieldType.REFERENCE),
        Field("title", FieldType.TEXT, sortable=True),
        Field("body", FieldType.TEXT),
        Field("lang", FieldType.TAG),
        Field("status", FieldType.TAG),
        Field("tags", FieldType.TAG_LIST, clean=blanks_to_nulls),
        Field("view_count", FieldType.INTEGER),
        Field("published_at", FieldType.TIME, sortable=True),
    ],
)

ARTICLE = Index(
    "article",
    id_column="article_id",
    fields=[
        Field("title", FieldType.TEXT, stem=True),
        Field("body", FieldType.TEXT, stem=True),
    ],
    language_column="lang",
)

ADDRESS = Index(
    "address",
    id_column="address_id",
    fields=[
        Field("id", FieldType.INTEGER, column="address_id"),
        Field("line1", FieldType.TEXT, sortable=True),
        Field("city", FieldType.TAG, sortable=True),
    ],
)

CIRCLE = Index(
    "circle",
    id_column="circle_id",
    fields=[Field("title", FieldType.TEXT, sortable=True)],
)

CITY = Field("city", FieldType.TAG, sortable=True, clean=blank_to_null)
GEO = Field("geo", FieldType.POINT)

# Profiles joined with their addresses.
PROFILE_PLACES = Index(
    "profile_places",
    id_column="profile_id",
    key_prefix="profile_places:",
    soft_delete="soft_delete",
    stop_words=["lane", "row", "way"],
    default_score=0.5,
    fields=[
        Field("id", FieldType.INTEGER, column="profile_id"),
        Field("name", FieldType.TEXT, sortable=True, weight=2.0),
        Field("tier", FieldType.TAG, sortable=True),
        Field("line1", FieldType.TEXT, sortable=True),
        CITY,
        GEO,
    ],
)

DECLARED = {
    index.name: index for index in (PROFILE, POST, ADDRESS, CIRCLE, PROFILE_PLACES)
}
_ENTITY_TABLES = {
    "profile": "profiles",
    "post": "posts",
    "address": "addresses",
    "circle": "circles",
}

# Shared by the post jobs that use stop words.
COMMON_WORDS = ("a", "and", "in", "of", "the", "to")


def load_index_source(
    spark: SparkSession, data_dir: str, index_name: str
) -> tuple[Index, DataFrame]:
    """Return an index definition and its source DataFrame. Raise UnknownIndexError if the index is not declared."""
    if index_name not in DECLARED:
        raise UnknownIndexError(f"unknown index {index_name}")
    if index_name == PROFILE_PLACES.name:
        return PROFILE_PLACES, join_addresses(
            read_table(spark, data_dir, "profiles"), places(spark, data_dir)
        )
    return DECLARED[index_name], read_table(spark, data_dir, _ENTITY_TABLES[index_name])


def profiles(spark: SparkSession, data_dir: str) -> Collection:
    """Return a searchable collection backed directly by the profiles table."""
    return Collection(PROFILE, read_table(spark, data_dir, "profiles"))


def posts(spark: SparkSession, data_dir: str, index: Index = POST) -> Collection:
    """Return a searchable collection backed directly by the posts table."""
    return Collection(index, read_table(spark, data_dir, "posts"))


def read_live_rows(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `profiles` or `posts`, excluding soft-deleted rows."""
    return read_table(spark, data_dir, table_name).where("soft_delete = 0")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read addresses with their coordinates combined into a `geo` point struct."""
    addresses_df = read_table(spark, data_dir, "addresses")
    return addresses_df.select(
        "address_id", "line1", "city", struct("lon", "lat").alias("geo")
    )


def load_geo_addresses(spark: SparkSession, data_dir: str) -> Collection:
    """Return an address collection that also supports geospatial search."""
    return Collection(ADDRESS.plus(GEO), places(spark, data_dir))


def join_addresses(profiles_df: DataFrame, addresses_df: DataFrame) -> DataFrame:
    """Left join profiles to addresses. The join handles skew because many profiles may share an address."""
    return skew_safe_join(
        profiles_df, addresses_df, ["address_id"], ["profile_id"], "left"
    )


def address_reference(
    spark: SparkSession, data_dir: str, foreign_key: str = "address_id"
) -> Reference:
    """Build a reference that resolves the `foreign_key` column to an `address` struct."""
    return Reference(
        "address", foreign_key, places(spark, data_dir).drop("geo"), "address_id"
    )


def with_stored_key_prefix(spark: SparkSession, data_dir: str, index: Index) -> Index:
    """Return a copy of the index with the key prefix from its stored definition."""
    stored_definition = get_definition(
        read_table(spark, data_dir, "stored_indexes"), index.name
    )
    return replace(index, key_prefix=stored_definition.key_prefix)


def store_encoders() -> Encoders:
    """Return encoders for the fields whose flat store format differs from the change event payload."""
    encoders = {
        name: payload_encoder(PROFILE.find(name))
        for name in ("verified", "newsletter", "bio", "circle_refs")
    }
    return encoders | {
        "soft_delete": lambda value: value.rlike(r"\A\+?0*[1-9][0-9]*\z").cast("string")
    }
