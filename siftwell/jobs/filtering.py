"""Jobs that segment profiles, posts and addresses with value filters. All filters in a job share a single scan."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from siftwell import (
    Collection,
    Date,
    DateTime,
    Flag,
    Float,
    Geo,
    Int,
    Query,
    References,
    Tag,
    Text,
)
from siftwell.functions import geo
from siftwell.jobs import indexes
from siftwell.operators.joins import skew_safe_join
from siftwell.plans.filters import Filter


def _label_by_filter(
    collection: Collection, filters: Mapping[str, Filter]
) -> DataFrame:
    return collection.label(
        {name: Query().where(condition) for name, condition in filters.items()},
        "filter_name",
    )


def filter_int_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter profiles with IN, NOT IN and null checks on integer and reference fields."""
    profiles = indexes.profiles(spark, data_dir)
    karma, age = Int("karma"), Int("age")
    filters = {
        "karma_in": karma.any_of(-2, 0, 7),
        "karma_not_in": karma.none_of(-2, 0, 7),
        "karma_null": karma.is_null(),
        "karma_not_null": karma.not_null(),
        "age_in": age.any_of(30, 31, 45),
        "age_null": age.is_null(),
        "no_values": karma.any_of(),
        "ref_in": Int("invited_by").any_of(
            profiles.rows.select(F.min("profile_id")).scalar()
        ),
        "ref_null": Int("address_id").is_null(),
    }
    return _label_by_filter(profiles, filters).select(
        "filter_name", "profile_id", "karma", "age"
    )


def filter_int_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter profiles by signed and unsigned integer ranges, treating null as less than any number."""
    karma, age = Int("karma"), Int("age")
    filters = {
        "karma_between": karma.between(-3, 4),
        "karma_ge": karma.at_least(5),
        "karma_gt": karma.above(5),
        "karma_le": karma.at_most(-1),
        "karma_lt": karma.below(-1),
        "age_between": age.between(30, 39),
        "age_ge": age.at_least(50),
        "age_gt": age.above(50),
        "age_le": age.at_most(25),
        "age_lt": age.below(25),
    }
    segments_df = _label_by_filter(indexes.profiles(spark, data_dir), filters)
    return segments_df.selectExpr(
        "filter_name",
        "profile_id",
        "IF(startswith(filter_name, 'age'), age, karma) AS tested",
    )


def filter_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter profiles by rating, treating values within floating-point tolerance as equal."""
    rating = Float("rating")
    filters = {
        "between": rating.between(3.7, 4.2),
        "in": rating.any_of(3.7, 4.5),
        "ge": rating.at_least(3.7),
        "gt": rating.above(3.7),
        "le": rating.at_most(3.7),
        "lt": rating.below(3.7),
        "is_null": rating.is_null(),
    }
    return _label_by_filter(indexes.profiles(spark, data_dir), filters).select(
        "filter_name", "profile_id", "rating"
    )


def filter_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter profiles by trial end, comparing against midnight at the start of the user's local calendar date."""
    cutoff = datetime(2025, 3, 15, 23, 30, tzinfo=timezone(timedelta(hours=-5)))
    trial_end = Date("trial_ends_at")
    filters = {
        "between": trial_end.between(date(2025, 3, 12), cutoff),
        "eq": trial_end.any_of(cutoff),
        "ne": trial_end.none_of(cutoff),
        "ge": trial_end.at_least(cutoff),
        "gt": trial_end.above(cutoff),
        "le": trial_end.at_most(cutoff),
        "lt": trial_end.below(cutoff),
        "is_null": trial_end.is_null(),
        "not_null": trial_end.not_null(),
    }
    return _label_by_filter(indexes.profiles(spark, data_dir), filters).select(
        "filter_name", "profile_id", "trial_ends_at"
    )


def filter_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter profiles by last-seen time, comparing against the argument's wall-clock time at second precision."""
    cutoff = datetime(
        2025, 5, 20, 8, 30, 15, 750_000, tzinfo=timezone(timedelta(hours=2))
    )
    last_seen = DateTime("last_seen_at")
    filters = {
        "between": last_seen.between(datetime(2025, 5, 1), cutoff),
        "eq": last_seen.any_of(cutoff),
        "ge": last_seen.at_least(cutoff),
        "gt": last_seen.above(cutoff),
        "le": last_seen.at_most(cutoff),
        "lt": last_seen.below(cutoff),
        "is_null": last_seen.is_null(),
    }
    return _label_by_filter(indexes.profiles(spark, data_dir), filters).select(
        "filter_name", "profile_id", "last_seen_at"
    )


def filter_tags_and_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter profiles by single-valued tags, including or excluding missing values, and by boolean flags."""
    tier, channel = Tag("tier"), Tag("channel")
    filters = {
        "tier_any": tier.any_of("pro", "team"),
        "tier_twice": tier.any_of("plus", "pro") & tier.any_of("pro", "team"),
        "channel_any": channel.any_of("walk-in", ""),
        "channel_none": channel.none_of("web", "app"),
        "channel_none_null": channel.none_of("web", "NULL"),
        "newsletter_true": Flag("newsletter").equals(True),
        "newsletter_false": Flag("newsletter").equals(False),
        "unverified": Flag("verified").equals(False),
    }
    return _label_by_filter(indexes.profiles(spark, data_dir), filters).select(
        "filter_name", "profile_id"
    )


def filter_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter posts by whether they have any, all or none of a set of tags."""
    tags = Tag("tags")
    filters = {
        "any": tags.any_of("sci-fi", "open source"),
        "all": tags.any_of("howto") & tags.any_of("travel"),
        "none": tags.none_of("spam", "review"),
        "mixed": tags.any_of("news", "q&a") & tags.none_of("spam"),
        "null_tag": tags.any_of(""),
    }
    return _label_by_filter(indexes.posts(spark, data_dir), filters).select(
        "filter_name", "post_id"
    )


def filter_reference_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter profiles by circle membership or non-membership."""
    circles = References("circle_refs")
    filters = {
        "any": circles.any_of(2, 12, 40),
        "none": circles.none_of(1, 3),
        "both": circles.any_of(1) & circles.any_of(2),
        "with_without": circles.any_of(4, 5) & circles.none_of(1),
    }
    return _label_by_filter(indexes.profiles(spark, data_dir), filters).select(
        "filter_name", "profile_id"
    )


def filter_geo_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter addresses with four radius searches, one per unit. One crosses the antimeridian and one the pole."""
    search_areas = {
        "town_km": (12.45, 47.2, 15, "km"),
        "block_m": (12.503, 47.251, 800, "m"),
        "dateline_mi": (-179.98, -16.8, 20, "mi"),
        "polar_ft": (-160, 88, 3_000_000, "ft"),
    }
    filters = {name: Geo("geo").within(*area) for name, area in search_areas.items()}
    center = coalesce(
        *(
            when(col("filter_name") == name, geo.point(*area[:2]))
            for name, area in search_areas.items()
        )
    )
    return _label_by_filter(
        indexes.load_geo_addresses(spark, data_dir), filters
    ).select(
        "filter_name",
        "address_id",
        geo.distance_m(col("geo"), center).alias("distance_m"),
    )


def filter_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine numeric, tag, text and geo filters in one search. The two age filters are ORed; the rest are ANDed."""
    profile_query = Query().where(
        Int("age").at_least(40),
        Int("age").at_most(28),
        Float("balance").at_least(10),
        Int("karma").none_of(0),
        Tag("tier").any_of("free", "plus", "pro"),
        Tag("channel").none_of("reseller"),
        Text("name").word_prefixes("ma", "od", "qu"),
        Text("bio").no_phrase("free gift"),
    )
    geo_query = Query().where(Geo("geo").within(12.5, 47.25, 200, "km"))
    # Filter each table before the join so only matching rows are joined.
    profiles_df = indexes.profiles(spark, data_dir).matches(
        profile_query.returning("name", "age", "tier", "address_id")
    )
    addresses_df = (
        indexes.load_geo_addresses(spark, data_dir)
        .matches(geo_query)
        .select("address_id", "city")
    )
    joined_df = skew_safe_join(
        profiles_df, addresses_df, ["address_id"], ["profile_id"]
    )
    return joined_df.select("profile_id", "name", "age", "tier", "city")


def filter_raw_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine a typed filter with raw SQL predicates, which can compare one column with another."""
    query = (
        Query()
        .where(Int("age").at_most(45))
        .where_sql("points > 10BD * login_count OR balance < 0")
        .where_sql("karma < rating")
        .returning("age", "points", "balance", "karma", "rating")
    )
    return indexes.profiles(spark, data_dir).matches(query).drop("doc_key")
