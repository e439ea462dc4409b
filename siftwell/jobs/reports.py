"""Report jobs that aggregate search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwell import (
    Aggregation,
    Collection,
    Geo,
    Int,
    Page,
    Query,
    Tag,
    Text,
    descending,
    reducers,
)
from siftwell.jobs import indexes
from siftwell.jobs.indexes import POST, PROFILE
from siftwell.jobs.tables import resolve_output_dir, read_table
from siftwell.operators.field_index import FieldIndex
from siftwell.operators.flat_store import decode_collection
from siftwell.operators.joins import skew_safe_join

_WITH_AUTHOR = Aggregation(Query().where(Int("profile_id").not_null()))


def entity_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 ages from 21 to 60 by total balance, excluding ages with only one profile."""
    by_age = (
        Aggregation(Query().where(Int("age").between(21, 60)))
        .group_by(
            "age", profiles=reducers.count(), total_balance=reducers.total("balance")
        )
        .keep("@profiles >= 2")
        .compute(in_cents="round(@total_balance, 2)")
        .sort(descending("in_cents"), "age")
    )
    page = indexes.profiles(spark, data_dir).aggregate_page(by_age, Page(1, 25))
    return page.selectExpr(
        "age", "pos", "profiles", "total_balance", "total AS total_groups"
    )


def index_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest groups of stored profile documents by tier and channel.

    Soft-deleted documents are included. Stored nulls are ignored.
    """
    index = indexes.with_stored_key_prefix(
        spark,
        data_dir,
        PROFILE.only("tier", "channel", "balance", "age", "soft_delete"),
    )
    by_tier_and_channel = (
        Aggregation()
        .compute(is_flagged="IF(@soft_delete, 1, 0)")
        .group_by(
            "tier",
            "channel",
            documents=reducers.count(),
            flagged=reducers.total("is_flagged"),
            total_balance=reducers.total("balance"),
            avg_age=reducers.mean("age"),
        )
        .sort(descending("documents"), "tier", "channel")
    )
    collection = decode_collection(
        index, read_table(spark, data_dir, "stored_documents")
    )
    return collection.aggregate_page(by_tier_and_channel, Page(1, 20)).drop("total")


def field_index_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate matching stored profiles into ten-year age buckets.

    Bitmap indexes filter on age and tier first, so the name predicate only runs on the remaining documents.
    """
    declared_indexes = read_table(spark, data_dir, "declared_indexes").where(
        f"index_name = '{PROFILE.name}'"
    )
    field_index = FieldIndex(spark, resolve_output_dir(spark, out_dir))
    field_index.build(read_table(spark, data_dir, "stored_documents"), declared_indexes)
    query = Query().where(
        Int("age").between(20, 59),
        Tag("tier").none_of("staff"),
        Text("name").word_prefixes("ma"),
    )
    by_decade = (
        Aggregation(query)
        .compute(decade="floor(@age / 10) * 10")
        .group_by(
            "decade", documents=reducers.count(), avg_balance=reducers.mean("balance")
        )
    )
    return field_index.collection(PROFILE.name, query).aggregate(by_decade)


def aggregate_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for non-deleted profiles by tier, channel and verification status."""
    aggregation = Aggregation().group_by(
        "tier",
        "channel",
        "verified",
        profiles=reducers.count(),
        sum_balance=reducers.total("balance"),
        min_balance=reducers.minimum("balance"),
        max_balance=reducers.maximum("balance"),
        avg_balance=reducers.mean("balance"),
        stddev_balance=reducers.stddev("balance"),
        sum_points=reducers.total("points"),
        min_karma=reducers.minimum("karma"),
        avg_rating=reducers.mean("rating"),
    )
    return indexes.profiles(spark, data_dir).aggregate(aggregation)


def aggregate_all_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one row of global aggregates over all posts matching "market"."""
    aggregation = Aggregation(Query().matching("market")).group_by(
        posts=reducers.count(),
        sum_views=reducers.total("view_count"),
        max_views=reducers.maximum("view_count"),
        avg_boost=reducers.mean("boost"),
        stddev_boost=reducers.stddev("boost"),
        first_published_at=reducers.minimum("published_at"),
        last_published_at=reducers.maximum("published_at"),
    )
    return indexes.posts(spark, data_dir).aggregate(aggregation)


def aggregate_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of authors, titles and publication dates by language and status."""
    aggregation = (
        Aggregation()
        .compute(day="CAST(@published_at AS DATE)")
        .group_by(
            "lang",
            "status",
            posts=reducers.count(),
            authors=reducers.count_distinct("profile_id"),
            titles=reducers.count_distinct("title"),
            days=reducers.count_distinct("day"),
        )
    )
    return indexes.posts(spark, data_dir).aggregate(aggregation)


def aggregate_count_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count and approximate distinct author count per tag. Only sketches are shuffled."""
    aggregation = (
        Aggregation()
        .each_tag("tags", alias="tag")
        .group_by(
            "tag",
            posts=reducers.count(),
            authors_estimate=reducers.count_distinct_approx("profile_id"),
        )
    )
    return indexes.posts(spark, data_dir).aggregate(aggregation)


def aggregate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact balance quantiles and the median age per tier."""
    quantiles = {
        f"balance_p{percent}": reducers.quantile("balance", percent / 100)
        for percent in (25, 50, 75, 95)
    }
    median_age = reducers.quantile("age", 0.5)
    aggregation = Aggregation().group_by(
        "tier", profiles=reducers.count(), **quantiles, age_p50=median_age
    )
    return indexes.profiles(spark, data_dir).aggregate(aggregation)


def aggregate_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the heavy-tailed view counts by language and status in a single pass."""
    quantiles = {
        f"views_p{percent}": reducers.quantile_approx("view_count", percent / 100)
        for percent in (50, 90, 99)
    }
    aggregation = Aggregation().group_by(
        "lang", "status", posts=reducers.count(), **quantiles
    )
    return indexes.posts(spark, data_dir).aggregate(aggregation)


def aggregate_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct languages, view counts and statuses for each author."""
    aggregation = _WITH_AUTHOR.group_by(
        "profile_id",
        langs=reducers.value_list("lang"),
        view_counts=reducers.value_list("view_count"),
        statuses=reducers.value_list("status"),
    )
    return indexes.posts(spark, data_dir).aggregate(
        aggregation.compute(statuses="array_join(@statuses, ',')")
    )


def aggregate_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first, most viewed, earliest and latest post for each author."""
    aggregation = _WITH_AUTHOR.group_by(
        "profile_id",
        first_title=reducers.first_value("title"),
        top_post_id=reducers.first_value("post_id", by=descending("view_count")),
        top_title=reducers.first_value("title", by=descending("view_count")),
        earliest_post_id=reducers.first_value("post_id", by="published_at"),
        latest_post_id=reducers.first_value("post_id", by=descending("published_at")),
    )
    return indexes.posts(spark, data_dir).aggregate(aggregation)


def aggregate_random_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw two separate, reproducible uniform samples per author: one of three posts and one of a single post."""
    aggregation = _WITH_AUTHOR.group_by(
        "profile_id",
        posts=reducers.count(),
        sample_ids=reducers.random_sample("post_id", size=3, seed=seed),
        pick_id=reducers.random_sample("post_id", seed=seed + 1),
    )
    return indexes.posts(spark, data_dir).aggregate(
        aggregation.compute(pick_id="@pick_id[0]")
    )


def aggregate_computed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 2 of profiles with at least two points per login, sorted by stored and computed fields."""
    aggregation = (
        Aggregation()
        .load_all()
        .compute(
            has_rating="exists(@rating)",
            points_per_login="try_divide(@points, @login_count)",
        )
        .keep("@points_per_login >= 2")
        .sort(descending("has_rating"), "tier", descending("points_per_login"))
    )
    page = indexes.profiles(spark, data_dir).aggregate_page(aggregation, Page(2, 40))
    return page.select(
        "profile_id", "pos", "name", "tier", "rating", "has_rating", "points_per_login"
    )


def aggregate_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewed posts and sum their views by month and status, keeping groups with at least two posts."""
    by_month = (
        Aggregation()
        .load("published_at", "status", views="view_count")
        .keep("@published_at IS NOT NULL && @views > 0")
        .compute(month="trunc(CAST(@published_at AS DATE), 'month')")
        .group_by(
            "month",
            "status",
            posts=reducers.count(),
            total_views=reducers.total("views"),
        )
        .keep("@posts >= 2")
        .compute(views_per_post="@total_views / @posts")
    )
    return indexes.posts(spark, data_dir).aggregate(by_month)


def aggregate_regroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors by the number of distinct calendar months in which they published."""
    by_active_months = (
        _WITH_AUTHOR.keep("@published_at IS NOT NULL")
        .compute(month="trunc(CAST(@published_at AS DATE), 'month')")
        .group_by("profile_id", "month")
        .group_by("profile_id", active_months=reducers.count())
        .group_by(
            "active_months",
            authors=reducers.count(),
            first_author=reducers.minimum("profile_id"),
        )
    )
    return indexes.posts(spark, data_dir).aggregate(by_active_months)


def joined_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate non-draft posts matching "river" or "market" by author tier and language, for authors in one region."""
    region_query = Query().where(Geo("geo").within(12.5, 47.25, 100, "km"))
    topic_query = Query().where(
        Text("body").phrase("river", "market"), Tag("status").none_of("draft")
    )
    # Filter and project each table first to keep text columns and non-matching rows out of the joins.
    addresses = (
        indexes.load_geo_addresses(spark, data_dir)
        .matches(region_query)
        .select("address_id")
    )
    profiles = indexes.read_live_rows(spark, data_dir, "profiles").select(
        "profile_id", "tier", "address_id"
    )
    authors = skew_safe_join(
        profiles, addresses, ["address_id"], ["profile_id"], "left_semi"
    ).drop("address_id")
    posts = indexes.posts(spark, data_dir).matches(
        topic_query.returning("profile_id", "lang", "view_count")
    )
    aggregation = Aggregation().group_by(
        "tier",
        "lang",
        posts=reducers.count(),
        authors=reducers.count_distinct("profile_id"),
        total_views=reducers.total("view_count"),
        top_post_id=reducers.first_value("post_id", by=descending("view_count")),
    )
    return Collection(
        POST, skew_safe_join(posts, authors, ["profile_id"], ["post_id"])
    ).aggregate(aggregation)
