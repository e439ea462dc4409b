"""Index maintenance jobs that consume the CDC log and the rebuild request log."""

from __future__ import annotations

import functools
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, lit

from siftwell import Query, Tag
from siftwell.functions.times import time_literal, wall_clock_seconds
from siftwell.jobs import indexes
from siftwell.jobs.indexes import ADDRESS, CITY, POST, PROFILE, PROFILE_PLACES
from siftwell.jobs.tables import resolve_output_dir, read_table, stream_table
from siftwell.maintenance.refresh import get_changed_rows, refresh_denormalized_fields
from siftwell.operators.changes import compact_changes, decode_changes
from siftwell.operators.documents import documents
from siftwell.operators.postings import postings
from siftwell.operators.saved.indexed import indexed_searches
from siftwell.plans import reducers
from siftwell.plans.aggregation import Aggregation
from siftwell.schema import Field, FieldType, Index
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.table import Table
from siftwell.streaming.alerts import SearchAlerts
from siftwell.streaming.consumer import Consumer
from siftwell.streaming.live_index import (
    DerivedTable,
    LiveAggregate,
    LiveIndex,
    LiveSearchIndex,
)
from siftwell.streaming.live_join import ChildEntity, LiveJoinedIndex, ReferencedEntity
from siftwell.streaming.live_rebuild import RebuildingStore, union_with_requests
from siftwell.streaming.live_store import LiveStore
from siftwell.streaming.rebuild_requests import RebuildWorker
from siftwell.streaming.routing import ChangeRouter

# Address changes are loaded twice a month: those logged before this cutoff, then the rest.
SECOND_LOAD_FROM = datetime(2025, 6, 16)


def _catch_up(spark: SparkSession, data_dir: str, consumer: Consumer) -> None:
    consumer.expect(read_table(spark, data_dir, "entity_changes"))
    consumer.catch_up(stream_table(spark, data_dir, "entity_changes", consumer.path))


def _bootstrap_and_replay(
    spark: SparkSession, data_dir: str, table: str, live: LiveIndex
) -> None:
    """Bootstrap the index from the entity's table, then replay the change log."""
    live.seed(documents(live.index, read_table(spark, data_dir, table)))
    _catch_up(spark, data_dir, live)


def _profile_columns(*names: str) -> Index:
    """Return an index of the given raw profile columns, with the soft-delete flag as a plain integer field."""
    return (
        PROFILE.only(*names).uncleaned().plus(Field("soft_delete", FieldType.INTEGER))
    )


def profile_change_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply changes to the profile index. Soft deletes only flag the document, and invalid events are quarantined."""
    index = PROFILE.only(
        "name", "tier", "age", "points", "balance", "verified", "soft_delete"
    ).uncleaned()
    live = LiveIndex(spark, resolve_output_dir(spark, out_dir), index, strict=True)
    _bootstrap_and_replay(spark, data_dir, "profiles", live)
    return live.documents().selectExpr(
        "* EXCEPT (soft_delete, last_seq)", "coalesce(soft_delete, false) AS deleted"
    )


def post_change_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply changes to the post index. It has no soft-delete flag, so a soft delete removes the document."""
    live = LiveIndex(
        spark,
        resolve_output_dir(spark, out_dir),
        POST.only("title", "status", "view_count"),
        strict=True,
    )
    _bootstrap_and_replay(spark, data_dir, "posts", live)
    return live.documents().drop("last_seq")


def joined_index_change_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the profile-address index as profiles are updated, change address, are deleted and are restored."""
    addresses = indexes.places(spark, data_dir).drop("geo")
    joined_index = PROFILE_PLACES.only("name", "tier", "line1", "city")
    live = DerivedTable(
        spark,
        resolve_output_dir(spark, out_dir),
        _profile_columns("name", "tier", "address_id"),
        derive=lambda profiles: documents(
            joined_index, indexes.join_addresses(profiles, addresses)
        ),
    )
    _bootstrap_and_replay(spark, data_dir, "profiles", live)
    return live.read()


def multi_table_index_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the author index whenever a profile, its address or one of its posts changes."""
    is_published = "status = 'published' AND nvl(soft_delete, 0) = 0"
    sums = {
        "posts": f"IF({is_published}, 1, 0)",
        "total_views": f"IF({is_published}, view_count, 0)",
    }
    posts = POST.only("profile_id", "status", "view_count").plus(
        Field("soft_delete", FieldType.INTEGER)
    )
    authors = PROFILE_PLACES.only("name", "line1", "city").plus(
        *(Field(name, FieldType.INTEGER) for name in sums)
    )
    live = LiveJoinedIndex(
        spark,
        resolve_output_dir(spark, out_dir),
        replace(authors, name="authors", key_prefix="authors:"),
        main=_profile_columns("name", "address_id"),
        referred=[ReferencedEntity(ADDRESS.only("line1", "city"), "address_id")],
        children=[ChildEntity(posts, "profile_id", sums)],
    )
    tables = {"profile": "profiles", "address": "addresses", "post": "posts"}
    live.seed(
        {entity: read_table(spark, data_dir, table) for entity, table in tables.items()}
    )
    _catch_up(spark, data_dir, live)
    return live.documents().drop("profile_id")


def term_postings_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the postings for post titles, removing stale terms when a title is updated or deleted."""
    title_index = POST.only("title")
    live = DerivedTable(
        spark,
        resolve_output_dir(spark, out_dir),
        title_index,
        derive=lambda posts: postings(title_index, posts)
        .select("term", "post_id", "tf")
        .sortWithinPartitions("term"),
    )
    _bootstrap_and_replay(spark, data_dir, "posts", live)
    return live.read()


def stream_index_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the inverted index of posts and return the 20 latest matches for each saved term or phrase search."""
    live = LiveSearchIndex(
        spark,
        resolve_output_dir(spark, out_dir),
        POST.only("id", "title", "body", "status"),
    )
    _bootstrap_and_replay(spark, data_dir, "posts", live)
    searches = read_table(spark, data_dir, "saved_searches").where(
        "kind IN ('terms', 'phrase')"
    )
    first_pages = searches.withColumns({"page_no": lit(1), "page_size": lit(20)})
    query = Query().where(Tag("status").none_of("draft")).sort_by("id", descending=True)
    results = indexed_searches(first_pages, live.inverted, query).groupBy(
        "search_id", "total"
    )
    return results.agg(expr("sort_array(collect_list(post_id), false) AS page_ids"))


def score_statistics_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the relevance scoring statistics for posts and return them for every term."""
    live = LiveSearchIndex(
        spark, resolve_output_dir(spark, out_dir), POST.only("title", "body")
    )
    _bootstrap_and_replay(spark, data_dir, "posts", live)
    return live.inverted.statistics.report().drop("num_records")


def _build_live_store(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> LiveStore:
    """Bootstrap the store from its snapshot, then replay the change log."""
    declared_indexes = read_table(spark, data_dir, "declared_indexes")
    store = LiveStore(
        spark,
        resolve_output_dir(spark, out_dir),
        declared_indexes,
        indexes.store_encoders(),
    )
    store.seed(read_table(spark, data_dir, "stored_documents"))
    _catch_up(spark, data_dir, store)
    return store


def _explode_stored_fields(store: LiveStore) -> DataFrame:
    return store.documents().select(
        "doc_key", inline("pairs").alias("field_name", "field_value")
    )


def store_change_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the flat documents of all declared indexes from one change stream and return every stored field."""
    return _explode_stored_fields(_build_live_store(spark, data_dir, out_dir))


def store_rebuild_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild a live store's incomplete address index, preserving all changes made since the table snapshot."""
    store = _build_live_store(spark, data_dir, out_dir)
    store.rebuild(ADDRESS, read_table(spark, data_dir, "addresses"))
    return _explode_stored_fields(store)


def aggregate_change_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the profile count, total balance and maximum balance for each tier."""
    tier_aggregation = Aggregation().group_by(
        "tier",
        profiles=reducers.count(),
        total_balance=reducers.total("balance"),
        max_balance=reducers.maximum("balance"),
    )
    live = LiveAggregate(
        spark,
        resolve_output_dir(spark, out_dir),
        _profile_columns("tier", "balance"),
        tier_aggregation,
    )
    _bootstrap_and_replay(spark, data_dir, "profiles", live)
    return live.read()


def search_alert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record one alert for each saved term search and each post whose new or edited text matches it."""
    searches = read_table(spark, data_dir, "saved_searches").where("kind = 'terms'")
    alerts = SearchAlerts(spark, resolve_output_dir(spark, out_dir), POST, searches)
    _catch_up(spark, data_dir, alerts)
    return alerts.read()


def change_routing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Route change events by entity and effect on the indexes, and return daily event counts per entity and route."""
    router = ChangeRouter(
        spark,
        resolve_output_dir(spark, out_dir),
        read_table(spark, data_dir, "declared_indexes"),
    )
    _catch_up(spark, data_dir, router)
    daily_groups = router.read().groupBy(
        "entity", expr("CAST(flushed_at AS DATE) AS day"), "route"
    )
    return daily_groups.agg(expr("count(*) AS events"), expr("max(seq) AS last_seq"))


def reindex_request_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each declared index named in the request log and return request and document statistics per index."""
    output_path = resolve_output_dir(spark, out_dir)

    def build_index(name: str) -> DataFrame:
        return documents(*indexes.load_index_source(spark, data_dir, name))

    worker = RebuildWorker(
        spark,
        output_path,
        {name: functools.partial(build_index, name) for name in indexes.DECLARED},
    )
    # Process the backlog as one batch, so an index with multiple requests is rebuilt only once.
    worker.catch_up(
        stream_table(spark, data_dir, "reindex_requests", output_path, batches=1)
    )

    combined = worker.requests().withColumn("id", lit(None).cast("bigint"))
    for name, docs in worker.built().items():
        ids = docs.select(
            lit(name).alias("index_name"),
            col(indexes.DECLARED[name].id_column).alias("id"),
        )
        combined = combined.unionByName(ids, allowMissingColumns=True)
    return combined.groupBy("index_name").agg(
        expr("count(request_id) AS requests"),
        expr("max(requested_at) AS last_requested_at"),
        expr("count(id) AS documents"),
        expr("max(id) AS max_id"),
    )


def live_rebuild_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the post index on request while it continues to apply changes and stays searchable by name."""
    output_path = resolve_output_dir(spark, out_dir)
    index = POST.only("title", "status")
    store = RebuildingStore(
        spark,
        output_path,
        {index: functools.partial(read_table, spark, data_dir, "posts")},
    )
    store.seed()
    streams = (
        stream_table(spark, data_dir, name, f"{output_path}/{name}")
        for name in ("entity_changes", "reindex_requests")
    )
    store.catch_up(union_with_requests(*streams))
    return store.collection(index.name).matches(Query()).drop("doc_key")


def change_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode string values in profile events into typed fields, distinguishing nulls from unchanged columns."""
    index = PROFILE.only(
        "age",
        "balance",
        "bio",
        "newsletter",
        "last_seen_at",
        "renews_on",
        "circle_refs",
    )
    decoded = decode_changes(read_table(spark, data_dir, "entity_changes"), index)
    column_renames = {
        "last_seen_at": "last_seen_s",
        "renews_on": "renews_s",
        "circle_refs": "circle_ids",
    }
    return decoded.withColumnsRenamed(column_renames)


def change_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the change log to one net change per row, so an index can catch up with one write per row."""
    compacted = compact_changes(read_table(spark, data_dir, "entity_changes"))
    return (
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/compacted")
        .replace(compacted)
        .read()
    )


def address_change_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge two incremental loads of address changes into a stored index. Late events never overwrite newer ones."""
    geo_index = ADDRESS.plus(
        Field("lon", FieldType.FLOAT), Field("lat", FieldType.FLOAT)
    )
    live = LiveIndex(spark, resolve_output_dir(spark, out_dir), geo_index)
    addresses, changes = (
        read_table(spark, data_dir, name) for name in ("addresses", "entity_changes")
    )
    in_first_load = col("logged_at") < time_literal(
        wall_clock_seconds(SECOND_LOAD_FROM)
    )
    live.seed(addresses)
    live.load(changes.where(in_first_load))
    live.load(changes.where(~in_first_load))
    existing_addresses = addresses.selectExpr("address_id", "false AS is_new")
    return (
        live.documents()
        .join(existing_addresses, "address_id", "left")
        .fillna(True, ["is_new"])
    )


def joined_index_reference_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh only the joined index documents whose address changed, and return their old and new values."""
    addresses = read_table(spark, data_dir, "addresses").select(
        "address_id", "line1", "city"
    )
    joined_index = PROFILE_PLACES.only("name", "tier", "line1", "city").plus(
        Field("address_id", FieldType.REFERENCE)
    )
    table = KeyedTable(
        spark, f"{resolve_output_dir(spark, out_dir)}/index", ["doc_key"]
    )
    table.replace(
        documents(
            joined_index,
            indexes.join_addresses(read_table(spark, data_dir, "profiles"), addresses),
        ),
        "build",
    )

    address_index = replace(ADDRESS, fields=[Field("line1", FieldType.TEXT), CITY])
    changed_addresses = get_changed_rows(
        address_index, addresses, read_table(spark, data_dir, "entity_changes")
    )
    return refresh_denormalized_fields(
        table, changed_addresses, on="address_id"
    ).selectExpr(
        *[
            "doc_key",
            "address_id",
            "before.line1 AS old_line1",
            "before.city AS old_city",
        ],
        *["line1 AS new_line1", "city AS new_city"],
    )
