"""End-to-end search jobs that query by entity or index name and return rows, IDs, counts, single hits or all pages."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from siftwell import (
    Collection,
    Date,
    DateTime,
    Flag,
    Geo,
    Int,
    Page,
    Query,
    Reference,
    References,
    Tag,
    Text,
)
from siftwell.functions import geo
from siftwell.functions.keys import id_from_key
from siftwell.functions.parsing import NULL_WORD
from siftwell.jobs import indexes
from siftwell.jobs.indexes import POST, PROFILE, PROFILE_PLACES
from siftwell.jobs.tables import resolve_output_dir, read_table
from siftwell.maintenance.store import SearchStore
from siftwell.operators.catalog import get_definition, index_from_definition
from siftwell.operators.documents import build_index, documents, sort_spatially
from siftwell.operators.facets import facet_counts
from siftwell.operators.flat_store import decode_collection
from siftwell.operators.page_export import export_pages
from siftwell.operators.references import load_page_references
from siftwell.operators.stacking import union_with_labels
from siftwell.sources.table import Table


def entity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search non-deleted profiles by name, age and sign-up time.

    Returns the first page, sorted by age descending, with addresses loaded.
    """
    query = Query().where(
        Text("name").phrase("maruvel", "odrane"),
        Int("age").between(25, 45),
        DateTime("created_at").between(datetime(2022, 6, 1), datetime(2025, 1, 1)),
    )
    output_fields = ["name", "age", "balance", "login_count"]
    query = query.sort_by("age", descending=True).returning(
        *output_fields, "address_id"
    )
    page = indexes.profiles(spark, data_dir).search(
        query, Page(1, 100), [indexes.address_reference(spark, data_dir)]
    )
    return page.select(
        "profile_id", "pos", "total", *output_fields, "address.line1", "address.city"
    )


def entity_search_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three single-profile lookups and load their addresses. `found` is false when a lookup has no match."""
    lookups = {
        "by_name": Query().where(Text("name").phrase("maruvel quellmark")),
        "top_rated": Query()
        .where(Tag("tier").any_of("pro"), Flag("verified").equals(True))
        .sort_by("rating", True),
        "gold_tier": Query().where(Tag("tier").any_of("gold")),
    }
    profiles = indexes.profiles(spark, data_dir)
    top_hits = {
        name: profiles.first(query.returning("name", "rating", "address_id"))
        for name, query in lookups.items()
    }
    address_ref = indexes.address_reference(spark, data_dir)
    results = load_page_references(
        union_with_labels(top_hits, "lookup"), "profile_id", [address_ref]
    )
    return results.select(
        "lookup", "found", "profile_id", "name", "rating", "address.line1"
    )


def entity_search_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages of profile IDs in several sort orders. An out-of-range page still reports the match count."""
    searches = {
        "age_up": (Query().sort_by("age"), Page(2, 25)),
        "age_down": (Query().sort_by("age", descending=True), Page(3, 25)),
        "name_up": (Query().sort_by("name"), Page(1, 10_000)),
        "unsorted": (Query(), Page(2, 50)),
        "deep": (Query().sort_by("balance", descending=True), Page(150, 100)),
    }
    profiles = indexes.profiles(spark, data_dir)
    return union_with_labels(
        {name: profiles.ids(*search) for name, search in searches.items()},
        "search_name",
    )


def entity_search_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profiles and posts in each search scope to show which scopes include soft-deleted rows."""
    entities = {
        "profile": (
            indexes.profiles(spark, data_dir),
            Tag("tier").any_of("pro", "team"),
        ),
        "post": (indexes.posts(spark, data_dir), Tag("status").any_of("published")),
    }
    counts = {}
    for entity, (collection, tag_filter) in entities.items():
        totals = []
        for filter_name, query in {
            "all": Query(),
            "tagged": Query().where(tag_filter),
        }.items():
            scopes = {
                "entity": collection.condition(query),
                "with_deleted": collection.condition(query.with_deleted()),
                "by_index": collection.by_index_name().condition(query),
            }
            totals += [
                struct(lit(filter_name), lit(scope), count_if(condition))
                for scope, condition in scopes.items()
            ]
        counts[entity] = collection.prepared.select(
            inline(array(*totals)).alias("filter_name", "scope", "total")
        )
    return union_with_labels(counts, "entity")


def index_search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search stored profile documents by index name and return selected fields without reading the source table."""
    index = indexes.with_stored_key_prefix(
        spark, data_dir, PROFILE.only("name", "age", "balance", "bio", "tier")
    )
    query = (
        Query()
        .where(Tag("tier").any_of("plus", "pro"), Int("age").at_most(30))
        .sort_by("balance", descending=True)
    )
    output_fields = ["name", "age", "balance", "bio"]
    collection = decode_collection(
        index, read_table(spark, data_dir, "stored_documents")
    )
    return collection.search(query.returning(*output_fields), Page(1, 200)).select(
        "doc_key", "pos", "total", *output_fields
    )


def index_search_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the stored joined index, parse profile IDs from the keys and load those profiles in result order."""
    collection = decode_collection(
        PROFILE_PLACES.only("line1"), read_table(spark, data_dir, "stored_documents")
    )
    keys = collection.keys(
        Query().where(Text("line1").phrase("river", "garden", "quay")), Page(1, 1000)
    )
    profiles = read_table(spark, data_dir, "profiles").select(
        "profile_id", "name", "tier"
    )
    results = load_page_references(
        keys.withColumn("profile_id", id_from_key("doc_key")),
        "doc_key",
        [Reference("profile", "profile_id", profiles, "profile_id")],
    )
    return results.selectExpr(
        "doc_key",
        "pos",
        "total",
        "profile_id",
        "profile IS NOT NULL AS found",
        "profile.name",
        "profile.tier",
    )


def index_geo_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid-tier profiles within 25 miles of a point, with distances, using only the stored joined index."""
    index = index_from_definition(
        get_definition(
            read_table(spark, data_dir, "stored_indexes"), PROFILE_PLACES.name
        )
    )
    lon, lat = 12.5, 47.25
    query = Query().where(
        Geo("geo").within(lon, lat, 25, "mi"), Tag("tier").any_of("plus", "pro", "team")
    )
    matches = decode_collection(
        index, read_table(spark, data_dir, "stored_documents")
    ).matches(query)
    distance = geo.distance_m(col("geo"), geo.point(lon, lat))
    serialized_tags = [
        array_join(name, ",", NULL_WORD).alias(name) for name in ("tier", "city")
    ]
    return matches.select("doc_key", *serialized_tags, distance.alias("distance_m"))


def spatial_index_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the joined index in space-filling curve order, then run radius searches that scan only relevant ranges."""
    index, source_df = indexes.load_index_source(spark, data_dir, PROFILE_PLACES.name)
    table = Table(spark, f"{resolve_output_dir(spark, out_dir)}/index")
    table.replace(sort_spatially(index, documents(index, source_df), "geo"))
    circles = {
        "town": (12.5, 47.25, 5, "km"),
        "antimeridian": (180, -17, 60, "mi"),
        "pole": (0, 90, 900, "km"),
    }
    searches = {
        name: Query().where(Geo("geo").within(*circle))
        for name, circle in circles.items()
    }
    matches = Collection(index, table.read()).label(searches, "search_name")
    return matches.select("search_name", "doc_key", "name", "geo.lon", "geo.lat")


def stored_tag_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store posts as flat documents and search their tags by index name. Empty pages still report the match count."""
    declared_indexes = read_table(spark, data_dir, "declared_indexes")
    store = SearchStore.empty(spark, resolve_output_dir(spark, out_dir))
    store.force_rebuild(declared_indexes, POST.name)
    store.serve_requests(
        lambda _: (POST.uncleaned(), read_table(spark, data_dir, "posts"))
    )

    tags = Tag("tags")
    base_query = Query().sort_by("published_at", descending=True).returning("tags")
    searches = {
        "any": (base_query.where(tags.any_of("sci-fi", "open source")), Page(1, 100)),
        "all": (
            base_query.where(
                tags.any_of("howto"), tags.any_of("travel"), tags.none_of("spam")
            ),
            Page(2, 10),
        ),
        "null_tag": (base_query.where(tags.any_of(NULL_WORD)), Page(1, 50)),
        "far": (base_query.where(tags.any_of("news")), Page(5000, 10_000)),
    }
    pages = union_with_labels(
        store.field_index().search_all(POST.name, searches, keep_total=True),
        "search_name",
    )
    tags_expr = f"IF(pos IS NULL, NULL, transform(nvl(tags, array(NULL)), tag -> nvl(tag, '{NULL_WORD}'))) AS tags"
    return pages.selectExpr("search_name", "pos", "doc_key", tags_expr, "total")


def written_index_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a profile index, search it for circle members seen since 2025-01-01 and load their source rows."""
    output_dir = resolve_output_dir(spark, out_dir)
    index = PROFILE.only("last_seen_at", "circle_refs", "soft_delete")
    profiles = read_table(spark, data_dir, "profiles")
    indexed_docs = build_index(
        index,
        profiles,
        Table(spark, f"{output_dir}/index"),
        Table(spark, f"{output_dir}/quarantine"),
    )
    query = Query().where(
        References("circle_refs").any_of(1, 2),
        Date("last_seen_at").at_least(date(2025, 1, 1)),
    )
    profile_ref = Reference("row", "profile_id", profiles, "profile_id")
    page = Collection(index, indexed_docs).search(
        query.sort_by("last_seen_at"), Page(1, 500), [profile_ref]
    )
    return page.select(
        "profile_id", "pos", "total", "row.name", "row.renews_on", "row.login_count"
    )


def raw_syntax_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search posts with a typed filter and two raw query clauses using field scopes, wildcards, tags and a range."""
    query = (
        Query()
        .where(Tag("status").any_of("published"))
        .where_raw('@title:(gard* | *anter* | %ketle%) | @body:"old stone bridge"')
        .where_raw(r"-@tags:{spam | q\&a} @view_count:[(10 +inf]")
    )
    return indexes.posts(spark, data_dir).matches(
        query.returning("title", "view_count")
    )


def search_export_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all pages of published posts, newest first, for later retrieval by page number."""
    query = (
        Query()
        .where(Tag("status").any_of("published"))
        .sort_by("published_at", descending=True)
    )
    ranked = indexes.posts(spark, data_dir).ranked(
        query.returning("published_at", "title")
    )
    pages = export_pages(
        ranked, 1000, Table(spark, f"{resolve_output_dir(spark, out_dir)}/pages")
    )
    return pages.select(
        "post_id", "page_no", "pos_in_page", "published_at", "title", "total"
    )


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent statuses, languages, years and tags among posts matching "garden"."""
    facets = {
        "status": col("status"),
        "lang": col("lang"),
        "year": expr("lpad(string(year(published_at)), 4, '0')"),
        "tag": col("tags"),
    }
    matches = indexes.posts(spark, data_dir).matches(Query().matching("garden"))
    return facet_counts(matches, facets, top=10).withColumnRenamed("documents", "posts")
