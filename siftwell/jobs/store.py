"""Maintenance jobs for the flat document store: rebuilds, pushes, startup sync and health checks."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, inline, size

from siftwell.functions.flat import PAIRS, get_field_value
from siftwell.functions.keys import id_from_key
from siftwell.functions.times import from_epoch_seconds
from siftwell.jobs.indexes import (
    ADDRESS,
    DECLARED,
    PROFILE,
    PROFILE_PLACES,
    with_stored_key_prefix,
    load_index_source,
)
from siftwell.jobs.tables import resolve_output_dir, read_table
from siftwell.maintenance.rebuild import (
    CHECKPOINT_TTL_S,
    quantile_batches,
    rebuild,
    last_id_if_unexpired,
)
from siftwell.maintenance.store import SearchStore
from siftwell.operators import catalog, flat_store
from siftwell.operators.stacking import union_with_labels
from siftwell.sources.table import Table

log = logging.getLogger(__name__)

# Minimum number of checkpointed batches in a resumed rebuild.
RESUME_BATCHES = 3

# Fields compared to detect drift between stored profile documents and their source rows.
_DRIFT_INDEX = PROFILE.only(
    "age", "balance", "name", "points", "soft_delete", "tier"
).uncleaned()


def _open_store(spark: SparkSession, data_dir: str, out_dir: str | None) -> SearchStore:
    stored_docs, definitions = (
        read_table(spark, data_dir, name)
        for name in ("stored_documents", "stored_indexes")
    )
    return SearchStore(
        spark, resolve_output_dir(spark, out_dir), stored_docs, definitions
    )


def _summary_columns(*field_names: str) -> list[Column]:
    """Return columns for the given fields' stored string values and the document's total field count."""
    return [
        *(get_field_value(name).alias(name) for name in field_names),
        size(PAIRS).alias("field_count"),
    ]


def reindex_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume the interrupted address index rebuild from its checkpoint and summarize its documents."""
    definition = catalog.get_definition(
        read_table(spark, data_dir, "stored_indexes"), ADDRESS.name
    )
    store = _open_store(spark, data_dir, out_dir)
    rebuild(
        store.documents,
        replace(ADDRESS, key_prefix=definition.key_prefix),
        read_table(spark, data_dir, "addresses"),
        store.checkpoint(ADDRESS.name),
        start_after=last_id_if_unexpired(
            definition.checkpoint_id, definition.checkpoint_age_s
        )
        or 0,
        batch_ends=quantile_batches(at_least=RESUME_BATCHES),
    )
    addresses = flat_store.filter_by_key_prefix(
        store.documents.read(), definition.key_prefix
    )
    return addresses.select(
        "doc_key",
        *_summary_columns("line1", "city"),
        expr("source_id IS NOT NULL AS rewritten"),
    )


def force_reindex(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    index_name: str = ADDRESS.name,
) -> DataFrame:
    """Drop an index and its documents, rebuild it from its source tables and summarize every document in the store."""
    store = _open_store(spark, data_dir, out_dir)
    store.force_rebuild(read_table(spark, data_dir, "declared_indexes"), index_name)
    store.serve_requests(lambda name: load_index_source(spark, data_dir, name))
    all_docs = store.documents.read()
    return all_docs.select(
        "doc_key",
        *_summary_columns("line1", "city"),
        expr("source_id IS NOT NULL AS rebuilt"),
    )


def startup_index_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create, rebuild or drop stored indexes to match the declarations, and return each action with its reason."""
    return _open_store(spark, data_dir, out_dir).sync(
        read_table(spark, data_dir, "declared_indexes")
    )


def document_push_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the application's upserts and deletes into the store and return each field with the push ID that set it."""
    stored_docs = read_table(spark, data_dir, "stored_documents")
    store = Table(
        spark, f"{resolve_output_dir(spark, out_dir)}/documents", initial=stored_docs
    )
    store.replace(
        flat_store.merge_pushes(
            store.read(), read_table(spark, data_dir, "document_pushes")
        )
    )
    return store.read().select(
        "doc_key", inline(PAIRS).alias("field_name", "field_value", "push_id")
    )


def stale_document_purge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Purge documents for soft-deleted or missing profiles from the joined index and summarize the remaining ones."""
    stored_docs, profiles = (
        read_table(spark, data_dir, name) for name in ("stored_documents", "profiles")
    )
    store = Table(spark, f"{resolve_output_dir(spark, out_dir)}/documents")
    store.replace(flat_store.purge_stale(stored_docs, PROFILE_PLACES, profiles))
    remaining_docs = flat_store.filter_by_key_prefix(
        store.read(), PROFILE_PLACES.key_prefix
    )
    return remaining_docs.select(
        "doc_key", id_from_key("doc_key").alias("profile_id"), *_summary_columns("name")
    )


def stored_document_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the store's string-encoded profile documents into a typed table with SQL nulls."""
    fields = [
        "name",
        "channel",
        "age",
        "points",
        "balance",
        "created_at",
        "newsletter",
        "soft_delete",
        "circle_refs",
    ]
    index = with_stored_key_prefix(spark, data_dir, PROFILE.only(*fields))
    decoded_profiles = (
        flat_store.decode_collection(
            index, read_table(spark, data_dir, "stored_documents")
        )
        .rows.select("doc_key", id_from_key("doc_key").alias("profile_id"), *fields)
        .withColumn("created_at", from_epoch_seconds(col("created_at")))
        .withColumnsRenamed({"soft_delete": "deleted", "circle_refs": "circle_ids"})
    )
    return (
        Table(spark, f"{resolve_output_dir(spark, out_dir)}/index")
        .replace(decoded_profiles)
        .read()
    )


def index_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, failures, terms and records for every index that is both stored and declared."""
    declared_indexes = read_table(spark, data_dir, "declared_indexes")
    definitions = read_table(spark, data_dir, "stored_indexes").join(
        declared_indexes, "index_name", "left_semi"
    )
    return catalog.statistics(
        definitions, read_table(spark, data_dir, "stored_documents")
    )


def rebuild_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each declared index's share of source rows with a stored document and whether a rebuild is running."""
    stored_docs = read_table(spark, data_dir, "stored_documents")
    coverage = {
        name: flat_store.compute_coverage(
            *load_index_source(spark, data_dir, name), stored_docs
        )
        for name in DECLARED
    }
    rebuild_status = read_table(spark, data_dir, "stored_indexes").selectExpr(
        "index_name",
        f"checkpoint_id IS NOT NULL AND checkpoint_age_s < {CHECKPOINT_TTL_S} AS rebuilding",
    )
    return (
        union_with_labels(coverage, "index_name")
        .join(rebuild_status, "index_name", "left")
        .fillna(False, ["rebuilding"])
    )


def index_drift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the missing, extra and changed profile documents, and log and write the count for each state."""
    output_dir = resolve_output_dir(spark, out_dir)
    index = with_stored_key_prefix(spark, data_dir, _DRIFT_INDEX)
    profiles, stored_docs = (
        read_table(spark, data_dir, name) for name in ("profiles", "stored_documents")
    )
    drift = (
        Table(spark, f"{output_dir}/drift")
        .replace(flat_store.drift(index, profiles, stored_docs))
        .read()
    )
    states = ("missing", "extra", "changed")
    summary = drift.selectExpr(
        *(f"count_if(state = '{state}') AS {state}" for state in states)
    )
    counts = Table(spark, f"{output_dir}/summary").replace(summary).read().first()
    log.info("documents out of step in index %s: %s", index.name, counts.asDict())
    return drift


def digest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift in stored profile documents, joining only the key ranges whose digests differ."""
    profiles, stored_docs = (
        read_table(spark, data_dir, name) for name in ("profiles", "stored_documents")
    )
    return flat_store.drift_by_digests(
        with_stored_key_prefix(spark, data_dir, _DRIFT_INDEX), profiles, stored_docs
    )
