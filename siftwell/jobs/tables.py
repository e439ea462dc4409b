"""Schemas and readers for the application's tables. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siftwell.operators.catalog import DEFINITION_SCHEMA
from siftwell.sources.logs import replay
from siftwell.sources.scratch import new_scratch_path

_PAIRS = "pairs array<struct<name:string,value:string>>"

SCHEMAS = {
    "profiles": """profile_id bigint, name string, bio string, age bigint, points bigint, karma bigint, balance double,
        rating double, tier string, channel string, skills array<string>, verified boolean, newsletter boolean,
        created_at timestamp_ntz, last_seen_at timestamp_ntz, trial_ends_at timestamp_ntz, renews_on string,
        address_id bigint, invited_by bigint, circle_refs string, login_count bigint, soft_delete bigint""",
    "addresses": "address_id bigint, line1 string, city string, country string, lon double, lat double",
    "circles": "circle_id bigint, title string, parent_id bigint",
    "posts": """post_id bigint, profile_id bigint, title string, body string, lang string, status string,
        tags array<string>, view_count bigint, boost double, published_at timestamp_ntz, soft_delete bigint""",
    "entity_changes": """seq bigint, entity string, entity_id bigint, op string, payload string,
        flushed_at timestamp_ntz, logged_at timestamp_ntz""",
    "stored_documents": f"doc_key string, {_PAIRS}",
    "document_pushes": f"push_id bigint, doc_key string, op string, {_PAIRS}",
    "declared_indexes": f"{DEFINITION_SCHEMA}, entity_columns array<string>",
    "stored_indexes": f"{DEFINITION_SCHEMA}, checkpoint_id bigint, checkpoint_age_s bigint",
    "reindex_requests": "request_id bigint, index_name string, requested_at timestamp_ntz",
    "saved_searches": """search_id bigint, entity string, kind string, query_text string,
        filters array<struct<field:string,kind:string,negate:boolean,lo:double,hi:double,terms:array<string>>>,
        lon double, lat double, radius double, unit string, doc_keys array<string>, page_no int, page_size int""",
    "search_feedback": "feedback_id bigint, search_id bigint, post_id bigint, clicked boolean, shown_at timestamp_ntz",
    "raw_searches": "search_id bigint, query_text string, page_no int, page_size int",
    "articles": "article_id bigint, lang string, title string, body string",
    "article_searches": "search_id bigint, query_text string, lang string, verbatim boolean",
    "word_endings": "ending_id bigint, lang string, ending string, replacement string",
}

# Target number of batches for replaying the change log. Large logs may need more.
REPLAY_BATCHES = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    out_dir: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a log table as a streaming DataFrame with its declared schema."""
    return replay(
        spark,
        f"{data_dir}/{name}.parquet",
        SCHEMAS[name],
        f"{out_dir}/segments",
        batches,
    )


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a new path in the cluster's shared scratch directory."""
    return out_dir or new_scratch_path(spark, "job")
