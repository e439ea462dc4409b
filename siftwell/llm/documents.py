"""Document helpers: tokenization patterns and a join key that handles null or duplicate IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from siftwell.sources.sizes import rules_fit_broadcast

# A word is a sequence of characters other than ASCII whitespace.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

DOCUMENT_TYPE = "struct<doc_id:bigint,content:bigint>"


def document_key() -> Column:
    """Build the `document` join key from `doc_id` and a hash of `text`. Using a struct makes the join null-safe."""
    return expr("struct(bigint(doc_id) AS doc_id, xxhash64(text) AS content)").alias(
        "document"
    )


def semi_join_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose `document` key is in the materialized `keys_df`, preserving all columns."""
    return _filter(docs_df, keys_df, "left_semi")


def anti_join_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows whose `document` key is not in the materialized `keys_df`, preserving all columns."""
    return _filter(docs_df, keys_df, "left_anti")


def deduplicate_documents(docs_df: DataFrame) -> DataFrame:
    """Keep one row per `document` key."""
    return _with_document_key(docs_df).dropDuplicates(["document"]).select("row.*")


def _filter(docs_df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter by key. Broadcast the keys if they fit, to avoid shuffling the texts; otherwise shuffle both sides."""
    right_df = broadcast(keys_df) if rules_fit_broadcast(keys_df) else keys_df
    return _with_document_key(docs_df).join(right_df, "document", how).select("row.*")


def _with_document_key(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(document_key(), struct("*").alias("row"))
