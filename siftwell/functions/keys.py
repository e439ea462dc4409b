"""Document keys: an index's prefix followed by the row's id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, get, lit, regexp_substr, split

from siftwell.schema import DOC_KEY, Index


def document_key(index: Index) -> Column:
    """Build the `doc_key` column for source rows."""
    return concat(lit(index.key_prefix), col(index.id_column).cast("string")).alias(
        DOC_KEY
    )


def id_from_key(key: Column | str) -> Column:
    """Extract the id from a key's second colon-separated segment, or return null if it is not all digits."""
    return regexp_substr(get(split(key, ":", 3), 1), lit(r"\A[0-9]+\z")).try_cast(
        "bigint"
    )
