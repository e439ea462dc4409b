"""Log compaction: reduce the writes and deletes for each key to their net effect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, posexplode, when


def compact_writes(
    writes: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    is_delete: Column,
    entries: Column,
) -> DataFrame:
    """Compact a write log to one row per key.

    `seq_col` holds a sequence number that is unique per write, apart from redelivered duplicates. A write either
    deletes the key (`is_delete`) or sets the name/value structs in `entries`, where the last entry wins. Output columns:

    - `writes`: the count of distinct writes, and `last_write`: the latest sequence number;
    - `last_delete`: the sequence number of the latest delete, or null;
    - `fields`: the latest `name`, `value` and `written_by` of each field set after that delete, sorted by name.

    Writes are first aggregated by key and field, with partial aggregation before the shuffle. Even for a hot key,
    the final task receives only one row per field and a count.
    """
    # Prepend a null marker entry to each write to track the write itself, independently of its fields.
    write_marker = expr("array(CAST(NULL AS struct<name:string,value:string>))")
    field_entries = when(
        ~is_delete, entries.cast("array<struct<name:string,value:string>>")
    )
    exploded = writes.select(
        *keys,
        col(seq_col).alias("_at"),
        is_delete.alias("_deletes"),
        posexplode(coalesce(concat(write_marker, field_entries), write_marker)).alias(
            "_place", "_entry"
        ),
    )
    latest = exploded.groupBy(
        *keys,
        "_deletes",
        expr("_entry.name AS name"),
        expr("IF(_place = 0, _at, NULL) AS _write"),
    ).agg(expr("max(struct(_at, _place, _entry.value)) AS _latest"))
    field_sql = "struct(name, _latest.value, _latest._at AS written_by)"
    compacted = latest.groupBy(*keys).agg(
        expr("count(_write) AS writes"),
        expr("max(_write) AS last_write"),
        expr("max(IF(_deletes, _write, NULL)) AS last_delete"),
        expr(f"collect_list({field_sql}) FILTER (WHERE name IS NOT NULL) AS fields"),
    )
    live_fields_sql = "sort_array(filter(fields, field -> last_delete IS NULL OR field.written_by > last_delete))"
    return compacted.withColumn("fields", expr(live_fields_sql))
