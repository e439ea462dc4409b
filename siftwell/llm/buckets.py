"""Size-bounded buckets for similarity searches based on the pigeonhole principle.

Two items that differ in at most k positions match on at least one of any k + 1 disjoint parts, so they share that
part's bucket. The same applies to the remaining positions within a bucket, so oversized buckets can be split
recursively without losing any matching pairs.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, inline, when, xxhash64

from siftwell.llm.arrays import run_offsets
from siftwell.llm.offsets import repartition_for_compute
from siftwell.llm.tasks import SLICE_BYTES, Batches, Columns, map_batches
from siftwell.operators.joins import join_small_side


def assign_buckets(
    entries: DataFrame,
    id_col: str,
    key_cols: Sequence[Column | str],
    parts: Column,
    max_size: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Assign each entry a `bucket` by hashing `key_cols`. `id_col` identifies the entries within a bucket.

    For a bucket with more than `max_size` entries, the aggregate `parts` returns an array of structs, or null if the
    bucket cannot be split. Each entry is then exploded into one row per struct, whose fields replace the matching
    columns to produce new keys.
    """
    finalized = []
    entries = entries.withColumn("bucket", xxhash64(*key_cols))
    while True:
        oversized = materialize(
            entries.groupBy("bucket")
            .agg(when(count("*") > max_size, parts).alias("parts"))
            .dropna()
        )
        if oversized.isEmpty():
            return functools.reduce(DataFrame.unionByName, finalized, entries)
        finalized.append(
            join_small_side(entries, oversized, ["bucket"], [id_col], "left_anti")
        )
        base = entries.drop(*oversized.schema["parts"].dataType.elementType.names)
        exploded = join_small_side(base, oversized, ["bucket"], [id_col]).select(
            *base.columns, inline("parts")
        )
        entries = materialize(
            exploded.withColumn("bucket", xxhash64("bucket", *key_cols))
        )


def map_buckets(
    entries: DataFrame,
    search: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `search` to roughly 1 MB batches of complete buckets, sorted by bucket. Singleton buckets are skipped."""

    def search_partition(batches: Batches) -> Iterator[Columns]:
        for rows in _rebatch_by_bucket(batches):
            sizes = np.diff(bucket_offsets(rows))
            if (sizes > 1).any():
                yield from search(rows.filter(np.repeat(sizes > 1, sizes)))

    return map_batches(
        repartition_for_compute(entries, "bucket").sortWithinPartitions("bucket"),
        search_partition,
        schema,
    )


def bucket_offsets(rows: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of each bucket in the sorted rows, followed by the end offset of the last."""
    return run_offsets(rows["bucket"].to_numpy())


def _rebatch_by_bucket(batches: Batches) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        if buffer.nbytes >= SLICE_BYTES:
            last_bucket_start = bucket_offsets(buffer)[-2]
            yield buffer[:last_bucket_start]
            buffer = buffer[last_bucket_start:]
    if buffer is not None:
        yield buffer
