"""Exact corpus-wide word or shingle counts, joined back to the documents that contain them.

One row per token would shuffle many times the corpus size. Instead, documents are packed into blocks of a few
megabytes. Each block pre-aggregates its keys and sends them as packed arrays to buckets partitioned by hash range,
which sum the counts and return the totals. A key is shuffled once per block regardless of its frequency, nothing is
broadcast, and the number of buckets scales with the corpus.

With very many buckets, each request would hold only a key or two, and a hot key's bucket would receive a row from every
block. In that case, blocks are grouped for tree aggregation. Each group first sums its keys over wider hash ranges in
intermediate aggregators (relays), which query the buckets in the same way and distribute the totals back. This keeps
both fan-out and fan-in near `FAN_OUT` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from siftwell.llm.arrays import segment_offsets, pack, run_offsets, unpack
from siftwell.llm.tasks import Batches, Columns, map_batches, rows_of, rebatch_by_bytes

KEYS_PER_BUCKET = 2**20
# Approximate limit on hash ranges per block or relay. One level handles 100 GB of text; two handle over a petabyte.
FAN_OUT = 2**14

_COUNT_RESPONSE_SCHEMA = "block bigint, bucket bigint, counts binary, n_distinct bigint"

Block = dict[str, Any]
CountKeys = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def make_blocks(
    docs: DataFrame,
    encode: Callable[[pa.RecordBatch], Block],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Batch rows with a `text` column into blocks and `encode` each as one row. Materialize the result before use.

    The `block` column is the ID of the block's first row. Subsequent IDs are reserved for its remaining rows.
    """

    def encode_partition(batches: Batches) -> Iterator[Columns]:
        block_id = TaskContext.get().partitionId() << 36
        for rows in rebatch_by_bytes(batches, block_bytes):
            yield {
                name: [value]
                for name, value in {"block": block_id, **encode(rows)}.items()
            }
            block_id += len(rows)

    return map_batches(docs, encode_partition, f"block bigint, {schema}")


def corpus_counts(
    blocks: DataFrame, count_keys: CountKeys, n_keys: int, key_type: type
) -> DataFrame:
    """Return the corpus-wide `counts` of the keys in each `block`. Decode them with `unpack_counts`.

    `count_keys` returns a block's distinct 64-bit hashes in ascending order and their local counts. `n_keys` estimates
    the total number of keys emitted by all blocks. Within a bucket, keys are truncated to the low bits that fit
    `key_type`: uint32 halves the shuffle size, but one key in 4,000 collides with another and their counts are merged,
    consistently across blocks.

    Summing `n_distinct` over all rows gives the number of distinct keys with a positive count.
    """
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, n_keys // KEYS_PER_BUCKET)

    def exchange_counts(
        senders: DataFrame, keys_of: CountKeys, group_key: Column, n_ranges: int
    ) -> DataFrame:
        if n_ranges >= n_buckets:
            requests = _ask(senders, keys_of, n_buckets, key_type).groupBy("bucket")
            return _collect_counts_by_block(
                requests.applyInArrow(
                    lambda rows: _resolve_count_requests(rows, key_type),
                    _COUNT_RESPONSE_SCHEMA,
                )
            )
        relay_id = pmod(group_key, lit(-(-n_buckets // n_ranges))) * n_ranges + col(
            "bucket"
        )
        requests = (
            _ask(senders, keys_of, n_ranges, np.uint64)
            .withColumn("relay", relay_id)
            .groupBy("relay")
        )
        relays = requests.applyInArrow(
            _combine_count_requests, "block bigint, keys binary, counts binary"
        )
        totals = exchange_counts(
            relays,
            _unpack_relay_counts,
            expr(f"block DIV {n_ranges}"),
            n_ranges * FAN_OUT,
        )
        return _collect_counts_by_block(
            requests.cogroup(totals.groupBy("block")).applyInArrow(
                _distribute_relay_counts, _COUNT_RESPONSE_SCHEMA
            )
        )

    return exchange_counts(blocks, count_keys, xxhash64("block"), FAN_OUT)


def with_counts(blocks: DataFrame, counts: DataFrame) -> DataFrame:
    """Join `counts` to the blocks. Spark cannot estimate packed array sizes, so a merge hint prevents a broadcast."""
    return blocks.join(counts.select("block", "counts").hint("merge"), "block", "left")


def unpack_counts(blobs: Sequence[bytes] | None) -> np.ndarray:
    """Decode a block's `counts` into a single array in key order."""
    return np.concatenate(
        [np.zeros(0, np.int64), *(unpack(blob, np.int64) for blob in blobs or ())]
    )


def _ask(
    senders: DataFrame, keys_of: CountKeys, n_ranges: int, key_type: type
) -> DataFrame:
    """Build one request per sender and `bucket` (hash range), with the sender's `keys` and `counts` in that range."""

    def build_requests(batches: Batches) -> Iterator[Columns]:
        for sender in rows_of(batches):
            keys, counts = keys_of(sender)
            buckets = ((keys >> 32) * n_ranges >> 32).astype(np.int64)
            offsets = run_offsets(buckets)
            runs = list(map(slice, offsets, offsets[1:]))
            yield {
                "block": [sender["block"]] * len(runs),
                "bucket": buckets[offsets[:-1]],
                "keys": [keys[run].astype(key_type).tobytes() for run in runs],
                "counts": [
                    pack(
                        counts[run],
                        np.uint32 if counts[run].max() < 2**32 else np.uint64,
                    )
                    for run in runs
                ],
            }

    return map_batches(
        senders,
        build_requests,
        "block bigint, bucket bigint, keys binary, counts binary",
    )


def _sums(
    asked: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct keys, their summed counts, and each request's indices into those keys."""
    keys = [np.frombuffer(blob, key_type) for blob in asked["keys"].to_pylist()]
    buffers = (unpack(blob, np.uint8) for blob in asked["counts"].to_pylist())
    counts = np.concatenate(
        [
            buffer.view(f"u{len(buffer) // len(row_keys)}")
            for buffer, row_keys in zip(buffers, keys)
        ]
    )
    distinct_keys, indices = np.unique(np.concatenate(keys), return_inverse=True)
    return (
        distinct_keys,
        np.bincount(indices, counts),
        np.split(indices, segment_offsets(np.array(list(map(len, keys))))[1:-1]),
    )


def _resolve_count_requests(asked: pa.Table, key_type: type) -> pa.Table:
    _, totals, key_indices = _sums(asked, key_type)
    return _build_count_responses(asked, totals, key_indices, np.count_nonzero(totals))


def _combine_count_requests(asked: pa.Table) -> pa.Table:
    keys, sums, _ = _sums(asked, np.uint64)
    return pa.table(
        {
            "block": asked["relay"][:1],
            "keys": [keys.tobytes()],
            "counts": [pack(sums, np.int64)],
        }
    )


def _unpack_relay_counts(relay: Block) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(relay["keys"], np.uint64), unpack(relay["counts"], np.int64)


def _distribute_relay_counts(asked: pa.Table, answered: pa.Table) -> pa.Table:
    (response,) = answered.to_pylist()
    return _build_count_responses(
        asked,
        unpack_counts(response["counts"]),
        _sums(asked, np.uint64)[2],
        response["n_distinct"],
    )


def _build_count_responses(
    asked: pa.Table, totals: np.ndarray, key_indices: list[np.ndarray], n_distinct: int
) -> pa.Table:
    counts = [pack(totals[indices], np.int64) for indices in key_indices]
    distinct_counts = [n_distinct] + [0] * (len(key_indices) - 1)
    return pa.table(
        {
            "block": asked["block"],
            "bucket": asked["bucket"],
            "counts": counts,
            "n_distinct": distinct_counts,
        }
    )


def _collect_counts_by_block(responses: DataFrame) -> DataFrame:
    ordered_counts = expr(
        "sort_array(collect_list(struct(bucket, counts))).counts AS counts"
    )
    return responses.groupBy("block").agg(
        ordered_counts, F.sum("n_distinct").alias("n_distinct")
    )
