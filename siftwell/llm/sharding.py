"""Deterministically shuffle rows into equal-sized shards.

Rows are assigned global row numbers, which are permuted by a Feistel network with cycle walking (Black and Rogaway,
2002). The mapping from row number to shard and slot is purely arithmetic, and so is its inverse.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit

from siftwell.llm.arrays import splitmix64_finalize
from siftwell.llm.offsets import assign_shuffled_offsets

_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of [0, `size`) that needs no lookup table."""

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys())
        )

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(
            positions, lambda values: self._network(values, self._round_keys()[::-1])
        )

    def _round_keys(self) -> np.ndarray:
        return np.random.SeedSequence(self.seed).generate_state(_ROUNDS, np.uint64)

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Apply the Feistel network over the smallest even bit width covering `size`. Reversing the keys inverts it."""
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = 2**half_bits - 1
        left, right = values >> half_bits, values & mask
        for key in keys:
            left, right = right, left ^ (splitmix64_finalize(right + key) & mask)
        return (right << half_bits) | left

    def _walk(
        self, indices: np.ndarray, step: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Cycle-walk each value by applying `step` until it is below `size` again.

        Over a quarter of the domain is in range, so this takes fewer than four steps on average.
        """
        values = np.asarray(indices).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"only the numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = step(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_cols: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
) -> DataFrame:
    """Add `row_number`, `shard` and `slot` to every row, replacing any existing columns with these names.

    With position = `FeistelPermutation(row count, seed).forward(row_number)`, the shard is position mod `n_shards` and
    the slot is position div `n_shards`. Slots are therefore contiguous from 0, and shard sizes differ by at most one.

    Row numbers depend only on the key columns, not on the seed or partitioning. Null keys are allowed, and rows with
    duplicate keys get distinct numbers. Empty input produces empty output. The rows are shuffled once.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    permutation = FeistelPermutation(df.count(), seed)

    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    numbered = assign_shuffled_offsets(
        df.drop("row_number", "shard", "slot"), lit(1), key_cols, group=lit(0)
    )
    return numbered.withColumn(
        "place", arrow_udf(permute_row_numbers, "bigint")("start")
    ).selectExpr(
        "row.*",
        "start AS row_number",
        f"int(place % {n_shards}) AS shard",
        f"place DIV {n_shards} AS slot",
    )


def write_shards(df: DataFrame, output_dir: str, slots_per_run: int = 50_000) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Each shard is written by multiple tasks, each handling ranges of consecutive slots. Every file is sorted by slot.
    """
    repartitioned = df.repartition("shard", expr(f"slot DIV {slots_per_run}"))
    repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
