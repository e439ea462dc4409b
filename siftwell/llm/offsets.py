"""Repartitioning and distributed running totals for whole tables or large groups, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64


def assign_shuffled_offsets(
    df: DataFrame, length: Column, key_cols: Sequence[str], group: Column, seed: int = 0
) -> DataFrame:
    """Order each group pseudorandomly and return every row as the struct `row` with its `start` offset in the group.

    `start` is the total length of the preceding rows. Rows are ordered by a hash of the key columns, independent of
    partitioning; rows with equal keys are adjacent in arbitrary order. Null is a valid group.

    The top bits of the hash split each group into roughly sqrt(row count) buckets. A window computes the running total
    within each bucket, so only the bucket totals pass through a single task. The rows are shuffled once.
    """
    bucket_bits = df.count().bit_length() // 2 + 2
    hash_high, hash_low = (
        xxhash64(lit(seed), lit(salt), *key_cols) for salt in range(2)
    )
    bucketed = df.select(
        struct("*").alias("row"),
        struct(
            group.alias("group"),
            shiftright(hash_high, 64 - bucket_bits).alias("number"),
        ).alias("lot"),
        struct(hash_high, hash_low).alias("order"),
        length.cast("bigint").alias("length"),
    )
    bucket_totals = bucketed.groupBy("lot").agg(F.sum("length").alias("length"))
    bucket_offsets = bucket_totals.select(
        "lot", _preceding_length("lot.group", "lot.number").alias("lot_start")
    )
    with_offsets = bucketed.withColumn(
        "in_lot", _preceding_length("lot", "order")
    ).join(bucket_offsets, "lot")
    return with_offsets.select("row", (col("lot_start") + col("in_lot")).alias("start"))


def repartition_for_compute(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame. An explicit partition count prevents AQE from coalescing it."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key_cols
    )


def _preceding_length(partition_col: str, order_col: str) -> Column:
    window = (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("length").over(window) - col("length")
