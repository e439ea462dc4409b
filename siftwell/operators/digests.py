"""Diffing of two large, mostly identical tables using a Merkle tree (Merkle, 1987).

Keys are bucketed into hash ranges. A range's digest is the XOR of its row hashes from both tables, so identical rows
cancel out. Tasks shuffle one digest per range instead of rows. Only differing ranges are subdivided, until small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, bit_xor, col, count, isnull, shiftright, xxhash64

from siftwell.sources.key_sets import semi_join_keys
from siftwell.sources.scratch import materialize, temporary_tables

# Each tree level splits a range into 2**LEVEL_BITS subranges.
LEVEL_BITS = 8


def find_differing_keys(one: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return a materialized table with the 64-bit hash (`position`) of each key that was added, removed or changed.

    Both tables must have the same schema and unique keys. They are scanned once and never shuffled.
    """
    with temporary_tables(one.sparkSession) as write_temp:
        entries = write_temp(_entries(one, key).union(_entries(other, key)))
        for bits in range(LEVEL_BITS, 64, LEVEL_BITS):
            ranges = write_temp(_differing(entries, _range(bits)))
            entries = semi_join_keys(
                entries.withColumn("range", _range(bits)), ranges.select("range")
            ).drop("range")
            if (ranges.agg(avg("size")).first()[0] or 0) < 2**LEVEL_BITS:
                break
        return materialize(
            _differing(entries, col("position")).selectExpr("range AS position")
        )


def filter_by_key_hashes(rows: DataFrame, key_hashes: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key hash is in `key_hashes`, the output of `find_differing_keys`."""
    hashed = rows.withColumn("_position", xxhash64(key))
    return semi_join_keys(hashed, key_hashes.toDF("_position")).select(rows.columns)


def _entries(rows: DataFrame, key: str) -> DataFrame:
    # Spark's hash skips nulls, so include null flags to detect a value moving to an adjacent column.
    hash_inputs = [
        expr for name in rows.columns for expr in (isnull(rows[name]), rows[name])
    ]
    return rows.select(
        xxhash64(key).alias("position"), xxhash64(*hash_inputs).alias("digest")
    )


def _range(bits: int) -> Column:
    return shiftright("position", 64 - bits)


def _differing(entries: DataFrame, range_of: Column) -> DataFrame:
    agg_exprs = (bit_xor("digest").alias("digest"), count("*").alias("size"))
    return (
        entries.groupBy(range_of.alias("range"))
        .agg(*agg_exprs)
        .where("digest != 0")
        .drop("digest")
    )
