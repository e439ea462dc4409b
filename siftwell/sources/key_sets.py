"""Semi and anti joins that filter a large table by a set of keys without shuffling the whole table.

Key sets that pass the size check are broadcast. Larger sets are aggregated into a fixed-size blocked Bloom filter
(Putze, Sanders and Singler, 2007), and only the rows that pass it reach the exact join. The false positive rate is
about 1% for ten million keys and a third for fifty million. False positives never affect the result.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from siftwell.sources.sizes import rules_fit_broadcast

# Maximum rows in the Bloom filter table, each a word index and a 64-bit word. This bounds the broadcast size.
FILTER_WORDS = 2**21
_BITS_PER_KEY = 3


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `rows` on all columns of `keys`. Nulls never match. `keys` may be evaluated twice."""
    if rules_fit_broadcast(keys):
        return _joined(rows, broadcast(keys), "left_semi")
    return _joined(
        split_by_bloom_filter(rows, keys)[0], keys.hint("shuffle_hash"), "left_semi"
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that `semi_join_keys` excludes. Both inputs may be evaluated twice."""
    if rules_fit_broadcast(keys):
        return _joined(rows, broadcast(keys), "left_anti")
    candidates_df, unmatched_df = split_by_bloom_filter(rows, keys)
    return unmatched_df.union(
        _joined(candidates_df, keys.hint("shuffle_hash"), "left_anti")
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches using a Bloom filter built from `keys`."""
    # Cast the keys to the table's column types: joins coerce types, but hashes are type-sensitive.
    word_index, mask = _bloom_probe(
        [col(name).try_cast(rows.schema[name].dataType) for name in keys.columns]
    )
    bloom_df = broadcast(
        keys.groupBy(word_index.alias("_filter_word")).agg(
            bit_or(mask).alias("_filter_bits")
        )
    )
    word_index, mask = _bloom_probe([col(name) for name in keys.columns])
    might_match = (word_index == col("_filter_word")) & (
        mask.bitwiseAND(bitwise_not("_filter_bits")) == 0
    )
    return rows.join(bloom_df, might_match, "left_semi"), rows.join(
        bloom_df, might_match, "left_anti"
    )


def _bloom_probe(key: list[Column]) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a key."""
    key_hash = xxhash64(*key)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftrightunsigned(key_hash, 58 - 6 * i) % 64 for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    return pmod(key_hash, lit(FILTER_WORDS)), functools.reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )


def _joined(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return rows.join(keys, keys.columns, how).select(*rows.columns)
