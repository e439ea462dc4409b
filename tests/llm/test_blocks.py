"""Test corpus-wide counts against a `Counter`, with a direct shuffle and with one or two levels of partial aggregation."""

import random
from collections import Counter

import numpy as np
import pytest

from siftwell.llm import blocks
from siftwell.llm.blocks import corpus_counts, unpack_counts
from tests.support import make_df

RNG = random.Random(5)
KEYS = [0, 2**64 - 1, *(RNG.getrandbits(64) for _ in range(900))]
COMMON_KEY = RNG.getrandbits(64)
# The common key's counts overflow 32 bits as soon as a relay (an intermediate aggregator) sums two of them.
KEY_COUNTS = [
    {key: RNG.randrange(3) for key in RNG.sample(KEYS, 60)} | {COMMON_KEY: 2**31}
    for _ in range(64)
] + [{}]


def run_corpus_counts(spark, block_counts, key_type):
    def count_keys(block):
        return np.frombuffer(block["keys"], np.uint64), np.array(block["n"])

    rows = [
        (
            block_id,
            np.array(sorted(counts), np.uint64).tobytes(),
            [counts[key] for key in sorted(counts)],
        )
        for block_id, counts in enumerate(block_counts)
    ]
    blocks_df = make_df(spark, "block bigint, keys binary, n array<bigint>", rows)
    return corpus_counts(blocks_df, count_keys, 61 * blocks.KEYS_PER_BUCKET, key_type)


@pytest.mark.parametrize(
    ("fan_out", "key_type"), [(64, np.uint32), (8, np.uint32), (4, np.uint64)]
)
def test_every_block_receives_global_counts(spark, monkeypatch, fan_out, key_type):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    totals = sum(map(Counter, KEY_COUNTS), Counter())
    rows = run_corpus_counts(spark, KEY_COUNTS, key_type).collect()
    expected = {
        block_id: [totals[key] for key in sorted(counts)]
        for block_id, counts in enumerate(KEY_COUNTS)
        if counts
    }
    assert {row.block: unpack_counts(row.counts).tolist() for row in rows} == expected
    assert sum(row.n_distinct for row in rows) == len(totals)


def test_hot_key_does_not_skew_shuffle(spark, monkeypatch):
    captured, original_ask = [], blocks._ask
    monkeypatch.setattr(blocks, "FAN_OUT", 8)
    monkeypatch.setattr(
        blocks,
        "_ask",
        lambda *args: captured.append(original_ask(*args)) or captured[-1],
    )
    run_corpus_counts(spark, KEY_COUNTS, np.uint64)
    rows_per_sender, rows_per_bucket = map(
        Counter, zip(*captured[-1].select("block", "bucket").collect())
    )
    # A bucket that spans two ranges receives rows from two relays in each of the eight sections.
    assert (
        len(captured) == 2
        and max(rows_per_bucket.values()) <= 2 * 8
        and max(rows_per_sender.values()) <= 9
    )
    assert not run_corpus_counts(spark, [], np.uint64).collect()
