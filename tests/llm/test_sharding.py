"""Tests for the Feistel permutation and the shard assignment based on it."""

import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from siftwell.llm import jobs
from siftwell.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import assert_same_rows

ROWS = [
    {"doc_id": n, "text": "same" if n % 2 else str(n)} for n in range(200)
] + make_edge_case_rows()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=3)
    indices = np.arange(size)
    permuted = permutation.forward(indices)
    assert np.array_equal(np.sort(permuted), indices) and np.array_equal(
        permutation.backward(permuted), indices
    )


def reference_permuted_index(index, size, seed):
    """Permute one index with a Feistel network and cycle walking, using plain Python integers."""
    round_keys = np.random.SeedSequence(seed).generate_state(8, np.uint64).tolist()
    radix = 1
    while radix * radix < size:
        radix *= 2
    while True:
        left, right = divmod(index, radix)
        for key in round_keys:
            mixed = (right + key) % 2**64
            for shift, factor in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ):
                mixed = (mixed ^ mixed >> shift) * factor % 2**64
            left, right = right, left ^ mixed % radix
        if (index := right * radix + left) < size:
            return index


def test_permutation_is_pseudorandom_and_seed_dependent():
    indices = np.arange(5000)
    first, second = (
        FeistelPermutation(10**13, seed).forward(indices) for seed in (0, 1)
    )
    assert (
        np.abs(np.corrcoef([indices, first, second])[np.triu_indices(3, 1)]).max()
        < 0.05
    )
    assert np.array_equal(FeistelPermutation(10**13).backward(first), indices)
    with pytest.raises(ValueError):
        FeistelPermutation(5).forward(np.array([5]))


def test_assigns_shard_and_slot_from_permuted_row_number(spark):
    docs = documents(spark, ROWS)
    assigned_df = assign_shards(docs.withColumn("slot", lit("replaced")), 7, seed=5)
    assert_same_rows(assigned_df.drop("row_number", "shard", "slot"), docs)
    positions = [
        reference_permuted_index(row_number, len(ROWS), 5)
        for row_number in range(len(ROWS))
    ]
    expected = [
        (row_number, position % 7, position // 7)
        for row_number, position in enumerate(positions)
    ]
    assert_same_rows(assigned_df.select("row_number", "shard", "slot"), expected)


def test_shards_do_not_depend_on_partitioning(spark, at_scale):
    coalesced_df = documents(spark, ROWS).coalesce(1)
    repartitioned_df = documents(spark, ROWS[::-1]).repartition(5)
    assert_same_rows(assign_shards(coalesced_df, 7), assign_shards(repartitioned_df, 7))


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ROWS), 3),
        str(tmp_path / "shards"),
        slots_per_run=20,
    )
    slots_by_file = [
        pq.read_table(path)["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, slots_by_file)) == len(ROWS) and all(
        slots == sorted(slots) for slots in slots_by_file
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_job_reports_sizes_and_checksums(spark, tmp_path):
    documents(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    texts = [(row.get("doc_id"), (row.get("text") or "").encode()) for row in ROWS]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_same_rows(
        jobs.document_shards(spark, str(tmp_path)).drop("shard", "slot"), expected
    )
