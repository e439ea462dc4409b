"""Check SimHash fingerprints against per-bit majority voting, and clusters against brute force, on synthetic text."""

import importlib
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark import cloudpickle

from siftwell.llm import jobs, simhash
from siftwell.llm.bit_slices import bit_planes, find_hamming_pairs, within_radius
from siftwell.llm.components import connected_components
from siftwell.llm.simhash import SimHash
from siftwell.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lowercase_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, make_df


def voted(text):
    """Compute the unsigned SimHash fingerprint by per-bit majority vote over the shingle hashes."""
    words = ascii_lowercase_words(text)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_components(fingerprints, radius=3):
    """Label each fingerprint with the smallest index in its connected component."""
    values = np.array(fingerprints).view(np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    labels = np.arange(len(values))
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = next_labels
    return labels


def reference_clusters(rows):
    """Return each row's `doc_id`, its unsigned fingerprint and the smallest ID in its cluster."""
    fingerprints = np.array([voted(row.get("text")) for row in rows], np.uint64)
    ids = np.array([row.get("doc_id") for row in rows], object)
    labels = brute_force_components(fingerprints)
    min_ids = [
        min(
            (doc_id for doc_id in ids[labels == label] if doc_id is not None),
            default=None,
        )
        for label in labels
    ]
    return list(zip(ids, fingerprints.tolist(), min_ids))


def generate_clustered_fingerprints(seed, n_centres, count, flip_probability):
    """Generate distinct fingerprints by flipping a few bits of random cluster centres."""
    rng = np.random.default_rng(seed)
    flip_masks = (
        np.packbits(rng.random((count, 64)) < flip_probability, axis=1)
        .view(np.int64)
        .ravel()
    )
    return rng.permutation(
        np.unique(
            rng.choice(rng.integers(-(2**63), 2**63, n_centres), count) ^ flip_masks
        )
    )


def test_fingerprints_match_per_bit_majority_vote():
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        "One  TWO\nthree",
        "a tie of two",
        "la " * 9 + "di da",
        generate_text(1, 300, "cc"),
    ]
    assert SimHash().fingerprints(pa.array(texts)).view(np.uint64).tolist() == list(
        map(voted, texts)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12, 33])
def test_bit_sliced_counters_match_popcount(radius):
    fingerprints = np.resize(
        generate_clustered_fingerprints(radius, 4, 1200, 0.03), 1700
    )
    offsets = np.array([0, 1, 3, 64, 128, 193, 1700])
    segment = np.searchsorted(offsets, np.arange(1700), "right")
    unsigned = fingerprints.view(np.uint64)
    expected = np.triu(
        (np.bitwise_count(unsigned[:, None] ^ unsigned) <= radius)
        & (segment[:, None] == segment),
        1,
    )
    actual = np.hstack(list(find_hamming_pairs(fingerprints, offsets, radius)))
    assert expected.any() and actual.T.tolist() == np.argwhere(expected).tolist()


def test_block_is_pruned_once_all_distances_exceed_radius():
    first_planes = bit_planes(np.arange(64) << 8 | 0b1111)[:8]
    remaining_blocks, _ = within_radius(
        first_planes, np.zeros(1, int), np.zeros(1, int), np.full(1, -1), radius=3
    )
    assert not len(remaining_blocks)


def test_dense_cluster_is_split_into_small_buckets_without_losing_connectivity(
    spark, monkeypatch
):
    sizes = []
    original_map_buckets = simhash.map_buckets

    def record_bucket_sizes(bucketed_df, *args):
        sizes.extend(
            row["count"] for row in bucketed_df.groupBy("bucket").count().collect()
        )
        return original_map_buckets(bucketed_df, *args)

    monkeypatch.setattr(simhash, "map_buckets", record_bucket_sizes)
    fingerprints = generate_clustered_fingerprints(1, 2, 2500, 0.06)
    edges = SimHash(bucket_size=150).links(
        make_df(spark, "fingerprint long", zip(fingerprints.tolist()))
    )
    roots = dict(
        connected_components(edges, materialize).select("node", "root").collect()
    )
    actual = [
        roots.get(fingerprint, fingerprint) for fingerprint in fingerprints.tolist()
    ]
    assert (
        max(sizes) <= 150
        and [actual.index(root) for root in actual]
        == brute_force_components(fingerprints).tolist()
    )


def test_task_functions_unpickle_without_siftwell(spark, monkeypatch, tmp_path):
    udfs = []
    monkeypatch.setattr(
        simhash,
        "text_function",
        lambda fn, schema: udfs.append(fn) or (lambda text: {"bits": text}),
    )
    monkeypatch.setattr(
        simhash, "map_buckets", lambda bucketed_df, fn, schema: udfs.append(fn)
    )
    SimHash().fingerprint("text")
    SimHash().links(make_df(spark, "fingerprint long", [(1,)]))
    script = "import pickle, sys; sys.modules['siftwell'] = None; assert len(pickle.load(sys.stdin.buffer)) == 2"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(udfs),
        cwd=tmp_path,
        check=True,
    )


def test_clustering_handles_edge_cases_duplicates_and_transitive_matches(
    spark, at_any_scale
):
    chain_rows = [
        {
            "doc_id": 500 - step,
            "text": f"{generate_text(7, 400)} {generate_text(8, 2 * step)}",
        }
        for step in range(60)
    ]
    rows = (
        chain_rows
        + make_edge_case_rows()
        + [
            {"doc_id": doc_id, "text": generate_text(9, 50)}
            for doc_id in (None, 30, -4, 30)
        ]
    )
    expected = reference_clusters(rows)
    assert len({fingerprint for _, fingerprint, _ in expected[:60]}) > 2 * len(
        {min_id for *_, min_id in expected[:60]}
    )
    actual = SimHash().classes(documents(spark, rows)).collect()
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id in actual
        ],
        expected,
    )


def test_drop_duplicates_keeps_one_full_row_per_cluster(spark):
    originals = [
        {"doc_id": 1, "text": generate_text(1, 900)},
        {"doc_id": 2, "text": None},
        {"text": generate_text(3, 40)},
    ]
    duplicates = [
        {"doc_id": 7, "text": generate_text(1, 900).upper() + " kalo"},
        {"doc_id": 8, "text": " "},
        originals[0],
        originals[2],
    ]
    assert_same_rows(
        SimHash().drop_duplicates(documents(spark, originals + duplicates)),
        documents(spark, originals),
    )
    assert SimHash().classes(documents(spark, [])).collect() == []


def test_job_runs_when_saved_search_import_ships_whole_library_with_tasks(
    spark, tmp_path
):
    importlib.import_module("siftwell.operators.saved.raw")
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(
            [generate_text(1, 60), None, generate_text(1, 60), ""]
        )
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_clusters(rows)
    ]
    assert_same_rows(jobs.simhash_classes(spark, str(tmp_path)), expected)


def test_job_matches_brute_force(spark, data_dir):
    rows = [
        row.asDict() for row in jobs.read_table(spark, data_dir, "documents").collect()
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in reference_clusters(rows)
    ]
    assert_same_rows(jobs.simhash_classes(spark, data_dir), expected)
