"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
import pytest

from siftwell.llm import jaccard, jobs, token_groups
from siftwell.llm.components import connected_components
from siftwell.llm.jaccard import JaccardJoin
from siftwell.llm.token_groups import (
    TokenGroup,
    cross_family_tokens,
    candidate_family_pairs,
)
from siftwell.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    ascii_lowercase_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, make_df


def brute_force_components(rows, width=5, percent=75):
    """Return `(doc_id, n_shingles, component_id, n_links)` for each row by comparing all pairs."""
    shingle_sets = []
    for tokens in (ascii_lowercase_words(row.get("text")) for row in rows):
        shingle_sets.append(
            set(zip(*(tokens[offset:] for offset in range(min(width, len(tokens))))))
        )
    components = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            n_links[i] += 1
            n_links[j] += 1
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    ids = [row.get("doc_id") for row in rows]
    component_ids = [
        min(
            (ids[member] for member in members if ids[member] is not None), default=None
        )
        for members in components
    ]
    return list(zip(ids, map(len, shingle_sets), component_ids, n_links))


def apply_random_edits(text, n_edits, rng):
    tokens = text.split()
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_clustered_rows():
    """Build rows with near-threshold clusters, a transitive chain, boilerplate, many exact duplicates and short texts."""
    rng = random.Random(0)
    chain_tokens = generate_text(1, 400).split()
    texts = [
        apply_random_edits(generate_text(seed, 90), rng.randrange(4), rng)
        for seed in (2, 2, 3, 4)
        for _ in range(25)
    ]
    texts += [" ".join(chain_tokens[start : start + 60]) for start in range(0, 300, 6)]
    texts += [f"{generate_text(5, 70)} {generate_text(100 + n, n)}" for n in range(30)]
    texts += [generate_text(6, 30)] * 60 + [
        "A  b\nc",
        "a b C",
        "a b",
        "a b c d e",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    # Sharing 6 of 8 shingles exactly meets the 75% threshold; 5 of 7 falls below it.
    texts += [
        "1 2 3 4 5 6 7 8 9 10",
        "1 2 3 4 5 6 7 8 9 10 11 12",
        "q r s t u v w x y",
        "q r s t u v w x y z !",
    ]
    rng.shuffle(texts)
    return [{"doc_id": n - 50, "text": text} for n, text in enumerate(texts)] + [
        {"text": generate_text(6, 30)}
    ]


def test_components_and_link_counts_match_brute_force(spark):
    rows = make_clustered_rows() + make_edge_case_rows()
    rows.append(
        {
            "doc_id": 3000,
            "text": apply_random_edits(
                generate_text(99, 180_000), 50, random.Random(1)
            ),
        }
    )
    assert_same_rows(
        JaccardJoin().classes(documents(spark, rows)), brute_force_components(rows)
    )


def test_custom_settings_and_small_groups_match_brute_force(spark, at_scale):
    rows = make_clustered_rows()
    join = JaccardJoin(width=2, percent=60, group_size=4)
    assert_same_rows(
        join.classes(documents(spark, rows).repartition(3)),
        brute_force_components(rows, 2, 60),
    )


@pytest.mark.parametrize(
    ("count_links", "fan_out"),
    [(False, jaccard.FAN_OUT), (False, 8), (True, jaccard.FAN_OUT)],
)
def test_pruning_resolved_clusters_preserves_results_with_fewer_comparisons(
    spark, monkeypatch, count_links, fan_out
):
    monkeypatch.setattr(jaccard, "FAN_OUT", fan_out)
    rng = random.Random(2)
    rows = make_clustered_rows() + [
        {"doc_id": 5000 + n, "text": apply_random_edits(generate_text(7, 300), 1, rng)}
        for n in range(300)
    ]
    if count_links:
        # Add exact duplicates of some cluster members, plus borderline texts that match only part of the cluster.
        rows += rows[-5:] + [
            {
                "doc_id": 6000 + n,
                "text": apply_random_edits(generate_text(7, 300), 4 + n, rng),
            }
            for n in range(7)
        ]
    pair_counts = []
    original_find_links = jaccard.find_links

    def find_links_spy(groups, pairs, percent, **options):
        pair_counts.append(pairs.count())
        return original_find_links(groups, pairs, percent, **options)

    monkeypatch.setattr(jaccard, "find_links", find_links_spy)
    actual = JaccardJoin(group_size=4).classes(documents(spark, rows), count_links)
    assert_same_rows(
        actual, [row[: 3 + count_links] for row in brute_force_components(rows)]
    )
    # Without pruning, the large cluster's 75 groups alone would produce 2,775 pairs.
    assert sum(pair_counts) < 700


def test_families_sharing_a_frequent_token_are_paired_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(token_groups, "FAMILIES_PER_TILE", 5)
    prefixes = {
        family: [*range(50 if family < 30 else 0), 100 + family // 4, 200 + family]
        for family in range(40)
    }
    schema = "family bigint, part bigint, n_parts bigint, prefix array<bigint>"
    groups = make_df(
        spark, schema, [(family, 0, 1, prefix) for family, prefix in prefixes.items()]
    )
    expected = [
        (a, b)
        for a, b in itertools.combinations(prefixes, 2)
        if set(prefixes[a]) & set(prefixes[b])
    ]
    assert_same_rows(candidate_family_pairs(groups, materialize), expected)

    shared_tokens = cross_family_tokens(
        groups.selectExpr("family", "part", "explode(prefix) AS token")
    )
    assert_same_rows(
        shared_tokens.select("token", "n_tiles"),
        [(0, 6), *((100 + n, 1) for n in range(10))],
    )


def test_drop_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(1, 100)
    rows = [
        {"doc_id": 9, "text": text},
        {"doc_id": 3, "text": f"{text} more"},
        {"text": text},
        *make_edge_case_rows(),
    ]
    docs = documents(spark, rows)
    expected = docs.distinct().where(~docs.text.eqNullSafe(text))
    assert_same_rows(JaccardJoin().drop_duplicates(docs), expected)


@pytest.mark.parametrize("rows", [[], [{"doc_id": 1}, {"doc_id": 2, "text": " "}]])
def test_empty_or_blank_input_produces_no_links(spark, rows):
    assert_same_rows(
        JaccardJoin().classes(documents(spark, rows)), brute_force_components(rows)
    )


def test_token_group_prunes_queries_by_similarity_upper_bound():
    def make_group(*token_sets):
        rows = [
            {
                "node": 0,
                "size": len(tokens),
                "copies": 1,
                "tokens": np.array(tokens).tobytes(),
            }
            for tokens in token_sets
        ]
        return TokenGroup.from_bytes(TokenGroup.of(rows).to_bytes())

    indexed = make_group([1, 2, 3, 4], [5, 6, 7, 8])
    queries = make_group([1, 2, 3], [1, 2, 5, 6], [1, 2, 10, 11])
    assert queries.qualifying(
        np.flatnonzero(np.isin(queries.union, indexed.union)), 4, 75
    ).tolist() == [0, 1]
    assert [indices.tolist() for indices in queries.links(indexed, 75)] == [[0], [0]]


def test_long_paths_each_form_one_component(spark):
    edges = make_df(
        spark, "node bigint, other bigint", [(n, n + 1) for n in range(600) if n != 99]
    )
    # Use small Arrow batches so that tasks cannot resolve the components locally.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    try:
        roots = dict(
            connected_components(edges, materialize).select("node", "root").collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [roots[node] for node in range(601)] == [roots[0]] * 100 + [
        roots[600]
    ] * 501 and roots[0] != roots[600]


def test_job_matches_brute_force_on_sample_data(spark, small_data_dir):
    rows = [
        row.asDict()
        for row in jobs.read_table(spark, small_data_dir, "documents").collect()
    ]
    assert_same_rows(
        jobs.near_duplicate_classes(spark, small_data_dir), brute_force_components(rows)
    )


def test_group_pairs_of_large_family_are_spread_across_partitions(spark):
    rows = [(1, part, 40) for part in range(40)] + [(2, 0, 1)]
    groups = make_df(spark, "family bigint, part bigint, n_parts bigint", rows)
    family_pairs = make_df(
        spark, "query_family bigint, family bigint", [(1, 1), (1, 2)]
    )
    pairs = (
        token_groups.group_pairs(groups, family_pairs)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    intra_family_pairs = [
        (1, left, 1, right) for left, right in itertools.combinations(range(40), 2)
    ]
    assert_same_rows(
        [pair[:-1] for pair in pairs],
        intra_family_pairs + [(1, part, 2, 0) for part in range(40)],
    )
    assert np.bincount([pair.task for pair in pairs]).max() < len(pairs) / 2
