"""Tests for source mixing: targets are checked against reference water-filling, and blocks against the source text."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from siftwell.llm.jobs import source_weights
from siftwell.llm.mixing import mix_sources, permute
from tests.llm.corpus import documents, make_edge_case_rows, words
from tests.support import assert_same_rows, make_df, get_physical_plan

SIZES = {
    "a": [3, 0, 9],
    "b": [40] * 30,
    "c": [700],
    "É": [16, 16],
    "empty": [0],
    None: [33] * 9,
}
ROWS = [
    {
        "doc_id": 100 * source_index + n,
        "source": source,
        "text": "\n".join(f"{source}/{n}/{word}" for word in range(size)),
    }
    for source_index, (source, sizes) in enumerate(SIZES.items())
    for n, size in enumerate(sizes)
]
WEIGHTS = {"a": 5, "b": 2, "c": 1, "empty": 5, "É": 2, None: 1}
OPTIONS = {"block_words": 16, "slots_per_shard": 25}


def reference_water_filling(sizes, weights):
    targets, uncapped = {}, dict(weights)
    while True:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        capped = [
            source
            for source in uncapped
            if level * uncapped[source] > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: level * weight for source, weight in uncapped.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in capped
        }


@pytest.fixture(scope="module")
def mixture(spark):
    docs = documents(spark, ROWS)
    return mix_sources(docs, source_weights(docs), **OPTIONS)


@pytest.fixture(scope="module")
def blocks(mixture):
    return sorted(mixture.blocks().collect())


def test_indexes_are_permuted_for_any_size(spark):
    indexes = spark.sql(
        "SELECT size, explode(sequence(0, size - 1)) AS index FROM VALUES 1, 2, 7, 500 AS sizes(size)"
    )
    rows = indexes.withColumn(
        "place", permute(col("index"), col("size"), lit(1))
    ).collect()
    assert sorted((row.size, row.place) for row in rows) == sorted(
        (row.size, row["index"]) for row in rows
    )
    assert sum(row["index"] == row.place for row in rows) < 15


def test_sampled_word_counts_match_source_targets(mixture):
    sizes = {source: sum(doc_sizes) for source, doc_sizes in SIZES.items()}
    targets = reference_water_filling(sizes, WEIGHTS)
    usage = mixture.usage().collect()
    sampled_words = Counter()
    assert len(usage) == len(ROWS)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_thousands_of_sources_meet_their_targets(spark, at_scale):
    sizes = {f"host{n:04d}": 1 + n % 7 for n in range(2000)} | {
        "hot": 20_000,
        "warm": 900,
    }
    rows = [
        {"doc_id": n, "source": source, "text": "w " * size}
        for n, (source, size) in enumerate(sizes.items())
    ]
    docs = documents(spark, rows)
    targets = reference_water_filling(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )
    usage = mix_sources(docs, source_weights(docs), **OPTIONS).usage().collect()
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert all(abs(row.taken - row.target) <= 0.5 for row in usage)


def test_blocks_fill_contiguous_slots_and_match_usage_report(mixture, blocks):
    assert [(row.shard, row.slot) for row in blocks] == [
        divmod(i, 25) for i in range(len(blocks))
    ]
    partial_block_counts = Counter(
        (row.source, row.epoch) for row in blocks if len(row.words) != 16
    )
    assert (
        set(partial_block_counts.values()) == {1}
        and max(len(row.words) for row in blocks) == 16
    )
    word_counts = Counter(word for row in blocks for word in row.words)
    expected = {
        row["doc_id"]: sum(word_counts[word] for word in words(row["text"]))
        for row in ROWS
    }
    assert {row.doc_id: row.taken for row in mixture.usage().collect()} == expected


def test_words_do_not_repeat_until_source_is_exhausted(blocks):
    assert (
        max(Counter((row.epoch, word) for row in blocks for word in row.words).values())
        == 1
    )
    epochs_by_source = defaultdict(list)
    for row in sorted(blocks, key=lambda row: (row.shard, row.epoch)):
        epochs_by_source[row.source].append(row.epoch)
    assert all(epochs == sorted(epochs) for epochs in epochs_by_source.values())
    assert len({row.source for row in blocks if row.shard == 0}) > 2


def test_documents_and_blocks_contain_same_words(mixture, blocks):
    mixed_df = mixture.documents()
    texts = {row["doc_id"]: row["text"] for row in ROWS}
    rows = mixed_df.collect()
    assert mixed_df.columns == mixture.docs.columns and all(
        row.text in texts[row.doc_id] for row in rows
    )
    assert Counter(word for row in rows for word in words(row.text)) == Counter(
        w for row in blocks for w in row.words
    )


def test_mixture_is_independent_of_partitioning(spark, blocks, at_scale):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    actual = mix_sources(docs, source_weights(docs), **OPTIONS).blocks()
    assert_same_rows(actual, blocks)
    assert "Python" not in get_physical_plan(actual)


def test_mixes_edge_case_rows_as_regular_documents(spark):
    rows = make_edge_case_rows()
    weights = make_df(
        spark,
        "source string, weight double",
        [("odd", 1.0), (None, None), ("absent", 9.0)],
    )
    mixture = mix_sources(documents(spark, rows), weights, share=5, max_epochs=2)
    doc_stats = [
        (row.get("doc_id"), len(words(row.get("text"))), row.get("source") == "odd")
        for row in rows
    ]
    expected = [
        (doc_id, size, 2 * size * has_weight) for doc_id, size, has_weight in doc_stats
    ]
    assert_same_rows(mixture.usage().select("doc_id", "size", "taken"), expected)
    sampled_rows = [
        (row["doc_id"], row["text"])
        for row in rows
        if row.get("source") and words(row["text"])
    ]
    assert_same_rows(mixture.documents().select("doc_id", "text"), sampled_rows * 2)


@pytest.mark.parametrize("rows", [[], [{"doc_id": 1}]])
def test_corpus_without_words_produces_empty_mixture(spark, rows):
    docs = documents(spark, rows)
    mixture = mix_sources(docs, source_weights(docs))
    assert [tuple(row) for row in mixture.usage().collect()] == [
        (1, 0, 0, 0.0, 0, None)
    ] * len(rows)
    assert mixture.blocks().collect() == []
