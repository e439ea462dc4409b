"""Tests for benchmark decontamination, using brute-force scoring and injected quotes. All items are synthetic."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from siftwell.llm import decontamination, jobs
from siftwell.llm.decontamination import (
    Matcher,
    build_completion_items,
    drop_contaminated_documents,
    find_leaks,
    leak_report,
)
from siftwell.llm.wand import BlockMaxIndex
from tests.brute_force import contains_phrase
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, make_df

ITEM_SCHEMA = "item_id bigint, question string, answer string"
QUESTION = generate_text(1, 30, "bb")
ANSWER = generate_text(2, 14, "bb")
LONG = generate_text(3, 400, "bb")
ITEMS = [
    (1, QUESTION, ANSWER),
    (1, QUESTION, ANSWER),
    (2, LONG, "B"),
    (3, "Which moon is blue?", None),
    (None, None, generate_text(4, 20, "cc")),
    (5, None, None),
    (6, "one", ""),
    (7, "What is the capital city of Upper Velm?", "Oskarin"),
    (8, generate_text(5, 10, "cc"), generate_text(6, 3, "cc")),
]


def around(quote, before=100):
    return f"{generate_text(10, before)} {quote} {generate_text(11, 100)}"


def perturb_text(text):
    return " ".join(
        "changed" if i % 12 == 6 else word for i, word in enumerate(text.split())
    )


# Each case is (text, expected leaks), where a leak is (item_id, question matched, answer matched).
CONTAMINATION_CASES = [
    (around(f"{QUESTION} {ANSWER}"), [(1, True, True)]),
    (around(f"{QUESTION} {ANSWER}", before=200_000), [(1, True, True)]),
    (around(f"“{QUESTION}”".upper().replace(" ", ",\n")), [(1, True, False)]),
    (around(ANSWER), []),
    (around(f"{' '.join(QUESTION.split()[-12:])} {ANSWER}"), [(1, False, True)]),
    (
        around("Q: What is the capital city of Upper Velm? A: Oskarin"),
        [(7, True, True)],
    ),
    (
        around(
            f"Question: {generate_text(5, 10, 'cc')}\nThe right answer: {generate_text(6, 3, 'cc')}"
        ),
        [(8, True, True)],
    ),
    (around("What is the capital city of Upper Velm? Nobody knows."), []),
    (around(perturb_text(f"{QUESTION} {ANSWER}")), [(1, True, True)]),
    (around(f"{LONG} b"), [(2, True, True)]),
    (
        f"which moon is blue {generate_text(4, 20, 'cc')}",
        [(3, True, False), (None, False, True)],
    ),
    (around(" ".join(QUESTION.split()[:10])), []),
    (around(" ".join(reversed(QUESTION.split()))), []),
    ("which moon", []),
    ("is blue", []),
]


@pytest.mark.parametrize("block_size", [1, 3, 32])
@pytest.mark.parametrize("threshold", [1, 60, 150, 10_000])
def test_block_max_search_matches_brute_force(block_size, threshold):
    rng = np.random.default_rng(block_size)
    has_posting = rng.random((40, 120)) < rng.random((40, 1))
    impacts = (rng.random((40, 120)) ** 4 * 100 + 1).astype(int) * has_posting
    query_mask = rng.random((50, 40)) < 0.15
    hashes = rng.integers(2**64, size=40, dtype=np.uint64)
    terms, entries = np.nonzero(impacts)
    index = BlockMaxIndex.build(
        hashes[terms], entries, impacts[terms, entries], block_size
    )

    queries, query_terms = np.nonzero(query_mask)
    positions, term_ids = index.look_up(hashes[query_terms])
    scores = query_mask @ impacts
    expected = [
        [query, entry, scores[query, entry]]
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert (
        sorted(index.search(queries[positions], term_ids, threshold).tolist())
        == expected
    )


@pytest.mark.parametrize("shard_words", [10**6, 200])
def test_finds_injected_quotes_without_false_positives(spark, shard_words):
    docs = documents(
        spark,
        [{"doc_id": n, "text": text} for n, (text, _) in enumerate(CONTAMINATION_CASES)]
        + make_edge_case_rows(),
    )
    leaks = find_leaks(docs, make_df(spark, ITEM_SCHEMA, ITEMS), Matcher(), shard_words)
    actual = leaks.selectExpr(
        "document.doc_id", "item_id", "question_overlap >= 0.5", "answer_overlap >= 0.5"
    )
    assert_same_rows(
        actual,
        [
            (n, *leak)
            for n, (_, case_leaks) in enumerate(CONTAMINATION_CASES)
            for leak in case_leaks
        ],
    )


@pytest.mark.parametrize(
    ("shards_per_scan", "block_words", "scans"), [(16, 2**21, 1), (2, 1, 2)]
)
def test_shards_share_corpus_scans(
    spark, monkeypatch, shards_per_scan, block_words, scans
):
    monkeypatch.setattr(decontamination, "SHARDS_PER_SCAN", shards_per_scan)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(
        spark,
        [
            {"doc_id": n, "text": text}
            for n, (text, _) in enumerate(CONTAMINATION_CASES)
        ],
    ).coalesce(1)
    leaks = find_leaks(
        docs.mapInArrow(count_rows, docs.schema),
        make_df(spark, ITEM_SCHEMA, ITEMS),
        Matcher(),
        200,
    )
    expected = [
        (n, item_id)
        for n, (_, case_leaks) in enumerate(CONTAMINATION_CASES)
        for item_id, *_ in case_leaks
    ]
    assert_same_rows(leaks.select("document.doc_id", "item_id"), expected)
    assert rows_read.value == scans * len(CONTAMINATION_CASES)


def test_finds_quotes_across_passage_boundaries(spark):
    rows = [
        {"doc_id": offset, "text": around(f"{QUESTION} {ANSWER}", offset)}
        for offset in range(140)
    ]
    leaks = find_leaks(
        documents(spark, rows), make_df(spark, ITEM_SCHEMA, ITEMS), Matcher()
    )
    actual = leaks.select("document.doc_id", "score", "first_word", "n_words")
    assert_same_rows(actual, [(offset, 1.0, offset, 44) for offset in range(140)])


def reference_leaks(items, texts):
    """Yield leaks by computing BM25 and overlap for every item-text pair. Assumes short items and single-passage texts."""
    item_terms = [
        Counter([*itertools.pairwise(question), *itertools.pairwise(answer)])
        for question, answer in items
    ]
    doc_freq = Counter(term for tf in item_terms for term in tf)
    avg_length = sum(tf.total() for tf in item_terms) / len(item_terms)

    def bm25_weight(term, tf):
        idf = math.log(
            1 + (len(item_terms) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_length))
        )

    def count_matched_words(field, text):
        width = min(4, len(field))
        starts = [
            start
            for start in range(len(field) - width + 1)
            if contains_phrase(text, field[start : start + width])
        ]
        return len({start + offset for start in starts for offset in range(width)})

    for (doc_id, text), (item_id, tf) in itertools.product(
        enumerate(texts), enumerate(item_terms)
    ):
        question, answer = items[item_id]
        score = sum(
            bm25_weight(term, tf) for term in tf.keys() & itertools.pairwise(text)
        )
        score /= sum(bm25_weight(term, tf) for term in tf)
        question_hits = count_matched_words(question, text)
        answer_hits = count_matched_words(answer, text)
        if (
            score >= 0.25
            and 2 * question_hits >= len(question)
            and question_hits + answer_hits >= min(12, len(question + answer))
        ):
            yield doc_id, item_id, question_hits / len(question), answer_hits / len(
                answer
            ), score


def test_leaks_match_reference_implementation(spark):
    rng = random.Random(5)

    def sample_words(min_words, max_words):
        return rng.choices("abcdefghij", k=rng.randint(min_words, max_words))

    items = [(sample_words(3, 22), sample_words(1, 8)) for _ in range(40)]
    quotes = [
        [*question, *sample_words(0, 2), *answer] for question, answer in items * 4
    ]
    texts = [
        sample_words(0, 12)
        + [word for word in quote if rng.random() > 0.08]
        + sample_words(0, 12)
        for quote in quotes
    ]
    docs = documents(
        spark, [{"doc_id": n, "text": " ".join(text)} for n, text in enumerate(texts)]
    )
    items_df = make_df(
        spark, ITEM_SCHEMA, [(n, *map(" ".join, item)) for n, item in enumerate(items)]
    )
    columns = (
        "document.doc_id",
        "item_id",
        "question_overlap",
        "answer_overlap",
        "score",
    )
    actual = sorted(find_leaks(docs, items_df, Matcher()).select(*columns).collect())
    expected = list(reference_leaks(items, texts))
    assert 40 < len(expected) < 160 and np.array(actual) == pytest.approx(
        np.array(expected), abs=1e-4
    )


def test_report_breaks_ties_by_highest_item_id(spark):
    items = make_df(
        spark, ITEM_SCHEMA, [(item_id, QUESTION, ANSWER) for item_id in (4, 9, None)]
    )
    report = leak_report(
        documents(spark, [{"doc_id": 1, "text": QUESTION}]), items, Matcher()
    )
    assert report.select("n_items", "item_id").collect() == [(3, 9)]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, at_scale):
    contaminated_rows = [
        {"doc_id": 2000, "text": QUESTION},
        {"text": QUESTION},
        {"text": QUESTION},
    ]
    clean_df = drop_contaminated_documents(
        documents(spark, make_edge_case_rows() + contaminated_rows),
        make_df(spark, ITEM_SCHEMA, ITEMS),
        Matcher(),
    )
    assert_same_rows(clean_df, documents(spark, make_edge_case_rows()))


def test_empty_inputs_produce_no_leaks(spark):
    report = leak_report(
        documents(spark, [{"doc_id": 1, "text": QUESTION}]),
        make_df(spark, ITEM_SCHEMA, []),
        Matcher(),
    )
    assert [tuple(row) for row in report.collect()] == [(1, False, 0, None, 0, 0, 0)]
    assert (
        leak_report(
            documents(spark, []), make_df(spark, ITEM_SCHEMA, ITEMS), Matcher()
        ).collect()
        == []
    )


def test_completion_items_use_passage_suffix_as_answer(spark):
    items = build_completion_items(
        make_df(spark, jobs.SCHEMAS["benchmark"], [(1, "a b\nc d"), (2, ""), (3, None)])
    )
    assert_same_rows(items, [(1, "a b c", "d"), (2, "", ""), (3, None, None)])


def test_job_flags_documents_containing_benchmark_passages(spark, data_dir):
    passages = [
        row.text for row in jobs.read_table(spark, data_dir, "benchmark").collect()
    ]
    docs = jobs.read_table(spark, data_dir, "documents").collect()
    expected = [
        (row.doc_id, any(passage in row.text for passage in passages)) for row in docs
    ]
    assert_same_rows(
        jobs.benchmark_leaks(spark, data_dir).select("doc_id", "contaminated"), expected
    )
