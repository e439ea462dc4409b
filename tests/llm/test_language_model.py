"""Tests for the attention network against an unbatched reference, and for corpus scores against direct token counts."""

import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from siftwell.llm.attention import STRIDE, AttentionNetwork, Chunks
from siftwell.llm.jobs import VOCABULARY_FILE, language_model_scores
from siftwell.llm.language_model import score_corpus
from siftwell.llm.optimizer import Adam
from siftwell.llm.subwords import EncodedTexts, Subwords
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    ascii_lowercase_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, column

NETWORK = AttentionNetwork(n_inputs=6, width=8, n_outputs=6)
ROWS = [
    {"doc_id": n, "text": generate_text(n, 300, "aa" if n % 2 else "bb")}
    for n in range(200)
] + make_edge_case_rows()


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@pytest.fixture(scope="module")
def subwords(vocabulary):
    return Subwords.load(vocabulary)


@pytest.fixture(scope="module")
def trained(spark, vocabulary):
    docs = (
        documents(spark, ROWS)
        .withColumn("held_out", col("doc_id") % 7 == 0)
        .repartition(2)
    )
    return score_corpus(docs, vocabulary)


def reference_log_probs(weights, inputs, position):
    """Compute the log-probabilities at `position` using causal attention within its window."""
    context = weights.embeddings[
        inputs[max(position // STRIDE - 1, 0) * STRIDE : position + 1]
    ]
    attention = np.exp(
        context @ (context[-1] @ weights.query)
        + weights.distance_bias[: len(context)][::-1]
    )
    logits = (
        context[-1] + attention @ (context @ weights.value) / attention.sum()
    ) @ weights.output
    return logits - np.log(np.exp(logits).sum())


def test_batched_log_probs_match_causal_reference():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 8, 9, 45, 3])
    inputs, targets = rng.integers(6, size=(2, lengths.sum()))
    parameters = 4 * NETWORK.initial_parameters(0)
    expected = []
    for input_ids, target_ids in zip(
        *(np.split(values, np.cumsum(lengths)[:-1]) for values in (inputs, targets))
    ):
        scores = [
            reference_log_probs(NETWORK.weights(parameters), input_ids, i)[
                target_ids[i]
            ]
            for i in range(len(input_ids))
        ]
        expected += [
            sum(scores[start : start + STRIDE])
            for start in range(0, len(input_ids), STRIDE)
        ]
    actual = NETWORK.log_probabilities(
        parameters, Chunks.of(inputs, targets, lengths), batch_chunks=3
    )
    assert actual == pytest.approx(expected, rel=0.005)


def test_gradients_match_finite_differences():
    chunks = Chunks.of(
        *np.random.default_rng(1).integers(6, size=(2, 50)), np.array([30, 20])
    )
    parameters = 3 * NETWORK.initial_parameters(1).astype(np.float64)

    def loss(values):
        return -NETWORK.log_probabilities(values, chunks).sum() / 50

    numerical_grad = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-5
        for step in 1e-5 * np.eye(len(parameters))
    ]
    for actual, expected in zip(
        *map(
            NETWORK.weights,
            (NETWORK.gradient(parameters, chunks), np.array(numerical_grad)),
        )
    ):
        assert np.linalg.norm(actual - expected) < 0.02 * np.linalg.norm(expected)


def test_attention_learns_delayed_copy_task():
    inputs = np.random.default_rng(2).integers(6, size=2000)
    chunks = Chunks.of(inputs, np.roll(inputs, 5), np.array([2000]))
    parameters = NETWORK.initial_parameters(2)
    optimizer = Adam(parameters, 0.03)
    for _ in range(200):
        optimizer.step(NETWORK.gradient(parameters, chunks))
    assert NETWORK.log_probabilities(parameters, chunks).sum() / 2000 > -0.2


def test_subword_encoding_round_trips_normalized_text(subwords):
    texts = EncodedTexts.from_block(
        EncodedTexts.of(pa.array(EDGE_CASE_TEXTS), subwords).to_block()
    )
    ids, _ = texts.sequences(np.arange(len(EDGE_CASE_TEXTS)), subwords.end)
    id_to_token = {rank: token for token, rank in subwords.ranks.items()} | {
        subwords.end: b"\n"
    }
    expected = "".join(
        "".join(f" {word}" for word in ascii_lowercase_words(text)) + "\n"
        for text in EDGE_CASE_TEXTS
    )
    assert b"".join(map(id_to_token.get, ids.tolist())).decode() == expected


def test_unigram_statistics_match_reference_counts(trained):
    texts = [
        (row.get("doc_id"), [*ascii_lowercase_words(row.get("text")), None])
        for row in ROWS
    ]
    texts = [
        (doc_id, doc_id is not None and doc_id % 7 == 0, tokens)
        for doc_id, tokens in texts
    ]
    counts = Counter(
        token for _, held_out, tokens in texts if not held_out for token in tokens
    )
    total, expected = counts.total(), []
    for doc_id, held_out, tokens in texts:
        unigram_score = math.fsum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
                unigram_score,
            )
        )
    assert_same_rows(trained[0].drop("score", "n_subwords"), expected)


def test_score_depends_only_on_normalized_text(trained, subwords):
    scores, model = trained
    rows = scores.collect()
    assert all(-math.inf < row.score < 0 for row in rows)
    (standalone_score,), _ = model.score(
        EncodedTexts.of(
            pa.array([ROWS[14]["text"].upper().replace("Ü", "ü")]), subwords
        )
    )
    assert [row.score for row in rows if row.doc_id == 14] == [
        pytest.approx(standalone_score, rel=1e-5)
    ]


def test_model_is_independent_of_partitioning_and_held_out_rows(
    spark, trained, vocabulary
):
    train_df = (
        documents(spark, ROWS[::-1])
        .where("NOT doc_id % 7 <=> 0")
        .withColumn("held_out", lit(False))
    )
    scores, model = score_corpus(train_df.repartition(32), vocabulary)
    assert np.array_equal(model.parameters, trained[1].parameters)
    assert column(scores, "score") == pytest.approx(
        column(trained[0].where("NOT held_out"), "score"), rel=1e-5
    )


def test_unset_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        language_model_scores(spark, "unread")


def test_unseen_text_scores_higher_than_corrupted_variants(trained, subwords):
    aa_words = generate_text(900, 300, "aa").split()
    bb_words = generate_text(901, 300, "bb").split()
    interleaved = [word for pair in zip(aa_words, bb_words) for word in pair]
    scrambled = [
        "".join(random.Random(0).sample(word, len(word)))
        for word in aa_words + bb_words
    ]
    texts = pa.array(
        [" ".join(words) for words in (aa_words + bb_words, interleaved, scrambled)]
    )
    original_score, interleaved_score, scrambled_score = trained[1].score(
        EncodedTexts.of(texts, subwords)
    )[0]
    assert original_score > interleaved_score > scrambled_score


def test_held_out_texts_are_excluded_from_training(spark, vocabulary):
    docs = documents(spark, [{"doc_id": 1, "text": "kalo kalo"}]).withColumn(
        "held_out", lit(True)
    )
    scores, model = score_corpus(docs, vocabulary)
    empty_scores, untrained = score_corpus(docs.limit(0), vocabulary)
    assert [row[:6] for row in scores.collect()] == [
        (1, True, 3, 0, 0, 0.0)
    ] and empty_scores.collect() == []
    assert np.array_equal(model.parameters, untrained.parameters)
    assert np.array_equal(model.log_share, untrained.log_share)
