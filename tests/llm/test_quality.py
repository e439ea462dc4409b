"""Tests for the quality classifier: kernel approximation, calibration and held-out accuracy."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import expr

from siftwell.llm import jobs, quality
from siftwell.llm.quality import (
    FourierFeatures,
    document_statistics,
    fit_quality,
    isotonic_fit,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def examples(spark):
    # Corrupt every third text with symbols to create low-quality examples.
    texts = [
        generate_text(n, 40 + n).replace(" ", " " if n % 3 else "$$$ ")
        for n in range(60)
    ]
    docs = documents(
        spark,
        [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
        + make_edge_case_rows(),
    )
    label = expr(
        "CASE WHEN doc_id < 60 THEN int(doc_id % 3 > 0) WHEN doc_id = 1000 THEN 7 END"
    )
    return (
        docs.withColumns({"statistics": document_statistics("text"), "label": label})
        .drop("text")
        .cache()
    )


def reference_statistics(text):
    tokens = words(text)
    lines = [line for line in text.split("\n") if words(line)]
    n_words = max(len(tokens), 1)
    n_chars = max(sum(map(len, tokens)), 1)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    char_ratios = [
        len(re.findall(f"[{chars}]", text)) / n_chars
        for chars in ("#*$%&|<>", "A-Z", "0-9", ".,;:", "!?")
    ]
    return (
        *(
            math.log1p(len(tokens)),
            n_words**-0.5,
            math.log(n_chars / n_words),
            math.log(n_words / max(len(lines), 1)),
        ),
        *(
            sum(len(token.encode()) <= 3 for token in tokens) / n_words,
            *char_ratios,
            len(repeated) / n_words,
        ),
        sum(
            (count - 1) * len("".join(words(line)))
            for line, count in Counter(lines).items()
        )
        / n_chars,
    )


def test_statistics_match_reference(spark):
    stats_df = (
        documents(spark, make_edge_case_rows())
        .select(document_statistics("text").alias("all"))
        .select("all.*")
    )
    assert_same_rows(
        stats_df,
        [reference_statistics(row.get("text") or "") for row in make_edge_case_rows()],
    )


def test_calibration_uses_out_of_fold_scores_with_duplicates_in_same_fold(
    examples, monkeypatch
):
    histograms = []
    duplicated_df = examples.union(examples).where("label <= 1")
    monkeypatch.setattr(
        quality,
        "isotonic_fit",
        lambda *sums: histograms.append(sums) or isotonic_fit(*sums),
    )
    model = fit_quality(duplicated_df, ridge=0.5)
    rows = duplicated_df.selectExpr(
        "statistics", "label", "pmod(xxhash64(0, statistics), 5)"
    ).collect()
    points, labels, folds = map(np.array, zip(*rows))
    features, scores = model.features(points), []
    for fold in range(5):
        train = features[folds != fold]
        weights = np.linalg.solve(
            train.T @ train + 0.5 * np.eye(train.shape[1]),
            train.T @ labels[folds != fold],
        )
        scores.extend(features[folds == fold] @ weights)
    counts, score_sums, _ = histograms[0]
    bins = np.split(np.sort(scores), np.cumsum(counts).astype(int)[:-1])
    assert counts.sum() == 120 and score_sums == pytest.approx(
        [bin_scores.sum() for bin_scores in bins], abs=1e-8
    )


def test_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(np.zeros(3), bandwidths, 4000, seed=0)(points)[
        :, :-1
    ]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_fit_pools_adjacent_violators():
    counts, scores, labels = np.array(
        [[2, 0, 2, 2, 1], [0.2, 0, 0.8, 1.2, 0.9], [0, 0, 2, 1, 1]]
    )
    knots, probabilities = isotonic_fit(counts, scores, labels)
    assert knots.tolist() == pytest.approx(
        [0.1, 0.5, 0.9]
    ) and probabilities.tolist() == [0, 0.75, 1]


def test_distributed_fit_matches_closed_form_ridge_solution(examples):
    model = fit_quality(examples.repartition(3), ridge=0.5)
    rows = examples.where("label <= 1").collect()
    features = model.features(np.array([row.statistics for row in rows]))
    labels = [row.label for row in rows]
    expected = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(features.shape[1]), features.T @ labels
    )
    assert model.weights == pytest.approx(expected, abs=1e-9)

    scored = examples.select("label", model.score("statistics")).collect()
    assert all(0 <= score <= 1 for _, score in scored)
    assert all(round(score) == label for label, score in scored if label in (0, 1))


@pytest.mark.parametrize(("learned", "expected"), [("false", 0.5), ("label = 1", 1.0)])
def test_empty_or_single_class_training_set_gives_constant_score(
    examples, learned, expected
):
    model = fit_quality(examples.where(learned))
    assert {row[0] for row in examples.select(model.score("statistics")).collect()} == {
        expected
    }
    assert examples.limit(0).select(model.score("statistics")).collect() == []


def test_classifies_held_out_documents_of_both_classes(spark, data_dir):
    scored_df = jobs.quality_scores(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored_df.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[0] < 0.15 and positive_rates[1] > 0.95
