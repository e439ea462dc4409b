"""Tests for language identification: error-correcting output codes, decoding and held-out accuracy."""

import itertools
import math
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from siftwell.llm import jobs
from siftwell.llm.language import (
    MAX_LANGUAGES,
    LanguageIdentifier,
    fit_identifier,
    make_codewords,
    ngram_features,
)
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        {"text": generate_text(seed, 80, lang), "lang": lang}
        for lang in SYLLABLES
        for seed in range(30)
    ]
    return fit_identifier(documents(spark, rows + make_edge_case_rows()))


def identify_languages(spark, identifier, texts):
    docs = documents(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    )
    return [
        row[1]
        for row in sorted(docs.select("doc_id", identifier.identify("text")).collect())
    ]


@pytest.mark.parametrize("count", [2, 3, 4, 6, 7, 20, 64])
def test_min_hamming_distance_exceeds_half_codeword_length(count):
    codewords = make_codewords(count)
    assert (
        min(
            (left != right).sum()
            for left, right in itertools.combinations(codewords, 2)
        )
        > codewords.shape[1] / 2
    )


def test_decode_corrects_single_bit_errors():
    codewords = make_codewords(4)
    decoder = LanguageIdentifier(
        tuple("abcd"), codewords, np.full(codewords.shape, 1 / 7), np.zeros(0)
    )
    for language, codeword in enumerate(codewords):
        margins = 3 * codeword * (1 - 2 * np.eye(7))
        assert decoder.decode(margins).argmax(axis=1).tolist() == [language] * 7


def test_decode_downweights_unreliable_bits():
    codewords = make_codewords(3)
    margins = np.array([[-3.0, -2.0, 2.0]])
    uniform_weights = np.full((3, 3), 1 / 3)
    skewed_weights = np.tile([0.1, 0.45, 0.45], (3, 1))
    assert (
        LanguageIdentifier(tuple("abc"), codewords, uniform_weights, np.zeros(0))
        .decode(margins)
        .argmax()
        != 0
    )
    assert (
        LanguageIdentifier(tuple("abc"), codewords, skewed_weights, np.zeros(0))
        .decode(margins)
        .argmax()
        == 0
    )


def test_identifies_unseen_texts_without_truncation(spark, identifier):
    texts = [
        generate_text(500, 6, "aa"),
        generate_text(501, 40, "bb").upper(),
        generate_text(502, 300, "aa") + generate_text(503, 200_000, "cc"),
    ]
    predictions = identify_languages(spark, identifier, texts)
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "cc"]
    assert all(0.9 < row.score <= 1 and not row.ambiguous for row in predictions)


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert set(
        identify_languages(spark, identifier, [None, "", " \n", "12 ?! 😀"])
    ) == {("und", 0.0, True)}


def test_mixed_language_text_can_be_ambiguous(spark, identifier):
    mixed_texts = [
        f"{generate_text(1, n_words, 'aa')} {generate_text(2, 200 - n_words, 'bb')}"
        for n_words in range(201)
    ]
    flags = [
        row.ambiguous for row in identify_languages(spark, identifier, mixed_texts)
    ]
    assert any(flags) and not any(flags[:20] + flags[-20:])


def test_handles_single_language_and_empty_inputs(spark):
    monolingual_model = fit_identifier(
        documents(spark, [{"text": "kalo", "lang": "aa"}])
    )
    assert identify_languages(spark, monolingual_model, ["anything"]) == [
        ("aa", 1.0, False)
    ]
    assert identify_languages(
        spark, fit_identifier(documents(spark, [])), ["anything"]
    ) == [("und", 0.0, True)]
    assert identify_languages(spark, monolingual_model, []) == []


def test_duplicates_and_rows_without_letters_do_not_displace_training_examples(spark):
    rows = [
        {"text": generate_text(seed, 40, lang), "lang": lang}
        for lang in ("aa", "bb")
        for seed in range(40)
    ]
    minority_rows = [
        {"text": text, "lang": "cc"}
        for text in (
            generate_text(1, 40, "cc"),
            generate_text(2, 40, "cc"),
            None,
            "123",
        )
    ]
    baseline, with_duplicates = (
        fit_identifier(documents(spark, rows + minority_rows * copies), max_examples=30)
        for copies in (1, 2000)
    )
    assert with_duplicates.languages == ("aa", "bb", "cc") and np.array_equal(
        baseline.weights, with_duplicates.weights
    )
    assert [
        row.lang_pred
        for row in identify_languages(
            spark, with_duplicates, [generate_text(3, 40, "cc")]
        )
    ] == ["cc"]


def reference_scores(identifier, text):
    """Compute each language's score with explicit loops over n-grams and weighted codeword bits."""
    data = (
        b" "
        + "".join(
            f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
        ).encode()
    )
    ngrams = Counter(
        data[max(end - size, 0) : end]
        for end in range(2, len(data) + 1)
        for size in range(1, 5)
    )
    counts = np.zeros(len(identifier.weights))
    for ngram, count in ngrams.items():
        counts[int.from_bytes(ngram) * 0x9E3779B1 % 2**32 * len(counts) >> 32] += count
    margins = np.sqrt(counts / counts.sum()) @ identifier.weights
    losses = [
        sum(
            weight * math.log1p(math.exp(-bit * margin))
            for weight, bit, margin in zip(weights, bits, margins)
        )
        for weights, bits in zip(identifier.reliability, identifier.codewords)
    ]
    return [
        math.exp(-2 * loss) / sum(math.exp(-2 * other) for other in losses)
        for loss in losses
    ]


def test_predictions_match_reference_implementation(spark, identifier):
    texts = [
        f"{generate_text(1, n_words, 'aa')}, 12 {generate_text(2, 9 - n_words, 'cc').upper()}!"
        for n_words in range(10)
    ]
    texts.append(f"{generate_text(3, 90_000, 'bb')} {generate_text(4, 60_000, 'aa')}")
    for text, row in zip(
        texts, identify_languages(spark, identifier, texts), strict=True
    ):
        score, language = max(
            zip(reference_scores(identifier, text), identifier.languages)
        )
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-4))


def test_breaks_ties_by_language_sort_order(spark, identifier):
    zero_weight_model = LanguageIdentifier(
        ("xx", "yy"), make_codewords(2), np.ones((2, 1)), 0 * identifier.weights[:, :1]
    )
    assert identify_languages(spark, zero_weight_model, ["kalo"]) == [("xx", 0.5, True)]


def test_ngram_features_peak_memory_is_bounded_for_long_text():
    text = pa.array(["kalo mina " * 2_000_000])
    tracemalloc.start()
    ngram_features(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * text.nbytes


def test_rejects_high_cardinality_label_column(spark):
    labelled = spark.range(MAX_LANGUAGES + 1).selectExpr(
        "string(id) AS lang", "'kalo' AS text"
    )
    with pytest.raises(ValueError, match="different values"):
        fit_identifier(labelled)


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = jobs.language_predictions(spark, data_dir).join(
        jobs.read_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        predictions.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
