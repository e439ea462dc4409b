"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and one logistic classifier over hashed byte n-grams predicts each bit. Decoding
selects the codeword with the lowest loss, weighting each bit by its accuracy for that language (Escalera, Pujol and
Radeva, 2010). Training runs in a single task on a bounded sample; inference takes one pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    xxhash64,
)

from siftwell.llm.arrays import segment_offsets, segment_ids, pack, unpack
from siftwell.llm.optimizer import Adam
from siftwell.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    map_batches,
    text_function,
    slice_by_bytes,
)
from siftwell.llm.texts import Texts
from siftwell.operators.ranking import top_per_group
from siftwell.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_LETTER = r"\p{L}"
_LONGEST_NGRAM = 4
_HASH_BITS = 13
_MAX_EXHAUSTIVE_CODE = 6
_EXCERPT_CHARS = 32
_STEPS = 400
_EXAMPLES_PER_STEP = 128
_RATE = 0.1
_WEIGHT_DECAY = 1e-6


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted identifier. `codewords` (+1 or -1) and `reliability` have shape (n_languages, n_bits)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def identify(self, text: Column | str, min_margin: float = 0.2) -> Column:
        """Classify the full text and return a struct of `lang_pred`, `score` (0 to 1) and `ambiguous`.

        A prediction is ambiguous if the top two scores differ by less than `min_margin`. Ties resolve to the language
        that sorts first. Null texts, texts with no letters, and all texts if the model has no languages, return `und`
        with score 0 and are marked ambiguous. N-grams are counted in 1 MB slices, so task memory stays under ten times
        the size of the longest text.
        """

        def predict(strings: pa.Array) -> Columns:
            has_letter = (
                pc.match_substring_regex(strings, _LETTER)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            scores = (
                self.decode(ngram_features(strings) @ self.weights)
                * has_letter[:, None]
            )
            # Prepend two zero columns for "undetermined" so that a second-best score always exists.
            scores = np.pad(scores, ((0, 0), (2, 0)))
            second_best, best = np.sort(scores, axis=1)[:, -2:].T
            labels = np.array([UNDETERMINED, UNDETERMINED, *self.languages], object)
            ambiguous = (best == 0) | (best - second_best < min_margin)
            return {
                "lang_pred": labels[scores.argmax(axis=1)],
                "score": best,
                "ambiguous": ambiguous,
            }

        return text_function(
            predict, "lang_pred string, score double, ambiguous boolean"
        )(text)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins (one row per text) to per-language scores. Each output row sums to 1."""
        margins = margins.astype(np.float64)
        losses = np.logaddexp(0, -margins) @ (self.reliability * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (self.reliability * (self.codewords < 0)).T
        # Two codewords differ in about half their bits, so twice their loss difference is the per-bit log-odds.
        likelihood = np.exp(
            2 * (losses.min(axis=1, keepdims=True, initial=np.inf) - losses)
        )
        return likelihood / likelihood.sum(axis=1, keepdims=True)


def fit_identifier(
    labelled_docs: DataFrame, max_examples: int = 8000, seed: int = 0
) -> LanguageIdentifier:
    """Fit an identifier on at most `max_examples` (`text`, `lang`) rows, with an equal quota per language.

    Rows with a null language or no letters are dropped, and the rest are deduplicated. Sampling takes the lowest-hash
    texts per language, so every language with a valid text is included regardless of partitioning. Raises `ValueError`
    if the number of distinct labels exceeds `MAX_LANGUAGES` or `max_examples`. Extra columns are ignored, and empty
    input produces a model with no languages.
    """

    def fit(batches: Batches) -> Iterator[Columns]:
        model = _fit(sorted(_extract_examples(batches)), np.random.default_rng(seed))
        values = (
            list(model.languages),
            model.reliability.ravel(),
            model.weights.ravel(),
        )
        yield {
            name: [value]
            for name, value in zip(("languages", "reliability", "weights"), values)
        }

    # Augment the sample with a short excerpt of each text so the model learns to classify short inputs.
    excerpt = expr(f"substring(text, int(length(text) / 2), {_EXCERPT_CHARS})")
    sample = _balanced_sample(labelled_docs, max_examples, seed).withColumn(
        "text", explode(array("text", excerpt))
    )
    schema = "languages array<string>, reliability array<double>, weights array<float>"
    languages, reliability, weights = next(
        iter(map_batches(sample.coalesce(1), fit, schema).collect()), ([], [], [])
    )

    codewords = make_codewords(len(languages))
    weights = np.array(weights, np.float32).reshape(2**_HASH_BITS, codewords.shape[1])
    return LanguageIdentifier(
        tuple(languages), codewords, np.reshape(reliability, codewords.shape), weights
    )


def make_codewords(n_classes: int) -> np.ndarray:
    """Build codewords that differ in over half their bits: an exhaustive code for few classes, otherwise Hadamard."""
    classes = np.arange(n_classes)[:, None]
    if n_classes <= _MAX_EXHAUSTIVE_CODE:
        bits = np.arange(1, 2**n_classes // 2) >> classes
    else:
        bits = np.bitwise_count(
            np.arange(1, 2 ** (n_classes - 1).bit_length()) & classes
        )
    return np.where(bits & 1, 1, -1).astype(np.float32)


def _balanced_sample(
    labelled_docs: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    hashed = labelled_docs.where(isnotnull("lang")).select(
        "lang", "text", xxhash64(lit(seed), "text").alias("hash")
    )
    distinct_keys = materialize(
        hashed.where(col("text").rlike(_LETTER)).drop("text").distinct()
    )
    n_languages = distinct_keys.select("lang").distinct().count()
    max_languages = min(MAX_LANGUAGES, max_examples)
    if n_languages > max_languages:
        raise ValueError(f"lang has more than {max_languages} different values")
    sampled_keys = top_per_group(
        distinct_keys, ["lang"], ["hash"], max_examples // max(n_languages, 1)
    )
    # Safe to broadcast: at most `max_examples` hashes are sampled.
    return (
        hashed.join(broadcast(sampled_keys), ["lang", "hash"], "left_semi")
        .drop("hash")
        .distinct()
    )


def _extract_examples(batches: Batches) -> Iterator[tuple[str, bytes]]:
    """Yield the label and packed feature vector of each row."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            features = (
                pack(row, np.float32)
                for row in ngram_features(batch["text"][row_slice])
            )
            yield from zip(batch["lang"][row_slice].to_pylist(), features)


def _fit(
    labelled_examples: list[tuple[str, bytes]], rng: np.random.Generator
) -> LanguageIdentifier:
    languages, class_ids = np.unique(
        np.array([label for label, _ in labelled_examples], object), return_inverse=True
    )
    examples = [features for _, features in labelled_examples]
    codewords = make_codewords(len(languages))
    weights = _fit_bit_classifiers(examples, codewords[class_ids], rng)

    n_correct = np.ones(codewords.shape)
    for example, class_id in zip(examples, class_ids):
        n_correct[class_id] += (
            unpack(example, np.float32) @ weights * codewords[class_id] > 0
        )
    return LanguageIdentifier(
        tuple(languages),
        codewords,
        n_correct / n_correct.sum(axis=1, keepdims=True),
        weights,
    )


def ngram_features(strings: pa.Array) -> np.ndarray:
    """Return one unit vector per text: the square roots of the relative frequencies of its hashed byte n-grams."""
    texts = Texts.folded(strings)
    is_separator = texts.data <= ord("9")
    keep_mask = ~(is_separator & np.append(True, is_separator[:-1]))
    data = np.where(is_separator, 32, texts.data)[keep_mask]
    offsets = segment_offsets(
        np.array(
            [
                np.count_nonzero(mask)
                for mask in np.split(keep_mask, texts.offsets[1:-1])
            ]
        )
    )

    counts = np.zeros(len(strings) << _HASH_BITS, np.float32)
    for start in range(0, len(data), SLICE_BYTES):
        overlap_start = max(start - _LONGEST_NGRAM + 1, 0)
        stop = start + SLICE_BYTES
        for indices in _ngram_feature_indices(
            data[overlap_start:stop].astype(np.uint32),
            segment_ids(np.diff(offsets.clip(overlap_start, stop))),
        ):
            np.add.at(counts, indices[start - overlap_start :], np.float32(1))
    counts = counts.reshape(len(strings), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _ngram_feature_indices(
    data: np.ndarray, text_ids: np.ndarray
) -> Iterator[np.ndarray]:
    """For each n-gram length, yield the flattened (text, hash bucket) index of the n-gram ending at each byte."""
    row_offsets, ngrams = text_ids << _HASH_BITS, data
    text_starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
    for _ in range(_LONGEST_NGRAM):
        yield row_offsets + ((ngrams * 0x9E3779B1) >> (32 - _HASH_BITS))
        prefixes = np.roll(ngrams, 1)
        prefixes[text_starts] = 32
        ngrams = (prefixes << 8) | data


def _fit_bit_classifiers(
    examples: list[bytes], target_bits: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit one logistic regression per bit, with no intercept so that an all-zero feature vector favours no language."""
    weights = np.zeros((2**_HASH_BITS, target_bits.shape[1]), np.float32)
    optimizer = Adam(weights, _RATE)
    for _ in range(
        max(_STEPS, 3 * len(examples) // _EXAMPLES_PER_STEP) if target_bits.size else 0
    ):
        batch_indices = rng.integers(len(examples), size=_EXAMPLES_PER_STEP)
        features = np.stack(
            [unpack(examples[index], np.float32) for index in batch_indices]
        )
        errors = (np.tanh(features @ weights / 2) - target_bits[batch_indices]) / 2
        optimizer.step(
            features.T @ errors / len(batch_indices) + _WEIGHT_DECAY * weights
        )
    return weights
