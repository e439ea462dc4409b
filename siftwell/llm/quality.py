"""Quality classifier using kernel ridge regression on document statistics, with probability calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size linear model, so each
task accumulates its own normal equations and all labelled rows are used. The sums are tracked per fold, which gives
every labelled row an out-of-fold score. Isotonic regression maps these scores to the fraction of positive labels.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
)

from siftwell.llm.repetition import measure_repetition
from siftwell.llm.tasks import Batches, Columns, sum_over_tasks, text_function
from siftwell.llm.texts import Texts
from siftwell.sources.scratch import materialize

STATISTICS = (
    "log_words",
    "shortness",
    "log_word_length",
    "log_line_words",
    "short_words",
    "symbols",
    "capitals",
    "digits",
    "stops",
    "exclamations",
    "repeat_words",
    "dup_line_chars",
)

_FOLDS = 5
# Histogram bin edges for calibrating ridge scores. Out-of-range scores fall into the first and last bins.
_BIN_EDGES = np.linspace(-0.5, 1.5, 401)


def document_statistics(text: Column | str) -> Column:
    """Return a struct column of `STATISTICS` computed over the full text. Null is treated as empty text.

    A task needs memory of about 26 times the size of its longest text.
    """
    return text_function(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text)


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel. The last feature is a bias term of 1."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, bandwidths: np.ndarray, count: int, seed: int
    ) -> FourierFeatures:
        """Sample `count` frequencies for a kernel whose standard deviation along each axis is given by `bandwidths`."""
        return cls(
            centre,
            np.random.default_rng(seed).standard_normal((len(centre), count))
            / bandwidths[:, None],
        )

    @property
    def size(self) -> int:
        """The number of features."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, samples: np.ndarray) -> np.ndarray:
        phases = (samples - self.centre) @ self.frequencies
        features = np.hstack((np.cos(phases), np.sin(phases))) / np.sqrt(
            phases.shape[1]
        )
        return np.hstack((features, np.ones((len(samples), 1))))


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Ridge scores at `knots` map to `probabilities`, with linear interpolation in between."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of label 1 from a `document_statistics` struct."""

        def predict(structs: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features(_to_feature_matrix(structs)) @ self.weights,
                    self.knots,
                    self.probabilities,
                )
            )

        return arrow_udf(predict, "double")(statistics)


def fit_quality(
    examples: DataFrame,
    n_frequencies: int = 128,
    bandwidth: float = 3.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows of `statistics` (see `document_statistics`) and `label` whose label is 0 or 1.

    `bandwidth` is the kernel width in standard deviations of each statistic. Rows with identical statistics share a
    fold to prevent leakage, but each duplicate still counts as an example. Other columns are ignored. If there are no
    labelled rows, such as with empty input, every score is 0.5.
    """
    fold = pmod(xxhash64(lit(seed), "statistics"), lit(_FOLDS)).alias("fold")
    examples = materialize(
        examples.where(col("label").isin(0, 1)).select("statistics", "label", fold)
    )

    stat_cols = [col("statistics")[name] for name in STATISTICS]
    moments = examples.agg(
        array(*map(avg, stat_cols)), array(*map(stddev_pop, stat_cols))
    ).first()
    mean, std = np.nan_to_num(np.array(list(moments), float))
    features = FourierFeatures.draw(
        mean, bandwidth * np.where(std > 1e-9, std, 1), n_frequencies, seed
    )

    equations = _compute_normal_equations(examples, features)
    total_equations = equations.sum(axis=0)
    out_of_fold_weights = [
        _solve_ridge(total_equations - held_out, ridge) for held_out in equations
    ]
    knots, probabilities = isotonic_fit(
        *_score_histogram(examples, features, out_of_fold_weights)
    )
    return QualityModel(
        features, _solve_ridge(total_equations, ridge), knots, probabilities
    )


def isotonic_fit(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators (PAVA) on bins in ascending score order. Return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack((counts, score_sums, label_sums))[counts > 0]:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, scores, labels = np.array(pools or [(1, 0, 0.5)]).T
    return scores / sizes, labels / sizes


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute the augmented matrix [Z'Z | Z'y] for each fold."""
    shape = (_FOLDS, features.size, features.size + 1)

    def aggregate_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros(shape)
        for fold, samples, labels in _split_by_fold(batches):
            design_matrix = features(samples)
            sums[fold] += design_matrix.T @ np.column_stack((design_matrix, labels))
        return sums

    return sum_over_tasks(examples, aggregate_partition, shape)


def _solve_ridge(equations: np.ndarray, ridge: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + ridge * np.eye(len(equations)), equations[:, -1]
    )


def _score_histogram(
    examples: DataFrame,
    features: FourierFeatures,
    out_of_fold_weights: list[np.ndarray],
) -> np.ndarray:
    """Return the row count, score sum and label sum for each bin of out-of-fold scores."""
    shape = (3, len(_BIN_EDGES) + 1)

    def aggregate_partition(batches: Batches) -> np.ndarray:
        sums = np.zeros(shape)
        for fold, samples, labels in _split_by_fold(batches):
            scores = features(samples) @ out_of_fold_weights[fold]
            bins = np.searchsorted(_BIN_EDGES, scores)
            sums += [
                np.bincount(bins, values, shape[1]) for values in (None, scores, labels)
            ]
        return sums

    return sum_over_tasks(examples, aggregate_partition, shape)


def _split_by_fold(batches: Batches) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        samples = _to_feature_matrix(batch["statistics"])
        labels = batch["label"].to_numpy()
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            yield fold, samples[folds == fold], labels[folds == fold]


def _to_feature_matrix(structs: pa.StructArray) -> np.ndarray:
    return np.column_stack([structs.field(name).to_numpy() for name in STATISTICS])


def _compute_statistics(strings: pa.Array) -> Columns:
    texts = Texts.of(strings)
    counts = measure_repetition(strings, ())
    words = texts.words()
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    return {
        "log_words": np.log1p(counts["n_words"]),
        "shortness": n_words**-0.5,
        "log_word_length": np.log(n_chars / n_words),
        "log_line_words": np.log(n_words / n_lines),
        "short_words": words.per_text(words.ends - words.starts <= 3) / n_words,
        "symbols": counts["n_symbols"] / n_chars,
        "capitals": texts.count(string.ascii_uppercase) / n_chars,
        "digits": texts.count(string.digits) / n_chars,
        "stops": texts.count(".,;:") / n_chars,
        "exclamations": texts.count("!?") / n_chars,
        "repeat_words": counts["n_repeat_words"] / n_words,
        "dup_line_chars": counts["dup_line_chars"] / n_chars,
    }
