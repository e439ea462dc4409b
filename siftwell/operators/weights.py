"""Learning text field weights from click feedback.

Clicks are modelled by logistic regression with one feature per field: the fraction of distinct query words that
the field contains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_intersect, expr, lit, size

from siftwell.functions.text import token_set, tokens
from siftwell.operators.joins import join_small_side
from siftwell.schema import Index
from siftwell.sources.scratch import pin

_MAX_ITERATIONS = 100
# Fitting stops when the next Newton step is predicted to reduce the mean loss by less than this.
_TOLERANCE = 1e-7


def aggregate_click_feedback(
    feedback: DataFrame, searches: DataFrame, index: Index, documents: DataFrame
) -> DataFrame:
    """Aggregate feedback into training data: `examples` and `positives` for each distinct feature vector `shares`.

    Feedback has `feedback_id`, `search_id`, the document id and `clicked`. It is pre-aggregated by search and document
    before being joined to any text. Features are ratios of small integers, so the result stays small regardless of
    feedback volume.
    """
    id_column = index.id_column
    text_columns = [field.column for field in index.text_fields]
    click_counts = (
        feedback.where("clicked IS NOT NULL")
        .select("feedback_id", "search_id", id_column, "clicked")
        .distinct()
        .groupBy("search_id", id_column)
        .agg(expr("count(*) AS examples"), expr("count_if(clicked) AS positives"))
    )
    query_words = searches.select(
        "search_id", token_set("query_text").alias("_words")
    ).where("size(_words) > 0")
    impressions = join_small_side(
        click_counts, query_words, ["search_id"], [id_column]
    ).join(documents.select(id_column, *text_columns), id_column)
    features = array(
        *(
            size(array_intersect(tokens(column), "_words")) / size("_words")
            for column in text_columns
        )
    )
    return impressions.groupBy(features.alias("shares")).agg(
        expr("sum(examples) AS examples"), expr("sum(positives) AS positives")
    )


def fit_field_weights(
    training_data: DataFrame, field_names: Sequence[str]
) -> DataFrame:
    """Fit the logistic regression and return the result as a single row.

    The row has `examples`, `positives`, `intercept`, `<name>_weight` for each field, and the mean `log_loss`. With no
    training examples, every column except the counts is null.
    """
    training_data = pin(training_data)
    columns = ["intercept", *(f"{name}_weight" for name in field_names), "log_loss"]
    fit = (
        None
        if training_data.isEmpty()
        else _minimize_loss(training_data, len(field_names) + 1)
    )
    values = [*map(float, fit.coefficients), fit.loss] if fit else [None] * len(columns)
    return training_data.select(
        expr("coalesce(sum(examples), 0) AS examples"),
        expr("coalesce(sum(positives), 0) AS positives"),
        *(
            lit(value).cast("double").alias(name)
            for name, value in zip(columns, values)
        ),
    )


def with_learned_weights(index: Index, learned_weights: DataFrame) -> Index:
    """Return the index with the weights from `fit_field_weights`. Negative weights are clipped to 0."""
    row = learned_weights.first()
    weights = {field.name: row[f"{field.name}_weight"] for field in index.text_fields}
    return index.with_weights(
        {
            name: max(weight, 0.0)
            for name, weight in weights.items()
            if weight is not None
        }
    )


@dataclass(frozen=True)
class _FitState:
    """Optimizer state: the coefficients, their mean loss, the next Newton step and its predicted loss reduction."""

    coefficients: np.ndarray
    loss: float
    step: np.ndarray
    gain: float


def _minimize_loss(training_data: DataFrame, num_coefficients: int) -> _FitState:
    """Minimize the log loss with Newton's method, halving any step that does not reduce it."""
    best = _evaluate_loss(training_data, np.zeros(num_coefficients))
    damping = 1.0
    for _ in range(_MAX_ITERATIONS):
        if best.gain * damping < _TOLERANCE:
            break
        trial = _evaluate_loss(training_data, best.coefficients + damping * best.step)
        best, damping = (trial, 1.0) if trial.loss < best.loss else (best, damping / 2)
    return best


def _evaluate_loss(training_data: DataFrame, coefficients: np.ndarray) -> _FitState:
    """Compute the loss, gradient and Hessian in one Spark aggregation, then solve for the Newton step."""
    features = ["1D", *(f"shares[{i}]" for i in range(len(coefficients) - 1))]
    margin = " + ".join(
        f"{float(weight)!r}D * {feature}"
        for weight, feature in zip(coefficients, features)
    )
    gradient_exprs = [
        f"sum((examples * p - positives) * {feature})" for feature in features
    ]
    hessian_exprs = [
        f"sum(examples * p * (1 - p) * {x_i} * {x_j})"
        for x_i in features
        for x_j in features
    ]
    totals = (
        training_data.selectExpr("*", f"{margin} AS z")
        .selectExpr("*", "1 / (1 + exp(-z)) AS p")
        .selectExpr(
            "sum(examples) AS examples",
            "sum(examples * (greatest(z, 0) + log1p(exp(-abs(z)))) - positives * z) AS loss",
            f"array({', '.join(gradient_exprs)}) AS gradient",
            f"array({', '.join(hessian_exprs)}) AS hessian",
        )
        .first()
    )
    gradient = np.array(totals.gradient) / totals.examples
    hessian = np.array(totals.hessian).reshape(len(features), -1) / totals.examples
    # Use least squares because a feature that is constant across all examples makes the Hessian singular.
    step = np.linalg.lstsq(hessian, -gradient, rcond=1e-12)[0]
    return _FitState(
        coefficients, totals.loss / totals.examples, step, float(-gradient @ step) / 2
    )
