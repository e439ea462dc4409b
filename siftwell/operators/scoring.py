"""Per-field BM25 relevance scoring (Robertson and Zaragoza, 2009) with field weights."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
)

from siftwell.functions.terms import Term
from siftwell.operators.evaluation import evaluate_once
from siftwell.plans.scope import Scope
from siftwell.schema import Field, Index

# BM25 parameters: K1 controls term frequency saturation, and B controls document length normalization.
K1 = 1.2
B = 0.75

# Columns holding the inputs of the score calculation.
INTERMEDIATE_COLUMNS = ("_statistics", "_counts")

_SCORE_COMPONENT_TYPE = "struct<field:string,term:string,tf:bigint,df:bigint,len:bigint,idf:double,contribution:double>"


@dataclass(frozen=True)
class CorpusStatistics:
    """Precomputed statistics for the whole corpus. Document frequencies are keyed by (field name, term)."""

    documents: int
    mean_lengths: Mapping[str, float]
    frequencies: Mapping[tuple[str, str], int]


def idf_sql(doc_frequency: str, doc_count: str) -> str:
    """Return SQL for the inverse document frequency of a term found in `doc_frequency` of `doc_count` documents."""
    return f"ln(1 + ({doc_count} - {doc_frequency} + 0.5D) / ({doc_frequency} + 0.5D))"


def saturation_sql(tf: str, length: str, mean_length: str) -> str:
    """Return SQL for the saturated term frequency of `tf` > 0 in `length` tokens. Multiply by IDF to get BM25."""
    return f"({K1 + 1}D / (1 + {K1}D * ({1 - B}D + {B}D * {length} / {mean_length}) / {tf}))"


def document_boost(index: Index) -> Column:
    """Return the multiplier applied to a document's text score."""
    default = lit(float(index.default_score or 1))
    return coalesce(index.score_column, default) if index.score_column else default


def round_score(score: str) -> Column:
    """Return the score as a sort key with nine-decimal precision, so floating-point noise does not break ties."""
    return expr(f"rint({score} * 1e9)")


class Scorer:
    """Computes BM25 scores for the terms of one search.

    One aggregation over the corpus produces a single row of statistics. Matches are then scored row by row, so
    no text or tokens are shuffled. All input DataFrames must have the columns from `Scope.with_derived`.
    """

    def __init__(self, scope: Scope, terms: Sequence[tuple[Field, Term]]) -> None:
        self._scope = scope
        self._terms = list(dict.fromkeys(terms))
        self._fields = list(dict.fromkeys(field for field, _ in self._terms))

    @property
    def plain_words(self) -> list[str]:
        """The terms that match only their exact spelling."""
        return [term.text for _, term in self._terms if _is_exact_term(term)]

    def statistics(
        self,
        corpus: DataFrame,
        is_match: Column,
        precomputed: CorpusStatistics | None = None,
    ) -> Column:
        """Return a struct of the `matches` count, each field's mean length, and each term's document frequency and IDF.

        Given `precomputed` statistics for `plain_words`, `corpus` only needs to include the matches and the documents
        that contain a query term.
        """
        doc_count = (
            lit(precomputed.documents).cast("bigint") if precomputed else count("*")
        )
        aggregates = [doc_count.alias("documents"), count_if(is_match).alias("matches")]
        for field_idx, field in enumerate(self._fields):
            mean_length = (
                lit(precomputed.mean_lengths.get(field.name, 0.0))
                if precomputed
                else avg(self._length(field))
            )
            aggregates.append(mean_length.alias(f"length_{field_idx}"))
        for term_idx, (field, term) in enumerate(self._terms):
            if precomputed and _is_exact_term(term):
                doc_frequency = lit(
                    precomputed.frequencies.get((field.name, term.text), 0)
                ).cast("bigint")
            else:
                doc_frequency = count_if(self._scope.text(field).has(term))
            aggregates.append(doc_frequency.alias(f"df_{term_idx}"))
        idf_exprs = [
            f"{idf_sql(f'df_{term_idx}', 'documents')} AS idf_{term_idx}"
            for term_idx in range(len(self._terms))
        ]
        return (
            corpus.select(*aggregates)
            .selectExpr("*", *idf_exprs)
            .selectExpr("struct(*)")
            .scalar()
        )

    def score(self, matches: DataFrame, statistics: Column) -> DataFrame:
        """Add `text_score`, `score` and the `INTERMEDIATE_COLUMNS` to the matches."""
        counts = [
            self._length(field).alias(f"length_{field_idx}")
            for field_idx, field in enumerate(self._fields)
        ]
        for term_idx, (field, term) in enumerate(self._terms):
            counts.append(self._scope.text(field).count(term).alias(f"tf_{term_idx}"))
        text_score = expr(
            " + ".join(["0D", *map(self._contribution, range(len(self._terms)))])
        )
        # The literal keeps the struct from being empty when a search has no terms.
        with_counts = evaluate_once(
            matches, _statistics=statistics, _counts=struct(lit(0), *counts)
        )
        score = col("text_score") * document_boost(self._scope.index)
        return evaluate_once(with_counts, text_score=text_score).withColumn(
            "score", score
        )

    def explanation(self) -> Column:
        """Return the score contribution of each matching (field, term) pair, using the `INTERMEDIATE_COLUMNS`."""
        components = []
        for term_idx, (field, term) in enumerate(self._terms):
            length = f"_counts.length_{self._fields.index(field)}"
            metrics = [
                f"_counts.tf_{term_idx}",
                f"_statistics.df_{term_idx}",
                length,
                f"_statistics.idf_{term_idx}",
            ]
            metrics.append(self._contribution(term_idx))
            components.append(
                struct(lit(field.name), lit(term.text), *map(expr, metrics)).cast(
                    _SCORE_COMPONENT_TYPE
                )
            )
        return F.filter(
            array(*components).cast(f"array<{_SCORE_COMPONENT_TYPE}>"),
            lambda component: component["tf"] > 0,
        )

    def _length(self, field: Field) -> Column:
        return self._scope.text(field).length()

    def _contribution(self, term_idx: int) -> str:
        field, _ = self._terms[term_idx]
        tf = f"_counts.tf_{term_idx}"
        field_idx = self._fields.index(field)
        saturated_tf = saturation_sql(
            tf, f"_counts.length_{field_idx}", f"_statistics.length_{field_idx}"
        )
        return f"IF({tf} > 0, {float(field.weight)}D * _statistics.idf_{term_idx} * {saturated_tf}, 0D)"


def _is_exact_term(term: Term) -> bool:
    return term.spellings == (term.text,)
