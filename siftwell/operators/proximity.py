"""Evaluate multiple proximity rules against the same query terms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from siftwell.functions.proximity import Proximity, smallest_gap
from siftwell.functions.terms import Word, positions_where
from siftwell.functions.text import tokenize, tokens
from siftwell.operators.evaluation import evaluate_once


def proximity_matches(
    df: DataFrame, column: str, text: str, rules: Mapping[str, Proximity], rule_col: str
) -> DataFrame:
    """Match the terms of `text` against `column`, returning one row per input row and satisfied proximity rule.

    Adds the rule's key as `rule_col`, and the `gap`. Term positions are computed once, and the gap once per mode
    (ordered or unordered), regardless of the number of rules.
    """
    terms = tokenize(text)
    position_cols = {
        term: f"_places_{i}" for i, term in enumerate(dict.fromkeys(terms))
    }
    positions_df = evaluate_once(df, _tokens=tokens(column)).withColumns(
        {
            col_name: positions_where(col("_tokens"), Word(term).accepts)
            for term, col_name in position_cols.items()
        }
    )
    gaps = {
        f"_gap_{in_order}": smallest_gap(
            [
                col(position_cols[term])
                for term in (terms if in_order else position_cols)
            ],
            in_order,
        )
        for in_order in {rule.in_order for rule in rules.values()}
    }
    results = []
    for key, rule in rules.items():
        gap = col(f"_gap_{rule.in_order}")
        results.append(
            struct(lit(key).alias(rule_col), when(rule.allows(gap), gap).alias("gap"))
        )
    return (
        evaluate_once(positions_df, **gaps)
        .select(*df.columns, inline(array(*results)))
        .where("gap IS NOT NULL")
    )
