"""Saved phrase searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    when,
)

from siftwell.functions.text import tokens
from siftwell.operators.joins import join_small_side
from siftwell.sources.sizes import repartition_if_small


def phrase_counts(
    searches: DataFrame, documents: DataFrame, row_id: str, fields: Sequence[str]
) -> DataFrame:
    """Count the documents containing each search's `query_text` phrase, per field (`in_<field>`) and in any (`total`).

    Empty text matches a null field. Each token is first joined to the lengths of the phrases that start with it. Only
    n-grams of those lengths are then looked up, so the cost does not grow with the number of phrases that share a
    first word.
    """
    # Tokens are never empty, so the empty token is a safe null sentinel on both sides of the join.
    null_phrase = array(lit(""))
    parsed = searches.select(
        "search_id",
        when(col("query_text") == "", null_phrase)
        .otherwise(tokens("query_text"))
        .alias("_words"),
    ).selectExpr(
        "search_id",
        "_words",
        "IF(size(_words) > 0, array_join(_words, ' '), NULL) AS phrase",
    )
    phrases = parsed.where("phrase IS NOT NULL")
    phrase_starts = phrases.selectExpr(
        "_words[0] AS _opening", "size(_words) AS _length"
    ).distinct()

    field_tokens = array(
        *(when(isnull(field), null_phrase).otherwise(tokens(field)) for field in fields)
    )
    token_windows = (
        repartition_if_small(documents.select(row_id, *fields))
        .withColumn("_longest", phrases.selectExpr("max(size(_words))").scalar())
        .select(row_id, "_longest", posexplode(field_tokens).alias("_field", "_tokens"))
        .selectExpr("*", "posexplode(_tokens) AS (_place, _opening)")
        .selectExpr(
            f"`{row_id}`",
            "_field",
            "_opening",
            "slice(_tokens, _place + 1, _longest) AS _ahead",
        )
    )
    ngrams = join_small_side(
        token_windows, phrase_starts, ["_opening"], [row_id]
    ).selectExpr(
        f"`{row_id}`", "_field", "array_join(slice(_ahead, 1, _length), ' ') AS phrase"
    )
    matches = join_small_side(
        ngrams, phrases.select("phrase"), ["phrase"], [row_id], "left_semi"
    )

    count_columns = [f"in_{field}" for field in fields]
    counts = (
        matches.groupBy("phrase", row_id)
        .agg(
            *(
                expr(f"bool_or(_field = {position})").alias(name)
                for position, name in enumerate(count_columns)
            )
        )
        .groupBy("phrase")
        .agg(
            *(count_if(name).alias(name) for name in count_columns),
            expr("count(*) AS total"),
        )
    )
    return (
        parsed.join(counts, "phrase", "left")
        .select("search_id", *count_columns, "total")
        .fillna(0)
    )
