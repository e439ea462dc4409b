"""Frequent term detection and vocabulary size estimation, without shuffling the full vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from siftwell.functions.text import token_set
from siftwell.operators.joins import join_small_side
from siftwell.sources.scratch import materialize
from siftwell.sources.sizes import repartition_if_small

# The pilot sample is sized so that a term at the frequency threshold is expected in this many sampled documents. The
# probability that it appears in fewer than half as many, and is missed, is below exp(-PILOT_SAMPLE_HITS / 8).
PILOT_SAMPLE_HITS = 400
# The vocabulary size estimate has a relative standard error of 1 / sqrt(SKETCH_BUCKETS), or 0.8%.
SKETCH_BUCKETS = 2**14


def find_frequent_terms(rows: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return terms in at least a `min_support` fraction of documents, with `documents`, `total` and `vocabulary`.

    A pilot sample selects candidate terms. One full pass then counts the candidates exactly and hashes every term into
    one of `SKETCH_BUCKETS` buckets, whose minimum hashes estimate the vocabulary size. Each task therefore shuffles at
    most one row per candidate and one per bucket, regardless of how many distinct terms it reads.
    """
    if not 0 < min_support <= 1:
        raise ValueError(
            f"the share must be above 0 and at most 1, unlike {min_support}"
        )
    texts = rows.select(column)
    doc_count = rows.count()
    sample_fraction = min(1.0, PILOT_SAMPLE_HITS / (min_support * max(doc_count, 1)))
    sample_counts = (
        _terms(texts.sample(sample_fraction, seed=0), column).groupBy("term").count()
    )
    frequent_in_sample = sample_counts.where(
        col("count") >= min_support * doc_count * sample_fraction / 2
    )
    candidates = materialize(
        frequent_in_sample.selectExpr("term", "true AS is_candidate")
    )

    flagged_terms = join_small_side(
        _terms(texts, column), candidates, ["term"], ["text_hash"], "left"
    )
    bucket = pmod(xxhash64("term"), lit(SKETCH_BUCKETS)).alias("cell")
    groups = flagged_terms.groupBy(
        when(col("is_candidate"), col("term")).alias("candidate"), bucket
    )
    sketch = materialize(
        groups.agg(
            count("*").alias("documents"), F.min(xxhash64("term")).alias("least")
        )
    )
    return sketch.where(
        isnotnull("candidate") & (col("documents") >= doc_count * min_support)
    ).select(
        col("candidate").alias("term"),
        "documents",
        lit(doc_count).cast("bigint").alias("total"),
        _estimate_distinct_terms(sketch).scalar().alias("vocabulary"),
    )


def _terms(texts: DataFrame, column: str) -> DataFrame:
    hashed = repartition_if_small(texts).select(
        col(column).alias("text"), xxhash64(column).alias("text_hash")
    )
    return hashed.select("text_hash", explode(token_set("text")).alias("term"))


def _estimate_distinct_terms(sketch: DataFrame) -> DataFrame:
    """Return the maximum likelihood estimate of the distinct term count.

    This is the number of non-empty buckets divided by the mean normalized minimum hash (1 for an empty bucket).
    """
    buckets = sketch.groupBy("cell").agg((F.min("least") / 2.0**64 + 0.5).alias("free"))
    return buckets.selectExpr(
        f"bigint(round({SKETCH_BUCKETS}D * count(*) / (sum(free) + {SKETCH_BUCKETS} - count(*))))"
    )
