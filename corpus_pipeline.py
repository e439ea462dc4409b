"""Build shuffled training shards from raw documents: `spark-submit corpus_pipeline.py DATA_DIR OUT_DIR`.

Each stage consumes the previous stage's output. Results are materialized to the cluster's shared storage, so losing
an executor only reruns that executor's tasks. Every stage except the last preserves its input columns, and all
stages accept an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from siftwell.llm.decontamination import Matcher, drop_contaminated_documents
from siftwell.llm.jaccard import JaccardJoin
from siftwell.llm.jobs import N_SHARDS, benchmark_items, read_table, source_weights
from siftwell.llm.language import fit_identifier
from siftwell.llm.mixing import mix_sources
from siftwell.llm.sharding import assign_shards, write_shards
from siftwell.session import get_session
from siftwell.sources.scratch import materialize


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently identified as one of the corpus languages, regardless of their own label.

    Drops null, letter-free and ambiguous texts. If no row is labelled, no languages are known and all rows are dropped.
    """
    return docs.where(~fit_identifier(docs).identify("text")["ambiguous"])


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each cluster of exact and near duplicates. Texts with no words are always kept."""
    return JaccardJoin().drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item. Null and empty texts are kept."""
    return drop_contaminated_documents(docs, benchmark_items(spark, sf_dir), Matcher())


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words. A document appears zero to three times, whole or in part.

    A null source is treated as its own source, and texts with no words are dropped. `n_chars` is recomputed if present.
    """
    mixed_df = mix_sources(docs, source_weights(docs)).documents()
    return (
        mixed_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else mixed_df
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign `row_number`, `shard` and `slot` to every row, including duplicates, overwriting any existing values."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
    ("sharding", shuffle_into_shards),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the shards")
    options = parser.parse_args()
    write_shards(run_pipeline(get_session(), options.data_dir), options.out_dir)
