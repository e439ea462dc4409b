"""Jobs that run each corpus operator on its full input table with production settings.

A job is a function `(spark, data_dir)` that reads `<data_dir>/<table>.parquet`. Output files go to a new directory
under `spark.checkpoint.dir`. `sql/` holds equivalent DuckDB queries where possible, and the tests compare the results.
"""

from __future__ import annotations

import datetime
import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from siftwell.llm import warc
from siftwell.llm.decontamination import Matcher, build_completion_items, leak_report
from siftwell.llm.jaccard import JaccardJoin
from siftwell.llm.language import fit_identifier
from siftwell.llm.language_model import score_corpus
from siftwell.llm.mixing import mix_sources
from siftwell.llm.quality import document_statistics, fit_quality
from siftwell.llm.repetition import check_repetition
from siftwell.llm.sharding import assign_shards
from siftwell.llm.simhash import SimHash
from siftwell.operators.ranking import with_row_numbers
from siftwell.sources.scratch import materialize, new_scratch_path
from siftwell.sources.sizes import repartition_if_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

N_SHARDS = 40
# Assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
# WARC records require a capture timestamp, which the pages table does not provide.
CAPTURED_AT = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on two thirds of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(1, of=3)
    )
    identifier = fit_identifier(docs.where("NOT held_out"))
    predictions = repartition_if_small(docs).select(
        "doc_id", "held_out", identifier.identify("text").alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line and n-gram repetition metrics for each document and flag those that pass the filters."""
    metrics = check_repetition(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(
        *leading_columns,
        *(name for name in metrics.columns if name not in leading_columns),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels of two thirds of the documents and score every document."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    features = materialize(
        docs.select("doc_id", document_statistics("text").alias("statistics"))
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~in_fold(1, of=3))
        .selectExpr("doc_id", "quality AS label")
    )
    model = fit_quality(features.join(labels, "doc_id"))
    scored = features.select(
        "doc_id",
        in_fold(1, of=3).alias("held_out"),
        model.score("statistics").alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and return a page inventory."""
    chunks = warc.build_page_chunks(read_table(spark, data_dir, "pages"), CAPTURED_AT)
    archives = warc.write_archives(
        chunks, out_dir or new_scratch_path(spark, "archives")
    )
    return warc.build_page_inventory(warc.read_chunks(archives))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources by weight and return the number of words used from each document."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, source_weights(docs)).usage()


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into shards and return each document's shard, slot, stored size and text checksum."""
    assigned = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), N_SHARDS
    )
    return assigned.selectExpr(
        "doc_id",
        "octet_length(nvl(text, '')) + 16L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return JaccardJoin().classes(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return leak_report(docs, benchmark_items(spark, data_dir), Matcher())


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score every document with a model trained on six sevenths of them. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    vocabulary_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocabulary_dir:
        raise ValueError(
            f"give tokenizer_dir, or set TOKENIZER_DIR, to name the folder with {VOCABULARY_FILE}"
        )
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, of=7)
    )
    return score_corpus(docs, os.path.join(vocabulary_dir, VOCABULARY_FILE))[0]


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and the resulting near-duplicate cluster."""
    clusters = SimHash().classes(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `of`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to sources sorted by code point, nulls last."""
    sources = with_row_numbers(
        docs.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    weight = lit(list(SOURCE_WEIGHTS))[(col("pos") - 1) % len(SOURCE_WEIGHTS)]
    return sources.select("source", weight.alias("weight"))


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark passages as question-answer pairs."""
    return build_completion_items(read_table(spark, data_dir, "benchmark"))


def load_expected_sql(name: str) -> str:
    """Load a DuckDB reference query from `sql/`. Queries expect views named after the corpus tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
