"""Read and write flat documents as JSON Lines files that an external search store can load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from siftwell.schema import DOC_KEY, Index


def write_flat_files(documents: DataFrame, path: str) -> None:
    """Write documents with one string column per field as JSON Lines. The output directory must not exist yet."""
    documents.write.json(path)


def read_flat_files(spark: SparkSession, path: str, index: Index) -> DataFrame:
    """Read JSON Lines documents into a DataFrame with `doc_key` and one string column per index field."""
    column_names = [DOC_KEY, *(field.name for field in index.fields)]
    schema = StructType([StructField(name, StringType()) for name in column_names])
    return spark.read.json(path, schema=schema, mode="FAILFAST")
