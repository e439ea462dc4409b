"""Helpers for running NumPy code on size-bounded batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwell.llm.arrays import bounded_slices, pack, unpack
from siftwell.llm.texts import byte_sizes

# Texts are processed in slices of this size to keep each task's temporary arrays small.
SLICE_BYTES = 2**20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
_ROW_BYTES = 2**10
_FAN_IN = 8
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]
Batches = Iterable[pa.RecordBatch]


def slice_by_bytes(strings: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts that fit in `max_bytes`. An oversized text gets its own slice."""
    return bounded_slices(byte_sizes(strings) + _ROW_BYTES, max_bytes)


def rebatch_by_bytes(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by `text` size using `slice_by_bytes`, regardless of Spark's input batch size."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        *full_batches, remainder = (
            rows[chunk] for chunk in slice_by_bytes(rows["text"], max_bytes)
        )
        yield from full_batches
    if remainder is not None:
        yield remainder


def rows_of(batches: Batches) -> Iterator[dict[str, Any]]:
    """Yield rows as dicts, one at a time. Intended for tables whose values are packed arrays."""
    for batch in batches:
        for values in zip(*batch.columns):
            yield {
                name: value.as_py() for name, value in zip(batch.schema.names, values)
            }


def text_function(
    compute_fields: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps text to a struct. `compute_fields` returns the fields for a slice of texts."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(strings: pa.Array) -> pa.Array:
        results = [
            _to_record_batch(
                compute_fields(strings[chunk]), arrow_schema
            ).to_struct_array()
            for chunk in slice_by_bytes(strings)
        ]
        return pa.chunked_array(results, pa.struct(arrow_schema)).combine_chunks()

    _limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic, or the optimizer would inline and re-evaluate it in every filter on its result.
    return arrow_udf(apply, spark_schema).asNondeterministic()


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields named columns as NumPy arrays, Arrow arrays or lists."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in transform(batches)
        )
        # Python workers are reused across tasks and would otherwise hold on to freed memory that later stages need.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def sum_over_tasks(
    df: DataFrame,
    summarize: Callable[[Batches], np.ndarray],
    shape: tuple[int, ...],
    n_partitions: int | None = None,
) -> np.ndarray:
    """Sum one array of the given shape per partition, using tree aggregation so no process receives them all.

    Pass `n_partitions` if `df` comes from a shuffle. Otherwise Spark runs the shuffle just to count the partitions.
    """

    def sum_partials(batches: Batches) -> np.ndarray:
        total = np.zeros(shape)
        for row in rows_of(batches):
            total += unpack(row["cell"], np.float64).reshape(shape)
        return total

    def reduce_partitions(
        source: DataFrame, reduce: Callable[[Batches], np.ndarray]
    ) -> DataFrame:
        return map_batches(
            source,
            lambda batches: [{"cell": [pack(reduce(batches), np.float64)]}],
            "cell binary",
        )

    partials = reduce_partitions(df, summarize)
    n_partials = n_partitions or df.rdd.getNumPartitions()
    while n_partials > _FAN_IN:
        n_partials = -(-n_partials // _FAN_IN)
        partials = reduce_partitions(partials.repartition(n_partials), sum_partials)
    return sum_partials(partials.toArrow().to_batches())


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, since Spark keeps off-heap copies of each batch."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def _to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in fields], schema=fields
    )
