"""Streaming readers for event logs stored as Parquet files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siftwell.session import bind_to_session, clone_session
from siftwell.sources.journal import Journal
from siftwell.sources.scratch import cached
from siftwell.sources.sizes import get_max_partition_bytes
from siftwell.sources.table import Table

MAX_FILES_PER_BATCH = 10_000
# Input split size per task, unless a single row group is larger. Stateful consumers sort all events in a split.
SLICE_BYTES = 8 * 2**20

_MIN_SEGMENT_ROWS = 5_000
# Uniquely identifies a file version, even if the same path is later overwritten.
_FILE_VERSION_COLUMNS = ["file_path", "file_size", "file_modification_time"]


def follow(
    spark: SparkSession,
    folder: str,
    schema: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving files from a directory. Spark reads each path only once."""
    reader_session = clone_session(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(
                min(SLICE_BYTES, get_max_partition_bytes(spark))
            )
        },
    )
    events_df = (
        reader_session.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )
    return bind_to_session(events_df, spark)


def replay(
    spark: SparkSession, path: str, schema: str, work_dir: str, batches: int
) -> DataFrame:
    """Stream a log's current contents in about `batches` micro-batches, or more if the log is very large.

    Delivery is at-least-once: a file is read when it is new, and again if its size or modification time has changed
    since the last call. File streams read only whole files, and each path only once, so modified files are first
    split into segments under `work_dir`. If the log initially had too few files, all of its files are split.
    Other files are read in place.
    """
    log_df = spark.read.schema(schema).parquet(path)
    mode_journal = Journal(spark, f"{work_dir}/_choice")
    if not mode_journal.last():
        mode_journal.add(in_place=len(log_df.inputFiles()) >= batches)
    in_place = mode_journal.last()["in_place"]

    segments = Table(spark, work_dir)
    known_files = Table(spark, f"{work_dir}/files")
    with cached(_find_changed_files(spark, path, known_files)) as changed_files_df:
        paths_to_split = [
            row.file_path
            for row in changed_files_df.where(
                col("replaced") | (not in_place)
            ).collect()
        ]
        events_df = log_df.where(col("_metadata.file_path").isin(paths_to_split))
        if paths_to_split and (event_count := events_df.count()):
            segments.append(
                events_df,
                options={
                    "maxRecordsPerFile": _choose_segment_size(
                        spark, event_count, batches
                    )
                },
            )
        known_files.append(changed_files_df.select(_FILE_VERSION_COLUMNS))

    segment_stream = _stream_in_batches(
        spark, segments.folder_pattern(), schema, segments.appended(), batches
    )
    # A file stream accepts a single file only as a glob pattern.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return (
        segment_stream.union(
            _stream_in_batches(
                spark, f"{parent}{slash}{{{name}}}", schema, log_df, batches
            )
        )
        if in_place
        else segment_stream
    )


def _find_changed_files(spark: SparkSession, path: str, known: Table) -> DataFrame:
    """Return file versions not in `known`, flagging overwritten paths as `replaced`. Reads only file metadata."""
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select(*(f"_metadata.{name}" for name in _FILE_VERSION_COLUMNS))
    )
    if not known.exists():
        return files_df.withColumn("replaced", lit(False))
    known_paths_df = (
        known.read().select("file_path", lit(True).alias("replaced")).distinct()
    )
    return files_df.join(known.read(), _FILE_VERSION_COLUMNS, "left_anti").join(
        known_paths_df, "file_path", "left"
    )


def _stream_in_batches(
    spark: SparkSession,
    pattern: str,
    schema: str,
    present: DataFrame | None,
    batches: int,
) -> DataFrame:
    file_count = 0 if present is None else len(present.inputFiles())
    return follow(
        spark,
        pattern,
        schema,
        min(MAX_FILES_PER_BATCH, max(1, math.ceil(file_count / batches))),
    )


def _choose_segment_size(spark: SparkSession, rows: int, batches: int) -> int:
    """Choose the rows per segment so each batch has one segment per core, or fewer if they would be too small."""
    rows_per_batch = math.ceil(rows / batches)
    segments_per_batch = max(
        1,
        min(spark.sparkContext.defaultParallelism, rows_per_batch // _MIN_SEGMENT_ROWS),
    )
    return math.ceil(rows_per_batch / segments_per_batch)
