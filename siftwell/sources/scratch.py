"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# By default, Parquet buffers 100 rows before checking the page or row group size.
_LARGE_ROW_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "1"}

# Maps each session with shuffle cleanup currently enabled to (active write count, original config value).
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="siftwell-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without, and gets a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_temp_folder().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/siftwell/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating lineage and giving later joins accurate size estimates."""
    return _materialize(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "intermediate")
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function whose tables are bound to this session and deleted on exit."""
    scratch_dir = new_scratch_path(spark, "workspace")
    try:
        yield lambda rows: _materialize(
            spark, rows, f"{scratch_dir}/{uuid.uuid4().hex}", **_LARGE_ROW_WRITE_OPTIONS
        )
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like `temporary_tables`, but clean up shuffle files after each write. Intended for large intermediate results."""

    def write_with_cleanup(rows: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(spark):
            return write_table(rows)

    with temporary_tables(spark) as write_table:
        yield write_with_cleanup


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The setting is session-wide, so the last concurrent write to finish restores the original value.
    """
    with _shuffle_cleanup_lock:
        active_writes, original_value = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        _shuffle_cleanup_state[spark] = active_writes + 1, original_value
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            active_writes, original_value = _shuffle_cleanup_state.pop(spark)
            if active_writes > 1:
                _shuffle_cleanup_state[spark] = active_writes - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_value)


def _materialize(
    spark: SparkSession, rows: DataFrame, path: str, **options: str
) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def pin(rows: DataFrame) -> DataFrame:
    """Write a small result to a reliable checkpoint, which has less setup overhead than `materialize`."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across actions and unpersist on exit. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
