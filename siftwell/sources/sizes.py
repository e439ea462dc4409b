"""Size checks based on optimizer statistics. None of them read any data."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Broadcast threshold for rule and key tables, such as saved searches and index definitions.
MAX_RULE_BYTES = 16 * 2**20

# Compressed input below this size per core underutilizes the cores, because a scan never splits a row group.
_SMALL_BYTES_PER_CORE = 4 * 2**20
# Minimum input size that justifies the overhead of a task.
_MIN_BYTES_PER_TASK = 2**17

_UNBOUNDED_TYPE_PATTERN = re.compile(r"\b(string|binary|array|map)\b")
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"(?m)^[ :+-]*(Aggregate|Generate|GlobalLimit|Join|Sort|Window|\w+In(Arrow|Pandas))\b"
)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size in bytes. The estimate is far too high after a join and ignores rows added by an explode.

    Spark assumes that strings and collections take only a few bytes, so a plain scan of variable-length columns
    uses the source file size as a lower bound.
    """
    estimate = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if any(
        _UNBOUNDED_TYPE_PATTERN.search(dtype) for _, dtype in rows.dtypes
    ) and is_plain_scan(rows):
        return max(estimate, sum(_get_source_sizes(rows)))
    return estimate


def is_plain_scan(rows: DataFrame) -> bool:
    """Return whether the plan only filters and projects its sources, which makes it cheap to recompute."""
    return not _EXPENSIVE_OPERATOR_PATTERN.search(
        rows._jdf.queryExecution().optimizedPlan().toString()
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def rules_fit_broadcast(rules: DataFrame, copies: int = 1) -> bool:
    """Return whether the given number of copies of a rule table fits within `MAX_RULE_BYTES`."""
    return estimate_size_bytes(rules) * copies <= MAX_RULE_BYTES


def scan_tasks(rows: DataFrame) -> int:
    """Estimate the number of tasks needed to scan the source tables, ignoring sources of unknown size."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    known_sizes = [
        size for size in _get_source_sizes(rows) if size < conf.defaultSizeInBytes()
    ]
    return sum(size // conf.filesMaxPartitionBytes() + 1 for size in known_sizes)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's `spark.sql.files.maxPartitionBytes`."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the source tables, ignoring sources of unknown size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return sum(size for size in _get_source_sizes(rows) if size < default_size)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across the cores before expensive per-row work. Return a large input unchanged."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(rows)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _SMALL_BYTES_PER_CORE
        else rows
    )


def _get_source_sizes(rows: DataFrame) -> list[int]:
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())]
