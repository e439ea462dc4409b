"""A table with upserts and deletes by key, whose cost scales with the size of the change rather than the table."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from siftwell.session import clone_session, with_settings
from siftwell.sources.key_sets import semi_join_keys, anti_join_keys
from siftwell.sources.scratch import materialize
from siftwell.sources.sizes import fits_broadcast, scan_tasks, estimate_source_bytes
from siftwell.sources.table import (
    PARTITION_COLUMN,
    Table,
    in_partitions,
    union_existing,
)

# A table gets one partition per source scan task, once there are at least MIN_PARTS tasks.
MIN_PARTS = 32
MAX_PARTITIONS = 4096
# Keys differing only in this many trailing digits are co-located, so changes to recent IDs touch few partitions.
RUN_DIGITS = 4
# Input split size for streaming reads. Tasks sort their rows, which takes dozens of times this much memory.
SLICE_BYTES = 4 * 2**20

_MAX_PREFIXES = 1024
# Maximum open files per task, each buffering a row group. Beyond this many partitions, Spark sorts the remaining rows.
_OPEN_FILES = 32
_VERSION = "_version"
_TOMBSTONE = "_gone"


class KeyedTable:
    """A merge-on-read table: upserts append new row versions, and reads return the latest rows for each key.

    Large tables are partitioned by ID ranges of the last key column, and keys such as `post:17` also by the prefix
    before the colon. Lookups scan only the partitions for their keys. After `compact_after` upserts, only the affected
    partitions are rewritten, which bounds read amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        initial: DataFrame | None = None,
        compact_after: int = 50,
    ) -> None:
        self.key = list(key)
        self._compact_after = compact_after
        self._table = Table(spark, path)
        self._first_parts = 1
        if initial is not None:
            self._first_parts = _choose_partition_count(initial)
            self._table = Table(spark, path, self._stamped(initial, self.n_parts))

    @property
    def n_parts(self) -> int:
        """The number of partitions per key prefix."""
        return self._table.properties().get("n_parts", self._first_parts)

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return self._table.exists()

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return self._table.has(label)

    def stored_bytes(self) -> int:
        """Return the size of the active data files, including superseded rows."""
        return estimate_source_bytes(self._table.read()) if self.exists() else 0

    def replace(self, rows: DataFrame, label: str | None = None) -> KeyedTable:
        """Overwrite the entire table with `rows`."""
        n_parts = _choose_partition_count(rows)
        self._table.replace(
            self._laid_out(rows, n_parts),
            label,
            partition_by=[PARTITION_COLUMN],
            **_layout_options(n_parts),
        )
        return self

    def upsert(
        self,
        rows: DataFrame,
        label: str | None = None,
        cleared: DataFrame | None = None,
    ) -> KeyedTable:
        """Replace all rows for the keys in `rows`, and delete the keys that appear only in `cleared`."""
        if len(self._table.append_properties()) >= self._compact_after:
            self.compact()
        version = len(self._table.append_properties()) + 1
        n_parts = self.n_parts
        changes_df = self._stamped(rows, n_parts, version)
        if cleared is not None:
            tombstones_df = self._stamped(
                cleared.select(*self.key), n_parts, version, gone=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._table.append(changes_df, label, **_layout_options(n_parts))
        return self

    def compact(self, dropping: Column | None = None) -> KeyedTable:
        """Merge pending upserts and drop the keys matching `dropping`, rewriting only the affected partitions.

        The table is written in full if it has never been written or has outgrown its partition count.
        """
        keep_condition = lit(True) if dropping is None else ~dropping
        if (
            not self.exists()
            or _choose_partition_count(self._table.read()) > 4 * self.n_parts
        ):
            return self.replace(self.read().where(keep_condition))
        parts = _collect_partition_ids(
            union_existing(
                self._table.path,
                self._table.read().where(~keep_condition),
                self._table.appended(),
            )
        )
        compacted_df = self._laid_out(
            self.read(parts).where(keep_condition), self.n_parts
        )
        self._table.replace_parts(compacted_df, parts, **_layout_options(self.n_parts))
        return self

    def read(self, parts: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        base_df, upserts_df = self._stored(parts)
        if upserts_df is not None:
            base_df = (
                None
                if base_df is None
                else anti_join_keys(base_df, upserts_df.select(*self.key))
            )
            max_version = F.max(_VERSION).over(Window.partitionBy(*self.key))
            upserts_df = (
                upserts_df.withColumn("_newest", max_version)
                .where(f"{_VERSION} = _newest")
                .drop("_newest")
            )
        return _drop_tombstones_and_metadata(
            union_existing(self._table.path, base_df, upserts_df)
        )

    def versions_of(self, keys: DataFrame) -> DataFrame:
        """Return current and superseded rows for at least the given keys. The caller must resolve the versions.

        Small tables are returned in full, which is cheaper than a key lookup.
        """
        if self.n_parts == 1 and fits_broadcast(full_df := self._table.read()):
            return _drop_tombstones_and_metadata(full_df)
        lookup_df = materialize(keys.select(*self.key).distinct())
        matched_dfs = (
            semi_join_keys(df, lookup_df)
            for df in self._stored(self.parts_of(lookup_df))
            if df is not None
        )
        return _drop_tombstones_and_metadata(
            union_existing(self._table.path, *matched_dfs)
        )

    def rows_of(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows matching `lookup_df` on the last key column, scanning only their partitions.

        `lookup_df` should already be materialized.
        """
        return semi_join_keys(
            self.read(self.parts_of(lookup_df)), lookup_df.select(self.key[-1])
        )

    def follow(self, schema: StructType) -> DataFrame:
        """Stream every row version as it is written. Tables with deletes are not supported."""
        spark = clone_session(
            self._table.spark, {"spark.sql.files.maxPartitionBytes": str(SLICE_BYTES)}
        )
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(self._table.folder_pattern())

    def written(self, label: str) -> DataFrame:
        """Return the rows from the write with this label."""
        return _drop_tombstones_and_metadata(self._table.written(label))

    def part(self, n_parts: int | None = None) -> Column:
        """Build the expression that computes a row's partition ID from its key."""
        key_expr = f"string(`{self.key[-1]}`)"
        prefix_bucket = (
            f"pmod(hash(left({key_expr}, instr({key_expr}, ':'))), {_MAX_PREFIXES})"
        )
        range_bucket = f"pmod(hash(left({key_expr}, length({key_expr}) - {RUN_DIGITS})), {n_parts or self.n_parts})"
        return expr(f"{prefix_bucket} * {MAX_PARTITIONS} + {range_bucket}").alias(
            PARTITION_COLUMN
        )

    def parts_of(self, keys: DataFrame) -> list[int]:
        """Return the partition IDs for the given keys."""
        return _collect_partition_ids(keys.select(self.part()))

    def parts_under(self, prefix: str) -> range | None:
        """Return the partition IDs for a key prefix, or None if it has no colon and so could match any partition."""
        if ":" not in prefix:
            return None
        start = (
            self._table.spark.range(1)
            .select(lit(prefix).alias(self.key[-1]))
            .select(self.part(1))
            .first()[0]
        )
        return range(start, start + self.n_parts)

    def _stored(self, parts: Collection[int] | None) -> list[DataFrame | None]:
        base_and_upserts = (self._table.base(), self._table.appended())
        return [
            df if df is None or parts is None else df.where(in_partitions(parts))
            for df in base_and_upserts
        ]

    def _stamped(
        self, rows: DataFrame, n_parts: int, version: int = 0, gone: bool = False
    ) -> DataFrame:
        return rows.select(
            "*",
            lit(version).alias(_VERSION),
            lit(gone).alias(_TOMBSTONE),
            self.part(n_parts),
        )

    def _laid_out(self, rows: DataFrame, n_parts: int) -> DataFrame:
        """Add metadata columns and rebalance by partition, so tasks do not write a small file to every directory.

        With one partition per prefix, rows go straight from the scan to concurrent file writers. Spark's default sort
        by partition would need about twenty times the task's input size in memory.
        """
        with_metadata_df = self._stamped(rows, n_parts)
        if n_parts > 1:
            return with_metadata_df.hint("rebalance", PARTITION_COLUMN)
        return with_settings(
            with_metadata_df,
            {"spark.sql.maxConcurrentOutputFileWriters": str(_OPEN_FILES)},
        )


def _layout_options(n_parts: int) -> dict[str, dict]:
    """Return write options and table properties. Row groups are capped at `SLICE_BYTES` as scans cannot split them."""
    return {
        "options": {"parquet.block.size": SLICE_BYTES},
        "properties": {"n_parts": n_parts},
    }


def _choose_partition_count(rows: DataFrame) -> int:
    task_count = scan_tasks(rows)
    return min(task_count, MAX_PARTITIONS) if task_count >= MIN_PARTS else 1


def _collect_partition_ids(rows: DataFrame) -> list[int]:
    return sorted(row[0] for row in rows.select(PARTITION_COLUMN).distinct().collect())


def _drop_tombstones_and_metadata(rows: DataFrame) -> DataFrame:
    return rows.where(f"NOT {_TOMBSTONE}").drop(_VERSION, _TOMBSTONE, PARTITION_COLUMN)
