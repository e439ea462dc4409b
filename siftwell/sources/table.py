"""Parquet tables with atomic writes that can be retried after a failure.

Each write goes to a new directory and is committed by recording it in the table's journal. Readers therefore
never see an incomplete write, a write whose label is already committed is skipped, and no file is ever overwritten
or deleted.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when
from pyspark.sql.types import StructType

from siftwell.sources.files import Folder
from siftwell.sources.journal import Journal

# Integer partition column for tables whose partitions can be replaced individually.
PARTITION_COLUMN = "_part"

_WRITE_ID = "write_id"

_WriteEntry = dict[str, Any]


class Table:
    """A table made of the latest full write plus later appends. `initial` is its base until the first full write."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._initial = initial
        self._journal = Journal(spark, f"{path}/_journal")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._journal.records())

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed. Always False if `label` is None."""
        return label is not None and any(
            entry["label"] == label for entry in self._journal.records()
        )

    def replace(
        self, rows: DataFrame, label: str | None = None, **write_kwargs: Any
    ) -> Table:
        """Replace the table's contents with `rows`.

        `write_kwargs` accepts `partition_by`, Parquet `options`, and `properties` to store as metadata for readers.
        """
        return self._write(rows, {"label": label, "full": True}, **write_kwargs)

    def append(
        self, rows: DataFrame, label: str | None = None, **write_kwargs: Any
    ) -> Table:
        """Append `rows` to the table. See `replace` for `write_kwargs`."""
        return self._write(rows, {"label": label, "full": False}, **write_kwargs)

    def replace_parts(
        self,
        rows: DataFrame,
        parts: Collection[int],
        label: str | None = None,
        **write_kwargs: Any,
    ) -> Table:
        """Replace the given partitions with `rows` without rewriting the others. Supersedes all earlier appends."""
        return self._write(
            rows,
            {"label": label, "full": False, "parts": sorted(parts)},
            partition_by=[PARTITION_COLUMN],
            **write_kwargs,
        )

    def replace_except(
        self, rows: DataFrame, is_excluded: Column, columns: Sequence[str]
    ) -> DataFrame:
        """Replace the table with `columns` of the non-excluded rows. Return the excluded rows, written in the same pass."""
        included_entry, excluded_entry = (
            {"id": _new_write_id(), "schema": df.schema.jsonValue()}
            for df in (rows.select(*columns), rows)
        )
        for entry in (included_entry, excluded_entry):
            Folder(self.spark, self._folder(entry)).make()
        tagged_rows = rows.withColumn(
            _WRITE_ID,
            when(is_excluded, excluded_entry["id"]).otherwise(included_entry["id"]),
        )
        tagged_rows.write.parquet(self.path, mode="append", partitionBy=_WRITE_ID)
        self._journal.add(**included_entry, label=None, full=True, properties={})
        return self._scan([excluded_entry]).drop(_WRITE_ID)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result."""
        return union_existing(self.path, self.base(), self.appended())

    def base(self) -> DataFrame | None:
        """Return the latest full write, or else the initial rows, with later partition replacements applied."""
        full_writes, partition_writes, _ = self._current()
        rows = self._scan(full_writes).drop(_WRITE_ID) if full_writes else self._initial
        if not partition_writes:
            return rows
        latest_write_ids = {
            partition: entry["id"]
            for entry in partition_writes
            for partition in entry["parts"]
        }
        active_keys_sql = (
            ", ".join(
                f"'{partition} {write_id}'"
                for partition, write_id in latest_write_ids.items()
            )
            or "NULL"
        )
        replacements = (
            self._scan(partition_writes)
            .where(
                f"concat({PARTITION_COLUMN}, ' ', {_WRITE_ID}) IN ({active_keys_sql})"
            )
            .drop(_WRITE_ID)
        )
        return union_existing(
            self.path,
            None if rows is None else rows.where(~in_partitions(latest_write_ids)),
            replacements,
        )

    def appended(
        self, predicate: Callable[[Mapping[str, Any]], bool] = lambda properties: True
    ) -> DataFrame | None:
        """Return the rows of the active appends whose properties satisfy `predicate`, or None if no append matches."""
        appends = [
            entry for entry in self._current()[2] if predicate(entry["properties"])
        ]
        return self._scan(appends).drop(_WRITE_ID) if appends else None

    def written(self, label: str) -> DataFrame:
        """Return the rows written under `label`."""
        return self._scan(
            [entry for entry in self._journal.records() if entry["label"] == label]
        ).drop(_WRITE_ID)

    def properties(self) -> dict[str, Any]:
        """Return the layout properties of the latest full write, falling back to the first write."""
        entries = self._current()[0] or self._journal.records()
        return entries[0]["properties"] if entries else {}

    def append_properties(self) -> list[dict[str, Any]]:
        """Return the properties of each active append, oldest first."""
        return [entry["properties"] for entry in self._current()[2]]

    def folders(self) -> list[str]:
        """Return the data directories of the current snapshot. A retention job may delete the table's other ones."""
        return [self._folder(entry) for entries in self._current() for entry in entries]

    def folder_pattern(self) -> str:
        """Return a glob for all existing and future data directories. It also matches uncommitted writes."""
        return self._folder({"id": "*"})

    def _write(
        self,
        rows: DataFrame,
        entry: _WriteEntry,
        partition_by: Sequence[str] = (),
        options: Mapping[str, Any] | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> Table:
        if not self.has(entry["label"]):
            entry = {
                **entry,
                "id": _new_write_id(),
                "schema": rows.schema.jsonValue(),
                "properties": dict(properties or {}),
            }
            rows.write.options(**(options or {})).parquet(
                self._folder(entry), partitionBy=partition_by or None
            )
            self._journal.add(**entry)
        return self

    def _current(
        self,
    ) -> tuple[list[_WriteEntry], list[_WriteEntry], list[_WriteEntry]]:
        """Return the active journal entries: the full write (if any), the partition replacements and the appends."""
        full_writes = []
        partition_writes = []
        appends = []
        for entry in self._journal.records():
            if entry["full"]:
                full_writes = [entry]
                partition_writes = []
                appends = []
            elif "parts" in entry:
                partition_writes = [*partition_writes, entry]
                appends = []
            else:
                appends.append(entry)
        return full_writes, partition_writes, appends

    def _scan(self, entries: list[_WriteEntry]) -> DataFrame:
        schema = StructType.fromJson(entries[-1]["schema"]).add(_WRITE_ID, "string")
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, entries))
        )

    def _folder(self, entry: _WriteEntry) -> str:
        return f"{self.path}/{_WRITE_ID}={entry['id']}"


def in_partitions(parts: Collection[int]) -> Column:
    """Build a filter for the given partitions that Spark can use for partition pruning."""
    return expr(
        f"{PARTITION_COLUMN} IN ({', '.join(map(str, parts))})" if parts else "false"
    )


def union_existing(path: str, *parts: DataFrame | None) -> DataFrame:
    """Union the DataFrames that are not None. Raise `FileNotFoundError` for the table at `path` if there are none."""
    dfs = [df for df in parts if df is not None]
    if not dfs:
        raise FileNotFoundError(f"nothing has been written to {path}")
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)


def _new_write_id() -> str:
    return f"w{uuid.uuid4().hex}"
