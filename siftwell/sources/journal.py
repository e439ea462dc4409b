"""A durable, append-only log of small JSON records."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession

from siftwell.sources.files import Folder

# Records per bundle file. Bundles duplicate the individual entries so that a restart need not read them one by one.
BUNDLE_RECORDS = 100


class Journal:
    """An append-only log stored as numbered files in a directory. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = Folder(spark, folder)
        self._known: list[dict[str, Any]] = []

    def records(self) -> list[dict[str, Any]]:
        """Return all records, oldest first."""
        while new_records := self._read_on():
            self._known += new_records
        return list(self._known)

    def last(self) -> dict[str, Any]:
        """Return the latest record, or an empty dict if the journal is empty."""
        records = self.records()
        return records[-1] if records else {}

    def add(self, **record: Any) -> None:
        """Append a record."""
        count = len(self.records()) + 1
        self._folder.create(_entry_file_name(count), json.dumps(record).encode())
        self._known.append(record)
        if count % BUNDLE_RECORDS == 0:
            self._folder.create(
                f"bundle-{_entry_file_name(count)}",
                json.dumps(self._known[-BUNDLE_RECORDS:]).encode(),
            )

    def _read_on(self) -> list[dict[str, Any]]:
        count = len(self._known)
        if count % BUNDLE_RECORDS == 0 and (
            bundle := self._folder.read(
                f"bundle-{_entry_file_name(count + BUNDLE_RECORDS)}"
            )
        ):
            return json.loads(bundle)
        record = self._folder.read(_entry_file_name(count + 1))
        return [] if record is None else [json.loads(record)]


def _entry_file_name(number: int) -> str:
    return f"{number:08d}.json"
