"""A persistent search store of flat documents, index definitions and rebuild requests."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from siftwell.functions.flat import PAIRS
from siftwell.functions.logic import any_of
from siftwell.maintenance.rebuild import RebuildCheckpoint, rebuild
from siftwell.operators import catalog
from siftwell.operators.collection import Collection
from siftwell.operators.field_index import FieldIndex
from siftwell.operators.flat_store import SOURCE_ID, decode_collection
from siftwell.schema import DOC_KEY, Index
from siftwell.sources.journal import Journal
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.scratch import pin
from siftwell.sources.table import Table

log = logging.getLogger(__name__)


class SearchStore:
    """A search store at `path`, initialized from a read-only dump.

    Each document has `doc_key`, `pairs` and `source_id` (the row it was last rebuilt from, if any). The first rebuild
    copies the dump into a table partitioned by key prefix. Later rebuilds write only their own index.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        documents: DataFrame,
        definitions: DataFrame,
    ) -> None:
        self._spark = spark
        self._path = path
        initial_docs = documents.withColumn(SOURCE_ID, lit(None).cast("bigint"))
        self.documents = KeyedTable(
            spark, f"{path}/documents", [DOC_KEY], initial=initial_docs
        )
        self.definitions = Table(
            spark,
            f"{path}/definitions",
            initial=definitions.select(*catalog.DEFINITION_COLUMNS),
        )
        self._requests = Journal(spark, f"{path}/requests")

    @classmethod
    def empty(cls, spark: SparkSession, path: str) -> SearchStore:
        """Open the store at `path` with no initial documents or definitions."""
        doc_schema = (
            f"{DOC_KEY} string, {PAIRS} array<struct<name:string,value:string>>"
        )
        # limit(0) tells the optimizer that the DataFrames are empty.
        tables = (
            spark.createDataFrame([], schema).limit(0)
            for schema in (doc_schema, catalog.DEFINITION_SCHEMA)
        )
        return cls(spark, path, *tables)

    def collection(
        self, name: str, separators: Mapping[str, str] | None = None
    ) -> Collection:
        """Load an index as a searchable collection using only its stored definition.

        See `catalog.index_from_definition` for `separators`.
        """
        index = catalog.index_from_definition(
            catalog.get_definition(self.definitions.read(), name), separators
        )
        return decode_collection(
            index, self.documents.read(self.documents.parts_under(index.key_prefix))
        )

    def field_index(self, separators: Mapping[str, str] | None = None) -> FieldIndex:
        """Index the current snapshot's numeric, tag and geo fields so that searches decode only their result page."""
        index = FieldIndex(self._spark, f"{self._path}/fields")
        return index.build(self.documents.read(), self.definitions.read(), separators)

    def checkpoint(self, name: str) -> RebuildCheckpoint:
        """Return the rebuild checkpoint for an index."""
        return RebuildCheckpoint(
            self._spark, f"{self._path}/checkpoints/{name.encode().hex()}"
        )

    def force_rebuild(self, declared: DataFrame, name: str) -> None:
        """Drop an index's documents, store its declared definition and request a rebuild.

        Raises UnknownIndexError before making any changes if the index is not declared.
        """
        prefix = catalog.get_definition(declared, name).key_prefix
        self._start_over([name], [prefix])
        is_target = col("index_name") == name
        other_defs = self.definitions.read().where(~is_target)
        self.definitions.replace(
            other_defs.unionByName(
                catalog.normalize_definitions(declared.where(is_target))
            )
        )

    def sync(self, declared: DataFrame) -> DataFrame:
        """Reconcile the store with the declared definitions and return the executed plan.

        New and changed indexes have their documents dropped and a rebuild requested. For indexes that are no longer
        declared, only the definition is dropped. Definitions are written last, so an interrupted sync is replanned.
        """
        plan = pin(
            catalog.plan_sync(declared, self.definitions.read(), self.documents.read())
        )
        actions = plan.collect()
        for action in actions:
            log.info(
                "%(action)s index %(index_name)s with %(documents)d documents: %(changes)s",
                action.asDict(),
            )
        to_rebuild = [action for action in actions if action.action != "drop"]
        if to_rebuild:
            prefixes = [
                prefix for action in to_rebuild for prefix in action.key_prefixes
            ]
            self._start_over(
                sorted(action.index_name for action in to_rebuild), prefixes
            )
        if actions:
            self.definitions.replace(catalog.normalize_definitions(declared))
        return plan.drop("key_prefixes")

    def pending_requests(self) -> list[str]:
        """Return the names of indexes with a pending rebuild request."""
        served_by_index = {
            record["index_name"]: record["served"]
            for record in self._requests.records()
        }
        return [name for name, served in served_by_index.items() if not served]

    def serve_requests(
        self, load_source: Callable[[str], tuple[Index, DataFrame]]
    ) -> None:
        """Run pending rebuilds under their stored key prefixes. `load_source` maps a name to its index and rows."""
        for name in self.pending_requests():
            index, source_df = load_source(name)
            prefix = catalog.get_definition(self.definitions.read(), name).key_prefix
            rebuild(
                self.documents,
                replace(index, key_prefix=prefix),
                source_df,
                self.checkpoint(name),
            )
            self._requests.add(index_name=name, served=True)

    def _start_over(self, names: Sequence[str], prefixes: Iterable[str]) -> None:
        """Reset indexes, requesting rebuilds before dropping documents so a crash cannot leave one empty forever."""
        for name in names:
            self.checkpoint(name).clear()
            self._requests.add(index_name=name, served=False)
        should_drop = any_of(col(DOC_KEY).startswith(prefix) for prefix in prefixes)
        self.documents.compact(dropping=should_drop)
