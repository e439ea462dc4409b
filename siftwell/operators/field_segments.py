"""Store the documents and postings of a field index in immutable segments.

Each batch of changes becomes a new segment with its own blocks of document numbers. It also writes tombstones for the
versions it supersedes, which searches then exclude. A new segment merges with preceding ones that are not much larger
(Bentley and Saxe, 1980), so both the segment count and the number of times a document is reindexed are logarithmic.
"""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    bitmap_bucket_number,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    split,
    when,
)

from siftwell.functions.bitmaps import BLOCK_BITS
from siftwell.functions.curve import curve_key
from siftwell.functions.decoding import from_text
from siftwell.functions.flat import PAIRS
from siftwell.functions.parsing import parse_number
from siftwell.operators.catalog import DEFINITION_COLUMNS
from siftwell.operators.evaluation import evaluate_once
from siftwell.operators.field_postings import SUPERSEDED, FieldPostings
from siftwell.operators.joins import join_by_prefix, join_small_side
from siftwell.operators.ranking import with_row_numbers
from siftwell.plans.clauses import MATCH_ALL_PREDICATE
from siftwell.schema import DOC_KEY, Field, FieldType
from siftwell.sources.key_sets import semi_join_keys
from siftwell.sources.scratch import temporary_tables
from siftwell.sources.sizes import repartition_if_small
from siftwell.sources.table import Table

# A new segment merges with the previous one unless the previous one is more than this many times its size.
MERGE_RATIO = 2

_COPY_KEYS = ["index_name", "number"]
_CONTENT_COLUMNS = ["index_name", DOC_KEY, PAIRS, "sortable"]


class Segment(NamedTuple):
    """Segment metadata. `size` counts documents and tombstones. Each index's documents are numbered in key order."""

    name: str
    blocks_before: int
    size: int


@dataclass(frozen=True)
class SegmentSnapshot:
    """An immutable snapshot of a field index, oldest segment first. It remains readable after later writes."""

    spark: SparkSession
    path: str
    separators: Mapping[str, str]
    listed: tuple[Segment, ...] = ()

    def built_from(self, store: DataFrame, definitions: DataFrame) -> SegmentSnapshot:
        """Build the initial snapshot: one segment with all documents under the definitions' key prefixes."""
        self._table("definitions").replace(definitions.select(*DEFINITION_COLUMNS))
        return self._with_segment(self._owned(store), None)

    def with_changes(self, changes: DataFrame) -> SegmentSnapshot:
        """Upsert the changed documents, deleting those with null `pairs`, and return the resulting snapshot."""
        with temporary_tables(self.spark) as write_temp:
            changes = write_temp(
                changes.select(DOC_KEY, PAIRS).dropna(subset=DOC_KEY).distinct()
            )
            n_changes, n_keys = changes.select(
                count("*"), count_distinct(DOC_KEY)
            ).first()
            if n_changes > n_keys:
                raise ValueError(
                    "an update must have only one version of each document"
                )
            if not n_changes:
                return self
            base, to_merge = self._split(n_changes)

            replaced = semi_join_keys(
                self.documents(), write_temp(changes.select(DOC_KEY))
            )
            previous = [
                table.read()
                for table in to_merge._tables("superseded")
                if table.exists()
            ]
            superseded = write_temp(
                functools.reduce(
                    DataFrame.union, previous, replaced.select(_COPY_KEYS)
                ).distinct()
            )
            documents = self._owned(changes.dropna(subset=PAIRS))
            if to_merge.listed:
                current = join_small_side(
                    to_merge.documents(), superseded, _COPY_KEYS, [DOC_KEY], "left_anti"
                )
                documents = documents.union(current.select(_CONTENT_COLUMNS))
            return base._with_segment(
                documents,
                superseded.where(col("number") <= base._n_blocks * BLOCK_BITS),
            )

    def definitions(self) -> DataFrame:
        """Read the index definitions."""
        return self._table("definitions").read()

    def documents(self) -> DataFrame:
        """Read current and superseded document versions.

        The columns are `index_name`, `doc_key`, `pairs`, `sortable` (the sortable pairs), `number` and `block`.
        """
        return functools.reduce(
            DataFrame.union, (table.read() for table in self._tables("documents"))
        )

    def postings(self) -> FieldPostings:
        """Return the postings, which map each value to its set of documents."""
        return FieldPostings(
            self.spark, [f"{self.path}/{segment.name}" for segment in self.listed]
        )

    def segment_of(self, block: Column) -> Column:
        """Return the 1-based position of the segment that contains the block."""
        return sum(
            (block > segment.blocks_before).cast("int") for segment in self.listed
        )

    @property
    def _n_blocks(self) -> int:
        return sum(segment.size // BLOCK_BITS + 1 for segment in self.listed)

    def _split(self, size: int) -> tuple[SegmentSnapshot, SegmentSnapshot]:
        """Split the segments into those to retain and those to merge into a new segment of the given size."""
        split_at = len(self.listed)
        while split_at and self.listed[split_at - 1].size <= MERGE_RATIO * size:
            split_at -= 1
            size += self.listed[split_at].size
        return replace(self, listed=self.listed[:split_at]), replace(
            self, listed=self.listed[split_at:]
        )

    def _with_segment(
        self, rows: DataFrame, superseded: DataFrame | None
    ) -> SegmentSnapshot:
        name = f"segment-{uuid.uuid4().hex}"
        number = col("pos") + self._n_blocks * BLOCK_BITS
        numbered = with_row_numbers(rows, [DOC_KEY], ["index_name"]).select(
            *_CONTENT_COLUMNS, number.alias("number")
        )
        numbered = numbered.withColumn("block", bitmap_bucket_number("number"))
        documents = self._table(f"{name}/documents").replace(numbered).read()
        (tags, values), size = (
            self._field_values(repartition_if_small(documents)),
            documents.count(),
        )
        if self.listed:
            superseded = self._table(f"{name}/superseded").replace(superseded).read()
            tags = tags.unionByName(_tag_copies(superseded, SUPERSEDED))
            size = size + superseded.count()
        snapshot = replace(
            self, listed=(*self.listed, Segment(name, self._n_blocks, size))
        )
        snapshot.postings().write_last(tags, values)
        return snapshot

    def _owned(self, store: DataFrame) -> DataFrame:
        sortable_names_sql = (
            "filter(field_defs, field -> field.sortable).name AS _sortable"
        )
        prefixes = self.definitions().selectExpr(
            "index_name", "key_prefix", sortable_names_sql
        )
        matched = join_by_prefix(
            store.select(DOC_KEY, PAIRS), prefixes, DOC_KEY, "key_prefix"
        )
        sortable = F.filter(
            PAIRS, lambda pair: array_contains("_sortable", pair["name"])
        )
        return matched.withColumn("sortable", sortable).select(_CONTENT_COLUMNS)

    def _field_values(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Extract all searchable fields into two DataFrames: tags, and numeric and geo values."""
        definitions = self.definitions()
        fields = definitions.selectExpr("index_name", "inline(field_defs)").where(
            "NOT noindex"
        )
        pairs = documents.select(*_COPY_KEYS, inline(PAIRS).alias("field", "text"))
        kinds = fields.selectExpr("index_name", "name AS field", "kind")
        typed_pairs = join_small_side(
            pairs, kinds, ["index_name", "field"], ["number"], sized_like=definitions
        )
        key_cols = [*_COPY_KEYS, "field"]
        text = col("text")
        kind = col("kind")

        separators = self.separators.items()
        split_exprs = [
            when(col("field") == name, split(text, re.escape(sep)))
            for name, sep in separators
        ]
        tag_array = array_remove(coalesce(*split_exprs, split(text, ",")), "")
        tags = typed_pairs.where(kind == "tag").select(
            *key_cols, explode(tag_array).alias("tag")
        )

        point = when(kind == "geo", from_text(Field("point", FieldType.POINT), text))
        with_points = evaluate_once(
            typed_pairs.where(kind.isin("numeric", "geo")), point=point
        )
        value = when(kind == "geo", curve_key(col("point"))).otherwise(
            parse_number(text) + 0.0
        )
        values = (
            evaluate_once(with_points, value=value)
            .where("value IS NOT NULL")
            .select(*key_cols, "value", "point")
        )
        return tags.unionByName(_tag_copies(documents, MATCH_ALL_PREDICATE)), values

    def _table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def _tables(self, name: str) -> list[Table]:
        return [self._table(f"{segment.name}/{name}") for segment in self.listed]


def _tag_copies(versions: DataFrame, tag_columns: Mapping[str, str]) -> DataFrame:
    return versions.select(
        *_COPY_KEYS, *(lit(value).alias(name) for name, value in tag_columns.items())
    )
