"""A persisted index on a flat store's numeric, tag and geo fields that finds matches without decoding documents."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bucket_number,
    col,
    expr,
    greatest,
    lit,
    row_number,
)

from siftwell.errors import InvalidSearchError
from siftwell.functions.bitmaps import bitmap_contains, to_numbers
from siftwell.functions.flat import PAIRS
from siftwell.functions.logic import any_of
from siftwell.operators import catalog
from siftwell.operators.collection import Collection, with_sort_keys
from siftwell.operators.field_segments import Segment, SegmentSnapshot
from siftwell.operators.flat_store import decode_collection
from siftwell.operators.joins import join_small_side
from siftwell.operators.pages import pad_empty_page, require_page, take_page
from siftwell.operators.ranking import SLICE, with_row_numbers, slice_offsets
from siftwell.operators.stacking import union_with_labels
from siftwell.plans.clauses import CLAUSE_TYPE, build_clauses, extract_implied_clauses
from siftwell.plans.filters import AllOf
from siftwell.plans.paging import Page
from siftwell.plans.query import Query
from siftwell.plans.scope import Scope
from siftwell.schema import DOC_KEY, Index
from siftwell.sources.journal import Journal
from siftwell.sources.literals import create_literal_df
from siftwell.sources.scratch import materialize

_SEARCH_SCHEMA = f"search_id string, index_name string, clauses array<{CLAUSE_TYPE}>, _skip bigint, _end bigint"
# Maximum number of block ids to push down to the document scan for data skipping.
_MAX_LISTED_BLOCKS = 1000
# Approximate ratio of a sparse bitmap's broadcast size to its size in Parquet.
_UNPACKED = 32


class FieldIndex:
    """A copy of the store's documents, numbered in key order, with `FieldPostings` for their fields.

    Matches and match counts come from bitmaps. In key order, so do pages at any offset; other sort orders read the
    matches' sortable fields. Only the documents on the page are loaded.

    Supports one writer at a time. Each search reads a snapshot from a completed build or update.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._states = Journal(spark, f"{path}/_states")

    def build(
        self,
        store: DataFrame,
        definitions: DataFrame,
        separators: Mapping[str, str] | None = None,
        label: str | None = None,
    ) -> FieldIndex:
        """Index the documents under each definition's prefix. No-op if `label` has already been committed.

        Tags are split on commas unless `separators` overrides the delimiter for their field. Unparseable numbers and
        points, and out-of-range coordinates, are treated as missing.
        """
        if not self._has(label):
            build_id = f"build-{uuid.uuid4().hex}"
            separators = dict(separators or {})
            snapshot = SegmentSnapshot(
                self._spark, f"{self._path}/{build_id}", separators
            ).built_from(store, definitions)
            self._states.add(
                build=build_id,
                separators=separators,
                segments=snapshot.listed,
                label=label,
            )
        return self

    def update(self, changes: DataFrame, label: str | None = None) -> FieldIndex:
        """Upsert whole documents and delete those with null `pairs`. No-op if `label` has already been committed.

        Only the keys of other documents are read, unless their segment is due for a merge. Identical rows are
        deduplicated and rows without a key are ignored. Raises ValueError for conflicting rows with the same key.
        """
        if not self._has(label):
            snapshot = self.segments().with_changes(changes)
            self._states.add(
                **self._states.last() | {"segments": snapshot.listed, "label": label}
            )
        return self

    def segments(self) -> SegmentSnapshot:
        """Return the latest snapshot of the index."""
        if not (state := self._states.last()):
            raise FileNotFoundError(f"no field index has been built in {self._path}")
        segments = tuple(map(Segment._make, state["segments"]))
        return SegmentSnapshot(
            self._spark, f"{self._path}/{state['build']}", state["separators"], segments
        )

    def definitions(self) -> DataFrame:
        """Return the index definitions."""
        return self.segments().definitions()

    def pages(self, searches: DataFrame) -> DataFrame:
        """Run a materialized table of searches: `search_id`, `index_name`, `clauses` and page bounds `_skip`, `_end`.

        Returns each search's `total`, and the `pos` (in key order), `doc_key` and `pairs` of the documents on its page.
        An empty page returns a single row with the total and no document.
        """
        snapshot = self.segments()
        blocks = materialize(snapshot.postings().matches(searches))
        totals = blocks.groupBy("search_id").agg(F.sum("size").alias("total"))
        all_totals = (
            searches.select("search_id")
            .join(totals, "search_id", "left")
            .fillna(0, "total")
        )
        return all_totals.join(
            _load(snapshot, _get_page_matches(snapshot, blocks, searches)),
            "search_id",
            "left",
        )

    def search(
        self, name: str, query: Query, page: Page, keep_total: bool = False
    ) -> DataFrame:
        """Search the named index. Equivalent to `Collection.search` on its flat documents.

        Raises InvalidSearchError for text filters and anything else `siftwell.plans.clauses` cannot express. Use
        `collection` for those queries.
        """
        return self.search_all(name, {name: (query, page)}, keep_total)[name]

    def search_all(
        self,
        name: str,
        searches: Mapping[str, tuple[Query, Page]],
        keep_total: bool = False,
    ) -> dict[str, DataFrame]:
        """Run `search` for a batch of queries, sharing index lookups and document loading."""
        snapshot = self.segments()
        index, scope = _resolve_index(snapshot, name)
        rows = [
            _build_search_row(search_id, scope, *search)
            for search_id, search in searches.items()
        ]
        searches_df = materialize(create_literal_df(self._spark, _SEARCH_SCHEMA, rows))
        blocks = materialize(snapshot.postings().matches(searches_df))
        totals = dict(blocks.groupBy("search_id").sum("size").collect())

        page_matches = {}
        for search_id, (query, page) in searches.items():
            hits = blocks.where(
                (col("search_id") == search_id)
                & lit(page.offset < totals.get(search_id, 0))
            )
            ranked = (
                _get_sorted_page(snapshot, index, hits, query, page)
                if query.order
                else _get_page_matches(snapshot, hits, searches_df)
            )
            page_matches[search_id] = ranked.select(
                lit(name).alias("index_name"), "number", "pos"
            )
        documents = materialize(
            _load(snapshot, union_with_labels(page_matches, "search_id"))
        )

        results = {}
        for search_id, (query, page) in searches.items():
            hits = documents.where(col("search_id") == search_id)
            projected = decode_collection(index, hits).matches(
                Query(returned=query.returned)
            )
            page_df = projected.join(hits.select(DOC_KEY, "pos"), DOC_KEY)
            page_df = (
                (pad_empty_page(page_df) if keep_total else page_df)
                .orderBy("pos")
                .limit(page.size + keep_total)
            )
            results[search_id] = page_df.withColumn(
                "total", lit(totals.get(search_id, 0)).cast("bigint")
            )
        return results

    def collection(self, name: str, query: Query) -> Collection:
        """Return a `Collection` prefiltered by the bitmaps. Any of its methods can be called with the same query.

        Text matching and aggregations then run only on documents that pass the numeric, tag and radius filters. Blocks
        with none are skipped. Raises InvalidSearchError for scored queries, which need statistics over all documents.
        """
        if query.scored:
            raise InvalidSearchError("a field index has no counts to score by")
        snapshot = self.segments()
        index, scope = _resolve_index(snapshot, name)
        clauses = extract_implied_clauses(AllOf(tuple(query.conditions(scope))), scope)
        search = {"search_id": name, "index_name": name, "clauses": clauses}
        searches_df = materialize(
            create_literal_df(self._spark, _SEARCH_SCHEMA, [search])
        )
        blocks = materialize(snapshot.postings().matches(searches_df))
        documents = _in_blocks(snapshot.documents(), blocks.select("block")).where(
            col("index_name") == name
        )
        # Materialize so Spark cannot push the query's filters, and thus the decoding, below the bitmap filter.
        return decode_collection(
            index,
            materialize(_filter_by_bitmaps(documents, blocks).select(DOC_KEY, PAIRS)),
        )

    def _has(self, label: str | None) -> bool:
        return label is not None and any(
            state["label"] == label for state in self._states.records()
        )


def _resolve_index(snapshot: SegmentSnapshot, name: str) -> tuple[Index, Scope]:
    index = catalog.index_from_definition(
        catalog.get_definition(snapshot.definitions(), name), snapshot.separators
    )
    return index, Scope(
        index, decode_collection(index, snapshot.documents()).rows.schema
    )


def _build_search_row(search_id: str, scope: Scope, query: Query, page: Page) -> dict:
    require_page(page)
    if (
        replace(query, filters=(), order=None, returned=(), include_deleted=False)
        != Query()
    ):
        raise InvalidSearchError(
            "a field index takes only filters, an order and the fields to return"
        )
    for name in [*query.returned, *([query.order.name] if query.order else [])]:
        scope.field(name)
    clauses = build_clauses(AllOf(tuple(query.conditions(scope))), scope)
    bounds = {"_skip": page.offset, "_end": page.end}
    return {
        "search_id": search_id,
        "index_name": scope.index.name,
        "clauses": clauses,
        **bounds,
    }


def _get_sorted_page(
    snapshot: SegmentSnapshot, index: Index, blocks: DataFrame, query: Query, page: Page
) -> DataFrame:
    field = index.find(query.order.name)
    pairs = col("sortable" if field.sortable else PAIRS).alias(PAIRS)
    projected = (
        snapshot.documents()
        .where(col("index_name") == index.name)
        .select(DOC_KEY, pairs, "block", "number")
    )
    decoded = decode_collection(
        index.only(field.name), _filter_by_bitmaps(projected, blocks), keep=["number"]
    )
    sortable = with_sort_keys(
        decoded.rows, ["number"], query, Scope(decoded.index, decoded.rows.schema)
    )
    return take_page(*sortable, page, total=lit(None))


def _get_page_matches(
    snapshot: SegmentSnapshot, blocks: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return the `number` and `pos` of the matches on each search's page, merging segments in key order."""
    candidates = _get_page_candidates(snapshot, blocks, searches)
    if len(snapshot.listed) > 1:
        keyed = _join_documents(snapshot, candidates).select(
            *candidates.drop("pos").columns, DOC_KEY
        )
        candidates = with_row_numbers(keyed, [DOC_KEY], ["search_id"]).withColumn(
            "pos", col("pos") + col("_passed")
        )
    return candidates.where("_skip < pos AND pos <= _end").select(
        "search_id", "index_name", "number", "pos"
    )


def _get_page_candidates(
    snapshot: SegmentSnapshot, blocks: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return the matches that may be on the page, with their per-segment `pos`. Only their bitmaps are exploded.

    `_passed` counts the skipped matches, which would precede the page even if all other segments' matches sorted first.
    """
    segment_keys = ["search_id", "_segment"]
    search_window = Window.partitionBy("search_id")
    sizes = blocks.withColumn("_segment", snapshot.segment_of(col("block")))
    sizes = slice_offsets(
        sizes.selectExpr(*segment_keys, f"block AS {SLICE}", "size AS _size"),
        segment_keys,
    )
    bounded = (
        join_small_side(
            sizes, searches.select("search_id", "_skip", "_end"), ["search_id"], [SLICE]
        )
        .withColumn(
            "_from",
            greatest(
                col("_skip") + col("total") - F.sum("_size").over(search_window), lit(0)
            ),
        )
        .withColumn(
            "_passed", F.sum(expr("IF(_before = 0, _from, 0)")).over(search_window)
        )
    )
    page_blocks = bounded.where(
        "_before < _end AND _from < _before + _size"
    ).withColumnRenamed(SLICE, "block")
    doc_numbers = to_numbers(page_blocks.join(blocks, ["search_id", "block"]))
    pos = col("_before") + row_number().over(
        Window.partitionBy("search_id", "block").orderBy("number")
    )
    candidates = doc_numbers.withColumn("pos", pos).where("_from < pos AND pos <= _end")
    return candidates.select(
        "search_id", "index_name", "number", "pos", "_passed", "_skip", "_end"
    )


def _load(snapshot: SegmentSnapshot, matches: DataFrame) -> DataFrame:
    return _join_documents(snapshot, matches).select("search_id", "pos", DOC_KEY, PAIRS)


def _join_documents(snapshot: SegmentSnapshot, matches: DataFrame) -> DataFrame:
    matches = materialize(matches)
    documents = _in_blocks(
        snapshot.documents(), matches.select(bitmap_bucket_number("number"))
    )
    return join_small_side(documents, matches, ["index_name", "number"], ["number"])


def _in_blocks(documents: DataFrame, blocks: DataFrame) -> DataFrame:
    """Filter documents by a single-column DataFrame of block ids. Returns all documents if there are too many ids."""
    block_ids = blocks.distinct().take(_MAX_LISTED_BLOCKS + 1)
    if len(block_ids) > _MAX_LISTED_BLOCKS:
        return documents
    return documents.where(any_of(col("block") == block for (block,) in block_ids))


def _filter_by_bitmaps(documents: DataFrame, blocks: DataFrame) -> DataFrame:
    joined = join_small_side(
        documents,
        blocks.select("block", "bitmap"),
        ["block"],
        ["number"],
        copies=_UNPACKED,
    )
    return joined.where(bitmap_contains(col("bitmap"), col("number")))
