"""A persisted inverted index that serves searches without reading the source text."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from siftwell.errors import InvalidSearchError
from siftwell.functions.terms import Term
from siftwell.operators.collection import Collection
from siftwell.operators.documents import documents, is_live
from siftwell.operators.joins import join_small_side
from siftwell.operators.patterns import (
    PATTERN_TYPE,
    TermDictionary,
    find_matching_terms,
    term_to_pattern,
)
from siftwell.operators.postings import PostingsTable, postings
from siftwell.operators.references import Reference
from siftwell.operators.term_statistics import (
    LIVE,
    SIGN,
    FIELD_TOTAL_TERM,
    TermStatistics,
)
from siftwell.plans.filters import AllOf
from siftwell.plans.paging import Page
from siftwell.plans.query import Query
from siftwell.plans.scope import Scope
from siftwell.schema import DOC_KEY, Field, FieldType, Index
from siftwell.sources.keyed_table import KeyedTable
from siftwell.sources.literals import create_literal_df
from siftwell.sources.scratch import materialize
from siftwell.sources.sizes import repartition_if_small
from siftwell.sources.table import Table

_VERSION = "_edition"


class InvertedIndex:
    """Stores postings by term, plus a narrow document table with non-text fields and text field lengths.

    Postings are append-only. Each belongs to a document version, and the document table records the current version,
    so joining the two at search time drops stale postings. Compaction removes them after `compact_after` updates.

    `statistics` is maintained on every update, so a scored search reads only matching documents. `dictionary` expands
    prefix, wildcard and fuzzy patterns into terms, so a pattern search reads only the postings of matching terms.
    """

    def __init__(
        self, spark: SparkSession, path: str, index: Index, compact_after: int = 200
    ) -> None:
        extra = {
            index.score_column: FieldType.FLOAT,
            index.language_column: FieldType.TAG,
        }
        self.index = index
        self._spark = spark
        self._stored = index.plus(
            *(
                Field(name, kind)
                for name, kind in extra.items()
                if name and not index.find(name)
            )
        )
        self._compact_after = compact_after
        self.postings = PostingsTable(Table(spark, f"{path}/postings"))
        self.statistics = TermStatistics(spark, f"{path}/statistics")
        self.dictionary = TermDictionary(spark, f"{path}/dictionary")
        self._documents = KeyedTable(spark, f"{path}/documents", [index.id_column])

    def build(self, rows: DataFrame, label: str | None = None) -> InvertedIndex:
        """Rebuild the index from `rows`. Retrying with the same label completes only the unfinished steps."""
        docs = self._edition(rows, label)
        self.postings.replace(self._postings_of(docs), docs, label)
        self._documents.replace(self._without_texts(docs), label)
        self.statistics.replace(
            self._countable(self.postings.read(), self._documents.read()), label
        )
        self.dictionary.replace(self.statistics.vocabulary(), label)
        return self

    def update(
        self, rows: DataFrame, old_rows: DataFrame, label: str | None = None
    ) -> InvertedIndex:
        """Replace `old_rows` with `rows` in the index. `old_rows` must be passed exactly as they were indexed.

        The change is atomic for matching, but a search may score with the new statistics just before it is visible.
        """
        if len(
            self.postings.table.append_properties()
        ) >= self._compact_after and not self.postings.table.has(label):
            self.compact()
        new_docs = self._edition(rows, label)
        old_docs = self._edition(old_rows, label)
        self.postings.append(self._postings_of(new_docs), label)
        signed_docs = new_docs.withColumn(SIGN, lit(1)).unionByName(
            old_docs.withColumn(SIGN, lit(-1))
        )
        signed_postings = postings(self.index, signed_docs, keep=[LIVE, SIGN])
        self.statistics.correct(
            self._countable(signed_postings, self._without_texts(signed_docs), SIGN),
            label,
        )
        self._documents.upsert(self._without_texts(new_docs), label, cleared=old_rows)
        return self

    def compact(self) -> InvertedIndex:
        """Remove stale postings, compact the statistics, and add new terms to the dictionary."""
        postings_df = self.postings.read()
        # Refresh the dictionary first: only uncompacted statistics record which terms it is missing.
        self.dictionary.replace(self.statistics.vocabulary())
        self.statistics.compact()
        self.postings.replace(
            postings_df.join(self._documents.read(), self._key, "left_semi"),
            postings_df,
        )
        return self

    def search(
        self, query: Query, page: Page, references: Sequence[Reference] = ()
    ) -> DataFrame:
        """Run `Collection.search` on the index. To return text fields, load the page's source rows via `references`."""
        return self.collection(query).search(query, page, references)

    def collection(self, query: Query) -> Collection:
        """Return the documents with postings for the query's terms, for use by any `Collection` method with that query.

        Text fields cannot be sorted by or returned, and stop words cannot be searched for.
        """
        scope = self.scope(query)
        condition = AllOf(query.filters)
        postings_df = self.lookup([term for _, term in condition.tested_terms(scope)])
        rows = self.with_hits(
            postings_df, "inner" if condition.needs_a_term else "left"
        )

        def attach_hits(field: Field) -> Column:
            field_hits = F.filter("_hits", lambda hit: hit["field_name"] == field.name)
            return col(field.column).withField("hits", field_hits)

        text_cols = {
            field.column: attach_hits(field) for field in self.index.text_fields
        }
        return Collection(
            self.index,
            rows.withColumns(text_cols).drop("_hits"),
            statistics=self.statistics,
        )

    def lookup(self, terms: Sequence[Term]) -> DataFrame:
        """Return only the postings that these terms can match, including stale ones."""
        exact_terms = [term for term in terms if term.spellings is not None]
        patterns = [
            {"pattern": term_to_pattern(term)}
            for term in dict.fromkeys(terms)
            if term.spellings is None
        ]
        if not patterns:
            return self.postings.lookup(exact_terms)
        exact_rows = [{"term": word} for term in exact_terms for word in term.spellings]
        expanded = self.expand(
            create_literal_df(self._spark, f"pattern {PATTERN_TYPE}", patterns)
        )
        terms_df = materialize(
            expanded.select("term").union(
                create_literal_df(self._spark, "term string", exact_rows)
            )
        )
        return self.postings.lookup_all(terms_df, terms_df)

    def expand(self, patterns: DataFrame) -> DataFrame:
        """Expand each `pattern` to one row per matching `term`. May include terms no longer in any document."""
        if not self.dictionary.exists():
            return find_matching_terms(patterns, self.statistics.vocabulary())
        return self.dictionary.expand(patterns, self.statistics.changed_terms())

    def holders(self, terms_df: DataFrame) -> DataFrame:
        """Return the ID and distinct matched `terms` of each live document that contains any of the given terms.

        `terms_df` must be a materialized table with a `term` column.
        """
        postings_df = self.postings.lookup_all(terms_df, terms_df).where(LIVE)
        doc_terms = postings_df.groupBy(self._key).agg(
            collect_set("term").alias("terms")
        )
        if self.postings.table.appended() is not None:
            doc_terms = doc_terms.join(self._documents.read(), self._key, "left_semi")
        return doc_terms.drop(_VERSION)

    def scope(self, query: Query) -> Scope:
        """Return the scope for resolving the query. Raises InvalidSearchError if it needs data that is not stored."""
        field_names = [*query.returned, *([query.order.name] if query.order else [])]
        if any(self.index.find(name) in self.index.text_fields for name in field_names):
            raise InvalidSearchError(
                f"the inverted index of {self.index.name} holds no text to sort by or return"
            )
        if query.text.keep_stop_words and self.index.stop_words:
            raise InvalidSearchError(
                f"the inverted index of {self.index.name} holds no stop words"
            )
        return Scope(self.index, self.documents().schema, query.text)

    def documents(self) -> DataFrame:
        """Read the current documents. Each text field is a struct containing its `length`, or null."""
        return self._documents.read().drop(_VERSION, LIVE)

    def with_hits(self, postings_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the `documents` to their current postings in `postings_df`, as `_hits` sorted by field and term."""
        steps = col("steps" if self.index.stop_words else "positions").alias("steps")
        hit = struct("field_name", "term", "positions", steps)
        hits = materialize(
            postings_df.groupBy(self._key).agg(
                sort_array(collect_list(hit)).alias("_hits")
            )
        )
        return join_small_side(
            self._documents.read(), hits, self._key, self._key, how
        ).drop(_VERSION, LIVE)

    @property
    def _key(self) -> list[str]:
        return [self.index.id_column, _VERSION]

    def _edition(self, rows: DataFrame, label: str | None) -> DataFrame:
        docs = repartition_if_small(documents(self._stored, rows).drop(DOC_KEY))
        version = xxhash64(lit(label or uuid.uuid4().hex))
        return docs.withColumns({_VERSION: version, LIVE: is_live(self.index, docs)})

    def _countable(
        self, postings_df: DataFrame, docs: DataFrame, *keep: str
    ) -> DataFrame:
        """Build the input rows for term statistics from postings and the documents returned by `_without_texts`."""
        lengths = [
            struct(lit(f.name), zeroifnull(col(f.column)["length"]))
            for f in self.index.text_fields
        ]
        fields = inline(array(*lengths).cast("array<struct<field_name:string,tf:int>>"))
        field_totals = docs.select(
            lit(FIELD_TOTAL_TERM).alias("term"), fields, LIVE, *keep
        )
        return postings_df.select(field_totals.columns).union(field_totals)

    def _postings_of(self, docs: DataFrame) -> DataFrame:
        # Without stop words, `steps` would duplicate `positions`.
        return postings(
            self.index,
            docs,
            with_steps=bool(self.index.stop_words),
            keep=[_VERSION, LIVE],
        )

    def _without_texts(self, docs: DataFrame) -> DataFrame:
        scope = Scope(self.index, docs.schema)
        lengths = {
            field.column: when(
                isnotnull(field.column),
                struct(scope.text(field).length().alias("length")),
            )
            for field in self.index.text_fields
        }
        return scope.with_derived(docs).withColumns(lengths).select(*docs.columns)
