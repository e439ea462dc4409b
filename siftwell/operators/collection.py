"""Search and aggregation over the rows of an index."""

from __future__ import annotations

import functools
import re
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode_outer, when
from pyspark.sql.types import IntegralType

from siftwell.functions import logic
from siftwell.functions.keys import document_key
from siftwell.functions.times import from_epoch_seconds
from siftwell.operators import documents
from siftwell.operators.evaluation import evaluate_once, filter_without_pushdown
from siftwell.operators.joins import join_to_page
from siftwell.operators.pages import pad_empty_page, fits_single_merge, take_page
from siftwell.operators.presentation import summarize_and_highlight
from siftwell.operators.ranking import with_row_numbers, order_by, row_count_column
from siftwell.operators.references import Reference, load_page_references
from siftwell.operators.scoring import INTERMEDIATE_COLUMNS, Scorer, round_score
from siftwell.operators.steps import AggregationState
from siftwell.operators.term_statistics import TermStatistics
from siftwell.plans.aggregation import Aggregation
from siftwell.plans.filters import AllOf
from siftwell.plans.paging import Page, SortKey
from siftwell.plans.query import Query
from siftwell.plans.scope import Scope, curve_column, presence_column
from siftwell.schema import DOC_KEY, FieldType, Index
from siftwell.sources.scratch import pin


class Collection:
    """An index definition together with the rows to search.

    The rows may be the entity's source table, a persisted index, or decoded flat documents. Every method validates its
    query against the index, raising InvalidSearchError before any data is read, and returns a DataFrame.

    Paginated results include `pos`, the 1-based position, and `total`, the total match count. Scoring uses the
    persisted `statistics` if provided, and otherwise computes them from the rows.
    """

    def __init__(
        self,
        index: Index,
        rows: DataFrame,
        hide_deleted: bool = True,
        statistics: TermStatistics | None = None,
    ) -> None:
        self.index = index
        self.rows = rows
        self.hide_deleted = hide_deleted
        self.statistics = statistics

    def by_index_name(self) -> Collection:
        """Return a view with plain index semantics, where documents flagged as soft-deleted also match."""
        return Collection(
            self.index, self.rows, hide_deleted=False, statistics=self.statistics
        )

    def matches(self, query: Query) -> DataFrame:
        """Return all matches, unordered, with `doc_key` and either all columns or the id and requested fields."""
        search = _ResolvedSearch(self, query)
        return search.shown(search.found)

    def count(self, query: Query) -> DataFrame:
        """Return a single row with the match count in `total`."""
        return _ResolvedSearch(self, replace(query, scored=False)).found.selectExpr(
            "count(*) AS total"
        )

    def search(
        self,
        query: Query,
        page: Page,
        references: Sequence[Reference] = (),
        keep_total: bool = False,
    ) -> DataFrame:
        """Return one sorted page of `matches`, joined with the rows they reference.

        With `keep_total`, an out-of-range page returns a single row with only `total` set.
        """
        search = _ResolvedSearch(self, query)
        page_df = search.shown(search.page(page, search.wanted_columns), "pos", "total")
        result = load_page_references(page_df, self.index.id_column, references)
        return (
            (search.never_empty(result) if keep_total else result)
            .orderBy("pos")
            .limit(page.size + keep_total)
        )

    def ids(self, query: Query, page: Page) -> DataFrame:
        """Return one page of matching ids. An out-of-range page returns a single row with only `total` set."""
        search = _ResolvedSearch(self, query)
        page_df = search.page(page, [self.index.id_column])
        return search.never_empty(page_df.select("pos", self.index.id_column, "total"))

    def keys(self, query: Query, page: Page, keep_total: bool = False) -> DataFrame:
        """Return one page of matching document keys. See `search` for `keep_total`."""
        search = _ResolvedSearch(self, query)
        page_df = search.page(page, [DOC_KEY])
        return search.never_empty(page_df) if keep_total else page_df

    def first(self, query: Query, references: Sequence[Reference] = ()) -> DataFrame:
        """Return exactly one row: the first match with `found` true, or nulls with `found` false."""
        match = self.search(query, Page(1, 1), references).drop("total")
        return (
            pad_empty_page(match)
            .selectExpr("pos IS NOT NULL AS found", "*")
            .drop("pos")
        )

    def ranked(self, query: Query) -> DataFrame:
        """Return all `matches` with `pos` and `total`, without pagination."""
        search = _ResolvedSearch(self, query)
        df, sort_keys = search.sortable(search.wanted_columns)
        return search.shown(with_row_numbers(df, order_by(sort_keys)), "pos", "total")

    def condition(self, query: Query) -> Column:
        """Return the query as a predicate on `prepared` rows, for use in custom DataFrame code."""
        return _ResolvedSearch(self, query).condition

    def label(self, queries: Mapping[str, Query], name: str) -> DataFrame:
        """Run multiple queries in one scan. Returns a row per query and match, with the query key in column `name`."""
        searches = {key: _ResolvedSearch(self, query) for key, query in queries.items()}
        labels = [when(search.condition, key) for key, search in searches.items()]
        df = (
            self.prepared
            if any(search.costly for search in searches.values())
            else self.rows
        )
        return (
            df.where(
                logic.any_of(search.cheap_condition for search in searches.values())
            )
            .withColumn("_labels", array(*labels).cast("array<string>"))
            .select(explode_outer("_labels").alias(name), *self.columns)
            .where(col(name).isNotNull())
        )

    def aggregate(self, aggregation: Aggregation) -> DataFrame:
        """Run an aggregation and return all result rows."""
        return self._report(aggregation).all_rows()

    def aggregate_page(self, aggregation: Aggregation, page: Page) -> DataFrame:
        """Return one page of an aggregation, with the unpaginated row count in `total`."""
        return self._report(aggregation).page(page)

    @functools.cached_property
    def prepared(self) -> DataFrame:
        """All rows, with the derived columns that a `condition` may reference."""
        return Scope(self.index, self.rows.schema).with_derived(self.rows)

    @functools.cached_property
    def columns(self) -> list[str]:
        """The column names, excluding internal search columns."""
        hidden = {
            name_fn(field)
            for field in self.index.fields
            for name_fn in (presence_column, curve_column)
        }
        text_columns = {field.column for field in self.index.text_fields}
        hidden |= {
            name
            for name, dtype in self.rows.dtypes
            if name in text_columns and dtype.startswith("struct")
        }
        return [name for name in self.rows.columns if name not in hidden]

    @functools.cached_property
    def is_live(self) -> Column:
        """A predicate that is true for rows that are not soft-deleted."""
        return documents.is_live(self.index, self.rows)

    def _report(self, aggregation: Aggregation) -> AggregationState:
        search = _ResolvedSearch(self, replace(aggregation.query, scored=False))
        decoded_columns = {}
        for field in self.index.fields:
            if field.column in self.columns and search.scope.needs_decoding(field):
                value = search.scope.value(field)
                decoded_columns[field.column] = (
                    from_epoch_seconds(value) if field.type is FieldType.TIME else value
                )
        initial = AggregationState(
            search.found.withColumns(decoded_columns),
            [self.index.id_column],
            self.columns,
        )
        return functools.reduce(AggregationState.after, aggregation.steps, initial)


def with_sort_keys(
    matches: DataFrame, columns: Sequence[str], query: Query, scope: Scope
) -> tuple[DataFrame, list[SortKey]]:
    """Select `columns` and the query's sort key columns. Also returns the sort keys, which define a total order."""
    row_id = col(scope.index.id_column)
    order = query.order
    if order is not None:
        field = scope.field(order.name)
        sort_exprs = [
            expr
            for expr in (scope.presence(field), scope.value(field), row_id)
            if expr is not None
        ]
        sort_specs = [(expr, order.descending) for expr in sort_exprs]
    else:
        sort_specs = (
            [(round_score("score"), True), (row_id, False)]
            if query.scored
            else [(row_id, False)]
        )
    keys = {
        SortKey(f"_key_{i}", descending): expr
        for i, (expr, descending) in enumerate(sort_specs)
    }
    return matches.select(
        *dict.fromkeys(columns), *(expr.alias(key.name) for key, expr in keys.items())
    ), list(keys)


class _ResolvedSearch:
    """A query resolved against a collection."""

    def __init__(self, collection: Collection, query: Query) -> None:
        self._collection = collection
        self._query = query
        self._index = collection.index
        self.scope = Scope(collection.index, collection.rows.schema, query.text)

        conditions = query.conditions(self.scope)
        self._terms = AllOf(tuple(conditions)).terms(self.scope)
        self._scorer = Scorer(self.scope, self._terms)
        self.costly, cheap = [], []
        for condition in conditions:
            (
                self.costly if condition.is_costly or self.scope.is_decoded else cheap
            ).append(condition.column(self.scope))
        exclude_deleted = self._index.drops_soft_deleted or (
            collection.hide_deleted and not query.include_deleted
        )
        self._visible = [collection.is_live] if exclude_deleted else []
        self.cheap_condition = logic.all_of(
            [*self._visible, *self._key_condition(), *cheap]
        )

    @property
    def condition(self) -> Column:
        return logic.all_of([self.cheap_condition, *self.costly])

    @functools.cached_property
    def found(self) -> DataFrame:
        """The matching rows with document keys, intermediate columns and, if requested, scores."""
        df = (
            self._collection.prepared
            if self.costly or self._query.scored
            else self._collection.rows
        )
        matches = df.where(self.cheap_condition)
        if self.costly:
            matches = filter_without_pushdown(matches, logic.all_of(self.costly))
        if self._query.scored:
            stored_stats = self._collection.statistics
            term_counts = stored_stats and stored_stats.counts(
                self._scorer.plain_words, with_deleted=not self._visible
            )
            statistics = self._scorer.statistics(
                df.where(logic.all_of(self._visible)), self.condition, term_counts
            )
            matches = self._scorer.score(matches, statistics)
        return (
            matches
            if DOC_KEY in self._collection.columns
            else matches.withColumn(DOC_KEY, document_key(self._index))
        )

    @property
    def wanted_columns(self) -> list[str]:
        """The columns of `found` required by `shown`."""
        query = self._query
        requested = [self.scope.column_of(name) for name in query.returned]
        names = [
            DOC_KEY,
            self._index.id_column,
            *(requested or self._collection.columns),
        ]
        names += ["text_score", "score"] if query.scored else []
        names += INTERMEDIATE_COLUMNS if query.explained else []
        return list(dict.fromkeys(names))

    def sortable(self, columns: Sequence[str]) -> tuple[DataFrame, list[SortKey]]:
        return with_sort_keys(self.found, columns, self._query, self.scope)

    def page(self, page: Page, columns: Sequence[str]) -> DataFrame:
        """Return `columns` for one page. For large shuffles, paginate ids first, then join the source columns back."""
        id_column = self._index.id_column
        source_df = self._collection.rows
        deferred_columns = [
            name for name in columns if name in source_df.columns and name != id_column
        ]
        if fits_single_merge(source_df, page):
            deferred_columns = []
        shuffled_columns = [
            id_column,
            *(name for name in columns if name not in deferred_columns),
        ]
        if self._query.scored:
            # Reuse the match count from scoring to avoid another scan.
            page_df = take_page(
                *self.sortable([*shuffled_columns, "_statistics"]),
                page,
                col("_statistics.matches"),
            )
        else:
            page_df = take_page(*self.sortable(shuffled_columns), page)
        if deferred_columns:
            page_df = join_to_page(
                pin(page_df), source_df.select(id_column, *deferred_columns), id_column
            )
        return page_df.select(*columns, "pos", "total")

    def never_empty(self, page_df: DataFrame) -> DataFrame:
        """Return the page with `total` set, padding an empty page with one row of nulls."""
        padded = pad_empty_page(page_df.drop("total")).withColumn(
            "total", row_count_column(self.found)
        )
        return padded.select(*page_df.columns)

    def shown(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the output columns and `extra_columns`, with any requested explanations, summaries and highlights."""
        rows = rows.select(*self.wanted_columns, *extra_columns)
        if self._query.explained:
            rows = evaluate_once(rows, explanation=self._scorer.explanation()).drop(
                *INTERMEDIATE_COLUMNS
            )
        return summarize_and_highlight(rows, self._query, self.scope, self._terms)

    def _key_condition(self) -> list[Column]:
        keys = self._query.keys
        schema = self._collection.rows.schema
        id_column = self._index.id_column
        if not keys:
            return []
        if DOC_KEY in schema.names:
            return [col(DOC_KEY).isin(*keys)]
        if not isinstance(schema[id_column].dataType, IntegralType):
            return [document_key(self._index).isin(*keys)]
        # The keys are not stored, so parse them into ids to allow predicate pushdown.
        key_pattern = re.compile(
            re.escape(self._index.key_prefix) + "(0|-?[1-9][0-9]*)"
        )
        ids = [int(match[1]) for match in map(key_pattern.fullmatch, keys) if match]
        return [
            col(id_column).isin(
                *(row_id for row_id in ids if -(2**63) <= row_id < 2**63)
            )
        ]
