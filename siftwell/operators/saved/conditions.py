"""Compile free-form filters into table rows so that any number of them can be joined to the documents in one scan.

Each filter is split into single-field checks, stored as steps in evaluation order. Each step references the next step
on success and on failure, so nested groups need no expansion and evaluation short-circuits.

A filter is joined only to documents that have one of its `anchors` (join keys). Normally the anchors cover every
match. For filters that match `_by_default`, such as negations, they instead cover every document that does not match
or that contains one of the filter's terms.

The join is efficient for many selective filters. A small filter table is instead shipped to the tasks and evaluated
on whole `blocks` of documents, with identical results.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_union,
    arrays_overlap,
    bool_and,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode_outer,
    expr,
    forall,
    inline,
    lit,
    lower,
    posexplode,
    regexp_like,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from siftwell.functions import geo
from siftwell.functions.terms import (
    Fuzzy,
    PerLanguage,
    Term,
    Wildcard,
    Word,
    phrase_pattern,
)
from siftwell.functions.text import words
from siftwell.operators.evaluation import evaluate_once, filter_without_pushdown
from siftwell.operators.joins import join_small_side
from siftwell.operators.patterns import (
    PATTERN_TYPE,
    matches_pattern,
    find_matching_terms,
    term_to_pattern,
)
from siftwell.operators.saved import anchors, blocks
from siftwell.operators.saved.anchors import (
    Anchor,
    AnchorCover,
    Pattern,
    NumericRange,
    null_key,
)
from siftwell.operators.saved.blocks import MATCH, NO_MATCH
from siftwell.plans.filters import (
    MATCH_ALL,
    AllOf,
    AnyOf,
    FieldPredicate,
    Filter,
    Not,
    Preferred,
)
from siftwell.plans.scope import Scope
from siftwell.plans.text_filters import HasNoText, HasPhrase, HasTerm, HasWords
from siftwell.plans.value_filters import NULL_TAGS, Int, Tag
from siftwell.schema import Field, FieldType, Kind
from siftwell.sources.literals import create_literal_df
from siftwell.sources.scratch import materialize
from siftwell.sources.sizes import rules_fit_broadcast

_CHECK_TYPE = "struct<kind:string,field:string,words:array<string>,whole:bigint,numbers:array<double>>"
CONDITION_SCHEMA = f"""_anchors array<string>, _patterns array<{PATTERN_TYPE}>, _by_default boolean,
    _fields array<string>, _first int,
    _steps array<struct<number:int,test:{_CHECK_TYPE},passed:int,failed:int>>,
    _terms array<struct<term:string,test:{_CHECK_TYPE}>>"""

# Maximum total number of checks for block evaluation, since every block runs every check.
MAX_BLOCK_CHECKS = 20_000

# Estimated fraction of documents with a given tag or a null. Only used to choose which operand supplies the anchors.
_TAG_SELECTIVITY = 0.3
# Approximate ratio of broadcast size to Parquet size, as Parquet compresses the repeated names in the checks.
_UNPACKED = 16
# Conditions with equal values in these columns share their rows in the join.
_ANCHOR_COLUMNS = ("_anchors", "_patterns", "_by_default")


@dataclass(frozen=True)
class _Check:
    """A single-field predicate and its arguments.

    A document can pass only if it has one of the `anchors`. If `failing` is set, only documents in that range can fail.
    """

    kind: str
    field: str
    anchors: tuple[Anchor, ...]
    words: tuple[str, ...] = ()
    whole: int | None = None
    numbers: tuple[float, ...] = ()
    failing: NumericRange | None = None


_Condition = _Check | AllOf | AnyOf | Not


def build_condition_row(search_filter: Filter, scope: Scope) -> dict[str, Any]:
    """Compile a search-syntax filter into a `CONDITION_SCHEMA` row. Does not require a Spark session.

    Raises InvalidSearchError if the filter is not valid for the index.
    """
    condition = _build_condition(search_filter, scope)
    steps = []
    first_step = _compile_steps(condition, MATCH, NO_MATCH, steps)
    term_checks = [
        (term.text, check)
        for field, term in search_filter.terms(scope)
        for check in _term_checks(field, term)
    ]
    terms = [{"term": text, "test": vars(check)} for text, check in term_checks]

    match_cover = _anchor_cover(condition, True)
    exception_cover = _anchor_cover(
        _any([Not(condition), *(check for _, check in term_checks)]), True
    )
    by_default = anchors.share_of(match_cover) >= max(
        1, anchors.share_of(exception_cover)
    )
    cover = exception_cover if by_default else match_cover
    cells = {
        cell
        for anchor in cover
        if isinstance(anchor, NumericRange)
        for cell in anchor.cells()
    }
    return {
        "_anchors": sorted(
            cells.union(anchor for anchor in cover if isinstance(anchor, str))
        ),
        "_patterns": [vars(anchor) for anchor in cover if isinstance(anchor, Pattern)],
        "_by_default": by_default,
        "_fields": list({entry["test"]["field"] for entry in steps + terms}),
        "_first": first_step,
        "_steps": steps[::-1],
        "_terms": terms,
    }


class ConditionJoin:
    """Joins a materialized `conditions` table to the documents. The scope must use the same stop words as the table."""

    def __init__(self, conditions: DataFrame, scope: Scope, rows: DataFrame) -> None:
        usage = conditions.selectExpr(
            "explode_outer(_fields) AS name",
            "_by_default",
            "size(_patterns) > 0 AS expands",
        )
        names, self.has_defaults, has_patterns = usage.agg(
            collect_set("name"), *map(bool_or, usage.columns[1:])
        ).first()
        self._scope = scope
        self._fields = [scope.field(name) for name in sorted(names)]
        self._documents = _with_document_keys(scope, self._fields, rows)
        self._expands = has_patterns
        self._conditions = conditions.withColumn(
            "_anchoring", xxhash64(to_json(struct(*_ANCHOR_COLUMNS)))
        )

    @functools.cached_property
    def _anchors(self) -> DataFrame:
        """The materialized join keys. Expanding patterns takes an extra scan to build the vocabulary."""
        conditions = self._conditions
        anchor_sets = conditions.select("_anchoring", *_ANCHOR_COLUMNS).distinct()
        key_columns = ["_anchoring", "_by_default"]
        join_keys = anchor_sets.select(
            *key_columns, posexplode("_anchors").alias("_place", "_anchor")
        )
        if self._expands:
            patterns = anchor_sets.selectExpr(
                *key_columns,
                "size(_anchors) AS _place",
                "explode(_patterns) AS pattern",
            )
            vocabulary = self._documents.select(
                explode_outer("_words").alias("term")
            ).distinct()
            matched_terms = find_matching_terms(
                conditions.selectExpr("explode(_patterns) AS pattern").distinct(),
                vocabulary,
            )
            expanded = join_small_side(
                matched_terms,
                patterns,
                ["pattern"],
                ["term"],
                sized_like=conditions,
                copies=_UNPACKED,
            )
            join_keys = join_keys.union(
                expanded.select(*key_columns, "_place", "term").distinct()
            )
        return materialize(join_keys)

    def pairs(self, by_default: bool = False, only: Column | None = None) -> DataFrame:
        """Return the distinct (document, condition) pairs that share an anchor.

        Conditions are selected by `by_default` and the optional `only` predicate.
        """
        is_selected = col("_by_default") == by_default
        row_id = self._scope.index.id_column
        join_keys, conditions = (
            df.where(is_selected).drop("_by_default")
            for df in (self._anchors, self._conditions)
        )
        conditions = conditions if only is None else conditions.where(only)
        # A shuffle would copy each document once per key, so shuffle only ids and keys and join the documents back later.
        can_broadcast = rules_fit_broadcast(
            join_keys, _UNPACKED
        ) and rules_fit_broadcast(conditions, _UNPACKED)
        pairs = self._documents.select(
            "*" if can_broadcast else row_id, explode_outer("_offered").alias("_anchor")
        )
        for df, join_key in ((join_keys, "_anchor"), (conditions, "_anchoring")):
            pairs = join_small_side(pairs, df, [join_key], [row_id], copies=_UNPACKED)

        def is_earlier_match(word: Column) -> Column:
            return (word < col("_anchor")) & exists(
                "_patterns", lambda pattern: matches_pattern(word, pattern)
            )

        has_earlier_key = expr("arrays_overlap(slice(_anchors, 1, _place), _offered)")
        has_earlier_match = expr("_place = size(_anchors)") & exists(
            "_words", is_earlier_match
        )
        is_first = ~(has_earlier_key | has_earlier_match).eqNullSafe(True)
        return filter_without_pushdown(
            pairs if can_broadcast else pairs.join(self._documents, row_id), is_first
        )

    def outcomes(self, key: str, by_default: bool = False) -> DataFrame:
        """Return the condition `key`, document id and number of matched `terms` (null for no match) for each pair.

        Omitted pairs have the default outcome: no match, or a match with zero terms if `by_default` is set.
        """
        conditions = self._conditions.where(col("_by_default") == by_default)
        checks = concat("_steps.test", "_terms.test")
        supported = lit([" ".join(check) for check in self._block_inputs]).cast(
            "array<string>"
        )
        is_supported = forall(
            checks,
            lambda check: array_contains(
                supported, concat_ws(" ", check["kind"], check["field"])
            ),
        )
        n_checks, all_supported = conditions.agg(
            F.sum(when(is_supported, size(checks) + 1)), bool_and(is_supported)
        ).first()
        if (
            not n_checks
            or n_checks > MAX_BLOCK_CHECKS
            or not rules_fit_broadcast(conditions, _UNPACKED)
        ):
            return self._pair_by_pair(self.pairs(by_default), key)
        results = self._in_blocks(conditions.where(is_supported), key)
        return (
            results
            if all_supported
            else results.union(
                self._pair_by_pair(self.pairs(by_default, only=~is_supported), key)
            )
        )

    def _pair_by_pair(self, pairs: DataFrame, key: str) -> DataFrame:
        evaluated = evaluate_once(pairs, _held_terms=self._terms_if_matching)
        return evaluated.select(
            key, self._scope.index.id_column, expr("_held_terms AS terms")
        )

    def _in_blocks(self, conditions: DataFrame, key: str) -> DataFrame:
        condition_rows = (
            conditions.select(key, "_by_default", "_first", "_steps", "_terms")
            .toArrow()
            .to_pylist()
        )
        checks = [
            entry["test"]
            for condition in condition_rows
            for entry in condition["_steps"] + condition["_terms"]
        ]
        input_keys = sorted({(check["kind"], check["field"]) for check in checks})
        inputs = {
            blocks.input_name(*input_key): self._block_inputs[input_key]
            for input_key in input_keys
        }
        inputs[blocks.LANGUAGE] = (
            _language_number(self._scope) if "forms" in dict(input_keys) else lit(0)
        )

        key_rows = [
            {"_number": number, key: condition.pop(key)}
            for number, condition in enumerate(condition_rows)
        ]
        key_lookup = create_literal_df(
            conditions.sparkSession,
            f"_number:int,{conditions.schema[key].simpleString()}",
            key_rows,
        )
        row_id = self._scope.index.id_column
        outcomes = blocks.evaluate_block(condition_rows, inputs, self._scope.stop_words)
        evaluated = self._documents.select(row_id, inline(outcomes))
        return evaluated.join(broadcast(key_lookup), "_number").select(
            key, row_id, "terms"
        )

    @functools.cached_property
    def _block_inputs(self) -> dict[tuple[str, str], Column]:
        """The input column for each (check kind, field) pair that `blocks` can evaluate."""
        inputs = {}
        for field in self._fields:
            value, is_present, kinds = (
                col(_words_column_name(field)),
                self._scope.presence(field),
                (),
            )
            if field.kind is Kind.TEXT:
                is_present, kinds = None, (
                    "words",
                    "forms",
                    "wildcard",
                    "fuzzy",
                    "phrase",
                )
            elif field.kind is Kind.TAG:
                kinds = ("tags",)
            elif field.kind is Kind.NUMERIC:
                value = self._scope.value(field)
                if self._documents.select(value).dtypes[0][1] in (
                    "tinyint",
                    "smallint",
                    "int",
                    "bigint",
                    "double",
                ):
                    kinds = ("at_least", "above")
            inputs |= {
                (kind, field.name): (
                    value if is_present is None else when(is_present, value)
                )
                for kind in kinds
            }
            if field.kind in (Kind.TEXT, Kind.TAG):
                inputs["null", field.name] = _is_null(self._scope, field)
        return inputs

    @functools.cached_property
    def _terms_if_matching(self) -> Column:
        def passes(entry: Column) -> Column:
            return _passes(entry["test"], self._scope, self._fields)

        def advance(current_step: Column, step: Column) -> Column:
            next_step = when(passes(step), step["passed"]).otherwise(step["failed"])
            return when(current_step == step["number"], next_step).otherwise(
                current_step
            )

        term_count = size(array_distinct(F.filter("_terms", passes)["term"]))
        return when(aggregate("_steps", "_first", advance) == MATCH, term_count)


def _with_document_keys(
    scope: Scope, fields: list[Field], rows: DataFrame
) -> DataFrame:
    """Add `_words` (the tokens and tags of `fields`) and `_offered` (all join keys) to each document."""
    word_columns, extra_keys = {}, []
    for field in fields:
        if field.kind in (Kind.TEXT, Kind.TAG):
            word_columns[_words_column_name(field)] = _field_words(scope, field)
            extra_keys.append(array(when(_is_null(scope, field), null_key(field.name))))
        else:
            value = scope.value(field)
            extra_keys.append(
                anchors.numeric_cells(
                    field.name, value["lat"] if field.kind is Kind.GEO else value
                )
            )
    empty_array = array().cast("array<string>")
    documents = scope.with_derived(rows).withColumns(word_columns)
    documents = documents.withColumn(
        "_words", array_distinct(concat(empty_array, *word_columns))
    )
    return documents.withColumn(
        "_offered", array_union("_words", concat(empty_array, *extra_keys))
    )


def _build_condition(search_filter: Filter, scope: Scope) -> _Condition:
    """Convert a filter to a boolean expression tree of single-field checks."""
    match search_filter:
        case AllOf(parts) | AnyOf(parts):
            return type(search_filter)(
                tuple(_build_condition(part, scope) for part in parts)
            )
        case Not(part):
            return Not(_build_condition(part, scope))
        case Preferred():
            return MATCH_ALL
        case FieldPredicate(name=name, kind=kind, call=call):
            return _value_checks(scope.field(name, kind).name, *call)
        case HasNoText(names):
            return _any(_null_check(field.name) for field in scope.text_fields(names))
        case HasTerm(names, term):
            return _any(
                check
                for field in scope.text_fields(names)
                for check in _term_checks(field, term)
            )
        case HasPhrase(names, text):
            fields, phrase = scope.text_fields(names), scope.search_words(text)
            return _any(
                _phrase_check(field, phrase, scope) for field in fields if phrase
            )
        case HasWords(names, text):
            fields = scope.text_fields(names)
            word_conditions = [
                _any(
                    check
                    for field in fields
                    for check in _term_checks(field, scope.term(field, word))
                )
                for word in scope.search_words(text)
            ]
            return AllOf(tuple(word_conditions)) if word_conditions else _any(())
    raise TypeError(f"{search_filter} is no filter of the search syntax")


def _any(parts: Iterable[_Condition]) -> AnyOf:
    return AnyOf(tuple(parts))


def _null_check(field: str) -> _Check:
    return _Check("null", field, (null_key(field),))


def _value_checks(field: str, method: str, *args: Any) -> _Condition:
    if method == "any_of":
        non_null_tags = tuple(tag for tag in args if tag not in NULL_TAGS)
        null_checks = [_null_check(field)] if len(non_null_tags) < len(args) else []
        return _any([_Check("tags", field, non_null_tags, non_null_tags), *null_checks])
    if inverse_method := {"at_most": "above", "below": "at_least"}.get(method):
        return Not(_value_checks(field, inverse_method, *args))
    if method == "within":
        lat = args[1]
        lat_delta = math.degrees((args[2] + 1) / geo.EARTH_RADIUS_M)
        return _Check(
            method,
            field,
            (NumericRange(field, lat - lat_delta, lat + lat_delta),),
            numbers=tuple(map(float, args)),
        )
    (bound,) = args
    bound_kwargs = {"whole": bound} if isinstance(bound, int) else {"numbers": (bound,)}
    return _Check(
        method,
        field,
        (NumericRange(field, low=bound),),
        failing=NumericRange(field, high=bound),
        **bound_kwargs,
    )


def _phrase_check(field: Field, phrase: list[str], scope: Scope) -> _Check:
    longest = max(phrase, key=len)
    return _Check(
        "phrase",
        field.name,
        (longest,),
        (longest, phrase_pattern(phrase, scope.stop_words), *phrase),
    )


def _term_checks(field: Field, term: Term) -> list[_Check]:
    """Build the checks for a term. At least one passes if the field contains it."""
    match term:
        case Word():
            return [_Check("words", field.name, term.spellings, term.spellings)]
        case PerLanguage(variants=variants, fallback=fallback):
            forms = enumerate(
                [fallback.spellings, *(variant.spellings for _, variant in variants)]
            )
            return [
                _Check("forms", field.name, spellings, spellings, whole=language)
                for language, spellings in forms
            ]
        case Wildcard():
            longest = max(term.literals(), key=len)
            return [
                _Check(
                    "wildcard",
                    field.name,
                    (Pattern(**term_to_pattern(term)),),
                    (longest, term.pattern),
                )
            ]
        case Fuzzy(text, max_edits):
            return [
                _Check(
                    "fuzzy",
                    field.name,
                    (Pattern(**term_to_pattern(term)),),
                    (text, *term.pieces()),
                    whole=max_edits,
                )
            ]
    raise TypeError(f"{term} is no term of the search syntax")


def _compile_steps(
    condition: _Condition, passed: int, failed: int, steps: list[dict]
) -> int:
    """Append the condition's checks to `steps` in reverse evaluation order and return the entry step's number."""
    match condition:
        case Not(part):
            return _compile_steps(part, failed, passed, steps)
        case AllOf(parts):
            for part in reversed(parts):
                passed = _compile_steps(part, passed, failed, steps)
            return passed
        case AnyOf(parts):
            for part in reversed(parts):
                failed = _compile_steps(part, passed, failed, steps)
            return failed
    steps.append(
        {
            "number": len(steps),
            "test": vars(condition),
            "passed": passed,
            "failed": failed,
        }
    )
    return len(steps) - 1


def _anchor_cover(condition: _Condition, outcome: bool) -> AnchorCover:
    """Return anchors covering the documents for which the condition evaluates to `outcome`.

    At least one of the two outcomes has a cover.
    """
    match condition:
        case Not(part):
            return _anchor_cover(part, not outcome)
        case AllOf(parts) | AnyOf(parts):
            combine = (
                anchors.cover_of_all
                if isinstance(condition, AllOf) == outcome
                else anchors.cover_of_any
            )
            return combine(_anchor_cover(part, outcome) for part in parts)
    if outcome:
        return {
            anchor: _estimate_selectivity(anchor, condition)
            for anchor in condition.anchors
        }
    return condition.failing and {condition.failing: condition.failing.share}


def _estimate_selectivity(anchor: Anchor, check: _Check) -> float:
    """Estimate the fraction of documents that have the anchor, assuming longer words are rarer."""
    match anchor:
        case NumericRange():
            return anchor.share
        case Pattern(literals, max_edits):
            return max(sum(map(len, literals)) - max_edits, 1) ** -2
    return (
        _TAG_SELECTIVITY if check.kind in ("tags", "null") else (len(anchor) + 1) ** -2
    )


def _passes(check: Column, scope: Scope, fields: list[Field]) -> Column:
    """Return whether a document passes a check on one of `fields`. A null result counts as a failure."""
    return _choose(
        check["field"],
        {
            f.name: _choose(check["kind"], _predicates_by_kind(check, scope, f))
            for f in fields
        },
    )


def _choose(key: Column, cases: dict[str, Column]) -> Column:
    case_expr = when(lit(False), False)
    for name, value in cases.items():
        case_expr = case_expr.when(key == name, value)
    return case_expr


def _predicates_by_kind(check: Column, scope: Scope, field: Field) -> dict[str, Column]:
    """Map each check kind that the field supports to its predicate."""
    check_words = check["words"]
    int_arg = check["whole"]
    numbers = check["numbers"]

    def require_present(predicate: Column) -> Column:
        is_present = scope.presence(field)
        return predicate if is_present is None else is_present & predicate

    if field.kind is Kind.NUMERIC:
        # Keep integer bounds as bigint, since a double loses precision on large values.
        return {
            kind: when(int_arg.isNull(), compare(numbers[0]).column(scope)).otherwise(
                compare(int_arg).column(scope)
            )
            for kind, compare in (
                ("at_least", Int(field.name).at_least),
                ("above", Int(field.name).above),
            )
        }
    if field.kind is Kind.GEO:
        location = scope.value(field)
        centre = geo.point(numbers[0], numbers[1])
        return {
            "within": require_present(
                geo.is_valid(location)
                & (geo.distance_m(location, centre) <= numbers[2])
            )
        }
    words_col = _words_column_name(field)
    # `arrays_overlap` hashes every token, which is wasteful for a single word.
    has_any = when(
        size(check_words) == 1, array_contains(words_col, check_words[0])
    ).otherwise(arrays_overlap(words_col, check_words))
    if field.kind is Kind.TAG:
        return {"tags": require_present(has_any), "null": _is_null(scope, field)}

    text = scope.text(field).lowered
    max_edits = int_arg.cast("int")
    has_fuzzy_match = exists(
        words_col,
        lambda word: call_function("levenshtein", word, check_words[0], max_edits) >= 0,
    )
    return {
        "words": has_any,
        "forms": (_language_number(scope) == int_arg) & has_any,
        **dict.fromkeys(
            ("wildcard", "phrase"),
            text.contains(check_words[0]) & regexp_like(text, check_words[1]),
        ),
        "fuzzy": exists(check_words, lambda substring: text.contains(substring))
        & has_fuzzy_match,
        "null": _is_null(scope, field),
    }


def _is_null(scope: Scope, field: Field) -> Column:
    return (
        Tag(field.name).any_of("")
        if field.kind is Kind.TAG
        else HasNoText((field.name,))
    ).column(scope)


def _language_number(scope: Scope) -> Column:
    """Return the 1-based position of the document's language in `scope.other_languages`, or 0 if it is not listed."""
    language_name = lower(scope.index.language_column or lit(""))
    languages = enumerate(scope.other_languages, 1)
    return coalesce(
        *(
            when(language_name.isin(*language.names), position)
            for position, language in languages
        ),
        lit(0),
    )


def _field_words(scope: Scope, field: Field) -> Column:
    """Return the field's tokens or tags as a non-null array."""
    if field.kind is Kind.TEXT:
        return words(scope.text(field).lowered)
    value = scope.value(field)
    return (
        coalesce(value, array())
        if field.type is FieldType.TAG_LIST
        else array(value.cast("string"))
    )


def _words_column_name(field: Field) -> str:
    return f"_words_{field.name}"
