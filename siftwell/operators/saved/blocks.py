"""Vectorized evaluation of a small table of `conditions` over batches of documents.

Broad searches join to a large fraction of the documents, so checking each pair separately repeats a lot of work.
Here Spark derives each document's tokens and values, and a task evaluates each distinct predicate once per Arrow batch.
Wildcard and fuzzy words are matched only against the batch's distinct tokens.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct

# Terminal states reached after the last step of a condition.
MATCH, NO_MATCH = -1, -2
# Name of the input that holds a document's language ID.
LANGUAGE = "language"

Cells = Mapping[str, Any]


def input_name(kind: str, field: str) -> str:
    """Return the name of a predicate's input: either the field's null flag or its tokens, tags or numeric value."""
    return f"null {field}" if kind == "null" else f"value {field}"


def evaluate_block(
    conditions: Sequence[Cells], inputs: Mapping[str, Column], stop_words: Sequence[str]
) -> Column:
    """Return each document's non-default outcomes as the condition's `_number` and `terms` (null for no match)."""
    input_names = list(inputs)

    def evaluate_batch(documents: pa.Array) -> pa.Array:
        block = _DocumentBlock(dict(zip(input_names, documents.flatten())), stop_words)
        results = []
        for condition_id, condition in enumerate(conditions):
            outcome = np.where(
                block.matches(condition), block.n_terms(condition), NO_MATCH
            )
            doc_indices = np.flatnonzero(
                outcome != (0 if condition["_by_default"] else NO_MATCH)
            )
            results.append(
                np.array(
                    [
                        doc_indices,
                        np.full(len(doc_indices), condition_id),
                        outcome[doc_indices],
                    ],
                    np.int32,
                )
            )
        results = np.hstack(results)
        doc_indices, condition_ids, term_counts = results[:, np.argsort(results[0])]
        structs = pa.StructArray.from_arrays(
            [condition_ids, pa.array(term_counts, mask=term_counts == NO_MATCH)],
            ["_number", "terms"],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(len(documents) + 1)), structs
        )

    input_struct = struct(
        *(column.alias(f"input{i}") for i, column in enumerate(inputs.values()))
    )
    return arrow_udf(evaluate_batch, "array<struct<_number:int,terms:int>>")(
        input_struct
    )


class _DocumentBlock:
    """A batch of documents. Each method returns an array with one element per document."""

    def __init__(
        self, inputs: Mapping[str, pa.Array], stop_words: Sequence[str]
    ) -> None:
        self._inputs = inputs
        self._stop_words = stop_words
        self._size = len(inputs[LANGUAGE])
        self._tokens, self._known = {}, {}

    def matches(self, condition: Cells) -> np.ndarray:
        step_masks = defaultdict(
            lambda: np.zeros(self._size, bool),
            {condition["_first"]: np.ones(self._size, bool)},
        )
        for step in condition["_steps"]:
            if step["number"] in step_masks:
                active_mask = step_masks.pop(step["number"])
                pass_mask = self._passes(**step["test"])
                step_masks[step["passed"]] |= active_mask & pass_mask
                step_masks[step["failed"]] |= active_mask & ~pass_mask
        return step_masks[MATCH]

    def n_terms(self, condition: Cells) -> np.ndarray:
        term_masks = defaultdict(lambda: np.zeros(self._size, bool))
        for entry in condition["_terms"]:
            term_masks[entry["term"]] |= self._passes(**entry["test"])
        return sum(term_masks.values(), np.zeros(self._size, np.int32))

    def _passes(
        self,
        kind: str,
        field: str,
        words: list[str],
        whole: int | None,
        numbers: list[float],
    ) -> np.ndarray:
        cache_key = (kind, field, whole, *words, *numbers)
        if cache_key not in self._known:
            self._known[cache_key] = self._check(
                kind, input_name(kind, field), words, numbers[0] if numbers else whole
            )
        return self._known[cache_key]

    def _check(
        self, kind: str, name: str, words: list[str], operand: float | None
    ) -> np.ndarray:
        values = self._inputs[name]
        if kind == "null":
            return np.asarray(values.fill_null(False))
        if kind in ("at_least", "above"):
            # As in Spark, NaN is greater than any other number.
            fails_bound = np.less if kind == "at_least" else np.less_equal
            return np.asarray(values.is_valid()) & ~fails_bound(
                np.asarray(values.fill_null(0)), operand
            )
        if name not in self._tokens:
            self._tokens[name] = _TokenIndex(values, self._stop_words)
        pass_mask = np.zeros(self._size, bool)
        pass_mask[self._tokens[name].passing(kind, words)] = True
        return (
            pass_mask & (np.asarray(self._inputs[LANGUAGE]) == operand)
            if kind == "forms"
            else pass_mask
        )


class _TokenIndex:
    """An inverted index over one field's tokens or tags in a batch."""

    def __init__(self, token_lists: pa.Array, stop_words: Sequence[str]) -> None:
        encoded = pc.list_flatten(token_lists).dictionary_encode(null_encoding="encode")
        self._terms = encoded.dictionary
        self._codes = np.asarray(encoded.indices)
        self._stop_words = stop_words
        self._code_of = dict(zip(np.asarray(self._terms), range(len(self._terms))))
        self._owners = np.repeat(
            np.arange(len(token_lists)),
            np.asarray(pc.list_value_length(token_lists).fill_null(0)),
        )
        self._holders = self._owners[np.argsort(self._codes)]
        self._edges = [0, *np.bincount(self._codes).cumsum().tolist()]

    def passing(self, kind: str, words: list[str]) -> np.ndarray:
        """Return the indices of the documents that satisfy a predicate. The result may contain duplicates."""
        if kind == "phrase":
            return self._with_phrase(words[2:])
        if kind == "wildcard":
            words = filter(
                re.compile(words[1], re.ASCII).search, self._containing(words[:1])
            )
        elif kind == "fuzzy":
            word, *substrings = words
            words = _terms_within_edit_distance(
                word, self._containing(substrings), edits=len(substrings) - 1
            )
        codes = [self._code_of[word] for word in words if word in self._code_of]
        return np.concatenate(
            [
                self._holders[:0],
                *(
                    self._holders[self._edges[code] : self._edges[code + 1]]
                    for code in codes
                ),
            ]
        )

    def _containing(self, substrings: Sequence[str]) -> np.ndarray:
        contains_any = functools.reduce(
            pc.or_,
            (pc.match_substring(self._terms, substring) for substring in substrings),
        )
        return np.asarray(self._terms.filter(contains_any))

    def _with_phrase(self, phrase: Sequence[str]) -> np.ndarray:
        (codes, doc_indices), phrase_codes = self._without_stop_words, [
            self._code_of.get(word, -1) for word in phrase
        ]
        starts = np.flatnonzero(codes == phrase_codes[0])
        starts = starts[starts + len(phrase_codes) <= len(codes)]
        for offset, code in enumerate(phrase_codes):
            starts = starts[
                (codes[starts + offset] == code)
                & (doc_indices[starts + offset] == doc_indices[starts])
            ]
        return doc_indices[starts]

    @functools.cached_property
    def _without_stop_words(self) -> tuple[np.ndarray, np.ndarray]:
        keep_mask = ~np.isin(
            self._codes, [self._code_of.get(word, -1) for word in self._stop_words]
        )
        return self._codes[keep_mask], self._owners[keep_mask]


def _terms_within_edit_distance(
    word: str, terms: Iterable[str], edits: int
) -> list[str]:
    """Return the terms within Levenshtein distance `edits` of `word`, vectorized across all terms."""
    terms = [term for term in terms if abs(len(term) - len(word)) <= edits]
    width = len(word) + edits
    code_points = np.array(terms, f"U{width}").view(np.uint32).reshape(-1, width)
    positions = np.arange(width + 1)
    distances = np.tile(positions, (len(terms), 1))
    for char in word:
        substitution_costs = distances[:, :-1] + (code_points != ord(char))
        distances += 1
        distances[:, 1:] = np.minimum(distances[:, 1:], substitution_costs)
        distances = np.minimum.accumulate(distances - positions, axis=1) + positions
    return [
        term for term, row in zip(terms, distances.tolist()) if row[len(term)] <= edits
    ]
