"""Parse user-entered and saved query strings into filters.

    river lantern           AND                     river | lantern       OR
    "copper kettle"         phrase                  (a | b) c             grouping
    -boat                   NOT                     ~anchor               optional, boosts the score
    gard*  *side  *ante*    wildcards               %river%  %%river%%    fuzzy, edit distance 1 or 2
    @title:garden           single field            @title|body:(a | b)   multiple fields
    @views:[100 +inf]       numeric range           @views:[(100 200]     `(` marks an exclusive bound
    @tags:{news | q\\&a}     any of the tags         @geo:[12.5 47 10 km]  geo radius
    *                       match all

A backslash escapes the next character.
"""

from __future__ import annotations

import math
import re
from collections import deque

from siftwell.errors import InvalidSearchError
from siftwell.plans.filters import MATCH_ALL, AllOf, AnyOf, Filter, Preferred
from siftwell.plans.text_filters import Text
from siftwell.plans.value_filters import Geo, Int, Tag

MAX_NESTING = 50

_TOKEN_PATTERN = re.compile(
    r"""\s*(?:
        @(?P<fields>\w+(?:\|\w+)*):
      | "(?P<phrase>(?:\\.|[^"\\])*)"
      | \{(?P<tags>(?:\\.|[^}\\])*)\}
      | \[(?P<range>[^\]]*)\]
      | (?P<sign>[-~|()])
      | (?P<word>(?:\\.|[^\s"{}\[\]|()@\\])+)
      | (?P<stray>\S)
    )""",
    re.VERBOSE | re.ASCII | re.DOTALL,
)
_FUZZY_PATTERN = re.compile(r"(%{1,3})([^%]+)\1")
_WILDCARD_PATTERN = re.compile(r"(?<!\\)(?:\\\\)*\*")

_Tokens = deque[tuple[str, str]]


def parse_search(text: str) -> Filter:
    """Parse a query string into a filter. Raises InvalidSearchError if it is malformed."""
    tokens = deque(
        (match.lastgroup, match[match.lastgroup])
        for match in _TOKEN_PATTERN.finditer(text)
    )
    parsed_filter = _parse_disjunction(tokens, (), 0)
    if tokens:
        raise InvalidSearchError(f"unexpected {tokens[0][1]!r}")
    return parsed_filter


def _consume_symbol(tokens: _Tokens, symbol: str) -> bool:
    matched = bool(tokens) and tokens[0] == ("sign", symbol)
    if matched:
        tokens.popleft()
    return matched


def _parse_disjunction(tokens: _Tokens, fields: tuple[str, ...], depth: int) -> Filter:
    clauses = [_parse_conjunction(tokens, fields, depth)]
    while _consume_symbol(tokens, "|"):
        clauses.append(_parse_conjunction(tokens, fields, depth))
    return AnyOf(tuple(clauses))


def _parse_conjunction(tokens: _Tokens, fields: tuple[str, ...], depth: int) -> Filter:
    """Parse AND clauses. Plain words are merged into one filter so that stop word removal and proximity apply."""
    plain_words, clauses = [], []
    while tokens and tokens[0] not in (("sign", "|"), ("sign", ")")):
        kind, text = tokens[0]
        if (
            kind == "word"
            and not _WILDCARD_PATTERN.search(text)
            and not _FUZZY_PATTERN.fullmatch(text)
        ):
            plain_words.append(_unescape(tokens.popleft()[1]))
        else:
            clauses.append(_parse_clause(tokens, fields, depth))
    if plain_words:
        clauses.insert(0, Text(*fields).all_words(" ".join(plain_words)))
    if not clauses:
        raise InvalidSearchError("a search, a group or an alternative is empty")
    return AllOf(tuple(clauses))


def _parse_clause(tokens: _Tokens, fields: tuple[str, ...], depth: int) -> Filter:
    if not tokens or depth > MAX_NESTING:
        raise InvalidSearchError("the search ends too early or nests too deeply")
    match tokens.popleft():
        case "sign", "-":
            return ~_parse_clause(tokens, fields, depth + 1)
        case "sign", "~":
            return Preferred(_parse_clause(tokens, fields, depth + 1))
        case "sign", "(":
            group = _parse_disjunction(tokens, fields, depth + 1)
            if not _consume_symbol(tokens, ")"):
                raise InvalidSearchError("a bracket is not closed")
            return group
        case "fields", names:
            return _parse_clause(tokens, tuple(names.split("|")), depth + 1)
        case "phrase", phrase:
            return Text(*fields).phrase(_unescape(phrase))
        case "word", word:
            return _parse_word(Text(*fields), word)
        case "tags", raw_tags if len(fields) == 1:
            tags = re.findall(r"(?:\\.|[^|\\])+", raw_tags) or [""]
            return Tag(fields[0]).any_of(*(_unescape(tag.strip()) for tag in tags))
        case "range", bounds if len(fields) == 1:
            return _range(fields[0], bounds.split())
        case _, unexpected:
            raise InvalidSearchError(f"unexpected {unexpected!r}")


def _parse_word(text: Text, word: str) -> Filter:
    if word == "*":
        return MATCH_ALL
    if fuzzy_match := _FUZZY_PATTERN.fullmatch(word):
        return text.fuzzy(_unescape(fuzzy_match[2]), edits=len(fuzzy_match[1]))
    return (
        text.wildcard(word, escaped=True)
        if _WILDCARD_PATTERN.search(word)
        else text.all_words(_unescape(word))
    )


def _range(name: str, bounds: list[str]) -> Filter:
    if len(bounds) == 4:
        return Geo(name).within(*map(_number, bounds[:3]), bounds[3])
    if len(bounds) != 2:
        raise InvalidSearchError(f"the range of {name} needs two bounds")
    field = Int(name)
    low, high = (_number(bound.removeprefix("(")) for bound in bounds)
    upper_bound_filter = (
        field.below(high) if bounds[1].startswith("(") else field.at_most(high)
    )
    if low == -math.inf:
        return upper_bound_filter
    return upper_bound_filter & (
        field.above(low) if bounds[0].startswith("(") else field.at_least(low)
    )


def _number(text: str) -> int | float:
    if re.fullmatch(r"[+-]?[0-9]{1,19}", text) and abs(int(text)) < 2**63:
        return int(text)
    if not re.fullmatch(
        r"[+-]?(inf|([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)", text, re.IGNORECASE
    ):
        raise InvalidSearchError(f"{text!r} is not a number")
    return float(text)


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)
