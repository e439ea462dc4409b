"""Brute-force reference implementations, independent of the library."""

from __future__ import annotations

import itertools
import json
import math
import re


def split(text: str | None) -> list[str]:
    """Lowercase the text and tokenize it on ASCII whitespace."""
    return [token.decode() for token in (text or "").lower().encode().split()]


def contains_phrase(tokens: list[str], phrase: list[str]) -> bool:
    """Return whether the phrase occurs as consecutive tokens."""
    return any(
        tokens[start : start + len(phrase)] == phrase for start in range(len(tokens))
    )


def smallest_gap(tokens: list[str], terms: list[str], in_order: bool) -> float:
    """Return the minimum number of other tokens in a span that matches all terms, or infinity if there is no match."""
    positions = [
        [pos for pos, token in enumerate(tokens) if token == term] for term in terms
    ]
    matches = [
        c
        for c in itertools.product(*positions)
        if not in_order or all(a < b for a, b in itertools.pairwise(c))
    ]
    return min(
        (max(match) - min(match) + 1 - len(terms) for match in matches),
        default=float("inf"),
    )


def bm25(tokens: list[str], term: str, corpus: list[list[str]]) -> float:
    """Return one term's contribution to a document's BM25 score."""
    doc_freq = sum(term in doc for doc in corpus)
    term_freq = tokens.count(term)
    idf = math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
    return (
        idf
        * term_freq
        * 2.2
        / (
            term_freq
            + 1.2 * (0.25 + 0.75 * len(tokens) * len(corpus) / sum(map(len, corpus)))
        )
    )


def haversine_m(lon1, lat1, lon2, lat2) -> float:
    """Return the great-circle distance between two points in meters."""
    lon1, lat1, lon2, lat2 = map(math.radians, (lon1, lat1, lon2, lat2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return (
        2
        * 6371008.8
        * math.asin(math.sqrt(min(1, math.sin((lat1 - lat2) / 2) ** 2 + lon_term)))
    )


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two words."""
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def replay_events(
    snapshot: dict[int, dict], entity: str, events: list[tuple], text_cols: list[str]
) -> dict[int, dict]:
    """Apply an entity's deduplicated events to a table snapshot in order. Columns not in `text_cols` are integers."""
    rows = {row_id: dict(row) for row_id, row in snapshot.items()}
    columns = list(next(iter(snapshot.values())))
    for _, _, row_id, op, payload in sorted(
        {event for event in events if event[1] == entity}
    ):
        if op == "delete":
            rows.pop(row_id, None)
        elif payload.endswith("}"):
            updates = {
                name: value
                for name, value in json.loads(payload).items()
                if name in columns
            }
            row = (
                rows.setdefault(row_id, dict.fromkeys(columns))
                if updates or op == "insert"
                else {}
            )
            for name, value in updates.items():
                if name in text_cols:
                    row[name] = None if value == "NULL" else value
                else:
                    row[name] = int(value) if re.fullmatch("-?[0-9]+", value) else None
    return rows
