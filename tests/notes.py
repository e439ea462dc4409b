"""Synthetic note records with random edge-case text for tests."""

from __future__ import annotations

import random

from siftwell import Field, FieldType, Index

INDEX = Index(
    "note", "id", [Field("title", FieldType.TEXT), Field("body", FieldType.TEXT)]
)
SCHEMA = "id long, title string, body string"
WORDS = [
    "a",
    "A",
    "b",
    "c",
    "the",
    "ab",
    "ab,",
    "c++",
    "x*y",
    "É",
    "é",
    "e\u0301",
    "a\xa0b",
    "NULL",
    "🌿a",
    "_",
    "\\",
]
SEPARATORS = [" ", " ", "  ", "\t", "\n", "\r\n", "\x0b"]


def random_text(rng: random.Random, max_words: int) -> str | None:
    if rng.random() < 0.05:
        return None
    return "".join(
        rng.choice(SEPARATORS) + rng.choice(WORDS)
        for _ in range(rng.randint(0, max_words))
    )[rng.randint(0, 1) :]


RNG = random.Random(7)
NOTES = [(note_id, random_text(RNG, 4), random_text(RNG, 30)) for note_id in range(400)]
