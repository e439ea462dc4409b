"""Small test corpora and reference implementations of the tokenization rules. All text here is synthetic."""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from siftwell.llm.jobs import SCHEMAS
from tests.support import make_df

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi nu pa ta ko ma".split(),
    "bb": "sch ür ein ung ber zt gen".split(),
    "cc": "да ни ко ля ев ст про".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row start lot order length document size stream block place score words pieces rank held_out excerpt count part"
).split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing only A-Z."""
    return words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "123 456 !!",
    "one",
    "ÉCOLE École no break \x00 nul\x00 \x1c 😀😀 é",
    "a b c\na b c\n\n\na b c \n  \n  \n<#> a|b",
    "x" * 300_000,
    generate_text(99, 180_000),
]


def make_edge_case_rows() -> list[dict]:
    """Build document rows with edge-case texts, nulls in every column, a duplicate row and a duplicate id."""
    rows = [
        {"doc_id": 1000 + n, "text": text, "lang": "aa", "source": "odd"}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate = {
        "doc_id": 2000,
        "text": generate_text(2000, 60),
        "lang": "aa",
        "source": "odd",
    }
    return [
        *rows,
        duplicate,
        duplicate,
        {**duplicate, "text": generate_text(2001, 60)},
        {"text": generate_text(2002, 60)},
        {},
    ]


def documents(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = make_df(spark, SCHEMAS["documents"], rows)
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
