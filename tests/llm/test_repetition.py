"""Tests for repetition metrics, checked against a pure-Python n-gram count."""

import random
from collections import Counter

from siftwell.llm.repetition import RepetitionRules, check_repetition
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words


def repeated_words(tokens, n):
    ngrams = list(zip(*(tokens[offset:] for offset in range(n))))
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [tokens[position] for position in positions]


def measures(text):
    tokens = words(text)
    line_counts = Counter(line for line in (text or "").split("\n") if words(line))
    n_repeat_words = len(repeated_words(tokens, 3))
    return {
        "n_words": len(tokens),
        "word_chars": len("".join(tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_lines": line_counts.total(),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_chars": sum(
            len("".join(words(line))) * (count - 1)
            for line, count in line_counts.items()
        ),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 50 or 2 * n_repeat_words > len(tokens),
        **{
            f"dup_{n}gram_chars": len("".join(repeated_words(tokens, n)))
            for n in (1, 5, 10)
        },
    }


def test_metrics_match_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "A",
        "bé",
        "longer-than-eight-bytes",
        "longer-than-eight-bytez",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "$",
    ]
    rows = [
        {"doc_id": n, "text": "".join(rng.choices(fragments, k=4 * n))}
        for n in range(150)
    ] + make_edge_case_rows()
    rules = RepetitionRules(max_dup_ngram_chars={1: 100, 5: 30, 10: 20})
    actual_df = check_repetition(documents(spark, rows), rules).select(
        "doc_id", *measures("")
    )
    expected = [
        (row.get("doc_id"), *measures(row.get("text")).values()) for row in rows
    ]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_reports_failed_rules(spark):
    passage = generate_text(1, 15)
    texts = [
        generate_text(2, 100),
        generate_text(3, 49),
        f"{generate_text(4, 50)} {passage} {generate_text(5, 58)} {passage}",
        f"{generate_text(6, 100)}\nmenu\nmenu\nmenu",
        " ".join([passage] * 10),
    ]
    checked_df = check_repetition(
        documents(spark, [{"doc_id": n, "text": text} for n, text in enumerate(texts)])
    )
    actual = [
        (row.base_failed, row.failed_rules[-1:], row.kept)
        for row in sorted(checked_df.collect())
    ]
    assert actual == [
        (False, [], True),
        (True, [], False),
        (False, ["dup_10gram_chars"], False),
        (False, ["n_dup_lines"], False),
        (True, ["dup_10gram_chars"], False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert check_repetition(documents(spark, [])).collect() == []
