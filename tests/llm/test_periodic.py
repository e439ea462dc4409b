"""Tests for periodic run detection and NTT convolution against brute-force references. All texts are synthetic."""

import hashlib
import itertools
import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from siftwell.llm import ntt
from siftwell.llm.periodic import RunFinder, run_report
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, words
from tests.support import assert_same_rows, get_physical_plan


def brute_force_runs(tokens, min_repeats=4, min_words=6):
    """Return `(start, length, period)` for each run by comparing tokens one period apart, for every candidate period."""
    token_ids = np.unique(np.array(tokens, object), return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                token_ids[period:] == token_ids[:-period], prepend=False, append=False
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_long_enough = lengths >= max(min_words, min_repeats * period)
        for span in zip(
            starts[is_long_enough].tolist(), lengths[is_long_enough].tolist()
        ):
            min_periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapsed(tokens, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(token for i, token in enumerate(tokens) if i not in dropped_indices)


def expected_report_row(doc_id, tokens, runs):
    """Build the expected `run_report` row for a document."""
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    texts = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        collapsed(tokens, runs),
    )
    return (
        doc_id,
        len(runs),
        *top_run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        len(tokens),
    )


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (unit * 7)[rng.randrange(len(unit)) :][: rng.randint(1, 6 * len(unit))]


def apply_run_finder(finder, texts):
    result = finder.measure(pa.array(texts, pa.string()))
    return [
        [tuple(run.values()) for run in runs] for runs in result["runs"].to_pylist()
    ], result["collapsed"].to_pylist()


@pytest.mark.parametrize("width", [1, 2, 16])
@pytest.mark.parametrize(("prime", "generator"), ntt.PRIMES)
def test_ntt_squared_differences_match_direct_sums(width, prime, generator):
    patterns, windows = np.split(
        np.random.default_rng(width).integers(2**31, size=(5, 3 * width)),
        [width],
        axis=1,
    )
    expected = [
        [
            sum((a - b) ** 2 for a, b in zip(pattern, window[offset:])) % prime
            for offset in range(width)
        ]
        for pattern, window in zip(patterns.tolist(), windows.tolist())
    ]
    assert (
        ntt.squared_differences(patterns, windows, prime, generator).tolist()
        == expected
    )
    assert (
        pow(generator, (prime - 1) // 2, prime) == prime - 1
        and (prime - 1) % ntt.MAX_WINDOW == 0
    )


def test_collision_modulo_one_prime_is_not_a_match():
    prime, generator = ntt.PRIMES[0]
    first = next(
        n
        for n in itertools.count()
        if round((prime - n**2) ** 0.5) ** 2 == prime - n**2
    )
    pattern = np.array([[first, round((prime - first**2) ** 0.5)]])
    window = np.zeros((1, 4), int)
    assert not ntt.squared_differences(pattern, window, prime, generator).any()
    assert not ntt.occurrences(pattern, window).any()


@pytest.mark.parametrize("limits", [(4, 6), (4, 1), (5, 30)])
def test_runs_match_brute_force(limits):
    rng = random.Random(1)
    texts = [list(text) for text in itertools.product("ab", repeat=10)]
    texts += [
        generate_nested_repeats(rng, rng.randint(1, 4))
        + generate_nested_repeats(rng, 2)
        for _ in range(400)
    ]
    expected = [brute_force_runs(tokens, *limits) for tokens in texts]
    assert max(run[2] for runs in expected for run in runs) > 128
    assert apply_run_finder(RunFinder(*limits), map(" ".join, texts)) == (
        expected,
        list(map(collapsed, texts, expected)),
    )


def test_finds_minimum_length_runs_across_block_boundaries():
    for period, offset in itertools.product(range(2, 34), range(0, 33, 3)):
        tokens = [f"x{i}" for i in range(offset)] + [
            f"w{i % period}" for i in range(4 * period)
        ]
        assert apply_run_finder(RunFinder(), [" ".join(tokens), " ".join(tokens[:-1])])[
            0
        ] == [[(offset, 4 * period, period)], []]


def test_finds_very_long_runs_without_splitting():
    unit = " ".join(f"w{i}" for i in range(30_011))
    runs, texts = apply_run_finder(
        RunFinder(), ["la " * 200_000, f"start {f'{unit} ' * 5} w0 end"]
    )
    assert runs == [[(0, 200_000, 1)], [(1, 150_056, 30_011)]] and texts == [
        "la",
        f"start {unit} end",
    ]


def test_report_handles_edge_cases_and_breaks_ties_by_start_position(spark):
    repetitive_texts = [
        "a b " * 6 + "c " * 6,
        "c\tc\nc  c\x0bc\x0cc\r" + "é\xa0 É " * 7,
        "a a a",
        "a a a",
    ]
    rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(repetitive_texts)
    ]
    expected = [
        expected_report_row(
            row["doc_id"], words(row["text"]), brute_force_runs(words(row["text"]))
        )
        for row in rows
    ]
    expected += [
        expected_report_row(row.get("doc_id"), words(row.get("text")), [])
        for row in make_edge_case_rows()
    ]
    report = run_report(documents(spark, rows + make_edge_case_rows()), RunFinder())
    assert_same_rows(report, expected)
    assert expected[0][1:6] == (
        2,
        0,
        12,
        2,
        6000,
    ) and "Exchange" not in get_physical_plan(report)
    assert run_report(documents(spark, []), RunFinder()).collect() == []


def test_collapse_modifies_only_texts_with_runs(spark):
    before, after = (
        {"doc_id": 1, "text": f"{generate_text(1, 9)} {'and so ' * n_repeats}on"}
        for n_repeats in (50, 1)
    )
    collapsed_df = RunFinder().collapse(
        documents(spark, [before, *make_edge_case_rows()])
    )
    assert_same_rows(collapsed_df, documents(spark, [after, *make_edge_case_rows()]))


def test_rejects_min_repeats_below_four():
    with pytest.raises(ValueError, match="four periods"):
        RunFinder(min_repeats=3)
