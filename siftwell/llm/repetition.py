"""Repetition quality rules, based on the fraction of a text's characters in duplicate n-grams and lines.

Words are split on ASCII whitespace and compared without normalization. Character counts are the code points in words.
All metrics are computed per text, in one pass without a shuffle. Null is treated as empty text, with all metrics 0.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, when

from siftwell.llm.arrays import (
    window_coverage_mask,
    segment_offsets,
    segment_ids,
    extend_rolling_hashes,
    splitmix64_finalize,
)
from siftwell.llm.tasks import Columns, text_function
from siftwell.llm.texts import Spans, Texts

SYMBOLS = "#*$%&|<>"

# The n-gram size used to compute `n_repeat_words`.
_REPEAT_WIDTH = 3
_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds that a text must satisfy. The `max_*` values are percentages.

    The line thresholds come from Rae et al. (2021). Their n-gram thresholds are doubled here because the first
    occurrence of a duplicate n-gram is also counted.
    """

    min_words: int = 50
    max_repeat_words: int = 50
    max_dup_lines: int = 30
    max_dup_line_chars: int = 20
    max_dup_ngram_chars: Mapping[int, int] = field(
        default_factory=lambda: {5: 30, 6: 28, 7: 26, 8: 24, 9: 22, 10: 20}
    )


def check_repetition(
    docs: DataFrame, rules: RepetitionRules | None = None
) -> DataFrame:
    """Return repetition metrics and rule results for each row of `doc_id` and `text`.

    - `n_words`, `word_chars` and `n_symbols` count words, their characters and the characters in `SYMBOLS`.
    - `n_lines` counts non-blank lines. `n_dup_lines` counts those that duplicate an earlier line, and `dup_line_chars`
      counts their characters.
    - `n_repeat_words` counts the words in trigrams that occur more than once.
    - `dup_<n>gram_chars` counts the characters in n-grams that occur more than once, for each n in the rules.
    - `base_failed` is true if there are too few words or too many repeated words. `failed_rules` lists the other
      metrics that exceed their thresholds. `kept` is true if all checks pass.
    """
    rules = rules or RepetitionRules()
    widths = sorted(rules.max_dup_ngram_chars)
    if min(widths, default=1) < 1:
        raise ValueError("an n-gram has at least one word")
    schema = ", ".join(
        f"{name} bigint" for name in (*_COUNTS, *map(_ngram_column, widths))
    )
    metrics_udf = text_function(
        lambda strings: measure_repetition(strings, widths), schema
    )
    metrics = docs.select("doc_id", metrics_udf("text").alias("measures")).select(
        "doc_id", "measures.*"
    )

    thresholds = {
        "n_dup_lines": ("n_lines", rules.max_dup_lines),
        "dup_line_chars": ("word_chars", rules.max_dup_line_chars),
        **{
            _ngram_column(width): ("word_chars", rules.max_dup_ngram_chars[width])
            for width in widths
        },
    }
    violations = {
        metric: _exceeds(metric, *threshold) for metric, threshold in thresholds.items()
    }
    base_failed = (col("n_words") < rules.min_words) | _exceeds(
        "n_repeat_words", "n_words", rules.max_repeat_words
    )
    return metrics.select(
        "*",
        base_failed.alias("base_failed"),
        array_compact(
            array(*(when(failed, name) for name, failed in violations.items()))
        ).alias("failed_rules"),
        (~functools.reduce(operator.or_, violations.values(), base_failed)).alias(
            "kept"
        ),
    )


def measure_repetition(strings: pa.Array, widths: Sequence[int]) -> Columns:
    """Compute the metrics described in `check_repetition` for a batch of texts."""
    texts = Texts.of(strings)
    words, lines = texts.words(), texts.lines()
    char_offsets = segment_offsets(texts.starts_character() & ~texts.is_space())
    word_chars = char_offsets[words.ends] - char_offsets[words.starts]
    line_chars = char_offsets[lines.ends] - char_offsets[lines.starts]

    is_dup_line = line_chars > 0
    is_dup_line[
        np.unique(
            extend_rolling_hashes(_text_seeds(lines), texts.hashes(lines)),
            return_index=True,
        )[1]
    ] = False
    metrics = {
        "n_words": words.counts,
        "word_chars": words.per_text(word_chars),
        "n_symbols": texts.count(SYMBOLS),
        "n_lines": lines.per_text(line_chars > 0),
        "n_dup_lines": lines.per_text(is_dup_line),
        "dup_line_chars": lines.per_text(line_chars * is_dup_line),
    }
    for width, in_dup_ngram in _find_duplicate_ngrams(
        words, texts.hashes(words), max([_REPEAT_WIDTH, *widths])
    ):
        if width == _REPEAT_WIDTH:
            metrics["n_repeat_words"] = words.per_text(in_dup_ngram)
        if width in widths:
            metrics[_ngram_column(width)] = words.per_text(word_chars * in_dup_ngram)
    return metrics


def _find_duplicate_ngrams(
    words: Spans, word_hashes: np.ndarray, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram width with a mask of the words covered by n-grams duplicated within the same text.

    An n-gram can only be a duplicate if its prefix is, so each width extends only the previous width's duplicates.
    """
    text_end = np.repeat(words.offsets[1:], words.counts)
    starts = np.arange(len(word_hashes))
    ngram_hashes = _text_seeds(words)
    for width in range(1, max_width + 1):
        in_bounds = starts + width <= text_end[starts]
        starts = starts[in_bounds]
        ngram_hashes = extend_rolling_hashes(
            ngram_hashes[in_bounds], word_hashes[starts + width - 1]
        )
        _, ngram_ids, counts = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        is_duplicate = counts[ngram_ids] > 1
        starts = starts[is_duplicate]
        ngram_hashes = ngram_hashes[is_duplicate]
        yield width, window_coverage_mask(starts, width, len(word_hashes))


def _text_seeds(spans: Spans) -> np.ndarray:
    """Return a per-text hash seed for each span, so that a single sort finds the duplicates within every text."""
    return splitmix64_finalize(segment_ids(spans.counts).astype(np.uint64))


def _ngram_column(width: int) -> str:
    return f"dup_{width}gram_chars"


def _exceeds(metric_col: str, total_col: str, max_percent: int) -> Column:
    return 100 * col(metric_col) > max_percent * col(total_col)
