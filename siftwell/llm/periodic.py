"""Detect periodic runs of words (tandem repeats), as found in degenerate model output and spam.

At each scale m = 1, 2, 4, ... the words are split into blocks of m, and a convolution (see `ntt`) finds every distance
from m to 2m - 1 at which a block recurs. A run of at least four periods, with a period in that range, contains two
adjacent blocks that recur at that distance. These seed blocks are extended to the run's boundaries, which are less than
a block away. This finds all runs in n words exactly in O(n log^2 n) time, even if the text repeats a single word.

Each text is processed whole, without a shuffle. A task needs memory of about 40 times the size of its longest text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    expr,
    format_string,
    get,
    sha2,
    size,
    struct,
    transform,
    when,
)

from siftwell.llm.arrays import (
    segment_offsets,
    segment_ids,
    run_offsets,
    segment_sums,
    run_start_mask,
)
from siftwell.llm.ntt import occurrences
from siftwell.llm.tasks import Columns, text_function

_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
# Total words per batch of blocks passed to the NTT, sized so that the arrays fit in the CPU cache.
_WORDS_PER_TRANSFORM = 2**14


@dataclass(frozen=True)
class RunFinder:
    """Find runs: periodic word sequences that cannot be extended in either direction with the same minimal period.

    A run must span at least `min_repeats` periods and `min_words` words. Words are split on ASCII whitespace and
    compared exactly. Runs may overlap or be nested. Null is treated as empty text and has no runs. Rows are processed
    independently, so duplicate rows produce duplicate results and empty input produces empty output.
    """

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 4:
            raise ValueError("a run must have at least four periods")

    def find(self, text: Column | str) -> Column:
        """Return a struct column of `n_words`, `runs` and the `collapsed` text.

        Each run has a `start` (zero-based word offset), `length` and `period`. Runs are sorted by start, then period.
        The collapsed text drops each run's words after its first period and joins the rest with single spaces.
        """
        return text_function(self.measure, _SCHEMA)(text)

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Collapse every run in `text` to a single period. Other columns and texts without runs are unchanged."""
        with_runs = docs.select(
            struct("*").alias("row"), self.find("text").alias("found")
        )
        text = when(size("found.runs") > 0, col("found.collapsed")).otherwise(
            col("row.text")
        )
        return with_runs.select(col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def measure(self, strings: pa.Array) -> Columns:
        """Compute the fields returned by `find` for a batch of texts."""
        tokens = pc.ascii_split_whitespace(strings.cast(pa.string()).fill_null(""))
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = tokens.values.filter(is_word)
        word_counts = segment_sums(is_word, tokens.offsets.to_numpy())
        offsets = segment_offsets(word_counts)

        starts, ends, periods = self._runs(
            words.dictionary_encode().indices.to_numpy(), word_counts
        )
        run_list_offsets = np.searchsorted(starts, offsets)
        runs = (
            starts - np.repeat(offsets[:-1], np.diff(run_list_offsets)),
            ends - starts,
            periods,
        )

        drop_starts, drop_ends = (
            np.bincount(positions, minlength=len(words) + 1)
            for positions in (starts + periods, ends)
        )
        keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
        collapsed_words = pa.ListArray.from_arrays(
            segment_offsets(segment_sums(keep_mask, offsets)), words.filter(keep_mask)
        )
        return {
            "n_words": word_counts,
            "runs": pa.ListArray.from_arrays(
                run_list_offsets, pa.StructArray.from_arrays(runs, _RUN_FIELDS)
            ),
            "collapsed": pc.binary_join(collapsed_words, " "),
        }

    def _runs(self, word_ids: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the starts, ends and periods of the runs in concatenated, dictionary-encoded texts."""
        symbols, gaps = _encode_symbols(word_ids, word_counts)
        candidates = [np.zeros((3, 0), np.int64)]
        scale = 1
        while self.min_repeats * scale <= word_counts.max(initial=0):
            candidates.append(
                _extend_runs(
                    symbols, scale, _repeat_distances(symbols, scale, gaps < 2 * scale)
                )
            )
            gaps = np.maximum(gaps[:-1:2], gaps[1::2])
            scale = 2 * scale
        starts, ends, periods = runs = np.hstack(candidates)
        runs = runs[
            :, ends - starts >= np.maximum(self.min_words, self.min_repeats * periods)
        ]
        # Deduplicate: larger scales detect the same run again with a multiple of its period.
        runs = runs[:, np.lexsort(runs[::-1])]
        runs = runs[:, run_start_mask(runs[0]) | run_start_mask(runs[1])]
        return runs[:, np.lexsort((runs[2], runs[0]))]


def run_report(docs: DataFrame, finder: RunFinder) -> DataFrame:
    """Report `n_runs`, the most repeated run and checksums for comparing results, for each row of `doc_id` and `text`.

    The most repeated run has the highest length / period, reported in thousandths as `exponent_milli`. Ties are broken
    by earliest start, then smallest period. Its columns are null if there are no runs. `runs_sha256` hashes one
    `start,length,period` line per run, and `collapsed_sha256` hashes the collapsed text. Other columns are ignored.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    with_runs = docs.select("doc_id", finder.find("text").alias("found")).select(
        "doc_id", "found.*"
    )
    lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", *(run[name] for name in _RUN_FIELDS)),
    )
    return with_runs.withColumn(
        "best", aggregate("runs", get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period AS exponent_milli"),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


def _encode_symbols(
    word_ids: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a positive symbol for each word and the distance to its next occurrence (the total word count if none).

    Texts never share symbols, so matches cannot cross text boundaries. The symbols are zero-padded to twice the length.
    """
    keys = segment_ids(word_counts) << 32 | word_ids
    order = np.argsort(keys, kind="stable")
    is_new_key = run_start_mask(keys[order])
    symbols = np.zeros(2 * len(word_ids), np.int32)
    gaps = np.full(len(word_ids), len(word_ids))
    symbols[order] = np.cumsum(is_new_key)
    gaps[order[:-1]] = np.where(is_new_key[1:], len(word_ids), np.diff(order))
    return symbols, gaps


def _repeat_distances(
    symbols: np.ndarray, scale: int, is_candidate: np.ndarray
) -> np.ndarray:
    """Return the smallest distance at this scale at which each block and its successor both recur, or 0 if none.

    A block is a candidate only if all its words recur within the window; other blocks skip the NTT. Two blocks that
    share several distances lie in a run with a shorter period (Fine and Wilf, 1965), so the smallest one is sufficient.
    """
    distances = np.zeros(len(is_candidate), np.int64)
    pairs = np.flatnonzero(is_candidate[:-1] & is_candidate[1:])
    batch_size = max(_WORDS_PER_TRANSFORM // scale, 1)
    for start in range(0, len(pairs), batch_size):
        batch = pairs[start : start + batch_size]
        blocks = np.union1d(batch, batch + 1)
        spans = symbols[blocks[:, None] * scale + np.arange(3 * scale)]
        matches = occurrences(spans[:, :scale], spans[:, scale:])
        rows = np.searchsorted(blocks, batch)
        pair_matches = matches[rows] & matches[rows + 1]
        distances[batch] = np.where(
            pair_matches.any(axis=1), scale + pair_matches.argmax(axis=1), 0
        )
    return distances


def _extend_runs(symbols: np.ndarray, scale: int, distances: np.ndarray) -> np.ndarray:
    """Merge adjacent blocks with equal repeat distances, extend them both ways, and return starts, ends and periods."""
    bounds = run_offsets(distances)
    seeds = np.flatnonzero(distances[bounds[:-1]])
    starts = bounds[seeds] * scale
    ends = (bounds[seeds + 1] + 1) * scale
    periods = distances[bounds[seeds]]

    def count_matches(origins: np.ndarray, step: int) -> np.ndarray:
        positions = origins[:, None] + step * np.arange(scale)
        return (symbols[positions] != symbols[positions + periods[:, None]]).argmax(
            axis=1
        )

    return np.stack(
        (
            starts - count_matches(starts - 1, -1),
            ends + count_matches(ends, 1) + periods,
            periods,
        )
    )
