"""A bidirectional FM-index over a word list (Lam et al., 2009), with vectorized batch search.

Words are concatenated with delimiters. A pattern is represented by one suffix array interval in that text and one in
the reversed text, so it can be extended in either direction. To find a word with one edit, one half is matched exactly
up to the delimiter, and the match is then extended across the other half, where the edit is allowed. Two such searches,
one per half, find all matches. Both start with the exact half, which narrows the intervals fastest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from siftwell.llm.arrays import segment_offsets, concat_ranges

DELIMITER = 0
LEFT, RIGHT = -1, 1

# Row indices of a cursor array (one column per cursor): query ID, position of the next symbol to read, interval start
# in the forward text, interval start in the reversed text, and interval size.
_SEARCH, _PLACE, _RANK, _MIRROR_RANK, _SIZE = range(5)


@dataclass(frozen=True)
class Words:
    """Words encoded as positive integer symbols. Word i starts at `starts[i]` in `text`, between two delimiters."""

    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, lengths: np.ndarray) -> Words:
        """Build the delimited text from concatenated symbols and word lengths."""
        starts = segment_offsets(lengths + 1) + 1
        text = np.full(starts[-1], DELIMITER, np.int32)
        text[concat_ranges(starts[:-1], lengths)] = symbols
        return cls(text, starts[:-1], lengths)

    def take(self, indices: np.ndarray) -> Words:
        """Return the words at the given indices."""
        return Words.of(
            self.text[concat_ranges(self.starts[indices], self.lengths[indices])],
            self.lengths[indices],
        )


@dataclass(frozen=True)
class _BwtWaveletMatrix:
    """A Burrows-Wheeler transform as a wavelet matrix: prefix counts of zeros per bit, most significant bit first."""

    zeros: list[np.ndarray]
    to_rank: np.ndarray

    @classmethod
    def of(cls, bwt: np.ndarray, n_symbols: int) -> _BwtWaveletMatrix:
        zeros = []
        for bit in reversed(range((n_symbols - 1).bit_length())):
            is_zero = (bwt >> bit) & 1 == 0
            zeros.append(segment_offsets(is_zero).astype(np.int32))
            bwt = np.append(bwt[is_zero], bwt[~is_zero])
        symbols, first_positions, counts = np.unique(
            bwt, return_index=True, return_counts=True
        )
        to_rank = np.zeros(n_symbols, np.int32)
        to_rank[symbols] = segment_offsets(counts)[:-1] - first_positions
        return cls(zeros, to_rank)

    def extend(
        self, low: np.ndarray, size: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step, prepending a symbol to each pattern.

        Returns the new interval starts and sizes, and the number of suffixes in each original interval that are
        preceded by a smaller symbol.
        """
        high, n_smaller = low + size, 0
        for bit, zeros in zip(reversed(range(len(self.zeros))), self.zeros):
            is_one = (symbols >> bit) & 1 == 1
            low_zeros = zeros[low]
            high_zeros = zeros[high]
            n_smaller += (high_zeros - low_zeros) * is_one
            low = np.where(is_one, zeros[-1] + low - low_zeros, low_zeros)
            high = np.where(is_one, zeros[-1] + high - high_zeros, high_zeros)
        return low + self.to_rank[symbols], high - low, n_smaller

    def choices(
        self, low: np.ndarray, size: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct BWT symbols in each interval, as parallel arrays of interval indices and symbols."""
        indices, symbols, high = (
            np.arange(len(low)),
            np.zeros(len(low), np.int32),
            low + size,
        )
        for zeros in self.zeros:
            low, high = (
                np.append(zeros[bound], zeros[-1] + bound - zeros[bound])
                for bound in (low, high)
            )
            is_nonempty = low < high
            indices = np.tile(indices, 2)[is_nonempty]
            symbols = np.append(2 * symbols, 2 * symbols + 1)[is_nonempty]
            low, high = low[is_nonempty], high[is_nonempty]
        return indices, symbols


class FmIndex:
    """An FM-index of one or more distinct words. All symbols must be less than `n_symbols`."""

    def __init__(self, words: Words, n_symbols: int) -> None:
        text = words.text[:-1]
        depth = words.lengths.max() + 2
        suffix_array, reverse_suffix_array = (
            _sorted_rotations(sequence, depth) for sequence in (text, text[::-1])
        )
        self._size = len(text)
        self._transforms = {
            LEFT: _BwtWaveletMatrix.of(text[suffix_array - 1], n_symbols),
            RIGHT: _BwtWaveletMatrix.of(
                text[::-1][reverse_suffix_array - 1], n_symbols
            ),
        }
        # The delimiter sorts first, so the lowest ranks correspond to whole words.
        self._word_at = np.searchsorted(words.starts, suffix_array[: len(words.starts)])

    def one_error(
        self,
        text: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        deletion_mask: np.ndarray,
    ) -> np.ndarray:
        """Find single-edit matches. Return two rows: query IDs and the indices of the words they match.

        Each query is a word in `text` (from `Words.text`) with one edit at a position in [`low`, `high`). Where
        `deletion_mask` is set, that symbol is deleted; otherwise it is substituted with a greater one. Only the last in
        a run of equal symbols is deleted. These rules ensure a pair is reported once when both words are queried.
        """
        mid, matches = (low + high) // 2, []
        for direction, start, stop in ((RIGHT, mid, high), (LEFT, mid - 1, low - 1)):
            query_ids = np.flatnonzero(start != stop)
            cursors = np.zeros((5, len(query_ids)), np.int32)
            cursors[_SEARCH], cursors[_PLACE], cursors[_SIZE] = (
                query_ids,
                start[query_ids] - direction,
                self._size,
            )
            cursors = self._match_to_end(text, cursors, -direction)
            cursors[_PLACE] = start[cursors[_SEARCH]]
            matches.append(
                self._match_to_end(
                    text,
                    self._err(text, cursors, direction, stop, deletion_mask),
                    direction,
                )
            )
        all_matches = np.hstack(matches)
        return np.stack((all_matches[_SEARCH], self._word_at[all_matches[_RANK]]))

    def _err(
        self,
        text: np.ndarray,
        cursors: np.ndarray,
        direction: int,
        stop: np.ndarray,
        deletion_mask: np.ndarray,
    ) -> np.ndarray:
        """Extend exact matches up to each query's `stop`, returning a cursor for every single-edit branch."""
        branches = [cursors[:, :0]]
        while cursors.size:
            symbols = text[cursors[_PLACE]]
            is_deletion = deletion_mask[cursors[_SEARCH]]
            deletions = cursors[:, is_deletion]
            deletions = deletions[
                :, text[deletions[_PLACE]] != text[deletions[_PLACE] + 1]
            ]
            deletions[_PLACE] += direction

            substitutions = cursors[:, ~is_deletion & (symbols != DELIMITER)]
            indices, candidates = self._transforms[direction].choices(
                substitutions[_rank_rows(direction)[0]], substitutions[_SIZE]
            )
            is_greater = candidates > text[substitutions[_PLACE, indices]]
            branches += [
                deletions,
                self._step(
                    substitutions[:, indices[is_greater]],
                    candidates[is_greater],
                    direction,
                ),
            ]

            cursors = self._step(cursors, symbols, direction)
            cursors = cursors[
                :, (cursors[_SIZE] > 0) & (cursors[_PLACE] != stop[cursors[_SEARCH]])
            ]
        return np.hstack(branches)

    def _match_to_end(
        self, text: np.ndarray, cursors: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the cursors that match exactly in the given direction, up to and including the delimiter."""
        completed = [cursors[:, :0]]
        while cursors.size:
            symbols = text[cursors[_PLACE]]
            cursors = self._step(cursors, symbols, direction)
            is_match = cursors[_SIZE] > 0
            is_delimiter = symbols == DELIMITER
            completed.append(cursors[:, is_match & is_delimiter])
            cursors = cursors[:, is_match & ~is_delimiter]
        return np.hstack(completed)

    def _step(
        self, cursors: np.ndarray, symbols: np.ndarray, direction: int
    ) -> np.ndarray:
        """Extend each pattern by one symbol. The opposite interval only narrows, dropping mismatched suffixes."""
        (rank_row, opposite_row), updated = _rank_rows(direction), cursors.copy()
        updated[rank_row], updated[_SIZE], n_smaller = self._transforms[
            direction
        ].extend(cursors[rank_row], cursors[_SIZE], symbols)
        updated[opposite_row] += n_smaller
        updated[_PLACE] += direction
        return updated


def _rank_rows(direction: int) -> tuple[int, int]:
    """Return the cursor rows of the interval that a step in this direction looks up and the one it only narrows."""
    return (_RANK, _MIRROR_RANK) if direction == LEFT else (_MIRROR_RANK, _RANK)


def _sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Return cyclic rotation offsets sorted by at least their first `depth` symbols, using prefix doubling."""
    keys, prefix_length = text.astype(np.int64), 1
    while prefix_length < depth:
        if keys.max() >= 2**31:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * (keys.max() + 1) + np.roll(keys, -prefix_length)
        prefix_length = 2 * prefix_length
    return np.argsort(keys)
