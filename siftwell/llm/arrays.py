"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of segment offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import zstandard


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the end offset of the last."""
    offsets = np.zeros(
        len(sizes) + 1, np.uint64 if sizes.dtype == np.uint64 else np.int64
    )
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for every (start, size) pair."""
    offsets = segment_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0, and uint64 sums wrap on overflow."""
    return np.diff(segment_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by a window of `width` at any of `starts`."""
    mask = np.zeros(size, bool)
    for offset in range(width):
        mask[starts + offset] = True
    return mask


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of rows whose sizes sum to at most `max_size`. An oversized row gets its own slice."""
    offsets, start = segment_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection that diffuses every input bit across the output."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def extend_rolling_hashes(
    hashes: np.ndarray, next_word_hashes: np.ndarray
) -> np.ndarray:
    """Extend the polynomial hashes of n-grams by one word each."""
    return hashes * 0x9E3779B97F4A7C15 + next_word_hashes


def ngram_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling hash of every window of `width` word hashes."""
    n_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_windows]
    for offset in range(1, width):
        hashes = extend_rolling_hashes(hashes, word_hashes[offset : offset + n_windows])
    return hashes


def pack(values: np.ndarray, dtype: type) -> bytes:
    """Serialize an array to one compressed binary value, so Spark can move it without per-element overhead."""
    compressed = zstandard.compress(np.ascontiguousarray(values, dtype).ravel().data, 1)
    # The compressed result retains an allocation as large as the input. Copy it to release the excess memory.
    return bytes(memoryview(compressed))


def unpack(blob: bytes, dtype: type) -> np.ndarray:
    """Deserialize the output of `pack` into a read-only array."""
    return np.frombuffer(zstandard.decompress(blob), dtype)
