"""Exact pattern matching by convolution, using number-theoretic transforms (NTTs) instead of floating-point FFTs.

A pattern p occurs at offset d of a window w if and only if the sum of (p[i] - w[d + i])^2 is zero. This expands to two
sums of squares and a cross-correlation, which an NTT computes for all offsets at once (Clifford and Clifford, 2007).
"""

from __future__ import annotations

import numpy as np

# Primes of the form c * 2^k + 1 with k >= 27, each with a primitive root. The product of two residues fits in 64 bits.
PRIMES = ((3221225473, 5), (2281701377, 3), (2013265921, 31))
MAX_WINDOW = 2**27


def occurrences(patterns: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets 0 to m - 1 at which each row's pattern of m symbols occurs in its window of 2m.

    Symbols are integers from 0 to 2^31, and m is a power of two. The result is exact: a sum that is zero modulo several
    primes and smaller than their product must be zero. Only rows with candidate matches are tested with the next prime.
    """
    if windows.shape[1] > MAX_WINDOW:
        raise ValueError(f"a window holds at most {MAX_WINDOW} symbols")
    matches = np.ones(patterns.shape, bool)
    max_sum = (
        patterns.shape[1]
        * int(max(patterns.max(initial=0), windows.max(initial=0))) ** 2
    )
    for prime, generator in PRIMES:
        candidates = np.flatnonzero(matches.any(axis=1))
        if not max_sum or not len(candidates):
            break
        matches[candidates] &= (
            squared_differences(
                patterns[candidates], windows[candidates], prime, generator
            )
            == 0
        )
        max_sum //= prime
    return matches


def squared_differences(
    patterns: np.ndarray, windows: np.ndarray, prime: int, generator: int
) -> np.ndarray:
    """Return the sum of squared differences between pattern and window for each row and offset, modulo `prime`."""
    width, size = patterns.shape[1], windows.shape[1]
    patterns = np.pad(patterns, ((0, 0), (0, width))).astype(np.uint64)
    windows = windows.astype(np.uint64)
    root = pow(generator, (prime - 1) // size, prime)
    inv_root = pow(root, -1, prime)
    spectrum = _mod_prime(
        transform(windows, root, prime) * transform(patterns, inv_root, prime), prime
    )
    cross_terms = _mod_prime(
        transform(spectrum, inv_root, prime)[:, :width]
        * (-2 * pow(size, -1, prime) % prime),
        prime,
    )

    window_sq_cumsum = np.cumsum(
        np.pad(_mod_prime(windows * windows, prime), ((0, 0), (1, 0))), axis=1
    )
    pattern_sq_sum = _mod_prime(patterns * patterns, prime).sum(axis=1, keepdims=True)
    return _mod_prime(
        pattern_sq_sum
        + cross_terms
        + (window_sq_cumsum[:, width:size] - window_sq_cumsum[:, :width]),
        prime,
    )


def transform(rows: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Compute the NTT of each uint64 row. `root` must be a root of unity whose order equals the row length."""
    n_rows, size = rows.shape
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.append(
            powers, _mod_prime(powers * pow(root, len(powers), prime), prime)
        )
    values = rows.T.reshape(1, size, n_rows)
    while (half := values.shape[1] // 2) > 0:
        even = values[:, :half]
        odd = _mod_prime(values[:, half:] * powers[::half, None, None], prime)
        values = _mod_prime(np.concatenate((even + odd, even + (prime - odd))), prime)
    return values.reshape(size, n_rows).T


def _mod_prime(values: np.ndarray, prime: int) -> np.ndarray:
    """Return `values` modulo `prime`. In NumPy, floor division by a constant is several times faster than `%`."""
    return values - values // prime * prime
