"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time.

Fingerprints are transposed into bit planes: plane b holds bit b of each, so one machine word covers a block of 64.
The distance counters for a query and a block are also bit-sliced: each word holds one bit of all 64 counters, which
carry-save adders update in parallel. A block is pruned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np

from siftwell.llm.arrays import bounded_slices, concat_ranges

BITS = 64

_PLANES_PER_CHECK = 8
_BLOCKS_PER_BATCH = 2**13
_LOW_LANE_MASKS = np.array(
    [2**count - 1 for count in range(BITS + 1)], np.uint64
).view(np.int64)


def find_hamming_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j of int64 fingerprints in the same segment within Hamming distance `radius`."""
    planes = bit_planes(fingerprints)
    starts = np.arange(len(fingerprints)) + 1
    ends = np.repeat(offsets[1:], np.diff(offsets))
    n_blocks = np.where(starts < ends, (ends - 1) // BITS - starts // BITS + 1, 0)
    for batch in bounded_slices(n_blocks, _BLOCKS_PER_BATCH):
        queries, blocks = np.repeat(starts[batch] - 1, n_blocks[batch]), concat_ranges(
            starts[batch] // BITS, n_blocks[batch]
        )
        start_mask, end_mask = (
            _LOW_LANE_MASKS[(bound[queries] - BITS * blocks).clip(0, BITS)]
            for bound in (starts, ends)
        )
        matches, lane_masks = within_radius(
            planes, fingerprints[queries], blocks, end_mask & ~start_mask, radius
        )
        rows, columns = np.nonzero(unpack_bits(lane_masks))
        yield queries[matches[rows]], BITS * blocks[matches[rows]] + columns


def within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block. Return the indices and lane masks of the matches."""
    # Initialize the counters so that they overflow exactly when the distance exceeds the radius.
    n_counter_bits = radius.bit_length()
    counter_bits = [
        np.full(len(blocks), -(~radius >> shift & 1)) for shift in range(n_counter_bits)
    ]
    candidates = np.arange(len(blocks))
    for first_plane in range(0, BITS, _PLANES_PER_CHECK):
        if not len(candidates):
            break
        plane_indices = range(first_plane, first_plane + _PLANES_PER_CHECK)
        carries = [planes[bit][blocks] ^ -(queries >> bit & 1) for bit in plane_indices]
        for position in range(n_counter_bits):
            counter_bits[position], carries = _carry_save_add(
                counter_bits[position], carries
            )
        lane_masks = lane_masks & ~np.bitwise_or.reduce(carries)
        active_indices = np.flatnonzero(lane_masks)
        candidates, queries, blocks, lane_masks, *counter_bits = (
            values[active_indices]
            for values in (candidates, queries, blocks, lane_masks, *counter_bits)
        )
    return candidates, lane_masks


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into one row per bit and one word per block. Lane i maps to the block's fingerprint i."""
    bits = unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return pack_bits(bits.T)


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        words.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into a row of int64 words, 64 bits per word."""
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        "<i8"
    )


def _carry_save_add(
    counter_bit: np.ndarray, inputs: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add equal-weight words to a counter bit, two at a time. Return the updated bit and the carries for the next."""
    carries = []
    for left, right in itertools.zip_longest(inputs[::2], inputs[1::2], fillvalue=0):
        partial_sum = counter_bit ^ left
        carries.append(counter_bit & left | partial_sum & right)
        counter_bit = partial_sum ^ right
    return counter_bit, carries
