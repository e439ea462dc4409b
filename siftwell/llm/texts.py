"""Vectorized word splitting, line splitting and hashing over the UTF-8 bytes of an Arrow array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siftwell.llm.arrays import (
    segment_offsets,
    concat_ranges,
    splitmix64_finalize,
    segment_sums,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_ASCII_NON_ALNUM_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in `Texts.data`. The spans of text i are at indices `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer or boolean values for each text."""
        return segment_sums(values, self.offsets)


@dataclass(frozen=True)
class Texts:
    """Texts concatenated into one byte buffer. Each ends in whitespace so that words never cross text boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Texts:
        """Concatenate the strings, appending a newline to each. Nulls are treated as empty strings."""
        terminated = pc.binary_join_element_wise(
            strings.cast(pa.string()).fill_null(""), "", "\n"
        )
        offsets = segment_offsets(pc.binary_length(terminated).to_numpy())
        return cls(
            np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]),
            offsets,
        )

    @classmethod
    def folded(cls, strings: pa.Array) -> Texts:
        """Lowercase the strings and replace everything except letters, combining marks and digits with spaces."""
        normalized = cls.of(
            pc.replace_substring_regex(
                pc.utf8_lower(strings), r"[^\x00-\x7F\pL\pM\pN]", " "
            )
        )
        return cls(_ASCII_NON_ALNUM_TO_SPACE[normalized.data], normalized.offsets)

    def is_space(self) -> np.ndarray:
        """Return a mask of the ASCII whitespace bytes."""
        return (self.data == 32) | ((self.data >= 9) & (self.data <= 13))

    def starts_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a code point."""
        return (self.data & 0xC0) != 0x80

    def count(self, characters: str) -> np.ndarray:
        """Count the total occurrences of the given ASCII characters in each text."""
        is_target = np.zeros(256, bool)
        is_target[list(characters.encode("ascii"))] = True
        return np.diff(
            np.searchsorted(np.flatnonzero(is_target[self.data]), self.offsets)
        )

    def words(self) -> Spans:
        """Split on ASCII whitespace and return the word spans."""
        boundaries = np.flatnonzero(np.diff(self.is_space(), prepend=True))
        return self._spans(boundaries[::2], boundaries[1::2])

    def lines(self) -> Spans:
        """Split on line feeds and return the line spans, including empty lines."""
        ends = np.flatnonzero(self.data == 10)
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading it in 8-byte chunks."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = spans.ends - spans.starts
        hashes = splitmix64_finalize(
            windows[spans.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)

        long_spans = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_spans] - 1) // 8
        span_indices = np.repeat(long_spans, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = (
            windows[spans.starts[span_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_indices] - chunk_offsets, 8)]
        )
        hashes[long_spans] += segment_sums(
            splitmix64_finalize(
                splitmix64_finalize(tail_chunks) + chunk_offsets.astype(np.uint64)
            ),
            segment_offsets(n_tail_chunks),
        )
        return splitmix64_finalize(hashes)

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.offsets))


def byte_sizes(strings: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each string, or 0 for nulls."""
    return pc.binary_length(strings).fill_null(0).to_numpy().astype(np.int64)
