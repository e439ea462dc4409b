"""Subword tokenization of texts, dictionary-encoded so that each distinct word is tokenized only once."""

from __future__ import annotations

import base64
import functools
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from siftwell.llm.arrays import (
    segment_offsets,
    pack,
    concat_ranges,
    segment_sums,
    unpack,
)
from siftwell.llm.blocks import Block
from siftwell.llm.texts import Texts

# BPE merges stay within a word and its leading space. Very long words are split because merging is superlinear.
_PRETOKENIZE_PATTERN = " ?[^ ]{1,128}"

_ENCODED_DTYPES = {
    "keys": np.uint64,
    "spelled": np.int32,
    "spelling_sizes": np.int32,
    "words": np.int32,
    "lengths": np.int64,
}
ENCODED_SCHEMA = ", ".join(f"{name} binary" for name in _ENCODED_DTYPES)


@dataclass
class Subwords:
    """A byte-level BPE vocabulary with an additional end-of-text token id, `end`."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> Subwords:
        """Load a rank file in tiktoken format. Only the calling process needs access to the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @functools.cached_property
    def end(self) -> int:
        """The end-of-text token id, one past the highest id in the vocabulary."""
        return max(self.ranks.values()) + 1

    def spell(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the subword ids and the token count per word. Each word must be preceded by a single space."""
        token_ids = self._encoding.encode_to_numpy(words, disallowed_special=())
        return token_ids, np.diff(
            np.flatnonzero(self._begins_word[token_ids]), append=len(token_ids)
        )

    @functools.cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @functools.cached_property
    def _begins_word(self) -> np.ndarray:
        is_word_start = np.zeros(self.end, bool)
        is_word_start[
            [rank for token, rank in self.ranks.items() if token.startswith(b" ")]
        ] = True
        return is_word_start


@dataclass(frozen=True)
class EncodedTexts:
    """Dictionary-encoded texts: `words` holds indices into a local vocabulary and `lengths` the word count per text.

    The vocabulary is sorted by word hash (`keys`). `spelled` holds the concatenated subword ids of its words.
    """

    keys: np.ndarray
    spelled: np.ndarray
    spelling_sizes: np.ndarray
    words: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, tokenizer: Subwords) -> EncodedTexts:
        """ASCII-lowercase the texts and encode their words. Nulls are treated as empty strings."""
        texts = Texts.of(pc.ascii_lower(strings))
        spans = texts.words()
        encoded = pa.array(texts.hashes(spans)).dictionary_encode()
        keys, vocab_indices = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        word_ids = vocab_indices[encoded.indices.to_numpy()]

        span_by_word = np.zeros(len(keys), np.int64)
        span_by_word[word_ids] = np.arange(len(word_ids))
        sizes = spans.ends[span_by_word] - spans.starts[span_by_word] + 1
        vocab_bytes = texts.data[concat_ranges(spans.starts[span_by_word] - 1, sizes)]
        vocab_bytes[segment_offsets(sizes)[:-1]] = ord(" ")
        return cls(
            keys,
            *tokenizer.spell(vocab_bytes.tobytes().decode(errors="replace")),
            word_ids,
            spans.counts,
        )

    @classmethod
    def from_block(cls, block: Block) -> EncodedTexts:
        """Deserialize a block produced by `to_block`."""
        return cls(
            **{
                name: unpack(block[name], dtype)
                for name, dtype in _ENCODED_DTYPES.items()
            }
        )

    def to_block(self) -> Block:
        """Serialize to a block matching `ENCODED_SCHEMA`."""
        return {
            name: pack(getattr(self, name), dtype)
            for name, dtype in _ENCODED_DTYPES.items()
        }

    def sequences(
        self, text_indices: np.ndarray, end_token_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected texts' concatenated token sequences, each ending in `end_token_id`, and their lengths."""
        word_ids = self.words[
            concat_ranges(
                segment_offsets(self.lengths)[text_indices], self.lengths[text_indices]
            )
        ]
        token_counts = self.spelling_sizes[word_ids]
        token_ids = self.spelled[
            concat_ranges(self._spelling_starts[word_ids], token_counts)
        ]
        lengths = segment_sums(
            token_counts, segment_offsets(self.lengths[text_indices])
        )
        return np.insert(token_ids, np.cumsum(lengths), end_token_id), lengths + 1

    @functools.cached_property
    def _spelling_starts(self) -> np.ndarray:
        return segment_offsets(self.spelling_sizes)
