"""Build the shingle sets of a corpus, pruned to the shingles that can contribute to an intersection.

A shingle unique to one document adds to its set's size but never to an overlap. Once document frequencies are known,
each set is reduced to its size and shared shingles. Sets with too few shared shingles cannot reach the similarity
threshold, so pruning introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from siftwell.llm.arrays import (
    ngram_hashes,
    segment_offsets,
    segment_ids,
    pack,
    concat_ranges,
    run_offsets,
    splitmix64_finalize,
    run_start_mask,
    unpack,
)
from siftwell.llm.blocks import (
    Block,
    corpus_counts,
    make_blocks,
    unpack_counts,
    with_counts,
)
from siftwell.llm.documents import DOCUMENT_TYPE, document_key
from siftwell.llm.tasks import Batches, Columns, map_batches, rows_of
from siftwell.llm.texts import Texts

_BLOCK_BYTES = 2**22
_BLOCK_SCHEMA = (
    f"documents array<{DOCUMENT_TYPE}>, data binary, offsets binary, n_words bigint"
)
_SET_SCHEMA = f"""document {DOCUMENT_TYPE}, node bigint, size bigint, fingerprint binary, linkable boolean,
    family bigint, tokens binary"""


def shingle_sets(
    docs: DataFrame,
    width: int,
    threshold_pct: int,
    write: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return one row per `document` with a unique `node` id and its shingle set's `size` and 128-bit `fingerprint`.

    A set is `linkable` if at least `threshold_pct` percent of its shingles occur in other documents. For these sets,
    `tokens` holds the 64-bit hashes of the shared shingles, rarest first, and `family` is a grouping key that similar
    sets are likely to share. If a block contains identical sets, only the first has `tokens` populated.
    """
    blocks = write(
        make_blocks(
            docs.select(document_key(), "text"), _encode, _BLOCK_SCHEMA, _BLOCK_BYTES
        )
    )
    n_words = blocks.groupBy().sum("n_words").first()[0] or 0

    def count_doc_frequencies(block: Block) -> tuple[np.ndarray, np.ndarray]:
        shingles, _ = _build_postings(block, width)
        offsets = run_offsets(shingles)
        return shingles[offsets[:-1]], np.diff(offsets)

    def build_sets(batches: Batches) -> Iterator[Columns]:
        return (
            _build_reduced_sets(block, width, threshold_pct)
            for block in rows_of(batches)
        )

    # 32-bit keys are safe: a collision can only inflate a count, which retains a shingle that could have been pruned.
    counts = corpus_counts(
        blocks.select("block", "data", "offsets"),
        count_doc_frequencies,
        n_words,
        np.uint32,
    )
    return write(map_batches(with_counts(blocks, counts), build_sets, _SET_SCHEMA))


def prefix_filter_length(n_tokens: int, set_size: int, threshold_pct: int) -> int:
    """Return the prefix length for prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).

    With tokens sorted rarest first, the prefixes of two similar sets share at least one token.
    """
    return n_tokens - (threshold_pct * set_size + 99) // 100 + 1


def _encode(docs: pa.RecordBatch) -> Block:
    texts = Texts.of(pc.ascii_lower(docs["text"]))
    return {
        "documents": docs["document"].to_pylist(),
        "data": pack(texts.data, np.uint8),
        "offsets": pack(texts.offsets, np.int64),
        "n_words": len(texts.words().starts),
    }


def _build_postings(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle, document index) pairs. Texts under `width` words are zero-padded."""
    texts = Texts(unpack(block["data"], np.uint8), unpack(block["offsets"], np.int64))
    words = texts.words()
    starts = segment_offsets(words.counts + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = texts.hashes(words)

    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    shingles = splitmix64_finalize(
        ngram_hashes(padded, width)[concat_ranges(starts[:-1], counts)]
    )
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    doc_indices = segment_ids(counts)[order]
    distinct_mask = run_start_mask(shingles) | run_start_mask(doc_indices)
    return shingles[distinct_mask], doc_indices[distinct_mask]


def _build_reduced_sets(block: Block, width: int, threshold_pct: int) -> Columns:
    n_docs = len(block["documents"])
    shingles, doc_indices = _build_postings(block, width)
    frequencies = np.repeat(
        unpack_counts(block["counts"]), np.diff(run_offsets(shingles))
    )
    sizes = np.bincount(doc_indices, minlength=n_docs)
    hash_sums = np.zeros((2, n_docs), np.uint64)
    np.add.at(hash_sums[0], doc_indices, shingles)
    np.add.at(hash_sums[1], doc_indices, splitmix64_finalize(shingles))
    fingerprints = [pair.tobytes() for pair in hash_sums.T]

    is_shared = frequencies > 1
    is_linkable = (sizes > 0) & (
        100 * np.bincount(doc_indices[is_shared], minlength=n_docs)
        >= threshold_pct * sizes
    )
    posting_indices = np.flatnonzero(is_shared & is_linkable[doc_indices])
    posting_indices = posting_indices[
        np.lexsort((frequencies[posting_indices], doc_indices[posting_indices]))
    ]
    offsets = segment_offsets(
        np.bincount(doc_indices[posting_indices], minlength=n_docs)
    )

    tokens = [None] * n_docs
    families = [None] * n_docs
    seen = set()
    for doc in np.flatnonzero(is_linkable):
        if fingerprints[doc] not in seen:
            seen.add(fingerprints[doc])
            doc_postings = posting_indices[offsets[doc] : offsets[doc + 1]]
            tokens[doc] = shingles[doc_postings].tobytes()
            families[doc] = _family_minhash(
                shingles[doc_postings],
                frequencies[doc_postings],
                prefix_filter_length(len(doc_postings), sizes[doc], threshold_pct),
            )
    return {
        "document": block["documents"],
        "node": block["block"] + np.arange(n_docs),
        "size": sizes,
        "fingerprint": fingerprints,
        "linkable": is_linkable,
        "family": families,
        "tokens": tokens,
    }


def _family_minhash(
    tokens: np.ndarray, frequencies: np.ndarray, prefix_length: int
) -> int:
    """Return the MinHash of the tokens whose frequency is within a factor of two of the last prefix token's.

    This excludes both document-specific edits and boilerplate.
    """
    pivot_freq = frequencies[prefix_length - 1]
    return int(
        tokens[(2 * frequencies >= pivot_freq) & (frequencies <= 2 * pivot_freq)]
        .view(np.int64)
        .min()
    )
