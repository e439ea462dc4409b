"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Texts are read once and never shuffled. Fingerprints are deduplicated, bucketed on each of radius + 1 bands of bits,
and compared within each bucket by `bit_slices`. Oversized buckets are split again on their varying bits, which avoids
skewed tasks without losing any matches. `components` then clusters the matches into connected components.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, isnull, lit, struct

from siftwell.llm.arrays import segment_offsets, segment_ids, concat_ranges
from siftwell.llm.bit_slices import BITS, unpack_bits, find_hamming_pairs, pack_bits
from siftwell.llm.buckets import bucket_offsets, assign_buckets, map_buckets
from siftwell.llm.components import connected_components, min_component_labels
from siftwell.llm.documents import (
    deduplicate_documents,
    document_key,
    semi_join_documents,
    anti_join_documents,
)
from siftwell.llm.tasks import Columns, text_function
from siftwell.llm.texts import Texts
from siftwell.operators.joins import join_small_side
from siftwell.sources.scratch import materialize, workspace

_SHINGLES_PER_BATCH = 2**16
_BITS_OF_BYTE = unpack_bits(np.arange(256))[:, :8].astype(np.float64)

WriteFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SimHash:
    """Matches (`doc_id`, `text`) rows whose fingerprints are within Hamming distance `radius`.

    Shingles are n-grams of `width` words, ASCII-lowercased and joined by single spaces, with repeats counted. A shorter
    text forms a single shingle. A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes,
    so ties give 0. Null texts and texts without words have fingerprint 0, which is matched like any other.

    Every row counts as a document, even if its id is null or duplicated. Empty input produces no rows. A task needs
    memory of about 20 times the size of its longest text. `bucket_size` limits the fingerprints compared per bucket
    and does not affect the result.
    """

    width: int = 3
    radius: int = 3
    seed: int = 42
    bucket_size: int = 8192

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 <= self.radius < BITS:
            raise ValueError(f"width must be positive, and radius from 0 to {BITS - 1}")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the 64-bit SimHash of the full text as a bigint column."""
        width, seed = self.width, self.seed
        return text_function(
            lambda strings: {"bits": _compute_fingerprints(strings, width, seed)},
            "bits bigint",
        )(text)["bits"]

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `fingerprint` and `component_id` for each row, dropping all other columns.

        `component_id` is the smallest document id in the row's connected component.
        """
        return self._members(docs).selectExpr(
            "document.doc_id", "fingerprint", "first.doc_id AS component_id"
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
        doc_counts = (
            self._members(docs)
            .groupBy("document", expr("document = first AS stays"))
            .count()
        )
        duplicates = materialize(doc_counts.where("NOT stays OR count > 1"))
        return anti_join_documents(docs, duplicates).union(
            deduplicate_documents(semi_join_documents(docs, duplicates.where("stays")))
        )

    def links(self, distinct: DataFrame, write: WriteFn = materialize) -> DataFrame:
        """Return (`node`, `other`) edges with the same connected components as the full set of matching pairs.

        `distinct` must be a materialized table of distinct `fingerprint` values.
        """
        masks = [
            sum(1 << bit for bit in range(band, BITS, self.radius + 1))
            for band in range(self.radius + 1)
        ]
        signed_masks = lit(np.array(masks, np.uint64).view(np.int64))
        entries = distinct.select("fingerprint", explode(signed_masks).alias("mask"))
        bucket_key = ["mask", expr("fingerprint & mask")]
        bucketed = assign_buckets(
            entries, "fingerprint", bucket_key, self._finer(), self.bucket_size, write
        )
        return map_buckets(
            bucketed.drop("mask"),
            partial(_link_similar_fingerprints, radius=self.radius),
            "node bigint, other bigint",
        )

    def fingerprints(self, strings: pa.Array) -> np.ndarray:
        """Compute the fingerprint of each text in an Arrow array."""
        return _compute_fingerprints(strings, self.width, self.seed)

    def _finer(self) -> Column:
        """Build the masks that split a bucket by assigning its varying bits round-robin to radius + 1 bands."""
        varying = "(bit_or(fingerprint) ^ bit_and(fingerprint))"
        n_bands = self.radius + 1
        bits = f"array_remove(transform(sequence(0, {BITS - 1}), bit -> shiftleft(1L, bit) & {varying}), 0L)"
        mask = f"aggregate(filter({bits}, (bit, turn) -> turn % {n_bands} = part), 0L, (mask, bit) -> mask | bit)"
        masks = f"transform(sequence(0, {self.radius}), part -> named_struct('mask', {mask}))"
        return expr(f"IF(bit_count({varying}) < {n_bands}, NULL, {masks})")

    def _members(self, docs: DataFrame) -> DataFrame:
        """Return each `document` with its `fingerprint` and cluster representative, `first`. Null ids sort last."""
        with workspace(docs.sparkSession) as write:
            members = write(
                docs.select(
                    document_key(), self.fingerprint("text").alias("fingerprint")
                )
            )
            sort_key = struct(isnull("document.doc_id").alias("unnamed"), "document")
            distinct = write(
                members.groupBy("fingerprint").agg(
                    F.min(sort_key).alias("least"), count("*").alias("n")
                )
            )
            roots = connected_components(self.links(distinct, write), write).selectExpr(
                "node AS fingerprint", "root"
            )
            duplicates = distinct.join(roots, "fingerprint", "left").where(
                "n > 1 OR root IS NOT NULL"
            )
            clustered = write(
                duplicates.withColumn("root", expr("nvl(root, fingerprint)"))
            )
            representatives = write(
                clustered.groupBy("root").agg(F.min("least")["document"].alias("first"))
            )
            cluster_lookup = write(
                join_small_side(
                    clustered, representatives, ["root"], ["fingerprint"]
                ).select("fingerprint", "first")
            )
            labeled = join_small_side(
                members, cluster_lookup, ["fingerprint"], ["document"], "left"
            )
            return materialize(
                labeled.withColumn("first", expr("nvl(first, document)"))
            )


# Executors receive these module-level functions and plain numbers. Serializing a method would also capture its class
# and the job orchestration code, whose locks and sessions are driver-only and cannot be pickled.
def _compute_fingerprints(strings: pa.Array, width: int, seed: int) -> np.ndarray:
    hashes, counts = _shingle_hashes(Texts.of(pc.ascii_lower(strings)), width, seed)
    bin_offsets = segment_ids(counts) * 256
    n_bins = len(counts) * 256
    histograms = (
        np.bincount(bin_offsets + byte, minlength=n_bins)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return pack_bits(2 * bit_counts > counts[:, None]).ravel()


def _shingle_hashes(
    texts: Texts, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    words = texts.words()
    keep_mask = ~texts.is_space()
    normalized = texts.data.copy()
    keep_mask[words.ends], normalized[words.ends] = True, ord(" ")
    joined = normalized[keep_mask].tobytes()
    word_starts = segment_offsets(words.ends - words.starts + 1)

    widths = np.minimum(words.counts, width)
    counts = words.counts - widths + (widths > 0)
    first_words = concat_ranges(words.offsets[:-1], counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, counts)] - 1
    hashes = np.zeros(len(first_words), "<u8")
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        shingles = [
            joined[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(seed)), np.uint64
        )
    return hashes, counts


def _link_similar_fingerprints(
    entries: pa.RecordBatch, radius: int
) -> Iterator[Columns]:
    fingerprints = entries["fingerprint"].to_numpy()
    roots = np.arange(len(entries))
    for left, right in find_hamming_pairs(
        fingerprints, bucket_offsets(entries), radius
    ):
        if len(left):
            roots = min_component_labels(len(roots), roots[left], roots[right])[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    yield {"node": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
