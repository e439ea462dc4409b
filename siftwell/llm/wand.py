"""Batched threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from siftwell.llm.arrays import concat_ranges, run_offsets

_FILTER_BITS = 22


@dataclass(frozen=True)
class BlockMaxIndex:
    """Posting lists with integer impact scores, plus the maximum impact per list and per block.

    Postings are encoded as `term_id * (end + 1) + doc_id`, so a single sorted array holds all lists. Each list is
    terminated by the sentinel document ID `end`.
    """

    terms: np.ndarray
    may_have: np.ndarray
    end: int
    postings: np.ndarray
    impacts: np.ndarray
    term_max: np.ndarray
    block_last: np.ndarray
    block_max: np.ndarray

    @classmethod
    def build(
        cls,
        hashes: np.ndarray,
        doc_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 32,
    ) -> BlockMaxIndex:
        """Build an index from parallel arrays of uint64 term hashes, document IDs and impact scores."""
        terms, term_ids = np.unique(hashes, return_inverse=True)
        prefix_filter = np.zeros(2**_FILTER_BITS, bool)
        prefix_filter[terms >> (64 - _FILTER_BITS)] = True

        end = int(doc_ids.max(initial=0)) + 1
        postings = np.append(
            term_ids * (end + 1) + doc_ids, np.arange(len(terms)) * (end + 1) + end
        )
        order = np.argsort(postings)
        postings, impacts = (
            postings[order],
            np.append(impacts, np.zeros(len(terms), np.int64))[order],
        )
        list_offsets = run_offsets(postings // (end + 1))
        block_offsets = np.append(
            np.flatnonzero(concat_ranges(0, np.diff(list_offsets)) % block_size == 0),
            len(postings),
        )
        term_max, block_max = (
            np.maximum.reduceat(impacts, offsets[:-1])
            for offsets in (list_offsets, block_offsets)
        )
        return cls(
            terms,
            prefix_filter,
            end,
            postings,
            impacts,
            term_max,
            postings[block_offsets[1:] - 1],
            block_max,
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions and term IDs of the hashes found in the index."""
        positions = np.flatnonzero(self.may_have[hashes >> (64 - _FILTER_BITS)])
        term_ids = np.searchsorted(self.terms, hashes[positions]).clip(
            max=len(self.terms) - 1
        )
        is_indexed = self.terms[term_ids] == hashes[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> np.ndarray:
        """Return a (query ID, document ID, score) row for every match that scores at least `threshold`.

        The (query ID, term ID) pairs must be distinct; each is a cursor into the term's posting list. Queries advance
        in lockstep, and most are pruned in the first iteration because their score upper bound is below the threshold.
        """
        hits = [np.zeros((0, 3), np.int64)]
        doc_ids = self._entries(self._seek(term_ids, 0))
        while len(query_ids):
            order = np.lexsort((doc_ids, query_ids))
            query_ids, term_ids, doc_ids = (
                query_ids[order],
                term_ids[order],
                doc_ids[order],
            )
            pivots = self._pivots(query_ids, term_ids, doc_ids, threshold)
            query_ids, term_ids, doc_ids, pivots = (
                arr[pivots < self.end] for arr in (query_ids, term_ids, doc_ids, pivots)
            )

            # Only cursors at or before the pivot can match it. Block maxima bound its score without reading postings.
            can_match = doc_ids <= pivots
            block_ids = np.searchsorted(
                self.block_last, term_ids * (self.end + 1) + pivots
            )
            is_candidate = (
                _reduce_per_query(
                    np.add, self.block_max[block_ids] * can_match, query_ids
                )
                >= threshold
            )
            scored = self._score(
                *(
                    arr[is_candidate & can_match]
                    for arr in (query_ids, term_ids, pivots)
                )
            )
            hits.append(scored[scored[:, 2] >= threshold])

            # If the bound is too low, skip ahead until a block ends or another cursor's document is reached.
            skip_to = np.where(
                can_match, self.block_last[block_ids] % (self.end + 1) + 1, doc_ids
            )
            targets = np.where(
                is_candidate,
                pivots + 1,
                _reduce_per_query(np.minimum, skip_to, query_ids),
            )
            doc_ids[can_match] = self._entries(
                self._seek(
                    term_ids[can_match], np.minimum(targets[can_match], self.end)
                )
            )
            query_ids, term_ids, doc_ids = (
                arr[doc_ids < self.end] for arr in (query_ids, term_ids, doc_ids)
            )
        return np.concatenate(hits)

    def _pivots(
        self,
        query_ids: np.ndarray,
        term_ids: np.ndarray,
        doc_ids: np.ndarray,
        threshold: int,
    ) -> np.ndarray:
        """Given sorted cursors, find each query's first document whose cumulative upper bound reaches the threshold."""
        upper_bounds = np.cumsum(self.term_max[term_ids])
        upper_bounds -= _reduce_per_query(
            np.minimum, upper_bounds - self.term_max[term_ids], query_ids
        )
        return _reduce_per_query(
            np.minimum,
            np.where(upper_bounds >= threshold, doc_ids, self.end),
            query_ids,
        )

    def _score(
        self, query_ids: np.ndarray, term_ids: np.ndarray, pivots: np.ndarray
    ) -> np.ndarray:
        positions = self._seek(term_ids, pivots)
        query_starts = run_offsets(query_ids)[:-1]
        scores = np.add.reduceat(
            self.impacts[positions] * (self._entries(positions) == pivots), query_starts
        )
        return np.column_stack((query_ids[query_starts], pivots[query_starts], scores))

    def _seek(self, term_ids: np.ndarray, doc_ids: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self.postings, term_ids * (self.end + 1) + doc_ids)

    def _entries(self, positions: np.ndarray) -> np.ndarray:
        return self.postings[positions] % (self.end + 1)


def _reduce_per_query(
    reducer: np.ufunc, values: np.ndarray, query_ids: np.ndarray
) -> np.ndarray:
    """Reduce the values by query and broadcast each result back to that query's cursors."""
    offsets = run_offsets(query_ids)
    return np.repeat(reducer.reduceat(values, offsets[:-1]), np.diff(offsets))
