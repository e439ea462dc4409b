"""Detect benchmark contamination in documents using candidate retrieval followed by verification.

Test items are stored in a BM25 index of word bigrams. Each document passage is used as a query, and block-max WAND
retrieves all items scoring above a threshold. Candidates are then verified by matching their question and answer
against the words around the passage. Matching ignores case, punctuation and whitespace.

Documents have `doc_id` and `text`; items have `item_id`, `question` and `answer`. Null texts, questions and answers are
treated as empty, and items with fewer than two words never match. Items are deduplicated, and IDs may be null or
non-unique. Other columns are ignored, and no leaks are reported if either input is empty. Each text is loaded in full
by a single task, regardless of its length.

The corpus is never shuffled. The index is broadcast to executor disks in shards of bounded size. A task tokenizes each
block of texts once and searches it against every shard, so one scan covers up to `SHARDS_PER_SCAN` shards.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    expr,
    lit,
    log1p,
    pmod,
    posexplode,
    regexp_extract_all,
    struct,
    to_json,
    xxhash64,
)

from siftwell.llm.arrays import (
    window_coverage_mask,
    ngram_hashes,
    segment_offsets,
    run_offsets,
)
from siftwell.llm.documents import (
    DOCUMENT_TYPE,
    WORD,
    document_key,
    anti_join_documents,
)
from siftwell.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    rows_of,
    text_function,
    slice_by_bytes,
)
from siftwell.llm.texts import Texts
from siftwell.llm.wand import BlockMaxIndex
from siftwell.sources.scratch import materialize

# Target number of item words per index shard. The index uses about 80 bytes per word.
SHARD_WORDS = 2**20
# Maximum number of shards broadcast at once. Larger benchmarks require additional corpus scans.
SHARDS_PER_SCAN = 16
# Number of corpus words a task buffers to amortize the cost of loading each shard.
BLOCK_WORDS = 2**21

# Items are indexed in chunks (pieces) of at most this many terms. Passages are twice as long and overlap by half, so a
# quoted chunk always fits entirely within one passage.
_PIECE_TERMS = 64
_TERM_WORDS = 2
_K1, _B = 1.2, 0.75
# Each chunk's BM25 impacts are normalized to integers with this sum, so one threshold works for items of any length.
_FULL_SCORE = 2**20

_LEAK_SCHEMA = f"""document {DOCUMENT_TYPE}, item_id bigint, score double, question_overlap double,
    answer_overlap double, first_word bigint, n_words bigint"""


class Item(NamedTuple):
    """A test item stored as word hashes, of which the first `n_question` belong to the question."""

    item_id: int | None
    words: np.ndarray
    n_question: int


class Shard(NamedTuple):
    """An index shard: its items, an inverted index of their chunks, and a mapping from chunk to item position."""

    items: list[Item]
    pieces: BlockMaxIndex
    item_of: np.ndarray


class HashedTexts(NamedTuple):
    """A batch of document keys with their concatenated word hashes. `offsets` marks where each document starts."""

    documents: pa.Array
    words: np.ndarray
    offsets: np.ndarray


class Leak(NamedTuple):
    """An item found in the text at `row`. The span covers all matches, in zero-based words excluding punctuation."""

    row: int
    item_id: int | None
    score: float
    question_overlap: float
    answer_overlap: float
    first_word: int
    n_words: int


@dataclass(frozen=True)
class Matcher:
    """Thresholds and matching logic for leak detection.

    An item is a candidate if a passage scores at least `min_score` relative to the item's own text. The question and
    answer are then matched separately, which allows labels between them. A word matches if an n-gram of `run_words`
    words containing it occurs near the passage. A question or answer shorter than that must occur in full.

    An item has leaked if its question overlap is at least `min_overlap` and at least `min_words` words match in total;
    shorter items must match in full. An answer overlap of `min_overlap` also qualifies, provided `min_words` question
    words (or all of a shorter question) match too. An answer alone is therefore a leak only if there is no question.
    """

    min_score: float = 0.25
    min_overlap: float = 0.5
    min_words: int = 12
    run_words: int = 4

    def pieces(self, question: bytes, answer: bytes) -> list[np.ndarray]:
        """Split an item into chunks of index terms.

        A short question or answer is not selective on its own, so it is chunked together with the other field. No term
        spans both fields unless each is a single word; only those items must be quoted without a label in between.
        """
        fields = [np.frombuffer(field, np.uint64) for field in (question, answer)]
        term_arrays = [
            ngram_hashes(field, _TERM_WORDS).view(np.int64) for field in fields
        ]
        if max(map(len, fields)) < _TERM_WORDS:
            term_arrays = [
                ngram_hashes(np.concatenate(fields), _TERM_WORDS).view(np.int64)
            ]
        elif min(map(len, fields)) < self.min_words:
            term_arrays = [np.concatenate(term_arrays)]
        return [
            chunk
            for terms in term_arrays
            if len(terms)
            for chunk in np.array_split(terms, -(-len(terms) // _PIECE_TERMS))
        ]

    def leaks(self, texts: HashedTexts, shard: Shard) -> Iterator[Leak]:
        """Yield leaks of the shard's items in these texts, at most one per item and text."""
        words, offsets = texts.words, texts.offsets
        rows, starts, chunk_ids, scores = self._retrieve(words, offsets, shard.pieces)
        candidate_keys = rows * len(shard.items) + shard.item_of[chunk_ids]
        order = np.argsort(candidate_keys)
        for hits in np.split(order, run_offsets(candidate_keys[order]))[1:-1]:
            row = rows[hits[0]]
            item = shard.items[shard.item_of[chunk_ids[hits[0]]]]
            window_start = max(starts[hits].min() - len(item.words), 0)
            window_end = starts[hits].max() + 2 * _PIECE_TERMS + len(item.words)
            if match := self._verify(
                item, words[offsets[row] : offsets[row + 1]][window_start:window_end]
            ):
                question_overlap, answer_overlap, start, length = match
                yield Leak(
                    row,
                    item.item_id,
                    min(scores[hits].max(), 1),
                    question_overlap,
                    answer_overlap,
                    window_start + start,
                    length,
                )

    def _retrieve(
        self, words: np.ndarray, offsets: np.ndarray, index: BlockMaxIndex
    ) -> tuple[np.ndarray, ...]:
        """Return the text row, passage start offset, chunk ID and normalized score of each passage hit."""
        passage_offsets = segment_offsets(np.diff(offsets) // _PIECE_TERMS + 1)
        positions, terms = index.look_up(ngram_hashes(words, _TERM_WORDS))
        rows = np.searchsorted(offsets, positions, "right") - 1
        stride_idx = (positions - offsets[rows]) // _PIECE_TERMS
        passages = passage_offsets[rows] + np.stack(
            (stride_idx, np.maximum(stride_idx - 1, 0))
        )
        passage_term_keys = (passages * len(index.terms) + terms)[
            :, positions + _TERM_WORDS <= offsets[rows + 1]
        ]

        queries = np.divmod(np.unique(passage_term_keys), max(len(index.terms), 1))
        passages, chunk_ids, scores = index.search(
            *queries, max(round(self.min_score * _FULL_SCORE), 1)
        ).T
        rows = np.searchsorted(passage_offsets, passages, "right") - 1
        return (
            rows,
            (passages - passage_offsets[rows]) * _PIECE_TERMS,
            chunk_ids,
            scores / _FULL_SCORE,
        )

    def _verify(
        self, item: Item, words: np.ndarray
    ) -> tuple[float, float, int, int] | None:
        """Return the question and answer overlaps and the match start and length, or None if there is no leak."""
        fields = np.split(item.words, [item.n_question])
        (question_hits, question_mask), (answer_hits, answer_mask) = (
            self._find(field, words) for field in fields
        )
        question_overlap, answer_overlap = (
            hits / max(len(field), 1)
            for hits, field in zip((question_hits, answer_hits), fields)
        )
        is_answer_leak = answer_overlap >= self.min_overlap and question_hits >= min(
            self.min_words, item.n_question
        )
        has_min_words = question_hits + answer_hits >= max(
            min(self.min_words, len(item.words)), 1
        )
        if not (
            has_min_words and (question_overlap >= self.min_overlap or is_answer_leak)
        ):
            return None
        positions = np.flatnonzero(question_mask | answer_mask)
        return (
            question_overlap,
            answer_overlap,
            positions[0],
            positions[-1] + 1 - positions[0],
        )

    def _find(self, field: np.ndarray, words: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the number of matched words in a question or answer, and a mask of the matching document words."""
        ngram_size = max(min(self.run_words, len(field)), 1)
        field_ngrams = ngram_hashes(field, ngram_size)
        doc_ngrams = ngram_hashes(words, ngram_size)
        field_mask = window_coverage_mask(
            np.flatnonzero(np.isin(field_ngrams, doc_ngrams)), ngram_size, len(field)
        )
        return field_mask.sum(), window_coverage_mask(
            np.flatnonzero(np.isin(doc_ngrams, field_ngrams)), ngram_size, len(words)
        )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    matcher: Matcher,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return one row of `Leak` metrics per `document` and leaked item. `shard_words` does not affect the result."""
    items_df = materialize(_hash_items(items_df))
    postings_df = materialize(_build_postings(items_df, matcher))
    n_shards = (
        items_df.selectExpr("sum(length(question) + length(answer)) DIV 8").first()[0]
        or 0
    ) // shard_words + 1
    shard_predicates = [
        pmod("item", lit(n_shards)) == shard_id for shard_id in range(n_shards)
    ]
    broadcast = docs_df.sparkSession.sparkContext.broadcast
    shards = (
        broadcast(_load_shard(items_df.where(predicate), postings_df.where(predicate)))
        for predicate in shard_predicates
    )
    leak_dfs = [
        _search(docs_df, shard_batch, matcher, BLOCK_WORDS)
        for shard_batch in itertools.batched(shards, SHARDS_PER_SCAN)
    ]
    return functools.reduce(DataFrame.union, leak_dfs).distinct()


def leak_report(docs_df: DataFrame, items_df: DataFrame, matcher: Matcher) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items`, and the best match's ID, score and overlaps for each input row.

    Matches are ranked by question overlap, then answer overlap, then score. Ties are broken by the highest `item_id`.
    """
    metric_cols = ("question_overlap", "answer_overlap", "score")
    best_match = F.max(struct(*metric_cols, "item_id")).alias("best")
    matches_df = (
        find_leaks(docs_df, items_df, matcher)
        .groupBy("document")
        .agg(count("*").alias("n_items"), best_match)
    )
    report_df = docs_df.select(document_key()).join(matches_df, "document", "left")
    return report_df.selectExpr(
        "document.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "best.item_id",
        *(f"nvl(best.{name}, 0) AS {name}" for name in metric_cols),
    )


def drop_contaminated_documents(
    docs_df: DataFrame, items_df: DataFrame, matcher: Matcher
) -> DataFrame:
    """Drop rows that contain a leaked item, preserving all columns."""
    return anti_join_documents(
        docs_df,
        materialize(
            find_leaks(docs_df, items_df, matcher).select("document").distinct()
        ),
    )


def build_completion_items(
    passages_df: DataFrame, answer_fraction: float = 0.25
) -> DataFrame:
    """Build test items from rows of `item_id` and `text`.

    The last `answer_fraction` of the words becomes the answer, and the rest becomes the question.
    """
    tokenized_df = passages_df.select(
        "item_id", regexp_extract_all("text", lit(WORD), 0).alias("words")
    )
    return tokenized_df.withColumn(
        "cut", expr(f"size(words) - int(size(words) * {answer_fraction})")
    ).selectExpr(
        "item_id",
        "array_join(slice(words, 1, cut), ' ') AS question",
        "array_join(slice(words, cut + 1, size(words)), ' ') AS answer",
    )


def _word_hashes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts.folded(strings)
    words = texts.words()
    return texts.hashes(words), words.offsets


def _hash_items(items_df: DataFrame) -> DataFrame:
    """Deduplicate items, add a row hash as the surrogate key `item`, and convert their texts to word hashes."""

    def hash_words(strings: pa.Array) -> Columns:
        words, offsets = _word_hashes(strings)
        return {
            "words": [hashes.tobytes() for hashes in np.split(words, offsets[1:-1])]
        }

    hash_words_udf = text_function(hash_words, "words binary")
    hashed_cols = (
        hash_words_udf(name)["words"].alias(name) for name in ("question", "answer")
    )
    distinct_df = items_df.select("item_id", "question", "answer").distinct()
    return distinct_df.select(
        xxhash64(to_json(struct("*"))).alias("item"), "item_id", *hashed_cols
    )


def _build_postings(items_df: DataFrame, matcher: Matcher) -> DataFrame:
    """Compute the BM25 `impact` per `item`, `piece` and `term`, using statistics across all items."""

    def chunk_items(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            chunks = [
                matcher.pieces(row["question"], row["answer"])
                for row in rows_of([batch])
            ]
            yield {"item": batch["item"], "pieces": chunks}

    chunks_df = map_batches(
        items_df, chunk_items, "item bigint, pieces array<array<bigint>>"
    )
    chunks_df = materialize(
        chunks_df.select("item", posexplode("pieces").alias("piece", "terms"))
    )
    n_chunks, mean_length = chunks_df.selectExpr(
        "count(*)", "nvl(avg(size(terms)), 1)"
    ).first()

    terms_df = chunks_df.selectExpr(
        "item", "piece", "size(terms) AS length", "explode(terms) AS term"
    )
    term_freq_df = terms_df.groupBy(terms_df.columns).count()
    doc_freq_df = term_freq_df.groupBy("term").agg(count("*").alias("frequency"))
    idf = log1p((n_chunks - F.col("frequency") + 0.5) / (F.col("frequency") + 0.5))
    tf_saturation = (_K1 + 1) / (
        1 + _K1 * (1 - _B + _B * F.col("length") / mean_length) / F.col("count")
    )
    scored_df = term_freq_df.join(doc_freq_df, "term").withColumn(
        "bm25", ceil(idf * tf_saturation * _FULL_SCORE)
    )
    impact = ceil(
        _FULL_SCORE
        * F.col("bm25")
        / F.sum("bm25").over(Window.partitionBy("item", "piece"))
    )
    return scored_df.select("item", "piece", "term", impact.alias("impact"))


def _load_shard(items_df: DataFrame, postings_df: DataFrame) -> Shard:
    items_by_key = {
        row.item: Item(
            row.item_id,
            np.frombuffer(row.question + row.answer, np.uint64),
            len(row.question) // 8,
        )
        for row in items_df.collect()
    }
    sorted_keys = sorted(items_by_key)
    item_keys, chunk_idx, terms, impacts = (
        col.to_numpy() for col in postings_df.toArrow().columns
    )
    chunk_keys, chunk_ids = np.unique(
        np.searchsorted(sorted_keys, item_keys) << 32 | chunk_idx, return_inverse=True
    )
    index = BlockMaxIndex.build(terms.view(np.uint64), chunk_ids, impacts)
    return Shard([items_by_key[key] for key in sorted_keys], index, chunk_keys >> 32)


def _search(
    docs_df: DataFrame, shards: Sequence[Broadcast], matcher: Matcher, block_words: int
) -> DataFrame:
    """Find leaks for the given shards in a single scan of the documents, then destroy the shard broadcasts."""

    def search_partition(batches: Batches) -> Iterator[Columns]:
        read_cached_shard = functools.lru_cache(maxsize=1)(_read_shard)
        for block in _iter_hashed_blocks(batches, block_words):
            for shard, texts in itertools.product(shards, block):
                if leaks := list(matcher.leaks(texts, read_cached_shard(shard))):
                    documents = texts.documents.take([leak.row for leak in leaks])
                    yield {
                        "document": documents.to_pylist(),
                        **dict(zip(Leak._fields, zip(*leaks))),
                    }

    try:
        return materialize(
            map_batches(
                docs_df.select(document_key(), "text"), search_partition, _LEAK_SCHEMA
            )
        )
    finally:
        for shard in shards:
            shard.destroy()


def _iter_hashed_blocks(
    batches: Batches, block_words: int
) -> Iterator[list[HashedTexts]]:
    """Yield hashed texts in blocks of about `block_words` words, counting an empty text as one word.

    The buffer is reused, so each block is only valid until the next one is requested.
    """
    block, n_words = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            # Copy the keys: a zero-copy slice would keep the whole batch in memory, including the texts.
            texts = HashedTexts(
                pa.concat_arrays([batch["document"][row_slice]]),
                *_word_hashes(batch["text"][row_slice]),
            )
            block.append(texts)
            n_words += len(texts.words) + len(texts.documents)
            if n_words >= block_words:
                yield block
                block.clear()
                n_words = 0
    yield block


def _read_shard(shard: Broadcast) -> Shard:
    """Load a shard from the executor's local file, since `value` would cache every shard in memory.

    Encrypted broadcasts have no file, so they fall back to `value`.
    """
    path = getattr(shard, "_path", None)
    return shard.load_from_path(path) if path else shard.value
