"""Text scoring with a causal self-attention model trained on the corpus itself.

The model uses a two-level hierarchical softmax (Goodman, 2001). Subwords are clustered by their preceding context; the
network predicts the next subword's class, and corpus counts give its probability within that class. Training runs for
one epoch, using local gradient descent on groups of texts with parameter averaging after each round. A hash of each
document's id and text determines its round, group and position, so the model is independent of partitioning.

A word-level unigram score, computed from exact counts with add-one smoothing, is reported as a baseline.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from siftwell.llm.arrays import (
    bounded_slices,
    segment_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from siftwell.llm.attention import AttentionNetwork, Chunks
from siftwell.llm.blocks import (
    Block,
    corpus_counts,
    make_blocks,
    unpack_counts,
    with_counts,
)
from siftwell.llm.optimizer import Adam
from siftwell.llm.subwords import ENCODED_SCHEMA, EncodedTexts, Subwords
from siftwell.llm.tasks import Batches, Columns, map_batches, rows_of, sum_over_tasks
from siftwell.sources.scratch import materialize, workspace

SMALL_NETWORK = AttentionNetwork(n_inputs=2048, width=8, n_outputs=32)

# Texts are hashed into 16 splits. Each round trains on a range of splits with its own learning rate. The first round
# is short so that the replicas reach a common solution before training independently for longer.
_N_TRAINING_SPLITS = 16
_TRAINING_SCHEDULE = (
    (range(0, 1), 0.03),
    (range(1, 5), 0.01),
    (range(5, _N_TRAINING_SPLITS), 0.004),
)

_BLOCK_BYTES = 2**23
_BLOCK_SCHEMA = f"""doc_ids array<bigint>, hashes binary, held_out array<boolean>, train_words bigint, n_keys bigint,
    {ENCODED_SCHEMA}"""
_SCORE_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double, n_subwords bigint"""

# Bounds on tokens per group across all rounds. Groups are only small if the corpus needs `_FEW_GROUPS` or fewer.
_MIN_GROUP_TOKENS = 2**16
_MAX_GROUP_TOKENS = 2**21
_FEW_GROUPS = 32

_WORDS_PER_BATCH = 2**17
_SUBWORDS_PER_BATCH = 2**18
_CHUNKS_PER_SEGMENT = 16
_SEGMENTS_PER_STEP = 64
# Minimum optimizer steps for a group's first (and possibly only) batch in a round, and for each later batch.
_FIRST_STEPS, _MIN_STEPS = 256, 24
_N_CONTEXTS = 61
_SMOOTHING = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Maps each subword id to its network input, class and within-class log probability."""

    network: AttentionNetwork
    parameters: np.ndarray
    input_of: np.ndarray
    class_of: np.ndarray
    log_share: np.ndarray

    @property
    def end(self) -> int:
        """The end-of-sequence (EOS) token id, also used as the start-of-sequence token."""
        return len(self.class_of) - 1

    def chunks(self, ids: np.ndarray, lengths: np.ndarray) -> Chunks:
        """Build network inputs and targets from EOS-terminated sequences."""
        return Chunks.of(self.input_of[np.roll(ids, 1)], self.class_of[ids], lengths)

    def score(self, texts: EncodedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log10 probability and subword count, including EOS."""
        scores = np.zeros(len(texts.lengths))
        n_subwords = np.zeros(len(texts.lengths), np.int64)
        for indices in _batch_text_indices(texts, np.arange(len(scores))):
            ids, n_subwords[indices] = texts.sequences(indices, self.end)
            chunks = self.chunks(ids, n_subwords[indices])
            class_log_probs = self.network.log_probabilities(self.parameters, chunks)
            scores[indices] = np.add.reduceat(
                class_log_probs, np.flatnonzero(chunks.opens)
            )
            scores[indices] += np.add.reduceat(
                self.log_share[ids], segment_offsets(n_subwords[indices])[:-1]
            )
        return scores / np.log(10), n_subwords


def score_corpus(
    docs: DataFrame,
    vocabulary_path: str,
    network: AttentionNetwork = SMALL_NETWORK,
    seed: int = 0,
) -> tuple[DataFrame, LanguageModel]:
    """Train on the non-held-out (`doc_id`, `text`, `held_out`) rows. Return scores for all rows, and the model.

    - `score` is the model's log10 probability of the text's `n_subwords` subwords, including EOS.
    - `n_tokens` counts words plus EOS. `n_known` of them occur in the training set, of size `train_tokens` (N).
    - `base_score` sums log10((c + 1) / (N + V + 1)) over tokens, for training vocabulary size V and token count c.

    A-Z are lowercased. A null text is treated as empty and scored on EOS alone; a null `held_out` is treated as false.
    Rows are not deduplicated. With no training data, the model keeps its initial parameters. Extra columns are
    ignored, empty input returns no rows, and each text must fit in a single task's memory.
    """
    tokenizer = Subwords.load(vocabulary_path)
    with workspace(docs.sparkSession) as write:
        blocks = write(_encode(docs, tokenizer))
        sum_exprs = (
            "sum(size(array_remove(held_out, true)))",
            "sum(train_words)",
            "sum(n_keys)",
        )
        n_eos, n_words, n_keys = (
            total or 0 for total in blocks.selectExpr(*sum_exprs).first()
        )
        counts = write(corpus_counts(blocks, _training_counts, n_keys, np.uint64))
        n_distinct = (counts.groupBy().sum("n_distinct").first()[0] or 0) + (n_eos > 0)

        model = _init_model(_context_counts(blocks, tokenizer.end), network, seed)
        for splits, learning_rate in _TRAINING_SCHEDULE:
            model = _train_round(
                model, blocks, n_eos + n_words, splits, learning_rate, seed
            )

        def score(batches: Batches) -> Iterator[Columns]:
            for block in rows_of(batches):
                texts = EncodedTexts.from_block(block)
                yield {
                    "doc_id": block["doc_ids"],
                    "held_out": block["held_out"],
                    **_unigram_scores(
                        texts,
                        unpack_counts(block["counts"]),
                        n_eos,
                        n_eos + n_words,
                        n_distinct,
                    ),
                    **dict(zip(("score", "n_subwords"), model.score(texts))),
                }

        return (
            materialize(map_batches(with_counts(blocks, counts), score, _SCORE_SCHEMA)),
            model,
        )


def _encode(docs: DataFrame, tokenizer: Subwords) -> DataFrame:
    def encode(batch: pa.RecordBatch) -> Block:
        texts = EncodedTexts.of(batch["text"], tokenizer)
        held_out = batch["held_out"].to_pylist()
        size_fields = {
            "train_words": texts.lengths[~np.array(held_out)].sum(),
            "n_keys": len(texts.keys),
        }
        id_fields = {
            "doc_ids": batch["doc_id"].to_pylist(),
            "hashes": batch["hash"].to_numpy().tobytes(),
        }
        return {**id_fields, "held_out": held_out, **size_fields, **texts.to_block()}

    hashed_docs = docs.selectExpr(
        "doc_id",
        "text",
        "xxhash64(doc_id, text) AS hash",
        "held_out <=> true AS held_out",
    )
    return make_blocks(hashed_docs, encode, _BLOCK_SCHEMA, _BLOCK_BYTES)


def _training_counts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    texts = EncodedTexts.from_block(block)
    train_words = texts.words[~np.repeat(block["held_out"], texts.lengths)]
    return texts.keys, np.bincount(train_words, minlength=len(texts.keys))


def _unigram_scores(
    texts: EncodedTexts, counts: np.ndarray, n_eos: int, n_tokens: int, n_distinct: int
) -> Columns:
    log_norm = np.log10(n_tokens + n_distinct + 1)
    log_prob_sums = np.bincount(
        segment_ids(texts.lengths),
        (np.log10(counts + 1) - log_norm)[texts.words],
        len(texts.lengths),
    )
    return {
        "n_tokens": texts.lengths + 1,
        "n_known": segment_sums(
            (counts > 0)[texts.words], segment_offsets(texts.lengths)
        )
        + (n_eos > 0),
        "train_tokens": np.full(len(texts.lengths), n_tokens),
        "base_score": log_prob_sums + np.log10(n_eos + 1) - log_norm,
    }


def _batch_text_indices(
    texts: EncodedTexts, indices: np.ndarray
) -> Iterator[np.ndarray]:
    return (
        indices[batch_slice]
        for batch_slice in bounded_slices(texts.lengths[indices], _WORDS_PER_BATCH)
    )


def _training_sequences(
    batches: Batches, splits: range, eos_id: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the hashes, subword ids and lengths of the training texts in the given splits."""
    for block in rows_of(batches):
        texts, hashes = EncodedTexts.from_block(block), np.frombuffer(
            block["hashes"], np.int64
        )
        train_indices = np.flatnonzero(
            ~np.array(block["held_out"]) & np.isin(hashes % _N_TRAINING_SPLITS, splits)
        )
        yield from (
            (hashes[indices], *texts.sequences(indices, eos_id))
            for indices in _batch_text_indices(texts, train_indices)
        )


def _context_counts(blocks: DataFrame, eos_id: int) -> np.ndarray:
    """Count (subword, hashed previous subword) pairs across all training texts."""
    shape = (eos_id + 1, _N_CONTEXTS)

    def count(batches: Batches) -> np.ndarray:
        counts = np.zeros(shape)
        for _, ids, _ in _training_sequences(
            batches, range(_N_TRAINING_SPLITS), eos_id
        ):
            np.add.at(
                counts.ravel(), ids * _N_CONTEXTS + np.roll(ids, 1) % _N_CONTEXTS, 1.0
            )
        return counts

    return sum_over_tasks(blocks, count, shape)


def _init_model(
    context_counts: np.ndarray, network: AttentionNetwork, seed: int
) -> LanguageModel:
    """Initialize the model. The most frequent subwords get dedicated input ids; the rest share one per class."""
    counts = context_counts.sum(axis=1)
    n_classes = network.n_outputs
    class_ids = np.zeros(len(counts), np.int16)
    if counts.any():
        class_ids[counts > 0] = _cluster_subwords(context_counts[counts > 0], n_classes)
    smoothed = counts + _SMOOTHING
    in_class_log_probs = np.log(smoothed / np.bincount(class_ids, smoothed)[class_ids])

    frequent_ids = np.argsort(-counts, kind="stable")[
        : min(network.n_inputs - n_classes, np.count_nonzero(counts))
    ]
    input_ids = class_ids.copy()
    input_ids[frequent_ids] = n_classes + np.arange(len(frequent_ids))
    return LanguageModel(
        network,
        network.initial_parameters(seed),
        input_ids,
        class_ids,
        in_class_log_probs,
    )


def _cluster_subwords(
    context_counts: np.ndarray, n_classes: int, n_iterations: int = 25
) -> np.ndarray:
    """Run k-means, assigning each subword to the class that maximizes the likelihood of its context counts."""
    centroids = context_counts[
        np.argsort(-context_counts.sum(axis=1), kind="stable")[:n_classes]
    ]
    for _ in range(n_iterations):
        smoothed = centroids + 1
        class_ids = (
            context_counts @ np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).T
        ).argmax(axis=1)
        centroids = (class_ids == np.arange(len(centroids))[:, None]) @ context_counts
    return class_ids


def _train_round(
    model: LanguageModel,
    blocks: DataFrame,
    n_tokens: int,
    splits: range,
    learning_rate: float,
    seed: int,
) -> LanguageModel:
    """Train one replica per group on the given splits, then average their parameters weighted by subword count."""
    n_groups = max(
        n_tokens // _MAX_GROUP_TOKENS,
        min(n_tokens // _MIN_GROUP_TOKENS, _FEW_GROUPS),
        1,
    )
    id_dtype = np.min_scalar_type(model.end)
    eos_id = model.end

    def assign_groups(batches: Batches) -> Iterator[Columns]:
        for hashes, ids, lengths in _training_sequences(batches, splits, eos_id):
            packed_ids = [
                sequence.tobytes()
                for sequence in np.split(ids.astype(id_dtype), np.cumsum(lengths)[:-1])
            ]
            yield {
                "group": hashes // _N_TRAINING_SPLITS % n_groups,
                "hash": hashes,
                "ids": packed_ids,
            }

    def train(batches: Batches) -> np.ndarray:
        total = np.zeros(len(model.parameters) + 1)
        for _, rows in itertools.groupby(rows_of(batches), lambda row: row["group"]):
            parameters, n_seen = _train_replica(
                model,
                (np.frombuffer(row["ids"], id_dtype) for row in rows),
                learning_rate,
                seed,
            )
            # Round to integers so the sum is deterministic regardless of aggregation order.
            total += np.rint(
                np.append(parameters.astype(np.float64), 1)
                * (n_seen * 2.0**36 / n_tokens)
            )
        return total

    partitioned = map_batches(
        blocks, assign_groups, "group bigint, hash bigint, ids binary"
    ).repartition(n_groups, "group")
    total = sum_over_tasks(
        partitioned.sortWithinPartitions("group", "hash"),
        train,
        (len(model.parameters) + 1,),
        n_groups,
    )
    return (
        replace(model, parameters=(total[:-1] / total[-1]).astype(np.float32))
        if total[-1]
        else model
    )


def _train_replica(
    model: LanguageModel,
    sequences: Iterable[np.ndarray],
    learning_rate: float,
    seed: int,
) -> tuple[np.ndarray, int]:
    """Train for one pass over EOS-terminated sequences and return the updated parameters and subword count."""
    parameters = model.parameters.copy()
    n_seen = 0
    rng = np.random.default_rng(seed)
    optimizer = Adam(parameters, learning_rate)
    for batch in _batch_sequences(sequences):
        ids = np.concatenate(batch)
        lengths = np.array(list(map(len, batch)))
        for minibatch in _shuffled_batches(
            model.chunks(ids, lengths), _MIN_STEPS if n_seen else _FIRST_STEPS, rng
        ):
            optimizer.step(model.network.gradient(parameters, minibatch))
        n_seen += len(ids)
    return parameters, n_seen


def _batch_sequences(sequences: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    batch, n_subwords = [], 0
    for sequence in sequences:
        if batch and n_subwords + len(sequence) > _SUBWORDS_PER_BATCH:
            yield batch
            batch, n_subwords = [], 0
        batch.append(sequence)
        n_subwords += len(sequence)
    if batch:
        yield batch


def _shuffled_batches(
    chunks: Chunks, min_steps: int, rng: np.random.Generator
) -> Iterator[Chunks]:
    """Yield minibatches covering each chunk once. Segments are shuffled so that each step draws on many texts."""
    starts = rng.permutation(np.arange(0, len(chunks.opens), _CHUNKS_PER_SEGMENT))
    n_steps = min(len(starts), max(min_steps, len(starts) // _SEGMENTS_PER_STEP))
    for batch_starts in np.array_split(starts, n_steps):
        yield chunks.take(
            concat_ranges(
                batch_starts,
                np.minimum(_CHUNKS_PER_SEGMENT, len(chunks.opens) - batch_starts),
            )
        )
