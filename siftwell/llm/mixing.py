"""Mix sources to target weights in blocks of a fixed number of words, using only DataFrame functions.

1. The documents of each source are concatenated and split into blocks.
2. Each output shard samples a slot count for every source. The counts are multinomial, conditioned on the per-source
   totals, so shards vary like random samples while the overall mixture meets its target word counts exactly.
3. A source's n-th slot, counted across all shards, is assigned the n-th block of a pseudorandom permutation. Each
   epoch uses a new permutation and samples blocks without replacement.
4. Slots and blocks are joined on source and block number, so a large source does not skew the join key.

Only counts are shuffled until the texts are requested. Given the same rows and seed, the mixture is deterministic
regardless of partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from siftwell.llm.documents import SPACE, WORD, document_key
from siftwell.llm.offsets import assign_shuffled_offsets, repartition_for_compute
from siftwell.operators.joins import join_small_side
from siftwell.sources.scratch import materialize

_PERMUTATION_ROUNDS = 48
_TICKETS_PER_ROW = 4096


@dataclass(frozen=True)
class Mixture:
    """A sampled data mixture, created by `mix_sources`.

    `stream` identifies a source's concatenated words. It wraps the source in a struct to make joins null-safe.
    `placed` holds each document's `size` and `start` offset in its stream, `sources` holds each stream's `source_size`
    and `target`, and `slots` holds the `block`, `length` and `epoch` for each `shard` and `slot`.
    """

    docs: DataFrame
    placed: DataFrame
    sources: DataFrame
    slots: DataFrame
    block_words: int

    def spans(self) -> DataFrame:
        """Return one row per document span in a slot, with its zero-based `first_word` and its length `n_words`."""
        block_words = self.block_words
        block_ids = expr(
            f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words}))"
        )
        spans = (
            self.placed.where("size > 0")
            .withColumn("block", block_ids)
            .join(self.slots, ["stream", "block"])
        )
        span_start = expr(f"greatest(block * {block_words} - start, 0)")
        span_end = expr(f"least(block * {block_words} + length - start, size)")
        return spans.withColumns(
            {"first_word": span_start, "n_words": span_end - span_start}
        ).where("n_words > 0")

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size` and words `taken`, with its `source`, `source_size` and `target`."""
        doc_keys = ["stream", "start", "size"]
        sampled_counts = (
            self.spans().groupBy(*doc_keys).agg(F.sum("n_words").alias("taken"))
        )
        with_source = join_small_side(
            self.placed, self.sources, ["stream"], spread_by=["document"]
        )
        return with_source.join(sampled_counts, doc_keys, "left").selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "stream.source",
        )

    def blocks(self) -> DataFrame:
        """Return the mixture as blocks, with columns `shard`, `slot`, `source`, `epoch` and `words`.

        Only a source's last block and the block that completes its target can be partial.
        """
        span = struct("shard", "slot", "epoch", "first_word", "n_words")
        texts = self._with_rows(self.spans(), span).withColumn(
            "words", _find_all("row.text", WORD)
        )
        slice_expr = "struct(p.shard, p.slot, p.epoch, slice(words, p.first_word + 1, p.n_words) AS part)"
        return (
            texts.selectExpr(
                "stream.source",
                "start",
                f"inline(transform(pieces, p -> {slice_expr}))",
            )
            .groupBy("shard", "slot", "source", "epoch")
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(start, part))).part) AS words"
                )
            )
        )

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per contiguous sampled range of a document per epoch.

        A fully sampled document keeps its text. Otherwise `text` is the sampled range, with its whitespace preserved.
        """
        group_keys = ["document", "stream", "start", "size", "epoch"]
        skipped = col("first_word") - _exclusive_cumsum(
            "n_words", Window.partitionBy(*group_keys).orderBy("first_word")
        )
        ranges = (
            self.spans().withColumn("skipped", skipped).groupBy(*group_keys, "skipped")
        )
        ranges = ranges.agg(
            F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words")
        )

        is_partial = expr("exists(pieces, p -> p.n_words < size)")
        texts = self._with_rows(ranges, struct("first_word", "n_words"))
        texts = texts.withColumn(
            "words", when(is_partial, _find_all("row.text", f"{WORD}{SPACE}*"))
        )
        excerpt_expr = "if(p.n_words = size, row.text, array_join(slice(words, p.first_word + 1, p.n_words), ''))"
        excerpts = texts.selectExpr(
            "row", f"explode(transform(pieces, p -> {excerpt_expr})) AS excerpt"
        )
        return excerpts.select(
            col("row").withField("text", col("excerpt")).alias("row")
        ).select("row.*")

    def _with_rows(self, spans: DataFrame, span: Column) -> DataFrame:
        """Collect each document's spans as `pieces` and join its input `row`, so text is shuffled and split once."""
        spans_by_doc = spans.groupBy("document", "stream", "start", "size").agg(
            collect_list(span).alias("pieces")
        )
        doc_rows = self.docs.select(
            document_key(), _stream_key(), struct("*").alias("row")
        )
        return spans_by_doc.join(
            doc_rows.dropDuplicates(["document", "stream"]), ["document", "stream"]
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    slots_per_shard: int = 16_384,
    seed: int = 0,
) -> Mixture:
    """Sample a mixture from `docs` (`doc_id`, `source`, `text`) according to `weights` (`source`, `weight`).

    The word budget is `share` times the total word count, allocated by weight. Each source is capped at `max_epochs`
    times its size, and any excess is redistributed to sources with remaining capacity. Null is a valid source, and a
    source without a positive weight is not sampled. A null text has no words. Duplicate rows are separate documents.
    """
    if min(max_epochs, block_words, slots_per_shard) < 1 or share < 0:
        raise ValueError(
            "max_epochs, block_words and slots_per_shard must be positive, and share not negative"
        )
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("bigint")
    doc_sizes = materialize(
        docs.select(document_key(), _stream_key(), word_count.alias("size"))
    )
    offsets = assign_shuffled_offsets(
        doc_sizes, col("size"), ["document"], col("stream"), seed
    ).select("row.*", "start")
    sources = _allocate_source_targets(doc_sizes, weights, share, max_epochs)
    counts = _shard_counts(_compute_quotas(sources, block_words), slots_per_shard, seed)
    return Mixture(
        docs,
        materialize(offsets),
        sources,
        materialize(_assign_slots(counts, block_words, seed)),
        block_words,
    )


def permute(index: Column, size: Column, *key: Column) -> Column:
    """Map `index` to its position in a keyed pseudorandom permutation of [0, `size`).

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size without retries.
    """
    key_hash = xxhash64(*key)

    def swap_or_not(value: Column, round_key: Column) -> Column:
        partner = pmod(pmod(round_key, size) - value, size)
        return when(
            xxhash64(round_key, greatest(value, partner)) < 0, partner
        ).otherwise(value)

    round_keys = transform(
        sequence(lit(1), lit(_PERMUTATION_ROUNDS)), lambda i: xxhash64(key_hash, i)
    )
    return aggregate(round_keys, index.cast("bigint"), swap_or_not)


def _allocate_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate target word counts by water-filling: proportional to weight, up to each source's cap."""
    source_sizes = doc_sizes.groupBy("stream").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.where("weight > 0")
        .groupBy(_stream_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        source_sizes.join(source_weights, "stream", "left").withColumn(
            "cap", col("source_size") * max_epochs
        )
    )
    target = least("cap", _water_level(sources, share) * col("weight"))
    return sources.select(
        "stream",
        "source_size",
        when(isnull("weight"), 0.0).otherwise(target).alias("target"),
    )


def _water_level(sources: DataFrame, share: float) -> float:
    """Return the words allocated per unit of weight, or infinity if every source reaches its cap.

    The excess from capped sources is redistributed until no further source reaches its cap. Each iteration is a single
    aggregation over the sources, so this scales to as many sources as there are documents.
    """
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("cap") <= level * col("weight")
        sums = (
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap"))),
            F.sum(when(~is_capped, col("weight"))),
        )
        n_capped, total_words, capped_words, remaining_weight = sources.select(
            count_if(is_capped), *sums
        ).first()
        if remaining_weight is None:
            return math.inf
        if n_capped <= prev_n_capped:
            return level
        level = (share * total_words - (capped_words or 0)) / remaining_weight
        prev_n_capped = n_capped


def _compute_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Round each source's target to whole words (`quota`) and compute the number of slots it needs (`tickets`)."""
    quotas = sources.selectExpr(
        "stream", "source_size", "bigint(round(target)) AS quota"
    ).where("quota > 0")
    n_blocks = f"(source_size + {block_words - 1}) DIV {block_words}"
    n_slots = f"quota DIV source_size * ({n_blocks}) + (quota % source_size + {block_words - 1}) DIV {block_words}"
    return quotas.selectExpr("*", f"{n_blocks} AS n_blocks", f"{n_slots} AS tickets")


def _shard_counts(quotas: DataFrame, slots_per_shard: int, seed: int) -> DataFrame:
    """Return the slot `count` per source and `shard`, filling shards by sampling all slots without replacement."""
    total_slots = quotas.groupBy().sum("tickets").first()[0] or 0
    offsets = assign_shuffled_offsets(
        quotas, col("tickets"), ["stream"], group=lit(0), seed=seed
    ).toDF("source", "first")
    # Explode in two stages so that a large source's slots are generated across many tasks.
    chunks = offsets.withColumn(
        "bundle", expr(f"explode(sequence(0, source.tickets - 1, {_TICKETS_PER_ROW}))")
    )
    slots = repartition_for_compute(chunks, "first", "bundle").withColumn(
        "ticket",
        expr(
            f"explode(sequence(bundle, least(bundle + {_TICKETS_PER_ROW}, source.tickets) - 1))"
        ),
    )
    permuted = slots.withColumn(
        "turn", permute(expr("first + ticket"), lit(total_slots), lit(seed), lit("urn"))
    )
    counts = permuted.groupBy(
        "source", expr(f"turn DIV {slots_per_shard} AS shard")
    ).count()
    return counts.select("source.*", "shard", "count")


def _assign_slots(counts: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Explode the counts into slots and assign a block to each. A partial final block comes last in every epoch."""
    shard_window = Window.partitionBy("shard")
    ranges = counts.select(
        "*",
        _exclusive_cumsum("count", Window.partitionBy("stream").orderBy("shard")).alias(
            "first_draw"
        ),
        _exclusive_cumsum("count", shard_window.orderBy("stream")).alias("first_slot"),
        F.sum("count").over(shard_window).alias("n_slots"),
    )
    draws = repartition_for_compute(ranges, "stream", "shard").withColumn(
        "step", expr("explode(sequence(0, count - 1))")
    )
    draws = draws.selectExpr(
        "*",
        "first_draw + step AS draw",
        "draw DIV n_blocks AS epoch",
        "draw % n_blocks AS place",
    )

    position = col("place")
    n_full_blocks = expr(f"source_size DIV {block_words}")
    permuted_block = permute(
        position, n_full_blocks, lit(seed), col("stream"), col("epoch")
    )
    return draws.select(
        "shard",
        permute(
            expr("first_slot + step"), col("n_slots"), lit(seed), col("shard")
        ).alias("slot"),
        "stream",
        "epoch",
        when(position < n_full_blocks, permuted_block)
        .otherwise(position)
        .alias("block"),
        expr(
            f"least({block_words}, least(source_size, quota - epoch * source_size) - place * {block_words}) AS length"
        ),
    )


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)


def _find_all(text_col: str, pattern: str) -> Column:
    return regexp_extract_all(text_col, lit(pattern), 0)


def _stream_key() -> Column:
    return struct("source").alias("stream")
