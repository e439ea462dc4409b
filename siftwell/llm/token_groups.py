"""Exact set similarity join using the token-group matrix (Li, Yu and Koudas, 2021).

Sets are grouped by family, with large families split into several groups. Each group stores the union of its members'
tokens, and a query's overlap with that union is an upper bound on its overlap with any member. Queries whose bound is
below the threshold are pruned. For the rest, one matrix product computes the exact overlaps with all members.

Queries are also shuffled as groups. Two groups are compared only if their families share a prefix token, meaning one
of their sets' rarest tokens.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from siftwell.llm.arrays import segment_ids, pack, unpack
from siftwell.llm.components import min_component_labels
from siftwell.llm.offsets import repartition_for_compute
from siftwell.llm.shingles import prefix_filter_length
from siftwell.llm.tasks import Batches, Columns, map_batches, rows_of
from siftwell.operators.joins import join_small_side

# A set uses one extra slot of group capacity per this many tokens, which also bounds the group's size in bytes.
_TOKENS_PER_PLACE = 2048
_COLUMNS_PER_PRODUCT = 2048
_GROUPS_PER_BATCH = 16
# Families that share a token are self-joined in tiles of about this many per side, to spread hot tokens across tasks.
FAMILIES_PER_TILE = 256


@dataclass(frozen=True)
class TokenGroup:
    """A group of sets with their ids (`nodes`), `sizes` and duplicate counts (`copies`).

    Tokens are stored as a sparse matrix in coordinate format: set `members[i]` contains token `union[columns[i]]`.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    union: np.ndarray
    columns: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, sets: Sequence[dict[str, Any]]) -> TokenGroup:
        """Build a group from rows with `node`, `size`, `copies` and `tokens`."""
        tokens = [np.frombuffer(row["tokens"], np.int64) for row in sets]
        union, columns = np.unique(np.concatenate(tokens), return_inverse=True)
        flat_indices = np.sort(
            columns * len(sets) + segment_ids(np.array(list(map(len, tokens))))
        )
        metadata = (
            np.array([row[name] for row in sets]) for name in ("node", "size", "copies")
        )
        return cls(*metadata, union, *np.divmod(flat_indices, len(sets)))

    @classmethod
    def from_bytes(cls, cell: bytes) -> TokenGroup:
        """Deserialize a group produced by `to_bytes`."""
        flat = unpack(cell, np.int64)
        n_sets, n_tokens = flat[:2]
        *fields, deltas = np.split(
            flat[2:], np.cumsum([n_sets, n_sets, n_sets, n_tokens])
        )
        return cls(*fields, *np.divmod(np.cumsum(deltas), n_sets))

    def to_bytes(self) -> bytes:
        """Serialize with delta-encoded matrix indices. Similar sets give deltas of mostly 1, which compress well."""
        deltas = np.diff(self.columns * len(self.nodes) + self.members, prepend=0)
        parts = (
            [len(self.nodes), len(self.union)],
            self.nodes,
            self.sizes,
            self.copies,
            self.union,
            deltas,
        )
        return pack(np.concatenate(parts), np.int64)

    def links(self, group: TokenGroup, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return index pairs of sets from this group and `group` whose Jaccard similarity is at least `percent`."""
        _, query_columns, candidate_columns = np.intersect1d(
            self.union, group.union, assume_unique=True, return_indices=True
        )
        queries = self.qualifying(query_columns, group.sizes.min(), percent)
        if not len(queries):
            return queries, queries
        candidates = group.qualifying(
            candidate_columns, self.sizes[queries].min(), percent
        )

        overlaps = np.zeros((len(queries), len(candidates)), np.int64)
        for left, right in zip(
            self._matrices(queries, query_columns),
            group._matrices(candidates, candidate_columns),
        ):
            overlaps += (left @ right.T).astype(np.int64)
        union_sizes = self.sizes[queries, None] + group.sizes[candidates] - overlaps
        left, right = np.nonzero(100 * overlaps >= percent * union_sizes)
        return queries[left], candidates[right]

    def qualifying(
        self, shared_columns: np.ndarray, min_size: int, percent: int
    ) -> np.ndarray:
        """Return indices of sets that could match a set of size `min_size` or more using only `shared_columns`."""
        is_shared = _places(shared_columns, len(self.union)) >= 0
        max_overlaps = np.bincount(
            self.members[is_shared[self.columns]], minlength=len(self.nodes)
        )
        return np.flatnonzero(
            100 * max_overlaps
            >= percent * (self.sizes + np.maximum(min_size - max_overlaps, 0))
        )

    def _matrices(
        self, members: np.ndarray, shared_columns: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the dense 0/1 matrix for the given members and columns, in chunks of bounded width."""
        rows = _places(members, len(self.nodes))[self.members]
        columns = _places(shared_columns, len(self.union))[self.columns]
        is_selected = (rows >= 0) & (columns >= 0)
        rows = rows[is_selected]
        columns = columns[is_selected]
        for start in range(0, len(shared_columns), _COLUMNS_PER_PRODUCT):
            chunk = np.zeros(
                (len(members), min(_COLUMNS_PER_PRODUCT, len(shared_columns) - start)),
                np.float32,
            )
            entries = slice(
                *np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT])
            )
            chunk[rows[entries], columns[entries] - start] = 1
            yield chunk


def build_groups(
    sets: DataFrame,
    percent: int,
    group_size: int,
    write: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Group distinct sets into rows of `family`, `part`, `n_parts`, the serialized `group` and its `prefix` tokens.

    To bound group size, families with more than `group_size` sets are hash-partitioned into parts of about that size.
    """
    n_slots = F.sum(expr(f"1 + size DIV {_TOKENS_PER_PLACE}"))
    large_families = write(
        sets.groupBy("family")
        .agg(ceil(n_slots / group_size).alias("n_parts"))
        .where("n_parts > 1")
    )
    with_parts = join_small_side(
        sets, large_families, ["family"], spread_by=["node"], how="left"
    ).fillna(1, "n_parts")
    with_parts = with_parts.withColumn("part", pmod(xxhash64("fingerprint"), "n_parts"))

    def get_prefix_tokens(row: dict[str, Any]) -> np.ndarray:
        tokens = np.frombuffer(row["tokens"], np.int64)
        return tokens[: prefix_filter_length(len(tokens), row["size"], percent)]

    def build_group_row(key: tuple, rows: list[dict[str, Any]]) -> tuple:
        return (
            *key,
            TokenGroup.of(rows).to_bytes(),
            np.unique(np.concatenate(list(map(get_prefix_tokens, rows)))),
        )

    def build_group_batches(batches: Batches) -> Iterator[Columns]:
        grouped = itertools.groupby(
            rows_of(batches), lambda row: (row["family"], row["part"], row["n_parts"])
        )
        for batch in itertools.batched(
            (build_group_row(key, list(rows)) for key, rows in grouped),
            _GROUPS_PER_BATCH,
        ):
            yield dict(
                zip(("family", "part", "n_parts", "group", "prefix"), zip(*batch))
            )

    partitioned = with_parts.repartition("family", "part").sortWithinPartitions(
        "family", "part"
    )
    schema = (
        "family bigint, part bigint, n_parts bigint, group binary, prefix array<bigint>"
    )
    return write(map_batches(partitioned, build_group_batches, schema))


def candidate_family_pairs(
    groups: DataFrame, write: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the distinct (`query_family`, `family`) pairs to compare. A multi-part family also pairs with itself."""
    postings = groups.select("family", "part", explode("prefix").alias("token"))
    shared_postings = join_small_side(
        postings,
        write(cross_family_tokens(postings)),
        ["token"],
        spread_by=["family", "part"],
    )
    hashed_tile = "pmod(xxhash64(family), n_tiles)"
    all_tiles = "explode(sequence(0, n_tiles - 1))"
    tiled = (
        shared_postings.drop("part")
        .distinct()
        .selectExpr("family", "token", hashed_tile, all_tiles)
    )
    join_keys = ["token", "row", "column"]
    queries = repartition_for_compute(
        tiled.toDF("query_family", "token", "row", "column"), *join_keys
    )
    pairs = queries.join(
        repartition_for_compute(
            tiled.toDF("family", "token", "column", "row"), *join_keys
        ),
        join_keys,
    )
    self_pairs = groups.where("n_parts > 1").selectExpr(
        "family AS query_family", "family"
    )
    return (
        pairs.where("query_family < family")
        .select(self_pairs.columns)
        .union(self_pairs)
        .distinct()
    )


def cross_family_tokens(postings: DataFrame) -> DataFrame:
    """Return each `token` shared by multiple families, with `n_tiles`, the number of tiles per side of its self-join.

    Tokens that occur in exactly the same groups, such as those from one passage, produce the same family pairs, so
    they are deduplicated to one representative.
    """
    signature = struct(
        *(
            bit_xor(xxhash64(lit(seed), "family", "part")).alias(f"h{seed}")
            for seed in range(2)
        )
    )
    tokens = postings.groupBy("token").agg(
        signature.alias("signature"),
        ceil(F.count("*") / FAMILIES_PER_TILE).alias("n_tiles"),
        (F.min("family") < F.max("family")).alias("bridges"),
    )
    return (
        tokens.where("bridges")
        .groupBy("signature", "n_tiles")
        .agg(F.min("token").alias("token"))
        .drop("signature")
    )


def group_pairs(groups: DataFrame, family_pairs: DataFrame) -> DataFrame:
    """Expand family pairs into group pairs: `query_family`, `query_part`, `family` and `part`.

    Query groups are repartitioned first so that no single task generates all of a family's pairs. The result may
    reference empty parts.
    """
    with_part_counts = family_pairs.join(
        groups.select("family", "n_parts").distinct(), "family"
    )
    queries = with_part_counts.join(
        groups.selectExpr("family AS query_family", "part AS query_part"),
        "query_family",
    )
    partition_keys = ["query_family", "query_part", "family"]
    pairs = repartition_for_compute(queries, *partition_keys).selectExpr(
        *partition_keys, "explode(sequence(0L, n_parts - 1)) AS part"
    )
    return pairs.where("query_family != family OR query_part < part")


def find_links(
    groups: DataFrame, pairs: DataFrame, percent: int, within: str = "true"
) -> DataFrame:
    """Find similar sets inside each group matching the `within` predicate and across the materialized group `pairs`.

    Matches are not emitted individually. Each comparison yields one row per matched `node`, with an edge to an `other`
    node and `n_links`, the number of documents it matched. These edges have the same connected components as the full
    set of matching pairs.
    """

    def compare_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            edges = [
                _compare_groups(row["queries"], row["group"], percent)
                for row in rows_of([batch])
            ]
            yield dict(zip(("node", "other", "n_links"), np.hstack(edges)))

    packed_groups = groups.select("family", "part", "group")
    with_queries = pairs.join(
        packed_groups.toDF("query_family", "query_part", "queries"),
        ["query_family", "query_part"],
    )
    cross_group = with_queries.join(packed_groups, ["family", "part"]).select(
        "queries", "group"
    )
    within_group = packed_groups.where(within).selectExpr(
        "binary(NULL) AS queries", "group"
    )
    return map_batches(
        within_group.union(cross_group),
        compare_batches,
        "node bigint, other bigint, n_links bigint",
    )


def _compare_groups(
    packed_queries: bytes | None, packed_group: bytes, percent: int
) -> np.ndarray:
    group = TokenGroup.from_bytes(packed_group)
    if packed_queries is None:
        nodes, copies = group.nodes, group.copies
        left, right = group.links(group, percent)
        left, right = left[left < right], right[left < right]
    else:
        queries = TokenGroup.from_bytes(packed_queries)
        nodes = np.append(queries.nodes, group.nodes)
        copies = np.append(queries.copies, group.copies)
        left, right = queries.links(group, percent)
        right = right + len(queries.nodes)
    n_links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = nodes[min_component_labels(len(nodes), left, right)]
    return np.stack((nodes, roots, n_links.astype(np.int64)))[:, n_links > 0]


def _places(selected: np.ndarray, count: int) -> np.ndarray:
    """Map each index in `range(count)` to its position in `selected`, or -1 if absent."""
    positions = np.full(count, -1)
    positions[selected] = np.arange(len(selected))
    return positions
