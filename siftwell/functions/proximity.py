"""Proximity matching for query terms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    coalesce,
    concat,
    expr,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


@dataclass(frozen=True)
class Proximity:
    """A constraint allowing at most `slop` intervening tokens (unlimited if None), optionally requiring query order."""

    slop: int | None = None
    in_order: bool = False

    def allows(self, gap: Column) -> Column:
        """Check whether a `smallest_gap` result is within the allowed slop; never null."""
        return (
            gap.isNotNull()
            if self.slop is None
            else coalesce(gap <= self.slop, lit(False))
        )


def smallest_gap(positions: Sequence[Column], in_order: bool) -> Column:
    """Return the minimum number of intervening tokens in a span covering all terms, or null if there is no such span.

    `positions` holds one array per term. Occurrences are scanned in a single left-to-right pass that tracks one
    position per term, so the cost scales with the number of occurrences rather than their combinations.
    """
    num_terms = len(positions)

    def get_occurrences(term_index: int) -> Column:
        # Break position ties by sorting later terms first, so a repeated term cannot follow its own occurrence.
        return transform(
            positions[term_index],
            lambda pos: struct(pos.alias("at"), lit(-term_index).alias("rank")),
        )

    def update_state(state: Column, hit: Column) -> Column:
        pos, rank = hit["at"], hit["rank"]
        prev_starts = [state["starts"][i] for i in range(num_terms)]
        # Ordered: entry i is the latest start of a partial match through term i. Unordered: term i's last position.
        candidate_starts = [pos, *prev_starts[:-1]] if in_order else [pos] * num_terms
        starts = array(
            *(
                when(rank == -i, candidate_starts[i]).otherwise(prev_starts[i])
                for i in range(num_terms)
            )
        )
        start = starts[num_terms - 1] if in_order else array_min(starts)
        gap = least(state["gap"], when(start > 0, pos - start - (num_terms - 1)))
        return struct(starts.alias("starts"), gap.alias("gap"))

    hits = sort_array(concat(*(get_occurrences(i) for i in range(num_terms))))
    initial_state = expr(
        f"named_struct('starts', array_repeat(0, {num_terms}), 'gap', CAST(NULL AS INT))"
    )
    return aggregate(hits, initial_state, update_state)["gap"]
