"""Evaluate searches that match all but some documents, such as negations, using only the excluded documents.

The match count is the total document count minus the exclusions. With e exclusions, the first d matches are always
among the first d + e documents, so only those are enumerated and the rest are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from siftwell.operators.joins import join_small_side
from siftwell.operators.ranking import with_row_numbers
from siftwell.sources.scratch import materialize


def paginate_complement(
    exclusions: DataFrame, pages: DataFrame, key: str, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """For each search in `pages` (`key`, `_skip`, `_end`), find the `ids` not in the materialized `exclusions`.

    Returns the candidate (`key`, ID) pairs for pages ordered by ID, and `_size` rows that sum to each search's
    remaining match count.
    """
    (id_column,), ranked_ids = ids.columns, with_row_numbers(ids, ids.columns)
    total = ranked_ids.count()
    depths = pages.groupBy(key).agg(expr(f"max(IF(_skip < {total}, _end, 0)) AS depth"))
    exclusion_counts = depths.join(exclusions.groupBy(key).count(), key, "left").fillna(
        0, "count"
    )
    limits = materialize(
        exclusion_counts.selectExpr(
            key, f"{total} - count AS _size", "depth + count AS reach"
        )
    )

    # Join on the row number's bit length, so a document never pairs with a search whose limit is under half that row number.
    keyed_limits = limits.selectExpr(
        key, "reach", "explode(sequence(1, length(bin(reach)))) AS digits"
    )
    keyed_ids = ranked_ids.selectExpr("*", "length(bin(pos)) AS digits")
    leading_ids = join_small_side(
        keyed_ids, keyed_limits, ["digits"], [id_column], sized_like=limits, copies=64
    ).where("pos <= reach")
    candidates = materialize(
        leading_ids.select(key, id_column).join(
            exclusions, [key, id_column], "left_anti"
        )
    )
    return candidates, limits.select(key, "_size").union(
        candidates.groupBy(key).agg(-count("*"))
    )
