"""Saved searches restricted to given sets of document keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, explode, lit, pmod

from siftwell.operators.joins import join_small_side
from siftwell.schema import DOC_KEY
from siftwell.sources.scratch import materialize

_SHARDS = 64


def key_searches(searches: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row, with `search_id`, per search and match whose `doc_key` is in the search's `doc_keys`.

    A search without keys is unrestricted and returns every match. These searches are replicated to every shard of the
    matches to distribute their output evenly.
    """
    search_keys = materialize(
        searches.select("search_id", explode(array_distinct("doc_keys")).alias(DOC_KEY))
    )
    unrestricted = searches.where("coalesce(array_size(doc_keys), 0) = 0").select(
        "search_id"
    )
    replicated = unrestricted.selectExpr(
        "*", f"explode(sequence(0, {_SHARDS - 1})) AS _shard"
    )
    sharded = matches.withColumn("_shard", pmod(F.hash(DOC_KEY), lit(_SHARDS)))
    unrestricted_matches = join_small_side(
        sharded,
        replicated,
        ["_shard"],
        [DOC_KEY],
        sized_like=unrestricted,
        copies=_SHARDS,
    )
    restricted_matches = join_small_side(matches, search_keys, [DOC_KEY], [DOC_KEY])
    return restricted_matches.unionByName(unrestricted_matches.drop("_shard")).select(
        "search_id", *matches.columns
    )
