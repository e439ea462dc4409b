"""Facet counts: the most frequent values of several fields among the matches of a search."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, desc, explode, expr, inline, lit
from pyspark.sql.types import ArrayType

from siftwell.functions.cleaning import distinct_tags
from siftwell.operators.ranking import top_per_group
from siftwell.sources.scratch import pin


def facet_counts(
    matches: DataFrame, facets: Mapping[str, Column], top: int
) -> DataFrame:
    """Compute each facet's `top` values in one scan. Returns `facet`, `pos`, `facet_value`, `documents` and `total`.

    Null counts as a separate value. A document with an array of tags is counted once per distinct tag.
    """
    values = matches.select(*(value.alias(name) for name, value in facets.items()))
    value_arrays = [
        (
            distinct_tags(column.name)
            if isinstance(column.dataType, ArrayType)
            else F.array(column.name)
        )
        for column in values.schema
    ]
    # Add a sentinel facet with a null name and a constant value to get the total match count.
    names = lit([*facets, None])
    stacked = F.array(
        *(array.cast("array<string>") for array in value_arrays), F.array(lit(""))
    )
    counts = (
        values.select(inline(arrays_zip(names, stacked)).alias("facet", "_values"))
        .select("facet", explode("_values").alias("facet_value"))
        .groupBy("facet", "facet_value")
        .agg(expr("count(*) AS documents"))
    )
    ranked = pin(
        top_per_group(counts, ["facet"], [desc("documents"), "facet_value"], top)
    )
    total = ranked.where("facet IS NULL").select(F.max("documents")).scalar()
    return ranked.where("facet IS NOT NULL").select(
        "facet", "pos", "facet_value", "documents", total.alias("total")
    )
