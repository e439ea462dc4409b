"""Union of DataFrames that share a schema."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_with_labels(results: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union the results by column name, prepending a `label_column` that holds each result's key."""
    labelled = [
        result.select(lit(label).alias(label_column), "*")
        for label, result in results.items()
    ]
    return functools.reduce(lambda left, right: left.unionByName(right), labelled)
