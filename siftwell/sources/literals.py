"""Small DataFrames built from Python values and embedded in the query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit


def create_literal_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from dicts, treating missing keys as null.

    Unlike `createDataFrame`, this does not start Python workers.
    """
    return spark.tvf.inline(
        from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    )
