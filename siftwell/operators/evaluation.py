"""Optimizer barriers that make Spark evaluate an expensive expression only once per row.

Predicate pushdown moves a filter below a projection by inlining the projected expression at every reference. For JSON
parsing or lower-casing long text, this multiplies the dominant cost of a job. The optimizer never inlines across a
generator, and a single-element generator adds negligible overhead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that downstream filters and lambdas can use them without re-evaluation."""
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return (
        rows.withColumn("_once", values)
        .drop(*columns)
        .select("*", inline(array("_once")))
        .drop("_once")
    )


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Apply an expensive filter after all cheaper ones, without pushing it down into a projection or join."""
    return evaluate_once(rows, _holds=condition).where("_holds").drop("_holds")
