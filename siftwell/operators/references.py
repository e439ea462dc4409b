"""Resolve foreign key references by joining in the referenced rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    array_sort,
    col,
    collect_list,
    expr,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from siftwell.operators.joins import join_to_page, skew_safe_join
from siftwell.sources.scratch import pin
from siftwell.sources.sizes import fits_broadcast


@dataclass(frozen=True)
class Reference:
    """A foreign key reference to resolve.

    Attributes:
        name: The output struct column for the referenced row; null if the foreign key is null or has no match. For an
            array of foreign keys, it is an array of the matched rows in the original order.
        column: The foreign key column, holding an ID or an array of IDs. It may be nested in a previously loaded row,
            as in `author.address_id`.
        table: The referenced table.
        key: The unique key of the referenced table.
    """

    name: str
    column: str
    table: DataFrame
    key: str

    def targets(self) -> DataFrame:
        """Return the referenced table as a `_target` join key and a struct of the full row."""
        return self.table.select(
            col(self.key).alias("_target"), struct("*").alias(self.name)
        )


def load_references(
    rows: DataFrame, id_column: str, references: Sequence[Reference]
) -> DataFrame:
    """Join the referenced rows to a DataFrame of any size, allowing for skewed foreign keys."""
    for reference in references:
        if _is_array_reference(rows, reference):
            rows = _load_array_reference(rows, id_column, reference)
        else:
            keyed_rows = rows.withColumn("_target", col(reference.column))
            rows = skew_safe_join(
                keyed_rows, reference.targets(), ["_target"], [id_column], "left"
            ).drop("_target")
    return rows


def load_page_references(
    page: DataFrame, id_column: str, references: Sequence[Reference]
) -> DataFrame:
    """Join the referenced rows to a single result page. Large referenced tables are scanned but never shuffled."""
    for reference in references:
        if _is_array_reference(page, reference) or fits_broadcast(reference.table):
            page = load_references(page, id_column, [reference])
        else:
            keyed_page = pin(page).withColumn("_target", col(reference.column))
            page = join_to_page(keyed_page, reference.targets(), "_target").drop(
                "_target"
            )
    return page


def _is_array_reference(rows: DataFrame, reference: Reference) -> bool:
    return isinstance(rows.select(reference.column).schema[0].dataType, ArrayType)


def _load_array_reference(
    rows: DataFrame, id_column: str, reference: Reference
) -> DataFrame:
    """Explode the foreign keys, join, and regroup in order. Only an array's first element carries the parent row."""
    exploded = rows.select(
        id_column,
        struct("*").alias("_owner"),
        posexplode_outer(reference.column).alias("_place", "_target"),
    ).withColumn("_owner", expr("IF(_place > 0, NULL, _owner)"))
    joined = skew_safe_join(
        exploded, reference.targets(), ["_target"], [id_column], "left"
    )
    matched_row = when(
        col(reference.name).isNotNull(),
        struct("_place", col(reference.name).alias("row")),
    )
    sorted_matches = array_sort(
        collect_list(matched_row), lambda left, right: left["_place"] - right["_place"]
    )["row"]
    parents = joined.groupBy(id_column).agg(
        any_value("_owner", True).alias("_owner"), sorted_matches.alias(reference.name)
    )
    return parents.select("_owner.*", reference.name)
