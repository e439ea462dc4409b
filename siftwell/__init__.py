"""Document search and aggregation on Spark DataFrames."""

from siftwell.errors import (
    InvalidIndexError,
    InvalidSearchError,
    RejectedRowsError,
    StalledRebuildError,
    UnknownIndexError,
)
from siftwell.operators.collection import Collection
from siftwell.operators.references import Reference
from siftwell.plans import reducers
from siftwell.plans.aggregation import Aggregation
from siftwell.plans.paging import Page, descending
from siftwell.plans.query import Query
from siftwell.plans.text_filters import Text
from siftwell.plans.value_filters import (
    Date,
    DateTime,
    Flag,
    Float,
    Geo,
    Int,
    References,
    Tag,
)
from siftwell.schema import Field, FieldType, Index

__all__ = [
    "Aggregation",
    "Collection",
    "Date",
    "DateTime",
    "Field",
    "FieldType",
    "Flag",
    "Float",
    "Geo",
    "Index",
    "Int",
    "InvalidIndexError",
    "InvalidSearchError",
    "Page",
    "Query",
    "Reference",
    "References",
    "RejectedRowsError",
    "StalledRebuildError",
    "Tag",
    "Text",
    "UnknownIndexError",
    "descending",
    "reducers",
]
