"""Pagination and sort keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column

from siftwell.errors import InvalidSearchError

MAX_PAGE_SIZE = 10_000


@dataclass(frozen=True)
class Page:
    """A page of `size` rows with a 1-based `number`. Page size is capped, but pagination depth is not."""

    number: int
    size: int

    def __post_init__(self) -> None:
        if self.number is None or self.size is None:
            raise InvalidSearchError("a page needs a number and a size")
        if self.number < 1 or not 0 <= self.size <= MAX_PAGE_SIZE:
            raise InvalidSearchError(
                f"pages count from 1 and hold at most {MAX_PAGE_SIZE} rows, unlike {self}"
            )

    @property
    def offset(self) -> int:
        """The number of rows before the page."""
        return (self.number - 1) * self.size

    @property
    def end(self) -> int:
        """The 1-based position of the page's last row."""
        return self.number * self.size


@dataclass(frozen=True)
class SortKey:
    """A sort field and direction. Nulls sort first in ascending order and last in descending order."""

    name: str
    descending: bool = False

    def direct(self, column: Column) -> Column:
        """Return a sort expression for the column using this key's direction."""
        return column.desc() if self.descending else column.asc()


def descending(name: str) -> SortKey:
    """Return a descending sort key for the field."""
    return SortKey(name, True)
