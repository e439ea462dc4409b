"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from siftwell.jobs import (
    building,
    filtering,
    references,
    relevance,
    reports,
    saved,
    searching,
    store,
    text_search,
    upkeep,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        building,
        store,
        upkeep,
        searching,
        filtering,
        text_search,
        relevance,
        reports,
        references,
        saved,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
