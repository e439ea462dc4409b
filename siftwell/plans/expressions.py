"""String expressions: Spark SQL extended with a few common search syntax shorthands."""

from __future__ import annotations

import re

_SHORTHAND_PATTERN = re.compile(
    r"""
      '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*`
    | \bexists\(\s*@(?P<tested>\w+)\s*\)
    | @(?P<field>\w+)
    | && | \|\|
    """,
    re.VERBOSE,
)
_OPERATORS = {"&&": " AND ", "||": " OR "}


def to_sql(expression: str) -> str:
    """Expand shorthands to Spark SQL, leaving quoted text unchanged.

    `@name` references a field, `exists(@name)` is 1 if it is not null and 0 otherwise, `&&` is AND and `||` is OR.
    """

    def expand(match: re.Match[str]) -> str:
        if match["tested"]:
            return f"CAST(`{match['tested']}` IS NOT NULL AS INT)"
        if match["field"]:
            return f"`{match['field']}`"
        return _OPERATORS.get(match[0], match[0])

    return _SHORTHAND_PATTERN.sub(expand, expression)


def field_name(name: str) -> str:
    """Strip the optional `@` prefix from a field name."""
    return name.removeprefix("@")
