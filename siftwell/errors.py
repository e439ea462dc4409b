"""Custom exceptions raised by the library."""


class InvalidSearchError(ValueError):
    """A search cannot be run as specified."""


class InvalidIndexError(ValueError):
    """An index definition is inconsistent."""


class UnknownIndexError(LookupError):
    """No index is declared with the given name."""


class RejectedRowsError(ValueError):
    """A strict load encountered a value that is invalid for the index."""


class StalledRebuildError(RuntimeError):
    """A rebuild batch did not advance past the last recorded id."""
