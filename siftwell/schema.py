"""Index definitions that map table columns to typed search fields."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, StrEnum, auto

from pyspark.sql import Column

from siftwell.errors import InvalidIndexError
from siftwell.functions.inflection import LANGUAGES, Language

DOC_KEY = "doc_key"


class Kind(StrEnum):
    """The category of filters that a field supports."""

    TEXT = "text"
    NUMERIC = "numeric"
    TAG = "tag"
    GEO = "geo"


class FieldType(Enum):
    """A field's data type, which determines how its values are decoded and stored."""

    TEXT = auto()
    INTEGER = auto()
    FLOAT = auto()
    TIME = auto()
    REFERENCE = auto()
    REFERENCE_LIST = auto()
    TAG = auto()
    TAG_LIST = auto()
    BOOLEAN = auto()
    DELETE_FLAG = auto()
    POINT = auto()


_KINDS = {
    FieldType.TEXT: Kind.TEXT,
    FieldType.INTEGER: Kind.NUMERIC,
    FieldType.FLOAT: Kind.NUMERIC,
    FieldType.TIME: Kind.NUMERIC,
    FieldType.REFERENCE: Kind.NUMERIC,
    FieldType.REFERENCE_LIST: Kind.TEXT,
    FieldType.TAG: Kind.TAG,
    FieldType.TAG_LIST: Kind.TAG,
    FieldType.BOOLEAN: Kind.TAG,
    FieldType.DELETE_FLAG: Kind.TAG,
    FieldType.POINT: Kind.GEO,
}


@dataclass(frozen=True)
class Field:
    """The definition of an index field.

    Attributes:
        name: The name used in filters, change payloads and flat documents.
        type: The field's data type.
        sortable: Whether the field is stored for sorting. Sortable integers have an upper limit.
        searchable: False for sort-only fields.
        weight: The multiplier for a text field's contribution to the relevance score.
        stem: Whether search terms also match their inflected forms in this text field.
        separator: The delimiter for a tag list stored as a string.
        column: The source DataFrame column. Defaults to the field name.
        clean: A transformation applied to each value before it is written to a document.
    """

    name: str
    type: FieldType
    sortable: bool = False
    searchable: bool = True
    weight: float = 1.0
    stem: bool = False
    separator: str = ","
    column: str = ""
    clean: Callable[[Column], Column] | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "column", self.column or self.name)

    @property
    def kind(self) -> Kind:
        return _KINDS[self.type]


def entity_key_prefix(entity: str) -> str:
    """Return an entity's document key prefix: the first five hex digits of its name's SHA-256, plus a colon."""
    return hashlib.sha256(entity.encode()).hexdigest()[:5] + ":"


@dataclass(frozen=True)
class Index:
    """A named collection of documents with one document per source row.

    Attributes:
        name: The index name. For an entity index, this is the entity name used in change events.
        id_column: The source's unique key column.
        fields: The indexed fields. Other columns are excluded from the documents.
        key_prefix: The document key prefix. Derived from the name by default.
        soft_delete: The column that is non-zero for soft-deleted rows. If it is also a field, those rows are
            indexed and flagged as deleted. Otherwise they are excluded.
        stop_words: Lowercase words excluded from searches and postings.
        default_score: The relevance multiplier used when `score_column` provides no value.
        score_column: The column holding each document's relevance multiplier.
        language: The inflection language used when neither the query nor `language_column` specifies one.
        language_column: The column holding each document's language.
        languages: The inflection rules. `inflection.apply_suffix_rules` builds them from a list of suffixes.
    """

    name: str
    id_column: str
    fields: Sequence[Field]
    key_prefix: str | None = None
    soft_delete: str | None = None
    stop_words: Sequence[str] = ()
    default_score: float = 1.0
    score_column: str | None = None
    language: str = "en"
    language_column: str | None = None
    languages: tuple[Language, ...] = LANGUAGES

    def __post_init__(self) -> None:
        names = [field.name for field in self.fields]
        if not names or len(set(names)) < len(names):
            raise InvalidIndexError(
                f"index {self.name} needs at least one field and each name once, not {names}"
            )
        object.__setattr__(self, "fields", tuple(self.fields))
        object.__setattr__(self, "stop_words", tuple(self.stop_words))
        if self.key_prefix is None:
            object.__setattr__(self, "key_prefix", entity_key_prefix(self.name))

    def find(self, name: str) -> Field | None:
        """Look up a field by its name or source column. Return None if there is no match."""
        return next(
            (field for field in self.fields if name in (field.name, field.column)), None
        )

    @property
    def text_fields(self) -> list[Field]:
        """The fields included in full-text search."""
        return [
            field
            for field in self.fields
            if field.type is FieldType.TEXT and field.searchable
        ]

    @property
    def drops_soft_deleted(self) -> bool:
        """Whether a soft delete removes the document instead of flagging it."""
        return self.soft_delete is not None and self.find(self.soft_delete) is None

    def only(self, *names: str) -> Index:
        """Return a copy of this index with only the named fields, in the given order."""
        return replace(self, fields=[self._required(name) for name in names])

    def plus(self, *fields: Field) -> Index:
        """Return a copy of this index with the given fields appended."""
        return replace(self, fields=[*self.fields, *fields])

    def uncleaned(self) -> Index:
        """Return a copy of this index without `clean` transformations, for callers that need raw values."""
        return replace(
            self, fields=[replace(field, clean=None) for field in self.fields]
        )

    def with_weights(self, weights: Mapping[str, float]) -> Index:
        """Return a copy of this index with the given text field weights overridden."""
        overrides = {
            self._required(name).name: weight for name, weight in weights.items()
        }
        return replace(
            self,
            fields=[
                replace(f, weight=overrides.get(f.name, f.weight)) for f in self.fields
            ],
        )

    def _required(self, name: str) -> Field:
        field = self.find(name)
        if field is None:
            raise InvalidIndexError(f"index {self.name} has no field {name}")
        return field
