"""Resolve index fields and search terms against a DataFrame schema."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from siftwell.errors import InvalidSearchError
from siftwell.functions.decoding import from_column
from siftwell.functions.field_text import FieldText, PostingsText, ScannedText
from siftwell.functions.inflection import Language, get_language
from siftwell.functions.proximity import Proximity
from siftwell.functions.terms import PerLanguage, Term, Word
from siftwell.functions.text import tokenize
from siftwell.schema import Field, FieldType, Index, Kind


def presence_column(field: Field) -> str:
    """Return the name of the optional flag column that is false when the field is missing rather than null."""
    return f"_has_{field.name}"


def curve_column(field: Field) -> str:
    """Return the name of the optional column holding the space-filling curve key used to sort documents on write."""
    return f"_curve_{field.name}"


@dataclass(frozen=True)
class TextOptions:
    """Query-level options that apply to all text filters."""

    fields: tuple[str, ...] = ()
    verbatim: bool = False
    keep_stop_words: bool = False
    language: str | None = None
    proximity: Proximity | None = None


class Scope:
    """Validates the fields referenced by a query and resolves them to column expressions."""

    def __init__(
        self, index: Index, schema: StructType, options: TextOptions | None = None
    ) -> None:
        self.index = index
        self.options = options or TextOptions()
        self._types = {column.name: column.dataType for column in schema}

    def field(self, name: str, kind: Kind | None = None) -> Field:
        """Look up an indexed field by name, validating it against `kind` if given."""
        field = self.index.find(name)
        if field is None and name in self._types:
            raise InvalidSearchError(
                f"field {name} is not indexed in {self.index.name}"
            )
        if field is None or field.column not in self._types:
            raise InvalidSearchError(f"unknown field {name} in {self.index.name}")
        if kind is not None and field.kind is not kind:
            raise InvalidSearchError(
                f"a {kind} filter is not allowed on the {field.kind} field {name}"
            )
        return field

    def column_of(self, name: str) -> str:
        """Resolve a field name to its column name. Non-indexed column names are also accepted."""
        return name if name in self._types else self.field(name).column

    def data_type(self, field: Field) -> DataType:
        """Return the Spark data type of the field's column."""
        return self._types[field.column]

    def needs_decoding(self, field: Field) -> bool:
        """Return whether the field's column must be decoded before aggregation steps can use it."""
        is_string_column = isinstance(self.data_type(field), StringType)
        always_decode = field.type in (FieldType.TIME, FieldType.DELETE_FLAG)
        return always_decode or (
            is_string_column and field.type not in (FieldType.TEXT, FieldType.TAG)
        )

    def value(self, field: Field) -> Column:
        """Return the field's value as a typed column."""
        return from_column(field, self.data_type(field))

    @property
    def is_decoded(self) -> bool:
        """Whether fields are decoded from raw strings at read time, which prevents predicate pushdown."""
        return any(presence_column(field) in self._types for field in self.index.fields)

    def presence(self, field: Field) -> Column | None:
        """Return the field's presence flag column, or None if every document has the field."""
        name = presence_column(field)
        return col(name) if name in self._types else None

    def curve_key(self, field: Field) -> Column | None:
        """Return the space-filling curve key column, or None if documents are not written in curve order."""
        name = curve_column(field)
        return col(name) if name in self._types else None

    def text_fields(self, names: Sequence[str] = ()) -> list[Field]:
        """Resolve the named text fields, falling back to the query's default fields and then to all text fields."""
        requested = [
            self.field(name, Kind.TEXT) for name in names or self.options.fields
        ]
        available = self._available_text_fields()
        for field in requested:
            if field not in available:
                raise InvalidSearchError(f"field {field.name} holds no searchable text")
        return requested or available

    def with_derived(self, df: DataFrame) -> DataFrame:
        """Add the columns read by `text` and `reference_ids`, shared by all filters. Spark prunes unused columns."""
        scanned_fields = [
            field
            for field in self._available_text_fields()
            if not self._is_posted(field)
        ]
        derived_columns = {
            _derived_column_name(field): self._lower(field) for field in scanned_fields
        }
        for field in self.index.fields:
            if field.type is FieldType.REFERENCE_LIST and field.column in self._types:
                derived_columns[_derived_column_name(field)] = self.value(field)
        return df.withColumns(derived_columns)

    def text(self, field: Field) -> FieldText:
        """Return an accessor for a text field, backed by either raw text or inverted index postings."""
        if self._is_posted(field):
            return PostingsText(col(field.column))
        return ScannedText(col(_derived_column_name(field)), self.stop_words)

    def reference_ids(self, field: Field) -> Column:
        """Return the ids in a reference list field."""
        return col(_derived_column_name(field))

    @property
    def stop_words(self) -> Sequence[str]:
        return () if self.options.keep_stop_words else self.index.stop_words

    def search_words(self, text: str) -> list[str]:
        """Tokenize the search text and remove stop words."""
        return [word for word in tokenize(text) if word not in self.stop_words]

    def term(self, field: Field, word: str) -> Term:
        """Build the term for a search word, including its inflected forms if the field is stemmed."""
        if not field.stem or self.options.verbatim:
            return Word(word)
        language = get_language(
            self.options.language or self.index.language, self.index.languages
        )
        term = Word(word, language.other_forms(word))
        if self.options.language or not self.index.language_column:
            return term
        variants = tuple(
            (lang.names, Word(word, lang.other_forms(word)))
            for lang in self.other_languages
        )
        return PerLanguage(word, self.index.language_column, variants, term)

    @property
    def other_languages(self) -> list[Language]:
        """The supported document languages other than the index default."""
        default_language = get_language(self.index.language, self.index.languages)
        return [
            language
            for language in self.index.languages
            if language != default_language
        ]

    def _available_text_fields(self) -> list[Field]:
        return [
            field for field in self.index.text_fields if field.column in self._types
        ]

    def _is_posted(self, field: Field) -> bool:
        return isinstance(self.data_type(field), StructType)

    def _lower(self, field: Field) -> Column:
        if isinstance(self.data_type(field), ArrayType):
            return concat_ws(" ", field.column)
        return lower(coalesce(field.column, lit("")))


def _derived_column_name(field: Field) -> str:
    return f"_derived_{field.name}"
