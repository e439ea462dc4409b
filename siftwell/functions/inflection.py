"""Expand query terms to their inflected forms in English, German, French and Spanish.

Only query terms are stemmed. Each is expanded to all forms that share its stem, so documents can be matched with a
plain regex, without stemming them or storing a second copy of their text. The rules are lightweight: they cover
regular suffixes but not irregular forms.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from siftwell.errors import InvalidSearchError

_MIN_STEM = 3
_SHORT_SYLLABLE = re.compile("(?:^[aeiouy][^aeiouy]|[^aeiouy][aeiouy][^aeiouywxY])$")


@dataclass(frozen=True)
class Language:
    """Stemming rules for a language: its names, regular suffixes and optional suffix replacements."""

    names: tuple[str, ...]
    endings: tuple[str, ...]
    replacements: tuple[tuple[str, str], ...] = ()

    def stem(self, word: str) -> str:
        """Strip or replace the longest suffix that leaves at least `_MIN_STEM` characters."""
        matching_suffixes = [
            s
            for s in self.endings
            if word.endswith(s) and len(word) - len(s) >= _MIN_STEM
        ]
        suffix = max(matching_suffixes, key=len, default="")
        return word.removesuffix(suffix) + dict(self.replacements).get(suffix, "")

    def other_forms(self, word: str) -> tuple[str, ...]:
        """Return all other forms with the same stem, sorted."""
        stem = self.stem(word)
        return tuple(
            sorted(
                form
                for form in self._candidates(stem) - {word}
                if self.stem(form) == stem
            )
        )

    def _candidates(self, stem: str) -> set[str]:
        """Return a superset of the forms that have this stem."""
        restored_forms = {
            stem.removesuffix(replacement) + suffix
            for suffix, replacement in self.replacements
        }
        return restored_forms | {stem + suffix for suffix in ("", *self.endings)}


class _English(Language):
    """The inflectional steps (1 and 5) of the revised Porter stemmer (Porter, 2002).

    They keep a silent e where it distinguishes words ("hop" vs. "hope") and undo consonant doubling ("hopping").
    """

    def stem(self, word: str) -> str:
        if len(word) < _MIN_STEM:
            return word
        # Uppercase Y marks a y that acts as a consonant.
        word = re.sub("(^|[aeiouy])y", r"\1Y", word)
        word = _strip_verb_suffix(_strip_plural(word))
        word = re.sub("(?<=.[^aeiouy])[yY]$", "i", word)
        return _strip_silent_letter(word).replace("Y", "y")

    def _candidates(self, stem: str) -> set[str]:
        stem_variants = {stem, f"{stem}e", f"{stem}l", f"{stem[:-1]}y"}
        bases = {
            base
            for word in stem_variants
            for base in (word, word[:-1], word + word[-1:])
        }
        return {base + suffix for base in bases for suffix in ("", *self.endings)}


def _strip_plural(word: str) -> str:
    if word.endswith(("ies", "ied")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if word.endswith("sses"):
        return word[:-2]
    return word[:-1] if re.search("[aeiouy].*[^su]s$", word) else word


def _strip_verb_suffix(word: str) -> str:
    if word.endswith("eed"):
        return word[:-1] if _porter_measure(word[:-3]) else word
    if not (match := re.fullmatch("(.*[aeiouy].*)(?:ed|ing)", word)):
        return word
    stem = match[1]
    if re.search(r"([bdfgmnprt])\1$", stem):
        return stem if len(stem) == 3 and stem[0] in "aeo" else stem[:-1]
    is_short = _porter_measure(stem) == 1 and _SHORT_SYLLABLE.search(stem)
    return f"{stem}e" if is_short or stem.endswith(("at", "bl", "iz")) else stem


def _strip_silent_letter(word: str) -> str:
    stem = word[:-1]
    if word.endswith("e") and _porter_measure(stem) > bool(
        _SHORT_SYLLABLE.search(stem)
    ):
        return stem
    return stem if word.endswith("ll") and _porter_measure(stem) > 1 else word


def _porter_measure(stem: str) -> int:
    """Count the vowel-consonant sequences in the stem."""
    return len(re.findall("[aeiouy][^aeiouy]", stem))


# Regular noun, adjective and verb suffixes for each language.
_ENGLISH = "d ds ed eds es ing ings s"
_GERMAN = "e em en er ern es est et s"
_FRENCH = "aient ais ait ant e ent er es ez s x é ée ées és"
_SPANISH = "a aba ada adas ado ados amos an ando ar aron as e emos en er es ida idas ido idos iendo ir o os"

LANGUAGES = (
    _English(("en", "english"), tuple(_ENGLISH.split())),
    Language(("de", "german"), tuple(_GERMAN.split())),
    Language(("fr", "french"), tuple(_FRENCH.split())),
    Language(("es", "spanish"), tuple(_SPANISH.split())),
)


def apply_suffix_rules(rules: Iterable[tuple[str, str, str]]) -> tuple[Language, ...]:
    """Return `LANGUAGES` with languages replaced or added by the given (language, suffix, replacement) rules.

    If a suffix has multiple replacements, the last one in sort order is used.
    """
    aliases_by_name = {
        name: language.names for language in LANGUAGES for name in language.names
    }
    rules_by_language = defaultdict(dict)
    for name, suffix, replacement in sorted(rules, key=lambda rule: rule[1:]):
        rules_by_language[aliases_by_name.get(name.lower(), (name.lower(),))][
            suffix
        ] = replacement
    custom_languages = [
        Language(names, tuple(suffix_map), tuple(suffix_map.items()))
        for names, suffix_map in rules_by_language.items()
    ]
    return (
        *(
            language
            for language in LANGUAGES
            if language.names not in rules_by_language
        ),
        *custom_languages,
    )


def get_language(name: str, languages: Sequence[Language] = LANGUAGES) -> Language:
    """Look up a language by code or English name, ignoring case."""
    for language in languages:
        if name.lower() in language.names:
            return language
    raise InvalidSearchError(f"no inflection rules for language {name}")
