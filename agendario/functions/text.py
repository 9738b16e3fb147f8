"""Unicode-aware trimming, case and accent folding, and word tokenization."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName

# Characters with the Unicode White_Space property, and a regex matching any one of them.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
]
_WHITESPACE_CODE_POINTS += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
WHITESPACE_CHARS = "".join(map(chr, _WHITESPACE_CODE_POINTS))
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

_WORD_CHARACTERS = r"\p{L}\p{N}"


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trim(text), F.lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return F.coalesce(trim(text) != "", F.lit(False))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


@cache
def _build_accent_table() -> tuple[str, str]:
    """Build a translation table from accented lowercase letters to their base letters."""
    base_letters = {}
    for letter in map(chr, range(0xC0, 0x3100)):
        base, *marks = unicodedata.normalize("NFD", letter)
        is_accented = marks and all(
            unicodedata.category(mark)[0] == "M" for mark in marks
        )
        if is_accented and letter.isalpha() and letter == letter.lower():
            base_letters[letter] = base
    return "".join(base_letters), "".join(base_letters.values())


def fold_case_and_accents(text: ColumnOrName) -> Column:
    """Lowercase the text and strip both precomposed and combining accents."""
    return F.regexp_replace(
        F.translate(F.lower(text), *_build_accent_table()), r"\p{M}+", ""
    )


def words(text: ColumnOrName) -> Column:
    """Fold case and accents, then extract the alphanumeric words in order."""
    return F.regexp_extract_all(
        fold_case_and_accents(text), F.lit(f"[{_WORD_CHARACTERS}]+"), 0
    )


def to_padded_words(text: ColumnOrName) -> Column:
    """Return the folded words, separated and padded by single spaces, e.g. ``' fin de semana '``.

    A substring match between two such strings is equivalent to a whole-word phrase match.
    """
    padded = F.concat(F.lit(" "), fold_case_and_accents(text), F.lit(" "))
    return F.regexp_replace(padded, f"[^{_WORD_CHARACTERS}]+", " ")


def word_bigrams(word_array: Column) -> Column:
    """Return each pair of adjacent words, joined by a space."""
    next_words = F.slice(word_array, 2, F.size(word_array))
    bigrams = F.zip_with(
        word_array, next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return F.array_compact(bigrams)
