"""A weighted lexicon of abusive terms and a matcher that finds them in obfuscated text."""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow.compute as pc

from agendario.llm.pretokenize import all_characters

STEM_WILDCARD = "*"

# Cyrillic, Greek and phonetic letters that look like Latin letters.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Leetspeak substitutions. A symbol may also be plain punctuation, and 1 can mean "i" or "l", so
# text containing them is expanded into one variant per interpretation.
LEET_DIGITS = {"0": "o", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g"}
LEET_SYMBOLS = {"@": "a", "$": "s", "!": "i"}
_AMBIGUOUS_SUBSTITUTIONS = (
    ({"1": "i"}, {"1": "l"}),
    (dict.fromkeys(LEET_SYMBOLS, " "), LEET_SYMBOLS),
)


@dataclass(frozen=True)
class Lexicon:
    """Terms weighted by the log odds that one occurrence per hundred words adds to ``bias``.

    A term is a word, a phrase, or a stem ending in ``*``. Matches inside one of the harmless
    phrases in ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0


# Common insults in English, Spanish, French and German, followed by words that are insulting only
# in some contexts, and phrases in which these terms are harmless.
_INSULTS = (
    "asshole*, bastard*, bitch*, cretin*, dumbass*, fuck*, go to hell, idiot*, imbecile*, "
    "kill yourself, moron*, scumbag*, estúpid*, gilipollas, imbécil*, pelotud*, pendej*, "
    "abruti*, connard*, crétin*, salaud*, ta gueule, arschloch*, dummkopf*, vollidiot*"
)
_HARSH_WORDS = (
    "clown, disgusting, dumb, freak, garbage, jerk, loser, losers, pathetic, scum, shut up, "
    "stupid, trash, worthless"
)
_HARMLESS_PHRASES = (
    "circus clown, clown fish, dumb luck, dumb terminal*, freak accident*, freak storm*, "
    "garbage bag*, garbage collect*, garbage truck*, idiot proof, jerk chicken, knee jerk, "
    "pathetic fallacy, pond scum, soap scum, take out the trash, trash bag*, trash can, "
    "winners and losers"
)
DEFAULT_LEXICON = Lexicon(
    {
        **dict.fromkeys(_INSULTS.split(", "), 6.0),
        **dict.fromkeys(_HARSH_WORDS.split(", "), 3.0),
    },
    tuple(_HARMLESS_PHRASES.split(", ")),
)


@cache
def folding_table() -> np.ndarray:
    """Map each code point to its normalized form: a space for separators, 0 if invisible."""
    characters = all_characters()
    table = np.arange(len(characters), dtype="<u4")
    table[~np.asarray(pc.match_substring_regex(characters, r"[\pL\pM\pN]"))] = ord(" ")
    table[np.asarray(pc.match_substring_regex(characters, r"\p{Cf}"))] = 0
    for symbol in LEET_SYMBOLS:
        table[ord(symbol)] = ord(symbol)
    for digit, letter in LEET_DIGITS.items():
        table[ord(digit)] = ord(letter)
    # Fold both cases alike unless each is a homoglyph, so Cyrillic terms match case-insensitively.
    for case_fn in (str.swapcase, str):
        for letter, homoglyphs in HOMOGLYPHS.items():
            table[[ord(case_fn(homoglyph)) for homoglyph in homoglyphs]] = ord(letter)
    return table


def normalized_variants(text: str, table: np.ndarray) -> list[list[str]]:
    """Return the normalized words of each text variant. The first treats symbols as punctuation."""
    code_points = np.frombuffer(
        unicodedata.normalize("NFKC", text).encode("utf-32-le"), "<u4"
    )
    variants = [
        table.take(code_points).tobytes().decode("utf-32-le").replace("\0", "").lower()
    ]
    for choices in _AMBIGUOUS_SUBSTITUTIONS:
        if any(character in variants[0] for character in choices[0]):
            variants = [
                _apply_replacements(variant, choice)
                for variant in variants
                for choice in choices
            ]
    return [variant.split() for variant in variants]


def _apply_replacements(text: str, replacements: Mapping[str, str]) -> str:
    for old, new in replacements.items():
        text = text.replace(old, new)
    return text


class LexiconMatcher:
    """Matches terms and exceptions at word boundaries with a single Aho-Corasick automaton."""

    def __init__(
        self, terms: Sequence[str], exceptions: Sequence[str], table: np.ndarray
    ) -> None:
        self._table = table
        self._automaton = ahocorasick.Automaton()
        for term_idx, entry in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalized := " ".join(normalized_variants(entry, table)[0]):
                pattern = (
                    f" {normalized}"
                    if entry.endswith(STEM_WILDCARD)
                    else f" {normalized} "
                )
                self._automaton.add_word(pattern, (term_idx, len(pattern)))
        self._automaton.make_automaton()

    def count(self, text: str) -> tuple[Counter[int], int]:
        """Return the occurrence counts keyed by term index, and the text's word count."""
        variants = normalized_variants(text, self._table)
        counts = Counter()
        for words in variants if len(self._automaton) else ():
            counts |= self._count_in(f" {' '.join(words)} ")
        return counts, len(variants[0])

    def _count_in(self, normalized: str) -> Counter[int]:
        matches, exempt_positions = [], set()
        for end_idx, (term_idx, length) in self._automaton.iter(normalized):
            span = range(end_idx - length + 2, end_idx + 1)
            if term_idx is None:
                exempt_positions.update(span)
            else:
                matches.append((term_idx, span))
        return Counter(
            term_idx
            for term_idx, span in matches
            if not exempt_positions.issuperset(span)
        )
