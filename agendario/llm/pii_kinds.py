"""PII types, with their candidate patterns and the labeling functions that vote on each match.

Patterns use possessive quantifiers and lookbehinds to avoid backtracking and recursion on long
runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# A labeler maps a match to a vote: 1 (PII), -1 (not PII) or 0 (abstain).
Labeler = Callable[[Column], Column]
Test = Callable[[Column], Column]

# Gazetteers: common English, Spanish, French and German names and related terms, in lowercase.
GIVEN_NAMES = """
    alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david
    elizabeth emma françois hans isabel jacques james jane javier jean jennifer john jorge josé
    joseph juan julia jürgen klaus laura linda lucía luis manuel maria maría marie mary michael
    michel miguel monika nathalie pablo patricia paul pedro peter philippe pierre richard robert
    sabine sarah sofía sophie stefan susan thomas ursula william wolfgang
"""
SURNAMES = """
    anderson becker bernard brown davis díaz dubois dupont durand fernández fischer garcia garcía
    gómez gonzález hoffmann jackson johnson jones laurent lefebvre leroy lópez martin martínez meyer
    miller moore moreau müller pérez rodríguez sánchez schmidt schneider schulz smith taylor wagner
    weber williams wilson
"""
ORGANISATION_WORDS = """
    airport avenue bank center college company corporation foundation hospital hotel inc institute
    license museum park public road saint san santa school street theatre university
"""
STREET_WORDS = "avenue boulevard court drive lane place road square street terrace way"
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo"
FILE_EXTENSIONS = "css gif jpeg jpg js png svg webp"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"

# Capitalised words that can precede a name but are not part of it.
_NAME_PREFIXES = (
    "Ask Call Contact Dear Doctor Dr Frau Hello Herr Hi Madame Monsieur Mr Mrs Ms The"
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one type of PII.

    Matches of ``pattern`` that pass ``certain`` become base spans labeled ``name``. Other matches
    that pass ``plausible`` go to the classifier, and are labeled ``<name>_like`` if the type also
    has base spans.
    """

    name: str
    pattern: str
    labelers: Mapping[str, Labeler]
    certain: Test | None = None
    plausible: Test | None = None
    needs: str | None = None


def _labeler_vote(pro: Column | None, contra: Column | None) -> Column:
    votes = [
        F.when(condition, vote)
        for condition, vote in ((contra, -1), (pro, 1))
        if condition is not None
    ]
    return F.coalesce(*votes, F.lit(0))


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def predicate_labeler(predicate: Test) -> Labeler:
    """Build a labeler that votes 1 if the value satisfies ``predicate`` and -1 otherwise."""
    return lambda match: F.when(predicate(match.value), 1).otherwise(-1)


def regex_labeler(pro: str | None = None, contra: str | None = None) -> Labeler:
    """Build a labeler that votes based on regex matches in the value."""
    return lambda match: _labeler_vote(
        *(pattern and match.value.rlike(pattern) for pattern in (pro, contra))
    )


def gazetteer_labeler(pro: str | None = None, contra: str | None = None) -> Labeler:
    """Build a labeler that votes based on gazetteer words in the value."""

    def contains_any(match: Column, words: str) -> Column:
        tokens = F.split(F.lower(match.value), r"\P{L}+")
        return F.arrays_overlap(tokens, F.split(F.lit(" ".join(words.split())), " "))

    return lambda match: _labeler_vote(
        *(words and contains_any(match, words) for words in (pro, contra))
    )


def context_labeler(
    pro: str | None = None, contra: str | None = None, max_gap: int = 2
) -> Labeler:
    """Build a labeler that votes on preceding cue words, up to ``max_gap`` words in between."""

    def has_cue(match: Column, words: str) -> Column:
        cue_pattern = rf"(?<!\p{{L}}){_regex_alternation(words)}(?:\P{{L}}++\p{{L}}++){{0,{max_gap}}}\P{{L}}*+\z"
        return F.lower(match.before).rlike(cue_pattern)

    return lambda match: _labeler_vote(
        *(words and has_cue(match, words) for words in (pro, contra))
    )


def _has_digit_count(min_digits: int, max_digits: int) -> Test:
    return lambda value: F.length(F.regexp_replace(value, "[^0-9]", "")).between(
        min_digits, max_digits
    )


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _has_valid_octets(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int"), F.lit(256)) <= 255
    )


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0), F.lit(0), update_remainder
        )
        == 1
    )


_REFERENCE_NUMBER_CUES = "invoice isbn order ref serial sku ticket tracking"
_PHONE_CUES = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone whatsapp"
)

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        {
            "top_level_domain": predicate_labeler(
                lambda value: value.rlike(r"\.[A-Za-z]{2,}+\z")
            ),
            "provider": gazetteer_labeler(MAIL_PROVIDERS, FILE_EXTENSIONS),
            "cue": context_labeler("contact correo courriel email mail write"),
        },
        certain=lambda value: F.lit(True),
        needs="@",
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        {
            "byte_parts": predicate_labeler(_has_valid_octets),
            "reserved": regex_labeler(contra=r"^(?:0|127|255)\."),
            "cue": context_labeler(
                "address client host ip server", "build release section v version"
            ),
        },
        certain=_has_valid_octets,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        {
            "checksum": predicate_labeler(_passes_luhn),
            "grouping": regex_labeler(
                r"^\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})$"
            ),
            "issuer": predicate_labeler(
                lambda value: value.rlike("^(?:2[2-7]|3[4-8]|4|5[1-5]|6[025])")
            ),
            "cue": context_labeler(
                "amex card carte karte kreditkarte mastercard tarjeta visa",
                _REFERENCE_NUMBER_CUES,
            ),
        },
        certain=lambda value: _has_digit_count(16, 19)(value) & _passes_luhn(value),
        plausible=_has_digit_count(13, 19),
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        {
            "length": predicate_labeler(_has_digit_count(8, 15)),
            "grouping": regex_labeler(
                r"^\+[1-9][0-9]{0,2}[ (-]", r"^\+(?:0|[0-9]++\.[0-9]++$)"
            ),
            "cue": context_labeler(_PHONE_CUES, _REFERENCE_NUMBER_CUES),
        },
        certain=_has_digit_count(8, 15),
        plausible=_has_digit_count(6, 18),
        needs="+",
    ),
    PiiKind(
        "local_phone",
        r"[(0-9](?<![\w+(.-].)(?<![0-9] .)(?:(?<=\()[0-9]{3}\) ?|(?<!\()[0-9]{2}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])",
        {
            "grouping": regex_labeler(r"^\(|^[0-9]{3}-[0-9]{3}-"),
            "area_code": regex_labeler(contra=r"^\(?(?:[01]|800|888|877|866)"),
            "cue": context_labeler(_PHONE_CUES, _REFERENCE_NUMBER_CUES),
        },
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        {
            "issuable": predicate_labeler(
                lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000")
            ),
            "cue": context_labeler("security ssn taxpayer", _REFERENCE_NUMBER_CUES),
        },
        needs="-",
    ),
    PiiKind(
        "bank_account",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        {
            "checksum": predicate_labeler(_passes_mod_97),
            "country": predicate_labeler(
                lambda value: value.rlike(f"^{_regex_alternation(IBAN_COUNTRIES)}")
            ),
            "cue": context_labeler(
                "account compte cuenta iban konto", _REFERENCE_NUMBER_CUES
            ),
        },
    ),
    PiiKind(
        "address",
        r"[0-9](?<![\w.,-].)[0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}",
        {
            "street_word": gazetteer_labeler(STREET_WORDS),
            "cue": context_labeler(
                "address live lives resides ship", "chapter figure page table"
            ),
        },
    ),
    PiiKind(
        "person",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!\b{_regex_alternation(_NAME_PREFIXES)})"
        r"(?: \p{Lu}\p{Ll}++){1,2}(?!\p{L})",
        {
            "given_name": gazetteer_labeler(GIVEN_NAMES),
            "surname": gazetteer_labeler(SURNAMES),
            "organisation": gazetteer_labeler(contra=ORGANISATION_WORDS),
            "stutter": regex_labeler(contra=r"^(\p{L}++) \1(?!\p{L})"),
            "cue": context_labeler(
                "dear dr frau herr madame monsieur mr mrs ms signed sr sra", "the", 0
            ),
        },
    ),
)
