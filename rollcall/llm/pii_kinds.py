"""PII kind definitions: candidate patterns and voting rules for the three labelers.

Patterns are Java regular expressions. Possessive quantifiers and lookbehinds keep matching linear
and avoid stack overflows on very long runs of digits or letters.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    transform,
    when,
)

from rollcall.llm.stop_words import STOP_WORDS

Test = Callable[[Column], Column]

LABELERS = ("regex", "gazetteer", "context")
CONTEXT_CHARS = 40

# Common given names in English, German, French and Spanish.
_GIVEN_NAMES = """alejandro alice ana andrea andreas anna anne antonio barbara camille carlos carmen
    catherine charles christian claire claudia daniel david elena elizabeth emily emma francisco
    george hannah hans helen isabel isabelle jacques james jane javier jean jennifer john jorge josé
    joseph juan julia jürgen karen klaus laura linda lisa louis lucas lucía luis lukas manuel
    margaret maria marie maría martin mary matthew michael michel miguel monika nathalie nicolas
    oliver olivia pablo patricia paul pedro peter petra philippe pierre richard robert sabine sarah
    sofia sophie stefan susan thomas ursula william wolfgang"""
# Capitalized words that name institutions, places and documents rather than people.
_NON_NAME_WORDS = """avenue bank center city college company county foundation hospital institute island
    lake license museum new north public river road saint school software south state street
    university version"""
_STREET_SUFFIXES = (
    "street st avenue ave road rd lane drive boulevard blvd court square terrace"
)
# Keywords indicating that the following number is a reference number rather than PII.
_REFERENCE_KEYWORDS = (
    "order invoice isbn serial tracking sku ref reference article part ticket"
)

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,19}+"


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _has(pattern: str) -> Test:
    return lambda value: value.rlike(pattern)


def _full_match(pattern: str) -> Test:
    return _has(rf"\A(?:{pattern})\z")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _extract_digit_array(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _is_card_number(value: Column) -> Column:
    """Check that the value has 14 to 19 digits and a valid Luhn checksum."""

    def apply_luhn_weight(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    weighted = transform(reverse(_extract_digit_array(value)), apply_luhn_weight)
    checksum = aggregate(weighted, lit(0), lambda acc, digit: acc + digit)
    return length(_extract_digits(value)).between(14, 19) & (checksum % 10 == 0)


def _is_iban(value: Column) -> Column:
    """Validate the IBAN checksum: move the first four characters to the end and expect 1 mod 97."""
    rearranged = concat(substr(value, lit(5)), left(value, lit(4)))
    characters = regexp_extract_all(rearranged, lit("[0-9A-Z]"), 0)
    numbers = transform(characters, lambda character: conv(character, 36, 10))
    digits = _extract_digit_array(array_join(numbers, ""))
    return aggregate(digits, lit(0), lambda acc, digit: (10 * acc + digit) % 97) == 1


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _always_false(_: Column) -> Column:
    return lit(False)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the leftmost non-overlapping matches of ``pattern``. The regex labeler votes
    positive if a candidate is ``well_formed`` and negative if it is ``malformed``, which defaults
    to not well-formed. The gazetteer votes using the ``listed`` and ``unlisted`` patterns, and the
    context labeler using the words just before the candidate. A well-formed candidate of a
    ``certain`` kind is accepted regardless of the votes. ``hint`` is a much cheaper prefilter
    regex that matches within every candidate and rules out most texts.
    """

    name: str
    pattern: str
    well_formed: Test
    listed: str
    unlisted: str
    cues: str
    counter_cues: str = _REFERENCE_KEYWORDS
    malformed: Test | None = None
    certain: bool = False
    hint: str = "[0-9]"

    def votes(self, value: Column, left_context: Column) -> Column:
        """Return the votes in ``LABELERS`` order: 1 for PII, -1 for non-PII, and 0 to abstain."""
        is_well_formed = self.well_formed(value)
        is_malformed = self.malformed(value) if self.malformed else ~is_well_formed

        def is_preceded_by(words: str) -> Column:
            return left_context.rlike(
                rf"(?iU)(?<!\p{{L}}){_any_of(words)}(?:\W+\w+){{0,2}}\W*\z"
            )

        return array(
            _vote(is_well_formed, is_malformed),
            _vote(value.rlike(self.listed), value.rlike(self.unlisted)),
            _vote(is_preceded_by(self.cues), is_preceded_by(self.counter_cues)),
        )


_EMAIL_KEYWORDS = "mail email contact write kontakt courriel correo"
_EMAIL_TLD_PATTERN = rf"(?i)\b{_any_of('com org net edu gov de fr es uk')}\z"
_ROLE_MAILBOX_PATTERN = rf"(?i)\A{_any_of('noreply no-reply postmaster webmaster')}\b"
_PHONE_KEYWORDS = (
    "call phone tel telephone mobile cell fax telefon tél téléphone teléfono móvil"
)
_REPEATED_DIGIT_PATTERN = r"\A\D*+(\d)(?:\D|\1)*+\z"

PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        well_formed=_has("@"),
        listed=_EMAIL_TLD_PATTERN,
        unlisted=_ROLE_MAILBOX_PATTERN,
        cues=_EMAIL_KEYWORDS,
        counter_cues="ssh scp clone install",
        certain=True,
        hint="@",
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        well_formed=_full_match(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
        listed=r"\A(?:[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
        unlisted=r"\A(?:0|10|127|169\.254|192\.168|255)\.",
        cues="ip host address client server login adresse dirección",
        counter_cues="version release build section chapter",
        certain=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){13,}+",
        well_formed=_is_card_number,
        listed=r"\A(?:4|5[1-5]|3[47]|6011|65)",
        unlisted=_REPEATED_DIGIT_PATTERN,
        cues="card visa mastercard amex karte kreditkarte carte tarjeta",
        certain=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        well_formed=lambda value: length(_extract_digits(value)).between(10, 15),
        listed=rf"\A\+{_any_of('1 7 31 32 33 34 39 41 43 44 49 52 54 55 61 81 86 91')}",
        unlisted=r"\A\+0",
        cues=_PHONE_KEYWORDS,
        certain=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4}+)(?![\w-])",
        well_formed=_full_match(
            r"(?:\([2-9]..\) ?|[2-9]..-)[2-9]..-....|0[1-9](?:[ .]..){4}"
        ),
        malformed=lambda value: ~length(_extract_digits(value)).between(9, 12),
        listed=rf"\A\(?{_any_of('202 206 212 213 305 312 415 617 718 020 030 040 089 06 07')}\D",
        unlisted=_REPEATED_DIGIT_PATTERN,
        cues=_PHONE_KEYWORDS,
    ),
    PiiKind(
        "masked_email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++ ?[\[(](?i:at)[\])] ?[A-Za-z0-9-]++"
        r"(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[A-Za-z0-9-]++)++",
        well_formed=_has(r"[A-Za-z]{2}\z"),
        listed=_EMAIL_TLD_PATTERN,
        unlisted=_ROLE_MAILBOX_PATTERN,
        cues=_EMAIL_KEYWORDS,
        hint=r"[\[(][Aa]",
    ),
    PiiKind(
        "national_id",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        well_formed=_full_match("...-(?!00)..-(?!0000)...."),
        listed=r"\A[0-7]",
        unlisted=r"\A(?:000|666|9)",
        cues="ssn security taxpayer",
    ),
    PiiKind(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
        well_formed=_is_iban,
        listed=rf"\A{_any_of('AT BE CH DE ES FR GB IE IT NL PL PT')}",
        unlisted=r"\A..00",
        cues="iban account konto compte cuenta",
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        well_formed=_full_match(r"[0-9A-Z]{20}|[a-z]{2,4}[_-][\w-]{20,}"),
        malformed=_has(
            r"\A\p{XDigit}{8}-\p{XDigit}{4}-|(?:[a-z]{3}[_-][a-z]*?){3}|.{200}"
        ),
        listed=rf"\A{_any_of('AKIA ASIA AIza ghp_ gho_ glpat- sk_ sk- xoxb- xoxp-')}",
        unlisted="(?i)example|xxxx|placeholder",
        cues="token key apikey secret password passwd bearer credential",
        counter_cues="commit sha sha1 sha256 md5 hash checksum digest revision",
    ),
    PiiKind(
        "street_address",
        rf"(?<![\w.-])[0-9]{{1,5}}+(?: {_NAME_PATTERN}){{1,3}} (?i:{_any_of(_STREET_SUFFIXES)})\b",
        well_formed=_has(rf"\A[1-9].* {_NAME_PATTERN}\z"),
        listed=rf"(?i) {_any_of('street avenue road boulevard lane')}\z",
        unlisted=rf"(?i)\b{_any_of('supreme high district hard disk flash wheel')} \w+\z",
        cues="address lives live living resides deliver ship at",
        counter_cues="since year page",
    ),
    PiiKind(
        "person",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{_any_of('Call Contact Dear Frau Herr Madame Señor')} )"
        rf"{_NAME_PATTERN} {_NAME_PATTERN}(?!\p{{L}})",
        well_formed=_always_false,
        malformed=_full_match(r"(\S+) \1"),
        listed=rf"(?iu)\A{_any_of(_GIVEN_NAMES)} ",
        unlisted=rf"(?iu)(?:\A| ){_any_of(' '.join([_NON_NAME_WORDS, *sorted(STOP_WORDS)]))}(?: |\z)",
        cues="mr mrs dr prof herr frau madame monsieur señor señora dear name signed patient",
        counter_cues="hotel mount brand titled",
        hint=rf"{_NAME_PATTERN} \p{{Lu}}",
    ),
)
