"""Find candidate PII spans in text and extract the features used to classify them."""

import ipaddress
import re
from collections.abc import Callable, Iterator
from string import ascii_letters, digits
from typing import NamedTuple

# The first four kinds have strict patterns whose matches bypass the model. This order also breaks ties between spans.
KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birth_date")
STRICT_KINDS = KINDS[:4]

_LOCAL_PART = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose patterns. Each is tried at the start of every number or code, so matches can overlap.
_CODE_START = re.compile(
    r"(?<![0-9A-Za-z])(?=[+(]{0,2}[0-9]|[A-Z]{2}[0-9]{2}|[0-9a-fA-F]{4}:[0-9a-fA-F:])"
)
_LOOSE_PATTERNS = [
    (kind, re.compile(pattern + "(?![0-9])"))
    for kind, pattern in (
        ("ip", r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"),
        ("ip", r"[0-9a-fA-F]{1,4}(?:::?[0-9a-fA-F]{1,4}){2,7}"),
        (
            "card",
            r"[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5}",
        ),
        ("phone", r"[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){6,14}"),
        ("phone", r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"),
        ("ssn", r"[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}"),
        ("iban", r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?"),
        (
            "birth_date",
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4}",
        ),
    )
]
_AT = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_LOOSE_EMAIL = re.compile(
    rf"(?<![\w.%+-])(?=([\w.%+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}}))",
    re.I,
)
_EMAIL_MARKERS = ("@", "[at]", "(at)", "[AT]", "(AT)", " dot ", " DOT ")

# Context keywords for each kind in English, German, French and Spanish. Those under "other" indicate non-PII numbers.
CONTEXT_KEYWORDS = {
    "email": "email mail contact write reach courriel correo",
    "ip": "ip ipv4 ipv6 host client server login",
    "card": "card visa mastercard amex kreditkarte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon téléphone teléfono",
    "ssn": "ssn security taxpayer",
    "iban": "iban account konto compte cuenta",
    "birth_date": "born birth birthday dob geboren naissance nacimiento",
    "other": "order invoice isbn version build serial ref tracking sku total id ticket timestamp bestellung facture",
}
_CONTEXT_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in CONTEXT_KEYWORDS.items()
}
_CONTEXT_CHARS, _CONTEXT_WORDS = 48, 6
_LETTERS = re.compile(r"[^\W\d_]\w*")
_DIGITS = re.compile("[0-9]+")
_NUMBER_BEFORE = re.compile(r"(?:[0-9][ ()./:,-]{0,2}|[+(])\Z")
_NUMBER_AFTER = re.compile(r"[ ()./:,-]{0,2}[0-9]")


class Span(NamedTuple):
    """A text span with offsets in code points. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each strict pattern, skipping those that fail validation."""
    # Scanning backwards from the domain runs in linear time, unlike searching for the full address.
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
        cursor = domain.end() if start < domain.start() else domain.start()
    if _has_digit(text):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ipv4),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            yield from (
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            )


def find_loose_spans(text: str) -> Iterator[Span]:
    """Yield high-recall candidate spans, including obfuscated addresses and substrings of longer numbers."""
    if any(marker in text for marker in _EMAIL_MARKERS):
        yield from (
            Span("email", *match.span(1)) for match in _LOOSE_EMAIL.finditer(text)
        )
    if _has_digit(text):
        for anchor in _CODE_START.finditer(text):
            matches = (
                (kind, pattern.match(text, anchor.start()))
                for kind, pattern in _LOOSE_PATTERNS
            )
            yield from dict.fromkeys(
                Span(kind, *match.span()) for kind, match in matches if match
            )


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from the span's kind, format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    run_lengths = [len(digit_run) for digit_run in _DIGITS.findall(value)] or [0]
    preceding_words = _LETTERS.findall(before.lower())[::-1][:_CONTEXT_WORDS]

    def get_distance(keywords: frozenset[str]) -> int:
        return next(
            (index for index, word in enumerate(preceding_words) if word in keywords),
            _CONTEXT_WORDS,
        )

    kind_distance = get_distance(_CONTEXT_KEYWORD_SETS[span.kind])
    other_distance = get_distance(_CONTEXT_KEYWORD_SETS["other"])
    return [
        *(span.kind == kind for kind in KINDS),
        _VALIDATORS[span.kind](value),
        *(
            len(value),
            len(run_lengths),
            sum(run_lengths),
            max(run_lengths),
            min(run_lengths),
            run_lengths[0],
            run_lengths[-1],
        ),
        *(value.count(char) for char in " .-/:(+["),
        value.count("(") == value.count(")"),
        value.startswith("0"),
        bool(_NUMBER_BEFORE.search(before[-3:])),
        bool(_NUMBER_AFTER.match(after)),
        after[:1].isalnum(),
        kind_distance,
        other_distance,
        kind_distance < other_distance,
    ]


def luhn_remainder(number: str) -> int:
    doubled = (2 * int(digit) for digit in number[-2::-2])
    return (
        sum(map(int, number[::-2])) + sum(value - 9 * (value > 9) for value in doubled)
    ) % 10


def iban_remainder(iban: str) -> int:
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _has_digit(text: str) -> bool:
    return any(digit in text for digit in digits)


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_ipv4(value: str) -> bool:
    return all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in _DIGITS.findall(value)
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card(value: str) -> bool:
    number = _extract_digits(value)
    return 12 <= len(number) <= 19 and luhn_remainder(number) == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_ssn(value: str) -> bool:
    number = _extract_digits(value)
    return (
        "000" < number[:3] < "900"
        and number[:3] != "666"
        and number[3:5] != "00"
        and number[5:] != "0000"
    )


def _is_date(value: str) -> bool:
    low, middle, year = sorted(map(int, _DIGITS.findall(value)))
    return 1 <= low <= 12 and middle <= 31 and 1900 <= year <= 2100


def _is_email(value: str) -> bool:
    is_prose = " at " in value.lower() and "dot" not in value.lower()
    return value[-2:].isalpha() and not is_prose


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": _is_email,
    "ip": lambda value: _is_ipv6(value) if ":" in value else _is_ipv4(value),
    "card": _is_card,
    "phone": _is_phone,
    "ssn": _is_ssn,
    "iban": lambda value: iban_remainder(value) == 1,
    "birth_date": _is_date,
}
