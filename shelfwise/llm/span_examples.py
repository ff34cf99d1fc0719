"""Generate synthetic sentences with labelled PII, for training a detector when no annotated data is available.

All values are random. Each sentence contains either PII or a hard negative, with or without a context keyword, so the
model must learn from both format and context. Some contain two adjacent values, as in a table row, which the strict
patterns would treat as a single number that is too long.
"""

from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

from shelfwise.llm.span_candidates import (
    CONTEXT_KEYWORDS,
    Span,
    iban_remainder,
    luhn_remainder,
)

# Format placeholders: # = digit, N = digit from 2 to 9, X = hex digit, B = byte, L = uppercase letter, W = word,
# D/M/Y = day/month/year. These formats are recognisable as PII without context.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "W@W.com",
        "W [at] W [dot] org",
        "W.W(at)W.de",
        "W at W dot com",
        "W @ W.io",
        "é@W.fr",
        "W[at]W[dot]es",
    ),
    "ip": (
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "2001:db8:XXXX::XXX:XXXX",
        "2aXX:XXXX:XXX:XXXX:XXXX:XX:XXXX:XXXX",
    ),
    "card": (
        "4" + "#" * 15,
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "37## ###### #####",
    ),
    "phone": (
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N ## ## ## ##",
        "+1 (N##) N##-####",
        "+N#/##/######",
    ),
    "ssn": ("1##-N#-N###", "4##-N#-N###", "0N#-#N-###N"),
    "iban": (
        "LL## #### #### #### #### ##",
        "LL#########################",
        "LL## LLLL #### #### #### ##",
    ),
}
# These formats count as PII only when preceded by a matching context keyword.
_AMBIGUOUS_FORMATS = {
    "card": ("N###############", "N### #### #### ####"),
    "phone": (
        "N#########",
        "0N#########",
        "N##-####",
        "0N# #######",
        "N## ### ###",
        "0N##/######",
        "N## N## ####",
    ),
    "ssn": ("1##N#N###", "4## N# N###"),
    "birth_date": ("Y-M-D", "D.M.Y", "M/D/Y"),
}
# These formats are never PII.
_HARD_NEGATIVE_FORMATS = (
    *(
        "978-#-###-#####-#",
        "978##########",
        "#-###-#####-#",
        "1############",
        "#######",
        "########",
        "N### N###",
    ),
    *(
        "Y-Y",
        "Y-M-D D:D:D",
        "D:D:D",
        "Y Y Y Y",
        "## ## ## ###",
        "#.########",
        "###.#####",
        "N.###.###",
        "N ### ###",
    ),
    *(
        "N.#.N###.#",
        "#####-####",
        "XXXXXXXX-####-####-####-XXXXXXXXXXXX",
        "#########aXXXXXXXXXXXXX",
        "##########bX",
    ),
    *(
        "#############cXXXX",
        "LL##############",
        "W@N.#.#",
        "W at W.com and @W",
        "W @ N.##",
        "# # # # # # # # # #",
    ),
)
_CONNECTORS = (" ", ": ", ". ", " is ", " number ", " number is ", " me on ", "=")
_ADJACENT_VALUE_RATE = 0.3


def generate_synthetic_examples(
    count: int = 6_000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences with their PII spans. The output is deterministic for a given ``count`` and ``seed``."""
    rng = Random(seed)
    for _ in range(count):
        kind, keyword, value = _sample_labeled_value(rng)
        prefix = _random_filler(rng) + (
            keyword
            and rng.choice([keyword, keyword.title(), keyword.upper()])
            + rng.choice(_CONNECTORS)
        )
        text = prefix + value
        spans = [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []
        if kind and rng.random() < _ADJACENT_VALUE_RATE:
            kind, fmt = _choose_format(_UNAMBIGUOUS_FORMATS, rng)
            text += " " + _with_check_digits(kind, _filled(fmt, rng))
            spans.append(Span(kind, spans[0].end + 1, len(text)))
        yield text + rng.choice(
            [" ", " ", ". ", ", ", "\n", "; ", '" ']
        ) + _random_filler(rng), spans


def _sample_labeled_value(rng: Random) -> tuple[str | None, str, str]:
    """Sample a (kind, context keyword, value) tuple. The kind is ``None`` for negative examples."""
    other_keyword = rng.choice(CONTEXT_KEYWORDS["other"].split())
    formats = rng.choice([_UNAMBIGUOUS_FORMATS, _AMBIGUOUS_FORMATS, None])
    if formats is None:
        return (
            None,
            rng.choice(["", other_keyword]),
            _filled(rng.choice(_HARD_NEGATIVE_FORMATS), rng),
        )
    kind, fmt = _choose_format(formats, rng)
    kind_keyword = rng.choice(CONTEXT_KEYWORDS[kind].split())
    value = _filled(fmt, rng)
    keyword = rng.choice(["", "", kind_keyword, kind_keyword, other_keyword])
    if formats is _AMBIGUOUS_FORMATS:
        return kind if keyword == kind_keyword else None, keyword, value
    has_non_pii_context = keyword == other_keyword and kind in ("phone", "ssn")
    return (
        None if has_non_pii_context else kind,
        keyword,
        _with_check_digits(kind, value),
    )


def _choose_format(formats: dict[str, tuple[str, ...]], rng: Random) -> tuple[str, str]:
    return rng.choice([(kind, fmt) for kind in formats for fmt in formats[kind]])


def _filled(fmt: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(digits),
        "N": lambda: rng.choice(digits[2:]),
        "X": lambda: f"{rng.randrange(16):x}",
        "B": lambda: str(rng.randrange(256)),
        "L": lambda: rng.choice(ascii_uppercase),
        "W": lambda: _random_word(rng),
        "D": lambda: f"{rng.randint(1, 28):02d}",
        "M": lambda: f"{rng.randint(1, 12):02d}",
        "Y": lambda: str(rng.randint(1930, 2025)),
    }
    return "".join(generators[char]() if char in generators else char for char in fmt)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        return value[:-1] + str(
            -luhn_remainder("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02d}{value[4:]}"
    return value


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))


def _random_filler(rng: Random) -> str:
    return "".join(f"{_random_word(rng)} " for _ in range(rng.randrange(7)))
