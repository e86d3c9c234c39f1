"""Extract PII spans from a single text: strict pattern matches, and candidates for a model to score.

Every pattern here runs in time linear in the text length.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

from marketloom.llm.boosting import LEVELS

KINDS = EMAIL, IP, CARD, PHONE, SECRET = ("email", "ip", "card", "phone", "secret")
STRICT_KINDS = (EMAIL, IP, CARD, PHONE)

# Context keywords that indicate each PII kind, followed by those that indicate a non-PII number.
CUES = {
    EMAIL: {
        "email",
        "mail",
        "mailto",
        "contact",
        "write",
        "reach",
        "correo",
        "courriel",
    },
    IP: {
        "ip",
        "ipv4",
        "ipv6",
        "address",
        "host",
        "server",
        "client",
        "gateway",
        "login",
    },
    CARD: {
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "cvv",
        "expires",
        "carte",
        "karte",
        "tarjeta",
    },
    PHONE: {
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    },
    SECRET: {
        "token",
        "key",
        "apikey",
        "secret",
        "password",
        "passwd",
        "pwd",
        "bearer",
        "auth",
        "credential",
    },
}
OTHER_NUMBER_CUES = {
    "order",
    "invoice",
    "isbn",
    "version",
    "build",
    "serial",
    "tracking",
    "id",
    "total",
    "sku",
    "ref",
}
OTHER_NUMBER_CUES |= {"commit", "checksum", "hash", "uuid"}
CONTEXT_CHARS = 32

# The optional group lets the regex consume a word without '@' once, instead of rescanning from each character.
_STRICT_EMAIL = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_STRICT_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_STRICT_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_STRICT_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_DIGITS = re.compile(r"[0-9]+")
_DIGIT_CHAIN = re.compile(r"[0-9]++(?:[ ()./-]{1,3}[0-9]++)*+")
_IPV6 = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_AT = re.compile(r"@|[\[({ ](?:at|AT)[\])} ]")
_DOT = r"(?:\.| ?[\[({](?:dot|DOT|\.)[\])}] ?| (?:dot|DOT|\.) )"
_LOCAL_PART = re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64} ?\Z")
_FIRST_LABEL = re.compile(r" ?[\w-]{1,63}+")
_NEXT_LABEL = re.compile(_DOT + r"[\w-]{1,63}+")
_OPAQUE = re.compile(r"(?<![\w+/-])[\w+/-]{16,}+={0,2}", re.ASCII)
_ASSIGNED = re.compile(r"""[:=] ?["']?([^\s"',;]{8,128}+)""")
_WORD = re.compile(r"\w+")
_CUE = re.compile(r"[^\W_]+")
_RUN_OF_ONE_CLASS = re.compile("[a-z]+|[A-Z]+|[0-9]+")
_MAX_GROUPS = 7


class Span(NamedTuple):
    """A PII kind and its half-open range [``start``, ``end``) of code point offsets."""

    kind: str
    start: int
    end: int


def strict_spans(text: str) -> list[Span]:
    """Return the leftmost matches of each strict pattern that pass validation, sorted by kind and start."""
    spans = []
    if "@" in text:
        spans += [
            Span(EMAIL, *match.span())
            for match in _STRICT_EMAIL.finditer(text)
            if match[1]
        ]
    if first_digit := _DIGITS.search(text):
        for kind, pattern in (
            (IP, _STRICT_IP),
            (CARD, _STRICT_CARD),
            (PHONE, _STRICT_PHONE),
        ):
            matches = pattern.finditer(text, max(0, first_digit.start() - 1))
            spans += [
                Span(kind, *match.span())
                for match in matches
                if _is_valid_match(kind, _DIGITS.findall(match[0]))
            ]
    return spans


def candidate_spans(text: str) -> Iterator[Span]:
    """Yield overlapping candidates: obfuscated emails, IPv6 addresses, plausible digit sequences and secrets."""
    for at_match in _AT.finditer(text):
        yield from _email_candidates(text, at_match)
    if ":" in text:
        yield from (Span(IP, *match.span()) for match in _IPV6.finditer(text))
    for chain in _DIGIT_CHAIN.finditer(text):
        yield from _number_candidates(
            text, [group.span() for group in _DIGITS.finditer(text, *chain.span())]
        )
    yield from _secret_candidates(text)


def span_features(text: str, span: Span) -> list[int]:
    """Encode a candidate's format and context as small integer features."""
    kind, start, end = span
    value = text[start:end]
    before = text[max(0, start - CONTEXT_CHARS) : start]
    after = text[end : end + CONTEXT_CHARS]
    groups = _DIGITS.findall(value)
    tokens = _WORD.findall(value)
    lengths = [len(token) for token in tokens]
    digits = "".join(groups)
    separators = _WORD.split(value)[1:-1] or [""]
    words_before = _CUE.findall(before.lower())[::-1]
    words_after = _CUE.findall(after.lower())
    format_features = [
        *(kind == other for other in KINDS),
        _is_valid_match(kind, groups),
        len(value),
        len(digits),
        int(digits[0]) if digits else 10,
        len(tokens),
        *(
            lengths[0],
            lengths[len(lengths) // 2],
            lengths[-1],
            min(lengths),
            max(lengths),
        ),
        tokens[-1].isalpha() and tokens[-1].islower(),
        len(set(separators)),
        *map(value.count, " .-/:@+[{"),
        value.count("(") + 2 * value.count(")"),
        value.lower().count("dot"),
        sum(map(str.isupper, value)),
        len(_RUN_OF_ONE_CLASS.findall(value)),
    ]
    context_features = [
        _character_class(before[-1:]),
        _character_class(after[:1]),
        _character_class(before.rstrip(" ()./-")[-1:]),
        _character_class(after.lstrip(" ()./-")[:1]),
        before.endswith(separators[0])
        and before.removesuffix(separators[0])[-1:].isdigit(),
        after.startswith(separators[-1])
        and after.removeprefix(separators[-1])[:1].isdigit(),
        bool(_NEXT_LABEL.match(after)),
        before.rstrip(" \"'").endswith(("=", ":")),
        _distance_to(CUES[kind], words_before),
        _distance_to(CUES[kind], words_after),
        _distance_to(OTHER_NUMBER_CUES, words_before),
    ]
    return [
        min(int(feature), LEVELS - 1) for feature in format_features + context_features
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    values = [int(digit) for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(2 * value - 9 * (value > 4) for value in values[1::2])
    ) % 10 == 0


def _is_valid_match(kind: str, groups: list[str]) -> bool:
    n_digits = sum(map(len, groups))
    if kind == IP:
        return len(groups) == 4 and all(
            int(group.lstrip("0")[:4] or 0) <= 255 for group in groups
        )
    if kind == CARD:
        return 13 <= n_digits <= 19 and passes_luhn("".join(groups))
    return kind == PHONE and 9 <= n_digits <= 15


def _email_candidates(text: str, at_match: re.Match) -> Iterator[Span]:
    """Yield one candidate ending at each domain label after the first."""
    label = _FIRST_LABEL.match(text, at_match.end())
    ends = []
    while (
        label
        and len(ends) < _MAX_GROUPS
        and (label := _NEXT_LABEL.match(text, label.end()))
    ):
        ends.append(label.end())
    if ends and (
        local_part := _LOCAL_PART.search(
            text, max(0, at_match.start() - 65), at_match.start()
        )
    ):
        yield from (Span(EMAIL, local_part.start(), end) for end in ends)


def _number_candidates(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    for first, (start, _) in enumerate(groups):
        n_digits = 0
        for count, (group_start, end) in enumerate(
            groups[first : first + _MAX_GROUPS], 1
        ):
            n_digits += end - group_start
            if count == 4 and n_digits <= 12 and text.count(".", start, end) == 3:
                yield Span(IP, start, end)
            if 13 <= n_digits <= 19:
                yield Span(CARD, start, end)
            if 7 <= n_digits <= 15:
                yield Span(PHONE, start - (text[start - 1 : start] in ("+", "(")), end)


def _secret_candidates(text: str) -> Iterator[Span]:
    """Yield long opaque tokens and assigned values, excluding plain words and numbers."""
    offsets = {match.span() for match in _OPAQUE.finditer(text)} | {
        match.span(1) for match in _ASSIGNED.finditer(text)
    }
    for start, end in sorted(offsets):
        runs = _RUN_OF_ONE_CLASS.findall(text, start, end)
        if (
            len(runs) > 1
            and not all(map(str.isdigit, runs))
            and not all(map(str.islower, runs[1:]))
        ):
            yield Span(SECRET, start, end)


def _character_class(character: str) -> int:
    """Return 0 for whitespace or an empty string, 1 for a letter, 2 for a digit, and 3 or more for anything else."""
    if not character.strip():
        return 0
    return (
        1
        if character.isalpha()
        else 2 if character.isdigit() else 4 + ",:.-/+()".find(character)
    )


def _distance_to(cues: set[str], words: list[str]) -> int:
    return next(
        (distance for distance, word in enumerate(words) if word in cues), LEVELS
    )
