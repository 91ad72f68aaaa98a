"""Regex-based detection of PII that can be identified by its format alone."""

from collections.abc import Callable
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """An entity span with zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _has_valid_octets(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card_number(text: str) -> bool:
    digits = extract_digits(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


# Regex and validator for each entity kind. The lookbehinds do not affect the matches; they avoid
# retrying a long run of letters or digits at every offset.
PATTERNS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _has_valid_octets),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches per kind, dropping any that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def match_pattern_kinds(text: str) -> list[str]:
    """Return the entity kinds for which ``text`` is a valid full match."""
    return [
        kind
        for kind, (pattern, is_valid) in PATTERNS.items()
        if pattern.fullmatch(text) and is_valid(text)
    ]
