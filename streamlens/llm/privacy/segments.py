"""Candidate PII segments and their segment-level features.

Entities have a maximum length and never span lines. Each segment generated here contains an anchor:
a digit, an at sign, or the value after a keyword such as "password". Runs of capitalised words need
no anchor and are handled in :mod:`streamlens.llm.privacy.names`.
"""

import ipaddress
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import regex

from streamlens.llm.privacy.patterns import (
    extract_digits,
    passes_luhn,
    match_pattern_kinds,
)

MAX_TOKENS = 20
MAX_WORDS = 8
MAX_CHARACTERS = 100
CONTEXT_CHARACTERS = 40

# Gazetteers of honorifics, common given names and street types.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Madame Monsieur Sr Sra".split()
GIVEN_NAMES = """
    Ahmed Alice Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma Fatima Giulia Hans
    Hiroshi Ivan James Jane Jennifer Jessica John José Joseph Juan Julia Klaus Laura Linda Lucas
    Maria Marie Mary Michael Mohammed Olga Patricia Paul Peter Pierre Priya Richard Robert Sarah
    Sophie Susan Thomas William
""".split()
STREET_WORDS = """
    avenida avenue boulevard calle drive gasse lane platz road rue strasse straße street via weg
""".split()

# The last character of each match is in an anchor token. Also compatible with Arrow's regex engine.
ANCHOR = "|".join(
    [
        r"[0-9@]",
        r"[\[(]at[\])]",
        r"""(?i:password|token|secret|key)["']? ?[:=] ?["']?[A-Za-z0-9]""",
    ]
)

_ANCHOR_RE = regex.compile(ANCHOR)
_TOKENS = regex.compile(r"[\p{L}\p{N}]+|\S")


class Segment(NamedTuple):
    """A candidate span ``[start, end)``. An adjacent segment would start at offset ``after``."""

    start: int
    end: int
    after: int
    features: list[str]


class _Token(NamedTuple):
    text: str
    start: int
    end: int


class _Form(NamedTuple):
    """Word-shape features of a token or segment. Use :meth:`before` to concatenate two forms."""

    shape: str
    layout: str
    n_digits: int
    has_street_word: bool

    def before(self, separator: str, other: "_Form") -> "_Form":
        return _Form(
            self.shape + separator + other.shape,
            self.layout + separator + other.layout,
            self.n_digits + other.n_digits,
            self.has_street_word or other.has_street_word,
        )


def make_segment(text: str, start: int, end: int, features: list[str]) -> Segment:
    return Segment(start, end, end + text.startswith(" ", end), features)


def anchored_segments(text: str) -> Iterator[Segment]:
    """Yield the candidate segments that contain an anchor, ordered by end offset."""
    radius = MAX_CHARACTERS + CONTEXT_CHARACTERS
    anchors = []
    for match in _ANCHOR_RE.finditer(text):
        offset = match.end() - 1
        if anchors and (
            offset - anchors[-1] > 2 * radius or "\n" in text[anchors[-1] : offset]
        ):
            yield from _iter_segments(text, anchors, radius)
            anchors = []
        anchors.append(offset)
    if anchors:
        yield from _iter_segments(text, anchors, radius)


def _iter_segments(text: str, anchors: list[int], radius: int) -> Iterator[Segment]:
    matches = _TOKENS.finditer(text, max(0, anchors[0] - radius), anchors[-1] + radius)
    tokens = [_Token(match[0], *match.span()) for match in matches]
    memoize = lru_cache(2 * MAX_TOKENS)
    get_form = memoize(lambda i: _token_form(tokens[i].text))
    get_left_context = memoize(lambda i: _left_context_features(text, tokens, i))
    min_idx = 0
    anchor_token_idx = -1
    n_anchors_seen = 0
    for last_idx, token in enumerate(tokens):
        if last_idx and _is_barrier(text, tokens[last_idx - 1], token):
            min_idx = last_idx
        while n_anchors_seen < len(anchors) and anchors[n_anchors_seen] < token.end:
            anchor_token_idx = last_idx
            n_anchors_seen = n_anchors_seen + 1
        if anchor_token_idx < min_idx or not token.text.isalnum():
            continue
        form = get_form(last_idx)
        right_boundary = _classify_boundary(text[token.end : token.end + 2])
        right_features = [
            f"ends {token.text if token.text.isalpha() else form.shape}",
            f"right {right_boundary}",
        ]
        for first_idx in range(
            last_idx, max(min_idx, last_idx - MAX_TOKENS + 1) - 1, -1
        ):
            first_token = tokens[first_idx]
            if first_idx < last_idx:
                form = get_form(first_idx).before(
                    text[first_token.end : tokens[first_idx + 1].start], form
                )
            if (
                form.shape.count(" ") >= MAX_WORDS
                or token.end - first_token.start > MAX_CHARACTERS
            ):
                break
            if first_idx <= anchor_token_idx and (
                first_token.text.isalnum() or first_token.text in "+("
            ):
                cue, left_boundary, left_features = get_left_context(first_idx)
                features = _segment_features(
                    text[first_token.start : token.end], first_token.text, form, cue
                )
                features += [
                    *left_features,
                    *right_features,
                    f"stands alone {'glued' not in left_boundary + right_boundary}",
                ]
                yield make_segment(text, first_token.start, token.end, features)


def _is_barrier(text: str, left: _Token, right: _Token) -> bool:
    """Return whether the gap between two tokens is one that no entity can span.

    Any whitespace other than a single space, such as a line break, is a barrier. So is a space
    next to a lowercase word, unless it follows a closing bracket or precedes an opening one.
    """
    gap = text[left.end : right.start]
    if gap != " ":
        return bool(gap)
    has_lowercase_word = any(
        token.text.isalpha() and token.text.islower() for token in (left, right)
    )
    return has_lowercase_word and left.text not in "])" and right.text not in "[("


def _segment_features(
    span_text: str, first_token: str, form: _Form, cue: str
) -> list[str]:
    """Return segment-level features: shape, length and the format checks that pass."""
    shape = form.shape
    n_digits = form.n_digits
    char_classes = "".join(sorted(set(form.shape)))
    features = [
        "bias",
        f"shape {shape}",
        f"layout {form.layout}",
        f"classes {char_classes} size {min(len(span_text) // 4, 8)}",
        f"classes {char_classes} digits {min(n_digits, 24)}",
        f"cue {cue} classes {char_classes}",
    ]
    if shape == "9.9.9.9" or "@" in char_classes or shape[0] == "+":
        features += match_pattern_kinds(span_text)
    if (
        13 <= n_digits <= 19
        and char_classes.strip(" -") == "9"
        and passes_luhn(extract_digits(span_text))
    ):
        features += ["luhn", f"luhn {form.layout}"]
    if shape[0] == "x" and _is_iban(span_text.replace(" ", "")):
        features.append("iban")
    if shape.count(":") >= 2 and _is_ip_address(span_text):
        features.append("ipv6")
    if ("[at]" in span_text or "(at)" in span_text) and (
        "." in span_text or "dot" in span_text
    ):
        features.append("spelled at")
    if shape[0] == "A" and first_token in GIVEN_NAMES:
        features.append(f"given name {shape}")
    if form.has_street_word:
        features.append(f"street {shape}")
    return features


def _left_context_features(
    text: str, tokens: list[_Token], first_idx: int
) -> tuple[str, str, list[str]]:
    """Return the preceding word, left boundary type and features for a segment's first token."""
    first_token = tokens[first_idx]
    left_context = [
        token.text.lower() for token in tokens[max(0, first_idx - 4) : first_idx]
    ]
    cue, earlier_cue = [*filter(str.isalpha, reversed(left_context)), "", ""][:2]
    left_boundary = _classify_boundary(
        text[max(0, first_token.start - 2) : first_token.start][::-1]
    )
    prefix = (
        first_token.text[:4]
        if first_token.text[0].isalpha()
        else _token_shape(first_token.text)
    )
    features = [
        f"starts {prefix}",
        f"left {left_boundary}",
        f"cue {cue}",
        f"earlier cue {earlier_cue}",
    ]
    return cue, left_boundary, features


def _token_form(token: str) -> _Form:
    shape = _token_shape(token)
    layout = f"<{len(token)}>" if shape == "9" else shape
    is_street = token.isalpha() and token.lower().endswith(tuple(STREET_WORDS))
    return _Form(shape, layout, len(extract_digits(token)), is_street)


def _token_shape(token: str) -> str:
    if token.isdigit():
        return "9"
    if token.isalpha():
        return "a" if token.islower() else "A" if token.istitle() else "U"
    return "x" if token.isalnum() else token


def _classify_boundary(context: str) -> str:
    """Classify a boundary by whether the adjacent text looks like a continuation of the segment.

    ``context`` holds up to two characters beyond the boundary, nearest first.
    """
    first_char, second_char = context.ljust(2)
    second_shape = (
        _token_shape(second_char)
        if second_char.isalnum() or second_char in "()[]"
        else ""
    )
    if first_char.isspace():
        return f"space {second_shape}"
    is_continuation = first_char.isalnum() or second_char.isalnum() or first_char == "+"
    return (
        f"glued {_token_shape(first_char)}{second_shape}" if is_continuation else "sign"
    )


def _is_iban(text: str) -> bool:
    if not (
        len(text) >= 15 and text.isascii() and text.isalnum() and text[:2].isupper()
    ):
        return False
    return int("".join(str(int(char, 36)) for char in text[4:] + text[:4])) % 97 == 1


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True
