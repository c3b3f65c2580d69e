"""Patterns and checksums for formats that count as PII regardless of context."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

CERTAIN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN_KINDS, "ssn", "iban")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span of a given ``kind``, covering code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


def certain_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, card numbers and international phone numbers, in that order.

    For each kind, take the leftmost non-overlapping matches and drop those that fail validation.
    """
    rules = (
        ("ip", _DOTTED, is_ipv4),
        (
            "card",
            _GROUPED_DIGITS,
            lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
        ),
        ("phone", _INTERNATIONAL, lambda v: 10 <= len(extract_digits(v)) <= 15),
    )
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in rules:
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def extract_digits(value: str) -> str:
    """Return the ASCII digits in ``value``."""
    return _NOT_DIGITS.sub("", value)


def is_ipv4(value: str) -> bool:
    """Return whether ``value`` is four dot-separated octets, each from 0 to 255."""
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return len(octets) == 4 and all(
        len(o) == 3 and o.isdigit() and o <= "255" for o in octets
    )


def passes_luhn(value: str) -> bool:
    """Return whether the digits of ``value`` pass the Luhn checksum used by payment cards."""
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the mod-97 checksum of ``value``, which is 1 for a valid IBAN."""
    compact = re.sub(r"[^0-9A-Z]", "", value)
    return (
        int("0" + "".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
        % 97
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning left from each ``@``; a regex would be quadratic on long words."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
        if start < match.start():
            yield Span("email", start, match.end())
            min_start = match.end()
        else:
            min_start = match.start() + 1
