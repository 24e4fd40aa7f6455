"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped,
and its substrings are not retried.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC_CANDIDATE = re.compile(r"[+0-9][+0-9 ().-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span given by code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return all matching spans, in ``PATTERN_KINDS`` order and then by start offset."""
    spans = list(_find_emails(text))
    candidates = [candidate.span() for candidate in _NUMERIC_CANDIDATE.finditer(text)]
    numeric_rules = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in numeric_rules:
        matches = (
            match for bounds in candidates for match in pattern.finditer(text, *bounds)
        )
        spans += (Span(kind, *match.span()) for match in matches if is_valid(match[0]))
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each domain; a forward scan is quadratic on long words."""
    lower_bound = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = lower_bound + len(
            text[lower_bound : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        lower_bound = domain.start()
        if start < domain.start():
            yield Span("email", start, lower_bound := domain.end())


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(match) if digit.isdigit()]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 8 <= sum(map(str.isdigit, match)) <= 15
