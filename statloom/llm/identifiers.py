"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) in a text in linear time."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every position in a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile(r"[^0-9]")
# Luhn checksum lookup table: the digit sum of 2 * d for each digit d.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


class Span(NamedTuple):
    """A text span in code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost matches that pass validation, by start and then kind. Kinds may overlap."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return sorted(spans, key=lambda span: span.start)


def normalise_identifier(kind: str, written: str) -> str:
    """Return the canonical form of an identifier, prefixed with its kind."""
    return f"{kind}:{_extract_digits(written) if kind in ('card', 'phone') else written.lower()}"


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning backwards from each domain; scanning forwards from every letter would be quadratic."""
    scan_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = scan_start + len(text[scan_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield Span("email", start, domain.end())
            scan_start = domain.end()
        else:
            scan_start = domain.start()


def _extract_digits(written: str) -> str:
    return _NON_DIGIT.sub("", written)


def _is_ip(written: str) -> bool:
    octets = (octet.lstrip("0") for octet in written.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(written: str) -> bool:
    digits = _extract_digits(written)
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(map(int, digits[::-2]))
        + sum(_LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def _is_phone(written: str) -> bool:
    return 10 <= len(_extract_digits(written)) <= 15
