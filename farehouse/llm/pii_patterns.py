"""Rule-based PII detection using regular expressions and validation checks."""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NOT_DIGIT = re.compile(r"[^0-9]")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Match only at the start of a run of local-part characters to avoid quadratic rescanning.
_EMAIL_AT_RUN = re.compile(rf"(?<![A-Za-z0-9._%+-]){EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII entity's kind and code point offsets (end exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used for payment card numbers."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an alphanumeric IBAN, which is 1 if it is valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield spans for emails, IPv4 addresses, cards and international phone numbers, in that order.

    Matches of each kind are leftmost and non-overlapping. A match that fails validation is
    discarded without retrying its substrings.
    """
    position = 0 if "@" in text else len(text)
    while match := EMAIL.match(text, position) or _EMAIL_AT_RUN.search(text, position):
        yield Span("email", *match.span())
        position = match.end()
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 16 <= len(digits := extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 8 <= len(extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())
