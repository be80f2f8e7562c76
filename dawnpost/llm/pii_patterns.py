"""Regex detection of fixed-format PII: email and IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled range of code points in a text; `end` is exclusive."""

    kind: str
    start: int
    end: int


KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and anchoring matches to the start of a character run keep scans linear.
_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_BOUNDARY_PATTERN = re.compile(
    r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN.pattern
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping any that fail validation."""
    return [span for kind in KINDS for span in spans_of_kind(kind, text)]


def spans_of_kind(kind: str, text: str, offset: int = 0) -> list[Span]:
    """Return validated matches of one kind, where `text` starts at `offset` in a longer text."""
    match kind:
        case "email":
            matches = _find_emails(text) if "@" in text else ()
        case "ip":
            matches = (
                m
                for m in _IP_PATTERN.finditer(text)
                if all(map(_is_valid_octet, m[0].split(".")))
            )
        case "card":
            matches = (
                m
                for m in _CARD_PATTERN.finditer(text)
                if _is_valid_card_number(_extract_digits(m[0]))
            )
        case "phone":
            matches = (
                m
                for m in _PHONE_PATTERN.finditer(text)
                if 9 <= len(_extract_digits(m[0])) <= 15
            )
    return [Span(kind, offset + m.start(), offset + m.end()) for m in matches]


def _find_emails(text: str) -> Iterator[re.Match]:
    end = 0
    # An address can start inside a character run only if it directly follows the previous match.
    while match := _EMAIL_PATTERN.match(text, end) or _EMAIL_AT_BOUNDARY_PATTERN.search(
        text, end
    ):
        yield match
        end = match.end()


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_octet(digits: str) -> bool:
    return not digits[:-3].strip("0") and int(digits[-3:]) <= 255


def _is_valid_card_number(digits: list[int]) -> bool:
    """Return whether the number has 13 to 19 digits and a valid Luhn checksum."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0
