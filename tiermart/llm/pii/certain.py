"""Rule-based detection of PII identifiable by format alone. These spans are always redacted."""

import re
from collections.abc import Iterator
from typing import NamedTuple

# All span kinds, in tie-break order for spans with the same start offset.
KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "birth_date", "secret")
CERTAIN_KINDS = KINDS[:4]

_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_HERE = re.compile(_EMAIL)
# The lookbehinds don't change the matches; they avoid retrying at every character of a long run.
_NEXT_EMAIL = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span with zero-based code point offsets. `end` is exclusive."""

    kind: str
    start: int
    end: int


def listing_order(span: tuple) -> tuple[int, int]:
    """Return the sort key that orders spans by start offset, then by kind."""
    return span[1], KINDS.index(span[0])


def digits_of(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return _NOT_DIGITS.sub("", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(text: str) -> bool:
    """Return whether the digits have a valid card number length and Luhn checksum."""
    return 12 <= len(digits := digits_of(text)) <= 19 and passes_luhn(digits)


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_phone(text: str) -> bool:
    return 9 <= len(digits_of(text)) <= 15


def find_certain_spans(text: str, start: int, end: int) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind that pass validation.

    `start` and `end` must be line boundaries.
    """
    pos = start if text.find("@", start, end) >= 0 else end
    while match := _EMAIL_HERE.match(text, pos, end) or _NEXT_EMAIL.search(
        text, pos, end
    ):
        yield Span("email", *match.span())
        pos = match.end()
    rules = ("ip", _IP, _is_ip), ("card", _CARD, is_card), ("phone", _PHONE, _is_phone)
    for kind, pattern, is_valid in rules:
        for match in pattern.finditer(text, start, end):
            if is_valid(match[0]):
                yield Span(kind, *match.span())
