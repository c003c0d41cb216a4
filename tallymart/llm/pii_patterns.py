"""Regexes and validators for PII: emails, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Iterator

import regex

Span = tuple[str, int, int]

# Anchor each match to the start of a run of its leading character class, or to the end of the
# previous match. This keeps the search linear on long runs that do not match.
EMAIL_PATTERN = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield ``(kind, start, end)`` for each valid match, ordered by kind and then by start.

    Each kind is searched independently for leftmost, non-overlapping matches. A match that fails
    validation is dropped, and its substrings are not retried.
    """
    detectors = (
        ("email", "@", EMAIL_PATTERN, bool),
        ("ip", ".", IP_PATTERN, is_ip),
        ("card", "", CARD_PATTERN, is_card),
        ("phone", "+", PHONE_PATTERN, is_phone),
    )
    for kind, required_substring, pattern, is_valid in detectors:
        for match in pattern.finditer(text) if required_substring in text else ():
            if is_valid(match[0]):
                yield kind, match.start(), match.end()


def is_ip(match: str) -> bool:
    """Return whether every octet is at most 255."""
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_card(match: str, min_digits: int = 16) -> bool:
    """Return whether the match has ``min_digits`` to 19 digits and passes the Luhn check."""
    digits = _extract_digits(match)[::-1]
    if not min_digits <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def is_phone(match: str) -> bool:
    """Return whether the match has 8 to 15 digits."""
    return 8 <= len(_extract_digits(match)) <= 15


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)
