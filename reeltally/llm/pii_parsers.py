"""Parsers that expand an anchor into a PII span and validate it.

Each parser takes the text, the anchor's start (`at`) and exclusive end (`after`), and the end of its
previous match (`floor`). It returns None if there is no candidate. Otherwise the matched span is
consumed, whether or not it is valid.
"""

from __future__ import annotations

import ipaddress
import re
import string
from typing import NamedTuple


class Match(NamedTuple):
    start: int
    end: int
    valid: bool = True


# Characters allowed when expanding a match.
_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters + string.digits)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_HOST_LABEL_CHARS = _ALPHANUMERIC | set("-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("._~%!$&*+,;=:-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_SECRET_CHARS = _ALPHANUMERIC | set("!#$%&*+-./=?@^_~")

# Separators between a keyword and its value, as in "account no.: " and 'token = "'.
_LABEL_END_PATTERN = re.compile(
    r"(?i)\.?(?: (?:number|num|no|nr)\.?)? {0,3}[:#=]? {0,3}"
)
_ASSIGNMENT_PATTERN = re.compile(r"""["']? {0,3}[:=] {0,3}["']?""")

# Formats of values that follow or precede a keyword.
_IBAN_PATTERN = re.compile(
    r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
)
_SSN_PATTERN = re.compile(r"([0-9]{3})[ -]?([0-9]{2})[ -]?([0-9]{4})\b")
_ADDRESS_PREFIX_PATTERN = re.compile(r"\b[0-9]{1,5}(?: [A-Z][a-z]{1,19}){1,3} \Z")

_MAX_IPV6_LENGTH = 39
_MAX_ADDRESS_PREFIX_LENGTH = 70


def email(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse an email address around an at-sign: a local part and a host of two or more labels."""
    start = _run_start(text, at, _EMAIL_LOCAL_CHARS, floor)
    end = _groups_end(text, after, _HOST_LABEL_CHARS, ".")
    return Match(start, end) if start < at and "." in text[after:end] else None


def ip(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse an IPv4 address around a dot followed by a digit; valid if no octet exceeds 255."""
    start = _run_start(text, at, _DIGITS, floor)
    end = _groups_end(text, start, _DIGITS, ".", most=4)
    octets = [octet.lstrip("0").zfill(3) for octet in text[start:end].split(".")]
    if len(octets) < 4:
        return None
    return Match(
        start, end, all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def card(text: str, at: int, after: int, floor: int) -> Match:
    """Parse all consecutive digit groups as a card number; valid if 14 to 19 digits pass Luhn."""
    end = _groups_end(text, at, _DIGITS, " -")
    digits = _extract_digits(text[at:end])
    checksum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return Match(at, end, 14 <= len(digits) <= 19 and checksum % 10 == 0)


def phone(text: str, at: int, after: int, floor: int) -> Match:
    """Parse an international phone number starting at a plus sign; valid with 10 to 15 digits."""
    end = _phone_number_end(text, at + 1)
    return Match(at, end, 10 <= len(_extract_digits(text[at:end])) <= 15)


def local_phone(text: str, at: int, after: int, floor: int) -> Match:
    """Parse a phone number without a country code after a keyword; valid with 7 to 15 digits."""
    start = _LABEL_END_PATTERN.match(text, after).end()
    end = _phone_number_end(text, start)
    return Match(start, end, 7 <= len(_extract_digits(text[start:end])) <= 15)


def login(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse the username and password between a URL's scheme and host."""
    end = _run_end(text, after, _USER_INFO_CHARS)
    return Match(after, end) if end > after and text.startswith("@", end) else None


def ipv6(text: str, at: int, after: int, floor: int) -> Match:
    """Parse a standalone, well-formed IPv6 address of three or more explicit groups at a colon."""
    start = _run_start(text, at, _IPV6_CHARS, floor)
    end = _run_end(text, at, _IPV6_CHARS)
    address = text[start:end]
    adjacent_chars = text[start - 1 : start] + text[end : end + 1]
    is_candidate = (
        len(address) <= _MAX_IPV6_LENGTH
        and sum(map(bool, address.split(":"))) >= 3
        and not any(map(str.isalnum, adjacent_chars))
    )
    try:
        return Match(
            start, end, is_candidate and ipaddress.ip_address(address).version == 6
        )
    except ValueError:
        return Match(start, end, False)


def street(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse a house number and capitalized street name ending in a suffix such as "Street"."""
    prefix = _ADDRESS_PREFIX_PATTERN.search(
        text, max(floor, at - _MAX_ADDRESS_PREFIX_LENGTH), at
    )
    return (
        Match(prefix.start(), after, not text[after : after + 1].isalpha())
        if prefix
        else None
    )


def iban(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse an IBAN after a keyword; valid if it passes the mod-97 check."""
    match = _IBAN_PATTERN.match(text, _LABEL_END_PATTERN.match(text, after).end())
    if not match:
        return None
    normalized = match[0].replace(" ", "")
    digits = "".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4])
    return Match(*match.span(), int(digits) % 97 == 1)


def account(text: str, at: int, after: int, floor: int) -> Match:
    """Parse an account number after a keyword; valid with 7 to 20 digits."""
    start = _LABEL_END_PATTERN.match(text, after).end()
    end = _groups_end(text, start, _DIGITS, " -")
    return Match(start, end, 7 <= len(_extract_digits(text[start:end])) <= 20)


def ssn(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse a US Social Security number after a keyword; invalid if any part is never issued."""
    match = _SSN_PATTERN.match(text, _LABEL_END_PATTERN.match(text, after).end())
    if not match:
        return None
    area, group, serial = map(int, match.groups())
    return Match(
        *match.span(), 0 < area < 900 and area != 666 and group > 0 and serial > 0
    )


def secret(text: str, at: int, after: int, floor: int) -> Match | None:
    """Parse a secret assigned to a keyword; valid with 8 or more characters including a digit."""
    assignment = _ASSIGNMENT_PATTERN.match(text, after)
    if not assignment:
        return None
    start = assignment.end()
    value = text[start : _run_end(text, start, _SECRET_CHARS)].rstrip(".")
    return Match(
        start, start + len(value), len(value) >= 8 and not _DIGITS.isdisjoint(value)
    )


def _run_start(text: str, at: int, allowed_chars: frozenset[str], floor: int) -> int:
    while at > floor and text[at - 1] in allowed_chars:
        at -= 1
    return at


def _run_end(text: str, at: int, allowed_chars: frozenset[str]) -> int:
    while at < len(text) and text[at] in allowed_chars:
        at += 1
    return at


def _groups_end(
    text: str,
    at: int,
    allowed_chars: frozenset[str],
    separators: str,
    most: int | None = None,
) -> int:
    """Return the end offset of up to `most` runs of allowed characters joined by single separators."""
    end = _run_end(text, at, allowed_chars)
    num_groups = 1
    while num_groups != most and at < end < len(text) - 1:
        if text[end] not in separators or text[end + 1] not in allowed_chars:
            break
        end = _run_end(text, end + 1, allowed_chars)
        num_groups = num_groups + 1
    return end


def _phone_number_end(text: str, at: int) -> int:
    return _run_start(
        text, _run_end(text, at, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, at
    )


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]
