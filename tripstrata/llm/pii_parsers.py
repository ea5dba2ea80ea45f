"""Trigger strings and span parsers for each PII type.

Each parser takes the text, the earliest offset a span may start at (``floor``), and the start and
end offsets of a trigger match.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Collection
from typing import NamedTuple


class Candidate(NamedTuple):
    """A span that matches a PII pattern. It is not parsed again, even if it fails validation."""

    start: int
    end: int
    is_valid: bool = True


class Parser(NamedTuple):
    """A PII type's lowercase triggers and the function that expands a trigger match to a span."""

    cues: Collection[str]
    expand: Callable[[str, int, int, int], Candidate | None]


_DIGITS = frozenset(string.digits)
_EMAIL_LOCAL_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX = frozenset(string.hexdigits)

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4 = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IPV6_GROUPS = re.compile(r"[0-9A-Fa-f]*+(?::{1,2}[0-9A-Fa-f]++)++")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ACCOUNT = re.compile(
    r"\.?(?i: ?(?:number|no\.?|nr\.?|id))? ?[:#]? ?([A-Z]{0,2}[0-9](?:[ -]?[0-9]){6,19})\b"
)
_URL_CREDENTIALS = re.compile(r"([^\s/@:]*+:[^\s/@]++)@")
_CONTACT = re.compile(r"(\+?[A-Za-z0-9][A-Za-z0-9().-]{3,62}[A-Za-z0-9])")
_HANDLE = re.compile(r"(?<![\w.])(@[A-Za-z0-9_]{2,30})(?![\w(]|\.\w)")
_HANDLE_CUE = re.compile(r"(?i)\b(?:twitter|instagram|tiktok|telegram|follow|dm)\b")
_SECRET_ASSIGNMENT = re.compile(
    r"""["']? ?[:=] ?["']?([A-Za-z0-9+/_@#$%^&*!~=.-]{7,}[A-Za-z0-9+/=!])"""
)
_AWS_ACCESS_KEY_ID = re.compile(r"\b(A[KS]IA[A-Z0-9]{16})\b")
_STREET_ADDRESS_PREFIX = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+\.?){1,3}\Z")
_STREET_SUFFIX = re.compile(r" (?:Street|Avenue|Road|Boulevard|Lane|Drive)\b")
# Number of characters before a trigger to search for context.
_CONTEXT_CHARS = 64


def _parse_email(text: str, floor: int, start: int, end: int) -> Candidate | None:
    span_start = _find_run_start(text, floor, start, _EMAIL_LOCAL_CHARS)
    domain = _DOMAIN.match(text, end)
    return (
        Candidate(span_start, domain.end()) if domain and span_start < start else None
    )


def _parse_ipv4(text: str, floor: int, start: int, end: int) -> Candidate:
    match = _IPV4.match(text, start)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    in_range = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    return Candidate(*match.span(), len(octets) == 4 and in_range)


def _parse_card(text: str, floor: int, start: int, end: int) -> Candidate:
    match = _DIGIT_RUN.match(text, start)
    digits = match[0].replace(" ", "").replace("-", "")
    return Candidate(*match.span(), 16 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(text: str, floor: int, start: int, end: int) -> Candidate | None:
    match = _PHONE.match(text, start)
    return match and Candidate(
        *match.span(), 8 <= sum(map(str.isdigit, match[0])) <= 15
    )


def _parse_ipv6(text: str, floor: int, start: int, end: int) -> Candidate | None:
    span_start = _find_run_start(text, floor, start, _HEX)
    # Skip the colon in a label such as "IP:" so that the next colon triggers the match.
    if text[span_start - 1 : span_start].isalnum() or not (
        match := _IPV6_GROUPS.match(text, span_start)
    ):
        return None
    span_end = match.end()
    ends_at_boundary = not text[span_end : span_end + 1].isalnum()
    groups = [group for group in match[0].split(":") if group]
    return Candidate(
        span_start,
        span_end,
        ends_at_boundary and len(groups) >= 3 and _is_ipv6(match[0]),
    )


def _parse_iban(text: str, floor: int, start: int, end: int) -> Candidate | None:
    match = _IBAN.match(text, max(start - 2, floor))
    if not match:
        return None
    # A trailing amount or uppercase word can match as an extra group, so trim groups and retry.
    raw_iban = match[0]
    while len(iban := raw_iban.replace(" ", "")) >= 15:
        if _passes_mod_97(iban):
            return Candidate(match.start(), match.start() + len(raw_iban))
        raw_iban = raw_iban.rpartition(" ")[0]
    return Candidate(*match.span(), is_valid=False)


def _parse_account(text: str, floor: int, start: int, end: int) -> Candidate | None:
    return (
        _candidate_from_match(_ACCOUNT.match(text, end))
        if _is_word_start(text, start)
        else None
    )


def _parse_login(text: str, floor: int, start: int, end: int) -> Candidate | None:
    return _candidate_from_match(_URL_CREDENTIALS.match(text, end))


def _parse_contact(text: str, floor: int, start: int, end: int) -> Candidate | None:
    return (
        _candidate_from_match(_CONTACT.match(text, end))
        if _is_word_start(text, start)
        else None
    )


def _parse_handle(text: str, floor: int, start: int, end: int) -> Candidate | None:
    candidate = _candidate_from_match(_HANDLE.match(text, start))
    return (
        candidate
        if candidate and _HANDLE_CUE.search(text, max(start - _CONTEXT_CHARS, 0), start)
        else None
    )


def _parse_secret(text: str, floor: int, start: int, end: int) -> Candidate | None:
    if match := _SECRET_ASSIGNMENT.match(text, end):
        # A value with no digits is more likely to be a word or a variable name.
        return Candidate(*match.span(1), not _DIGITS.isdisjoint(match[1]))
    return _candidate_from_match(_AWS_ACCESS_KEY_ID.match(text, start))


def _parse_street(text: str, floor: int, start: int, end: int) -> Candidate | None:
    if not _STREET_SUFFIX.match(text, start):
        return None
    prefix_match = _STREET_ADDRESS_PREFIX.search(
        text, max(start - _CONTEXT_CHARS, floor), start
    )
    return prefix_match and Candidate(prefix_match.start(), end)


def _candidate_from_match(match: re.Match | None) -> Candidate | None:
    return match and Candidate(*match.span(1))


def _find_run_start(
    text: str, floor: int, pos: int, allowed_chars: frozenset[str]
) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _is_word_start(text: str, pos: int) -> bool:
    return not text[pos - 1 : pos].isalpha()


def _passes_luhn(digits: str) -> bool:
    undoubled_sum = sum(map(int, digits[-1::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return True


PARSERS = {
    "email": Parser(["@"], _parse_email),
    "ip": Parser(_DIGITS, _parse_ipv4),
    "card": Parser(_DIGITS, _parse_card),
    "phone": Parser(["+"], _parse_phone),
    "ipv6": Parser([":"], _parse_ipv6),
    "iban": Parser(_DIGITS, _parse_iban),
    "account": Parser(
        ["account", "acct", "passport", "ssn", "social security"], _parse_account
    ),
    "login": Parser(["://"], _parse_login),
    "contact": Parser(["tel:", "sms:", "skype:"], _parse_contact),
    "handle": Parser(["@"], _parse_handle),
    "secret": Parser(
        [
            "password",
            "passwd",
            "secret",
            "token",
            "_key",
            "-key",
            "apikey",
            "akia",
            "asia",
        ],
        _parse_secret,
    ),
    "street": Parser(
        [" street", " avenue", " road", " boulevard", " lane", " drive"], _parse_street
    ),
}
