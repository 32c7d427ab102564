"""Detect and redact personally identifiable information (PII) by expanding anchor matches.

A single Aho-Corasick (1975) pass over a text finds the anchors: at signs, plus signs, digits, URL
schemes and context keywords. A small parser then expands each anchor to the boundaries of its value
and validates it. Parsers only inspect text adjacent to their anchor and never rescan text they have
consumed, so the running time is linear in the length of the text.
"""

import ipaddress
import re
import string
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, concat_ws, transform

from doclake.functions.arrays import ColumnOrName
from doclake.llm.rows import pack_rows, unpack_rows
from doclake.llm.tasks import map_texts

# Base kinds are recognized by format alone; contextual kinds need a URL scheme or a keyword.
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXTUAL_KINDS = (
    "login",
    "ipv6",
    "iban",
    "ssn",
    "account",
    "local_phone",
    "street",
    "secret",
)
# Fallbacks for values that a base kind misses, usually because another number is adjacent.
FALLBACK_KINDS = {"other_card": "card", "other_phone": "phone"}
KINDS = (*BASE_KINDS, *CONTEXTUAL_KINDS, *FALLBACK_KINDS)

# Keywords that precede each contextual kind (or follow it, for streets). ASCII case is ignored.
CONTEXT_KEYWORDS = {
    "login": ("://",),
    "ipv6": ("://[", "ip", "ipv6", "inet6"),
    "iban": ("iban",),
    "ssn": ("ssn", "social security"),
    "account": ("account", "acct", "konto", "compte", "cuenta", "passport"),
    "local_phone": (
        "tel",
        "phone",
        "telephone",
        "telefon",
        "teléfono",
        "téléphone",
        "mobile",
        "fax",
    ),
    "street": ("street", "avenue", "road", "boulevard", "lane"),
    "secret": (
        "password",
        "passwd",
        "secret",
        "token",
        "api_key",
        "apikey",
        "access_key",
        "bearer",
    ),
}

SPANS_TYPE = "array<struct<kind string, start int, end int>>"

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGITS = re.compile(r"[0-9]+")
_DOTTED_DIGITS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_FORMATTED_CARD = re.compile(
    r"(?:[3-6][0-9]{3}([ -]?)(?:[0-9]{4}\1){2}[0-9]{4}|3[47][0-9]{2}([ -]?)[0-9]{6}\2[0-9]{5})"
    r"(?![0-9])"
)
_PHONE_CHARS = re.compile(r"[ ().0-9-]*")
_LABEL_END = re.compile(r"(?i:[ _-]?(?:number|address|no|nr|id)\b)?[ \t\"'.:=#]{1,8}")
_USER_AND_PASSWORD = re.compile(r"[^\s/:@]*+:[^\s/@]++(?=@)")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]{3,39}+(?!\w)")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_SSN = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9])"
)
_IDENTIFIER = re.compile(r"[A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,19}(?!\w)")
_HOUSE_AND_NAME = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'.-]{1,20}){1,3} \Z"
)
_MAX_HOUSE_AND_NAME_LENGTH = 73
_SECRET_TOKEN = re.compile(r"[^\s\"',;]*")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _ParseResult(NamedTuple):
    """The range of text that a parser consumed, and whether it is a valid value."""

    start: int
    end: int
    is_valid: bool


def redact(docs: DataFrame) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, in which each value is replaced by its ``[KIND]``.

    Span offsets are in code points, end exclusive. Spans are sorted in ``KINDS`` order and then by
    start. Spans of the same kind never overlap; overlapping spans of different kinds are redacted
    together.

    Null and empty texts have no spans and are left unchanged. Long texts are never truncated.
    All rows are preserved, including duplicates, and no shuffle is required.
    """

    def make_batch_scanner() -> Callable[[list[str]], list[tuple]]:
        scanner = Scanner()

        def scan(text: str) -> tuple[list[Span], str | None]:
            spans = scanner.spans(text)
            return spans, _mask_spans(text, spans) if spans else None

        return lambda texts: list(map(scan, texts))

    scan_result = map_texts(
        make_batch_scanner, f"struct<spans {SPANS_TYPE}, masked string>", "text"
    )
    return unpack_rows(
        pack_rows(docs, found=scan_result),
        {
            "pii_spans": col("found.spans"),
            "redacted_text": coalesce("found.masked", "row.text"),
        },
    )


def filter_spans_by_kind(spans: ColumnOrName, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(entries, ",")


class Scanner:
    """Finds the anchors in a text and dispatches each to the parsers for its kinds."""

    def __init__(self) -> None:
        anchors = {"@": ("email",), "+": ("phone", "other_phone")}
        anchors |= dict.fromkeys(string.digits, ("ip", "card", "other_card"))
        anchors |= {
            keyword: (kind,)
            for kind, keywords in CONTEXT_KEYWORDS.items()
            for keyword in keywords
        }
        self._automaton = ahocorasick.Automaton()
        for anchor, kinds in anchors.items():
            self._automaton.add_word(anchor, (len(anchor), anchor[0].isalpha(), kinds))
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[Span]:
        spans = []
        consumed_end = dict.fromkeys(KINDS, 0)
        covered_end = dict.fromkeys(KINDS, 0)
        for start, end, kinds in self._anchors(text):
            for kind in kinds:
                if start >= consumed_end[kind] and (
                    result := _PARSERS[kind](text, start, end, consumed_end[kind])
                ):
                    consumed_end[kind] = result.end
                    if (
                        result.is_valid
                        and result.end > covered_end[FALLBACK_KINDS.get(kind, kind)]
                    ):
                        covered_end[kind] = result.end
                        spans.append(Span(kind, result.start, result.end))
        return sorted(spans, key=lambda span: KINDS.index(span.kind))

    def _anchors(self, text: str) -> Iterator[tuple[int, int, tuple[str, ...]]]:
        # Lowercasing the bytes only affects A-Z, so character offsets are preserved.
        for last, (length, is_word, kinds) in self._automaton.iter(
            text.encode().lower().decode()
        ):
            start, end = last + 1 - length, last + 1
            if not (
                is_word
                and (text[start - 1 : start].isalnum() or text[end : end + 1].isalnum())
            ):
                yield start, end, kinds


def _parse_email(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    local_start = start
    while local_start > floor and text[local_start - 1] in _LOCAL_PART_CHARS:
        local_start -= 1
    domain = _DOMAIN.match(text, end)
    return (
        _ParseResult(local_start, domain.end(), True)
        if domain and local_start < start
        else None
    )


def _parse_ip(text: str, start: int, *_: int) -> _ParseResult:
    address = _DOTTED_DIGITS.match(text, start)
    if not address:
        return _ParseResult(*_DIGITS.match(text, start).span(), False)
    octets = (octet.lstrip("0") for octet in address[0].split("."))
    return _ParseResult(
        *address.span(), all((len(octet), octet) <= (3, "255") for octet in octets)
    )


def _parse_card(text: str, start: int, *_: int) -> _ParseResult:
    number = _GROUPED_DIGITS.match(text, start)
    digits = _extract_digits(number[0])
    return _ParseResult(
        *number.span(), 16 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone(text: str, start: int, end: int, _: int) -> _ParseResult | None:
    number = _read_phone_chars(text, end)
    if len(number) < 3 or not number[0].isdigit():
        return None
    return _ParseResult(
        start, end + len(number), 8 <= len(_extract_digits(number)) <= 15
    )


def _parse_other_card(text: str, start: int, *_: int) -> _ParseResult:
    """Parse 15 or 16 digits, ungrouped or in a standard card format, ignoring adjacent numbers."""
    number = _FORMATTED_CARD.match(text, start)
    is_fraction = (
        text[start - 1 : start] == "." and text[start - 2 : start - 1].isdigit()
    )
    if number and not is_fraction and _passes_luhn(_extract_digits(number[0])):
        return _ParseResult(*number.span(), True)
    return _ParseResult(*_DIGITS.match(text, start).span(), False)


def _parse_other_phone(text: str, start: int, end: int, _: int) -> _ParseResult:
    """Parse as many space-separated groups after a plus sign as fit within 15 digits."""
    groups = _read_phone_chars(text, end).split(" ")
    num_groups = bisect_right(
        list(accumulate(len(_extract_digits(group)) for group in groups)), 15
    )
    number = " ".join(groups[:num_groups]).rstrip(" ().-")
    return _ParseResult(
        start,
        end + len(number),
        number[:1].isdigit() and len(_extract_digits(number)) >= 8,
    )


def _parse_login(text: str, _: int, end: int, __: int) -> _ParseResult | None:
    return _result_from_match(_USER_AND_PASSWORD.match(text, end))


def _parse_street(text: str, start: int, end: int, floor: int) -> _ParseResult | None:
    prefix = _HOUSE_AND_NAME.search(
        text, max(floor, start - _MAX_HOUSE_AND_NAME_LENGTH), start
    )
    return prefix and _ParseResult(prefix.start(), end, text[start].isupper())


def _make_labelled_parser(
    parse_value: Callable[[str, int], _ParseResult | None],
) -> Callable:
    """Build a parser for the value that follows a label such as ``Account no.: ``."""

    def parse(text: str, _: int, end: int, __: int) -> _ParseResult | None:
        label = _LABEL_END.match(text, end)
        return parse_value(text, label.end() if label else end)

    return parse


def _parse_ipv6(text: str, start: int) -> _ParseResult | None:
    groups = _HEX_GROUPS.match(text, start)
    try:
        return groups and _ParseResult(
            *groups.span(), not ipaddress.IPv6Address(groups[0]).is_loopback
        )
    except ValueError:
        return None


def _parse_iban(text: str, start: int) -> _ParseResult | None:
    """Parse the longest prefix of whole groups that passes mod-97, as uppercase text may follow."""
    candidate = _IBAN.match(text, start)
    groups = candidate[0].split(" ") if candidate else []
    while len(compact := "".join(groups)) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return _ParseResult(start, start + len(" ".join(groups)), True)
        groups.pop()
    return None


def _parse_local_phone(text: str, start: int) -> _ParseResult:
    number = _read_phone_chars(text, start)
    return _ParseResult(
        start, start + len(number), 7 <= len(_extract_digits(number)) <= 15
    )


def _parse_secret(text: str, start: int) -> _ParseResult | None:
    """Parse a token of 8+ characters, requiring both digits and letters to exclude plain words."""
    value = _SECRET_TOKEN.match(text, start)[0].rstrip(".")
    looks_random = bool(_DIGITS.search(value)) and any(map(str.isalpha, value))
    if len(value) < (8 if looks_random else 64):
        return None
    return _ParseResult(start, start + len(value), looks_random)


def _result_from_match(match: re.Match | None) -> _ParseResult | None:
    return match and _ParseResult(*match.span(), True)


def _read_phone_chars(text: str, start: int) -> str:
    return _PHONE_CHARS.match(text, start)[0].rstrip(" ().-")


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


# Each parser takes the text, the anchor's start and end, and the end offset of its previous result.
_PARSERS = {
    "email": _parse_email,
    "ip": _parse_ip,
    "card": _parse_card,
    "phone": _parse_phone,
    "login": _parse_login,
    "ipv6": _make_labelled_parser(_parse_ipv6),
    "iban": _make_labelled_parser(_parse_iban),
    "ssn": _make_labelled_parser(
        lambda text, start: _result_from_match(_SSN.match(text, start))
    ),
    "account": _make_labelled_parser(
        lambda text, start: _result_from_match(_IDENTIFIER.match(text, start))
    ),
    "local_phone": _make_labelled_parser(_parse_local_phone),
    "street": _parse_street,
    "secret": _make_labelled_parser(_parse_secret),
    "other_card": _parse_other_card,
    "other_phone": _parse_other_phone,
}
