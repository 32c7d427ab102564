"""Test anchor-based PII detection against a reference regex search. All PII here is synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doclake.llm import pii
from tests.llm.support import corpus, has_extras
from tests.support import collect_dicts, collect_sorted_tuples

TEXT_FRAGMENTS = [
    "@",
    ".",
    ".",
    "-",
    " ",
    "+",
    "(",
    ")",
    "a",
    "é",
    "0",
    "1",
    "25",
    "256",
    "4111",
    "1111",
]
TEXT_FRAGMENTS += ["4111111111111111", "1.2.3", "a@b.c", "+49 30 ", "İ", "٣", "\n"]


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


def is_card(value):
    reversed_digits = list(map(int, reversed(extract_digits(value))))
    luhn_sum = sum(reversed_digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
    )
    return 16 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


@pytest.fixture(scope="module")
def scanner():
    return pii.Scanner()


@settings(max_examples=1_500, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_regex_search(scanner, text):
    assert [span for span in scanner.spans(text) if span.kind in pii.BASE_KINDS] == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("see ftp://ann:pa55@localhost/x", "login", "ann:pa55"),
        ("at http://[2001:db8::7]:80/", "ipv6", "2001:db8::7"),
        ("IP address: fe80::1", "ipv6", "fe80::1"),
        (
            "IBAN GB82 WEST 1234 5698 7654 32 BIC X",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("Social Security number: 078-05-1120.", "ssn", "078-05-1120"),
        ("İ Account no. 12-345678, thanks", "account", "12-345678"),
        ("Tel. (030) 555 0100 (home)", "local_phone", "(030) 555 0100"),
        ("lives at 221B Example Hill Road, now", "street", "221B Example Hill Road"),
        ('API_KEY = "k3y0madeup"', "secret", "k3y0madeup"),
    ],
)
def test_detects_pii_from_context_cues(scanner, text, kind, value):
    assert [
        (span.kind, text[span.start : span.end]) for span in scanner.spans(text)
    ] == [(kind, value)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "+1 (555) 555-0100 192.0.2.7",
            {"ip": "192.0.2.7", "other_phone": "+1 (555) 555-0100"},
        ),
        ("4111 1111 1111 1111 12 29 123", {"other_card": "4111 1111 1111 1111"}),
        ("order 90210 4111111111111111", {"other_card": "4111111111111111"}),
        ("paid by 3782 822463 10005.", {"other_card": "3782 822463 10005"}),
        (
            "4111111111111111, +4930555010",
            {"card": "4111111111111111", "phone": "+4930555010"},
        ),
    ],
)
def test_adjacent_numbers_are_each_detected_once(scanner, text, expected):
    actual = [(span.kind, text[span.start : span.end]) for span in scanner.spans(text)]
    assert actual == list(expected.items())


@pytest.mark.parametrize(
    "text",
    [
        "hotel 5550100123, accountant 1234567, a token gesture of secret admiration",
        "IBAN GB83 WEST 1234 5698 7654 32, SSN 000-12-3456, ip 12:30, http://host:80/a",
        "version 1.2.300.4 costs +1.50 on the 3 Main road @ noon",
        "4111 1111 1111 1112, 0.378282246310005, +12345678901234567, 2001 2002 2003 2008 2009",
    ],
)
def test_no_false_positives_on_pii_like_text(scanner, text):
    assert scanner.spans(text) == []


@pytest.mark.parametrize(
    "unit", ["9", "9.", "+1", "a@", "token:", "://", "tel 1", "a.", "Road "]
)
def test_scans_adversarial_input_in_linear_time(scanner, unit):
    start_time = time.process_time()
    scanner.spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 5


def test_redacts_edge_case_rows(spark):
    padding = "word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"{padding}🙂 a@b.test"),
        (4, "x@10.0.0.1 or +1 555 555 0100."),
    ]
    result = pii.redact(corpus(spark, [*rows, (None, "clean"), (None, "clean")]))
    assert collect_sorted_tuples(
        result.select("doc_id", pii.format_spans("pii_spans"), "redacted_text")
    ) == [
        *((None, "", "clean"), (None, "", "clean"), (1, "", None), (2, "", "")),
        (3, "email:2000002:2000010", f"{padding}🙂 [EMAIL]"),
        (4, "email:0:10,ip:2:10,phone:14:29", "[EMAIL] or [PHONE]."),
    ]
    assert (
        all(map(has_extras, collect_dicts(result)))
        and pii.redact(corpus(spark, [])).isEmpty()
    )
