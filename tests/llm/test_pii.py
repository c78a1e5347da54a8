"""Tests for PII detection and redaction. All addresses, numbers and passwords are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import jobs
from reeltally.llm.pii import find_personal_data, redact_personal_data, scan_for_pii
from tests.llm.corpora import (
    LONG_TEXT,
    digest,
    document,
    documents,
    make_documents,
    read_stored_rows,
)
from tests.support import multiset, rows


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    digits = extract_digits(text)
    luhn_terms = (str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits)))
    return (
        14 <= len(digits) <= 19 and sum(extract_digits("".join(luhn_terms))) % 10 == 0
    )


# Reference (regex, validator) pair for each base PII type.
BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_spans(text):
    ((_, spans),) = scan_for_pii(pa.array([text]))
    return spans


FRAGMENTS = [
    *"@.-+ ()a0é\n",
    "b.org",
    "1.2",
    "255",
    "256",
    "007",
    "4111",
    "1111 ",
    "+49 30",
]


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "4111 1111 1111 1111"]), max_size=25).map(
        "".join
    )
)
def test_parsers_match_reference_regexes(text):
    assert [
        span for span in find_pii_spans(text) if span[0] in BASE_DETECTORS
    ] == find_base_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "\U0001f39e to a.b+c@mail.example.org.",
            [("email", "a.b+c@mail.example.org")],
        ),
        ("a@b.example@c.example", [("email", "a@b.example")]),
        ("from 192.0.2.1.9", [("ip", "192.0.2.1")]),
        ("pay 4111-1111-1111-1111", [("card", "4111-1111-1111-1111")]),
        ("call +1 (202) 555-0100.", [("phone", "+1 (202) 555-0100")]),
        ("Tel.: (202) 555-0100.", [("local_phone", "(202) 555-0100")]),
        ("ftp://anna:made-up@host/x", [("login", "anna:made-up")]),
        ("at 2001:db8::8a2e:370, then", [("ipv6", "2001:db8::8a2e:370")]),
        ("at 12 Made Up Street.", [("street", "12 Made Up Street")]),
        ("IBAN GB82 WEST 1234 5698 7654 32", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("Account no. 0012-3456", [("account", "0012-3456")]),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ('API_KEY = "made-up-123"', [("secret", "made-up-123")]),
    ],
)
def test_anchor_matches_expand_to_full_pii_span(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_pii_spans(text)
    ] == expected


@pytest.mark.parametrize(
    "text",
    [
        "user@localhost and @handle",
        "version 999.1.2.3.4",
        "4111 1111 1111 1112",
        "9 9 9 9 4111 1111 1111 1111",
        "+1 2345",
        "the hotel 1234567 opens at 12:30:45",
        "see https://example.org/a",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "ssn 000-45-6789",
        "the secret: patience",
    ],
)
def test_rejects_invalid_candidates_without_partial_matches(text):
    assert find_pii_spans(text) == []


@pytest.mark.parametrize("unit", ["1", "1.", "a@", "@a.", "+1", "a:", "tel ", "://"])
def test_scans_to_end_of_text_with_many_repeated_anchors(unit):
    text = unit * 30_000 + "\nlast@example.org"
    assert find_pii_spans(text)[-1] == ("email", len(text) - 16, len(text))


def test_returns_spans_for_every_row(spark):
    duplicate_doc = document(None, "a@b.example")
    ip_start = len(LONG_TEXT) + 1
    records = [
        document(1, None),
        document(2, ""),
        document(3, f"{LONG_TEXT} 192.0.2.1"),
    ]
    actual = find_personal_data(
        documents(spark, [*records, duplicate_doc, duplicate_doc])
    ).collect()
    assert [list(map(tuple, row.spans)) for row in actual] == [
        [],
        [],
        [("ip", ip_start, ip_start + 9)],
        *[[("email", 0, 11)]] * 2,
    ]


def test_redaction_merges_overlapping_spans_and_preserves_nulls(spark):
    texts = [None, "clean", "é ftp://anna:x@host.example/ 192.0.2.1"]
    redacted_df = redact_personal_data(make_documents(spark, texts))
    assert rows(redacted_df, "text") == multiset(
        (None,), ("clean",), ("é ftp://<LOGIN>/ <IP>",)
    )


def test_job_reports_base_span_counts_and_hashes(spark, sample_dir):
    report = {
        row.doc_id: row for row in jobs.personal_data(spark, sample_dir).collect()
    }
    assert any(row.n_email for row in report.values())
    for doc in read_stored_rows(sample_dir):
        row, spans = report.pop(doc["doc_id"]), find_base_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in BASE_DETECTORS
        )
        assert row.base_sha256 == digest(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not report
