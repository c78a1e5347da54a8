"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds all anchors: at-signs, digits, URL schemes and keywords. Parsers run
only around these anchors, so runtime is linear in text length and plain prose costs little more than
the initial pass. Documents are processed independently, with no shuffle.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm import pii_parsers as parsers
from reeltally.llm.expressions import or_empty

Span = tuple[str, int, int]

# Maps each PII type to its parser and the lowercase anchors that trigger it.
_PII_DETECTORS = {
    "email": (parsers.email, ["@"]),
    "ip": (parsers.ip, [f".{digit}" for digit in string.digits]),
    "card": (parsers.card, list(string.digits)),
    "phone": (parsers.phone, [f"+{digit}" for digit in string.digits]),
    "local_phone": (
        parsers.local_phone,
        ["tel", "telephone", "phone", "mobile", "fax", "sms"],
    ),
    "login": (parsers.login, ["://"]),
    "ipv6": (parsers.ipv6, [f":{digit}" for digit in "0123456789abcdef"]),
    "street": (parsers.street, ["street", "avenue", "road", "boulevard", "lane"]),
    "iban": (parsers.iban, ["iban"]),
    "account": (parsers.account, ["account", "acct", "konto", "compte", "cuenta"]),
    "ssn": (parsers.ssn, ["ssn", "social security"]),
    "secret": (
        parsers.secret,
        ["password", "passwd", "token", "secret", "api_key", "apikey"],
    ),
}

PII_TYPES = tuple(_PII_DETECTORS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` of each PII match in the text.

    Offsets are zero-based code point indices, and `end` is exclusive. Spans are sorted by start,
    then by `PII_TYPES` order. Spans of the same type are matched leftmost-first and never overlap;
    spans of different types may. A candidate that fails validation is discarded entirely, and no
    substring of it is retried. Null or empty texts have no spans; duplicate rows get the same spans.
    """
    detect_udf = F.arrow_udf(
        _detect_spans, "array<struct<kind: string, start: int, end: int>>"
    )
    return docs.withColumn("spans", detect_udf(_valid_utf8_text()))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span with a placeholder for its type, such as `<EMAIL>`.

    Overlapping spans merge into one placeholder with the first span's type. Null texts stay null.
    """
    redacted = F.arrow_udf(_redact_texts, "string")(_valid_utf8_text())
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def scan_for_pii(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text in a batch with its PII spans."""
    automaton = ahocorasick.Automaton()
    for pii_type, (parser, anchors) in _PII_DETECTORS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (pii_type, parser, anchor))
    automaton.make_automaton()
    for text, lowercase_text in zip(texts, pc.ascii_lower(texts)):
        text = text.as_py()
        yield text, _expand_hits_to_spans(text, automaton.iter(lowercase_text.as_py()))


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(or_empty())


def _detect_spans(texts: pa.Array) -> pa.Array:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    return pa.array([spans for _, spans in scan_for_pii(texts)], pa.list_(span_type))


def _redact_texts(texts: pa.Array) -> pa.Array:
    return pa.array(
        (_redact(text, spans) for text, spans in scan_for_pii(texts)), texts.type
    )


def _expand_hits_to_spans(text: str, hits: Iterator[tuple[int, tuple]]) -> list[Span]:
    spans, prev_end_by_type = [], defaultdict(int)
    for last_index, (pii_type, parser, anchor) in hits:
        anchor_start = last_index + 1 - len(anchor)
        inside_word = (
            anchor[0].isalpha() and text[anchor_start - 1 : anchor_start].isalpha()
        )
        if anchor_start < prev_end_by_type[pii_type] or inside_word:
            continue
        if match := parser(
            text, anchor_start, last_index + 1, prev_end_by_type[pii_type]
        ):
            prev_end_by_type[pii_type] = match.end
            if match.valid:
                spans.append((pii_type, match.start, match.end))
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{pii_type.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
