"""Anchor-based detection and redaction of personally identifiable information (PII).

A single Aho-Corasick pass finds anchors: at-signs, digits, URL schemes and keywords. At each anchor,
a small parser scans left and right for the boundaries of a candidate and validates it. Ordinary
prose has few anchors, and no text is parsed twice for the same PII type, so runtime is linear.

========  ========================================================================================
email     ``name@host.domain``
ip        four dot-separated numbers, each at most 255
card      16 to 19 digits passing the Luhn check, optionally separated by single spaces or hyphens
phone     ``+`` and 8 to 15 digits, optionally with spaces, brackets, dots and hyphens
ipv6      a valid IPv6 address with at least three groups
iban      an international bank account number with valid check digits
account   the number after a keyword such as ``account no.``, ``passport`` or ``SSN``
login     the ``user:password`` after a URL's scheme
contact   the target of a ``tel:``, ``sms:`` or ``skype:`` link
handle    ``@name`` after a social network keyword
secret    the value assigned to a ``password``, ``token`` or key, and cloud access key ids
street    a house number, a capitalised name and a word such as ``Street``
========  ========================================================================================
"""

from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tripstrata.llm.pii_parsers import PARSERS
from tripstrata.llm.tasks import make_arrow_udf, sanitized_text

PII_TYPES = tuple(PARSERS)

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


class Span(NamedTuple):
    """A PII match. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def with_pii_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans``: all PII matches in ``text``, in ``PII_TYPES`` order and then by start offset.

    Spans of the same type never overlap (the leftmost wins), but spans of different types may.
    Candidates that fail validation are discarded entirely. Null or empty texts get an empty list.
    """
    return docs.withColumn(
        "spans",
        make_arrow_udf(docs.sparkSession, _find_spans_batch, _SPANS_SCHEMA)(
            sanitized_text()
        ),
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII match in ``text`` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. Texts without PII, including nulls, are unchanged.
    """
    redacted = make_arrow_udf(docs.sparkSession, _redact_batch, "string")(
        sanitized_text()
    )
    return docs.withColumn("text", coalesce(redacted, "text"))


def find_spans(text: str, lowercase_text: str) -> list[Span]:
    """Find the PII spans in ``text``. ``lowercase_text`` is the same text with only A-Z lowercased."""
    spans, cursors = [], dict.fromkeys(PII_TYPES, 0)
    for last_index, (cue_length, pii_types) in _build_anchor_automaton().iter(
        lowercase_text
    ):
        anchor = last_index + 1 - cue_length
        for pii_type in pii_types:
            if anchor >= cursors[pii_type]:
                candidate = PARSERS[pii_type].expand(
                    text, cursors[pii_type], anchor, last_index + 1
                )
                if candidate:
                    cursors[pii_type] = candidate.end
                    if candidate.is_valid:
                        spans.append(Span(pii_type, candidate.start, candidate.end))
    return sorted(spans, key=lambda span: PII_TYPES.index(span.kind))


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for cue in {cue for parser in PARSERS.values() for cue in parser.cues}:
        automaton.add_word(
            cue,
            (
                len(cue),
                [pii_type for pii_type in PII_TYPES if cue in PARSERS[pii_type].cues],
            ),
        )
    automaton.make_automaton()
    return automaton


def _scan_texts(texts: pa.Array) -> Iterable[tuple[str, list[Span]]]:
    for text, lowercase_text in zip(
        texts.to_pylist(), pc.ascii_lower(texts).to_pylist()
    ):
        yield text, find_spans(text, lowercase_text)


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    return pa.array([spans for _, spans in _scan_texts(texts)], _SPANS_ARROW_TYPE)


def _redact_batch(texts: pa.Array) -> pa.Array:
    """Redact a batch of texts, returning null for unchanged ones to avoid sending them to the JVM."""
    redacted = [
        _redact_spans(text, spans) if spans else None
        for text, spans in _scan_texts(texts)
    ]
    return pa.array(redacted, pa.string())


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for pii_type, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{pii_type.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
