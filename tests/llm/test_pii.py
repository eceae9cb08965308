"""Tests for PII detection and redaction against reference regexes. All PII values are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from cointrail.llm import queries
from cointrail.llm.pii import find_personal_data, redact_personal_data
from tests.llm.support import EDGE_CASE_ROWS, collect_row_counts, documents
from tests.support.plans import get_query_plan


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[0::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def redact_reference(text: str, spans: list) -> str:
    result, cursor = "", 0
    for span in spans:
        if span.start >= cursor:
            result += f"{text[cursor : span.start]}[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return result + text[cursor:]


@pytest.fixture(scope="module")
def tangled(spark):
    fragments = "a@b.c @ _ . . - + ( ) 😀 é ﻿ 0 7 25 256 0001 1.2.3 +49 555 4111111111111111".split()
    rng = random.Random(0)
    texts = ["".join(rng.choices([*fragments, " "], k=40)) for _ in range(400)]
    texts += [
        "1 " * 50_000,
        "a@b" + ".c" * 20_000,
        "ü 1.2.3.4 x@y.z " * 700,
        "0" * 99 + "1.2.3.4",
    ]
    return documents(spark, enumerate(texts))


def test_base_spans_match_reference_regexes(tangled):
    kind_counts = Counter()
    for row in find_personal_data(tangled).collect():
        assert [(s.kind, s.start, s.end) for s in row.pii if s.base] == reference_spans(
            row.text
        )
        assert [span.start for span in row.pii] == sorted(
            span.start for span in row.pii
        )
        kind_counts.update(span.kind for span in row.pii if span.base)
    assert all(kind_counts[kind] > 10 for kind in RULES)


def test_redaction_covers_every_span_and_nothing_else(tangled):
    rows = find_personal_data(tangled).collect()
    expected = Counter(
        (row.doc_id, redact_reference(row.text, row.pii)) for row in rows
    )
    assert (
        collect_row_counts(redact_personal_data(tangled), "doc_id", "text") == expected
    )


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 EUR": "pay [IBAN] EUR",
        "pay BE68 5390 0754 7034 EUR": "pay [IBAN] EUR",
        "pay GB82WEST12345698765432.": "pay [IBAN].",
        "pay GB83WEST12345698765432.": None,
        "card 4111 1111 1111 1111 12/29": "card [CARD] 12/29",
        "card 4111 1111 1111 1112": None,
        "Call (202) 555-0143 today": "Call [LOCAL_PHONE] today",
        "rows (202) 555-0143 today": None,
        "SSN 078-05-1120": "SSN [SSN]",
        "order 078-05-1120": None,
        "NHS number 943 476 5919": "NHS number [NHS]",
        "NHS number 943 476 5918": None,
        "social insurance 046 454 286": "social insurance [SIN]",
        "from 2001:db8:0:0:0:ff00:42:8329!": "from [IPV6]!",
    }
    redacted = dict(
        collect_row_counts(
            redact_personal_data(documents(spark, enumerate(cases))), "doc_id", "text"
        ).keys()
    )
    assert [redacted[doc_id] for doc_id in range(len(cases))] == [
        expected or text for text, expected in cases.items()
    ]


def test_context_window_spans_forty_characters_including_other_matches(spark):
    # These numbers are synthetic test data.
    cases = {
        "Call (202) 555-0143 or (202) 555-0199": "Call [LOCAL_PHONE] or [LOCAL_PHONE]",
        "(202) 555-0143 or (202) 555-0199 by fax": "[LOCAL_PHONE] or [LOCAL_PHONE] by fax",
        "Phone (10-18 h): (202) 555-0143": "Phone (10-18 h): [LOCAL_PHONE]",
        "NHS 943 476 5918, 943 476 5919": "NHS 943 476 5918, [NHS]",
        f"Call 10-18{'😀' * 30}(202) 555-0143": f"Call 10-18{'😀' * 30}[LOCAL_PHONE]",
        f"Call 10-18{'😀' * 31}(202) 555-0143": None,
        f"(202) 555-0143{'😀' * 31}10-18 fax": f"[LOCAL_PHONE]{'😀' * 31}10-18 fax",
        f"(202) 555-0143{'😀' * 32}10-18 fax": None,
    }
    redacted = sorted(
        redact_personal_data(documents(spark, enumerate(cases))).collect()
    )
    assert [row.text for row in redacted] == [
        expected or text for text, expected in cases.items()
    ]


def test_context_adjusts_score_without_dropping_base_spans(spark):
    docs = documents(
        spark, enumerate(["version 1.2.3.4", "at 1.2.3.4", "Server 1.2.3.4"])
    )
    scores = [row.pii[0].score for row in sorted(find_personal_data(docs).collect())]
    assert scores == [0.3, 0.6, 0.9]


def test_edge_case_rows_pass_through_unchanged(odd_documents, no_documents):
    assert [row.pii for row in find_personal_data(odd_documents).collect()] == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert collect_row_counts(
        redact_personal_data(odd_documents), "*"
    ) == collect_row_counts(odd_documents, "*")
    assert find_personal_data(no_documents).collect() == []


def test_report_matches_reference_without_python_udfs_or_shuffles(spark, sample_dir):
    report_df = queries.personal_data_report(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(report_df))
    texts = dict(
        collect_row_counts(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
        ).keys()
    )
    for row in report_df.collect():
        spans = reference_spans(texts.pop(row.doc_id))
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row.base_sha256 == sha256(serialized_spans.encode()).hexdigest()
    assert not texts
