"""Test secret detection against reference regexes and naive entropy. All credentials are fake."""

import random
import re
from collections import Counter
from math import log2

import pytest
from pyspark.sql import functions as F

from cointrail.llm import queries
from cointrail.llm.secret_scan import find_secrets, max_window_entropy
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support.plans import get_query_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
RANDOM_KEY = "q7Zr9Xv2LmK4tB8wYc1NpD6hJf3Gs5Ue"


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def get_base_spans(row) -> list[tuple[str, int, int]]:
    return [(span.kind, span.start, span.end) for span in row.secrets if span.base]


def test_base_spans_match_reference_regexes(spark):
    fragments = "Token= api_key': APIKEY ſecret= = \" ' 😀 AKIA Q7Z9XV2LM 0a1b2c3d deadbeef x/+".split()
    rng = random.Random(0)
    texts = ["".join(rng.choices([*fragments, " "], k=30)) for _ in range(300)]
    kind_counts = Counter()
    for row in find_secrets(documents(spark, enumerate(texts))).collect():
        assert get_base_spans(row) == find_reference_spans(row.text)
        kind_counts.update(span.kind for span in row.secrets)
    assert all(kind_counts[kind] > 10 for kind in RULES)


def test_incremental_entropy_matches_naive_computation(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices("aaabbcd", k=rng.randint(6, 40))) for _ in range(50)]
    docs_df = documents(spark, enumerate([*texts, "aaaaaa"]))
    for text, max_entropy in docs_df.select(
        "text", max_window_entropy(F.col("text"), "abcd", 6)
    ).collect():
        window_counts = (
            Counter(text[start : start + 6]) for start in range(len(text) - 5)
        )
        expected = max(
            -sum(n / 6 * log2(n / 6) for n in counts.values())
            for counts in window_counts
        )
        assert max_entropy == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_keys_unless_allowlisted(spark):
    cases = {
        f"use {RANDOM_KEY} here": ["entropy_base64"],
        "Z" * 500 + RANDOM_KEY + "Z" * 500: ["entropy_base64"],
        "9F3A61C07BE4D2859A0C7E13B6F4D852": ["entropy_hex"],
        "JBSWY3DPEHPK3PXPMZXW6YTBOI5TQ2LN": ["entropy_base32"],
        "AB" * 30: [],
        "AbstractSingletonProxyFactoryBeanQuickly": [],
        "src/main/java/org/quick_brown/v2/JumpingFox": [],
        "3F2504E0-4F89-41D3-9A0C-B7E5E82C3A61": [],
        f"sha256-{RANDOM_KEY}": [],
        f"{RANDOM_KEY}EXAMPLE": [],
    }
    docs_df = documents(spark, enumerate(cases))
    actual = {
        row.text: [span.kind for span in row.secrets]
        for row in find_secrets(docs_df).collect()
    }
    assert actual == cases
    custom_allow_list_rows = sorted(
        find_secrets(docs_df, allow_list=["^q7Z"]).collect()
    )
    assert not custom_allow_list_rows[0].secrets and custom_allow_list_rows[8].secrets


def test_keys_shorter_than_window_are_scored_on_full_length(spark):
    # These keys are fake.
    cases = {
        **{
            f"use {RANDOM_KEY[:length]} here": ["entropy_base64"]
            for length in range(16, 25)
        },
        "9F3A61C07BE4D285": ["entropy_hex"],
        "MZXW6YTBOI5TQ2LN": ["entropy_base32"],
        RANDOM_KEY[:15]: [],
        "A1B2" * 5: [],
        "internationalization": [],
        "QuickBrownFoxJumps": [],
    }
    rows = sorted(find_secrets(documents(spark, enumerate(cases))).collect())
    assert {row.text: [span.kind for span in row.secrets] for row in rows} == cases
    assert [(span.start, span.end, span.score) for span in rows[0].secrets] == [
        (4, 20, 1.0)
    ]


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    rows = find_secrets(odd_documents).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(get_base_spans(row) == find_reference_spans(row.text) for row in rows)
    assert find_secrets(no_documents).collect() == []


def test_report_matches_reference_without_python_udfs_or_shuffles(spark, sample_dir):
    report_df = queries.secrets_report(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_query_plan(report_df))
    for row in report_df.join(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id"
    ).collect():
        spans = find_reference_spans(row.text)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert {"{}:{}:{}".format(*span) for span in spans} <= set(row.spans.split(","))
