"""Tests for the n-gram model against reference Kneser-Ney, and the filter on held-out labels."""

import re
from collections import Counter, defaultdict
from math import log2
from statistics import mean

import pytest

from cointrail.llm import kneser_ney, queries
from cointrail.llm.kneser_ney import DITTO, END, START
from cointrail.llm.quality import TOLERANCE, score_quality
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    generate_text,
)


def ngrams(text: str, order: int) -> list[bytes]:
    body, prev_word = b"", None
    for space, word in re.findall(rb"(\s*)(\S*)", text.encode()):
        body += bytes([DITTO]) if word and word == prev_word else space + word
        prev_word = word
    symbols = bytes([START] * (order - 1)) + re.sub(rb"\d", b"0", body) + bytes([END])
    return [symbols[start : start + order] for start in range(len(symbols) - order + 1)]


class ReferenceNgramModel:
    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in ngrams(text, order))
        for n in range(order, 0, -1):
            self.discounts[n] = [
                0,
                *(self.discount(Counter(counts.values()), c) for c in (1, 2, 3)),
            ]
            lower_order_counts = Counter()
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if ngram[1:2] == bytes([START]) else 1
                )
            counts = lower_order_counts

    @staticmethod
    def discount(count_freqs: Counter, c: int) -> float:
        if not (count_freqs[1] and count_freqs[c]):
            return c / 2
        estimate = (
            c
            - (c + 1)
            * count_freqs[1]
            / (count_freqs[1] + 2 * count_freqs[2])
            * count_freqs[c + 1]
            / count_freqs[c]
        )
        return estimate if 0 < estimate < c else c / 2

    def probability(self, ngram: bytes) -> float:
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        followers = self.followers[ngram[:-1]]
        discounts = self.discounts[len(ngram)]
        if not followers:
            return lower_order_prob
        discounted_mass = sum(discounts[min(count, 3)] for count in followers.values())
        count = followers[ngram[-1]]
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / followers.total()

    def bits(self, text: str) -> float:
        return mean(
            -log2(self.probability(ngram)) for ngram in ngrams(text, self.order)
        )


@pytest.mark.parametrize("order, broadcast", [(5, 300), (2, 1)])
def test_cross_entropies_from_joined_counts_match_reference_model(
    spark, monkeypatch, order, broadcast
):
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_NGRAMS", broadcast)
    corpora = {
        1: [generate_text(seed) for seed in range(12)],
        2: [generate_text(0, 30, "ru"), "in 1999", ""],
        3: [],
    }
    training_rows = [
        (model_id, text) for model_id, texts in corpora.items() for text in texts
    ]
    corpora[kneser_ney.POOLED_MODEL_ID] = [text for _, text in training_rows]
    models = {
        model_id: ReferenceNgramModel(texts, order)
        for model_id, texts in corpora.items()
    }
    context = b" ing"[: order - 1]
    assert sum(
        models[1].probability(context + bytes([b])) for b in range(256)
    ) == pytest.approx(1)

    texts = [
        *EDGE_CASE_TEXTS[1:7],
        generate_text(0),
        generate_text(50),
        generate_text(1, 9, "ru"),
        "ly ly\nly th in 2024",
    ]
    cases = [(model_id, text) for model_id in models for text in texts]
    rows = [((doc_id, 0), *case) for doc_id, case in enumerate(cases)]
    schema = "key struct<id: bigint, variant: bigint>, model int, text string"
    counts = kneser_ney.train(
        spark.createDataFrame(training_rows, "model int, text string"), order
    )
    scored_df = kneser_ney.compute_cross_entropies(
        spark.createDataFrame(rows, schema).coalesce(2), counts
    )
    expected = [models[model_id].bits(text) for model_id, text in cases]
    assert [row.bits for row in sorted(scored_df.collect())] == pytest.approx(
        expected, abs=1e-6
    )


def test_quality_filter_agrees_with_held_out_labels(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    trusted_docs = queries.trusted_documents(spark, sample_dir).filter(
        "doc_id % 3 != 0"
    )
    rows = score_quality(docs, trusted_docs).join(labels, "doc_id", "left").collect()
    assert (
        mean(row.kept for row in rows if row.quality == 1 and row.doc_id % 3 == 0)
        >= 0.97
    )
    assert mean(row.kept for row in rows if row.quality == 0) <= 0.1
    assert all(row.kept == (row.perplexity <= row.threshold) for row in rows)
    assert len({row.threshold for row in rows}) == len({row.lang for row in rows})
    for lang, doc_count in Counter(row.lang for row in rows).items():
        tier_counts = Counter(row.tier for row in rows if row.lang == lang)
        assert all(
            0.25 < tier_counts[tier] / doc_count < 0.42
            for tier in ("head", "middle", "tail")
        )


def test_near_duplicates_do_not_skew_threshold(spark):
    clean_rows = [
        (seed, f"{generate_text(seed, 20)} {generate_text(seed, 20, 'de')}", "en")
        for seed in range(40)
    ]
    boilerplate = "all rights are reserved by the owner " * 30
    duplicate_rows = [
        (100 + n, f"{boilerplate}{generate_text(100 + n, 2)}", "en") for n in range(400)
    ]
    trusted_docs = documents(spark, clean_rows[:12] + duplicate_rows[:8])
    rows = sorted(
        score_quality(
            documents(spark, clean_rows + duplicate_rows), trusted_docs
        ).collect()
    )
    scored_clean = rows[: len(clean_rows)]
    scored_duplicates = rows[len(clean_rows) :]
    assert TOLERANCE * mean(row.perplexity for row in scored_duplicates) < mean(
        r.perplexity for r in scored_clean
    )
    assert all(row.kept for row in rows)
    assert {row.tier for row in scored_clean} == {"head", "middle", "tail"}


def test_returns_result_for_every_edge_case_row(odd_documents):
    rows = score_quality(odd_documents, odd_documents).collect()
    actual = Counter((row.doc_id, row.lang, row.perplexity is not None) for row in rows)
    assert actual == Counter(
        (doc_id, lang, bool(text)) for doc_id, text, lang in EDGE_CASE_ROWS
    )
    assert not any(row.kept or row.tier for row in rows if row.perplexity is None)
    assert all(row.kept for row in rows if row.doc_id in (2000, -7))


def test_handles_empty_training_or_scoring_input(spark, no_documents):
    docs = documents(spark, [(1, "any text", "en")])
    assert collect_row_counts(
        score_quality(docs, no_documents), "perplexity", "kept"
    ) == {(256, True): 1}
    assert score_quality(no_documents, docs).collect() == []
