"""Tests for language identification, including accuracy on held-out documents."""

from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from cointrail.llm import queries
from cointrail.llm.language_id import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_row_counts,
    documents,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, lang=lang), lang)
        for seed in range(30)
        for lang in SYLLABLES
    ]
    return train_language_filters(
        documents(spark, rows + EDGE_CASE_ROWS), documents_per_language=25
    )


def test_held_out_documents_are_identified(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    rows = queries.predicted_languages(spark, sample_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert 0.2 < mean(row.held_out for row in rows) < 0.3
    assert mean(row.lang_pred == row.lang for row in rows if row.held_out) >= 0.98


def test_unseen_texts_score_high_and_unknown_scripts_low(model):
    texts = [generate_text(99, 8, lang).upper() for lang in SYLLABLES] + [
        "καλημέρα κόσμε"
    ]
    *known, unknown = model.predict(pa.array(texts)).to_pylist()
    assert [prediction["lang_pred"] for prediction in known] == list(SYLLABLES)
    assert (
        unknown["score"] < 0.1 < 0.8 < min(prediction["score"] for prediction in known)
    )


def test_supports_more_languages_than_fit_in_one_mask_byte(spark):
    texts = [
        generate_text(0).translate({ord(c): 0x4E00 + 99 * n + ord(c) for c in "aeinrt"})
        for n in range(11)
    ]
    rows = [(doc_id, text, f"l{doc_id:02}") for doc_id, text in enumerate(texts)]
    docs = documents(spark, rows)
    predictions_df = identify_languages(docs, train_language_filters(docs))
    assert collect_row_counts(
        predictions_df, "doc_id", "lang_pred"
    ) == collect_row_counts(docs, "doc_id", "lang")


def test_corrects_for_false_positives_in_saturated_bloom_filter():
    noise = (np.random.default_rng(0).random((1, 2**20)) < 0.8).astype(np.uint8)
    saturated_filter = LanguageFilters(("noise",), noise, np.array([0.8**3]))
    shares, _ = saturated_filter.shares(
        pa.array(["".join(map(chr, range(0x4E00, 0x6000)))])
    )
    assert abs(shares[0, 0]) < 0.03


def test_batch_predictions_match_individual_predictions(model):
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    individual_predictions = [
        model.predict(pa.array([text])).to_pylist()[0] for text in texts
    ]
    assert model.predict(pa.array(texts)).to_pylist() == individual_predictions


def test_texts_without_letters_are_undetermined(model, odd_documents):
    rows = identify_languages(odd_documents, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1 and row.found == "extra"


def test_handles_empty_training_or_prediction_input(model, odd_documents, no_documents):
    predictions_df = identify_languages(
        odd_documents, train_language_filters(no_documents)
    )
    assert collect_row_counts(predictions_df, "lang_pred", "score") == {
        ("und", 0): len(EDGE_CASE_ROWS)
    }
    assert identify_languages(no_documents, model).collect() == []
