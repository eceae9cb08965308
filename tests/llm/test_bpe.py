"""Test byte-level BPE against a per-text reference encoder and with round trips."""

import struct
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken

from cointrail.llm import bpe, queries
from cointrail.llm.vocabularies import vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, collect_row_counts, documents
from tests.support.plans import get_query_plan


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    settings = {"pat_str": vocabulary.pattern, "mergeable_ranks": vocabulary.ranks}
    return tiktoken.Encoding("plain", special_tokens={}, **settings).encode_ordinary


@pytest.mark.parametrize("block_words", [50, bpe.BLOCK_WORDS])
def test_encodes_and_decodes_edge_case_rows(
    odd_documents, vocabulary, plain_ids, block_words
):
    rows = bpe.decode(
        bpe.encode(odd_documents, vocabulary, block_words), vocabulary
    ).collect()
    texts = [(doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, tuple(plain_ids(text)), text.encode()) for doc_id, text in texts
    )
    assert (
        Counter((row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in rows)
        == expected
    )


def test_unicode_tokenization_matches_reference_encoder(spark, vocabulary, plain_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x2B000, 0x34000, 16),
    ]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[offset::16])
        for offset in range(16)
    ]
    for row in (
        bpe.encode(documents(spark, enumerate(texts)), vocabulary).toArrow().to_pylist()
    ):
        matches_reference = row["ids"] == plain_ids(texts[row["doc_id"]])
        assert matches_reference


def test_handles_empty_input_and_null_text(spark, no_documents, vocabulary):
    assert bpe.decode(bpe.encode(no_documents, vocabulary), vocabulary).collect() == []
    assert bpe.encode(documents(spark, [(1, None)]), vocabulary).collect() == [(1, [])]


def test_unknown_ids_decode_to_replacement_characters(spark, vocabulary):
    ids = spark.createDataFrame(
        [([64, -1, None, 99_999, 65],), (None,)], "ids array<int>"
    )
    decoded = [row.decoded.decode() for row in bpe.decode(ids, vocabulary).collect()]
    assert decoded == ["a���b", ""]


def test_round_trips_sample_documents(spark, sample_dir, plain_ids):
    def compute_digests(text: str) -> tuple:
        ids = plain_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), sha256(packed).hexdigest(), sha256(text.encode()).hexdigest()

    docs = collect_row_counts(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    result = queries.bpe_round_trip(spark, sample_dir)
    assert collect_row_counts(result, "*") == Counter(
        (doc_id, *compute_digests(text)) for doc_id, text in docs
    )


def test_encode_uses_bucketed_scan(spark, vocabulary):
    encoded = bpe.encode(documents(spark, [(1, "some words")]), vocabulary)
    assert "Bucketed: true" in get_query_plan(encoded, "formatted")
