"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored bit-sliced: each cell holds one bit per language. The bitwise AND of an
n-gram's cells is therefore a bitmask of all languages that contain it. To classify a text, hits are
counted per language and corrected for each filter's false positive rate, and the highest-scoring
language is selected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cointrail.llm import arrays
from cointrail.llm.rows import sanitize_text
from cointrail.llm.runtime import Batches, map_batches, ship_package, workspace
from cointrail.llm.words import pad_texts
from cointrail.sources.scratch import materialize

UNDETERMINED = "und"
ORDERS = (2, 4)
DOCUMENTS_PER_LANGUAGE = 20_000

# An n-gram is characteristic of a language if it reaches this relative frequency (which bounds the
# filter's load) and is at most MAX_SHARE_RATIO times as frequent in any other language.
MIN_SHARE = 1e-5
MAX_SHARE_RATIO = 4

# A training key packs the language id into the bits above an n-gram's cell indices. The model uses
# 128 KB per language, so 128 MB at most.
_CELL_BITS = 20
_HASH_BITS = 53
_CELL_SHIFTS = (0, 17, 33)
MAX_LANGUAGES = 1 << (63 - _HASH_BITS)

_PREDICTION = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit `b` of `cells[plane, cell]` is for `languages[8 * plane + b]`."""

    languages: tuple[str, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's false-positive-corrected hit rate per language and n-gram count."""
        histograms = np.zeros((len(self.cells), len(texts) * 256))
        ngram_counts = np.zeros(len(texts))
        for hashes, text_idx in _hash_ngrams(texts):
            ngram_counts += np.bincount(text_idx, minlength=len(texts))
            probes = _bloom_indices(hashes)
            for plane, histogram in zip(self.cells, histograms):
                masks = np.bitwise_and.reduce([plane.take(probe) for probe in probes])
                histogram += np.bincount(
                    text_idx * 256 + masks, minlength=len(histogram)
                )
        bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        hits = np.hstack([hist.reshape(-1, 256) @ bits for hist in histograms])
        hit_rates = (
            hits[:, : len(self.languages)] / np.maximum(ngram_counts, 1)[:, None]
        )
        return (hit_rates - self.false_positive_rates) / (
            1 - self.false_positive_rates
        ), ngram_counts

    def predict(self, texts: pa.Array) -> pa.StructArray:
        lang_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            # Account for each text's 256-bin bitmask histogram when sizing chunks.
            sizes = pc.binary_length(texts).to_numpy() + 256
            for chunk in arrays.chunk_by_size(sizes, arrays.SLICE_BYTES):
                hit_rates, ngram_counts = self.shares(texts[chunk])
                lang_ids[chunk] = np.where(
                    ngram_counts > 0, hit_rates.argmax(axis=1), lang_ids[chunk]
                )
                scores[chunk] = hit_rates.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_filters(
    labelled_docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageFilters:
    """Train a Bloom filter for each language, ignoring rows with a null language.

    Languages with more than `documents_per_language` rows are downsampled to about that many by
    hashing the text, and each language's texts are deduplicated. Raises `ValueError` if there are
    more than `MAX_LANGUAGES` languages.
    """
    docs = labelled_docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    ).filter("lang IS NOT NULL")
    doc_counts = dict(sorted(docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} values")
    cells = np.zeros((-(-len(doc_counts) // 8), 1 << _CELL_BITS), np.uint8)
    false_positive_rates = np.zeros(len(doc_counts))
    for lang_id, packed in (
        _build_language_filters(docs, doc_counts, documents_per_language)
        if doc_counts
        else ()
    ):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8))
        cells[lang_id // 8] |= bits << lang_id % 8
        false_positive_rates[lang_id] = bits.mean() ** len(_CELL_SHIFTS)
    return LanguageFilters(tuple(doc_counts), cells, false_positive_rates)


def identify_languages(
    docs: DataFrame, model: LanguageFilters, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and `score`, the fraction of the full text's n-grams found in that language.

    Predictions depend only on the text. Null texts and texts with no letters get `und` and a score
    of 0, as do all texts if the model has no languages. Ties are broken by language sort order. All
    rows are preserved, including duplicates, and existing `lang_pred` and `score` columns are
    overwritten.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.predict(texts)

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each downstream filter.
    prediction = predict.asNondeterministic()(sanitize_text(text_col))
    predicted = docs.select(F.struct("*").alias("row"), prediction.alias("found"))
    row = F.col("row").withField("lang_pred", F.col("found.lang_pred"))
    row = row.withField("score", F.col("found.score"))
    return predicted.select(row.alias("row")).select("row.*")


def _build_language_filters(
    docs: DataFrame, doc_counts: dict[str, int], sample_size: int
) -> list[tuple[int, bytes]]:
    """Return the language id and packed Bloom filter for each language."""
    lang_id = F.array_position(F.lit(list(doc_counts)), F.col("lang")) - 1
    is_sampled = (
        F.pmod(F.xxhash64("text"), F.lit(list(doc_counts.values()))[lang_id])
        < sample_size
    )
    sample = docs.filter(is_sampled).select(lang_id.alias("number"), "text").distinct()
    with workspace(docs.sparkSession):
        counts = materialize(
            map_batches(
                sample, _count_ngrams, "number bigint, hash bigint, count bigint"
            )
            .groupBy("number", "hash")
            .agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("number").agg(F.sum("count").alias("total"))
        characteristic_ngrams = (
            counts.join(F.broadcast(totals), "number")
            .withColumn("share", F.col("count") / F.col("total"))
            .filter(F.col("share") >= MIN_SHARE)
            .withColumn("greatest", F.max("share").over(Window.partitionBy("hash")))
            .filter(F.col("share") * MAX_SHARE_RATIO >= F.col("greatest"))
        )
        profiles = characteristic_ngrams.select("number", "hash").groupBy("number")
        return profiles.applyInArrow(
            _build_bloom_filter, "number bigint, bits binary"
        ).collect()


def _count_ngrams(batches: Batches) -> Batches:
    keys = (
        batch["number"].to_numpy()[text_idx] << _HASH_BITS | hashes
        for batch in arrays.slice_batches(batches)
        for hashes, text_idx in _hash_ngrams(batch["text"])
    )
    for key, count in arrays.count_keys(keys):
        lang_ids, hashes = np.divmod(key, 1 << _HASH_BITS)
        yield pa.record_batch({"number": lang_ids, "hash": hashes, "count": count})


def _build_bloom_filter(profile: pa.Table) -> pa.Table:
    bits = np.zeros(1 << _CELL_BITS, bool)
    bits[np.concatenate(_bloom_indices(profile["hash"].to_numpy()))] = True
    return pa.table(
        {"number": profile["number"][:1], "bits": [np.packbits(bits).tobytes()]}
    )


def _bloom_indices(hashes: np.ndarray) -> list[np.ndarray]:
    return [hashes >> shift & (1 << _CELL_BITS) - 1 for shift in _CELL_SHIFTS]


def _hash_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(n-gram hashes, text indices)` for each n-gram order.

    Letters are lowercased, and each run of non-letter characters is collapsed to a single space.
    """
    pad_width = max(ORDERS) - 1
    texts = pad_texts(texts, " " * pad_width, " ")
    utf32_bytes = (
        arrays.to_ragged_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    )
    symbols = _build_lowercase_table().take(np.frombuffer(utf32_bytes, np.uint32))
    offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    is_letter = symbols != ord(" ")
    is_ngram_end = is_letter | np.roll(is_letter, 1)
    counts = np.add.reduceat(is_ngram_end, offsets[:-1], dtype=np.int32)
    text_idx = np.repeat(np.arange(len(texts)), counts)
    keep_mask = is_ngram_end.copy()
    keep_mask[(offsets[:-1, None] + np.arange(pad_width)).ravel()] = True
    symbols = symbols[keep_mask].astype(np.uint64)
    is_ngram_end = is_ngram_end[keep_mask][pad_width:]
    hashes = np.zeros(len(is_ngram_end), np.uint64)
    for lag in range(max(ORDERS)):
        hashes = (
            hashes + symbols[pad_width - lag : len(symbols) - lag]
        ) * 0x9E3779B97F4A7C15
        if lag + 1 in ORDERS:
            yield (arrays.mix(hashes[is_ngram_end]) >> 64 - _HASH_BITS).view(
                np.int64
            ), text_idx


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    table = np.full(0x110000, ord(" "), np.uint32)
    letters = np.flatnonzero(
        np.strings.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))
    )
    table[letters] = [ord(chr(letter).lower()[0]) for letter in letters.tolist()]
    return table
