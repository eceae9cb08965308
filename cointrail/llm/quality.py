"""Quality filtering by perplexity under a model of trusted text, with per-language quantiles.

A model assigns low perplexity to its own training text, which would skew the quantiles. To avoid
this leakage, each language's trusted text is hash-split into two folds with one model per fold.
Every document, and any copy of it, is scored by the model of the fold that it does not hash to.

Heavily duplicated text would also skew the quantiles. Each document is therefore weighted by the
inverse of the number of documents sharing a min-hash with it, so a near-duplicate group counts once.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.llm import arrays, kneser_ney
from cointrail.llm.order_minhash import OrderMinHash
from cointrail.llm.rows import (
    KEY_SCHEMA,
    assign_unique_keys,
    sanitize_text,
    drop_rows_by_key,
)
from cointrail.llm.runtime import Batches, map_batches, workspace
from cointrail.llm.words import split_words
from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import materialize

QUANTILES = (1 / 3, 2 / 3)
TOLERANCE = 2.0

# Quantile resolution in bins per bit, which bounds the size of each language's histogram.
_STEPS_PER_BIT = 1_000
# Weights are integers, so that their sums don't depend on the order of addition.
_FULL_WEIGHT = 2**20
# Texts whose shingles have a Jaccard similarity of 0.8 share a min-hash 99.8% of the time.
_MIN_HASHER = OrderMinHash(minima=1, sketches=4)


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantiles: tuple[float, float] = QUANTILES,
    tolerance: float = TOLERANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return each row's id, language, per-byte `perplexity`, `tier`, `threshold` and `kept` flag.

    The models are trained on all of `trusted`, which needs only text and language columns. The two
    `quantiles` of a language's perplexities separate the tiers `head`, `middle` and `tail`; ties
    go to the better tier. They are computed over all of the language's documents, with each group
    of exact and near duplicates weighted as one. A document is kept if its perplexity is at most
    `tolerance` times the upper quantile. A tolerance of 1 drops the whole tail, while the default
    retains nearly all of a clean corpus.

    Null is treated as a separate language. It, and any language without trusted text, is scored by
    a model pooled over all trusted text. With no trusted text at all, every perplexity is 256. A
    null or empty text has no perplexity or tier and is not kept. Rows with null or duplicate ids
    are scored normally, and other columns are ignored.
    """
    with workspace(docs.sparkSession) as persist:
        keyed_df = assign_unique_keys(docs.select(id_col, text_col, lang_col), id_col)
        quality_df = _evaluate_quality(
            keyed_df, trusted, quantiles, tolerance, text_col, lang_col
        )
        doc_cols = F.col("key.id").alias(id_col), F.col("language.name").alias(lang_col)
        return persist(
            quality_df.select(*doc_cols, "perplexity", "tier", "threshold", "kept")
        )


def drop_low_quality(
    docs: DataFrame,
    trusted: DataFrame,
    quantiles: tuple[float, float] = QUANTILES,
    tolerance: float = TOLERANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, with all their columns unchanged."""
    keyed_df = assign_unique_keys(docs, id_col)
    with workspace(docs.sparkSession) as persist:
        quality_df = _evaluate_quality(
            keyed_df, trusted, quantiles, tolerance, text_col, lang_col
        )
        return drop_rows_by_key(
            keyed_df, persist(quality_df.filter("NOT kept").select("key"))
        )


def _evaluate_quality(
    keyed_df: DataFrame,
    trusted: DataFrame,
    quantiles: tuple[float, float],
    tolerance: float,
    text_col: str,
    lang_col: str,
) -> DataFrame:
    # Wrapping the language in a struct makes it a null-safe grouping and join key.
    def build_input_columns(lang: Column, text: Column) -> list[Column]:
        language = F.struct(lang.cast("string").alias("name"))
        return [language.alias("language"), sanitize_text(text).alias("text")]

    row = F.col("row")
    texts = keyed_df.select("key", *build_input_columns(row[lang_col], row[text_col]))
    trusted = trusted.select(*build_input_columns(F.col(lang_col), F.col(text_col)))
    scored = materialize(
        _compute_cross_entropies(texts, trusted)
        .join(_weights(texts), "key")
        .withColumn("bits", F.when(F.col("symbols") > 1, F.col("bits")))
    )
    bounds = materialize(_compute_quantiles(scored, quantiles))
    perplexity = F.pow(2.0, "bits")
    threshold = tolerance * F.pow(2.0, "upper")
    tier_sql = """
        CASE WHEN bits > upper THEN 'tail' WHEN bits > lower THEN 'middle'
        WHEN bits <= lower THEN 'head' END
    """
    return lookup_join(scored, bounds, ["language"], "left").select(
        "key",
        "language",
        perplexity.alias("perplexity"),
        F.expr(tier_sql).alias("tier"),
        threshold.alias("threshold"),
        (perplexity <= threshold).eqNullSafe(True).alias("kept"),
    )


def _compute_cross_entropies(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    fold = F.pmod(F.xxhash64("text"), F.lit(2))
    same_fold, other_fold = (
        F.concat_ws(":", fold_id, "language.name") for fold_id in (fold, 1 - fold)
    )
    with workspace(texts.sparkSession) as persist:
        trusted = materialize(
            trusted.filter("text != ''").select(same_fold.alias("name"), "text")
        )
        model_names = trusted.select("name").distinct().take(kneser_ney.MAX_MODELS + 1)
        if len(model_names) > kneser_ney.MAX_MODELS:
            raise ValueError("the trusted text has too many languages")
        model_names = F.lit(sorted(name for (name,) in model_names)).cast(
            "array<string>"
        )
        training_model_id = F.array_position(model_names, F.col("name"))
        counts = kneser_ney.train(trusted.withColumn("model", training_model_id))
        counts = kneser_ney.NgramCounts(persist(counts.table), counts.order)
    candidate_ids = (
        F.nullif(F.array_position(model_names, name), F.lit(0))
        for name in (other_fold, same_fold)
    )
    model_id = F.when(F.col("language.name").isNotNull(), F.coalesce(*candidate_ids))
    texts = texts.withColumn(
        "model", F.coalesce(model_id, F.lit(kneser_ney.POOLED_MODEL_ID))
    )
    return kneser_ney.compute_cross_entropies(texts, counts)


def _weights(texts: DataFrame) -> DataFrame:
    """Return `(key, language, weight)`, downweighting near duplicates within each language.

    A text's weight is inversely proportional to the size of its largest min-hash bucket.
    """
    schema = f"{KEY_SCHEMA}, language struct<name: string>, hashes array<bigint>"
    hashed = materialize(map_batches(texts, _compute_min_hashes, schema))
    bucket_members = hashed.withColumn("hash", F.explode("hashes")).select(
        "key", F.xxhash64("language", "hash").alias("bucket")
    )
    shared_buckets = materialize(
        bucket_members.groupBy("bucket").count().filter("count > 1")
    )
    duplicate_counts = (
        lookup_join(bucket_members, shared_buckets, ["bucket"])
        .groupBy("key")
        .agg(F.max("count").alias("copies"))
    )
    weight = F.ceil(_FULL_WEIGHT / F.coalesce("copies", F.lit(1)))
    return hashed.join(duplicate_counts, "key", "left").select(
        "key", "language", weight.alias("weight")
    )


def _compute_min_hashes(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        words = split_words(batch["text"], lower=True)
        hashes = _MIN_HASHER.of(words.hashes(), words.offsets).ravel()
        offsets = np.arange(len(batch) + 1) * _MIN_HASHER.sketches
        yield batch.drop_columns("text").append_column(
            "hashes", arrays.to_list_array(hashes, offsets)
        )


def _compute_quantiles(scored: DataFrame, quantiles: tuple[float, float]) -> DataFrame:
    """Return `(language, lower, upper)` in bits. Each task emits a weighted score histogram."""
    binned_bits = F.ceil(F.col("bits") * _STEPS_PER_BIT) / _STEPS_PER_BIT
    lower, upper = (
        F.percentile(binned_bits, quantile, F.col("weight")) for quantile in quantiles
    )
    return scored.groupBy("language").agg(lower.alias("lower"), upper.alias("upper"))
