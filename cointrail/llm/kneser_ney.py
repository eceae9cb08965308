"""Interpolated modified Kneser-Ney n-gram models, with join-based training and scoring.

Smoothing follows Chen and Goodman ("An empirical study of smoothing techniques for language
modeling", 1998). The models are byte-level, so they support any script and have no
out-of-vocabulary words. All digits are normalized to 0. A word that repeats the previous word is
replaced, along with the preceding space, by a single `DITTO` token, so that a short context can
capture word repetition.

Each n-gram is packed into one integer: its bytes in little-endian order, with the model id in the
bits above them. At most 256 n-grams share a context or a suffix, so aggregations and joins on the
count tables have no hot keys.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cointrail.llm import arrays
from cointrail.llm.rows import KEY_SCHEMA
from cointrail.llm.runtime import Batches, map_batches, workspace
from cointrail.llm.words import split_words, translate_bytes
from cointrail.sources.scratch import materialize, materialize_with_metric

ORDER = 5
MAX_MODELS = 2**15 - 1
POOLED_MODEL_ID = 0

# An n-gram with more than 1 / MAX_BROADCAST_NGRAMS of all occurrences would be a hot key in the
# join with the texts. At most this many such n-grams can exist, so they are broadcast instead.
MAX_BROADCAST_NGRAMS = 2**22

# Special tokens, using bytes that never occur in valid UTF-8.
END, DITTO, START = 0xFD, 0xFE, 0xFF

# Costs are fixed-point integers, so that their sums don't depend on the order of addition.
_UNITS_PER_BIT = 2**24
_DIGIT_NORMALIZATION_TABLE = np.array(
    [ord("0") if bytes([byte]).isdigit() else byte for byte in range(256)], np.uint8
)
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class NgramCounts:
    """Highest-order n-gram counts for a set of models, stored as `(ngram, count)` rows."""

    table: DataFrame
    order: int


def train(texts: DataFrame, order: int = ORDER) -> NgramCounts:
    """Count every n-gram in `(model, text)` rows. Model ids range from 1 to `MAX_MODELS`."""
    if not 1 <= order <= 6:
        raise ValueError("order must be from 1 to 6")
    with workspace(texts.sparkSession) as persist_result:
        return NgramCounts(persist_result(_count_ngrams(texts, order)), order)


def compute_cross_entropies(texts: DataFrame, counts: NgramCounts) -> DataFrame:
    """Compute the cross-entropy of each `(key, model, text)` row under its model.

    Returns `(key, symbols, bits)`, where `bits` is in bits per symbol. Keys must be unique and
    texts non-null. The end-of-text token counts as a symbol. Model `POOLED_MODEL_ID` combines the
    counts of all other models, and a model with no counts scores 8 bits per symbol.
    """
    spark = texts.sparkSession
    with workspace(spark) as persist_result:
        frequencies = _count_ngrams(texts, counts.order).withColumnRenamed(
            "count", "uses"
        )
        frequencies, total = materialize_with_metric(frequencies, F.sum("uses"))
        costs = materialize(with_ngram_costs(frequencies, counts))
        is_hot = F.col("uses") > 1 + (total or 0) // MAX_BROADCAST_NGRAMS
        hot_costs = costs.where(is_hot).select("ngram", "cost").toArrow()
        broadcast_costs = spark.sparkContext.broadcast(
            pd.Series(hot_costs["cost"].to_numpy(), hot_costs["ngram"].to_numpy())
        )
        schema = f"{KEY_SCHEMA}, symbols bigint, cost bigint, others array<bigint>"
        scorer = partial(_add_hot_costs, broadcast_costs, counts.order)
        hot_scores = materialize(
            map_batches(texts.select("key", "model", "text"), scorer, schema)
        )
        cold_scores = hot_scores.select("key", F.explode("others").alias("ngram")).join(
            costs, "ngram"
        )
        scores = hot_scores.drop("others").union(
            cold_scores.select("key", F.lit(0), "cost")
        )
        cross_entropy = F.sum("cost") / F.sum("symbols") / _UNITS_PER_BIT
        return persist_result(
            scores.groupBy("key").agg(
                F.sum("symbols").alias("symbols"), cross_entropy.alias("bits")
            )
        )


def with_ngram_costs(query_ngrams: DataFrame, counts: NgramCounts) -> DataFrame:
    """Add a `cost` column, proportional to `-log(probability)`, to distinct `(ngram, ...)` rows."""
    order, train_counts = counts.order, counts.table
    if not query_ngrams.where(
        F.shiftright("ngram", 8 * order) == POOLED_MODEL_ID
    ).isEmpty():
        train_counts = train_counts.union(
            train_counts.select(F.col("ngram") % (1 << 8 * order), "count")
        )
    # Add the query n-grams with a count of 0, so that unseen ones also get back-off weights.
    highest_order = train_counts.union(query_ngrams.select("ngram", F.lit(0)))
    highest_order = materialize(
        highest_order.groupBy("ngram").agg(F.sum("count").alias("count"))
    )
    weights = materialize(
        _weights(materialize(_count_all_orders(highest_order, order)))
    )
    scored = weights.where("n = 1").selectExpr(
        "ngram", "own + backoff / 256 AS probability"
    )
    for n in range(2, order + 1):
        lower_order = scored.selectExpr("ngram AS suffix", "probability")
        scored = (
            weights.where(F.col("n") == n)
            .join(lower_order, F.shiftright("ngram", 8) == F.col("suffix"))
            .selectExpr("ngram", "own + backoff * probability AS probability")
        )
    cost = F.round(-F.log2("probability") * _UNITS_PER_BIT).cast("bigint")
    return query_ngrams.join(scored.select("ngram", cost.alias("cost")), "ngram")


def _count_all_orders(highest_order: DataFrame, order: int) -> DataFrame:
    """Return `(n, ngram, count)` for all orders. Lower orders use continuation counts (distinct
    preceding symbols), except at the start of a text, where there is no preceding symbol.
    """
    counts_by_order = [highest_order.withColumn("n", F.lit(order))]
    for n in range(order - 1, 0, -1):
        suffix = F.shiftright("ngram", 8)
        weight = F.when(suffix % 256 == START, F.col("count")).otherwise(
            F.least("count", F.lit(1))
        )
        lower_order = counts_by_order[-1].select(
            suffix.alias("ngram"), weight.alias("count")
        )
        counts_by_order.append(
            lower_order.groupBy("ngram").agg(
                F.sum("count").alias("count"), F.lit(n).alias("n")
            )
        )
    return reduce(DataFrame.unionByName, counts_by_order)


def _weights(counts: DataFrame) -> DataFrame:
    """Return weights `(n, ngram, own, backoff)`, where `P(ngram) = own + backoff * P(suffix)`."""
    counts = counts.withColumn("model", F.expr("shiftright(ngram, 8 * n)"))
    context_window = Window.partitionBy(
        "n", F.expr("ngram & ~shiftleft(255L, 8 * n - 8)")
    )
    discount = F.col("discounts")[F.least("count", F.lit(3)).cast("int")]
    total = F.sum("count").over(context_window)
    return counts.join(F.broadcast(_estimate_discounts(counts)), ["model", "n"]).select(
        "n",
        "ngram",
        F.coalesce(F.try_divide(F.col("count") - discount, total), F.lit(0.0)).alias(
            "own"
        ),
        F.coalesce(
            F.try_divide(F.sum(discount).over(context_window), total), F.lit(1.0)
        ).alias("backoff"),
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts of 0, 1, 2, and 3 or more, per model and order.

    If the counts of counts give no valid estimate, the discount for a count `c` (capped at 3)
    falls back to `c / 2`.
    """
    count_of_counts = {c: F.count_if(F.col("count") == c) for c in range(1, 5)}
    y = F.try_divide(count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2])

    def estimate_discount(c: int) -> Column:
        estimate = c - (c + 1) * y * F.try_divide(
            count_of_counts[c + 1], count_of_counts[c]
        )
        return F.when((estimate > 0) & (estimate < c), estimate).otherwise(c / 2)

    discounts = F.array(F.lit(0.0), *map(estimate_discount, (1, 2, 3)))
    return counts.groupBy("model", "n").agg(discounts.alias("discounts"))


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        ngrams = (
            _extract_ngrams(batch, order)[0]
            for batch in arrays.slice_batches(batches, _SLICE_BYTES)
        )
        for ngram, count in arrays.count_keys(ngrams):
            yield pa.record_batch({"ngram": ngram, "count": count})

    partial_counts = map_batches(
        texts.select("model", "text"), count_partition, "ngram bigint, count bigint"
    )
    return partial_counts.groupBy("ngram").agg(F.sum("count").alias("count"))


def _add_hot_costs(hot: Broadcast, order: int, batches: Batches) -> Batches:
    """Sum the costs of each text's broadcast n-grams, and list its remaining n-grams."""
    costs = np.append(hot.value.to_numpy(), 0)
    for batch in arrays.slice_batches(batches, _SLICE_BYTES):
        ngrams, offsets = _extract_ngrams(batch, order)
        cost_idx = hot.value.index.get_indexer(ngrams)
        cold_idx = np.flatnonzero(cost_idx < 0)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "symbols": np.diff(offsets),
                "cost": np.add.reduceat(costs[cost_idx], offsets[:-1]),
                "others": arrays.to_list_array(
                    ngrams[cold_idx], np.searchsorted(cold_idx, offsets)
                ),
            }
        )


def _extract_ngrams(rows: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each symbol of each text, as a ragged array."""
    symbols, offsets = _encode_symbols(rows["text"])
    pad_positions = np.repeat(offsets[:-1], order - 1)
    padded = np.insert(symbols, pad_positions, START)
    windows = (
        arrays.sliding_uint64(padded)[: len(padded) - order + 1] & (1 << 8 * order) - 1
    )
    ngrams = windows[padded[order - 1 :] != START].view(np.int64)
    ngrams |= np.repeat(
        rows["model"].to_numpy().astype(np.int64) << 8 * order, np.diff(offsets)
    )
    return ngrams, offsets


def _encode_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    symbols = translate_bytes(words.data, _DIGIT_NORMALIZATION_TABLE)
    symbols[words.text_offsets[1:] - 1] = END
    hashes = words.hashes()
    text_idx = arrays.offsets_to_row_indices(words.offsets)
    repeat_idx = 1 + np.flatnonzero(
        (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1])
    )
    word_ends = words.starts + words.lengths
    ditto_idx = word_ends[repeat_idx - 1]
    symbols[ditto_idx] = DITTO
    symbols = np.delete(
        symbols,
        arrays.concat_ranges(ditto_idx + 1, word_ends[repeat_idx] - ditto_idx - 1),
    )
    return symbols, np.concatenate([[0], np.flatnonzero(symbols == END) + 1])
