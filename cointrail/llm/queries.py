"""Predefined jobs `(spark, data_dir)` over the tables `documents`, `labels` and `embeddings`.

Each applies one operator, with its production parameters, to a whole table. Large results are
reported as digests; call the operators directly for texts, spans and token ids.
"""

from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cointrail.llm import arrays, bpe, spans
from cointrail.llm.embedding_dedup import find_near_duplicate_vectors
from cointrail.llm.hamming_search import find_nearest_codes, sign_code
from cointrail.llm.language_id import identify_languages, train_language_filters
from cointrail.llm.near_dedup import find_near_duplicate_groups
from cointrail.llm.packing import pack_related_documents
from cointrail.llm.pii import find_personal_data
from cointrail.llm.quality import score_quality
from cointrail.llm.runtime import workspace
from cointrail.llm.secret_scan import find_secrets
from cointrail.llm.sharding import record_size, write_shuffled_shards
from cointrail.llm.vocabularies import TextEncoder, vocabulary_path
from cointrail.sources.tables import table_path

END_OF_DOCUMENT = 2


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Return each embedding's near-duplicate count, group and group representative flag."""
    return find_near_duplicate_vectors(_read(spark, data_dir, "embeddings"), threshold)


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    shard_count: int = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents to shuffled shards and read back each one's shard and slot.

    The shards are balanced by row count (`rows`), so adding a shard redistributes all rows and
    `grown_shard` is always null.
    """
    shards = write_shuffled_shards(
        _read(spark, data_dir, "documents"), shard_count, output_dir
    )
    return shards.select(
        "doc_id",
        record_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of fixed-rule matches, plus all spans."""
    pii_df = find_personal_data(_read(spark, data_dir, "documents"))
    return pii_df.select(
        "doc_id", *_span_summary_columns(F.col("pii"), ["email", "ip", "card", "phone"])
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of fixed-rule matches, plus all spans."""
    secrets_df = find_secrets(_read(spark, data_dir, "documents"))
    return secrets_df.select(
        "doc_id", *_span_summary_columns(F.col("secrets"), ["assign", "access", "hex"])
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group of exact and near duplicates and its representative flag."""
    return find_near_duplicate_groups(_read(spark, data_dir, "documents"))


def nearest_sign_codes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by 100.

    All embeddings are searched, by Hamming distance between sign codes.
    """
    embeddings = _read(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_code(F.col("embedding")).alias("code"))
    return find_nearest_codes(codes.filter("vec_id % 100 = 0"), codes, k)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter is `held_out` of training for evaluation."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = train_language_filters(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""

    @F.arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        ids, offsets = arrays.to_ragged_values(id_lists)
        return pa.array(
            [sha256(ids[a:b].astype("<u4")).hexdigest() for a, b in pairwise(offsets)]
        )

    vocabulary = bpe.Vocabulary.read(
        vocabulary_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    with workspace(spark) as persist:
        encoded = bpe.encode(_read(spark, data_dir, "documents"), vocabulary)
        return persist(
            bpe.decode(encoded, vocabulary).select(
                "doc_id",
                F.size("ids").cast("bigint").alias("n_tokens"),
                digest("ids").alias("ids_sha256"),
                F.sha2("decoded", 256).alias("decoded_sha256"),
            )
        )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token checksum."""
    return training_pieces(_read(spark, data_dir, "documents"), tokenizer_dir).drop(
        "ids"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under models of trusted text, and whether it passes."""
    docs = _read(spark, data_dir, "documents")
    return score_quality(docs, trusted_documents(spark, data_dir))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that `labels` marks as high quality and does not mark as toxic."""
    trusted_labels = _read(spark, data_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return _read(spark, data_dir, "documents").join(
        trusted_labels.select("doc_id"), "doc_id", "left_semi"
    )


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences using the 49k word vocabulary."""
    encoder = TextEncoder.read(vocabulary_path("word_bpe_49k.json", tokenizer_dir))
    packed_df = pack_related_documents(docs, encoder, END_OF_DOCUMENT)
    return packed_df.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _span_summary_columns(all_spans: Column, kinds: list[str]) -> list[Column]:
    base_spans = F.filter(all_spans, lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(spans.format_spans(base_spans), 256).alias("base_sha256"),
        spans.format_spans(all_spans).alias("spans"),
    ]
