"""Encode transaction hashes as 64-bit integers to reduce shuffle size in iterative analyses."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.ledger import TX_KEY, Ledger, packed_hash
from cointrail.scaling.skew import apply_bloom_filter

HashEncoder = Callable[[str], Column]


def codings() -> Iterator[HashEncoder]:
    """Generate differently salted encoders indefinitely, to try until one `is_collision_free`."""
    return (partial(_encode_hash, attempt) for attempt in count())


def is_collision_free(encoder: HashEncoder, ledger: Ledger, codes: DataFrame) -> bool:
    """Return True if no value in the single-column `codes` maps to multiple ledger hashes."""
    input_hashes = ledger.input_rows.select(F.explode(F.array("tx_hash", "prev_tx")))
    hashes = ledger.output_rows.select(*TX_KEY).union(input_hashes).dropna()
    candidates = apply_bloom_filter(
        hashes.withColumn("code", encoder("tx_hash")), codes.toDF("code"), ["code"]
    )
    code_hash_pairs = candidates.select("code", packed_hash("tx_hash")).distinct()
    return code_hash_pairs.groupBy("code").count().filter("count > 1").isEmpty()


def _encode_hash(attempt: int, name: str) -> Column:
    return F.when(F.isnotnull(name), F.xxhash64(F.lit(attempt), name))
