"""Encoding of addresses as 64-bit codes, for analyses that shuffle many address pairs."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.ledger import Ledger
from cointrail.scaling.skew import HotKeys, apply_bloom_filter
from cointrail.sources.scratch import materialize


def encode(ledger: Ledger) -> tuple[Ledger, DataFrame]:
    """Return the ledger with packed hashes and encoded addresses, plus a `(code, address)` lookup.

    Codes are unique: on a hash collision, all addresses are rehashed with a new salt.
    """
    for salt in count():
        code = F.when(F.isnotnull("address"), _hashed(salt))
        address_lookup = materialize(
            ledger.addresses.select(code.alias("code"), "address")
        )
        if address_lookup.groupBy("code").count().filter("count > 1").isEmpty():
            encoded_ledger = ledger.with_outputs(
                ledger.output_rows.withColumn("address", code)
            )
            return encoded_ledger.with_packed_hashes(), address_lookup


def decode(
    rows: DataFrame, address_lookup: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the codes in `columns` with their original addresses."""
    decoded = rows = materialize(rows)
    for column in columns:
        filtered_lookup = apply_bloom_filter(
            address_lookup.toDF(column, "_address"), rows, [column]
        )
        decoded = HotKeys.measure(rows, [column]).join(
            decoded, filtered_lookup, [column]
        )
        decoded = decoded.withColumn(column, F.col("_address")).select(*rows.columns)
    return decoded


def _hashed(salt: int) -> Column:
    return F.xxhash64(F.lit(salt), "address") if salt else F.xxhash64("address")
