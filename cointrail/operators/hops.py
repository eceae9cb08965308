"""Single-hop ledger traversals used to build backward and forward traces.

    earlier output --(tx_hash, n) = (prev_tx, prev_n)--> input --same transaction--> later output

Each step uses `probe` to match the rows traced so far against one full ledger table. A trace scans
the ledger but shuffles only matching rows, and the work for a high-volume address is distributed
across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.ledger import ADDRESS_KEY, PREVOUT_KEY, TX_KEY, Ledger, as_prevouts
from cointrail.scaling.skew import lookup_join, probe, tiled_join
from cointrail.sources.scratch import materialize_if_large

Targets = str | DataFrame


def filter_outputs_to(outputs: DataFrame, targets: Targets) -> DataFrame:
    """Filter outputs by exact match against one address or a DataFrame's `address` column."""
    if isinstance(targets, str):
        return outputs.filter(F.col("address") == targets)
    return outputs.join(targets, ADDRESS_KEY, "left_semi")


def receipts(ledger: Ledger, targets: Targets) -> DataFrame:
    """Return the deduplicated outputs that pay a target."""
    return filter_outputs_to(ledger.output_rows, targets).distinct()


def join_tx_times(ledger: Ledger, df: DataFrame) -> DataFrame:
    """Add `epoch_s` to `df`, dropping rows whose transaction has no timestamp.

    Timestamps are computed only for the transactions in `df`.
    """
    df = materialize_if_large(df)
    tx_rows = lookup_join(
        ledger.transaction_rows, df.select(*TX_KEY).distinct(), TX_KEY
    )
    return lookup_join(df, Ledger.of(transactions=tx_rows).times, TX_KEY)


def get_timed_receipts(ledger: Ledger, targets: Targets) -> DataFrame:
    """Return `receipts` with `epoch_s`, excluding transactions without a timestamp."""
    return join_tx_times(ledger, receipts(ledger, targets))


def semi_join(df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the distinct rows of `df` whose join key appears in `keys_df`."""
    return probe(df, keys_df.select(*join_keys), join_keys, distinct=True).distinct()


def resolve_prevouts(
    ledger: Ledger, inputs: DataFrame, keep_unresolved: bool = False
) -> DataFrame:
    """Add each spent output's `value_btc` and `address` to `inputs`, which must be distinct."""
    inputs = materialize_if_large(inputs)
    spending_inputs = inputs.filter("prev_tx IS NOT NULL")
    prevouts = semi_join(as_prevouts(ledger.output_rows), spending_inputs, PREVOUT_KEY)
    if not keep_unresolved:
        return lookup_join(spending_inputs, prevouts, PREVOUT_KEY)
    joined_inputs = lookup_join(spending_inputs, prevouts, PREVOUT_KEY, "left")
    return joined_inputs.unionByName(
        inputs.filter("prev_tx IS NULL"), allowMissingColumns=True
    )


def get_spends_for_transactions(ledger: Ledger, transactions: DataFrame) -> DataFrame:
    """Return the `ledger.spends` rows for the given transactions, resolving only their inputs."""
    return resolve_prevouts(ledger, semi_join(ledger.input_rows, transactions, TX_KEY))


def get_spends_for_outputs(ledger: Ledger, outputs: DataFrame) -> DataFrame:
    """Return the `ledger.spends` rows for the given distinct outputs, preserving extra columns."""
    return probe(ledger.input_rows, as_prevouts(outputs), PREVOUT_KEY).distinct()


def get_funding_inputs(ledger: Ledger, target: str) -> DataFrame:
    """Join each output paying the target to every input of the same transaction.

    The source columns are null for minted or unmatched inputs.
    """
    donations = materialize_if_large(
        receipts(ledger, target).selectExpr("tx_hash", "n", "value_btc AS donation_btc")
    )
    inputs = resolve_prevouts(
        ledger, semi_join(ledger.input_rows, donations, TX_KEY), keep_unresolved=True
    )
    sources = inputs.selectExpr(
        *TX_KEY, *PREVOUT_KEY, "address AS source_address", "value_btc AS source_btc"
    )
    return tiled_join(donations, sources, TX_KEY)


def get_parent_outputs(ledger: Ledger, target: str) -> DataFrame:
    """Join each transaction paying the target to every output of its parent transactions.

    This includes parent outputs that the transaction does not spend and that did not fund it.
    """
    inputs = semi_join(
        ledger.input_rows, filter_outputs_to(ledger.output_rows, target), TX_KEY
    )
    parent_txs = materialize_if_large(inputs.select("tx_hash", "prev_tx").distinct())
    outputs = ledger.output_rows.toDF(
        "prev_tx", "parent_n", "parent_btc", "parent_address"
    )
    outputs = semi_join(outputs, parent_txs, ["prev_tx"])
    pairs = tiled_join(parent_txs, outputs, ["prev_tx"])
    return pairs.select(
        "tx_hash", "prev_tx", "parent_n", "parent_address", "parent_btc"
    )


def get_spending_inputs(ledger: Ledger, target: str) -> DataFrame:
    """Return `(tx_hash, n, value_btc, spending_tx)` for each spend of an output paying the target."""
    return get_spends_for_outputs(ledger, receipts(ledger, target)).select(
        F.col("prev_tx").alias("tx_hash"),
        F.col("prev_n").alias("n"),
        "value_btc",
        F.col("tx_hash").alias("spending_tx"),
    )


def get_next_outputs(ledger: Ledger, target: str) -> DataFrame:
    """Join each row from `get_spending_inputs` to every output of its spending transaction."""
    join_keys = ["spending_tx"]
    spends = materialize_if_large(get_spending_inputs(ledger, target))
    outputs = ledger.output_rows.toDF(
        "spending_tx", "next_n", "next_btc", "next_address"
    )
    outputs = semi_join(outputs, spends, join_keys)
    pairs = tiled_join(spends, outputs, join_keys)
    return pairs.select(*spends.columns, "next_n", "next_address", "next_btc")
