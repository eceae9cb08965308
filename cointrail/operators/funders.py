"""One-hop backward tracing: the addresses that funded a target.

The gross metrics cover every combination of a payment to the target, an input of the same
transaction and the output that input spends, including duplicate rows. They intentionally
overcount to show exposure. The combinations are never enumerated: each step is aggregated to one
weighted row per key before the next join. Use `pro_rata` for attribution that conserves value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions.amounts import ratio, total
from cointrail.ledger import PREVOUT_KEY, TX_KEY, Ledger, as_prevouts
from cointrail.operators import hops
from cointrail.scaling.ordering import top_k_per_group, top_k
from cointrail.scaling.skew import lookup_join, tiled_join
from cointrail.sources.scratch import materialize_if_large

RANKING_BASES = ("input_value", "donation_value")


def gross_totals(ledger: Ledger, targets: hops.Targets) -> DataFrame:
    """Return `(target, address, input_value, donation_value)` for each funding address.

    `input_value` counts the full spent output, including change, once per payment to the target.
    `donation_value` counts the full payment once per input.
    """
    payments = (
        hops.filter_outputs_to(ledger.output_rows, targets)
        .groupBy(F.col("address").alias("target"), *TX_KEY)
        .agg(F.count("*").alias("payment_count"), F.sum("value_btc").alias("paid_btc"))
    )
    funding_inputs = (
        lookup_join(ledger.input_rows, payments, TX_KEY)
        .groupBy("target", *PREVOUT_KEY)
        .agg(
            F.sum("payment_count").alias("payment_count"),
            total("paid_btc").alias("paid_btc"),
        )
    )
    prevouts = as_prevouts(ledger.output_rows).filter("address IS NOT NULL")
    return (
        lookup_join(prevouts, funding_inputs, PREVOUT_KEY)
        .groupBy("target", "address")
        .agg(
            total(F.expr("value_btc * payment_count")).alias("input_value"),
            total("paid_btc").alias("donation_value"),
        )
    )


def rank_funders(
    ledger: Ledger, target: str, basis: str = "input_value", k: int = 10
) -> DataFrame:
    """Return `(rank, address, total_btc)` for the top `k` gross totals, breaking ties by address."""
    if basis not in RANKING_BASES:
        raise ValueError(f"basis must be one of {RANKING_BASES}, not {basis!r}")
    totals = gross_totals(ledger, target).select(
        "address", F.col(basis).alias("total_btc")
    )
    return top_k(totals, [F.desc("total_btc"), "address"], k)


def rank_funders_per_target(
    ledger: Ledger, targets: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` funders per target and ranking basis in a single pass over the ledger."""
    totals = gross_totals(ledger, targets).unpivot(
        ["target", "address"], list(RANKING_BASES), "basis", "total_btc"
    )
    ranked = top_k_per_group(
        totals, ["target", "basis"], [F.desc("total_btc"), "address"], k
    )
    return ranked.select("target", "basis", "rank", "address", "total_btc")


def count_source_addresses(ledger: Ledger, target: str) -> DataFrame:
    """Count source address occurrences for each transaction paying the target.

    Return `(tx_hash, donation_btc, address, combination_count)`. A combination is a payment to the
    target, an input, and *any* output of that input's parent transaction. `donation_btc` is the
    value of the payment with the highest output index, not a sum.
    """
    payments = (
        hops.filter_outputs_to(ledger.output_rows, target)
        .groupBy(*TX_KEY)
        .agg(
            F.count("*").alias("payment_count"),
            F.max(F.struct("n", "value_btc"))["value_btc"].alias("donation_btc"),
        )
    )
    parent_txs = materialize_if_large(
        lookup_join(ledger.input_rows, payments, TX_KEY)
        .groupBy(*TX_KEY, "donation_btc", "prev_tx")
        .agg(F.sum("payment_count").alias("path_count"))
    )
    outputs = as_prevouts(ledger.output_rows).filter("address IS NOT NULL")
    parent_output_counts = (
        lookup_join(outputs, parent_txs.select("prev_tx").distinct(), ["prev_tx"])
        .groupBy("prev_tx", "address")
        .agg(F.count("*").alias("output_count"))
    )
    return (
        tiled_join(parent_txs, parent_output_counts, ["prev_tx"])
        .groupBy(*TX_KEY, "donation_btc", "address")
        .agg(F.expr("sum(path_count * output_count) AS combination_count"))
    )


def collect_source_addresses(ledger: Ledger, target: str) -> DataFrame:
    """Collect `count_source_addresses` output into one sorted address array per transaction.

    Each address is repeated `combination_count` times. Only distinct addresses are shuffled, but
    the final array is a single value and must fit in one task's memory. For larger transactions,
    `count_source_addresses` provides the same information.
    """
    address_counts = F.sort_array(
        F.collect_list(F.struct("address", "combination_count"))
    )
    repeated_addresses = F.transform(
        address_counts,
        lambda entry: F.array_repeat(
            entry.address, entry.combination_count.cast("int")
        ),
    )
    return (
        count_source_addresses(ledger, target)
        .groupBy(*TX_KEY, "donation_btc")
        .agg(F.flatten(repeated_addresses).alias("addresses"))
        .select("tx_hash", "addresses", "donation_btc")
    )


def get_donations(ledger: Ledger, target: str) -> DataFrame:
    """Return `(tx_hash, donation_btc)`, summing each transaction's distinct outputs to the target."""
    receipts = hops.receipts(ledger, target)
    return receipts.groupBy(*TX_KEY).agg(F.sum("value_btc").alias("donation_btc"))


def pro_rata(ledger: Ledger, target: str) -> DataFrame:
    """Return `(address, donated_btc, tx_count)`, allocating donations pro rata by input value."""
    donations = materialize_if_large(get_donations(ledger, target))
    hot_keys = ledger.hot.spenders
    senders = (
        hot_keys.cluster(hops.get_spends_for_transactions(ledger, donations), TX_KEY)
        .groupBy(*TX_KEY, "address")
        .agg(F.sum("value_btc").alias("debit_btc"))
    )
    senders = hot_keys.with_aggregates(senders, TX_KEY, spent_btc=F.sum("debit_btc"))
    attributed_btc = F.col("donation_btc") * ratio("debit_btc", "spent_btc")
    return (
        hot_keys.join(
            senders.filter("spent_btc > 0 AND address IS NOT NULL"), donations, TX_KEY
        )
        .groupBy("address")
        .agg(F.sum(attributed_btc).alias("donated_btc"), F.count("*").alias("tx_count"))
    )
