"""Transaction patterns relevant to tracing: change outputs and peel chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions.amounts import AMOUNT_TYPE
from cointrail.ledger import OUTPOINT_KEY, PREVOUT_KEY, TX_KEY, Ledger
from cointrail.scaling.components import connected_components
from cointrail.sources.scratch import materialize


def find_likely_change_outputs(ledger: Ledger) -> DataFrame:
    """Return the likely change output of each transaction that has an unambiguous candidate.

    It is the only output that pays a sending address (`same_address`) or, if none does, the only
    one whose address is paid nowhere else in the ledger (`single_use`).
    """
    pays_sender = F.expr(
        "spend_count > 0 AND receipt_count > 0 AND address IS NOT NULL"
    )
    output_struct = F.struct(
        F.col("first_n").alias("n"), "address", F.col("credit_btc").alias("value_btc")
    )
    transactions = (
        ledger.entries.groupBy(*TX_KEY)
        .agg(
            F.expr(
                "sum(receipt_count) >= 2 AND sum(spend_count) >= 1 AS may_have_change"
            ),
            F.sum(F.when(pays_sender, F.col("receipt_count")).otherwise(0)).alias(
                "returned_count"
            ),
            F.max(F.when(pays_sender, output_struct)).alias("returned"),
        )
        .filter("may_have_change AND returned_count <= 1")
    )
    single_use_outputs = (
        ledger.coins.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(
            F.count("*").alias("uses"),
            F.max(F.struct(*OUTPOINT_KEY, "value_btc")).alias("only"),
        )
        .filter("uses = 1")
        .select("address", "only.*")
        .groupBy(*TX_KEY)
        .agg(
            F.count("*").alias("fresh_count"),
            F.max(F.struct("n", "address", "value_btc")).alias("fresh"),
        )
        .filter("fresh_count = 1")
    )
    return (
        transactions.join(single_use_outputs, TX_KEY, "left")
        .withColumn("change", F.coalesce("returned", "fresh"))
        .filter("change IS NOT NULL")
        .select(
            *TX_KEY,
            "change.n",
            "change.address",
            F.col("change.value_btc").cast(AMOUNT_TYPE).alias("value_btc"),
            F.expr("if(returned_count = 1, 'same_address', 'single_use') AS reason"),
        )
    )


def find_peel_chains(ledger: Ledger, min_steps: int = 3) -> DataFrame:
    """Find chains of transactions that each split one small payment off a large coin.

    A step has at most one predecessor and one successor, so the chains are the connected
    components of the steps. A component without a first step is a cycle and is excluded.
    """
    if min_steps < 2:
        raise ValueError(f"a chain has at least 2 steps, not {min_steps}")
    steps = materialize(_find_peel_steps(ledger))
    edges = steps.select("tx_hash", "next_tx").join(
        steps.selectExpr("tx_hash AS next_tx"), "next_tx", "left_semi"
    )
    chains = connected_components(edges.selectExpr("tx_hash AS a", "next_tx AS b"))
    endpoint_flags = (
        edges.unpivot([], ["tx_hash", "next_tx"], "role", "step")
        .groupBy(F.col("step").alias("tx_hash"))
        .agg(
            F.expr("bool_and(role = 'tx_hash') AS is_first"),
            F.expr("bool_and(role = 'next_tx') AS is_last"),
        )
    )
    return (
        steps.join(endpoint_flags, TX_KEY)
        .join(chains.toDF("tx_hash", "chain"), TX_KEY)
        .groupBy("chain")
        .agg(
            F.expr("max(tx_hash) FILTER (WHERE is_first) AS first_tx"),
            F.expr("max(tx_hash) FILTER (WHERE is_last) AS last_tx"),
            F.count("*").alias("step_count"),
            F.sum("smaller_btc").alias("peeled_btc"),
            F.expr("max(larger_btc) FILTER (WHERE is_last) AS remaining_btc"),
        )
        .filter(F.isnotnull("first_tx") & (F.col("step_count") >= min_steps))
        .drop("chain")
    )


def _find_peel_steps(ledger: Ledger) -> DataFrame:
    """Find transactions with one input and two unequal outputs.

    `next_tx` is the transaction that spends the larger output, or null unless there is exactly one.
    """
    unequal_splits = (
        ledger.outputs.groupBy(*TX_KEY)
        .agg(
            F.count("*").alias("output_count"),
            F.min("value_btc").alias("smaller_btc"),
            F.max("value_btc").alias("larger_btc"),
            F.max_by("n", "value_btc").alias("n"),
        )
        .filter("output_count = 2 AND smaller_btc < larger_btc")
    )
    single_input_txs = ledger.inputs.groupBy(*TX_KEY).count().filter("count = 1")
    sole_spenders = (
        ledger.claims.groupBy(*PREVOUT_KEY)
        .agg(F.max("tx_hash").alias("next_tx"), F.count("*").alias("spender_count"))
        .filter("spender_count = 1")
        .select(*PREVOUT_KEY, "next_tx")
        .toDF(*OUTPOINT_KEY, "next_tx")
    )
    return (
        unequal_splits.join(single_input_txs, TX_KEY)
        .join(sole_spenders, OUTPOINT_KEY, "left")
        .select("tx_hash", "smaller_btc", "larger_btc", "next_tx")
    )
