"""Data quality checks for the ledger's internal consistency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions import dates
from cointrail.functions.amounts import TOTAL_TYPE, ratio, total
from cointrail.ledger import PREVOUT_KEY, TX_KEY, Ledger, as_prevouts
from cointrail.operators.coins import resolve_inputs


def find_count_mismatches(ledger: Ledger) -> DataFrame:
    """Return transactions whose declared input or output counts are missing or incorrect."""
    declared_counts = ledger.transactions.selectExpr(
        "tx_hash",
        "in_count AS declared_in",
        "out_count AS declared_out",
        "true AS listed",
    )
    input_counts = ledger.inputs.groupBy(*TX_KEY).agg(F.count("*").alias("found_in"))
    output_counts = ledger.outputs.groupBy(*TX_KEY).agg(F.count("*").alias("found_out"))
    problem = (
        F.when(F.isnull("listed"), "no_transaction_row")
        .when(F.expr("declared_in IS NULL OR declared_out IS NULL"), "undeclared")
        .when(
            F.expr("declared_in != found_in OR declared_out != found_out"), "mismatch"
        )
    )
    count_cols = ["declared_in", "declared_out", "found_in", "found_out"]
    # Union the three sources and aggregate once to avoid two full outer joins.
    return (
        declared_counts.unionByName(input_counts, allowMissingColumns=True)
        .unionByName(output_counts, allowMissingColumns=True)
        .groupBy(*TX_KEY)
        .agg(*(F.max(name).alias(name) for name in ["listed", *count_cols]))
        .fillna(0, ["found_in", "found_out"])
        .select(*TX_KEY, problem.alias("problem"), *count_cols)
        .filter("problem IS NOT NULL")
    )


def invalid_spends(ledger: Ledger) -> DataFrame:
    """Return one row per input and problem: `missing_output`, `double_spend` or `before_creation`."""
    hot_keys = ledger.hot
    existing_prevouts = as_prevouts(ledger.output_rows).select(*PREVOUT_KEY).distinct()
    inputs = hot_keys.prevouts.with_aggregates(
        ledger.claims, PREVOUT_KEY, spender_count=F.count("prev_n")
    )
    inputs = hot_keys.prevouts.join(
        inputs, existing_prevouts.withColumn("found", F.lit(True)), PREVOUT_KEY, "left"
    )
    inputs = hot_keys.parents.join(
        inputs, ledger.times.toDF("prev_tx", "prev_s"), ["prev_tx"], "left"
    )
    inputs = hot_keys.spenders.join(inputs, ledger.times, TX_KEY, "left")
    problems = F.array(
        F.when(F.isnull("found"), "missing_output"),
        F.when(F.expr("spender_count > 1"), "double_spend"),
        F.when(F.expr("epoch_s < prev_s"), "before_creation"),
    )
    return inputs.select(
        F.col("tx_hash").alias("spending_tx"),
        *PREVOUT_KEY,
        F.explode(problems).alias("problem")
    ).filter("problem IS NOT NULL")


def compute_fees(ledger: Ledger) -> DataFrame:
    """Compute the input total, output total and fee for each row of `ledger.transactions`.

    The fee is null unless `status` is `ok`. The other statuses are `minted`, `incomplete`
    (rows are missing) and `overspent`.
    """
    input_totals = (
        resolve_inputs(ledger)
        .groupBy(*TX_KEY)
        .agg(
            F.count("*").alias("found_in"),
            F.sum("value_btc").alias("input_btc"),
            F.expr("bool_or(status = 'minted') AS mints"),
            F.expr("bool_or(status = 'missing') AS misses"),
        )
    )
    output_totals = ledger.outputs.groupBy(*TX_KEY).agg(
        F.count("*").alias("found_out"), F.sum("value_btc").alias("output_btc")
    )
    is_incomplete = F.expr(
        "misses OR NOT (in_count <=> found_in AND out_count <=> found_out)"
    )
    status = (
        F.when(F.col("mints"), "minted")
        .when(is_incomplete, "incomplete")
        .when(F.expr("output_btc > input_btc"), "overspent")
        .otherwise("ok")
    )
    fee = F.expr("if(status = 'ok', input_btc - output_btc, NULL)")
    return (
        ledger.transactions.join(input_totals, TX_KEY, "left")
        .join(output_totals, TX_KEY, "left")
        .fillna(0, ["found_in", "found_out", "input_btc", "output_btc"])
        .select(*TX_KEY, "input_btc", "output_btc", status.alias("status"))
        .withColumn("fee_btc", fee.cast(TOTAL_TYPE))
    )


def monthly_fees(ledger: Ledger) -> DataFrame:
    """Aggregate known fees by month, including the share of transactions with a known fee."""
    return (
        compute_fees(ledger)
        .filter("status != 'minted'")
        .join(ledger.times, TX_KEY)
        .transform(dates.with_month)
        .groupBy("month")
        .agg(
            F.count("*").alias("tx_count"),
            ratio(F.count("fee_btc"), F.count("*")).alias("known_share"),
            total("fee_btc").alias("fee_btc"),
            F.max("fee_btc").alias("largest_fee_btc"),
        )
        .transform(dates.label_months)
    )
