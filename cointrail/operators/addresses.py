"""Ledger-wide address analyses: activity, profiles, statements and wealth distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cointrail.functions import dates
from cointrail.functions.amounts import TOTAL_TYPE, ratio, total
from cointrail.ledger import ADDRESS_KEY, TX_KEY, Ledger
from cointrail.operators import coins
from cointrail.operators.counterparties import count_counterparties
from cointrail.scaling.ordering import with_running_aggregates, top_k_per_group
from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import materialize, materialize_with_count


def count_monthly_active_addresses(ledger: Ledger) -> DataFrame:
    """Return exact monthly counts of receiving, sending, active and first-seen addresses."""
    entries = ledger.entries.filter("address IS NOT NULL")
    # After the first aggregation, each address partition has at most one row per month.
    first_month = F.min("month").over(Window.partitionBy("address"))
    return (
        ledger.hot.transactions.join(entries, ledger.times, TX_KEY)
        .transform(dates.with_month)
        .groupBy("address", "month")
        .agg(
            F.expr("bool_or(receipt_count > 0) AS receives"),
            F.expr("bool_or(spend_count > 0) AS sends"),
        )
        .withColumn("is_new", F.col("month") == first_month)
        .groupBy("month")
        .agg(
            F.count_if("receives").alias("receiving_count"),
            F.count_if("sends").alias("sending_count"),
            F.count("*").alias("active_count"),
            F.count_if("is_new").alias("new_count"),
        )
        .transform(dates.label_months)
    )


def compute_reuse_cohorts(ledger: Ledger) -> DataFrame:
    """Group addresses into cohorts by first payment month and count those paid in each later month."""
    outputs = ledger.output_rows.select(*TX_KEY, "address").filter(
        "address IS NOT NULL"
    )
    # Every address is paid in its cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("address_count").over(Window.partitionBy("cohort"))
    return (
        ledger.hot.creators.join(outputs, ledger.times, TX_KEY)
        .transform(dates.with_month)
        .select("address", "month")
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("address")))
        .groupBy("cohort", F.expr("month - cohort AS months_later"))
        .agg(F.count("*").alias("address_count"))
        .select(
            dates.month_label(F.col("cohort")).alias("cohort_month"),
            "months_later",
            "address_count",
            cohort_size.alias("cohort_size"),
            ratio("address_count", cohort_size).alias("reuse_share"),
        )
    )


def build_address_profiles(ledger: Ledger) -> DataFrame:
    """Return each address's receipts, balance, first and last payment times and counterparty counts."""
    outputs = coins.with_spent_flag(ledger).filter("address IS NOT NULL")
    return (
        ledger.hot.creators.join(outputs, ledger.times, TX_KEY, "left")
        .groupBy("address")
        .agg(
            F.count("*").alias("receipt_count"),
            total("value_btc").alias("received_btc"),
            total("value_btc", where=~F.col("is_spent")).alias("balance_btc"),
            F.min("epoch_s").alias("first_paid_s"),
            F.max("epoch_s").alias("last_paid_s"),
        )
        .join(count_counterparties(ledger), ADDRESS_KEY, "left")
        .fillna(0, ["funder_count", "destination_count"])
    )


def build_address_statements(ledger: Ledger) -> DataFrame:
    """Return credit, debit and running balance per address and transaction, null timestamps last."""
    entries = ledger.entries.filter("address IS NOT NULL")
    statement_lines = ledger.hot.transactions.join(
        entries, ledger.times, TX_KEY, "left"
    ).select("address", *TX_KEY, "epoch_s", "credit_btc", "debit_btc")
    net_amount = F.expr("credit_btc - debit_btc").cast(TOTAL_TYPE)
    order_by = [F.asc_nulls_last("epoch_s"), "tx_hash"]
    return with_running_aggregates(
        statement_lines, ADDRESS_KEY, order_by, sums={"opening_btc": net_amount}
    ).select(
        *statement_lines.columns,
        (F.col("opening_btc") + net_amount).cast(TOTAL_TYPE).alias("balance_btc"),
    )


def monthly_top_receivers(ledger: Ledger, k: int = 10) -> DataFrame:
    """Return each month's top `k` addresses by amount received, with their previous month's rank.

    To avoid ranking a full month, the previous rank is computed by counting the addresses that
    sorted at or above each top receiver in the previous month.
    """
    monthly_totals = materialize(
        ledger.timed_outputs.filter("address IS NOT NULL")
        .transform(dates.with_month)
        .groupBy("month", "address")
        .agg(
            F.sum("value_btc").alias("received_btc"),
            F.count("*").alias("receipt_count"),
        )
    )
    top_receivers = top_k_per_group(
        monthly_totals, ["month"], [F.desc("received_btc"), "address"], k
    )
    previous_totals = monthly_totals.selectExpr(
        "month + 1 AS month",
        "address",
        "struct(-received_btc AS order, address) AS standing",
    )
    join_keys = ["month", "address"]
    rank_thresholds = lookup_join(
        previous_totals, top_receivers.select(*join_keys), join_keys
    )
    previous_ranks = (
        lookup_join(
            previous_totals.drop("address"),
            rank_thresholds.withColumnRenamed("standing", "mark"),
            ["month"],
        )
        .filter("standing <= mark")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("previous_rank"))
    )
    rank = F.col("rank").cast("bigint")
    return (
        top_receivers.join(previous_ranks, join_keys, "left")
        .select(
            "month", rank, "address", "received_btc", "receipt_count", "previous_rank"
        )
        .transform(dates.label_months)
    )


def balance_concentration(ledger: Ledger) -> DataFrame:
    """Aggregate positive balances by exact address percentile, highest balances first."""
    balances, holder_count = materialize_with_count(
        coins.get_unspent_outputs(ledger)
        .filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.sum("value_btc").alias("balance_btc"))
        .filter("balance_btc > 0")
    )
    ranked = with_running_aggregates(
        balances, [], [F.desc("balance_btc"), "address"], sums={"richer": F.lit(1)}
    )
    percentile = F.expr(f"int((100 * (richer + 1) - 1) DIV {max(holder_count, 1)} + 1)")
    total_balance = F.sum("balance_btc")
    cumulative_window = Window.orderBy("percentile_no")
    global_window = Window.partitionBy()
    return (
        ranked.groupBy(percentile.alias("percentile_no"))
        .agg(
            F.count("*").alias("address_count"),
            total("balance_btc").alias("balance_btc"),
            F.min("balance_btc").alias("least_btc"),
        )
        .withColumn(
            "running_share",
            ratio(
                total_balance.over(cumulative_window), total_balance.over(global_window)
            ),
        )
    )
