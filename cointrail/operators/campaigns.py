"""Ransom campaign analysis: payment amounts, USD revenue and potentially related addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cointrail.functions import dates
from cointrail.functions.amounts import ratio, total
from cointrail.ledger import Ledger
from cointrail.operators import hops
from cointrail.operators.prices import with_price
from cointrail.scaling.ordering import top_k_per_group
from cointrail.sources.scratch import materialize_if_large

# An amount is common if it appears in at least 1 in N of a target's receipts.
COMMON_AMOUNT_ONE_IN = 20


def get_top_payment_amounts(ledger: Ledger, target: str, k: int = 3) -> DataFrame:
    """Return the `k` most frequent payment amounts per month.

    Amounts are rounded to two decimal places so that fee differences don't split a group.
    """
    amount_counts = (
        hops.get_timed_receipts(ledger, target)
        .transform(dates.with_month)
        .groupBy(
            "month", F.round("value_btc", 2).cast("decimal(11,2)").alias("size_btc")
        )
        .agg(F.count("*").alias("payment_count"))
    )
    monthly_counts = amount_counts.groupBy("month").agg(
        F.sum("payment_count").alias("month_count")
    )
    share = ratio("payment_count", "month_count").alias("month_share")
    return (
        top_k_per_group(
            amount_counts, ["month"], [F.desc("payment_count"), F.desc("size_btc")], k
        )
        .join(monthly_counts, "month")
        .select("month", "rank", "size_btc", "payment_count", share)
        .transform(dates.label_months)
    )


def find_lookalike_addresses(ledger: Ledger, target: str) -> DataFrame:
    """Find other addresses that received one of the target's common amounts.

    A payment matches only if it falls between the target's first and last receipt of that amount.
    """
    amount_stats = (
        hops.get_timed_receipts(ledger, target)
        .groupBy("value_btc")
        .agg(
            F.count("*").alias("payment_count"),
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
        )
        .transform(materialize_if_large)
    )
    total_count = amount_stats.agg(F.sum("payment_count")).scalar()
    # Safe to broadcast: at most `COMMON_AMOUNT_ONE_IN` rows can pass this filter.
    common_amounts = F.broadcast(
        amount_stats.filter(
            F.col("payment_count") * COMMON_AMOUNT_ONE_IN >= total_count
        )
    )
    is_match = F.expr("epoch_s BETWEEN first_s AND last_s")
    return (
        ledger.timed_outputs.filter(F.col("address") != target)
        .join(common_amounts, "value_btc", "left")
        .groupBy("address")
        .agg(
            F.count_if(is_match).alias("match_count"),
            total("value_btc", where=is_match).alias("match_btc"),
            F.count("*").alias("receipt_count"),
        )
        .filter("match_count > 0")
        .withColumn("match_share", ratio("match_count", "receipt_count"))
    )


def sum_receipts_in_usd(
    ledger: Ledger, cases: DataFrame, rates: DataFrame
) -> DataFrame:
    """Sum each case's receipts at historical USD prices, per month and overall (labelled `all`).

    `cases` has `address` and `case_name` columns. An address in multiple cases counts toward each.
    """
    cases = (
        cases.select("address", "case_name").fillna({"case_name": "unnamed"}).distinct()
    )
    receipts_per_second = (
        hops.get_timed_receipts(ledger, cases)
        .join(cases, "address")
        .groupBy("case_name", "epoch_s")
        .agg(
            F.count("*").alias("receipt_count"),
            F.sum("value_btc").alias("received_btc"),
        )
    )
    # Cast to precision 25 so that multiplying by the price preserves all 12 decimal places.
    value_usd = F.col("received_btc").cast("decimal(25,8)") * F.col("usd_per_btc")
    return (
        with_price(receipts_per_second, rates)
        .transform(dates.with_month)
        .groupingSets([["case_name", "month"], ["case_name"]], "case_name", "month")
        .agg(
            F.sum("receipt_count").alias("receipt_count"),
            F.expr("sum(if(usd_per_btc IS NULL, 0, receipt_count))").alias(
                "priced_count"
            ),
            total("received_btc").alias("received_btc"),
            F.round(F.sum(value_usd), 2).cast("decimal(28,2)").alias("received_usd"),
        )
        .transform(dates.label_months)
        .fillna({"month_label": "all"})
    )
