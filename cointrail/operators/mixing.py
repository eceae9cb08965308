"""Mixing transactions, in which several owners pool coins into equal-value outputs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cointrail.functions.amounts import AMOUNT_TYPE, TOTAL_TYPE, ratio
from cointrail.ledger import OUTPOINT_KEY, PREVOUT_KEY, TX_KEY, Ledger
from cointrail.operators import hops
from cointrail.scaling.ordering import with_running_aggregates_skew_aware
from cointrail.scaling.skew import lookup_join
from cointrail.sources.scratch import materialize, materialize_if_large, scope

MAX_FEE_BTC = Decimal("0.0005")

_INPUT = [*TX_KEY, *PREVOUT_KEY]


def find_mixing_transactions(ledger: Ledger, min_parties: int = 3) -> DataFrame:
    """Find transactions where senders and `denomination_btc` receivers each reach `min_parties`."""
    denominations = materialize_if_large(
        ledger.outputs.groupBy(*TX_KEY, "value_btc")
        .agg(
            F.count_distinct("address").alias("receivers"),
            F.count("*").alias("outputs"),
        )
        .groupBy(*TX_KEY)
        .agg(
            F.expr(
                "max(struct(receivers, value_btc)) FILTER (WHERE value_btc > 0) AS commonest"
            ),
            F.sum("outputs").alias("output_count"),
        )
        .filter(F.col("commonest.receivers") >= min_parties)
    )
    senders = (
        hops.get_spends_for_transactions(ledger, denominations)
        .groupBy(*TX_KEY)
        .agg(F.count_distinct("address").alias("sender_count"))
        .filter(F.col("sender_count") >= min_parties)
    )
    return denominations.join(senders, TX_KEY).selectExpr(
        "tx_hash",
        "sender_count",
        "commonest.value_btc AS denomination_btc",
        "commonest.receivers AS receiver_count",
        "output_count",
    )


def link_inputs_to_outputs(
    ledger: Ledger, max_fee_btc: Decimal = MAX_FEE_BTC
) -> DataFrame:
    """Estimate how value flows from inputs `(prev_tx, prev_n)` to outputs `n` in each mix.

    A participant receives one equal-value output and the rest of their input, less a fee, as
    change. Only the change can be linked to an input. Each row's `evidence` is one of:

    - `exact_amount`: the input equals the change, the denomination and a fee up to `max_fee_btc`.
    - `largest_fit`: no input covers it alone; this is the largest unmatched one that fits within it.
    - `ambiguous`: either of the above, but `k` equal inputs or change outputs are tied. Each such
      input is linked to one output with `1/k` of the amount, and the rest goes through the pool.
    - `into_pool`: the unlinked remainder of an input, so `n` is null.
    - `from_pool`: the unlinked remainder of an output, so the input is null.

    `share` is the fraction of the output that a row funds or, for `into_pool`, of the pool.
    A trace continues along direct links and pro rata through the pool, which represents all the
    remaining input-output pairs without enumerating them.
    """
    mixes = materialize(
        find_mixing_transactions(ledger).select(*TX_KEY, "denomination_btc")
    )
    inputs = materialize(
        hops.get_spends_for_transactions(ledger, mixes).selectExpr(
            *_INPUT, "value_btc AS input_btc"
        )
    )
    outputs = materialize(
        lookup_join(ledger.output_rows, mixes, TX_KEY)
        .distinct()
        .selectExpr(*OUTPOINT_KEY, "value_btc AS output_btc", "denomination_btc")
    )
    with scope(mixes.sparkSession) as persist_result:
        links = persist_result(_link_change_outputs(inputs, outputs, max_fee_btc))

    def get_unlinked_amounts(
        df: DataFrame, join_keys: list[str], amount_col: str, evidence: str
    ) -> DataFrame:
        return (
            df.join(
                links.groupBy(*join_keys).agg(F.sum("linked_btc").alias("linked_btc")),
                join_keys,
                "left",
            )
            .withColumn(
                "linked_btc",
                F.expr(f"{amount_col} - coalesce(linked_btc, 0)").cast(AMOUNT_TYPE),
            )
            .withColumn("evidence", F.lit(evidence))
            .filter("linked_btc > 0")
        )

    into_pool = ledger.hot.spenders.with_aggregates(
        get_unlinked_amounts(inputs, _INPUT, "input_btc", "into_pool"),
        TX_KEY,
        pool_btc=F.sum("linked_btc"),
    )
    from_pool = get_unlinked_amounts(outputs, OUTPOINT_KEY, "output_btc", "from_pool")
    share = ratio("linked_btc", F.coalesce("output_btc", "pool_btc"))
    return (
        links.unionByName(into_pool, allowMissingColumns=True)
        .unionByName(from_pool, allowMissingColumns=True)
        .select(*_INPUT, "n", "evidence", "linked_btc", share.alias("share"))
    )


def _link_change_outputs(
    inputs: DataFrame, outputs: DataFrame, max_fee_btc: Decimal
) -> DataFrame:
    """Link change outputs to inputs by exact amount, falling back to the largest unmatched fit."""
    inputs = _with_equal_amount_count(
        inputs.filter("input_btc > 0"), "input_btc", "equal_inputs"
    )
    change_outputs = outputs.filter("output_btc > 0 AND output_btc != denomination_btc")
    change_outputs = _with_equal_amount_count(
        change_outputs, "output_btc", "equal_outputs"
    )
    amount = F.col("input_btc")
    required = F.expr("output_btc + denomination_btc")
    exact_matches = _match_change_to_inputs(
        inputs, change_outputs, amount, required, required + max_fee_btc, "exact_amount"
    )
    inputs = inputs.join(exact_matches, _INPUT, "left_anti")
    change_outputs = change_outputs.join(exact_matches, OUTPOINT_KEY, "left_anti")
    partial_matches = _match_change_to_inputs(
        inputs, change_outputs, -amount, -required, F.lit(0), "largest_fit"
    )
    tie_count = F.greatest("equal_inputs", "equal_outputs")
    return exact_matches.unionByName(partial_matches).select(
        *_INPUT,
        "n",
        "output_btc",
        F.when(tie_count > 1, "ambiguous")
        .otherwise(F.col("evidence"))
        .alias("evidence"),
        F.floor(F.least("input_btc", "output_btc") / tie_count, 8)
        .cast(AMOUNT_TYPE)
        .alias("linked_btc"),
    )


def _with_equal_amount_count(
    df: DataFrame, amount_col: str, count_col: str
) -> DataFrame:
    """Add `count_col`: the number of rows with the same transaction and amount."""
    counts = df.groupBy(*TX_KEY, amount_col).agg(F.count("*").alias(count_col))
    return materialize(lookup_join(df, counts, [*TX_KEY, amount_col]))


def _match_change_to_inputs(
    inputs: DataFrame,
    change_outputs: DataFrame,
    sort_key: Column,
    low: Column,
    high: Column,
    evidence: str,
) -> DataFrame:
    """Greedily match each change output to the first free input with `sort_key` in `[low, high]`.

    Change outputs are processed in order of `low`. An unmatched input with the same amount as a
    matched input is also linked to that input's change output.
    """
    input_events = inputs.withColumns(
        {"level": sort_key.cast(TOTAL_TYPE), "step": F.lit(1)}
    )
    bounds = F.posexplode(F.array(low.cast(TOTAL_TYPE), high.cast(TOTAL_TYPE))).alias(
        "step", "level"
    )
    bound_events = change_outputs.select("*", bounds).withColumn(
        "step", 2 * F.col("step")
    )
    events = input_events.unionByName(bound_events, allowMissingColumns=True)
    position_sums = {"place": F.expr("int(step = 1)")}
    events = materialize(
        with_running_aggregates_skew_aware(
            events, TX_KEY, ["level", "step", *PREVOUT_KEY], sums=position_sums
        )
    )
    change = F.struct("n", "output_btc", "equal_outputs").alias("change")
    candidate_ranges = (
        events.filter("step != 1")
        .groupBy(*TX_KEY, change)
        .agg(
            *map(
                F.expr,
                ["min(level) AS low", "min(place) AS first", "max(place) AS end"],
            )
        )
        .filter("first < end")
    )
    assignments = materialize(
        events.filter("step = 1")
        .select(*inputs.columns, "place")
        .join(
            _assign_first_free_positions(candidate_ranges), [*TX_KEY, "place"], "left"
        )
    )
    amount_keys = [*TX_KEY, "input_btc"]
    change_by_amount = (
        assignments.dropna(subset="change")
        .groupBy(*amount_keys)
        .agg(F.min("change").alias("other"))
    )
    matches = lookup_join(assignments, change_by_amount, amount_keys).withColumn(
        "change", F.coalesce("change", "other")
    )
    return matches.select(
        *inputs.columns, "change.*", F.lit(evidence).alias("evidence")
    )


def _assign_first_free_positions(candidate_ranges: DataFrame) -> DataFrame:
    """Assign each change output the first `place` in `[first, end)` after the previous output's.

    Within a run of overlapping ranges, this is its rank plus the running maximum of `first - rank`.
    """
    order_by = ["low", "change"]
    ranked = with_running_aggregates_skew_aware(
        candidate_ranges, TX_KEY, order_by, {"rank": F.lit(1)}, {"reach": F.col("end")}
    )
    run_start = F.expr("if(first < reach, NULL, rank)")
    runs = with_running_aggregates_skew_aware(
        ranked, TX_KEY, order_by, maxima={"run": run_start}
    )
    run_offset = F.struct(
        F.coalesce(run_start, "run").alias("run"), F.expr("first - rank AS lead")
    )
    max_offsets = with_running_aggregates_skew_aware(
        runs, TX_KEY, order_by, maxima={"earlier": run_offset}
    )
    assignments = max_offsets.withColumn(
        "place", F.col("rank") + F.greatest(run_offset, "earlier")["lead"]
    )
    return assignments.filter("place < end").select(*TX_KEY, "place", "change")
