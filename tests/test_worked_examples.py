"""Check hand-computed results on a synthetic ledger, and invariants that hold for any ledger.

    day 0      m: coinbase                   -> A 10, B 30, C 5
    day 10     d: spends A's 10 and B's 30   -> donation address 8, A 31
    day 40     r: spends A's 31              -> ransom address 6, C 23
    day 45     x: spends the 6 and the 8     -> X 12, and a second output that is missing
    no tx row  u: spends a missing output    -> ransom address 1

Every row is stored twice.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from cointrail.functions.dates import SECONDS_PER_DAY
from cointrail.operators import destinations, funders
from cointrail.operators.cases import read_case
from cointrail.plans import network, watchlist
from cointrail.plans.catalog import QUERIES
from cointrail.plans.targets import DONATION_ADDRESS as D
from cointrail.plans.targets import RANSOM_ADDRESS as R
from cointrail.plans.targets import read_watchlist
from tests.support.sessions import clone_session
from tests.support.tables import (
    assert_same_rows,
    collect_sorted_rows,
    utc,
    write_tables,
)

A, B, C, X = "{A}", "{B}", "{C}", "{X}"
JAN, FEB = "2013-01", "2013-02"
T0, T10, T40, T45 = (
    int(utc(2013, 1, 1).timestamp()) + day * SECONDS_PER_DAY for day in (0, 10, 40, 45)
)

PAYMENTS = {
    "m": [(A, 10), (B, 30), (C, 5)],
    "d": [(D, 8), (A, 31)],
    "r": [(R, 6), (C, 23)],
    "x": [(X, 12)],
    "u": [(R, 1)],
}
TABLES = {
    "ledger_tx": [
        ("m", "b0", T0, 1, 3),
        ("d", "b1", T10, 2, 2),
        ("r", "b2", T40, 1, 2),
        ("x", "b3", T45, 2, 2),
    ],
    "ledger_vout": [
        (tx, value, n, address)
        for tx, outputs in PAYMENTS.items()
        for n, (address, value) in enumerate(outputs)
    ],
    "ledger_vin": [
        *(("m", None, None), ("d", "m", 0), ("d", "m", 1), ("r", "d", 1)),
        *(("x", "r", 0), ("x", "d", 0), ("u", "gone", 0)),
    ],
    "watchlist": [
        (D, "donation", "drive"),
        (R, "ransom", "locker"),
        ("{unpaid}", "ransom", None),
    ],
    "usd_rates": [(utc(2013, 2, 9), 20), (utc(2013, 2, 11), 99)],
}

EXPECTED = {
    "reconcile_declared_counts": [
        ("x", "mismatch", 2, 2, 2, 1),
        ("u", "no_transaction_row", None, None, 1, 1),
    ],
    "invalid_spends": [("u", "gone", 0, "missing_output")],
    "transaction_fees": [
        ("m", 0, 45, "minted", None),
        ("d", 40, 39, "ok", 1),
        ("r", 31, 29, "ok", 2),
        ("x", 14, 12, "incomplete", None),
    ],
    "monthly_fees": [(JAN, 1, 1.0, 1, 1), (FEB, 2, 0.5, 2, 2)],
    "resolve_prevouts": [
        ("m", None, None, "minted", None, None),
        ("d", "m", 0, "resolved", 10, A),
        ("d", "m", 1, "resolved", 30, B),
        ("r", "d", 1, "resolved", 31, A),
        ("x", "r", 0, "resolved", 6, R),
        ("x", "d", 0, "resolved", 8, D),
        ("u", "gone", 0, "missing", None, None),
    ],
    "output_lifetimes": [
        ("m", 0, 10, A, T0, JAN, "d", T10),
        ("m", 1, 30, B, T0, JAN, "d", T10),
        ("m", 2, 5, C, T0, JAN, None, None),
        ("d", 0, 8, D, T10, JAN, "x", T45),
        ("d", 1, 31, A, T10, JAN, "r", T40),
        ("r", 0, 6, R, T40, FEB, "x", T45),
        ("r", 1, 23, C, T40, FEB, None, None),
        ("x", 0, 12, X, T45, FEB, None, None),
        ("u", 0, 1, R, None, "unknown", None, None),
    ],
    "unspent_outputs": [
        ("m", 2, 5, C),
        ("r", 1, 23, C),
        ("x", 0, 12, X),
        ("u", 0, 1, R),
    ],
    "coin_days_destroyed": [
        (date(2013, 1, 11), 2, 40, 400.0, 10.0),
        (date(2013, 2, 10), 1, 31, 930.0, 30.0),
        (date(2013, 2, 15), 2, 14, 6 * 5.0 + 8 * 35, 310 / 14),
    ],
    "unspent_age_by_month": [
        (JAN, "under_30d", 2, 39),
        (JAN, "under_365d", 1, 5),
        (FEB, "under_30d", 2, 35),
        (FEB, "under_365d", 1, 5),
    ],
    "address_profiles": [
        (A, 2, 41, 0, T0, T10, 2, 4),
        (B, 1, 30, 0, T0, T0, 0, 2),
        (C, 2, 28, 28, T0, T40, 1, 0),
        (D, 1, 8, 0, T10, T10, 2, 1),
        (R, 2, 7, 1, T40, T40, 1, 1),
        (X, 1, 12, 12, T45, T45, 2, 0),
    ],
    "address_statements": [
        *((A, "m", T0, 10, 0, 10), (A, "d", T10, 31, 10, 31), (A, "r", T40, 0, 31, 0)),
        *((B, "m", T0, 30, 0, 30), (B, "d", T10, 0, 30, 0)),
        *((C, "m", T0, 5, 0, 5), (C, "r", T40, 23, 0, 28)),
        *((D, "d", T10, 8, 0, 8), (D, "x", T45, 0, 8, 0)),
        *((R, "r", T40, 6, 0, 6), (R, "x", T45, 0, 6, 0), (R, "u", None, 1, 0, 1)),
        (X, "x", T45, 12, 0, 12),
    ],
    "monthly_active_addresses": [(JAN, 4, 2, 4, 4), (FEB, 3, 3, 5, 2)],
    "address_reuse_cohorts": [
        (JAN, 0, 4, 4, 1.0),
        (JAN, 1, 1, 4, 0.25),
        (FEB, 0, 2, 2, 1.0),
    ],
    "monthly_top_receivers": [
        *((JAN, 1, A, 41, 2, None), (JAN, 2, B, 30, 1, None)),
        *((JAN, 3, D, 8, 1, None), (JAN, 4, C, 5, 1, None)),
        *((FEB, 1, C, 23, 1, 4), (FEB, 2, X, 12, 1, None), (FEB, 3, R, 6, 1, None)),
    ],
    "balance_concentration": [
        (34, 1, 28, 28, 28 / 41),
        (67, 1, 12, 12, 40 / 41),
        (100, 1, 1, 1, 1.0),
    ],
    "watchlist_monthly_receipts": [(D, JAN, 1, 1, 8, 8, 8), (R, FEB, 1, 1, 6, 6, 6)],
    # Gross metrics keep duplicates, so a three-way join of doubled rows counts each match 8 times.
    "watchlist_top_donors": [
        *((D, "input_value", 1, B, 8 * 30), (D, "input_value", 2, A, 8 * 10)),
        *((D, "donation_value", 1, A, 8 * 8), (D, "donation_value", 2, B, 8 * 8)),
        *((R, "input_value", 1, A, 8 * 31), (R, "donation_value", 1, A, 8 * 6)),
    ],
    "watchlist_onward_destinations": [(D, X, 8 * 8, 1, 1), (R, X, 8 * 6, 1, 1)],
    "watchlist_trace_coverage": [
        (D, 1, 8, 1, 8, 1, 8, 0, 0),
        (R, 2, 7, 1, 6, 1, 6, 1, 1),
        ("{unpaid}", *[0] * 8),
    ],
    "watchlist_holding_times": [
        (D, 1, 35.0 * SECONDS_PER_DAY, *[35 * SECONDS_PER_DAY] * 3),
        (R, 1, 5.0 * SECONDS_PER_DAY, *[5 * SECONDS_PER_DAY] * 3),
    ],
    "watchlist_shared_parties": [
        ("funders", D, R, 1, 1, 0, 0.5),
        ("destinations", D, R, 1, 0, 0, 1.0),
    ],
    "ransom_impact_in_usd": [
        ("locker", FEB, 1, 1, 6, 120),
        ("locker", "all", 1, 1, 6, 120),
    ],
    "export_case_ledgers": [
        ("drive", "d", True, False, False, 2, 4, 4),
        ("drive", "x", False, True, False, 2, 2, 4),
        ("drive", "m", False, False, True, 2, 6, 2),
        ("locker", "r", True, False, False, 2, 4, 2),
        ("locker", "u", True, False, False, 0, 2, 2),
        ("locker", "x", False, True, False, 2, 2, 4),
        ("locker", "d", False, False, True, 2, 4, 4),
        ("locker", "gone", False, False, True, 0, 0, 0),
    ],
    "address_wallets": [
        (A, A, 2),
        (B, A, 2),
        (C, C, 1),
        (D, D, 2),
        (R, D, 2),
        (X, X, 1),
    ],
    "top_donor_wallets": [(1, A, 2, 1, 8)],
    "ransom_wallet_revenue": [(D, 2, 1, 3, 15, 7)],
    "wallet_flow_edges": [(A, D, 14.0, 2), (A, C, 23.0, 1), (D, X, 12.0, 1)],
}


def run_queries_concurrently(spark, data_dir: str, query_names) -> dict:
    """Run queries concurrently, since a single query leaves most cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        tables = pool.map(
            lambda name: QUERIES[name](clone_session(spark), data_dir).toArrow(),
            query_names,
        )
        return dict(zip(query_names, tables))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict:
    duplicated_tables = {name: rows * 2 for name, rows in TABLES.items()}
    return run_queries_concurrently(
        spark,
        write_tables(tmp_path_factory.mktemp("worked"), **duplicated_tables),
        EXPECTED,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name], EXPECTED[name])


def test_cross_query_invariants_hold_on_sample_data(spark, sample_dir):
    query_names = """transaction_fees resolve_prevouts unspent_outputs output_lifetimes address_statements
        monthly_active_addresses address_reuse_cohorts balance_concentration
        watchlist_trace_coverage address_wallets""".split()
    tables = (
        table.to_pandas()
        for table in run_queries_concurrently(spark, sample_dir, query_names).values()
    )
    (
        fees,
        inputs,
        unspent,
        outputs,
        statements,
        active,
        cohorts,
        shares,
        coverage,
        wallets,
    ) = tables
    spends = inputs[inputs.status == "resolved"]

    assert (fees.fee_btc.dropna() >= 0).all()
    assert not inputs.duplicated(["spending_tx", "prev_tx", "prev_n"]).any()
    spent_outpoints = set(zip(spends.prev_tx, spends.prev_n))
    unspent_outpoints = set(zip(unspent.tx_hash, unspent.n))
    assert (
        spent_outpoints | unspent_outpoints == set(zip(outputs.tx_hash, outputs.n))
        and not spent_outpoints & unspent_outpoints
    )
    double_spend_addresses = set(
        spends.address[spends.duplicated(["prev_tx", "prev_n"])]
    )
    final_balances = (
        statements.sort_values(["epoch_s", "tx_hash"])
        .groupby("address")
        .balance_btc.last()
    )
    unspent_totals = Counter(unspent.groupby("address").value_btc.sum().to_dict())
    assert all(
        unspent_totals[address] == balance
        for address, balance in final_balances.items()
        if address not in double_spend_addresses
    )
    assert (
        active.new_count.sum() == statements.dropna(subset="epoch_s").address.nunique()
    )
    month_zero_cohorts = cohorts[
        (cohorts.months_later == 0) & (cohorts.reuse_share == 1)
    ]
    assert set(month_zero_cohorts.cohort_month) == set(cohorts.cohort_month)
    assert shares.set_index("percentile_no").running_share[100] == pytest.approx(1)
    assert (
        coverage.forward_count + coverage.unspent_count <= coverage.receipt_count
    ).all()
    assert spends.merge(wallets).groupby("spending_tx").wallet_id.nunique().max() == 1


def test_case_extract_traces_match_full_ledger(spark, sample_dir, tmp_path):
    watchlist.export_case_ledgers(spark, sample_dir, f"{tmp_path}/cases")
    watchlist_df = read_watchlist(spark, sample_dir).dropna(subset="case_name")
    case_name = watchlist_df.where(watchlist_df.address == R).first().case_name
    targets_df = watchlist_df.where(watchlist_df.case_name == case_name)
    case_ledger = read_case(spark, f"{tmp_path}/cases", case_name)
    addresses = {row[0] for row in collect_sorted_rows(targets_df)}
    for full_query, case_df in (
        (
            watchlist.watchlist_top_donors,
            funders.rank_funders_per_target(case_ledger, targets_df, 10),
        ),
        (
            watchlist.watchlist_onward_destinations,
            destinations.get_destinations_per_target(case_ledger, targets_df),
        ),
    ):
        assert (
            collect_sorted_rows(case_df)
            == [
                row
                for row in collect_sorted_rows(full_query(spark, sample_dir))
                if row[0] in addresses
            ]
            != []
        )
    assert read_case(spark, f"{tmp_path}/cases", "no such case").output_rows.isEmpty()


def test_payment_ring_is_reported_once_per_direction(spark, tmp_path):
    edges = [("a", "b", 3), ("a", "b", 4), ("b", "c", 9), ("c", "a", 8), ("a", "a", 1)]
    edges += [
        ("a", "c", 2),
        ("c", "b", 0),
        ("b", "a", 2),
        ("c", None, 1),
        (None, "b", 1),
        ("c", "d", 1),
    ]
    outputs, inputs = [], []
    for index, (sender, receiver, amount) in enumerate(edges):
        outputs += [
            (f"fund{index}", 10, 0, sender),
            (f"pay{index}", amount, 0, receiver),
        ]
        inputs += [(f"pay{index}", f"fund{index}", 0)]
    data_dir = write_tables(tmp_path, ledger_vout=outputs * 2, ledger_vin=inputs * 2)
    assert collect_sorted_rows(network.payment_rings(spark, data_dir)) == [
        ("a", "b", "c", 7),
        ("a", "c", "b", 0),
    ]
