"""Test that approximate queries match exact results within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from cointrail.plans import estimates
from tests.support.tables import (
    assert_same_rows,
    collect_sorted_rows,
    select,
    write_tables,
)


@pytest.fixture(
    params=[("spark", "large_sample_dir"), ("large_spark", "messy_dir")], ids="-".join
)
def setting(request):
    return [request.getfixturevalue(name) for name in request.param]


def test_distinct_addresses_within_five_percent(setting):
    spark, data_dir = setting
    addresses_by_period = defaultdict(list)
    query = "SELECT month_label, address FROM timed_outputs WHERE address IS NOT NULL"
    for month, address in select(data_dir, query):
        for period in (month, month[:4], "all"):
            addresses_by_period[period].append(address)
    rows = collect_sorted_rows(estimates.approx_receiving_addresses(spark, data_dir))
    assert [row[0] for row in rows] == sorted(addresses_by_period)
    for period, output_count, estimate in rows:
        assert output_count == len(addresses_by_period[period])
        assert estimate == pytest.approx(
            len(set(addresses_by_period[period])), rel=0.05
        )


def test_downstream_reach_within_fifteen_percent(setting):
    spark, data_dir = setting
    reachable = defaultdict(set)
    for tx_hash, address in select(data_dir, "SELECT tx_hash, address FROM outputs"):
        reachable[tx_hash] |= {address} - {None}
    edges = select(data_dir, "SELECT DISTINCT tx_hash, spending_tx FROM spends")
    for _ in range(4):
        next_reachable = {
            tx_hash: set(addresses) for tx_hash, addresses in reachable.items()
        }
        for tx_hash, spending_tx in edges:
            next_reachable[tx_hash] |= reachable.get(spending_tx, set())
        reachable = next_reachable
    approx_counts = dict(
        collect_sorted_rows(estimates.approx_downstream_reach(spark, data_dir))
    )
    assert approx_counts.keys() == reachable.keys()
    relative_errors = [
        abs(approx_counts[tx] - len(reachable[tx])) / max(len(reachable[tx]), 1)
        for tx in reachable
    ]
    assert max(relative_errors) <= 0.15


def test_quantiles_are_observed_values_within_rank_tolerance(setting):
    spark, data_dir = setting
    amounts_by_month = defaultdict(list)
    for month, value in select(
        data_dir, "SELECT month_label, value_btc FROM timed_outputs"
    ):
        amounts_by_month[month].append(value)
    rows = collect_sorted_rows(estimates.approx_output_value_quantiles(spark, data_dir))
    assert [row[0] for row in rows] == sorted(amounts_by_month)
    for month, count, *quantiles in rows:
        assert count == len(amounts_by_month[month])
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts_by_month[month], value) + 1
            max_rank = bisect_right(amounts_by_month[month], value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_busiest_addresses_include_all_heavy_hitters(setting):
    spark, data_dir = setting
    query = "SELECT address, count(*) FROM ledger_vout WHERE address IS NOT NULL GROUP BY address"
    exact_counts = dict(select(data_dir, query))
    error_bound = sum(exact_counts.values()) / 1000
    approx_counts = dict(
        collect_sorted_rows(estimates.approx_busiest_addresses(spark, data_dir))
    )
    assert approx_counts.keys() >= {
        address for address in exact_counts if exact_counts[address] >= 2 * error_bound
    }
    for address, estimate in approx_counts.items():
        assert exact_counts[address] >= error_bound
        assert abs(estimate - exact_counts[address]) <= error_bound


def find_similar_pairs(data_dir: str) -> list[tuple]:
    funders = defaultdict(set)
    for sender, receiver in select(data_dir, "FROM payments WHERE sender <> receiver"):
        funders[receiver].add(sender)
    eligible_addresses = sorted(
        address for address in funders if len(funders[address]) >= 5
    )
    pairs = []
    for a, b in combinations(eligible_addresses, 2):
        intersection_size = len(funders[a] & funders[b])
        union_size = len(funders[a] | funders[b])
        if 5 * intersection_size >= 4 * union_size:
            pairs.append((a, b, intersection_size, intersection_size / union_size))
    return pairs


def test_similar_funder_sets_on_sample_data(spark, sample_dir):
    pairs_df = estimates.approx_similar_funder_sets(spark, sample_dir)
    assert_same_rows(pairs_df, find_similar_pairs(sample_dir))


def test_similar_funder_sets_with_funder_shared_by_all_payees(large_spark, tmp_path):
    # Synthetic data: each payee is funded by a shared hub and by most members of one of four groups.
    rng = random.Random(5)
    outputs, inputs = [], []
    for payee in range(80):
        funder_group = [
            f"{{f{payee % 4}.{member}}}" for member in range(4 + 3 * (payee % 4))
        ]
        funders = [
            "{hub}",
            None,
            f"{{p{payee}}}",
            *(f for f in funder_group if rng.random() < 0.88),
        ]
        outputs.append((f"pay{payee}", 1, 0, f"{{p{payee}}}"))
        outputs += [(f"fund{payee}", 1, n, funder) for n, funder in enumerate(funders)]
        inputs += [(f"pay{payee}", f"fund{payee}", n) for n in range(len(funders))]
    data_dir = write_tables(tmp_path, ledger_vout=outputs * 2, ledger_vin=inputs)
    expected = find_similar_pairs(data_dir)
    assert {0.8, 1.0} <= {jaccard for *_, jaccard in expected}
    assert_same_rows(
        estimates.approx_similar_funder_sets(large_spark, data_dir), expected
    )
