"""Compare traces that cannot be expressed in SQL with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from contextlib import suppress
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cointrail import Ledger
from cointrail.functions.amounts import UNIT
from cointrail.operators import taint
from cointrail.operators.tracing import backward, forward, find_shortest_paths
from cointrail.plans import tracing
from cointrail.sources import scratch
from tests.support.tables import (
    assert_same_rows,
    collect_sorted_rows,
    select,
    write_tables,
)

TARGET = "{R}"


@pytest.fixture(scope="module")
def tiny_amounts_dir(tmp_path_factory) -> str:
    """Write a synthetic ledger with a few units per output, cycles, double spends and duplicates."""
    rng = random.Random(3)
    payees = [TARGET, None, "{A}", "{B}", "{C}", "{D}", "{E}"]
    outputs = [
        (f"t{tx}", rng.randint(-1, 12) * UNIT, n, rng.choice(payees))
        for tx in range(50)
        for n in range(14 if tx == 7 else rng.randint(1, 4))
    ]
    outpoints = [(tx_hash, n) for tx_hash, _, n, _ in outputs] + [
        (None, None),
        ("t1", None),
    ]
    inputs = [
        (f"t{tx}", *rng.choice(outpoints))
        for tx in range(52)
        for _ in range(14 if tx == 7 else rng.randint(1, 4))
    ]
    data_dir = tmp_path_factory.mktemp("tiny_amounts")
    return write_tables(
        data_dir, ledger_vout=outputs + outputs[::5], ledger_vin=inputs + inputs[::5]
    )


def compute_reference_fifo(data_dir: str, depth: int) -> list[tuple]:
    outputs = select(data_dir, "FROM outputs WHERE value_btc > 0")
    spends = select(
        data_dir, "SELECT spending_tx, tx_hash, n FROM spends WHERE value_btc > 0"
    )
    taint_flags = {
        (tx, n): [address == TARGET] * int(value / UNIT)
        for tx, n, value, address in outputs
    }
    for _ in range(depth):
        queues = defaultdict(list)
        for spending_tx, tx, n in spends:
            queues[spending_tx] += taint_flags[tx, n]
        for tx, n, _, address in outputs:
            propagated = [
                queues[tx].pop(0) if queues[tx] else False for _ in taint_flags[tx, n]
            ]
            taint_flags[tx, n] = [
                is_tainted or address == TARGET for is_tainted in propagated
            ]
    return [
        (tx, n, address, sum(taint_flags[tx, n]) * UNIT)
        for tx, n, _, address in outputs
        if any(taint_flags[tx, n])
    ]


def test_fifo_taint_matches_per_unit_reference(spark, tiny_amounts_dir):
    expected = compute_reference_fifo(tiny_amounts_dir, depth=6)
    assert expected != compute_reference_fifo(tiny_amounts_dir, depth=5)
    assert_same_rows(
        tracing.ransom_taint_fifo(spark, tiny_amounts_dir, TARGET), expected
    )


def test_fifo_taint_with_wide_transactions_split(large_spark, tiny_amounts_dir):
    tainted_df = tracing.ransom_taint_fifo(
        large_spark, tiny_amounts_dir, TARGET, depth=2
    )
    assert_same_rows(tainted_df, compute_reference_fifo(tiny_amounts_dir, depth=2))


def find_reference_paths(data_dir: str, depth: int) -> list[tuple]:
    spends = select(data_dir, "SELECT spending_tx, tx_hash, address FROM spends")
    outputs = select(data_dir, "SELECT tx_hash, address FROM outputs")
    exchanges = {
        row[0]
        for row in select(data_dir, "FROM categories WHERE category = 'exchange'")
    }
    targets = {
        row[0] for row in select(data_dir, "FROM watchlist WHERE category = 'ransom'")
    }
    paths_by_endpoints = defaultdict(list)
    for target in targets:
        paths = {
            spending_tx: [spending_tx]
            for spending_tx, _, address in spends
            if address == target
        }
        for _ in range(depth - 1):
            extended_paths = [
                [*paths[tx], spending_tx]
                for spending_tx, tx, address in spends
                if tx in paths and address not in exchanges
            ]
            for path in sorted(extended_paths):
                paths.setdefault(path[-1], path)
        for tx, address in outputs:
            if tx in paths and address in exchanges:
                paths_by_endpoints[target, address].append((len(paths[tx]), paths[tx]))
    return [
        (*endpoints, *min(candidates))
        for endpoints, candidates in paths_by_endpoints.items()
    ]


def test_paths_to_exchanges_are_shortest(spark, sample_dir):
    expected = find_reference_paths(sample_dir, depth=8)
    assert max(hops for _, _, hops, _ in expected) > 3
    assert_same_rows(tracing.ransom_paths_to_exchanges(spark, sample_dir), expected)


def test_paths_to_exchanges_match_reference_on_dirty_data(large_spark, messy_dir):
    paths_df = tracing.ransom_paths_to_exchanges(large_spark, messy_dir, depth=4)
    assert_same_rows(paths_df, find_reference_paths(messy_dir, depth=4))


@pytest.fixture(scope="module")
def long_chain(spark) -> Ledger:
    """Build a synthetic ledger of 150,000 transactions, each spending the previous one."""
    tx_df = spark.range(150_000, numPartitions=2).selectExpr(
        "id", "md5(string(id)) AS tx_hash"
    )
    outputs_df = tx_df.selectExpr(
        "tx_hash",
        "CAST(1 AS decimal(16,8)) AS value_btc",
        "0 AS n",
        "string(id) AS address",
    )
    inputs_df = tx_df.selectExpr(
        "tx_hash AS spending_tx", "md5(string(id - 1)) AS prev_tx", "0 AS prev_n"
    )
    return Ledger.of(
        outputs=scratch.materialize(outputs_df), inputs=scratch.materialize(inputs_df)
    )


def path_to_the_second_next(ledger: Ledger, target: str, depth: int):
    destinations_df = ledger.output_rows.sparkSession.sql(
        f"SELECT '{int(target) + 2}' AS address"
    )
    return find_shortest_paths(ledger, target, destinations_df, depth)


@pytest.mark.parametrize(
    "trace",
    [
        forward,
        backward,
        path_to_the_second_next,
        taint.pro_rata,
        taint.first_in_first_out,
    ],
)
def test_low_activity_target_avoids_large_shuffles_and_writes(
    spark, long_chain, monkeypatch, trace
):
    def list_shuffle_files() -> set[Path]:
        local_dirs = (
            spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
        )
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    original_write = scratch.write_and_scan
    existing_files = list_shuffle_files()
    file_sizes = []

    def record_write(df, folder: str):
        materialized_df = original_write(df, folder)
        file_sizes.extend(
            file.stat().st_size for file in Path(urlparse(folder).path).glob("part-*")
        )
        return materialized_df

    monkeypatch.setattr(scratch, "write_and_scan", record_write)
    assert 1 <= len(trace(long_chain, "500", 2).collect()) <= 3
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            file_sizes.append(file.stat().st_size)
    assert max(file_sizes) < 10_000


def test_similar_change_outputs_match_distinct_inputs_and_ties_are_ambiguous(
    spark, tmp_path
):
    # Synthetic inputs: three within one fee of each other, two equal, and one with a high fee.
    input_values = ["3.0001", "3.0002", "3.0003", "5.0001", "5.0001", "8.002"]
    output_values = ["2.0000", "2.0001", "2.0002", "4", "7", *["1"] * 6]
    outputs = [
        ("before", value, n, f"{{in{n}}}") for n, value in enumerate(input_values)
    ]
    outputs += [
        ("mix", value, n, f"{{out{n}}}") for n, value in enumerate(output_values)
    ]
    inputs = [("mix", "before", n) for n in range(len(input_values))]
    data_dir = write_tables(tmp_path, ledger_vout=outputs, ledger_vin=inputs)

    links_df = tracing.link_mixed_inputs_to_outputs(
        spark, data_dir, max_fee_btc=Decimal("0.002")
    )
    expected = [(n, n, "exact_amount", 1.0) for n in range(3)]
    expected += [
        (3, 3, "ambiguous", 0.5),
        (4, 3, "ambiguous", 0.5),
        (5, 4, "exact_amount", 1.0),
    ]
    assert_same_rows(
        links_df.dropna().select("prev_n", "n", "evidence", "share"), expected
    )


def test_mix_change_output_is_linked_to_funding_input(any_spark, tmp_path):
    # Synthetic mix: four participants each receive a 1 BTC output and pay a fee of 0.0001. The third
    # contributes two inputs, and the fourth has no change output.
    input_values = ["5", "2.5", "3", "0.4", "1.0001"]
    output_values = ["1", "3.9999", "1", "2.3999", "1", "1.4999", "1"]
    outputs = [
        ("before", value, n, f"{{in{n}}}") for n, value in enumerate(input_values)
    ]
    outputs += [
        ("mix", value, n, f"{{out{n}}}") for n, value in enumerate(output_values)
    ]
    inputs = [("mix", "before", n) for n in range(len(input_values))] + [
        ("mix", "absent", 0)
    ]
    data_dir = write_tables(tmp_path, ledger_vout=outputs * 2, ledger_vin=inputs * 2)

    links_df = tracing.link_mixed_inputs_to_outputs(any_spark, data_dir)
    direct_links_df = links_df.dropna().select(
        "prev_n", "n", "evidence", "linked_btc", "share"
    )
    expected = [
        (0, 1, "exact_amount", Decimal("3.9999"), 1.0),
        (1, 5, "exact_amount", Decimal("1.4999"), 1.0),
        (2, 3, "largest_fit", Decimal("2.3999"), 1.0),
    ]
    assert_same_rows(direct_links_df, expected)


def test_mix_links_account_for_every_input_and_output(spark, sample_dir):
    input_totals = Counter()
    output_totals = Counter()
    share_totals = Counter()
    links = collect_sorted_rows(tracing.link_mixed_inputs_to_outputs(spark, sample_dir))
    for tx_hash, prev_tx, prev_n, n, _, linked_btc, share in links:
        input_totals[tx_hash, prev_tx, prev_n] += linked_btc
        output_totals[tx_hash, n] += linked_btc
        share_totals[tx_hash, n] += share
    mix_hashes = {
        row[0]
        for row in collect_sorted_rows(tracing.mixing_transactions(spark, sample_dir))
    }
    assert mix_hashes == {link[0] for link in links}
    for spending_tx, tx_hash, n, value, _ in select(sample_dir, "FROM spends"):
        assert input_totals[spending_tx, tx_hash, n] == (
            value if spending_tx in mix_hashes else 0
        )
    for tx_hash, n, value, _ in select(sample_dir, "FROM outputs"):
        assert output_totals[tx_hash, n] == (value if tx_hash in mix_hashes else 0)
    assert all(share == pytest.approx(1) for share in share_totals.values())
