"""Tests for streaming jobs across micro-batches and restarts, using synthetic data."""

import os
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from shutil import copyfile

import pyarrow.dataset
import pytest

from cointrail.functions.dates import SECONDS_PER_DAY
from cointrail.sources import versioned
from cointrail.sources.tables import read_table
from cointrail.streaming.alerts import SpendAlerts
from cointrail.streaming.balances import AddressBalances
from cointrail.streaming.bursts import PaymentBursts
from cointrail.streaming.completeness import TransactionStatus
from cointrail.streaming.counts import MonthlyCounts, SlidingCounts
from cointrail.streaming.donors import TopDonors
from cointrail.streaming.inbox import Inbox
from cointrail.streaming.outputs import OutputLoader
from tests.support.interruptions import stopped_at_commit
from tests.support.scans import ScanStats, recorded_passes
from tests.support.tables import collect_sorted_rows, utc, write_tables

# Daylight saving time ends in the session time zone within a month of this date.
START = utc(2014, 3, 20)


def day(offset: float):
    return START + timedelta(days=offset)


def make_raw_lines(arrival_day: float, *lines: str) -> list[tuple]:
    first_id = int(100 * arrival_day)
    return [
        (first_id + index, day(arrival_day), line) for index, line in enumerate(lines)
    ]


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job once per batch, simulating a post-commit crash and restart on the last batch."""
    inbox = Inbox(spark, str(tmp_path / "inbox"))

    def run(
        job, *batches: dict[str, list[tuple]], dies_after_commit: int = 1
    ) -> list[tuple]:
        for index, batch in enumerate(batches, start=1):
            data_dir = write_tables(tmp_path / f"delivery{index}", **batch)
            for table in job.tables:
                inbox.deliver(table, read_table(spark, data_dir, table))
            if index == len(batches):
                with stopped_at_commit(dies_after_commit, after=True):
                    job.run(inbox)
            job.run(inbox)
        return collect_sorted_rows(job.result())

    return run


def test_monthly_counts_process_one_text_file_per_batch(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox" / "dump_tx"
    input_dir.mkdir(parents=True)
    (input_dir / "monday.csv").write_text(
        "tx_hash,blockhash,time\na,b,1388534400\nc,d,0\n"
    )
    (input_dir / "tuesday.csv").write_text("c,d,0\n\ne,f,soon\n")
    job = MonthlyCounts(spark, folder)
    job.run(Inbox(spark, str(tmp_path / "inbox"), text=True, max_files_per_batch=1))
    assert collect_sorted_rows(job.result()) == [("1970-01", 2), ("2014-01", 1)]


def test_sliding_counts_exclude_and_report_early_and_late_lines(spark, folder, feed):
    def make_line(tx_hash: str, offset_seconds: int) -> str:
        return f"{tx_hash},b,{int(START.timestamp()) + offset_seconds}"

    job = SlidingCounts(spark, folder)
    counts = feed(
        job,
        {
            "dump_tx": make_raw_lines(
                3,
                make_line("fresh", 3 * SECONDS_PER_DAY),
                make_line("early", 3 * SECONDS_PER_DAY + 1),
            )
        },
        {
            "dump_tx": make_raw_lines(
                3,
                make_line("just", 0),
                make_line("just", 0),
                make_line("late", -1),
                "broken",
            )
        },
    )
    assert [window_start for window_start, _ in counts] == [
        date(2014, 3, day_of_month) for day_of_month in range(14, 24)
    ]
    assert [count for _, count in counts] == [2, 2, 2, 3, 3, 3, 3, 1, 1, 1]
    assert collect_sorted_rows(job.untimely_lines().select("tx_hash")) == [
        ("early",),
        ("late",),
    ]


def test_output_loader_keeps_first_valid_line_per_outpoint(spark, folder, feed):
    job = OutputLoader(spark, folder)
    outputs = feed(
        job,
        {"dump_vout": make_raw_lines(0, "t,much,0,{A}", "t,9,0,", "t,1,00,{B}")},
        {"dump_vout": make_raw_lines(900, "t,2,0,{C}", "t,3,1,{C}")},
    )
    assert outputs == [
        ("t", 0, 9, None, 1, day(0)),
        ("t", 1, 3, "{C}", 90_001, day(900)),
    ]
    assert collect_sorted_rows(job.quarantine()) == [
        ("dump_vout", 0, "bad_amount", "t,much,0,{A}")
    ]


def test_order_dependent_jobs_reject_unnumbered_text(spark, folder):
    with pytest.raises(ValueError, match="numbered lines"):
        OutputLoader(spark, folder).start(Inbox(spark, folder, text=True))


def test_transaction_completes_when_last_required_row_arrives(spark, folder, feed):
    status = feed(
        TransactionStatus(spark, folder),
        {
            "dump_tx": make_raw_lines(0, "t,b,1,0,0", "waiting,b,1,1,1"),
            "dump_vout": make_raw_lines(
                0, "t,1,0,{A}", "t,2,0,{B}", "undeclared,1,0,{A}"
            ),
            "dump_vin": make_raw_lines(0, "t,,", "t,,"),
        },
        {
            "dump_tx": make_raw_lines(1, "t,b,1,1,2", "t,b,1,9,9"),
            "dump_vout": make_raw_lines(2, "t,1,1,{A}")
            + make_raw_lines(3, "t,1,2,{A}"),
        },
    )
    assert status == [("t", 1, 3, day(2)), ("waiting", 0, 0, None)]


def test_alerts_match_within_thirty_days_in_either_order_and_only_once(
    spark, folder, feed
):
    alerts = feed(
        SpendAlerts(spark, folder, "{W}"),
        {
            "dump_vout": make_raw_lines(
                0, "a,1,0,{W}", "b,1,0,{W}", "c,1,0,{W}", "x,1,0,{other}"
            ),
            "dump_vin": make_raw_lines(0, "at_once,c,0", "ahead,d,0", "unwatched,x,0"),
        },
        {
            "dump_vout": make_raw_lines(30, "d,1,0,{W}")
            + make_raw_lines(90, "c,1,0,{W}"),
            "dump_vin": make_raw_lines(30, "just,a,0")
            + make_raw_lines(30.01, "late,b,0")
            + make_raw_lines(90, "at_once,c,0"),
        },
    )
    assert alerts == [
        ("{W}", "a", 0, 1, "just", day(30)),
        ("{W}", "c", 0, 1, "at_once", day(0)),
        ("{W}", "d", 0, 1, "ahead", day(30)),
    ]


def test_donors_count_each_join_match_once_regardless_of_arrival_order(
    spark, folder, feed
):
    source = ("p", 10, 0, "{A}")
    donation = ("d", 8, 0, "{D}")
    spend = ("d", "p", 0)
    ranking = feed(
        TopDonors(spark, folder, "{D}"),
        {"ledger_vout": [source, donation], "ledger_vin": [spend, ("d", "q", 0)]},
        {"ledger_vout": [source, donation, ("q", 50, 0, "{B}")], "ledger_vin": [spend]},
        dies_after_commit=2,
    )
    assert ranking == [(1, "{B}", 2 * 50), (2, "{A}", 2 * 2 * 2 * 10)]


def test_balances_ignore_duplicates_and_handle_out_of_order_spends(spark, folder, feed):
    first_outputs = [
        ("t", 1, 0, "{A}"),
        ("t", 2, 1, "{A}"),
        ("t", 4, 2, "{B}"),
        ("t", 8, 3, None),
    ]
    balances = feed(
        AddressBalances(spark, folder),
        {"ledger_vout": first_outputs, "ledger_vin": [("s", "u", 0), ("s", "t", 2)]},
        {
            "ledger_vout": [*first_outputs, ("u", 16, 0, "{A}")],
            "ledger_vin": [("s", "t", 0), ("again", "t", 2), ("s", "t", None)],
        },
    )
    assert balances == [("{A}", 3, 19, 1, 2), ("{B}", 1, 4, 0, 0)]


def test_late_output_merges_two_bursts(spark, tmp_path, folder, feed):
    times = [
        1,
        2,
        3,
        SECONDS_PER_DAY + 2,
        2 * SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY + 1,
        3 * SECONDS_PER_DAY + 1,
    ]
    transactions = [(f"t{index}", "b", time, 1, 1) for index, time in enumerate(times)]
    outputs = [(tx_hash, "0.5", 0, "{A}") for tx_hash, *_ in transactions]
    static_tx_df = read_table(
        spark, write_tables(tmp_path / "fixed", ledger_tx=transactions), "ledger_tx"
    )
    bursts = feed(
        PaymentBursts(spark, folder, static_tx_df),
        {"ledger_vout": outputs[:3] + outputs[4:]},
        {"ledger_vout": [outputs[3], outputs[0], ("untimed", 1, 0, "{A}")]},
    )
    assert bursts == [("{A}", 1, 2 * SECONDS_PER_DAY + 1, 7, Decimal("3.5"))]


def make_reverse_order_inbox(
    spark, tmp_path, *batches: dict[str, list[tuple]]
) -> Inbox:
    """Create an inbox whose backlog is read one file at a time, in reverse batch order."""
    for index, batch in enumerate(batches):
        data_dir = write_tables(tmp_path / f"delivery{index}", **batch)
        for table in batch:
            (tmp_path / "inbox" / table).mkdir(parents=True, exist_ok=True)
            file = copyfile(
                Path(data_dir, f"{table}.parquet"),
                tmp_path / "inbox" / table / str(index),
            )
            os.utime(file, (1e9 - index, 1e9 - index))
    return Inbox(spark, str(tmp_path / "inbox"), max_files_per_batch=1)


def test_sliding_counts_process_backlog_without_data_loss(spark, tmp_path, folder):
    backlog = (
        {"dump_tx": make_raw_lines(n, *[f"t,b,{int(day(n).timestamp())}"] * (n + 1))}
        for n in (0, 20, 40)
    )
    job = SlidingCounts(spark, folder)
    job.run(make_reverse_order_inbox(spark, tmp_path, *backlog))
    expected = [
        (day(n - offset).date(), n + 1) for n in (0, 20, 40) for offset in range(7)
    ]
    assert collect_sorted_rows(job.result()) == sorted(expected)


def test_alerts_process_backlog_without_data_loss_or_stateful_operators(
    spark, tmp_path, folder
):
    inbox = make_reverse_order_inbox(
        spark,
        tmp_path,
        {
            "dump_vout": make_raw_lines(0, "a,1,0,{W}", "b,1,0,{W}"),
            "dump_vin": make_raw_lines(0, "s,a,0"),
        },
        {
            "dump_vout": make_raw_lines(20, "c,1,0,{W}"),
            "dump_vin": make_raw_lines(20, "s,b,0"),
        },
        {
            "dump_vout": make_raw_lines(40, "a,1,0,{W}"),
            "dump_vin": make_raw_lines(40, "s,a,0", "s,c,0", "late,b,0"),
        },
    )
    job = SpendAlerts(spark, folder, "{W}")
    [query] = job.start(inbox)
    query.awaitTermination()
    assert [progress.stateOperators for progress in query.recentProgress] == [[]] * 3
    alerts = collect_sorted_rows(job.result().select("tx_hash", "alerted_at"))
    assert alerts == [("a", day(0)), ("b", day(20)), ("c", day(40))]


def make_transaction_chain(tx_ids: range) -> dict[str, list[tuple]]:
    """Build transactions that each spend the previous one and pay `{W}` and a unique address."""
    outputs = [
        (f"t{n}", 1, index, address)
        for n in tx_ids
        for index, address in enumerate([f"a{n}", "{W}"])
    ]
    inputs = [(f"t{n}", f"t{n - 1}", index) for n in tx_ids for index in range(2)]
    transactions = [(f"t{n}", "b", n, 2, 2) for n in tx_ids]
    typed_tables = {"tx": transactions, "vout": outputs, "vin": inputs}
    dumps = {
        name: make_raw_lines(0, *(",".join(map(str, row)) for row in rows))
        for name, rows in typed_tables.items()
    }
    return {f"ledger_{k}": v for k, v in typed_tables.items()} | {
        f"dump_{k}": v for k, v in dumps.items()
    }


@pytest.mark.parametrize(
    "job_type",
    [TopDonors, TransactionStatus, PaymentBursts, AddressBalances, SpendAlerts],
)
def test_small_batch_scans_small_fraction_of_history(
    spark, tmp_path, folder, monkeypatch, job_type
):
    monkeypatch.setattr(versioned, "ROWS_PER_SLOT", 100)
    history_dir = write_tables(
        tmp_path / "history", **make_transaction_chain(range(1, 1_501))
    )
    incremental_dir = write_tables(
        tmp_path / "news", **make_transaction_chain(range(1_500, 1_502))
    )
    static_tx_df = read_table(spark, history_dir, "ledger_tx").union(
        read_table(spark, incremental_dir, "ledger_tx")
    )
    job_args = {
        TopDonors: ["{W}", 1],
        SpendAlerts: ["{W}"],
        PaymentBursts: [static_tx_df],
    }
    job = job_type(spark, folder, *job_args.get(job_type, []))
    inbox = Inbox(spark, f"{tmp_path}/inbox")
    original_scan = versioned.VersionedTable._scan
    scan_fractions = []

    def record_scan(table, paths, schema):
        if (total_rows := sum(part.rows for part in table._manifest().parts)) > 1_000:
            scanned_rows = sum(
                pyarrow.dataset.dataset(path).count_rows()
                for part in paths
                for path in part
            )
            scan_fractions.append(scanned_rows / total_rows)
        return original_scan(table, paths, schema)

    for data_dir in (history_dir, incremental_dir):
        for table in job.tables:
            inbox.deliver(table, read_table(spark, data_dir, table))
        job.run(inbox)
        monkeypatch.setattr(versioned.VersionedTable, "_scan", record_scan)
    assert 0 < max(scan_fractions) < 0.35


def test_donor_drops_out_of_top_k_when_total_decreases(
    spark, folder, feed, monkeypatch
):
    monkeypatch.setattr(versioned, "ROWS_PER_SLOT", 2)
    sources = [("p", 9 - n, n, f"{{{n}}}") for n in range(8)]
    ranking = feed(
        TopDonors(spark, folder, "{D}", k=1),
        {
            "ledger_vout": [*sources, ("d", 1, 0, "{D}")],
            "ledger_vin": [("d", "p", n) for n in range(9)],
        },
        {"ledger_vout": [("p", -5, 8, "{0}")]},
        dies_after_commit=5,
    )
    assert ranking == [(1, "{1}", 8)]


def test_balances_read_each_backlog_row_once(spark, tmp_path, folder):
    spent_output = ("t", 1, 0, "{A}")
    unspent_output = ("t", 2, 1, "{A}")
    inbox = make_reverse_order_inbox(
        spark,
        tmp_path,
        {
            "ledger_vout": [spent_output, unspent_output],
            "ledger_vin": [("again", "t", 0)],
        },
        {"ledger_vout": [unspent_output], "ledger_vin": [("s", "t", 0)]},
        {
            "ledger_vout": [spent_output, spent_output],
            "ledger_vin": [("s", "unknown", 0)],
        },
    )
    job = AddressBalances(spark, folder)
    [query] = job.start(inbox)
    query.awaitTermination()
    assert collect_sorted_rows(job.result()) == [("{A}", 2, 3, 1, 2)]
    assert [progress.numInputRows for progress in query.recentProgress] == [3, 2, 3]


def test_balances_handle_nulls_conflicting_duplicates_and_empty_batches(
    spark, folder, feed
):
    rows_with_nulls = [
        ("t", 1, None, "{A}"),
        (None, 2, 0, "{A}"),
        ("u", None, 0, "{B}"),
        ("v", 4, 0, None),
    ]
    balances = feed(
        AddressBalances(spark, folder),
        {
            "ledger_vout": [*rows_with_nulls, ("w", 8, 0, ""), ("w", 16, 0, "")],
            "ledger_vin": [("s", None, 0)],
        },
        {},
        {
            "ledger_vout": [*rows_with_nulls, ("v", 4, 0, "{C}")],
            "ledger_vin": [("s", "t", None), (None, "w", 0)],
        },
    )
    assert balances == [("", 1, 16, 0, 0), ("{A}", 2, 3, 2, 3), ("{B}", 2, 0, 0, 0)]


def record_scans_per_delivery(
    job, tmp_path, *batches: dict[str, list[tuple]]
) -> list[ScanStats]:
    inbox = Inbox(job.spark, str(tmp_path / "inbox"))
    batch_stats = []
    for index, batch in enumerate(batches):
        data_dir = write_tables(tmp_path / f"delivery{index}", **batch)
        for table in job.tables:
            inbox.deliver(table, read_table(job.spark, data_dir, table))
        with recorded_passes() as stats:
            job.run(inbox)
        batch_stats.append(stats)
    return batch_stats


def test_bursts_process_large_batch_without_redundant_scans(
    large_spark, tmp_path, folder
):
    static_dir = write_tables(
        tmp_path / "fixed", **make_transaction_chain(range(1, 201))
    )
    job = PaymentBursts(
        large_spark, folder, read_table(large_spark, static_dir, "ledger_tx")
    )
    first_stats, second_stats = record_scans_per_delivery(
        job,
        tmp_path,
        make_transaction_chain(range(101, 201)),
        make_transaction_chain(range(1, 101)),
    )
    assert collect_sorted_rows(job.result()) == [("{W}", 1, 200, 200, 200)]
    for stats in (first_stats, second_stats):
        # New outputs are scanned twice: once to detect hot keys and once for the join.
        assert [count for count in stats.scans.values() if count > 1] == [2]
        assert stats.writes_under(f"{folder}/bursts") == 1
    assert first_stats.writes_under(f"{folder}/times") == 1


def test_bursts_handle_ties_nulls_duplicates_and_empty_batches(
    spark, tmp_path, folder, feed
):
    times = {
        "early": 5,
        "tie": 10,
        "far": 5 * SECONDS_PER_DAY,
        "edge": 6 * SECONDS_PER_DAY,
        "zero": 0,
        None: 10,
    }
    transactions = [(tx_hash, "b", time, 1, 1) for tx_hash, time in times.items()]
    static_tx_df = read_table(
        spark, write_tables(tmp_path / "fixed", ledger_tx=transactions), "ledger_tx"
    )
    initial_outputs = [
        ("tie", 1, 0, "{A}"),
        ("tie", 9, 0, "{A}"),
        ("tie", None, 1, "{A}"),
    ]
    initial_outputs += [("far", 1, n, "{A}") for n in range(3)]
    initial_outputs += [("tie", 1, 2, ""), ("tie", 1, 3, ""), ("tie", 1, 4, None)]
    initial_outputs += [("far", 1, n, "{quiet}") for n in range(3, 6)]
    new_outputs = [("tie", 2, None, "{A}"), ("tie", 0, 0, "{A}"), ("edge", 1, 0, "{A}")]
    new_outputs += [
        ("early", 1, 0, ""),
        ("tie", 1, 4, ""),
        ("zero", 1, 0, ""),
        (None, 1, 0, ""),
    ]
    bursts = feed(
        PaymentBursts(spark, folder, static_tx_df),
        {},
        {"ledger_vout": initial_outputs},
        {},
        {"ledger_vout": new_outputs * 2},
    )
    assert bursts == [
        ("", 5, 10, 4, 4),
        ("{A}", 10, 10, 3, 3),
        ("{A}", 5 * SECONDS_PER_DAY, 5 * SECONDS_PER_DAY, 3, 3),
        ("{quiet}", 5 * SECONDS_PER_DAY, 5 * SECONDS_PER_DAY, 3, 3),
    ]


def test_donors_avoid_redundant_scans_and_writes(spark, tmp_path, folder, monkeypatch):
    monkeypatch.setattr(versioned, "ROWS_PER_SLOT", 50)
    job = TopDonors(spark, folder, "{W}", k=2)
    batch_stats = record_scans_per_delivery(
        job,
        tmp_path,
        make_transaction_chain(range(101, 201)),
        make_transaction_chain(range(101)),
    )
    assert collect_sorted_rows(job.result()) == [(1, "{W}", 200), (2, "a0", 1)]
    for stats in batch_stats:
        batch_path = stats.writes[0]
        # One scan finds the payments; inputs and outputs are each stored once and joined once.
        assert (
            sum(
                count
                for path, count in stats.scans.items()
                if path.endswith(batch_path)
            )
            == 5
        )
        for table in ("inputs/rows", "sources/rows", "totals"):
            assert stats.writes_under(f"{folder}/{table}") == 1


@pytest.mark.parametrize("dies_after_commit", [1, 4])
def test_donors_handle_nulls_duplicates_and_empty_batches(
    spark, folder, feed, dies_after_commit
):
    donation = ("d", 1, 0, "{D}")
    spends = [("d", "p", n) for n in range(4)]
    batch_with_nulls = {
        "ledger_vout": [("p", 9, 2, None), ("p", None, 3, "{A}"), (None, 1, 0, "{D}")],
        "ledger_vin": [("d", None, 0), ("d", "p", None), (None, "p", 0)],
    }
    ranking = feed(
        TopDonors(spark, folder, "{D}"),
        {},
        {"ledger_vout": [("p", 10, 0, "{A}")], "ledger_vin": spends},
        batch_with_nulls,
        {
            "ledger_vout": [donation, donation, ("p", 3, 1, "")],
            "ledger_vin": spends[:1],
        },
        dies_after_commit=dies_after_commit,
    )
    assert ranking == [(1, "{A}", 2 * 2 * 10), (2, "", 2 * 3)]
