"""End-to-end CLI tests, from text files to reports, on a ledger small enough to verify by hand."""

import gzip
from decimal import Decimal
from pathlib import Path

import pytest

from cointrail import read_versioned
from cointrail.cli import main
from cointrail.plans.definitions import load_sql_definitions
from tests.support.tables import assert_same_rows, run_sql, write_tables

# Synthetic data, including the malformed lines. {D} is the donation address and {R} the ransom address.
TRANSACTIONS = """\
tx_hash,blockhash,time,tx_in_count,tx_out_count
t1,b1,1231006505,1,1
t2,b1,1233446399,1,2
t3,b2,1233446400,2,2
t3,b2,1233446400,2,2
t4,b3,0,1,1
t5,,1372635000,x,1
t6,b5,1388534400
t7,b6,1388534400.5,1,1
t8,b6,1388534400000,1,1
t9,b7

t10,b7,,1,1
"""
OUTPUTS = """\
hash,value,n,publicKey
p1,10.0,0,{A}
p1,5.0,1,{B}
p2,3.0,0,{A}
p3,7.0,00,{C}
p4,4.0,0,{E}
p5,6.0,0,{F,G}
,9.0,0,{nameless}
d1,8.0,0,{D}
d1,2.0,1,{A}
d2,2.5,0,{D}
d2,1.0,1,{D}
d2,6.5,2,{C}
d3,4.0,0,{D}
d4,6.0,0,{D}
d5,50.0,0,{D}
r1,2.0,0,{R}
r1,0.5,1,{R}
r2,2.0,0,{R}
r3,1.0,0,{R}
r4,much,0,{R}
s1,3.0,0,{X}
s1,1.0,1,{Y}
s2,0.25,0,{X}
s2,0.25,1,{R}
short,1.0,0
"""
INPUTS = """\
txid,tx_hash,vout
d1,p1,0
d2,p2,0
d2,p3,0
d3,p4,0
d4,p5,0
d5,,
s1,r1,0
s1,r2,0
s2,r1,1
s3,r3,
short,p1
d3,p1,1,extra
"""


@pytest.fixture(autouse=True)
def dumps(spark, tmp_path):
    (tmp_path / "transactions.csv").write_text(TRANSACTIONS)
    (tmp_path / "outputs.csv").write_text(OUTPUTS, newline="\r\n")
    (tmp_path / "inputs.csv.gz").write_bytes(gzip.compress(INPUTS.encode()))


@pytest.fixture
def run(tmp_path, capsys):
    """Provide a CLI runner that expands `@` to `tmp_path`, checks the exit status and returns stdout lines."""

    def run_command(command: str, status: int = 0) -> list[str]:
        assert (
            main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
            == status
        )
        return capsys.readouterr().out.splitlines()

    return run_command


def build_trace_command(command: str, target: str) -> str:
    return f"{command} --outputs @outputs.csv --inputs @inputs.csv.gz --target {target}"


def read_output_lines(output_dir: Path) -> list[str]:
    return "".join(
        part_file.read_text() for part_file in sorted(output_dir.glob("part-*"))
    ).splitlines()


def test_monthly_counts_with_quoted_labels(run, tmp_path):
    run("monthly-counts @transactions.csv --output-dir @report")
    expected = [
        '"1970-01"\t1',
        '"2009-01"\t2',
        '"2009-02"\t2',
        '"2013-06"\t1',
        '"2014-01"\t1',
    ]
    assert read_output_lines(tmp_path / "report") == expected


def test_named_months_use_time_zone_and_sort_chronologically(run, tmp_path):
    options = "--named --bare-labels --time-zone Europe/London"
    run(f"monthly-counts @transactions.csv --output-dir @report {options}")
    expected = [
        "1970 Jan\t1",
        "2009 Jan\t2",
        "2009 Feb\t2",
        "2013 Jul\t1",
        "2014 Jan\t1",
    ]
    assert read_output_lines(tmp_path / "report") == expected


def test_input_value_basis_credits_full_inputs_once_per_donation(run):
    assert run(build_trace_command("top-donors", "{D}")) == [
        "('{A}', 16.0)",
        "('{C}', 14.0)",
        "('{E}', 4.0)",
    ]


def test_donation_value_basis_credits_donation_to_every_input(run):
    lines = run(build_trace_command("top-donors --basis donation_value -k 2", "{D}"))
    assert lines == ["('{A}', 11.5)", "('{E}', 4.0)"]


def test_donation_sources_include_sibling_outputs_and_duplicates(run, tmp_path):
    run(build_trace_command("donation-sources --output-dir @report", "{D}"))
    assert read_output_lines(tmp_path / "report" / "sorted") == [
        "(['{A}', '{B}'], 8.0)",
        "(['{E}'], 4.0)",
        "(['{A}', '{A}', '{C}', '{C}'], 1.0)",
    ]


def test_onward_flow_credits_every_destination_in_full(run, tmp_path):
    lines = run(build_trace_command("onward-flow --output-dir @report", "{R}"))
    assert lines == ["receipt_count\t5", "destination_count\t3"]
    assert read_output_lines(tmp_path / "report" / "totalbtc") == ["('totalbtc', 5.75)"]
    destinations = read_output_lines(tmp_path / "report" / "sorted addresses")
    assert destinations == ["('{X}', 4.5)", "('{Y}', 4.0)", "('{R}', 0.5)"]


def test_flow_summary(run):
    expected = ["receipt_count\t5", "total_btc\t5.75000000", "destination_count\t3"]
    assert run(build_trace_command("flow-summary", "{R}")) == expected


def test_target_without_receipts_produces_empty_reports(run, tmp_path):
    assert run(build_trace_command("top-donors", "{r}")) == []
    expected = ["receipt_count\t0", "total_btc\t", "destination_count\t0"]
    assert run(build_trace_command("flow-summary", "{r}")) == expected
    run(build_trace_command("onward-flow --output-dir @report", "{r}"))
    assert read_output_lines(tmp_path / "report" / "totalbtc") == []


@pytest.mark.parametrize(
    ("command", "existing"),
    [
        ("monthly-counts @transactions.csv", "."),
        (build_trace_command("donation-sources", "{D}"), "sorted"),
        (build_trace_command("onward-flow", "{R}"), "sorted addresses"),
    ],
)
def test_existing_reports_are_not_overwritten(run, tmp_path, command, existing):
    existing_file = tmp_path / "report" / existing / "kept.txt"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("earlier result")
    run(f"{command} --output-dir @report", status=1)
    assert [path for path in (tmp_path / "report").rglob("*") if path.is_file()] == [
        existing_file
    ]


def test_missing_input_file_exits_with_error(run):
    run("monthly-counts @missing.csv --output-dir @report", status=1)


def test_load_preserves_line_order_and_duplicates(spark, run, tmp_path):
    run("load transactions @transactions.csv --output-dir @table")
    rows = (
        spark.read.parquet(str(tmp_path / "table"))
        .orderBy("line_id")
        .drop("line_id")
        .collect()
    )
    assert [row.tx_hash for row in rows] == ["t1", "t2", "t3", "t3", "t4", "t5", "t6"]
    assert rows[-2:] == [
        ("t5", None, 1372635000, None, 1),
        ("t6", "b5", 1388534400, None, None),
    ]


def test_quarantine_counts_every_rejected_line(run):
    file_options = "--transactions @transactions.csv --outputs @outputs.csv --inputs @inputs.csv.gz"
    assert [
        line.split("\t")
        for line in run(f"quarantine {file_options} --output-dir @rejects")
    ] == [
        ["dump_tx", "bad_time", "3"],
        ["dump_tx", "blank", "1"],
        ["dump_tx", "field_count", "1"],
        ["dump_tx", "header", "1"],
        ["dump_vin", "bad_index", "1"],
        ["dump_vin", "field_count", "2"],
        ["dump_vin", "header", "1"],
        ["dump_vout", "bad_amount", "1"],
        ["dump_vout", "field_count", "2"],
        ["dump_vout", "header", "1"],
    ]


def test_merges_text_files_into_versioned_table(spark, run, tmp_path):
    existing_outputs = [("old", 1, 0, "{R}"), ("r2", 7, 0, "{R}")]
    data_dir = write_tables(tmp_path / "data", ledger_vout=existing_outputs)
    file_options = "--outputs @outputs.csv --inputs @inputs.csv.gz"
    run(f"merge unspent {file_options} --data-dir {data_dir} --output-dir @coins")
    unspent_df = read_versioned(spark, f"{tmp_path}/coins/unspent").filter(
        "address = '{R}'"
    )
    assert_same_rows(
        unspent_df.select("tx_hash", "n"), [("old", 0), ("r3", 0), ("s2", 1)]
    )


def test_streaming_job_ingests_delivered_files(run):
    run("deliver transactions @transactions.csv --inbox @inbox")
    lines = run("stream monthly-counts --inbox @inbox --output-dir @job")
    assert "|2009-02|2|" in [line.replace(" ", "") for line in lines]


def test_query_saves_result(spark, run, tmp_path, messy_dir):
    run(f"query unspent_outputs --data-dir {messy_dir} --save @result")
    expected = run_sql(messy_dir, load_sql_definitions()["unspent_outputs"])
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)


def test_query_accepts_parameters_as_cli_options(spark, run, tmp_path, messy_dir):
    run(
        f"query ransom_payment_sizes --data-dir {messy_dir} --target {{rich}} --k 1 --save @result"
    )
    sizes_df = spark.read.parquet(str(tmp_path / "result")).select("size_btc")
    assert_same_rows(sizes_df, [(Decimal("100000000.00"),)])
