"""Command-line interface: `python -m cointrail <command> --help`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cointrail import dump_jobs
from cointrail.ledger import Ledger
from cointrail.ledger_index import build_index, open_ledger
from cointrail.operators import destinations, funders, merges
from cointrail.plans.catalog import QUERIES
from cointrail.plans.targets import read_watchlist
from cointrail.session import build_session
from cointrail.sources.dumps import DUMP_FORMATS, read_lines
from cointrail.sources.tables import read_table
from cointrail.sources.text_reports import format_total_line
from cointrail.streaming.alerts import SpendAlerts
from cointrail.streaming.balances import AddressBalances
from cointrail.streaming.bursts import PaymentBursts
from cointrail.streaming.completeness import TransactionStatus
from cointrail.streaming.counts import MonthlyCounts, SlidingCounts
from cointrail.streaming.donors import TopDonors
from cointrail.streaming.inbox import Inbox
from cointrail.streaming.outputs import OutputLoader

Handler = Callable[[SparkSession, argparse.Namespace], None]

_DUMP_FORMATS_BY_NAME = dict(
    zip(("transactions", "outputs", "inputs"), DUMP_FORMATS.values())
)
_MERGED_TABLES = {
    "transactions": (merges.transaction_table, ["transactions"]),
    "outputs": (merges.output_table, ["outputs"]),
    "inputs": (merges.InputTable, ["inputs"]),
    "unspent": (merges.UnspentTable, ["outputs", "inputs"]),
    "monthly-counts": (merges.MonthlyCountTable, ["transactions"]),
}
_STREAM_JOBS = {
    "monthly-counts": MonthlyCounts,
    "sliding-counts": SlidingCounts,
    "load-outputs": OutputLoader,
    "transaction-status": TransactionStatus,
    "spend-alerts": SpendAlerts,
    "top-donors": TopDonors,
    "balances": AddressBalances,
    "bursts": PaymentBursts,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cointrail").setLevel(logging.INFO)
    try:
        options.handler(build_session(options.master), options)
    except (AnalysisException, FileExistsError, ValueError) as error:
        print(f"cointrail: {error}", file=sys.stderr)
        return 1
    return 0


def _run_monthly_counts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count a transaction dump's lines per month and write a tab-separated report."""
    dump_jobs.write_monthly_report(
        spark,
        options.paths,
        options.output_dir,
        options.time_zone,
        options.named,
        quote_labels=not options.bare_labels,
    )


def _run_top_donors(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the largest funders of an address as (address, total) tuples."""
    ranking = funders.rank_funders(
        _read_ledger_from_options(spark, options),
        options.target,
        options.basis,
        options.k,
    )
    for (line,) in (
        ranking.orderBy("rank").select(format_total_line("address")).take(options.k)
    ):
        print(line)


def _run_donation_sources(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write, for each payment to an address, the addresses paid by its parent transactions."""
    dump_jobs.write_source_address_report(
        _read_ledger_from_options(spark, options), options.target, options.output_dir
    )


def _run_onward_flow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write an address's receipt and destination totals, and print both counts."""
    flow = dump_jobs.write_onward_flow_report(
        _read_ledger_from_options(spark, options), options.target, options.output_dir
    )
    print(f"receipt_count\t{flow.receipts.first().receipt_count}")
    print(f"destination_count\t{flow.destinations.count()}")


def _run_flow_summary(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print an address's number of receipts, total received and number of destinations."""
    summary = destinations.summarize_flow(
        _read_ledger_from_options(spark, options), options.target
    ).first()
    print(f"receipt_count\t{summary.receipt_count}")
    print(
        f"total_btc\t{'' if summary.total_btc is None else format(summary.total_btc, 'f')}"
    )
    print(f"destination_count\t{summary.destination_count}")


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse a dump into a typed Parquet table."""
    dump_jobs.load(
        spark, _DUMP_FORMATS_BY_NAME[options.dump], options.paths, options.output_dir
    )


def _run_quarantine(spark: SparkSession, options: argparse.Namespace) -> None:
    """Quarantine rejected lines and print their counts per dump and reason."""
    paths = {
        dump: files
        for name, dump in _DUMP_FORMATS_BY_NAME.items()
        if (files := getattr(options, name))
    }
    if not paths:
        raise ValueError("name the files of at least one dump")
    _, counts = dump_jobs.quarantine(spark, paths, options.output_dir)
    for row in counts.orderBy("dump_name", "reason").toLocalIterator():
        print(*row, sep="\t")


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge new dump files into a table initialized from a data directory's history."""
    open_table, dump_names = _MERGED_TABLES[options.table]
    parsed_dumps = [
        _DUMP_FORMATS_BY_NAME[name].parse(read_lines(spark, getattr(options, name)))
        for name in dump_names
    ]
    open_table(options.output_dir, open_ledger(spark, options.data_dir)).merge(
        *parsed_dumps
    )


def _index(spark: SparkSession, options: argparse.Namespace) -> None:
    """Materialize a data directory's cleaned and resolved ledger to speed up later queries."""
    build_index(spark, options.data_dir)


def _run_deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Number the lines of new dump files and add them to a streaming inbox."""
    Inbox(spark, options.inbox).deliver(
        _DUMP_FORMATS_BY_NAME[options.dump].name, read_lines(spark, options.paths)
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally update a table from the files that arrive in an inbox."""
    job_class = _STREAM_JOBS[options.job]
    job_args = []
    if job_class is TopDonors:
        job_args = [options.target]
    elif job_class is SpendAlerts:
        job_args = [read_watchlist(spark, options.data_dir)]
    elif job_class is PaymentBursts:
        job_args = [read_table(spark, options.data_dir, "ledger_tx")]
    job = job_class(spark, options.output_dir, *job_args)
    job.run(
        Inbox(spark, options.inbox, options.text, options.max_files), options.interval
    )
    job.result().show(truncate=False)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a data directory."""
    query = QUERIES[options.query]
    query_kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_query_parameters(query)
    }
    result = query(spark, options.data_dir, **query_kwargs)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _read_ledger_from_options(
    spark: SparkSession, options: argparse.Namespace
) -> Ledger:
    return dump_jobs.read_dump_ledger(spark, options.outputs, options.inputs)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cointrail", description="Coin ledger analytics."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(handler=handler)
        return subparser

    def add_trace_command(name: str, handler: Handler) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--outputs", nargs="+", required=True, help="output dump files"
        )
        subparser.add_argument(
            "--inputs", nargs="+", required=True, help="input dump files"
        )
        subparser.add_argument(
            "--target", required=True, help="the address, exactly as in the dump"
        )
        return subparser

    counts_parser = add_command("monthly-counts", _run_monthly_counts)
    counts_parser.add_argument("paths", nargs="+", help="transaction dump files")
    counts_parser.add_argument("--time-zone", default="UTC")
    counts_parser.add_argument(
        "--named", action="store_true", help="label months like '2009 Jan'"
    )
    counts_parser.add_argument(
        "--bare-labels", action="store_true", help="leave labels unquoted"
    )

    donors_parser = add_trace_command("top-donors", _run_top_donors)
    donors_parser.add_argument(
        "--basis", choices=funders.RANKING_BASES, default=funders.RANKING_BASES[0]
    )
    donors_parser.add_argument(
        "-k", type=int, default=10, help="number of funders (default 10)"
    )
    sources_parser = add_trace_command("donation-sources", _run_donation_sources)
    onward_parser = add_trace_command("onward-flow", _run_onward_flow)
    add_trace_command("flow-summary", _run_flow_summary)

    load_parser = add_command("load", _run_load)
    deliver_parser = add_command("deliver", _run_deliver)
    for dump_parser in (load_parser, deliver_parser):
        dump_parser.add_argument("dump", choices=_DUMP_FORMATS_BY_NAME)
        dump_parser.add_argument("paths", nargs="+", help="dump files")
    deliver_parser.add_argument("--inbox", required=True)

    quarantine_parser = add_command("quarantine", _run_quarantine)
    for name in _DUMP_FORMATS_BY_NAME:
        quarantine_parser.add_argument(f"--{name}", nargs="+", help="dump files")

    for command_parser in (
        counts_parser,
        sources_parser,
        onward_parser,
        load_parser,
        quarantine_parser,
    ):
        command_parser.add_argument(
            "--output-dir", required=True, help="results are never replaced"
        )
    add_command("index", _index).add_argument("--data-dir", required=True)
    _add_merge_subcommands(add_command("merge", _merge))
    _add_stream_subcommands(add_command("stream", _run_stream))
    _add_query_subcommands(add_command("query", _run_query))
    return parser


def _add_merge_subcommands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="table", required=True, metavar="table")
    for name, (open_table, dump_names) in _MERGED_TABLES.items():
        table_parser = subparsers.add_parser(name, help=_get_doc_summary(open_table))
        table_parser.add_argument("--data-dir", required=True, help="holds the history")
        table_parser.add_argument(
            "--output-dir", required=True, help="holds the table between runs"
        )
        for dump_name in dump_names:
            table_parser.add_argument(
                f"--{dump_name}", nargs="+", required=True, help="dump files"
            )


def _add_stream_subcommands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job_class in _STREAM_JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_doc_summary(job_class), description=job_class.__doc__
        )
        job_parser.add_argument(
            "--inbox", required=True, help=f"holds {', '.join(job_class.tables)}"
        )
        job_parser.add_argument(
            "--output-dir", required=True, help="the job's checkpoints and tables"
        )
        job_parser.add_argument(
            "--text", action="store_true", help="the dumps arrive as text files"
        )
        job_parser.add_argument(
            "--max-files", type=int, help="most files to read per batch"
        )
        job_parser.add_argument(
            "--interval", help="keep running, at intervals such as '1 minute'"
        )
        if job_class is TopDonors:
            job_parser.add_argument("--target", required=True)
        if job_class in (SpendAlerts, PaymentBursts):
            job_parser.add_argument(
                "--data-dir", required=True, help="holds the job's fixed table"
            )


def _add_query_subcommands(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="name")
    for name, query in QUERIES.items():
        query_parser = subparsers.add_parser(
            name, help=_get_doc_summary(query), description=query.__doc__
        )
        query_parser.add_argument("--data-dir", required=True)
        query_parser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        query_parser.add_argument(
            "--rows", type=int, default=20, help="rows to show if not saved"
        )
        for param in _get_query_parameters(query):
            query_parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=(
                    param.annotation
                    if param.annotation in (int, float, Decimal)
                    else str
                ),
                nargs="+" if isinstance(param.default, tuple) else None,
                default=param.default,
                help="default: %(default)s",
            )


def _get_query_parameters(query: Callable) -> list[inspect.Parameter]:
    """Return a query's parameters after `spark` and `data_dir`."""
    return list(inspect.signature(query).parameters.values())[2:]


def _get_doc_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).partition("\n")[0]
