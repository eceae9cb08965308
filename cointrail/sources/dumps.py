"""Readers and parsers for the comma-separated transaction, output and input dumps.

Lines are split on every comma, and quotes are treated as ordinary characters. Spark's CSV reader
is unsuitable: it honours quotes, and the lines it rejects depend on the columns a query selects.
"""

import re
from abc import ABC, abstractmethod
from codecs import BOM_UTF8
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import compress
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cointrail.functions.dates import is_calendar_time
from cointrail.functions.fields import parse_amount, parse_integer
from cointrail.sources.files import SharedPath
from cointrail.sources.tables import LINES_SCHEMA

ARRIVAL_ORDER = ["arrived_at", "line_id"]
REJECTED_SCHEMA = "dump_name string, line_id bigint, reason string, raw_line string"

_URI_SCHEME_PATTERN = "^[^:/]+:/+"


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read dump files as `(line_id, arrived_at, raw_line)`.

    Paths ending in `.parquet` contain lines that were numbered at ingestion. Other paths are read
    as plain or compressed text: `arrived_at` is the file modification time, and `line_id` increases
    monotonically, with gaps, within each file. Lines end at LF or CRLF; a lone CR and a byte order
    mark (BOM) are preserved.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    parquet_flags = {path.rstrip("/").endswith(".parquet") for path in paths}
    if len(parquet_flags) != 1:
        raise ValueError("name at least one dump path, and only text or only Parquet")
    if parquet_flags.pop():
        return spark.read.schema(LINES_SCHEMA).parquet(*paths)
    text_df = spark.read.text(paths, lineSep="\n")
    lines = as_lines(text_df, F.monotonically_increasing_id())
    return _restore_byte_order_marks(lines, text_df.inputFiles())


def as_lines(text_df: DataFrame, line_id: Column) -> DataFrame:
    """Convert LF-delimited text to `(line_id, arrived_at, raw_line)`, stripping a trailing CR."""
    line = F.col("value")
    without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        line_id.alias("line_id"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        without_cr.alias("raw_line"),
    )


def _restore_byte_order_marks(lines: DataFrame, files: Sequence[str]) -> DataFrame:
    """Restore the BOM that Spark's text reader strips from the start of a file."""

    def has_bom(file: str) -> bool:
        return SharedPath(lines.sparkSession, unquote(file)).starts_with(BOM_UTF8)

    with ThreadPoolExecutor() as pool:
        bom_files = [
            _strip_uri_scheme(file)
            for file in compress(files, pool.map(has_bom, files))
        ]
    if not bom_files:
        return lines
    file_path = F.regexp_replace("_metadata.file_path", _URI_SCHEME_PATTERN, "")
    with_file = lines.withColumn(
        "file", F.when(F.col("_metadata.file_block_start") == 0, file_path)
    )
    by_file = with_file.filter(F.col("file").isin(bom_files)).groupBy("file")
    boms = by_file.agg(
        F.min("line_id").alias("line_id"), F.lit(BOM_UTF8.decode()).alias("mark")
    )
    joined = lines.join(F.broadcast(boms), "line_id", "left")
    return joined.withColumn("raw_line", F.concat_ws("", "mark", "raw_line")).select(
        *lines.columns
    )


def _strip_uri_scheme(uri: str) -> str:
    return re.sub(_URI_SCHEME_PATTERN, "", uri)


class DumpFormat(ABC):
    """A dump's format. `parse` and `rejected` split batch or streaming lines by validity."""

    name: str
    header: str
    optional_text: str

    def parse(self, lines: DataFrame, keep_empty_text: bool = False) -> DataFrame:
        """Parse the valid lines into `line_id`, the typed columns, and `arrived_at`.

        An empty `optional_text` field becomes null unless `keep_empty_text` is set.
        """
        parsed = (
            self._split(lines)
            .filter(self._fault().isNull())
            .select("line_id", *self._columns(), "arrived_at")
        )
        if keep_empty_text:
            return parsed
        text = F.col(self.optional_text)
        return parsed.withColumn(self.optional_text, F.when(text != "", text))

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the lines that `parse` drops, as `(dump_name, line_id, reason, raw_line)`."""
        line, error = F.col("raw_line"), self._fault()
        reason = (
            F.when(line == "", "blank")
            .when(line == self.header, "header")
            .otherwise(error)
        )
        return (
            self._split(lines)
            .filter(error.isNotNull())
            .select(
                F.lit(self.name).alias("dump_name"),
                "line_id",
                reason.alias("reason"),
                line,
            )
        )

    def delivery_counts(self, lines: DataFrame) -> DataFrame:
        """Return `(dump_name, arrived_at, line_count, rejected_count)` for each arrival time."""
        return (
            self._split(lines)
            .groupBy(F.lit(self.name).alias("dump_name"), "arrived_at")
            .agg(
                F.count("*").alias("line_count"),
                F.count(self._fault()).alias("rejected_count"),
            )
        )

    def _split(self, lines: DataFrame) -> DataFrame:
        # The two single-row generators block predicate pushdown. Without them, Catalyst would inline
        # the split and the numeric regexes into every predicate and re-evaluate them for each line.
        with_fields = lines.withColumn(
            "fields", F.explode(F.array(F.split("raw_line", ",")))
        )
        return with_fields.select(
            "*", F.inline(F.array(F.struct(*self._required_numbers())))
        )

    @abstractmethod
    def _required_numbers(self) -> list[Column]:
        """Return the parsed numeric columns used to validate a line."""

    @abstractmethod
    def _fault(self) -> Column:
        """Return a line's first validation error, or null if it is valid."""

    @abstractmethod
    def _columns(self) -> list[Column | str]:
        """Return the typed columns of a valid line."""


class TransactionDump(DumpFormat):
    """Transaction lines. Only the time must be valid; missing or invalid counts become null."""

    name = "dump_tx"
    header = "tx_hash,blockhash,time,tx_in_count,tx_out_count"
    optional_text = "block_hash"

    def _required_numbers(self) -> list[Column]:
        return [parse_integer(_field(2), "bigint").alias("epoch_s")]

    def _fault(self) -> Column:
        epoch_s = F.col("epoch_s")
        bad_time = epoch_s.isNull() | ~is_calendar_time(epoch_s)
        return F.when(F.size("fields") < 3, "field_count").when(bad_time, "bad_time")

    def _columns(self) -> list[Column | str]:
        return [
            _field(0).alias("tx_hash"),
            _field(1).alias("block_hash"),
            "epoch_s",
            parse_integer(_field(3)).alias("in_count"),
            parse_integer(_field(4)).alias("out_count"),
        ]


class OutputDump(DumpFormat):
    """Output lines with exactly four fields. A line whose address contains a comma is rejected."""

    name = "dump_vout"
    header = "hash,value,n,publicKey"
    optional_text = "address"

    def _required_numbers(self) -> list[Column]:
        return [
            parse_amount(_field(1)).alias("value_btc"),
            parse_integer(_field(2)).alias("n"),
        ]

    def _fault(self) -> Column:
        return (
            F.when(F.size("fields") != 4, "field_count")
            .when(F.isnull("value_btc"), "bad_amount")
            .when(F.isnull("n"), "bad_index")
        )

    def _columns(self) -> list[Column | str]:
        return [
            _field(0).alias("tx_hash"),
            "value_btc",
            "n",
            _field(3).alias("address"),
        ]


class InputDump(DumpFormat):
    """Input lines with exactly three fields. The last two are both empty for coinbase inputs."""

    name = "dump_vin"
    header = "txid,tx_hash,vout"
    optional_text = "prev_tx"

    def _required_numbers(self) -> list[Column]:
        return [parse_integer(_field(2)).alias("prev_n")]

    def _fault(self) -> Column:
        is_coinbase = (_field(1) == "") & (_field(2) == "")
        bad_index = F.isnull("prev_n") & ~is_coinbase
        return F.when(F.size("fields") != 3, "field_count").when(bad_index, "bad_index")

    def _columns(self) -> list[Column | str]:
        return [_field(0).alias("spending_tx"), _field(1).alias("prev_tx"), "prev_n"]


def _field(position: int) -> Column:
    return F.get("fields", position)


TRANSACTION_DUMP = TransactionDump()
OUTPUT_DUMP = OutputDump()
INPUT_DUMP = InputDump()
DUMP_FORMATS = {dump.name: dump for dump in (TRANSACTION_DUMP, OUTPUT_DUMP, INPUT_DUMP)}
