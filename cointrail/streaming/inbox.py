"""The landing directory for the streaming jobs' input files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cointrail.sources.dumps import DUMP_FORMATS, as_lines
from cointrail.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Inbox:
    """A landing directory with one subdirectory of Parquet files per table, such as `dump_tx/`.

    If `text` is set, the dumps are plain text files instead. A line's arrival time is then its
    file's modification time, its `line_id` is null, and a file's leading byte order mark is skipped.
    `max_files_per_batch` limits the rate at which a backlog is read.
    """

    spark: SparkSession
    folder: str
    text: bool = False
    max_files_per_batch: int | None = None

    def stream(self, table: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        reader = self.spark.readStream
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if not self._holds_text(table):
            return reader.schema(SCHEMAS[table]).parquet(f"{self.folder}/{table}")
        text_df = reader.text(f"{self.folder}/{table}", lineSep="\n")
        return as_lines(text_df, line_id=F.lit(None).cast("bigint"))

    def deliver(self, table: str, df: DataFrame) -> None:
        """Append rows to a table's subdirectory as new files."""
        if self._holds_text(table):
            # An embedded line break would split one malformed line into two that might look valid.
            line = F.regexp_replace("raw_line", r"[\r\n]", "\N{REPLACEMENT CHARACTER}")
            df.select(line).write.mode("append").text(f"{self.folder}/{table}")
        else:
            df.write.mode("append").parquet(f"{self.folder}/{table}")

    def _holds_text(self, table: str) -> bool:
        return self.text and table in DUMP_FORMATS
