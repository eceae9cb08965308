"""Tests for line endings and byte order marks in dump files, using synthetic data."""

import gzip

from cointrail.sources.dumps import read_lines
from tests.support.tables import collect_sorted_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def test_splits_lines_on_lf_or_crlf_only(spark, tmp_path):
    (tmp_path / "dump.csv").write_bytes(
        "a,é,1\r\nc,d\re,2,1,1\n\r\nf\r\r\nlast".encode()
    )
    lines = collect_sorted_rows(
        read_lines(spark, str(tmp_path)).select("line_id", "raw_line")
    )
    assert [line for _, line in lines] == ["a,é,1", "c,d\re,2,1,1", "", "f\r", "last"]


def test_preserves_bom_even_at_start_of_file(spark, tmp_path):
    files = {
        "a long one, é.csv": [f"{BOM}a", *(f"line {index}" for index in range(200))],
        "packed.csv.gz": [f"{BOM}b", f"{BOM}c"],
        "plain.csv": ["d", f"{BOM}e"],
    }
    for name, lines in files.items():
        content = "\n".join(lines).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    actual = collect_sorted_rows(read_lines(session, str(tmp_path)).select("raw_line"))
    assert actual == sorted((line,) for lines in files.values() for line in lines)
