"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": ["th", "er", "ing", "and", "ou", "wh", "ly", "ea"],
    "de": ["sch", "ung", "keit", "ü", "ein", "pf", "tz", "ber"],
    "ru": ["ст", "но", "ов", "ра", "ни", "ко", "ый", "же"],
}

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLS = (
    "key row id variant count node bucket block shard slot score lang_pred found pii secrets ids "
    "kept model name language digest vector code position a.b doc"
).split()

_DOCUMENTS_SCHEMA = pa.schema(
    [("doc_id", "int64"), ("text", "string"), ("lang", "string"), ("source", "string")]
)


def generate_text(seed: int, num_words: int = 60, lang: str = "en") -> str:
    rng = random.Random(f"{lang}{seed}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "12 34",
    "﻿\0 é ́ ΑΣ İstanbul 漢字 😀 end\x1c\x85 it's  'LL\r\n",
    "<|endoftext|> <|ENDOFTEXT|> a.<|startoftext|>b, .,",
    "a" * 20_000,
    "la " * 5_000,
    generate_text(-1, 30_000),
]

# Covers nulls in every column, duplicate texts, an ID with two texts, and exact duplicate rows.
EDGE_CASE_ROWS = [
    *((1000 + i, text, "en") for i, text in enumerate(EDGE_CASE_TEXTS)),
    (None, generate_text(-2), "en"),
    (None, None, None),
    (-7, generate_text(-3), None),
    (2**62, generate_text(-3), "en"),
    (2000, generate_text(-4), "en"),
    *[(2000, generate_text(-5), "en")] * 3,
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, lang])` rows, adding `n_chars` and a null `source`."""
    records = [dict(zip(_DOCUMENTS_SCHEMA.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, _DOCUMENTS_SCHEMA))
    return df.withColumn("n_chars", F.length("text").cast("bigint")).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLS))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns).collect()))


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, components = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components
