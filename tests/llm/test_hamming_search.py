"""Test multi-index Hamming search against brute-force k-nearest neighbours."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cointrail.llm import hamming_search, queries
from cointrail.llm.hamming_search import find_nearest_codes, sign_code
from tests.llm.support import collect_row_counts, with_conflicting_columns

SCHEMA = "vec_id bigint, bits binary"


def brute_force_knn(
    query_codes: dict[int, int], codes: dict[int, int], k: int
) -> Counter:
    return Counter(
        (query_id, rank, vec_id, distance)
        for query_id, code in query_codes.items()
        for rank, (distance, vec_id) in enumerate(
            sorted(
                ((code ^ other).bit_count(), vec_id) for vec_id, other in codes.items()
            )[:k],
            start=1,
        )
    )


def make_codes_df(spark, codes: dict[int, int], width: int):
    rows = [(vec_id, code.to_bytes(width)) for vec_id, code in codes.items()]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


@pytest.mark.parametrize("width", [3, 17])
def test_matches_brute_force_across_cells_with_ties_and_duplicates(
    spark, monkeypatch, width
):
    monkeypatch.setattr(hamming_search, "SLICE_ROWS", 50)
    rng = random.Random(width)
    hot_code = rng.getrandbits(8 * width)
    values = [rng.getrandbits(8 * width) for _ in range(400)] + [hot_code] * 200
    values += [hot_code ^ 1 << rng.randrange(8 * width) for _ in range(100)]
    codes = dict(enumerate(rng.sample(values, len(values))))
    query_codes = {vec_id: codes[vec_id] for vec_id in range(30)} | {-1: 0}
    dfs = (
        make_codes_df(spark, codes_by_id, width) for codes_by_id in (query_codes, codes)
    )
    assert collect_row_counts(
        find_nearest_codes(*dfs, k=7, code_col="bits"), "*"
    ) == brute_force_knn(query_codes, codes, 7)


def test_handles_edge_case_rows_and_fewer_than_k_rows(spark):
    rows = [
        (1, b"\xf0"),
        (1, b"\xf0"),
        (2, b"\x0f\xff"),
        (3, None),
        (None, b"\xf0"),
        (4, b""),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).coalesce(2)
    codes = {1: 0xF000, 2: 0x0FFF, 4: 0}
    assert collect_row_counts(
        find_nearest_codes(df, df, 5, code_col="bits"), "*"
    ) == brute_force_knn(codes, codes, 5)
    assert find_nearest_codes(df, df.limit(0), 5, code_col="bits").collect() == []
    assert find_nearest_codes(df.limit(0), df, 5, code_col="bits").collect() == []


def test_sign_code_packs_signs_into_bytes(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), 0.5, 0.5, 3.0],
        [],
        None,
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    assert collect_row_counts(df, sign_code(F.col("vector"))) == {
        (b"\x87\x80",): 1,
        (None,): 2,
    }


def test_matches_brute_force_on_sample_embeddings(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet").collect()
    codes = {
        r.vec_id: sum((x > 0) << bit for bit, x in enumerate(r.embedding)) for r in rows
    }
    query_codes = {vec_id: code for vec_id, code in codes.items() if vec_id % 100 == 0}
    assert collect_row_counts(
        queries.nearest_sign_codes(spark, sample_dir), "*"
    ) == brute_force_knn(query_codes, codes, 10)
