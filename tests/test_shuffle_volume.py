"""Tests that iterative steps and wide keys do not multiply a query's shuffle volume."""

from itertools import islice

import pytest
from pyspark.sql import functions as F

from cointrail import Ledger
from cointrail.operators import (
    address_codes,
    rings,
    similarity,
    taint,
    tracing,
    transaction_codes,
)
from cointrail.scaling import skew
from cointrail.scaling.communities import find_communities
from cointrail.sources.scratch import materialize
from cointrail.sources.tables import INPUTS_SCHEMA
from tests.support.shuffles import measure_shuffle_bytes
from tests.support.tables import collect_sorted_rows

HOT_ADDRESS = "{busy}"


@pytest.fixture(scope="module")
def chain(spark) -> Ledger:
    """Build a synthetic chain of 150,000 transactions, of which 2,500 pay the hot address."""
    tx_df = spark.range(150_000, numPartitions=2).selectExpr(
        "id", "md5(string(id)) AS tx_hash"
    )
    address_expr = f"if(id % 60 = 30, '{HOT_ADDRESS}', string(id)) AS address"
    outputs_df = tx_df.selectExpr(
        "tx_hash", "1::decimal(16,8) AS value_btc", "0 AS n", address_expr
    )
    inputs_df = tx_df.selectExpr(
        "tx_hash AS spending_tx", "md5(string(id - 1)) AS prev_tx", "0 AS prev_n"
    )
    return Ledger.of(outputs=materialize(outputs_df), inputs=materialize(inputs_df))


def measure_shuffle_ratio(ledger: Ledger, query, expected_row_count: int) -> float:
    """Return the query's shuffle bytes relative to one shuffle of the ledger's outputs and inputs."""
    spark = ledger.output_rows.sparkSession
    result_rows = []
    baseline_bytes = sum(
        measure_shuffle_bytes(
            spark, df.repartition("tx_hash").write.format("noop").mode("append").save
        )
        for df in (ledger.output_rows, ledger.input_rows)
    )
    query_bytes = measure_shuffle_bytes(
        spark, lambda: result_rows.extend(query(ledger).collect())
    )
    assert len(result_rows) == expected_row_count
    return query_bytes / baseline_bytes


@pytest.mark.parametrize("words", [1, skew.SIEVE_WORDS])
def test_probe_matches_standard_join_regardless_of_filter_saturation(
    large_spark, monkeypatch, words
):
    monkeypatch.setattr(skew, "SIEVE_WORDS", words)
    skewed_df = large_spark.range(900).selectExpr(
        "nullif(if(id % 3 = 0, id, 0), 6) AS key", "id"
    )
    lookup_df = large_spark.range(0, 900, 2).selectExpr(
        "nullif(id, 12) AS key", "-id AS fact"
    )
    assert collect_sorted_rows(
        skew.probe(skewed_df, lookup_df, ["key"])
    ) == collect_sorted_rows(skewed_df.join(lookup_df, "key"))


def test_fifo_taint_from_hot_address_shuffles_only_reachable_rows(chain):
    assert (
        measure_shuffle_ratio(
            chain,
            lambda ledger: taint.first_in_first_out(ledger, HOT_ADDRESS, 1),
            5_000,
        )
        < 0.5
    )


def test_shortest_paths_from_hot_address_shuffle_only_reachable_rows(spark, chain):
    destinations_df = spark.sql("SELECT '32' AS address")
    assert (
        measure_shuffle_ratio(
            chain,
            lambda ledger: tracing.find_shortest_paths(
                ledger, HOT_ADDRESS, destinations_df, 2
            ),
            1,
        )
        < 0.5
    )


def test_pro_rata_taint_from_hot_address_shuffles_only_reachable_rows(chain):
    assert (
        measure_shuffle_ratio(
            chain, lambda ledger: taint.pro_rata(ledger, HOT_ADDRESS, 2), 5_001
        )
        < 0.5
    )


def test_distinct_hashes_remain_distinct_after_packing(spark):
    hashes = [
        "0a",
        "0A",
        "a",
        "0a ",
        "\n",
        "",
        "00",
        "0000",
        "78",
        "x",
        "é",
        "ab" * 32,
        None,
    ]
    inputs_df = spark.createDataFrame(
        [("t", tx_hash, 0) for tx_hash in hashes], INPUTS_SCHEMA
    )
    packed_hashes = [
        row.prev_tx
        for row in Ledger.of(inputs=inputs_df).with_packed_hashes().input_rows.collect()
    ]
    assert packed_hashes[-1] is None and len(packed_hashes[-2]) == 33
    assert len(set(map(bytes, packed_hashes[:-1]))) == len(hashes) - 1


def test_taint_by_category_from_hot_address_shuffles_only_reachable_rows(spark, chain):
    tags_df = spark.sql("SELECT 1L AS tag_id, '31' AS address, 'exchange' AS category")

    def sum_taint_by_category(ledger: Ledger):
        return taint.sum_by_category(taint.pro_rata(ledger, HOT_ADDRESS, 1), tags_df)

    assert measure_shuffle_ratio(chain, sum_taint_by_category, 2) < 0.5


def test_ledger_wide_taint_avoids_reshuffling_tx_hashes(spark):
    # Synthetic data: a chain in which every third transaction pays the target.
    tx_df = spark.range(120_000, numPartitions=2).selectExpr(
        "id", "sha2(string(id), 256) AS tx"
    )
    address_expr = f"if(id % 3 = 0, '{HOT_ADDRESS}', string(id % 3)) AS address"
    outputs_df = tx_df.selectExpr(
        "tx AS tx_hash", "1::decimal(16,8) AS value_btc", "0 AS n", address_expr
    )
    prev_tx_expr = "sha2(string(id - 1), 256) AS prev_tx"
    inputs_df = tx_df.selectExpr("tx AS spending_tx", prev_tx_expr, "0 AS prev_n")
    tainted_ledger = Ledger.of(
        outputs=materialize(outputs_df), inputs=materialize(inputs_df)
    )
    assert (
        measure_shuffle_ratio(
            tainted_ledger, lambda ledger: taint.pro_rata(ledger, HOT_ADDRESS, 3), 3
        )
        < 2.5
    )


def test_pro_rata_taint_handles_transaction_code_collisions(spark, monkeypatch):
    encoders = [F.length, *islice(transaction_codes.codings(), 1)]
    monkeypatch.setattr(transaction_codes, "codings", lambda: iter(encoders))
    # Synthetic data: "bb" and "cc" collide in the first encoding; only "bb" spends the target's output.
    payments = [("a", HOT_ADDRESS), ("bb", "next"), ("cc", "stranger")]
    outputs_df = spark.createDataFrame(payments, "tx_hash string, address string")
    outputs_df = outputs_df.selectExpr("*", "0 AS n", "1::decimal(16,8) AS value_btc")
    ledger = Ledger.of(
        outputs=outputs_df,
        inputs=spark.createDataFrame([("bb", "a", 0)], INPUTS_SCHEMA),
    )
    assert sorted(taint.pro_rata(ledger, HOT_ADDRESS, 1).collect()) == [
        ("next", 1, 1),
        (HOT_ADDRESS, 1, 0),
    ]


def test_forward_trace_from_hot_address_shuffles_only_reachable_rows(chain):
    assert (
        measure_shuffle_ratio(
            chain, lambda ledger: tracing.forward(ledger, HOT_ADDRESS, 2), 5_000
        )
        < 0.5
    )


def test_backward_trace_from_hot_address_shuffles_only_reachable_rows(chain):
    assert (
        measure_shuffle_ratio(
            chain, lambda ledger: tracing.backward(ledger, HOT_ADDRESS, 2), 5_000
        )
        < 0.5
    )


@pytest.fixture(scope="module")
def circles(spark) -> Ledger:
    """Build a synthetic ledger of 300 groups, each with ten addresses jointly paying ten others."""
    base_df = spark.range(6_000, numPartitions=2).selectExpr(
        "id", "sha2(string(id div 10), 256) AS tx_hash", "int(id % 10) AS n"
    )
    outputs_df = base_df.selectExpr(
        "tx_hash",
        "1::decimal(16,8) AS value_btc",
        "n",
        "sha2(string(id), 512) AS address",
    )
    inputs_df = base_df.filter("id % 20 < 10").selectExpr(
        "sha2(string(id div 10 + 1), 256) AS spending_tx",
        "tx_hash AS prev_tx",
        "n AS prev_n",
    )
    return Ledger.of(outputs=materialize(outputs_df), inputs=materialize(inputs_df))


def test_funder_set_similarity_avoids_reshuffling_address_strings(circles):
    assert (
        measure_shuffle_ratio(
            circles,
            lambda ledger: similarity.find_similar_funder_sets(ledger, 0.8, 11),
            0,
        )
        < 3
    )


def test_address_encoding_handles_hash_collisions(circles, monkeypatch):
    hash_exprs = [F.xxhash64("address") % 100, F.xxhash64("address")]
    monkeypatch.setattr(address_codes, "_hashed", hash_exprs.__getitem__)
    encoded_ledger, codebook = address_codes.encode(circles)
    decoded_df = address_codes.decode(encoded_ledger.addresses, codebook, ["address"])
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(circles.addresses)


def test_ring_detection_avoids_reshuffling_address_strings(circles):
    assert measure_shuffle_ratio(circles, rings.payment_rings, 0) < 3


def test_community_detection_shuffles_edges_once_per_iteration(spark):
    cliques_df = spark.range(160_000).filter("id % 20 != id div 20 % 20")
    endpoint_exprs = (
        "xxhash64(id div 400, id % 20) AS a",
        "xxhash64(id div 400, id div 20 % 20) AS b",
    )
    edges_df = materialize(
        cliques_df.selectExpr(*endpoint_exprs).orderBy(F.xxhash64("a", "b"))
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, edges_df.repartition("a").write.format("noop").mode("append").save
    )
    assert (
        measure_shuffle_bytes(spark, lambda: find_communities(edges_df))
        < 9 * baseline_bytes
    )
