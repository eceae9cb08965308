"""Tests for the physical plan properties that determine how queries scale."""

import pytest

from cointrail import Ledger
from cointrail.plans import activity, coins, investigations, reports, watchlist
from cointrail.plans.catalog import QUERIES
from cointrail.session import default_settings
from tests.support.plans import get_query_plan

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "name",
    [
        "top_donors_by_input_value",
        "ransom_flow_summary",
        "ransom_impact_in_usd",
        "ransom_lookalike_addresses",
        "unspent_age_by_month",
        "watchlist_shared_parties",
    ],
)
def test_plan_has_only_equi_joins_and_no_python_udfs(spark, sample_dir, name):
    plan = get_query_plan(QUERIES[name](spark, sample_dir), "formatted")
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "Python", "Pandas"):
        assert node not in plan


def test_top_k_avoids_global_sort(spark, sample_dir):
    plan = get_query_plan(reports.top_donors_by_input_value(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_top_k_per_target_applies_limit_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        watchlist.watchlist_top_donors(spark, sample_dir)
    )


def test_target_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_query_plan(
        investigations.donation_receipts(spark, sample_dir, "{A}"), "formatted"
    )
    assert "EqualTo(address,{A})" in plan


def test_unused_columns_are_pruned(spark, sample_dir):
    zone_plan = get_query_plan(
        activity.monthly_tx_counts_by_zone(spark, sample_dir), "formatted"
    )
    assert "ReadSchema: struct<epoch_s:bigint>" in zone_plan
    assert "spending_tx" not in get_query_plan(
        coins.unspent_outputs(spark, sample_dir), "formatted"
    )


def test_dump_lines_are_split_once(spark, sample_dir):
    assert (
        get_query_plan(reports.address_total_received(spark, sample_dir)).count(
            "split("
        )
        == 1
    )


def test_flow_summary_final_plan_scans_outputs_once(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    plan = get_query_plan(reports.ransom_flow_summary(session, sample_dir), "formatted")
    assert plan.count("dump_vout.parquet") == 1


@pytest.mark.parametrize("view", ["spends", "timed_outputs"])
def test_deduplication_reuses_join_shuffle(spark, sample_dir, view):
    session = spark.newSession()
    with default_settings(session, NO_BROADCASTS):
        assert (
            get_query_plan(getattr(Ledger.read(session, sample_dir), view)).count(
                "Exchange"
            )
            == 2
        )
