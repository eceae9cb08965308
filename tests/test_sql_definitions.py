"""Tests that each query with a SQL definition returns the same rows, columns and types as the SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from cointrail.plans.catalog import QUERIES
from cointrail.plans.definitions import load_sql_definitions
from tests.support.sessions import as_if_large, clone_session
from tests.support.tables import assert_same_rows, run_sql

DEFINITIONS = load_sql_definitions()


def run_selected_queries(request, spark, data_dir: str) -> Iterator[dict[str, Future]]:
    """Run a test class's queries concurrently, since a single query leaves most cores idle."""
    tests = (test for test in request.session.items if test.cls is request.cls)
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(
            lambda query: query(clone_session(spark), data_dir).toArrow(), QUERIES[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


def test_every_sql_definition_has_a_registered_query():
    assert DEFINITIONS.keys() <= QUERIES.keys()


@pytest.fixture(scope="class")
def sample_results(request, spark, sample_dir):
    yield from run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="class")
def messy_results(request, spark, messy_dir):
    with as_if_large(spark):
        yield from run_selected_queries(request, spark, messy_dir)


@pytest.fixture(scope="class")
def empty_results(request, spark, empty_dir):
    yield from run_selected_queries(request, spark, empty_dir)


class TestSampleLedger:
    @pytest.mark.parametrize("name", sorted(DEFINITIONS))
    def test_matches_sql(self, sample_results, sample_dir, name):
        expected = run_sql(sample_dir, DEFINITIONS[name])
        assert expected.num_rows > 0
        assert_same_rows(sample_results[name].result(), expected)


class TestMessyLedgerWithHotKeysSplit:
    @pytest.mark.parametrize("name", sorted(DEFINITIONS))
    def test_matches_sql(self, messy_results, messy_dir, name):
        expected = run_sql(messy_dir, DEFINITIONS[name])
        assert expected.num_rows > 0
        assert_same_rows(messy_results[name].result(), expected)


class TestEmptyLedger:
    @pytest.mark.parametrize("name", sorted(DEFINITIONS))
    def test_matches_sql(self, empty_results, empty_dir, name):
        assert_same_rows(
            empty_results[name].result(), run_sql(empty_dir, DEFINITIONS[name])
        )

    @pytest.mark.parametrize("name", sorted(QUERIES.keys() - DEFINITIONS.keys()))
    def test_query_without_sql_returns_no_rows(self, empty_results, name):
        assert empty_results[name].result().num_rows == 0
