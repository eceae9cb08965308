import os
from pathlib import Path

import pytest

from tests.support.messy_ledger import generate_dirty_tables
from tests.support.sessions import as_if_large, create_local_session
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture
def large_spark(spark):
    """Yield the Spark session, configured to treat small tables as large and skewed."""
    with as_if_large(spark):
        yield spark


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
